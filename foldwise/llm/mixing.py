"""Mixing sources to target weights, with built-in DataFrame functions only.

The words of each source are packed into blocks of fixed length.  Output slots are spread over shards at random,
so the number of slots a shard holds of each source follows a multinomial law, given that each source's slots
add up to its target.  A source's slots walk through a pseudorandom permutation of its blocks, pass after pass,
which takes every block once before any block again; slots meet their blocks in a join on the block's number.

No source is handled as one group: documents are placed in the stream of their source by running totals over
many small buckets, then over the buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path

#: Weights of the sources in code-point order, repeated as needed; a missing source name comes last.
WEIGHTS = (5, 2, 1)
#: Times that a source may be repeated at most.
MAX_PASSES = 3
BLOCK_WORDS = 512
SHARD_SLOTS = 1024
#: Columns that order the pieces of a mix: shard, slot in it, and first word in the slot.
PLACE = ("shard", "slot", "low")
_SPACE = r"\x20\x09-\x0D"
_SLOTS_PER_ROW = 4096
_WALK = 64


def word_count(text: Column) -> Column:
    """Number of words; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{_SPACE}]+")), F.lit(0)).cast("long")


def _mask(n: Column) -> Column:
    """All ones below the power of two that holds ``0 .. n-1``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n - 1)).cast("int")) - 1


def permuted(at: Column, n: Column, mask: Column, seed: int) -> Column:
    """A pseudorandom permutation of ``0 .. n-1``, computed for one position; ``mask`` is ``_mask(n)``.

    Multiplications by odd numbers and shifts permute the next power of two; positions that land at ``n`` or
    above are moved on until they do not, which 64 steps miss with probability 2^-64.
    """
    factors = F.array(*[F.lit(2 * ((seed * 7919 + k * 104729 + 5_000_011) % (1 << 22)) + 1).cast("long") for k in range(3)])

    def scramble(x: Column, factor: Column) -> Column:
        product = ((x + factor).bitwiseAND(mask) * factor).bitwiseAND(mask)
        return F.transform(F.array(product), lambda p: p.bitwiseXOR(F.call_function("shiftright", p, F.lit(7))).bitwiseXOR(F.call_function("shiftright", p, F.lit(15))))[0]

    def step(x: Column) -> Column:
        return F.aggregate(factors, x, scramble)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_WALK)), step(at), lambda x, _: F.when(x < n, x).otherwise(step(x)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, size)``.

    The targets share the sum of all sizes by weight.  One that would exceed ``max_passes`` times its source's
    size stops there, and what is left over is shared by the others in the same way.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on, so windows without a partition are small.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1).cast("double")
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c: F.coalesce(F.sum(c).over(filling), F.lit(0.0))
    level = (F.sum("source_size").over(every) - before("cap")) / (F.sum("weight").over(every) - before("weight"))
    return (
        totals.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(max_passes))
        .withColumn("level", level)
        .withColumn("full", F.col("cap") <= F.col("weight") * F.col("level"))
        .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(every))
        .select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * F.col("common")).alias("target"))
    )


def _slots(targets: DataFrame, seed: int) -> DataFrame:
    """``source, block, words, shard, slot`` of every output slot; the last slot of a source may be cut short."""
    size, length = F.col("source_size"), F.lit(BLOCK_WORDS)
    order = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        targets.where("source_size > 0")
        .withColumn("wanted", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(size / length))
        .withColumn("passes", F.floor(F.col("wanted") / size))
        .withColumn("rest", F.col("wanted") - F.col("passes") * size)
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / length))
        .withColumn("first", F.coalesce(F.sum("slots").over(order), F.lit(0)))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
        .where("slots > 0")
        .withColumn("full_blocks", F.greatest(F.col("blocks") - 1, F.lit(1)))
        .withColumn("block_mask", _mask(F.col("full_blocks")))
        .withColumn("slot_mask", _mask(F.col("all_slots")))
    )
    chunks = plan.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _SLOTS_PER_ROW)))).repartition("source", "chunk")
    start = F.col("chunk") * _SLOTS_PER_ROW
    numbered = chunks.withColumn("at", F.explode(F.sequence(start, F.least(start + _SLOTS_PER_ROW, F.col("slots")) - 1)))
    turn, last = F.col("at") % F.col("blocks"), F.col("blocks") - 1
    # The short block at a source's end comes last in every pass; the full ones are permuted.
    block = F.when(turn < last, permuted(turn, F.col("full_blocks"), F.col("block_mask"), seed)).otherwise(last)
    full = F.when(turn < last, length).otherwise(size - last * length)
    words = F.when(F.floor(F.col("at") / F.col("blocks")) < F.col("passes"), full).otherwise(F.least(full, F.col("rest") - turn * length))
    place = permuted(F.col("first") + F.col("at"), F.col("all_slots"), F.col("slot_mask"), seed + 1)
    return numbered.select("source", block.alias("block"), words.alias("words"), place.alias("place")).select(
        "source", "block", "words", F.floor(F.col("place") / SHARD_SLOTS).alias("shard"), (F.col("place") % SHARD_SLOTS).alias("slot")
    )


def _pieces(rows: DataFrame) -> DataFrame:
    """The part of each document in each block of its source: ``row_id, source, block, low, high, offset``.

    ``low`` and ``high`` count words from the start of the block, ``offset`` from the start of the document.
    """
    # About as many buckets for a source as documents in each of them.
    buckets = 1 << (max(1, rows.count()).bit_length() // 2)
    placed = rows.where("size > 0").select("row_id", "source", "size", "key", F.pmod("key", F.lit(buckets)).alias("bucket"))
    upto = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = placed.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sums = sums.select("source", "bucket", F.coalesce(F.sum("bucket_size").over(upto(Window.partitionBy("source").orderBy("bucket"))), F.lit(0)).alias("before"))
    inside = F.coalesce(F.sum("size").over(upto(Window.partitionBy("source", "bucket").orderBy("key", "row_id"))), F.lit(0))
    same = F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.bucket") == F.col("s.bucket"))
    starts = placed.withColumn("inside", inside).alias("p").join(sums.alias("s"), same).select("row_id", "p.source", "size", (F.col("before") + F.col("inside")).alias("start"))
    end = F.col("start") + F.col("size")
    cut = starts.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))
    base = F.col("block") * BLOCK_WORDS
    low = F.greatest("start", base)
    return cut.select("row_id", "source", "block", (low - base).alias("low"), (F.least(end, base + BLOCK_WORDS) - base).alias("high"), (low - F.col("start")).alias("offset"))


def taken_pieces(rows: DataFrame, targets: DataFrame, seed: int = 42) -> DataFrame:
    """Where the mix takes words: ``row_id, offset, n_words, shard, slot, low``, from ``rows(row_id, source, size, key)``.

    ``low`` orders the pieces within a slot.  The same rows give the same mix, whatever their partitions.
    """
    same = F.col("p.source").eqNullSafe(F.col("t.source")) & (F.col("p.block") == F.col("t.block"))
    n_words = F.least("high", "words") - F.col("low")
    # Read from a table, the slots have a known size; the plan that makes them starts from one row for each source.
    slots = write_table(_slots(targets, seed), new_output_dir(rows.sparkSession, "mix_slots"))
    joined = _pieces(rows).alias("p").join(slots.alias("t"), same)
    return joined.select("row_id", "offset", n_words.alias("n_words"), "shard", "slot", "low").where("n_words > 0")


def _sized(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("row_id"),
    )


def mix_report(docs: DataFrame, seed: int = 42) -> DataFrame:
    """Per row of ``docs(doc_id, text, source)``: ``doc_id, source, size, source_size, target, taken``.

    ``taken`` counts the words that the mix takes from the document, repeats included; never more than
    MAX_PASSES times ``size``.  Null, empty and blank texts have size 0 and give nothing.  A missing source is a
    source of its own; repeated rows are documents of their own.  Extra columns are ignored.
    """
    rows = write_table(_sized(docs), new_output_dir(docs.sparkSession, "mix_sizes"))
    targets = write_table(source_targets(rows), new_output_dir(docs.sparkSession, "mix_targets"))
    taken = taken_pieces(rows, targets, seed).groupBy("row_id").agg(F.sum("n_words").alias("taken"))
    same = F.col("r.source").eqNullSafe(F.col("t.source"))
    return (
        rows.join(taken, "row_id", "left").alias("r").join(targets.alias("t"), same)
        .select("doc_id", "r.source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mix_pieces(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The mixed texts with the columns of ``docs`` and those of PLACE, in the order of the latter, and ``ends``.

    Each row is the part of one document that fell into one slot, and ``ends`` tells whether the document ends with
    it.  White space goes with the word after it, at the end of a document with the word before, so the parts of a
    document in a row are its text.  ``n_chars``, where ``docs`` has it, counts the part.  Columns other than ``text``
    and ``n_chars`` come from the document; ones named like the new columns are replaced.
    """
    spark = docs.sparkSession
    numbered = write_table(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row_id")), new_output_dir(spark, "mix_docs"))
    sizes = numbered.select("row_id", F.col("doc.source").cast("string").alias("source"), word_count(F.col("doc.text")).alias("size"), F.xxhash64("doc.doc_id", "doc.text").alias("key"))
    rows = write_table(sizes, new_output_dir(spark, "mix_sizes"))
    pieces = taken_pieces(rows, write_table(source_targets(rows), new_output_dir(spark, "mix_targets")), seed)
    # A document has at most MAX_PASSES pieces for each of its own blocks.
    takes = pieces.groupBy("row_id").agg(F.collect_list(F.struct("shard", "slot", "low", "offset", "n_words")).alias("takes"))
    words = F.regexp_extract_all("doc.text", F.lit(rf"[{_SPACE}]*+[^{_SPACE}]++(?:[{_SPACE}]++\z)?"), F.lit(0))
    split = numbered.join(takes, "row_id").select("doc", "takes", words.alias("words"))

    def part(take: Column) -> Column:
        length = F.least(take["n_words"], F.size("words") - take["offset"]).cast("int")
        text = F.array_join(F.slice("words", (take["offset"] + 1).cast("int"), length), "")
        return F.struct(take["shard"], take["slot"], take["low"], text.alias("text"), (take["offset"] + length == F.size("words")).alias("ends"))

    parts = split.select("doc", F.explode(F.transform("takes", part)).alias("part"))
    made = {"text": F.col("part.text"), "n_chars": F.length("part.text")}
    columns = [made[c].cast(docs.schema[c].dataType).alias(c) if c in made else F.col("doc")[c].alias(c) for c in docs.columns if c not in (*PLACE, "ends")]
    keys = [f"part.{c}" for c in PLACE]
    return parts.repartitionByRange(*keys).sortWithinPartitions(*keys).select(*columns, *keys, "part.ends")


def mix_texts(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The rows of ``mix_pieces`` with the columns of ``docs`` alone."""
    return mix_pieces(docs, seed).select(*docs.columns)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of all sources to their weights takes."""
    return mix_report(spark.read.parquet(table_path(tables_dir, "documents")))
