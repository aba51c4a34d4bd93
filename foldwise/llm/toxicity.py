"""Toxicity by weak supervision: many fallible voters, a generative model of them, and a linear classifier.

Each voter looks for a family of words or a pattern and says yes or no.  How often every combination of votes
occurs over all documents is enough to fit a model of the hidden truth: how accurate each voter is, and
which voters err together.  Labels, where documents have them, fix what the hidden classes mean.  Its
posterior for each document then serves as the label of a logistic model over what the voters counted.

Besides fixed lexicons there are two learned ones: words that labelled toxic texts hold far more often than
others do.  They carry the insults of languages and groups that no fixed list knows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foldwise.llm.labels import held_out, learnable_labels
from foldwise.llm.memory import give_back
from foldwise.llm.words import SPACE, buffer_of, text_chunks, word_hashes, word_spans
from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path

#: One voter for each family of words.
LEXICON = {
    "fools": "idiot idiots moron morons imbecile fool fools cretin halfwit dimwit dumbass clown clowns loser losers",
    "scorn": "stupid pathetic worthless disgusting dumb useless brainless ridiculous despicable repulsive vile",
    "filth": "trash scum garbage filth vermin parasite parasites maggot maggots subhuman",
    "violence": "murder strangle stab exterminate lynch behead",
    "swearing": "fuck fucking fucker shit shitty bullshit bitch bastard asshole crap damn prick dickhead",
    "german": "idioten trottel dummkopf arschloch abschaum widerlich erbärmlich wertlos versager drecksack vollidiot",
    "french": "imbécile crétin connard connasse salaud ordure minable dégoûtant abruti merde débile",
    "spanish": "idiota imbécil estúpido estúpida basura asqueroso escoria patético perdedor payaso mierda",
}
#: Learned lexicons: words of labelled toxic texts only, and words that other texts hold now and then.
LEARNED = ["toxic texts only", "mostly toxic texts"]
PATTERNS = ["two different words", "four words or more", "two words within ten", "word after 'you'"]
LEXICONS = [*LEXICON, *LEARNED]
VOTERS = [*LEXICONS, *PATTERNS]
#: Labelled documents from which words are learned, and words kept, at most.
LABELLED_DOCS = 20_000
LEARNED_WORDS = 5_000
#: Least log-likelihood ratio (G) of a learned word; chance reaches it for about one word in a million.
LEAST_G = 24.0
_ADDRESS = ["you", "your", "youre"]
#: Bytes between words: everything in ASCII but letters and digits.
_GAP = SPACE.copy()
_GAP[[c for c in range(128) if not chr(c).isalnum()]] = True


def _texts_words(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of the batch: the hashes of all words, and where each text's words begin."""
    for chunk in text_chunks(batch):
        data, offsets = buffer_of(chunk.column("text"))
        starts, ends, first = word_spans(data, offsets, _GAP)
        yield word_hashes(data, starts, ends), first


def _hashes(words: list[str]) -> np.ndarray:
    return next(_texts_words(pa.RecordBatch.from_pydict({"text": [" ".join(words)]})))[0]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each word."""
    for batch in batches:
        words, toxic, done = [], [], 0
        for hashes, first in _texts_words(batch):
            for a, b in zip(first[:-1], first[1:]):
                words.append(np.unique(hashes[a:b]))
            toxic.append(np.repeat(batch.column("label")[done : done + len(first) - 1].to_numpy(), [len(w) for w in words[done:]]))
            done += len(first) - 1
        if words:
            found, at = np.unique(np.concatenate(words), return_inverse=True)
            label = np.concatenate(toxic)
            both = [pa.array(np.bincount(at, w, len(found)).astype(np.int64)) for w in (label, 1 - label)]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *both], ["word", "toxic", "clean"])


def learn_lexicons(docs: DataFrame, labels: DataFrame) -> list[np.ndarray]:
    """Hashes of the words of both learned lexicons, from ``labels(doc_id, label)`` of at most LABELLED_DOCS documents."""
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCS)
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return [np.zeros(0, np.uint64)] * 2
    # The sample is bounded, so sending it to every task is too.
    counts = docs.join(F.broadcast(sample), "doc_id").select("text", "label").mapInArrow(_word_counts, "word long, toxic long, clean long")
    share = sizes[1] / (sizes[0] + sizes[1])
    a, b = F.col("toxic"), F.col("clean")
    part = lambda n, p: F.when(n > 0, n * F.log(n / ((a + b) * p))).otherwise(0.0)
    words = (
        counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("g", 2 * (part(a, share) + part(b, 1 - share)))
        .where((F.col("g") >= LEAST_G) & (a > (a + b) * max(0.5, share)))
        .orderBy(F.desc("g"), "word").limit(LEARNED_WORDS).collect()
    )
    return [np.array([r.word for r in words if (r.clean == 0) == only], np.int64).view(np.uint64) for only in (True, False)]


def _votes(learned: list[np.ndarray], kept: str):
    """Per row: the column ``kept``, the voters that say yes as bits, and the words each lexicon found, up to 3.

    The text is a column, or a field of ``kept``.
    """
    fixed = [_hashes(words.split()) for words in LEXICON.values()]
    known = np.concatenate(fixed)
    lexicons = [*fixed, *(w[~np.isin(w, known)] for w in learned)]
    words = np.unique(np.concatenate(lexicons))
    family = np.array([np.isin(words, w) for w in lexicons])
    address = _hashes(_ADDRESS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes, found = [], []
            text = batch.column("text") if "text" in batch.schema.names else pc.struct_field(batch.column(kept), "text")
            for hashes, first in _texts_words(pa.RecordBatch.from_arrays([text], ["text"])):
                at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
                hits = np.flatnonzero(words[at] == hashes)
                word, row = at[hits], np.searchsorted(first, hits, "right") - 1
                spoken_to = (hits > first[row]) & np.isin(hashes[np.maximum(hits - 1, 0)], address)
                bounds = np.searchsorted(row, np.arange(len(first)))
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    if a == b:
                        votes.append(0)
                        found.append([])
                        continue
                    counts = family[:, word[a:b]].sum(axis=1)
                    patterns = [len(np.unique(word[a:b])) >= 2, b - a >= 4, (np.diff(hits[a:b]) <= 10).any(), spoken_to[a:b].any()]
                    says = np.concatenate([counts > 0, patterns])
                    votes.append(int(says @ (1 << np.arange(len(says)))))
                    found.append(np.minimum(counts, 3).tolist())
            yield pa.RecordBatch.from_arrays([batch.column(kept), pa.array(votes, pa.int32()), pa.array(found, pa.list_(pa.int32()))], [kept, "votes", "found"])
            give_back()

    return run


class LabelModel:
    """Hidden class with class-dependent voters; voters that err together form one group with joint rates."""

    def __init__(self, voters: int, dependence: float = 0.15, rounds: int = 200):
        self.voters, self.dependence, self.rounds = voters, dependence, rounds

    def _likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Per pattern and class: the product over groups of how often the class shows the group's votes."""
        out = np.ones((len(self.patterns), 2))
        for group in self.groups:
            codes = self.bits[:, group] @ (1 << np.arange(len(group)))
            for c in (0, 1):
                seen = np.bincount(codes, weights[:, c], 1 << len(group)) + 0.5 / (1 << len(group))
                out[:, c] *= (seen / seen.sum())[codes]
        return out

    def _expect(self, posterior: np.ndarray) -> np.ndarray:
        for _ in range(self.rounds):
            toxic = self.free * posterior + self.known[:, 1]
            clean = self.free * (1 - posterior) + self.known[:, 0]
            share = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
            both = self._likelihoods(np.stack([clean, toxic], axis=1)) * [1 - share, share]
            updated = both[:, 1] / both.sum(axis=1)
            if np.abs(updated - posterior).max() < 1e-6:
                return updated
            posterior = updated
        return posterior

    def fit(self, patterns: np.ndarray, free: np.ndarray, known: np.ndarray) -> LabelModel:
        """``free`` counts rows without a label by pattern, ``known`` those labelled 0 and 1."""
        self.patterns, self.free, self.known = patterns, free.astype(float), known.astype(float)
        self.bits = (patterns[:, None] >> np.arange(self.voters)) & 1
        self.groups = [[v] for v in range(self.voters)]
        start = np.where(patterns > 0, 0.9, 0.02)
        posterior = self._expect(start)
        self.correlations = self._correlations(posterior)
        for i, j in zip(*np.nonzero(np.triu(self.correlations > self.dependence, 1))):
            a, b = (next(g for g in self.groups if v in g) for v in (i, j))
            if a is not b:
                self.groups.remove(b)
                a += b
        self.posterior = self._expect(start)
        toxic = self.free * self.posterior + self.known[:, 1]
        clean = self.free * (1 - self.posterior) + self.known[:, 0]
        self.hit_rates = np.stack([(toxic @ self.bits) / max(1, toxic.sum()), (clean @ self.bits) / max(1, clean.sum())])
        return self

    def _correlations(self, posterior: np.ndarray) -> np.ndarray:
        """The larger of the two classes' correlations between each pair of voters."""
        found = []
        for w in (self.free * (1 - posterior) + self.known[:, 0], self.free * posterior + self.known[:, 1]):
            mean = w @ self.bits / max(1, w.sum())
            cov = (self.bits * w[:, None]).T @ self.bits / max(1, w.sum()) - np.outer(mean, mean)
            sd = np.sqrt(np.maximum(np.diag(cov), 1e-9))
            found.append(np.abs(cov) / np.outer(sd, sd))
        return np.maximum(*found)


def _features() -> list[Column]:
    """What the classifier sees of a row's ``votes`` and ``found``; a text without any hit has an empty ``found``."""
    found = [F.coalesce(F.get("found", F.lit(k)), F.lit(0)) for k in range(len(LEXICONS))]
    return [c.cast("double") for c in (*found, *(F.getbit("votes", F.lit(v)) for v in range(len(LEXICONS), len(VOTERS))))]


def _fit(docs: DataFrame, labels: DataFrame) -> tuple[list[np.ndarray], DataFrame, Column]:
    """The learned lexicons, the votes on every row of ``docs``, and the score as a column of votes."""
    # Tasks import this module too, and have no use for the classifier's library.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = learnable_labels(labels, "toxic")
    learned = learn_lexicons(source, known)
    voted = write_table(source.mapInArrow(_votes(learned, "doc_id"), "doc_id long, votes int, found array<int>"), new_output_dir(spark, "toxicity"))
    counts = voted.join(known, "doc_id", "left").groupBy("votes", "label").count().collect()
    patterns = np.array(sorted({r.votes for r in counts} | {0}))
    at = {p: i for i, p in enumerate(patterns.tolist())}
    seen = np.zeros((len(patterns), 3))
    for r in counts:
        seen[at[r.votes], 2 if r.label is None else r.label] += r["count"]
    model = LabelModel(len(VOTERS)).fit(patterns, seen[:, 2], seen[:, :2])

    truth = spark.createDataFrame([(int(p), float(q)) for p, q in zip(patterns, model.posterior)], "votes int, posterior double")
    shapes = voted.groupBy("votes", "found").agg(F.count("*").alias("n")).join(truth, "votes")
    shapes = write_table(shapes.select("n", "posterior", F.array(*_features()).alias("features")), new_output_dir(spark, "toxicity_shapes"))
    if shapes.isEmpty():
        return learned, voted, F.lit(0.0)
    shapes = shapes.withColumn("features", array_to_vector("features"))
    sides = [shapes.select("features", F.lit(float(y)).alias("label"), (F.col("n") * p).alias("weight")) for y, p in ((1, F.col("posterior")), (0, 1 - F.col("posterior")))]
    classifier = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=60).fit(sides[0].unionByName(sides[1]))
    margin = F.lit(float(classifier.intercept))
    for weight, feature in zip(classifier.coefficients.toArray().tolist(), _features()):
        margin = margin + F.lit(weight) * feature
    return learned, voted, 1 / (1 + F.exp(-margin))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, held_out, score, predicted``.

    ``score`` is the probability that the text is toxic, ``predicted`` is 1 where it reaches ``threshold``.
    ``labels(doc_id, toxic)`` are learned from only where their id is not held out; none are needed.  Null,
    empty and wordless texts get the score of a text without any hit.  Repeated rows are scored each; extra
    columns are ignored.
    """
    _, voted, score = _fit(docs, labels)
    return voted.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text is not scored as toxic.

    Every row is judged by its own text, so rows may repeat or lack an id; null, empty and wordless texts have
    no hit and stay.
    """
    learned, _, score = _fit(docs, labels)
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    schema = T.StructType([whole.schema["doc"], T.StructField("votes", T.IntegerType()), T.StructField("found", T.ArrayType(T.IntegerType()))])
    voted = whole.mapInArrow(_votes(learned, "doc"), schema)
    return voted.where(score < threshold).select("doc.*")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic every document is."""
    return toxicity_scores(spark.read.parquet(table_path(tables_dir, "documents")), spark.read.parquet(table_path(tables_dir, "labels")))
