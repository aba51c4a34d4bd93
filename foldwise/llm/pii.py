"""Personal data replaced by surrogates, with built-in DataFrame functions only.

Every distinct detected value gets one surrogate, drawn from a keyed hash, so all its mentions stay the same
person, card or address.  A name is detected by the title before it, and then replaced wherever the same text
mentions it again.  Surrogates keep the type and form of the value: digits stay digits in their places,
given names keep gender and script.  A draw that another value holds, or that is itself a detected value, is
repeated with the next number until all surrogates differ; later draws of names and addresses are longer, so the
supply never runs out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.session import new_output_dir, write_table
from foldwise.sources.tables import table_path

DEFAULT_SECRET = "change this key"

#: Draws after which values are taken to have no free surrogate; each draw settles most of those that wait.
MAX_DRAWS = 40

_FEMALE = "Mrs|Ms|Miss|Madam|Frau|Mme|Madame|Mlle|Señora|Sra|Госпожа|Κυρία"
_MALE = "Mr|Sir|Herr|Monsieur|Señor|Sr|Господин|Κύριος"
_TITLE = f"(?:{_FEMALE}|{_MALE}|Dr|Prof)\\.?"
_WORD = r"\p{Lu}\p{L}{1,30}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Every alternative begins at a boundary and has bounded parts, so long texts take time in proportion to their length.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}",
    "secret": r"(?<![\p{L}\p{N}])(?=[0-9]*+[a-fA-F])(?=[a-fA-F]*+[0-9])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    "ip": rf"(?<![\p{{L}}\p{{N}}.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\p{{L}}\p{{N}}]|\.\d)",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}+(])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\p{L}\p{N}])",
    "number": r"(?<![\p{L}\p{N}])(?:\d{3}-\d{2}-\d{4}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{13,19})(?![\p{L}\p{N}])",
    "given": rf"(?<!\p{{L}}){_TITLE} {_WORD}(?= {_WORD})",
    "surname": rf"(?=\p{{Lu}})(?<= )(?<=(?<!\p{{L}}){_TITLE} (?:{_WORD} )?){_WORD}",
}
ANY = "|".join(PATTERNS.values())
NAMES = f"{PATTERNS['given']}|{PATTERNS['surname']}"
#: Quick tests of which every text with a match passes one; most texts pass none.
HINTS = ["[0-9@]", rf"{_TITLE} \p{{Lu}}"]

GIVEN = {
    ("latin", "female"): "Anna Clara Elena Julia Laura Maria Nina Rosa Sara Sofia Vera Emma",
    ("latin", "male"): "Adam Bruno David Erik Hugo Ivan Leo Martin Oscar Paul Simon Victor",
    ("latin", "any"): "Alex Robin Kim Andrea Sascha Dominique Noel Charlie Jamie Morgan Sam Toni",
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга",
    ("cyrillic", "male"): "Андрей Борис Виктор Иван Леонид Максим Олег Павел",
    ("cyrillic", "any"): "Женя Саша Валя Слава",
    ("greek", "female"): "Άννα Ελένη Μαρία Σοφία",
    ("greek", "male"): "Γιώργος Νίκος Πέτρος Στέλιος",
    ("greek", "any"): "Αλέξη Φώτη",
}
SYLLABLES = {
    "latin": "ba de fi go la me ni po ra se ti vo ka lu mo zi",
    "cyrillic": "ба де фи го ла ме ни по ра се ти во ка лу мо зи",
    "greek": "βα δε φι γο λα με νι πο ρα σε τι βο κα λυ μο ζι",
}


def _kind(value: Column) -> Column:
    found = F.when(value.contains("@"), "email").when(value.rlike(rf"^{_TITLE} "), "given").when(value.rlike(r"^\p{L}+$"), "surname")
    found = found.when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "ip").when(value.rlike("^[0-9a-fA-F]{32,}$") & value.rlike("[a-fA-F]"), "secret")
    return found.when(value.rlike("^[A-Z]{2}"), "iban").when(value.rlike(r"^[+(]|^\d{3}[.-]\d{3}[.-]"), "phone").otherwise("number")


def _canonical(kind: Column, value: Column) -> Column:
    """The form that all mentions of a value share."""
    bare = F.when(kind.isin("email", "secret"), F.lower(value)).when(kind.isin("ip", "surname"), value)
    return bare.when(kind == "given", F.regexp_extract(value, rf"({_WORD})$", 1)).otherwise(F.regexp_replace(value, "[^A-Z0-9]", ""))


def _trait(kind: Column, value: Column) -> Column:
    """Gender and script of a name; nothing for other values."""
    gender = F.when(value.rlike(f"^(?:{_FEMALE})\\.? "), "female").when(value.rlike(f"^(?:{_MALE})\\.? "), "male").otherwise("any")
    name = F.regexp_extract(value, r"(\p{L}+)$", 1)
    script = F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").when(name.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    return F.when(kind == "given", F.concat_ws(" ", script, gender)).when(kind == "surname", script).otherwise("")


def _reshaped(shape: Column, digits: Column, letters: Column) -> Column:
    """``shape`` with its digits and letters replaced, in order, by those given; other characters stay."""

    def one(char: Column, at: Column) -> Column:
        return F.when(char.rlike(r"\d"), F.substring(digits, at + 1, F.lit(1))).when(char.rlike(r"\p{Lu}"), F.upper(F.substring(letters, at + 1, F.lit(1)))).when(
            char.rlike(r"\p{L}"), F.substring(letters, at + 1, F.lit(1))
        ).otherwise(char)

    return F.array_join(F.transform(F.split(shape, ""), one), "")


def _draw(secret: str, attempt: int) -> Column:
    """The surrogate, in canonical form, of ``kind, value, trait`` at a given attempt."""
    kind, value = F.col("kind"), F.col("value")
    seed = F.concat_ws("\x1f", F.lit(secret), kind, value, F.lit(str(attempt)), F.when(kind == "given", F.col("trait")))
    h = F.sha2(seed, 256)
    # A key may be longer than one hash.
    long = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(F.length(value) / 64).cast("int")), lambda i: F.sha2(F.concat(seed, i.cast("string")), 256)), "")
    digits, letters = F.translate(h, "abcdef", "012345"), F.translate(h, "0123456789abcdef", "aeioulmnrstbcdgp")

    def pick(words: str, at: int) -> Column:
        options = words.split()
        return F.element_at(F.array(*map(F.lit, options)), (F.conv(F.substring(h, at, 4), 16, 10).cast("int") % len(options) + 1).cast("int"))

    def syllables(script: str, count: int) -> Column:
        return F.concat(*[pick(SYLLABLES[script], 1 + 4 * (k % 15)) for k in range(count)])

    surname = F.lit(None).cast("string")
    given = F.lit(None).cast("string")
    for script in SYLLABLES:
        surname = F.when(F.col("trait") == script, F.initcap(syllables(script, 3 + attempt))).otherwise(surname)
    for (script, gender), names in GIVEN.items():
        name = F.concat(pick(names, 61), syllables(script, attempt)) if attempt else pick(names, 61)
        given = F.when(F.col("trait") == f"{script} {gender}", name).otherwise(given)
    octet = lambda at, n, low: (F.conv(F.substring(h, at, 4), 16, 10).cast("int") % n + low).cast("string")
    local = F.concat(_reshaped(F.regexp_extract(value, "^([^@]*)@", 1), digits, letters), F.substring(digits, 65 - min(attempt, 64), attempt) if attempt else F.lit(""))
    return (
        F.when(kind == "email", F.concat(local, F.lit("@example.org")))
        .when(kind == "given", given)
        .when(kind == "surname", surname)
        .when(kind == "ip", F.concat_ws(".", octet(1, 223, 1), octet(5, 256, 0), octet(9, 256, 0), octet(13, 256, 0)))
        .when(kind == "secret", F.substring(long, F.lit(1), F.length(value)))
        .when(kind == "iban", F.concat(F.substring(value, 1, 2), _reshaped(F.expr("substring(value, 3)"), digits, letters)))
        .otherwise(F.concat(F.substring(value, 1, 1), F.substring(digits, F.lit(2), F.length(value) - 1)))
    )


def surrogate_table(values: DataFrame, secret: str) -> DataFrame:
    """``kind, value, trait, surrogate`` for distinct ``kind, value, trait``; all surrogates differ and none is a value."""
    folder = new_output_dir(values.sparkSession, "surrogates")
    values = write_table(values.distinct(), f"{folder}/values")
    taken = values.select("kind", F.col("value").alias("surrogate")).distinct()
    waiting, done, attempt = values, None, 0
    while done is None or not waiting.isEmpty():
        if attempt > MAX_DRAWS:
            raise RuntimeError("values of one form fill nearly all of their range, so no free surrogates are left")
        rank = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("value", "trait"))
        drawn = waiting.withColumn("surrogate", _draw(secret, attempt)).withColumn("rank", rank)
        free = drawn.join(taken.withColumn("held", F.lit(True)), ["kind", "surrogate"], "left").withColumn("free", F.col("held").isNull() & (F.col("rank") == 1))
        settled = write_table(free.select("kind", "value", "trait", "surrogate", "free"), f"{folder}/draw={attempt}")
        won = settled.where("free").select("kind", "value", "trait", "surrogate")
        waiting = settled.where("not free").select("kind", "value", "trait")
        taken = taken.unionByName(won.select("kind", "surrogate"))
        done = won if done is None else done.unionByName(won)
        attempt += 1
    return done


def _replacement() -> Column:
    """A mention in its own form, with what its surrogate says."""
    value, new, kind = F.col("mention"), F.col("surrogate"), F.col("kind")
    spread = F.transform(
        F.split(value, ""),
        lambda c, i: F.when(c.rlike("[A-Z0-9]"), F.substring(new, F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^A-Z0-9]", "")), F.lit(1))).otherwise(c),
    )
    # Letters of a key take the case of the mention's next letter, found past its end from its start on.
    cased = F.transform(F.split(new, ""), lambda c, i: F.when(F.concat(F.substring(value, i + 1, F.length(value)), value).rlike("^[0-9]*[A-F]"), F.upper(c)).otherwise(c))
    replaced = F.when(kind == "given", F.concat(F.regexp_extract(value, rf"^({_TITLE} )?", 0), new)).when(kind == "secret", F.array_join(cased, ""))
    return replaced.when(kind.isin("iban", "phone", "number"), F.array_join(spread, "")).otherwise(new)


def with_surrogates(docs: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_replaced``, the number of replaced mentions.

    Found are e-mail and IP addresses, phone, card, account and social-security numbers, secret keys, and names
    after a title, with all other mentions of those names in the same text.  A given name that has a gender
    somewhere in a text has it in all of it; the same name of the other gender is another person's.  The same ``secret`` gives the same surrogates for the same table.  Null and empty texts stay
    as they are; rows may repeat; all other columns are kept.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c != "n_replaced"]
    source = docs.select(*columns)
    text = F.col("text")
    key = F.xxhash64("text")
    hint = F.coalesce(text.rlike(HINTS[0]) | text.rlike(HINTS[1]), F.lit(False))
    titled = F.when(text.rlike(HINTS[1]), F.regexp_extract_all("text", F.lit(NAMES), F.lit(0))).otherwise(F.array().cast("array<string>"))
    bare = F.array_join(F.array_distinct(F.transform("titled", lambda n: F.regexp_extract(n, rf"({_WORD})$", 1))), "|")
    pattern = F.when(F.size("titled") > 0, F.concat(F.lit(ANY + r"|(?<!\p{L})(?:"), bare, F.lit(r")(?!\p{L})"))).otherwise(F.lit(ANY))
    found = source.where(hint).select(F.struct(*columns).alias("doc"), key.alias("key"), titled.alias("titled")).withColumn("pattern", pattern)
    found = found.withColumn("mentions", F.regexp_extract_all("doc.text", "pattern", F.lit(0)))
    found = write_table(found, new_output_dir(spark, "personal_data"))
    # Equal texts hold equal mentions, so one row for each text is enough from here on.
    names = found.select("key", F.posexplode("titled").alias("at", "mention")).distinct().withColumn("kind", _kind(F.col("mention")))
    names = names.withColumn("value", _canonical(F.col("kind"), F.col("mention"))).withColumn("trait", _trait(F.col("kind"), F.col("mention")))
    # What a name is in a text: as first mentioned, but with a gender where any mention tells one.
    names = names.groupBy("key", "value").agg(F.min_by(F.struct("kind", "trait"), F.struct(F.col("trait").endswith("any"), F.col("at"))).alias("name"))
    mentions = found.select("key", F.posexplode("mentions").alias("at", "mention")).distinct().withColumn("kind", _kind(F.col("mention")))
    mentions = mentions.withColumn("value", _canonical(F.col("kind"), F.col("mention"))).withColumn("trait", _trait(F.col("kind"), F.col("mention")))
    vague = F.col("name").isNotNull() & ((F.col("kind") == "surname") | F.col("trait").endswith("any"))
    mentions = mentions.join(names, ["key", "value"], "left").select(
        "key", "at", "mention", "value", *[F.when(vague, F.col("name")[c]).otherwise(F.col(c)).alias(c) for c in ("kind", "trait")]
    )
    mentions = write_table(mentions, new_output_dir(spark, "personal_mentions"))
    surrogates = surrogate_table(mentions.select("kind", "value", "trait"), secret)
    new = mentions.join(surrogates, ["kind", "value", "trait"]).select("key", F.struct("at", _replacement().alias("new")).alias("part"))
    new = new.groupBy("key").agg(F.transform(F.sort_array(F.collect_list("part")), lambda p: p["new"]).alias("new"))
    gaps = F.split("doc.text", F.col("pattern"), -1)
    rebuilt = F.array_join(F.flatten(F.zip_with(gaps, F.col("new"), lambda g, n: F.array(g, F.coalesce(n, F.lit(""))))), "")
    rebuilt = F.when(F.size("mentions") > 0, rebuilt).otherwise(F.col("doc.text"))
    replaced = found.join(new, "key", "left").select(*[rebuilt.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns], F.size("mentions").alias("n_replaced"))
    return replaced.unionByName(source.where(~hint).withColumn("n_replaced", F.lit(0)))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    return with_surrogates(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
