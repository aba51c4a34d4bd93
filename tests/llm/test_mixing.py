from collections import Counter

import pytest
from pyspark.sql import functions as F

from foldwise.llm import mixing

DOCS = "doc_id long, text string, source string, n_chars long"


def expected_targets(sizes):
    """Share by weight, cap at three times the size, share the excess again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), {}
    while True:
        open_names = [s for s in names if s not in capped]
        left, shares = total - sum(capped.values()), sum(weight[s] for s in open_names)
        target = {s: left * weight[s] / shares for s in open_names}
        above = [s for s in open_names if target[s] > 3 * sizes[s]]
        if not above:
            return target | capped
        capped |= {s: 3 * sizes[s] for s in above}


def documents():
    data, i = [], 0
    for source, count, words in [("a", 3, 40), ("b", 200, 90), ("Z", 60, 30), (None, 30, 700), ("é", 10, 5), ("empty", 2, 0), ("long", 1, 9000)]:
        for _ in range(count):
            data.append((i, " ".join(f"{source}{i}.{k}" for k in range(words)), source, -1))
            i += 1
    return data + [(i, None, "b", None), (0, data[0][1], "a", -1), (None, " lone\n word ", "b", 0)]


def test_takes_meet_targets_and_no_document_exceeds_three_times_its_size(rows):
    data = documents()
    got = mixing.mix_report(rows(data, DOCS).repartition(7)).collect()
    assert len(got) == len(data)
    sizes, taken = Counter(), Counter()
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    targets = expected_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
    assert all(abs(taken[s] - targets[s]) <= 0.5 + 1e-6 for s in sizes)
    again = mixing.mix_report(rows(data[::-1], DOCS).coalesce(1)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_texts_hold_the_words_that_the_report_counts(rows):
    data = documents()
    frame = rows(data, DOCS)
    report = Counter()
    for r in mixing.mix_report(frame).collect():
        report[r.doc_id] += r.taken
    mixed = mixing.mix_texts(frame)
    assert mixed.columns == frame.columns
    texts, words = {}, Counter()
    for d, t, _, _ in data:
        texts.setdefault(d, t or "")
    for r in mixed.collect():
        assert r.text.strip() in texts[r.doc_id] and r.n_chars == len(r.text)
        words[r.doc_id] += len(r.text.split())
    assert words == +report


@pytest.mark.parametrize("n", [1, 2, 3, 64, 1000])
def test_permutation_visits_every_position_once(spark, n):
    got = [r[0] for r in spark.range(n).withColumn("n", F.lit(n).cast("long")).select(mixing.permuted(F.col("id"), F.col("n"), mixing._mask(F.col("n")), 7)).collect()]
    assert sorted(got) == list(range(n)) and (n < 64 or sum(abs(a - b) == 1 for a, b in zip(got, got[1:])) < n / 10)


def test_shards_mix_all_sources(rows, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 4)
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 64)
    sized = rows([(i, s, 400, i * 7919) for i, s in enumerate(["a", "b", "c"] * 8)], "row_id long, source string, size long, key long")
    pieces = mixing.taken_pieces(sized, mixing.source_targets(sized)).join(sized, "row_id")
    for shard, counts in pieces.groupBy("shard").pivot("source").agg(F.countDistinct("slot")).orderBy("shard").toPandas().set_index("shard").iterrows():
        if shard < 37:
            assert counts.sum() == 64 and abs(counts["a"] - 40) < 18 and abs(counts["c"] - 8) < 12


def test_empty_table(rows):
    assert mixing.mix_report(rows([], DOCS)).collect() == [] and mixing.mix_texts(rows([], DOCS)).collect() == []
    assert [r.taken for r in mixing.mix_report(rows([(1, None, None, None), (2, " ", "a", 1)], DOCS)).collect()] == [0, 0]
