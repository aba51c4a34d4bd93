import itertools
import random
import re

import numpy as np

from foldwise.llm.components import connected_components
from foldwise.llm.minhash_dedup import banding, near_duplicates, super_minhash
from foldwise.llm.vector_dedup import linked_vectors
from foldwise.llm.words import documents_words, shingle_hashes

DOCS = "doc_id long, text string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    n = min(5, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def components(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            if (found[a], found[b]) != (low, low):
                found[a] = found[b] = low
                changed = True
    return found


def brute_force(texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    linked = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(sets, linked).items()}


def test_matches_all_pairs_comparison(rows, monkeypatch):
    monkeypatch.setattr("foldwise.llm.minhash_dedup.PART_MEMBERS", 3)
    rng = random.Random(4)
    texts = {}
    for group in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([30, 120, 400]))]
        for copy in range(10):
            words = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
                words[rng.randrange(len(words))] = "changed"
            texts[group * 10 + copy] = rng.choice([" ", "\n", "\t "]).join(words)
    texts |= {200: None, 201: "", 202: " \n", 203: "One two", 204: "one  TWO", 205: "one two three", 206: "Ä b c d e", 207: "ä b c d e", 208: "x y z"}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows(list(texts.items()), DOCS)).collect()}
    assert got == brute_force(texts)


def test_far_ends_of_a_chain_share_a_group_though_not_linked(rows):
    words = [f"w{i}" for i in range(300)]
    texts = {k: " ".join(words[12 * k : 12 * k + 200]) for k in range(6)}
    got = {r.doc_id: r.component_id for r in near_duplicates(rows(list(texts.items()), DOCS)).collect()}
    assert got == {i: c for i, (_, c) in brute_force(texts).items()} == dict.fromkeys(range(6), 0)


def test_bands_find_pairs_at_every_limit():
    assert banding(85) == (32, 8)
    for percent in (5, 30, 50, 80, 85, 95, 100):
        bands, rows = banding(percent)
        assert bands * rows <= 256 and (1 - min(percent / 100, 0.99) ** rows) ** bands <= 4e-5


def test_the_corpus_keeps_one_of_two_texts_that_share_four_fifths(spark, rows):
    import corpus_pipeline

    words = [f"w{i}" for i in range(204)]
    # 200 shingles each: 180 common ones of 220 make 0.82, 160 of 240 make 0.67.
    texts = {1: words, 2: words[20:] + [f"x{i}" for i in range(20)], 3: [f"y{i}" for i in range(60)] + words[60:]}
    got = corpus_pipeline.drop_near_duplicates(spark, rows([(i, " ".join(t)) for i, t in texts.items()], DOCS), "")
    assert sorted(r.doc_id for r in got.collect()) == [1, 3]


def test_repeated_rows_missing_ids_and_extra_columns(rows):
    data = [(3, "a b c d e f", 1), (3, "a b c d e f", 2), (9, "A b c d e f", 3), (None, "a b c d e f", 4), (None, "alone here", 5), (None, None, 6)]
    got = near_duplicates(rows(data, DOCS + ", bands int")).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == sorted(
        [(3, 3, True), (3, 3, True), (9, 3, False), (None, 3, False), (None, None, True), (None, None, True)], key=str
    )
    assert near_duplicates(rows([], DOCS)).collect() == []


def test_signatures_estimate_similarity_with_less_spread_than_minhash():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(40):
        x = rng.integers(0, 2**63, 600, dtype=np.uint64)
        a, b = super_minhash([x[:400], x[200:]])
        errors.append(np.mean(a == b) - 1 / 3)
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < (2 / 9 / 256) ** 0.5
    assert np.isinf(super_minhash([np.zeros(0, np.uint64)])).all()


def test_word_hashes_do_not_depend_on_the_place_in_the_buffer():
    import pyarrow as pa

    texts = ["alpha beta", "", None, "beta\talpha ", "x" * 3_000_000 + " beta"]
    words = list(documents_words(pa.RecordBatch.from_pydict({"text": texts})))
    assert [len(w) for w in words] == [2, 0, 0, 2, 2]
    assert words[0].tolist() == words[3][::-1].tolist() and words[4][1] == words[0][1]
    assert len(shingle_hashes(words[0], 5)) == 1


def test_components_of_chains_stars_and_loops(rows):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(5, 5), (None, 3), (201, 200), (200, 201)]
    got = {r.node: r.component_id for r in connected_components(rows(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 60)} | {200: 200, 201: 200}
    assert connected_components(rows([(1, 1)], "a long, b long")).collect() == []


def test_vectors_match_all_pairs_comparison(rows):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 24))
    data = []
    for i in range(600):
        v = centres[i % 30] + rng.standard_normal(24) * (0.13 if i % 3 else 0.02)
        data.append((i, [float(x) for x in v], i % 2 if i % 11 else None))
    data += [(1000, None, 1), (1001, [0.0] * 24, 1), (1002, [float("nan")] * 24, 1), (1003, [None] + data[1][1][1:], 1), (1004, data[1][1], 1), (1005, data[1][1][:5], 1), (1006, [], 1)]
    sound = {i: (np.array(v) / np.linalg.norm(v), lab) for i, v, lab in data if i < 1000 or i == 1004 if lab is not None}
    linked = [(a, b) for a, b in itertools.combinations(sound, 2) if sound[a][1] == sound[b][1] and sound[a][0] @ sound[b][0] >= 0.98]
    group = components([r[0] for r in data], linked)
    got = linked_vectors(rows(data, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (sum(i in p for p in linked), group[i]) for i in group}
    assert all(r.kept == (r.vec_id == r.component_id) for r in got) and len(linked) > 1000


def test_repeated_and_unnamed_vectors(rows):
    v = [1.0, 2.0, 3.0]
    got = linked_vectors(rows([(1, v, 0), (1, v, 0), (2, v, 0), (None, v, 0)], "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id, r.kept) for r in got), key=str) == sorted(
        [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True)], key=str
    )
    assert linked_vectors(rows([], "vec_id long, embedding array<double>, label int")).collect() == []
