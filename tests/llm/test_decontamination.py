import random

import numpy as np

from foldwise.llm.decontamination import benchmark_matches, greedy_tiles, without_benchmark

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def slow_tiles(item, doc, size):
    """Mark the longest unmarked common run again and again, looking at every pair of places."""
    marked, tiles = (set(), set()), []
    while True:
        best = None
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n < len(item) and j + n < len(doc) and item[i + n] == doc[j + n] and i + n not in marked[0] and j + n not in marked[1]:
                    n += 1
                if n >= size and (best is None or (-n, i, j) < best):
                    best = (-n, i, j)
        if best is None:
            return tiles
        n, i, j = best
        tiles.append((i, j, -n))
        marked[0].update(range(i, i - n))
        marked[1].update(range(j, j - n))


def test_tiles_equal_those_of_the_plain_search():
    rng = random.Random(2)
    for _ in range(60):
        item = [rng.choice("abc") for _ in range(rng.randrange(4, 30))]
        doc = [rng.choice("abc") for _ in range(20)] + item[10:] + ["x"] + item[:10] + [rng.choice("abc")] * 5
        places = [(i, j) for i in range(len(item) - 2) for j in range(len(doc) - 2) if item[i : i + 3] == doc[j : j + 3]]
        i, j = np.array(places or np.zeros((0, 2), int)).T if places else (np.zeros(0, int), np.zeros(0, int))
        if places:
            assert greedy_tiles(i, j, 3) == slow_tiles(item, doc, 3)


def test_finds_reordered_and_disguised_passages_only(rows):
    words = [f"q{i}" for i in range(30)]
    passage = " ".join(words)
    items = [(1, passage), (1, passage), (2, "what is it"), (3, None), (4, ""), (5, "..."), (None, "an item without any id at all")]
    filler = " ".join(f"f{i}" for i in range(4000))
    docs = [
        (10, f"{filler} {passage} {filler}"),
        (11, " ".join(words[15:]) + " and before that " + " ".join(words[:15])),
        (12, ", ".join(words).upper() + "!"),
        (13, " ".join(words[:20]) + " " + filler),
        (14, " ".join(w + " no" for w in words)),
        (15, "So, what is it?"), (16, "what it is"), (17, None), (18, ""), (19, "this is an item without any id at all."), (None, passage), (10, "nothing here"),
    ]
    got = benchmark_matches(rows([(*d, 0) for d in docs], DOCS + ", tiles int"), rows(items, ITEMS)).collect()
    assert sorted((r.doc_id or 0, r.item_id or 0) for r in got) == [(0, 1), (10, 1), (11, 1), (12, 1), (15, 2), (19, 0)]
    assert [(t.item_start, t.doc_start, t.words) for r in got if r.doc_id == 11 for t in r.tiles] == [(0, 18, 15), (15, 0, 15)]
    clean = without_benchmark(rows([(*d, 0) for d in docs], DOCS + ", tiles int"), rows(items, ITEMS))
    assert sorted((r.doc_id, len(r.text or "")) for r in clean.collect()) == sorted((d, len(t or "")) for d, t in docs if d in (13, 14, 16, 17, 18) or t == "nothing here")
    assert benchmark_matches(rows([], DOCS), rows(items, ITEMS)).collect() == benchmark_matches(rows(docs, DOCS), rows([], ITEMS)).collect() == []
