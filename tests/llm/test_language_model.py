import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from foldwise.llm import language_model as lm

DOCS = "doc_id long, text string, score double"


def _plain_scores(data, order):
    """The same model, counted word by word."""
    fold = {i: 9 if i is None else zlib.crc32(str(i).encode()) % 10 for i, _ in data}
    seen, part = Counter(), Counter()
    texts = []
    for i, text in data:
        words = ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "<end>"]
        texts.append((i, words))
        grams = [tuple(words[at - n + 1 : at + 1]) for n in range(1, order + 1) for at in range(n - 1, len(words))]
        if fold[i] != 0:
            seen.update(grams)
        if fold[i] == 1:
            part.update(grams)

    def size(counts):
        words = [c for g, c in counts.items() if len(g) == 1 and g != ("<start>",)]
        return sum(words), sum(g != ("<start>",) and len(g) == 1 and seen[g] > 0 for g in seen)

    def parts(words, at, counts):
        bucket, frequencies = 0, []
        for n in range(2, order + 1):
            context = counts[tuple(words[at - n + 1 : at])] if at >= n - 1 else 0
            frequencies.append(counts[tuple(words[at - n + 1 : at + 1])] / context if context else 0)
            bucket = bucket * lm.BUCKETS + min(lm.BUCKETS - 1, context.bit_length())
        tokens, distinct = size(counts)
        return bucket, frequencies, (counts[(words[at],)] + 0.1) / (tokens + 0.1 * (distinct + 1))

    rest = Counter(seen)
    rest.subtract(part)
    events = defaultdict(int)
    for i, words in texts:
        for at in range(1, len(words)) if fold[i] == 1 else ():
            bucket, frequencies, base = parts(words, at, rest)
            events[bucket, tuple(2 ** (round(4 * math.log2(f / base)) / 4) if f else 0 for f in frequencies)] += 1
    rows = list(events)
    weights = lm.mixture_weights(np.array([b for b, _ in rows], int), np.array([r for _, r in rows], float).reshape(-1, order - 1), np.array([events[r] for r in rows], float), order)
    out = []
    for i, words in texts:
        found = [parts(words, at, seen) for at in range(1, len(words))]
        score = sum(math.log10(weights[b] @ np.array([base, *fs])) for b, fs, base in found)
        out.append((i, fold[i] == 0, len(words) - 1, sum(seen[(w,)] > 0 for w in words[1:]), size(seen)[0], sum(math.log10(base) for *_, base in found), score))
    return out


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_a_plain_count(rows, order, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 400)
    monkeypatch.setattr(lm, "RANGE_GRAMS", 100)
    rng = random.Random(order)
    data = [(i, " ".join(rng.choice(["The", "cat", "sat", "on", "a", "mat", "über", "x" * i]) for _ in range(i % 17))) for i in range(150)]
    data += [(None, "the cat"), (5000, None), (5001, " \n"), (7, data[7][1]), (7, data[7][1]), (6000, "the cat sat " * 20_000)]
    got = lm.language_scores(rows([(*d, 0.5) for d in data], DOCS), order).collect()
    want = _plain_scores(data, order)
    key = lambda r: (r[0] is None, r[0] or 0, r[2])
    assert len(got) == len(want)
    for a, b in zip(sorted(map(tuple, got), key=key), sorted(want, key=key)):
        assert a[:5] == b[:5] and a[5:] == pytest.approx(b[5:], rel=1e-9)


def test_probabilities_of_all_next_words_sum_to_one():
    weights = lm.mixture_weights(np.array([lm.BUCKETS + 1, 3]), np.array([[0.0, 0.0], [4.0, 0.0]]), np.array([5.0, 2.0]), 3)
    assert np.allclose(weights.sum(axis=1), 1) and (weights[:, 0] > 0).all()
    assert (weights[: lm.BUCKETS, 1] == 0).all() and (weights[:: lm.BUCKETS, 2] == 0).all()


def test_learned_weights_are_the_likeliest():
    rng = np.random.default_rng(0)
    ratios = np.where(rng.random(500) < 0.4, 0, rng.exponential(3, 500))
    weight = lm.mixture_weights(np.full(500, 4), ratios[:, None], np.full(500, 100.0), 2)[4, 1]
    grid = np.linspace(0.001, 0.999, 999)
    best = grid[np.argmax([np.log(1 - g + g * ratios).sum() for g in grid])]
    assert abs(weight - best) < 0.005


def test_tables_without_text_or_training_documents(rows):
    assert lm.language_scores(rows([], DOCS)).collect() == []
    only_held_out = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    for text in (None, "", "some words"):
        (r,) = lm.language_scores(rows([(only_held_out, text, 0.0)], DOCS)).collect()
        assert r.held_out and (r.n_known, r.train_tokens, r.base_score, r.score) == (0, 0, 0, 0)
