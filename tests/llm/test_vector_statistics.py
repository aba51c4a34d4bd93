import hashlib
import itertools

import numpy as np
import pytest

from foldwise.llm.vector_codes import FlatBlocks, compressed_vectors, hilbert_order
from foldwise.llm.whitening import cross_products, whitened_vectors

VECTORS = "vec_id long, embedding array<float>, label int, error string"
UNUSABLE = [(900, None, 1, "x"), (901, [0.5, None] * 16, 1, "x"), (902, [float("nan")] * 32, None, "x"), (903, [float("inf")] * 32, 2, "x")]


def _vectors(n=300, dims=32, seed=0):
    """Random vectors with repeats, a repeated id, a missing id, one of zeros and a short one."""
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 0.2, (n, dims)).astype(np.float32)
    x[n // 2 : n // 2 + 40] = x[0]
    x[n - 3] = 0
    x[n - 4, dims // 2 :] = 0
    ids = [None if i == n - 1 else 5 if i == n - 2 else i for i in range(n)]
    data = [(k, v.tolist()[: dims // 2] if i == n - 4 else v.tolist(), [None, 0, 1, 1][i % 4], "x") for i, (k, v) in enumerate(zip(ids, x))]
    return x.astype(float), ids, data


@pytest.mark.parametrize("high", [2, 1000, 1 << 40])
def test_shared_bits_give_exact_cross_products(high):
    x = np.random.default_rng(1).integers(0, high, (133, 5))
    want = [[sum(int(a) * int(b) for a, b in zip(x[:, i], x[:, j])) for j in range(5)] for i in range(5)]
    assert (np.triu(cross_products(x)) == np.triu(np.array(want, object))).all()


def test_whitened_components_equal_a_direct_computation(rows):
    data, ids, table = _vectors()
    x = np.floor(1024 * data).astype(np.int64) + 100_000
    n = len(x)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = whitened_vectors(rows(table + UNUSABLE, VECTORS)).toPandas()
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    deviations = dict(zip(ids, ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)))
    for c in range(8):
        one = got[got.component == c + 1]
        assert np.allclose(one.explained, values[::-1][c] / values.sum())
        unique = one[one.vec_id.notna() & (one.vec_id != 5)].set_index("vec_id")
        mine = unique.whitened.to_numpy()
        there = want[unique.index.astype(int), c]
        assert np.allclose(mine, there * np.sign(mine @ there))
        assert all(deviations[int(i)] == d for i, d in unique.deviation.items())


def test_whitening_without_variance(rows):
    assert whitened_vectors(rows(UNUSABLE, VECTORS)).collect() == []
    got = whitened_vectors(rows([(1, [0.5, 1.0], 0, "x"), (2, [0.5, 2.0], 0, "x"), (3, [0.5, 2.0], 0, "x")], VECTORS)).collect()
    assert [r.whitened is None for r in got] == [r.component == 2 for r in got] and len(got) == 6
    assert all(r.whitened is None and r.deviation == 0 for r in whitened_vectors(rows([(1, [3e38, -3e38], 0, "x")], VECTORS)).collect())


def test_codes_equal_a_comparison_with_every_entry(rows):
    data, ids, table = _vectors()
    order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, table[i][1]))
    x = np.floor(256 * data).astype(np.int64)[order].reshape(len(ids), 16, 2)
    books = x[:64].transpose(1, 0, 2).copy()
    for last in (False, False, True):
        distance = ((x[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = distance.argmin(axis=2)
        for p, e in itertools.product(range(16), range(64)) if not last else ():
            if (nearest[:, p] == e).any():
                books[p, e] = x[nearest[:, p] == e, p].sum(axis=0) // (nearest[:, p] == e).sum()
    errors = distance.min(axis=2).sum(axis=1)
    labels = [table[i][2] for i in order]
    per_label = {k: sum(e for e, other in zip(errors, labels) if other == k) for k in set(labels)}
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    want = sorted((str(ids[i]), bytes(c.astype(np.uint8)).hex(), e, per_label[k], digest) for i, c, e, k in zip(order, nearest, errors, labels))
    assert sorted((str(r[0]), *r[1:]) for r in compressed_vectors(rows(table + UNUSABLE, VECTORS)).collect()) == want


def test_few_empty_and_very_large_vectors(rows):
    assert compressed_vectors(rows(UNUSABLE, VECTORS)).collect() == []
    got = compressed_vectors(rows([(2, [], 1, "x"), (1, [3e38] * 5, 1, "x")], VECTORS)).collect()
    assert {r.vec_id: r.code for r in got} == {1: "00" * 16, 2: "01" * 5 + "00" * 11} and {r.error for r in got} == {0}


def test_hilbert_order_moves_one_step_at_a_time():
    for dims, side in ((2, 16), (3, 8), (4, 4)):
        cells = np.array(list(itertools.product(range(side), repeat=dims)))
        steps = np.abs(np.diff(cells[hilbert_order(cells)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_short_lists_hold_every_nearest_entry():
    rng = np.random.default_rng(2)
    x, entries = rng.integers(-9, 9, (500, 4)), rng.integers(-9, 9, (64, 4))
    blocks = FlatBlocks.build(x)
    listed = blocks.shortlists(entries)
    distance = ((blocks.points[:, None] - entries) ** 2).sum(axis=2)
    i, j = np.nonzero(distance == distance.min(axis=1, keepdims=True))
    assert listed[i // 32, j].all() and not listed.all()
