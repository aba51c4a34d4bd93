"""Growth of everything below one tree node whose rows fit in a task.

The rules are those of ``foldwise.operators.tree``.  All nodes of a level are split together:
for each feature the rows are put in order of node and value, and running label counts
give every candidate threshold its two sides.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Ships the module's functions with each task, as workers may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def impurity(counts: np.ndarray, n: np.ndarray, criterion: str) -> np.ndarray:
    """Impurity of many sides; ``counts`` has one row per class."""
    with np.errstate(divide="ignore", invalid="ignore"):
        share = counts / n
        terms = share * share if criterion == "gini" else np.where(counts > 0, share * np.log2(share), 0.0)
    out = np.full(len(n), 1.0 if criterion == "gini" else 0.0)
    for term in terms:
        out = out - term
    return np.where(n > 0, out, 0.0)


def _best_of_feature(v, node, label, w, totals, own, min_leaf, params):
    """(gain, threshold) of each node's best split on one feature; its rows come in order of node and value."""
    last = np.append(node[1:] != node[:-1], True)
    ends = np.flatnonzero(last | np.append(v[1:] != v[:-1], True))
    at = node[ends]
    left = np.stack([np.cumsum(np.where(label == c, w, 0))[ends] for c in range(len(totals))])
    left = left - (np.cumsum(totals, axis=1) - totals)[:, at]
    right = totals[:, at] - left
    n_left, n_right = left.sum(axis=0), right.sum(axis=0)
    after = v[np.minimum(ends + 1, len(v) - 1)]
    legal = (n_left >= max(min_leaf, 1)) & (n_right >= max(min_leaf, 1)) & (v[ends] > -np.inf)
    at, left, right, n_left, n_right = at[legal], left[:, legal], right[:, legal], n_left[legal], n_right[legal]
    threshold = ((v[ends] + after) / 2 if params.candidates == "midpoint" else v[ends])[legal]
    n = (n_left + n_right).astype(float)
    gain = own[at] - n_left / n * impurity(left, n_left, params.criterion) - n_right / n * impurity(right, n_right, params.criterion)
    gain = np.round(gain, params.gain_digits) + 0.0
    best = np.full(len(own), -np.inf)
    np.maximum.at(best, at, gain)
    first = np.flatnonzero(gain == best[at])[::-1]
    found = np.full(len(own), np.nan)
    found[at[first]] = threshold[first]
    return best, found


def grow_below(x: np.ndarray, label: np.ndarray, w: np.ndarray, ids: np.ndarray, classes: list[int], min_leaf: int, depth: int, params) -> dict[str, list]:
    """Columns of the node table for the node that holds these rows and all below it; paths start at that node."""
    label = np.searchsorted(classes, label)
    x = np.where(np.isnan(x), -np.inf, x)  # missing values come first, and no threshold is drawn at them
    orders = [np.argsort(column, kind="stable") for column in x.T]
    node, paths, k = np.zeros(len(x), np.int64), [""], len(classes)
    names = ["path", "depth", "is_leaf", "feature", "threshold", "gain", "n_rows", "impurity", "label", "n_classes", "class_counts"]
    out = {name: [] for name in names}
    while paths:
        m = len(paths)
        totals = np.bincount(node * k + label, w, m * k).astype(np.int64).reshape(m, k).T
        n = totals.sum(axis=0)
        own = impurity(totals, n, params.criterion)
        tie = np.repeat(np.array(classes, np.int64)[:, None], m, axis=1)
        if params.majority_tie != "label":
            tie = np.full((k, m), np.iinfo(np.int64).max)
            np.minimum.at(tie, (label, node), ids)
        most = totals == totals.max(axis=0)
        majority = np.where(most, tie, np.iinfo(np.int64).max).argmin(axis=0)
        n_classes = (totals > 0).sum(axis=0)
        grows = (n_classes > 1) & (n >= max(params.min_split, 2 * min_leaf))
        if params.max_depth is not None and depth >= params.max_depth:
            grows[:] = False
        gain, feature, threshold = np.full(m, -np.inf), np.zeros(m, np.int64), np.full(m, np.nan)
        small = node.astype(np.uint16) if m < 1 << 16 else node  # short numbers are sorted in linear time
        for f, order in enumerate(orders if grows.any() else []):
            order = order[np.argsort(small[order], kind="stable")]
            better, where = _best_of_feature(x[order, f], node[order], label[order], w[order], totals, own, min_leaf, params)
            wins = grows & (better > gain)
            gain[wins], feature[wins], threshold[wins] = better[wins], f, where[wins]
        split = gain > -np.inf
        out["path"] += paths
        out["depth"] += [depth] * m
        out["is_leaf"] += (~split).tolist()
        for name, values in (("feature", feature), ("threshold", threshold), ("gain", gain)):
            out[name] += [v if s else None for v, s in zip(values.tolist(), split.tolist())]
        out["n_rows"] += n.tolist()
        out["impurity"] += own.tolist()
        out["label"] += [classes[i] for i in majority.tolist()]
        out["n_classes"] += n_classes.tolist()
        out["class_counts"] += totals.T.tolist()

        child = 2 * (np.cumsum(split) - 1)
        value = x[np.arange(len(x)), feature[node]]
        goes_left = (value <= threshold[node]) & (value > -np.inf)
        stays = split[node]
        place = np.cumsum(stays) - 1
        orders = [place[order[stays[order]]] for order in orders]
        node = (child[node] + ~goes_left)[stays]
        x, label, w, ids = x[stays], label[stays], w[stays], ids[stays]
        paths = [path + side for path, s in zip(paths, split.tolist()) if s for side in "LR"]
        depth += 1
    return out
