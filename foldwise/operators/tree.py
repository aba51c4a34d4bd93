"""Binary classification trees grown level by level on Spark.

Rows enter as *profiles*: (tree_id, x, label, w, min_id) where ``x`` is an array of
numeric features, ``w`` a row weight and ``min_id`` the smallest row id behind the
profile (used to break majority ties toward the label seen first).  Identical rows are
collapsed into one weighted profile before growth, so categorical tables grow trees
on a few thousand profiles however many rows they have, and many trees (folds,
configurations, leave-one-out variants, clinics) grow together in the same jobs
because the node is part of every grouping key.  A row that trains several trees is kept
once: it names its trees in an array, and while they grow it carries the number of its
current node in each tree that is not finished with it.

At each level:

* one aggregation counts labels per node (size, impurity, majority label);
* one aggregation builds per (node, feature, value) label counts, and a running sum
  over the distinct values of each (node, feature) gives the left/right counts of
  every candidate threshold at once; on large tables it runs within value ranges first;
* the best split per node is a ``min`` over a (−gain, feature, threshold) struct
  (gains rounded to 12 places, so summation order never decides a tie);
* rows swap the numbers of split nodes for those of the children they fall into.

A node with few rows left is not worth a job a level: its rows meet in one task, which grows everything
below it by the same rules (``foldwise.operators.subtree``).

Rows of finished nodes leave the active set.  The node table is a DataFrame keyed by
(tree_id, path), ``path`` being the L/R moves from the root ('' is the root); in that
string order, nodes appear depth first, left before right.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.subtree import grow_below
from foldwise.session import cut_lineage, persist

# Ships the module's functions with each task, as workers may not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Node tables up to this size are sent to every task; larger ones are joined.
BROADCAST_ROWS = 1_000_000
#: Distinct values of a feature that one task adds up; larger tables are cut into value ranges.
RANGE_ROWS = 2_000_000
MAX_RANGES = 1_000
#: A node whose rows hold at most this many feature values is grown to its leaves by one task.
TASK_VALUES = 1_000_000
NODE_COLUMNS = [
    "tree_id",
    "path",
    "depth",
    "is_leaf",
    "feature",
    "threshold",
    "gain",
    "n_rows",
    "impurity",
    "label",
    "n_classes",
    "class_counts",
]


@dataclass(frozen=True)
class TreeParams:
    criterion: str = "entropy"  # or "gini"
    candidates: str = "observed"  # threshold at each observed value, or "midpoint" between neighbours
    max_depth: int | None = None
    min_leaf: int = 1
    min_split: int = 2
    majority_tie: str = "min_id"  # smallest row id first, or "label": smaller label first
    gain_digits: int = 12


def profiles(
    df: DataFrame,
    tree_col: Column | str,
    features: Sequence[str],
    label: str,
    id_col: str,
) -> DataFrame:
    """Collapse rows into weighted profiles (tree_id, x, label, w, min_id)."""
    return _collapse(df, "tree_id", tree_col, features, label, id_col)


def shared_profiles(df: DataFrame, trees: Column | str, features: Sequence[str], label: str, id_col: str) -> DataFrame:
    """Profiles (trees, x, label, w, min_id) of rows that train several trees each.

    ``trees`` is an array of (tree_id, min_leaf) structs, see ``tree_list``.  Each tree has its own
    minimum leaf size, so trees of a leaf-size grid grow together; it overrides the parameter.
    """
    return _collapse(df, "trees", trees, features, label, id_col)


def tree_list(trees: Sequence[tuple[str, int]]) -> Column:
    """The array that names (tree_id, min_leaf) trees in ``shared_profiles``."""
    return F.array(*[F.struct(F.lit(t).alias("tree_id"), F.lit(leaf).cast("int").alias("min_leaf")) for t, leaf in trees])


def _collapse(df: DataFrame, key: str, value: Column | str, features: Sequence[str], label: str, id_col: str) -> DataFrame:
    rows = df.select(
        (F.col(value) if isinstance(value, str) else value).alias(key),
        F.array(*[F.col(c).cast("double") for c in features]).alias("x"),
        F.col(label).cast("int").alias("label"),
        F.col(id_col).cast("bigint").alias("min_id"),
    )
    return rows.groupBy(key, "x", "label").agg(F.count(F.lit(1)).alias("w"), F.min("min_id").alias("min_id"))


def _impurity(counts: list[str], n: str, criterion: str) -> str:
    """SQL for the impurity of a side with these label counts (doubles); 0 for an empty side."""
    if criterion == "gini":
        return f"CASE WHEN {n} > 0 THEN 1D" + "".join(f" - ({c} / {n}) * ({c} / {n})" for c in counts) + " ELSE 0D END"
    return "(0D" + "".join(f" - CASE WHEN {c} > 0 THEN {c} / {n} * log2({c} / {n}) ELSE 0D END" for c in counts) + ")"


def _label_counts(weight: str, classes: list[int], prefix: str) -> list[Column]:
    return [F.expr(f"sum(CASE WHEN label = {c} THEN {weight} ELSE 0 END) AS {prefix}{i}") for i, c in enumerate(classes)]


def _node_stats(active: DataFrame, names: DataFrame, classes: list[int], params: TreeParams, depth: int) -> DataFrame:
    """Size, impurity and majority label of each node; ``names`` holds one row per node, with its tree's min_leaf."""
    cls = active.groupBy("node", "label").agg(F.expr("sum(w) AS cnt"), F.expr("min(min_id) AS mid"), F.expr("sum(size(x)) AS held"))
    tie = "label" if params.majority_tie == "label" else "mid"
    node = cls.groupBy("node").agg(
        F.expr("sum(cnt) AS n_rows"),
        F.expr("count(1) AS n_classes"),
        F.expr("sum(held) AS n_values"),
        F.expr(f"min(struct(-cnt, {tie}, label AS lab)).lab AS label"),
        *_label_counts("cnt", classes, "t"),
    )
    totals = [f"t{i}" for i in range(len(classes))]
    deeper = params.max_depth is None or depth < params.max_depth
    return node.join(names, "node").selectExpr(
        *names.columns,
        "n_rows",
        "n_classes",
        "n_values",
        *totals,
        f"{_impurity([f'double({t})' for t in totals], 'double(n_rows)', params.criterion)} AS impurity",
        "label",
        f"{depth} AS depth",
        f"array({', '.join(totals)}) AS class_counts",
        f"{deeper} AND n_classes > 1 AND n_rows >= greatest({params.min_split}, 2 * min_leaf) AS open",
    )


def value_ranges(rows: DataFrame, n_rows: int) -> list[list[float]]:
    """Per feature, bounds that cut its values into ranges of about ``RANGE_ROWS`` rows; empty lists on small tables."""
    width = rows.select(F.max(F.size("x"))).first()[0] or 0
    parts = min(MAX_RANGES, -(-n_rows // RANGE_ROWS))
    if parts < 2:
        return [[] for _ in range(width)]
    shares = [i / parts for i in range(1, parts)]
    found = rows.agg(*[F.percentile_approx(F.element_at("x", i + 1), shares, 10 * parts).alias(f"q{i}") for i in range(width)]).first()
    return [sorted(set(q or [])) for q in found]


def _running_counts(hist: DataFrame, k: int, ranges: list[list[float]]) -> DataFrame:
    """Adds l0, l1, ...: label counts up to each value of a (node, feature), and v_next, the value after it.

    With ranges, each one is added up by itself; what the ranges before it hold is added afterwards, from one row a range.
    """
    if not any(ranges):
        w = "OVER (PARTITION BY node, feature ORDER BY v"
        run = f"{w} ROWS UNBOUNDED PRECEDING)"
        return hist.selectExpr("node", "feature", "v", f"lead(v) {w}) AS v_next", *[f"sum(c{i}) {run} AS l{i}" for i in range(k)])
    bounds = F.array(*[F.array(*[F.lit(float(b)) for b in r]).cast("array<double>") for r in ranges])
    hist = hist.withColumn("part", F.size(F.filter(F.element_at(bounds, F.col("feature") + 1), lambda b: b < F.col("v"))))
    order = "OVER (PARTITION BY node, feature ORDER BY part"
    before = f"{order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    parts = hist.groupBy("node", "feature", "part").agg(F.min("v").alias("first_v"), *[F.sum(f"c{i}").alias(f"c{i}") for i in range(k)])
    parts = parts.selectExpr(
        "node", "feature", "part", f"lead(first_v) {order}) AS after", *[f"coalesce(sum(c{i}) {before}, 0) AS b{i}" for i in range(k)]
    )
    w = "OVER (PARTITION BY node, feature, part ORDER BY v"
    run = f"{w} ROWS UNBOUNDED PRECEDING)"
    inside = hist.selectExpr("node", "feature", "part", "v", f"lead(v) {w}) AS inner_next", *[f"sum(c{i}) {run} AS s{i}" for i in range(k)])
    return inside.join(parts, ["node", "feature", "part"]).selectExpr(
        "node", "feature", "v", "coalesce(inner_next, after) AS v_next", *[f"s{i} + b{i} AS l{i}" for i in range(k)]
    )


def _candidates(active: DataFrame, node: DataFrame, classes: list[int], params: TreeParams, ranges: list[list[float]], only_legal: bool = True) -> DataFrame:
    """Every candidate split of the open nodes: (node, feature, threshold, n_left, n_right, gain)."""
    k = range(len(classes))
    open_nodes = node.where("open").select("node", "n_rows", "impurity", "min_leaf", *[f"t{i}" for i in k])
    rows = active.join(open_nodes.select("node"), "node", "left_semi")
    hist = rows.selectExpr("node", "posexplode(x) AS (feature, v)", "label", "w").groupBy("node", "feature", "v").agg(*_label_counts("w", classes, "c"))
    midpoint = params.candidates == "midpoint"
    cand = _running_counts(hist, len(classes), ranges).join(open_nodes, "node").selectExpr(
        "node",
        "feature",
        f"{'(v + v_next) / 2' if midpoint else 'v'} AS threshold",
        "impurity",
        "min_leaf",
        "double(n_rows) AS n",
        f"double({' + '.join(f'l{i}' for i in k)}) AS n_l",
        f"double(n_rows - ({' + '.join(f'l{i}' for i in k)})) AS n_r",
        *[f"double(l{i}) AS l{i}" for i in k],
        *[f"double(t{i} - l{i}) AS r{i}" for i in k],
    )
    if only_legal:
        cand = cand.where("threshold IS NOT NULL AND n_l >= greatest(min_leaf, 1) AND n_r >= greatest(min_leaf, 1)")
    left = f"n_l / n * {_impurity([f'l{i}' for i in k], 'n_l', params.criterion)}"
    right = f"n_r / n * {_impurity([f'r{i}' for i in k], 'n_r', params.criterion)}"
    return cand.selectExpr(
        "node", "feature", "threshold", "bigint(n_l) AS n_left", "bigint(n_r) AS n_right", f"round(impurity - {left} - {right}, {params.gain_digits}) AS gain"
    )


def root_candidates(prof: DataFrame, classes: list[int], params: TreeParams) -> DataFrame:
    """Every split of one tree's root, those that leave a side too small or empty included."""
    rows = persist(prof.withColumn("node", F.lit(0).cast("bigint")))
    names = prof.sparkSession.range(1).select(F.col("id").alias("node"), F.lit(params.min_leaf).alias("min_leaf"))
    node = _node_stats(rows, names, classes, params, 0).withColumn("open", F.lit(True))
    return _candidates(rows, node, classes, params, value_ranges(rows, rows.count()), only_legal=False).drop("node")


def _unsplit(node: DataFrame) -> DataFrame:
    """Finished nodes as leaves of the node table."""
    none = {"feature": F.lit(None).cast("int"), "threshold": F.lit(None).cast("double"), "gain": F.lit(None).cast("double")}
    return node.withColumns({"is_leaf": F.lit(True), **none}).select(*NODE_COLUMNS)


def _best_splits(candidates: DataFrame) -> DataFrame:
    best = candidates.groupBy("node").agg(F.expr("min(struct(-gain AS loss, feature, threshold)) AS b"))
    return best.selectExpr("node", "b.feature", "b.threshold", "-b.loss AS gain")


def _planted(prof: DataFrame, params: TreeParams) -> tuple[DataFrame, DataFrame]:
    """Rows with the numbers of their trees' roots (at), and one row per root: node, tree_id, path, min_leaf."""
    shared = "trees" in prof.columns
    trees = prof.select("trees").distinct().select(F.inline("trees")) if shared else prof.select("tree_id", F.lit(params.min_leaf).alias("min_leaf"))
    roots = cut_lineage(trees.distinct()).select(F.monotonically_increasing_id().alias("node"), "tree_id", F.lit("").alias("path"), "min_leaf")
    if shared:
        numbers = F.create_map(*[F.lit(v) for r in roots.select("tree_id", "node").collect() for v in r])
        rows = prof.withColumn("at", F.transform("trees", lambda t: F.element_at(numbers, t["tree_id"])))
    else:
        rows = prof.join(roots.select("tree_id", "node"), "tree_id").withColumn("at", F.array("node"))
    return rows.select("x", "label", "w", "min_id", "at"), roots


def _descend(rows: DataFrame, splits: DataFrame, n_splits: int) -> DataFrame:
    """Rows with the numbers of split nodes replaced by those of the children they fall into; finished rows go."""
    if n_splits <= BROADCAST_ROWS:
        found = splits.select("node", "child", "feature", "threshold").toPandas().sort_values("node")
        table = rows.sparkSession.sparkContext.broadcast([found[c].to_numpy() for c in found.columns])

        @F.arrow_udf("array<bigint>")
        def children(at: pa.Array, x: pa.Array) -> pa.Array:
            node, child, feature, threshold = table.value
            row = np.repeat(np.arange(len(at)), pc.list_value_length(at).to_numpy())
            here = at.flatten().to_numpy()
            place = np.minimum(np.searchsorted(node, here), len(node) - 1)
            split = node[place] == here
            row, place = row[split], place[split]
            right = ~(_cells(x, row, feature[place]) <= threshold[place])
            ends = np.cumsum(np.bincount(row, minlength=len(at)))
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(child[place] + right, pa.int64()))

        moved = rows.withColumn("at", children("at", "x"))
    else:
        goes_left = F.element_at("x", F.col("feature") + 1) <= F.col("threshold")
        each = rows.withColumn("node", F.explode("at")).join(splits.select("node", "child", "feature", "threshold"), "node")
        each = each.withColumn("child", F.col("child") + F.when(goes_left, 0).otherwise(1))
        moved = each.groupBy("x", "label", "w", "min_id").agg(F.collect_list("child").alias("at"))
    return moved.where(F.size("at") > 0)


def _cells(x: pa.Array, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
    """The named feature of each named row; missing values become NaN, which is above every threshold."""
    sizes = pc.list_value_length(x).to_numpy()
    return x.flatten().to_numpy(zero_copy_only=False)[(np.cumsum(sizes) - sizes)[row] + feature]


def _grown_in_tasks(active: DataFrame, small: DataFrame, n_small: int, classes: list[int], params: TreeParams, depth: int) -> DataFrame:
    """Node rows of ``small`` nodes and of all below them; each task holds the rows of one such node at a time."""

    def grown(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        w, ids, label, leaf = (rows[c].to_numpy() for c in ("w", "min_id", "label", "min_leaf"))
        x = pc.list_flatten(rows["x"]).to_numpy().reshape(len(w), -1)
        nodes = grow_below(x, label, w, ids, classes, int(leaf[0]), depth, params)
        nodes["node"] = [rows["node"][0].as_py()] * len(nodes["path"])
        return pa.table({f.name: pa.array(nodes[f.name], f.type) for f in schema}, schema)

    schema = pa.schema(
        [
            ("node", pa.int64()),
            ("path", pa.string()),
            ("depth", pa.int32()),
            ("is_leaf", pa.bool_()),
            ("feature", pa.int32()),
            ("threshold", pa.float64()),
            ("gain", pa.float64()),
            ("n_rows", pa.int64()),
            ("impurity", pa.float64()),
            ("label", pa.int32()),
            ("n_classes", pa.int64()),
            ("class_counts", pa.list_(pa.int64())),
        ]
    )
    fields = (
        "node bigint, path string, depth int, is_leaf boolean, feature int, threshold double, gain double, "
        "n_rows bigint, impurity double, label int, n_classes bigint, class_counts array<bigint>"
    )
    # Few rows can be long work, so they are spread over all cores whatever their size.
    spark = active.sparkSession
    parts = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = active.join(F.broadcast(small.select("node", "min_leaf")), "node").repartition(min(n_small, parts), "node")
    below = rows.groupBy("node").applyInArrow(grown, fields)
    tops = small.select("node", "tree_id", F.col("path").alias("top"))
    return below.join(tops, "node").withColumn("path", F.concat("top", "path")).select(*NODE_COLUMNS)


def grow(prof: DataFrame, params: TreeParams, classes: Sequence[int] | None = None) -> DataFrame:
    """Grow every tree of ``prof`` (``profiles`` or ``shared_profiles``) and return the node table.

    Columns: tree_id, path, depth, is_leaf, feature, threshold, gain, n_rows, impurity,
    label, n_classes, class_counts (training rows by class, in the order of ``classes``).
    Leaves have NULL feature and threshold.

    Each level's active rows and nodes are checkpointed into the shared checkpoint folder,
    so a level's plan never grows with depth and a lost executor recomputes at most one
    level.  A row is written once a level, however many trees it trains.  Nodes of up to
    ``TASK_VALUES`` feature values leave the levels and are finished within tasks.
    """
    if classes is None:
        classes = sorted(r[0] for r in prof.select("label").distinct().collect())
    classes = [int(c) for c in classes]
    rows, names = _planted(prof, params)
    rows = cut_lineage(rows)
    levels, total, depth, ranges = [], 0, 0, None
    while True:
        active = rows.select(F.explode("at").alias("node"), "x", "label", "w", "min_id")
        node = persist(_node_stats(active, names, classes, params, depth))
        fits = F.col("open") & (F.col("n_values") <= TASK_VALUES)
        n_small, n_large = node.agg(F.count_if(fits), F.count_if(F.col("open") & ~fits)).first()
        if n_small:
            levels.append(cut_lineage(_grown_in_tasks(active, node.where(fits), n_small, classes, params, depth)))
            total += levels[-1].count()
        if not n_large:
            levels.append(cut_lineage(_unsplit(node.where(~F.col("open")))))
            node.unpersist()
            break
        ranges = ranges or value_ranges(rows, rows.count())
        node, stats = node.where(~fits), node
        best = _best_splits(_candidates(active, node, classes, params, ranges))
        level = cut_lineage(node.join(best, "node", "left").withColumn("is_leaf", F.col("feature").isNull()))
        stats.unpersist()
        levels.append(level.select(*NODE_COLUMNS))
        n_nodes, n_splits = level.agg(F.count(F.lit(1)), F.count("feature")).first()
        total += n_nodes
        if not n_splits:
            break
        # The level is checkpointed, so its rows keep these numbers when a task is repeated.
        splits = level.where(~F.col("is_leaf")).withColumn("child", 2 * F.monotonically_increasing_id())
        rows = cut_lineage(_descend(rows, splits, n_splits))
        sides = F.array(*[F.struct((F.col("child") + i).alias("node"), F.concat("path", F.lit(s)).alias("path")) for i, s in enumerate("LR")])
        names = splits.select(F.inline(sides), "tree_id", "min_leaf")
        depth += 1
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return cut_lineage(out.coalesce(1 + total // BROADCAST_ROWS))


# ---------------------------------------------------------------- cuts of a grown tree


def _as_leaf(nodes: DataFrame, cond: Column) -> DataFrame:
    return nodes.withColumns(
        {
            "is_leaf": F.col("is_leaf") | cond,
            "feature": F.when(cond, F.lit(None).cast("int")).otherwise(F.col("feature")),
            "threshold": F.when(cond, F.lit(None).cast("double")).otherwise(F.col("threshold")),
            "gain": F.when(cond, F.lit(None).cast("double")).otherwise(F.col("gain")),
        }
    )


def cut(nodes: DataFrame, max_depth: int | None = None, min_split: int | None = None) -> DataFrame:
    """The tree the same growth would give with a depth limit and a minimum split size.

    Neither limit changes which split a node picks, so the limited tree is the grown
    tree with nodes at ``max_depth`` (or below ``min_split`` rows) turned into leaves and
    their descendants removed.
    """
    out = nodes
    if max_depth is not None:
        out = _as_leaf(out.where(F.col("depth") <= max_depth), F.col("depth") >= max_depth)
    if min_split is not None:
        small = out.where(F.col("n_rows") < min_split).select("tree_id", F.col("path").alias("apath"))
        # A node survives when none of its proper ancestors (path prefixes) is too small to split.
        lengths = F.when(F.length("path") > 0, F.sequence(F.lit(0), F.length("path") - 1)).otherwise(F.array().cast("array<int>"))
        prefixes = out.select("tree_id", "path", F.explode(lengths).alias("k")).select(
            "tree_id", "path", F.expr("substring(path, 1, k)").alias("apath")
        )
        blocked = prefixes.join(small, ["tree_id", "apath"], "left_semi").select("tree_id", "path").distinct()
        out = out.join(blocked, ["tree_id", "path"], "left_anti")
        out = _as_leaf(out, F.col("n_rows") < min_split)
    return out


def apply_leaf_budget(nodes: DataFrame, budget: int) -> DataFrame:
    """Soft leaf budget in depth-first, left-first order.

    Growing visits nodes depth first; once ``budget`` leaves are finished, every node
    visited later becomes a leaf.  With L the budget-th leaf in that order, the result
    keeps every node up to L unchanged, and the pending right children of L's ancestors
    (those whose left subtree holds L) become leaves; later nodes disappear.  Trees with
    fewer leaves are unchanged.
    """
    leaves = nodes.where("is_leaf").withColumn("_r", F.row_number().over(Window.partitionBy("tree_id").orderBy("path")))
    bpath = leaves.where(F.col("_r") == budget).select("tree_id", F.col("path").alias("_b"))
    j = nodes.join(F.broadcast(bpath), "tree_id", "left")
    parent = F.expr("substring(path, 1, length(path) - 1)")
    pending = (
        (F.length("path") > 0)
        & F.endswith(F.col("path"), F.lit("R"))
        & F.startswith(F.col("_b"), F.concat(parent, F.lit("L")))
    )
    keep = F.col("_b").isNull() | (F.col("path") <= F.col("_b")) | pending
    out = j.where(keep)
    out = _as_leaf(out, F.coalesce(pending, F.lit(False)))
    return out.drop("_b")


# ---------------------------------------------------------------- prediction and summaries


def route(rows: DataFrame, nodes: DataFrame, trail: bool = False) -> DataFrame:
    """Send rows (tree_id, x, ...) down their tree: x[feature] <= threshold goes left.

    Adds ``leaf_path`` and ``prediction`` (the leaf label).  With ``trail`` it also adds
    ``trail_n`` and ``trail_label``: node sizes and labels from the root to the leaf.
    Rows of a tree without nodes are left out.  Node tables up to ``BROADCAST_ROWS`` are sent
    to every task, which walks its rows down in one pass; larger ones are joined level by level.
    """
    if nodes.count() > BROADCAST_ROWS:
        return _route_by_level(rows, nodes, trail)
    table = nodes.select("tree_id", "path", "feature", "threshold", "label", "n_rows").toPandas()
    place = {key: i for i, key in enumerate(zip(table["tree_id"], table["path"]))}
    left, right = (np.array([place.get((t, p + side), -1) for t, p in place], dtype=np.int64) for side in "LR")
    roots = [(t, i) for (t, p), i in place.items() if not p]
    feature, threshold = table["feature"].fillna(0).to_numpy(np.int64), table["threshold"].to_numpy(np.float64)
    shown = [pa.array(table["path"], pa.string()), pa.array(table["label"], pa.int32()), pa.array(table["n_rows"], pa.int64())]
    tree = rows.sparkSession.sparkContext.broadcast((left, right, feature, threshold, shown))
    fields = "leaf_path string, prediction int" + (", trail_n array<bigint>, trail_label array<int>" if trail else "")

    @F.arrow_udf(f"struct<{fields}>")
    def walk(root: pa.Array, x: pa.Array) -> pa.Array:
        left, right, feature, threshold, (path, label, size) = tree.value
        at = root.to_numpy().astype(np.int64)
        steps, moving = [at], np.flatnonzero(left[at] >= 0)
        while len(moving):
            here = at[moving]
            goes_left = _cells(x, moving, feature[here]) <= threshold[here]
            at = at.copy()
            at[moving] = np.where(goes_left, left[here], right[here])
            steps.append(np.full(len(at), -1))
            steps[-1][moving] = at[moving]
            moving = moving[left[at[moving]] >= 0]
        out = [path.take(pa.array(at)), label.take(pa.array(at))]
        if trail:
            visited = np.stack(steps, axis=1)
            ends = pa.array(np.append(0, np.cumsum((visited >= 0).sum(axis=1))), pa.int32())
            flat = pa.array(visited[visited >= 0])
            out += [pa.ListArray.from_arrays(ends, size.take(flat)), pa.ListArray.from_arrays(ends, label.take(flat))]
        return pa.StructArray.from_arrays(out, names=["leaf_path", "prediction", "trail_n", "trail_label"][: len(out)])

    found = rows.sparkSession.createDataFrame(roots, f"tree_id {rows.schema['tree_id'].dataType.simpleString()}, _root bigint")
    routed = rows.join(F.broadcast(found), "tree_id").withColumn("_walk", walk("_root", "x"))
    return routed.select(*rows.columns, "_walk.*")


def _route_by_level(rows: DataFrame, nodes: DataFrame, trail: bool) -> DataFrame:
    """``route`` for node tables of any size: one join per level, each level's rows checkpointed."""
    depth_max = nodes.agg(F.max("depth")).first()[0]
    cols = rows.columns
    extra = ["trail_n", "trail_label"] if trail else []
    cur = rows.withColumn("path", F.lit(""))
    if trail:
        cur = cur.withColumn("trail_n", F.array().cast("array<bigint>")).withColumn("trail_label", F.array().cast("array<int>"))
    done = []
    for d in range((depth_max or 0) + 1):
        lv = nodes.where(F.col("depth") == d).select(
            "tree_id", "path", "is_leaf", "feature", "threshold", F.col("label").alias("_node_label"), F.col("n_rows").alias("_node_n")
        )
        j = cur.join(lv, ["tree_id", "path"])
        if trail:
            j = j.withColumn("trail_n", F.concat("trail_n", F.array("_node_n"))).withColumn("trail_label", F.concat("trail_label", F.array("_node_label")))
        xf = F.element_at(F.col("x"), F.col("feature") + 1)
        step = j.select(
            *cols,
            *extra,
            "is_leaf",
            F.col("path").alias("leaf_path"),
            F.col("_node_label").alias("prediction"),
            F.when(F.col("is_leaf"), F.col("path")).otherwise(F.concat("path", F.when(xf <= F.col("threshold"), F.lit("L")).otherwise(F.lit("R")))).alias("path"),
        )
        step = cut_lineage(step)
        done.append(step.where("is_leaf").select(*cols, "leaf_path", "prediction", *extra))
        if d == depth_max:
            break
        cur = step.where(~F.col("is_leaf")).select(*cols, "path", *extra)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def with_tolerance(nodes: DataFrame, share: float = 1e-9) -> DataFrame:
    """The nodes with thresholds raised so that a value equal to one but for rounding error goes left."""
    return nodes.withColumn("threshold", F.col("threshold") + share * F.greatest(F.abs("threshold"), F.lit(1.0)))


def summary(nodes: DataFrame) -> DataFrame:
    """Per tree: node, leaf and internal counts, deepest internal node, deepest leaf,
    split features per level (compact JSON) and leaf labels from left to right."""
    per_tree = nodes.groupBy("tree_id").agg(
        F.count(F.lit(1)).cast("int").alias("nodes"),
        F.count_if("is_leaf").cast("int").alias("leaves"),
        F.count_if(~F.col("is_leaf")).cast("int").alias("internal"),
        F.max(F.when(~F.col("is_leaf"), F.col("depth"))).cast("int").alias("depth"),
        F.max(F.when(F.col("is_leaf"), F.col("depth"))).cast("int").alias("leaf_depth"),
        F.transform(F.sort_array(F.collect_list(F.when(F.col("is_leaf"), F.struct("path", "label")))), lambda s: s["label"]).alias("leaf_labels"),
    )
    per_level = (
        nodes.where(~F.col("is_leaf"))
        .groupBy("tree_id", "depth")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("path", "feature"))), lambda s: s["feature"]).alias("feats"))
    )
    levels = per_level.groupBy("tree_id").agg(
        F.to_json(
            F.map_from_entries(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("depth", "feats"))),
                    lambda s: F.struct(s["depth"].cast("string"), s["feats"]),
                )
            )
        ).alias("features_by_level")
    )
    return per_tree.join(levels, "tree_id", "left").withColumn("features_by_level", F.coalesce("features_by_level", F.lit("{}")))
