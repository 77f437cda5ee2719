"""A classification tree grown in Spark from counts.

Rows that agree in all features and the label are counted once; only this table
is split further.  For each level one job finds the best split of every open node
and sends back the splits, which are the model; the rows stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NODE_SCHEMA = ("node_id int, parent_id int, depth int, feature string, threshold double, gini double, samples bigint, "
               "class_counts array<bigint>, predicted_class string, is_leaf boolean")


@dataclass
class _Node:
    counts: list[int]
    depth: int
    parent: int | None
    feature: str | None = None
    threshold: float | None = None
    below: tuple[int, int] | None = None


def _best_splits(open_rows: DataFrame, features: list[str], classes: list[str]) -> DataFrame:
    """For every node whose rows differ in a feature: the split that lowers the Gini
    impurity most, halfway between neighbouring values, and the class counts below it."""
    sides = F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features)))
    per_value = open_rows.select("_node", "_label", "_n", sides).groupBy("_node", "feature", "value").agg(
        *(F.sum(F.when(F.col("_label") == i, F.col("_n")).otherwise(0)).alias(f"c{i}") for i in range(len(classes))))
    along = Window.partitionBy("_node", "feature").orderBy("value")
    every = Window.partitionBy("_node", "feature")
    left = [F.sum(f"c{i}").over(along) for i in range(len(classes))]
    cut = per_value.select("_node", "feature", "value", F.lead("value").over(along).alias("_next"), F.array(*left).alias("left"),
                           F.array(*(F.sum(f"c{i}").over(every) for i in range(len(classes)))).alias("all"))
    cut = cut.where("_next is not null").withColumn("right", F.zip_with("all", "left", lambda a, b: a - b))

    def purity(counts: str) -> Column:
        squares = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c.cast("double") * c)
        return squares / F.aggregate(counts, F.lit(0.0), lambda s, c: s + c)

    threshold = F.col("value") + (F.col("_next") - F.col("value")) / 2
    best = F.max_by(F.struct("feature", threshold.alias("threshold"), "left", "right"),
                    F.struct(purity("left") + purity("right"), "feature", -F.col("value")))
    return cut.groupBy("_node").agg(best.alias("split")).select("_node", "split.*")


def grow_gini_tree(rows: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """A tree of ``label`` on numeric ``features``, grown until each leaf is pure or
    its rows agree in all features.  Rows with a null in any of these are left out.

    One row per node, numbered in pre-order from 0, with its split (rows up to the
    threshold go to the next node), class counts in ascending byte order of the
    classes and the most frequent class (of equal ones the first).
    """
    features = list(features)
    rows = rows.dropna(subset=[*features, label])
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}  # one row per class
    classes = sorted(sizes, key=lambda c: c.encode())
    spark = rows.sparkSession
    if not classes:
        return spark.createDataFrame([], NODE_SCHEMA)
    number = F.create_map(*(x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))))
    left = rows.groupBy(*(F.col(f).cast("double").alias(f) for f in features), number[F.col(label)].alias("_label")).agg(
        F.count("*").alias("_n")).withColumn("_node", F.lit(0)).checkpoint()
    nodes = [_Node([sizes[c] for c in classes], 0, None)]
    while len(classes) > 1:
        level = []
        for found in _best_splits(left, features, classes).orderBy("_node").collect():
            node = nodes[found["_node"]]
            node.feature, node.threshold, node.below = found["feature"], found["threshold"], (len(nodes), len(nodes) + 1)
            nodes += [_Node(list(found[side]), node.depth + 1, found["_node"]) for side in ("left", "right")]
            level += [(found["_node"], node.feature, node.threshold, child, number, sum(c > 0 for c in nodes[child].counts) > 1)
                      for number, child in enumerate(node.below)]
        if not any(impure for *_, impure in level):
            break
        splits = spark.createDataFrame(level, "_node int, _feature string, _at double, _child int, _side int, _impure boolean")
        value = F.create_map(*(x for f in features for x in (F.lit(f), F.col(f))))[F.col("_feature")]
        # At most one row per split of this level; without impure children the rows are done with.
        left = left.join(F.broadcast(splits.where("_impure")), "_node").where((value > F.col("_at")).cast("int") == F.col("_side")).select(
            *features, "_label", "_n", F.col("_child").alias("_node")).checkpoint()
    order, waiting, place = [], [0], {}
    while waiting:
        at = waiting.pop()
        place[at] = len(order)
        order.append(at)
        waiting += reversed(nodes[at].below or ())
    out = []
    for at in order:
        node, total = nodes[at], sum(nodes[at].counts)
        out.append((place[at], None if node.parent is None else place[node.parent], node.depth, node.feature, node.threshold,
                    1 - sum((c / total) ** 2 for c in node.counts), total, node.counts,
                    classes[node.counts.index(max(node.counts))], node.below is None))
    return spark.createDataFrame(out, NODE_SCHEMA)


def tree_class(nodes: DataFrame) -> Column:
    """The predicted class of a row, as one expression over its features."""
    rows = {r["node_id"]: r for r in nodes.collect()}  # the model
    below: dict[int, list[int]] = {}
    for i in sorted(rows):
        below.setdefault(rows[i]["parent_id"], []).append(i)
    made: dict[int, Column] = {}
    for i in sorted(rows, reverse=True):
        node = rows[i]
        made[i] = F.lit(node["predicted_class"]) if node["is_leaf"] else F.when(
            F.col(node["feature"]) <= node["threshold"], made[below[i][0]]).otherwise(made[below[i][1]])
    return made.get(0, F.lit(None).cast("string"))


def slice_columns(rows: DataFrame, features: Sequence[str], slices: int) -> list[Column]:
    """Per feature the number of its value's slice, of at most ``slices`` that hold about equally many ``rows``."""
    shares = [i / slices for i in range(1, slices)]
    doubles = rows.select(*(F.col(f).cast("double").alias(f) for f in features))
    edges = doubles.approxQuantile(list(features), shares, 1 / (4 * slices))

    def slice_of(value: Column, cuts: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < value))

    return [slice_of(F.col(f), sorted(set(e))).alias(f) for f, e in zip(features, edges)]


def _sliced_splits(rows: DataFrame, features: list[str], label: str, count: str) -> DataFrame:
    """For every node the cut between slices that lowers the Gini impurity most, if any lowers it.

    The squares of the class counts on both sides are summed up from their changes
    at each slice, so a class costs nothing where it has no rows.
    """
    sides = F.inline(F.array(*(F.struct(F.lit(i).alias("_feature"), F.col(f).alias("_slice")) for i, f in enumerate(features))))
    counts = rows.where(F.col(count) > 0).select("_node", label, count, sides).groupBy("_node", "_feature", label, "_slice").agg(
        F.sum(count).cast("double").alias("n"))
    of_class = Window.partitionBy("_node", "_feature", label)
    below, all_of_it = F.sum("n").over(of_class.orderBy("_slice")), F.sum("n").over(of_class)
    changes = counts.select("_node", "_feature", "_slice", "n", (F.col("n") * (2 * below - F.col("n"))).alias("left"),
                            (F.col("n") * (2 * (all_of_it - below) + F.col("n"))).alias("right"))
    per_slice = changes.groupBy("_node", "_feature", "_slice").agg(*(F.sum(c).alias(c) for c in ("n", "left", "right")))
    every = Window.partitionBy("_node", "_feature")  # at most one row per slice
    along = every.orderBy("_slice")
    n, size = F.sum("n").over(along), F.sum("n").over(every)
    squares = F.sum("left").over(every)
    cuts = per_slice.select("_node", "_feature", "_slice", n.alias("n"), size.alias("size"), (squares / size).alias("whole"),
                            F.sum("left").over(along).alias("left"), (squares - F.sum("right").over(along)).alias("right"))
    cuts = cuts.where("n < size").withColumn("purity", F.col("left") / F.col("n") + F.col("right") / (F.col("size") - F.col("n")))
    best = F.max_by(F.struct("_feature", "_slice"), F.struct("purity", -F.col("_feature"), -F.col("_slice")))
    return cuts.where(F.col("purity") > F.col("whole") * (1 + 1e-12)).groupBy("_node").agg(best.alias("at")).select("_node", "at.*")


def leaves_by_gini(rows: DataFrame, features: Sequence[str], label: str, count: str, depth: int) -> DataFrame:
    """Add ``_node``, the leaf of each row in a tree of ``label`` of at most ``depth`` levels of cuts.

    ``features`` hold slice numbers and ``count`` how many rows a row stands for; those
    with 0 are led to their leaf but not learned from.  A level's work grows with
    the rows alone, however many classes there are.
    """
    features = list(features)
    rows = rows.withColumn("_node", F.lit(1).cast("long")).checkpoint()
    for _ in range(depth):
        splits = _sliced_splits(rows, features, label, count).collect()  # the model: at most one row per node of the level
        if not splits:
            break
        known = F.broadcast(rows.sparkSession.createDataFrame(splits, "_node long, _feature int, _at int"))
        above = F.array(*features)[F.col("_feature")] > F.col("_at")
        rows = rows.join(known, "_node", "left").withColumn(
            "_node", F.when(F.col("_at").isNull(), F.col("_node")).otherwise(2 * F.col("_node") + above.cast("int"))).drop(
            "_feature", "_at").checkpoint()
    return rows
