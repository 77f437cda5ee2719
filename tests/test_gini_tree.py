"""The count-based tree: every split is the best one, and nothing is left to split."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from tabwright.operators.gini_tree import grow_gini_tree, leaves_by_gini, tree_class
from tabwright.plans import trees
from tabwright.session import job_path
from tabwright.tables import read_table


def impurity(rows):
    return len(rows) - sum(c * c for c in Counter(r[-1] for r in rows).values()) / len(rows) if rows else 0


def check(nodes, rows, features):
    nodes = {n["node_id"]: n for n in nodes}
    classes = sorted({r[-1] for r in rows}, key=str.encode)
    children = {i: sorted(j for j, n in nodes.items() if n["parent_id"] == i) for i in nodes}
    seen = []

    def walk(i, own, depth):
        node, counts = nodes[i], Counter(r[-1] for r in own)
        seen.append(i)
        assert (node["depth"], node["samples"], node["class_counts"]) == (depth, len(own), [counts[c] for c in classes])
        assert node["gini"] == pytest.approx(impurity(own) / len(own)) and counts[node["predicted_class"]] == max(counts.values())
        if node["is_leaf"]:
            assert len(counts) == 1 or len({r[:-1] for r in own}) == 1
            return
        best = min(impurity([r for r in own if r[f] <= cut]) + impurity([r for r in own if r[f] > cut])
                   for f in range(len(features)) for cut in sorted({r[f] for r in own})[:-1])
        at = features.index(node["feature"])
        parts = [r for r in own if r[at] <= node["threshold"]], [r for r in own if r[at] > node["threshold"]]
        assert sum(map(impurity, parts)) == pytest.approx(best) and all(parts)
        for child, part in zip(children[i], parts, strict=True):
            walk(child, part, depth + 1)

    walk(0, rows, 0)
    assert seen == sorted(nodes)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_music_genre_tree(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = [r for r in read_table(spark, data_dir, "music_listeners").collect() if r["age"] is not None]
    nodes = trees.music_genre_tree(spark, data_dir).orderBy("node_id").collect()
    check(nodes, [(r["age"], r["gender"], r["genre"]) for r in rows], ["age", "gender"])
    guesses = spark.read.parquet(job_path(spark, "music_genre_tree", "predictions", data_dir))
    right = {r["listener_id"]: r["genre"] for r in rows}
    hits = sum(right[r["listener_id"]] == r["predicted_genre"] for r in guesses.collect())
    assert guesses.count() == len(rows) and hits == sum(max(n["class_counts"]) for n in nodes if n["is_leaf"])


def test_splits_that_gain_nothing_and_odd_rows(spark):
    # Neither feature alone tells the classes apart, so the first split gains nothing.
    rows = [(a, b, "xy"[a ^ b]) for a in (0, 1) for b in (0, 1)] * 3
    table = spark.createDataFrame([*rows, (None, 1, "x"), (1, 1, None)], "a int, b int, c string")
    nodes = grow_gini_tree(table, ["a", "b"], "c")
    check(nodes.collect(), rows, ["a", "b"])
    assert nodes.count() == 7 and table.dropna().where(tree_class(nodes) != table["c"]).count() == 0
    assert grow_gini_tree(table.where("false"), ["a", "b"], "c").count() == 0
    assert grow_gini_tree(table.where("c = 'x'"), ["a", "b"], "c").count() == 1


def test_leaves_of_many_classes_match_a_plain_search(spark):
    rng = np.random.default_rng(4)
    rows = [(int(a), int(b), f"c{(a // 4) * 40 + rng.integers(40)}", int(rng.integers(0, 4))) for a, b in rng.integers(0, 12, (400, 2))]
    got = leaves_by_gini(spark.createDataFrame(rows, "a int, b int, label string, n long"), ["a", "b"], "label", "n", 3).collect()

    def purity(part):
        total = Counter()
        for *_, label, n in part:
            total[label] += n
        return sum(n * n for n in total.values()) / sum(total.values())

    def led(part, node, depth):
        learned = [r for r in part if r[3]]
        cuts = [(purity([r for r in learned if r[f] <= at]) + purity([r for r in learned if r[f] > at]), -f, -at)
                for f in (0, 1) for at in sorted({r[f] for r in learned})[:-1]] if depth else []
        if not cuts or max(cuts)[0] <= purity(learned) * (1 + 1e-12):
            return [(*r, node) for r in part]
        _, f, at = max(cuts)
        return led([r for r in part if r[-f] <= -at], 2 * node, depth - 1) + led([r for r in part if r[-f] > -at], 2 * node + 1, depth - 1)

    want = led(rows, 1, 3)
    assert sorted(tuple(r[c] for c in ("a", "b", "label", "n", "_node")) for r in got) == sorted(want)
    assert len({r[-1] for r in want}) == 8
