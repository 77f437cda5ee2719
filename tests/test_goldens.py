"""Small worked examples with known answers, typed in by hand."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabwright.functions import file_month, file_year
from tabwright.operators import markov, profile
from tabwright.operators.clean import Fence, iqr_fence
from tabwright.operators.ordered import sliding_windows


def test_describe_one_to_eleven(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 12)], "x double")
    r = profile.describe(df, ["x"]).first()
    assert r["count"] == 11 and r["mean"] == 6.0 and r["q50"] == 6.0
    assert (r["q25"], r["q75"]) == (3.5, 8.5)
    assert r["std"] == pytest.approx(3.316625, abs=1e-6)
    pop = df.agg(F.stddev_pop("x")).first()[0]
    assert pop == pytest.approx(3.162278, abs=1e-6)


def test_fences_from_quartiles():
    f = Fence("price", 151.0, 601.0)
    assert (f.lo, f.hi) == (-524.0, 1276.0)


def test_iqr_fence_interpolates(spark):
    df = spark.createDataFrame([(float(x),) for x in range(1, 12)], "x double")
    f = iqr_fence(df, "x")
    assert (f.q1, f.q3) == (3.5, 8.5)


def test_windows_one_to_nine(spark):
    df = spark.createDataFrame([(0, i, float(i + 1)) for i in range(9)], "k int, position long, v double")
    out = sliding_windows(df, ["k"], "position", 3, F.col("v"), F.col("v"), block=4).orderBy("position").collect()
    assert [(list(r["x"]), r["y"]) for r in out] == [
        ([1.0, 2.0, 3.0], 4.0), ([2.0, 3.0, 4.0], 5.0), ([3.0, 4.0, 5.0], 6.0),
        ([4.0, 5.0, 6.0], 7.0), ([5.0, 6.0, 7.0], 8.0), ([6.0, 7.0, 8.0], 9.0),
    ]


def test_windows_keep_nulls_in_place(spark):
    rows = [(0, i, None if i == 2 else float(i + 1)) for i in range(6)]
    df = spark.createDataFrame(rows, "k int, position long, v double")
    out = sliding_windows(df, ["k"], "position", 3, F.col("v"), F.col("v"), block=3).orderBy("position").collect()
    assert [list(r["x"]) for r in out] == [[1.0, 2.0, None], [2.0, None, 4.0], [None, 4.0, 5.0]]


def _matrix(spark):
    return spark.createDataFrame(
        [("r", "P", "P", 0.7), ("r", "P", "C", 0.3), ("r", "C", "P", 0.1), ("r", "C", "C", 0.9)],
        "region string, src string, dst string, p double",
    )


def test_markov_power_two_steps(spark):
    m2 = markov.powers(_matrix(spark), ["region"], [2])[2]
    got = {(r["src"], r["dst"]): r["p"] for r in m2.collect()}
    assert got[("P", "P")] == pytest.approx(0.52)
    for src in "PC":
        assert got[(src, "P")] + got[(src, "C")] == pytest.approx(1.0, abs=1e-9)


def test_markov_projection_golden(spark):
    m = _matrix(spark)
    start = spark.createDataFrame([("r", "P", 0.4), ("r", "C", 0.6)], "region string, state string, mass double")
    pw = markov.powers(m, ["region"], [1, 2, 3, 10])
    want = {1: 0.34, 2: 0.304, 3: 0.2824, 10: 0.25090699264}
    for n, expected in want.items():
        got = {r["state"]: r["mass"] for r in markov.project(start, pw[n], ["region"]).collect()}
        assert got["P"] == pytest.approx(expected, abs=1e-9)
        assert got["P"] + got["C"] == pytest.approx(1.0, abs=1e-9)


def test_file_period(spark):
    df = spark.createDataFrame([("abril2018.csv",), ("março2019.csv",), ("DEZembro2020.csv",), ("xyz2019.csv",), ("maio19.csv",)], "f string")
    got = {r["f"]: (r["m"], r["y"]) for r in df.select("f", file_month("f").alias("m"), file_year("f").alias("y")).collect()}
    assert got["abril2018.csv"] == (4, 2018)
    assert got["março2019.csv"] == (3, 2019)
    assert got["DEZembro2020.csv"] == (12, 2020)
    assert got["xyz2019.csv"] == (None, 2019)
    assert got["maio19.csv"] == (5, None)


# The 18-listener music fixture: (gender, genre, ages).
MUSIC = [
    (1, "HipHop", [20, 23, 25]), (1, "Jazz", [26, 29, 30]), (1, "Classical", [31, 33, 37]),
    (0, "Dance", [20, 21, 25]), (0, "Acoustic", [26, 27, 30]), (0, "Classical", [31, 34, 35]),
]


def test_music_tree_golden(spark):
    from tabwright.operators.gini_tree import grow_gini_tree, tree_class

    rows = [(age, g, genre) for g, genre, ages in MUSIC for age in ages]
    tree = grow_gini_tree(spark.createDataFrame(rows, "age long, gender long, genre string"), ["age", "gender"], "genre")
    nodes = tree.orderBy("node_id").collect()
    assert len(nodes) == 9 and sum(n["is_leaf"] for n in nodes) == 5
    assert max(n["depth"] for n in nodes) == 3
    root = nodes[0]
    assert (root["feature"], root["threshold"]) == ("age", 30.5)
    assert root["gini"] == pytest.approx(0.778, abs=1e-3)
    assert list(root["class_counts"]) == [3, 6, 3, 3, 3]
    probe = spark.createDataFrame([(21, 1), (22, 0)], "age long, gender long")
    labels = [r[0] for r in probe.select(tree_class(tree)).collect()]
    assert labels == ["HipHop", "Dance"]
    assert not math.isnan(root["gini"])
