"""Operators checked against brute-force computations on small tables the
tests build, including odd rows (nulls, ties, repeats, constant columns)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabwright.operators import profile
from tabwright.operators.clean import iqr_trim_chain
from tabwright.operators.linear import fit_least_squares
from tabwright.operators.ordered import held_out, occurrences, ordinal, smallest_by_key
from tabwright.operators.quantiles import quantiles, range_bucket


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.integers(-50, 50, 300).astype(float), rng.normal(0, 1e6, 100), [0.0, -0.0, 1e-300]])
    keys = rng.integers(0, 4, len(vals))
    df = spark.createDataFrame(pd.DataFrame({"k": keys, "v": vals}))
    df = df.unionByName(spark.createDataFrame([(9, None)], "k long, v double"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {(r["k"], r["q"]): r["value"] for r in quantiles(df, ["k"], "v", probs).collect()}
    for k in range(4):
        sel = vals[keys == k]
        for q in probs:
            assert got[(k, q)] == pytest.approx(np.quantile(sel, q), rel=1e-12, abs=1e-9)
    assert not any(k == 9 for k, _ in got)


def test_trim_chain_uses_previous_survivors(spark):
    pdf = pd.DataFrame({"a": [1, 2, 3, 4, 100, 5, 6, 7], "b": [10, 11, 12, 13, 14, 15, 16, 1000]}).astype(float)
    kept, audit = iqr_trim_chain(spark.createDataFrame(pdf), ["a", "b"])
    x = pdf.copy()
    for step, c in enumerate(["a", "b"]):
        q1, q3 = np.quantile(x[c], [0.25, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        fence, rows_in, removed = audit[step]
        assert (fence.lo, fence.hi, rows_in) == (pytest.approx(lo), pytest.approx(hi), len(x))
        nxt = x[(x[c] >= lo) & (x[c] <= hi)]
        assert removed == len(x) - len(nxt)
        x = nxt
    assert kept.count() == len(x)


def test_ordinal_across_months_and_partitions(spark):
    ts = pd.date_range("2020-01-30", periods=200, freq="7h")
    pdf = pd.DataFrame({"k": [i % 2 for i in range(200)], "ts": ts})
    df = spark.createDataFrame(pdf).repartition(5)
    from tabwright.operators.ordered import month_bucket

    out = ordinal(df, ["k"], ["ts"], month_bucket("ts")).toPandas()
    for k, g in out.groupby("k"):
        g = g.sort_values("ts")
        assert list(g["position"]) == list(range(len(g)))


def test_occurrences_and_exact_sample(spark):
    rows = [(1, "a")] * 5 + [(2, "b")] * 2 + [(3, "c")]
    df = spark.createDataFrame(rows, "id long, s string")
    occ = occurrences(df, ["id", "s"]).collect()
    assert sorted((r["id"], r["_occurrence"]) for r in occ) == sorted(
        [(1, i) for i in range(5)] + [(2, 0), (2, 1), (3, 0)]
    )
    sample = smallest_by_key(occurrences(df, ["id", "s"]), 4, 7, ["id", "s", "_occurrence"])
    assert sample.count() == 4
    again = smallest_by_key(occurrences(df.repartition(3), ["id", "s"]), 4, 7, ["id", "s", "_occurrence"])
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))


def test_correlation_guards_constant_and_short(spark):
    df = spark.createDataFrame(
        [(1.0, 5.0, 2.0), (2.0, 5.0, None), (3.0, 5.0, 6.0), (4.0, 5.0, 8.0)], "a double, c double, b double"
    )
    got = {(r["col_a"], r["col_b"]): r for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "c")]["r"] is None
    assert got[("a", "b")]["n"] == 3
    assert got[("a", "b")]["r"] == pytest.approx(np.corrcoef([1, 3, 4], [2, 6, 8])[0, 1])
    assert got[("a", "b")]["r"] == got[("b", "a")]["r"]


def test_histogram_puts_max_in_last_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 10]], "x double")
    h = {r["bin"]: r["rows"] for r in profile.histogram(df, "x", 5).collect()}
    assert h[4] == 1 and sum(h.values()) == 5 and len(h) == 5
    flat = profile.histogram(spark.createDataFrame([(3.0,), (3.0,)], "x double"), "x", 5).collect()
    assert [(r["bin"], r["rows"], r["density"]) for r in flat] == [(0, 2, None)]


def test_least_squares_matches_numpy_and_handles_collinear(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(0, 0.1, 200)
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(d=lambda t: t["a"] * 2.0, y=y)
    fit = fit_least_squares(spark.createDataFrame(pdf[["a", "b", "c", "y"]]), ["a", "b", "c"], "y")
    coef, *_ = np.linalg.lstsq(np.c_[np.ones(200), x], y, rcond=None)
    assert fit.intercept == pytest.approx(coef[0], abs=1e-8)
    assert np.allclose(fit.coefficients, coef[1:], atol=1e-8)
    singular = fit_least_squares(spark.createDataFrame(pdf), ["a", "b", "c", "d"], "y")
    assert not singular.full_rank
    pred = spark.createDataFrame(pdf).select(singular.predict().alias("p")).toPandas()["p"].to_numpy()
    assert np.allclose(pred, np.c_[np.ones(200), x] @ coef, atol=1e-6)


def test_held_out_share_is_exact(spark):
    for rows, share in ((1, 0.3), (10, 0.25), (5003, 0.4)):
        out = held_out(spark.range(rows), ["id"], share, 3, "test")
        assert out.where("test").count() == round(rows * share)
    assert held_out(spark.range(0), ["id"], 0.5, 3, "test").count() == 0


def test_keyless_quantiles_of_crowded_and_extreme_values(spark):
    rng = np.random.default_rng(5)
    probs = [0.0, 0.25, 0.5, 0.75, 1 - 1 / 3550, 1.0]
    for vals in (rng.integers(0, 40, 500).astype(float), -43.5 + rng.random(5000) / 1000, np.array([1e308, -1e308, 0.0, 5e-324, 3.0, 3.0])):
        df = spark.createDataFrame(pd.DataFrame({"v": np.append(vals, np.nan)}))
        for r in quantiles(df, [], "v", probs).collect():
            assert r["n"] == len(vals) and r["value"] == pytest.approx(np.quantile(vals, r["q"]), rel=1e-12, abs=1e-300)


def test_rank_slices_stay_small(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/listings.parquet").select(range_bucket(F.col("longitude")).alias("slice"))
    counts = [r["count"] for r in rows.groupBy("slice").count().collect()]
    assert max(counts) < 0.06 * sum(counts)


def test_zip_by_position(spark):
    from tabwright.operators.ordered import zip_by_position

    a = spark.createDataFrame([(i, f"a{i}") for i in range(7)], "ka long, va string").repartition(3)
    b = spark.createDataFrame([(10 * i, f"b{i}") for i in range(5)], "kb long, vb string").repartition(2)
    out = zip_by_position(a, ["ka"], F.floor(F.col("ka") / 3), b, ["kb"], F.floor(F.col("kb") / 20)).orderBy("position")
    got = [(r["position"], r["va"], r["vb"]) for r in out.collect()]
    assert got == [(i, f"a{i}", f"b{i}" if i < 5 else None) for i in range(7)]
