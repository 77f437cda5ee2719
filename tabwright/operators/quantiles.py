"""Exact quantiles with linear interpolation, computed without a single-task sort.

Spark's ``percentile`` aggregate is exact but merges every distinct value of a
group into one hash map in one task, and a window without keys sorts the
whole column in one task.  Here the work is spread out:

1. repeated values are combined first (``groupBy(keys, value).count()``,
   map-side partial aggregation), so a hot group shrinks to its distinct
   values before anything is sorted;
2. each value gets an order-preserving *range bucket* computed from the value
   alone (sign, binary exponent and thirteen mantissa bits), so a group is split
   into many independently sorted slices without a sampling pass;
3. per-slice totals (tiny) give each slice its starting rank, and a window
   inside each ``(keys, bucket)`` slice gives every distinct value its exact
   rank range;
4. only the rows holding the wanted order statistics survive, and one small
   aggregate interpolates between them.

Without keys only a few order statistics are wanted, so nothing is sorted at all:
one pass counts the values in each range bucket, the next ones count finer slices
of the buckets that hold a wanted rank, until a slice holds one value.

The definition matches numpy/pandas/DuckDB ``quantile_cont``: for ``n``
values sorted ascending and probability ``q``, position ``q·(n-1)`` (0-based)
is read by linear interpolation between its neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICES = 8192  # per binary exponent, for ranking
_COUNTED = 1024  # the same where counts go to the driver, and per slice looked into further


def range_bucket(value: Column, slices: int = _SLICES) -> Column:
    """An integer that never decreases as ``value`` grows.

    Positive values map to ``exponent·slices + mantissa slice + bias``, negative
    values to the mirror image below zero, and zero to 0.
    """
    a = F.abs(value)
    e = F.floor(F.log2(a))
    frac = a / F.pow(F.lit(2.0), e) - 1.0
    sub = F.least(F.floor(frac * slices), F.lit(slices - 1))
    mag = (e + 1100) * slices + sub + 1
    return (F.when(value > 0, mag).when(value < 0, -mag).otherwise(F.lit(0))).cast("long")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (grouping
    semantics); the right side's key columns are dropped."""
    keys = list(keys)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per ``keys``.

    Returns one row per (keys, q) for groups with at least one non-null
    value: ``keys..., q, value, n``.  Null values are left out; repeated
    rows count.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    if not keys:
        return _selected(vals, probs)
    ranked = ranked_values(df, keys, value)
    pos = F.col("_q") * (F.col("_n") - 1)
    lo = F.floor(pos)
    hi = F.ceil(pos)
    hits = (
        ranked.select(*keys, "_v", "_start", "_end", "_n", F.explode(F.array(*[F.lit(p) for p in probs])).alias("_q"))
        .withColumn("_lo", lo)
        .withColumn("_hi", hi)
        .where(
            ((F.col("_lo") >= F.col("_start")) & (F.col("_lo") < F.col("_end")))
            | ((F.col("_hi") >= F.col("_start")) & (F.col("_hi") < F.col("_end")))
        )
    )
    out = hits.groupBy(*keys, "_q").agg(
        F.max(F.when((F.col("_lo") >= F.col("_start")) & (F.col("_lo") < F.col("_end")), F.col("_v"))).alias("_vlo"),
        F.max(F.when((F.col("_hi") >= F.col("_start")) & (F.col("_hi") < F.col("_end")), F.col("_v"))).alias("_vhi"),
        F.first("_n").alias("n"),
    )
    frac = F.col("_q") * (F.col("n") - 1) - F.floor(F.col("_q") * (F.col("n") - 1))
    return out.select(
        *keys,
        F.col("_q").alias("q"),
        (F.col("_vlo") + frac * (F.col("_vhi") - F.col("_vlo"))).alias("value"),
        F.col("n").cast("long").alias("n"),
    )


def _rank_slices(counts: DataFrame, slices: DataFrame, keys: list[str]) -> DataFrame:
    """Each distinct value's rank range [_start, _end) within its group."""
    in_slice = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = null_safe_join(counts, slices.drop("_bt"), [*keys, "_b"])
    return ranked.withColumn("_end", F.col("_boff") + F.sum("_c").over(in_slice)).withColumn(
        "_start", F.col("_end") - F.col("_c")
    )


def ranked_values(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Distinct values ``_v`` per group with their count ``_c``, the group's size
    ``_n`` and the rank range ``_start`` to ``_end``, computed in range slices
    (see the module notes)."""
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    counts = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    counts = counts.withColumn("_b", range_bucket(F.col("_v")))
    slices = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bt"))
    by_group = Window.partitionBy(*keys)
    slices = slices.withColumn(
        "_boff",
        F.coalesce(F.sum("_bt").over(by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_n", F.sum("_bt").over(by_group))
    return _rank_slices(counts, slices, keys)


def _selected(vals: DataFrame, probs: list[float]) -> DataFrame:
    """Keyless quantiles of ``_v``: counts of slices lead to each wanted rank.

    A pass returns count, least and greatest value per slice, so the driver sees
    numbers of slices, never the values; most columns take one to three passes.
    """

    def counted(rows: DataFrame, *slice_of: Column) -> dict[int, list]:
        found = rows.groupBy(*(c.alias(f"_s{i}") for i, c in enumerate(slice_of))).agg(
            F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect()
        out: dict[int, list] = {}
        for row in sorted(found, key=lambda r: r["lo"]):
            out.setdefault(row[0] if len(slice_of) > 1 else 0, []).append((row["n"], row["lo"], row["hi"]))
        return out

    schema = "q double, value double, n bigint"
    slices = counted(vals, range_bucket(F.col("_v"), _COUNTED))
    if not slices:
        return vals.sparkSession.createDataFrame([], schema)
    n = sum(row[0] for row in slices[0])
    ranks = sorted({f(q * (n - 1)) for q in probs for f in (math.floor, math.ceil)})
    at: dict[int, float] = {}
    wanted = {0: [(rank, rank) for rank in ranks]}  # slice looked into: (rank overall, rank inside it)
    while wanted:
        further: dict[tuple[float, float], list[tuple[int, int]]] = {}
        for number, inside in wanted.items():
            for rank, left in inside:
                for size, lo, hi in slices[number]:
                    if left < size:
                        break
                    left -= size
                if lo == hi:
                    at[rank] = lo
                else:
                    further.setdefault((lo, hi), []).append((rank, left))
        wanted = dict(enumerate(further.values()))
        if wanted:
            v, which, finer = F.col("_v"), F, F
            for number, (lo, hi) in enumerate(further):
                inside_it = v.between(lo, hi)
                which = which.when(inside_it, number)
                # Halved first, so that the widest spans of doubles stay finite.
                finer = finer.when(inside_it, F.floor((v / 2 - lo / 2) / (hi / 2 - lo / 2) * _COUNTED))
            slices = counted(vals.where(which.isNotNull()), which, finer)
    out = []
    for q in probs:
        lo, hi = at[math.floor(q * (n - 1))], at[math.ceil(q * (n - 1))]
        out.append((q, lo + (q * (n - 1) - math.floor(q * (n - 1))) * (hi - lo), n))
    return vals.sparkSession.createDataFrame(out, schema)


def quantile_columns(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Quantiles as one column per name: ``keys..., <name>...``.

    Groups without a non-null value are absent; join to a group table with a
    left join to keep them.  With keys, all requested quantiles of a group
    come out of one aggregation over the rows holding order statistics.
    """
    keys = list(keys)
    if not keys:
        long = quantiles(df, keys, value, list(probs.values())).collect()
        got = {r["q"]: r["value"] for r in long}
        row = [got.get(float(p)) for p in probs.values()]
        schema = ", ".join(f"`{name}` double" for name in probs)
        return df.sparkSession.createDataFrame([tuple(row)] if long else [], schema)
    ranked = ranked_values(df, keys, value)
    pos = {name: float(p) * (F.col("_n") - 1) for name, p in probs.items()}
    inside = F.lit(False)
    aggs = []
    for name, p in pos.items():
        lo, hi = F.floor(p), F.ceil(p)
        has_lo = (lo >= F.col("_start")) & (lo < F.col("_end"))
        has_hi = (hi >= F.col("_start")) & (hi < F.col("_end"))
        inside = inside | has_lo | has_hi
        aggs += [F.max(F.when(has_lo, F.col("_v"))).alias(f"_lo_{name}"), F.max(F.when(has_hi, F.col("_v"))).alias(f"_hi_{name}")]
    wide = ranked.where(inside).groupBy(*keys).agg(F.first("_n").alias("_n"), *aggs)
    out = []
    for name, p in probs.items():
        x = float(p) * (F.col("_n") - 1)
        frac = x - F.floor(x)
        out.append((F.col(f"_lo_{name}") + frac * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name))
    return wide.select(*keys, *out)
