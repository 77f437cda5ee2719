"""Ordered data: row ordinals, stride samples, sliding windows, ordered
splits, top-k and exact-size samples.

A window with series keys runs one task per key, and a window without keys
runs in one task.  Ordinals here are instead computed in *range buckets* of
the order key (for example one calendar month of a time series): each
bucket is numbered in parallel and a tiny table of per-bucket counts gives
its starting offset.  Sliding windows then work on fixed-size position
blocks, each block receiving a copy of the previous block's last ``w``
rows, so one long series is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.operators.clean import seeded_uniform
from tabwright.operators.quantiles import null_safe_join

OCCURRENCE_CHUNK = 65_536


def month_bucket(ts: str | Column) -> Column:
    """A range bucket for timestamps: months since year 0."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 12 + F.month(c)).cast("long")


def ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, name: str = "position") -> DataFrame:
    """Number rows 0, 1, ... per ``keys`` in ``order``.

    ``bucket`` must never decrease along ``order`` (for example
    :func:`month_bucket` of the time column).  Rows are numbered within
    ``(keys, bucket)`` in parallel; per-bucket offsets come from a window
    over the per-bucket counts, a table with one row per (key, bucket).
    """
    keys = list(keys)
    order = list(order)
    with_b = df.withColumn("_ob", bucket)
    counts = with_b.groupBy(*keys, "_ob").agg(F.count(F.lit(1)).alias("_oc"))
    offs = counts.withColumn(
        "_oo",
        F.coalesce(
            F.sum("_oc").over(
                (Window.partitionBy(*keys) if keys else Window.partitionBy())
                .orderBy("_ob")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_oc")
    joined = null_safe_join(with_b, offs, [*keys, "_ob"])
    w = Window.partitionBy(*keys, "_ob").orderBy(*order)
    return joined.withColumn(name, (F.row_number().over(w) - 1 + F.col("_oo")).cast("long")).drop("_ob", "_oo")


def stride_sample(df: DataFrame, position: str, start: int, step: int) -> DataFrame:
    """Rows at positions start, start + step, start + 2·step, ..."""
    p = F.col(position)
    return df.where((p >= start) & (((p - start) % step) == 0))


def sliding_windows(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    window: int,
    x: Column,
    y: Column,
    block: int = 4096,
    extra: Sequence[str] = (),
) -> DataFrame:
    """For every row at position i >= ``window``: ``x`` of rows i-window .. i-1
    in order, and ``y`` of row i.

    Rows are grouped in blocks of ``block`` positions; the last ``window``
    rows of each block are copied into the next block, so every block holds
    all it needs and blocks are processed independently.  Values are wrapped
    in structs before collecting so that nulls keep their place.
    Returns ``keys..., position, x (array), y, extra...`` where ``extra``
    columns are taken from row i.
    """
    assert block >= window
    keys = list(keys)
    extra = list(extra)
    base = df.select(*keys, *extra, F.col(position).alias("_p"), F.struct(x.alias("v")).alias("_x"), y.alias("_y"))
    base = base.withColumn("_blk", F.floor(F.col("_p") / block)).withColumn("_carry", F.lit(False))
    carried = base.where((F.col("_p") % block) >= block - window).withColumn("_blk", F.col("_blk") + 1).withColumn(
        "_carry", F.lit(True)
    )
    both = base.unionByName(carried)
    frame = Window.partitionBy(*keys, "_blk").orderBy("_p").rowsBetween(-window, -1)
    out = both.withColumn("_win", F.collect_list("_x").over(frame))
    out = out.where(~F.col("_carry") & (F.col("_p") >= window))
    return out.select(
        *keys,
        F.col("_p").alias(position),
        F.transform("_win", lambda s: s["v"]).alias("x"),
        F.col("_y").alias("y"),
        *extra,
    )


def ordered_split(position: Column, cuts: Sequence[tuple[str, int]], last: str) -> Column:
    """Label by position: ``cuts`` is [(label, end_exclusive), ...] in order,
    and positions past the last cut get ``last``."""
    expr = None
    for label, end in cuts:
        expr = F.when(position < end, F.lit(label)) if expr is None else expr.when(position < end, F.lit(label))
    return expr.otherwise(F.lit(last)) if expr is not None else F.lit(last)


def occurrences(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """The rows of ``df`` (restricted to ``key_cols``) with ``_occurrence``
    numbering the copies of each distinct row 0, 1, 2, ...

    Copies are first counted (partial aggregation collapses them map-side),
    then expanded again in chunks of ``OCCURRENCE_CHUNK`` that are shuffled
    apart before the final expansion, so a row repeated millions of times
    is rebuilt by many tasks, not one.
    """
    key_cols = list(key_cols)
    counts = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_k"))
    chunks = counts.select(
        *key_cols, "_k",
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_k") - 1) / OCCURRENCE_CHUNK).cast("long"))).alias("_chunk"),
    )
    spread = chunks.repartition(F.xxhash64(*key_cols, "_chunk"))
    lo = F.col("_chunk") * OCCURRENCE_CHUNK
    hi = F.least(lo + OCCURRENCE_CHUNK, F.col("_k")) - 1
    return spread.select(*key_cols, F.explode(F.sequence(lo, hi)).alias("_occurrence"))


def smallest_by_key(df: DataFrame, n: int, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) rows with the smallest seeded keys.

    A first count fixes the threshold the keys must fall under to leave
    about n·1.1 + margin candidates; only candidates are sorted.  If too few
    fall under it, the threshold doubles and the filter is repeated, so the
    result is exact.  Nothing but the final n rows is ever gathered.
    """
    u = seeded_uniform(seed, *key_cols)
    keyed = df.withColumn("_u", u)
    total = keyed.count()
    if total <= n:
        return keyed.drop("_u")
    threshold = min(1.0, (n * 1.1 + 64) / total)
    while True:
        cand = keyed.where(F.col("_u") < threshold)
        if threshold >= 1.0 or cand.count() >= n:
            break
        threshold = min(1.0, threshold * 2)
    return cand.orderBy("_u", *key_cols).limit(n).drop("_u")


def held_out(rows: DataFrame, keys: Sequence[str], share: float, seed: int, name: str) -> DataFrame:
    """Add a flag, true for exactly round(share * rows) rows, drawn by a seeded hash of ``keys``.

    The hash must tell rows apart, so ``keys`` identify a row.  The cut is found
    by counting: each pass splits the slice that holds it into 4,096 finer
    ones, so nothing is sorted and only slice counts reach the driver.
    """
    slices = 4096
    drawn = rows.withColumn("_u", seeded_uniform(seed, *keys))
    numbers = drawn.select("_u").persist()
    low, width, left = 0.0, 1.0, None
    while left != 0 and width > 2.0**-48:
        inside = numbers.where((F.col("_u") >= low) & (F.col("_u") < low + width))
        width /= slices
        counts = inside.groupBy(F.floor((F.col("_u") - low) / width).alias("s")).count().orderBy("s").collect()
        if left is None:
            left = round(share * sum(r["count"] for r in counts))
        start = low
        for row in counts:
            if left < row["count"]:
                low = start + row["s"] * width
                break
            left -= row["count"]
        else:
            low, left = start + width * slices, 0
    numbers.unpersist()
    return drawn.withColumn(name, F.col("_u") < low).drop("_u")


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], descending: bool = False) -> DataFrame:
    """Cumulative sums of ``sum_cols`` over the distinct values of
    ``order_col`` (ties summed together), plus ``rank`` (1-based index of the
    distinct value in the order).

    The input is first reduced to one row per distinct value; the running
    sums are then computed inside order-preserving range slices of the value
    with per-slice offsets, so no single task sorts the whole table.
    """
    from tabwright.operators.quantiles import range_bucket

    sum_cols = list(sum_cols)
    per_value = df.groupBy(order_col).agg(*[F.sum(c).alias(c) for c in sum_cols]).withColumn("_one", F.lit(1))
    b = range_bucket(F.col(order_col).cast("double"))
    per_value = per_value.withColumn("_b", -b if descending else b)
    cols = [*sum_cols, "_one"]
    slices = per_value.groupBy("_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    # one row per non-empty slice: a bounded table whatever the data size
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    for c in cols:
        slices = slices.withColumn(f"_o_{c}", F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)))
    joined = per_value.join(F.broadcast(slices.select("_b", *[f"_o_{c}" for c in cols])), "_b")
    o = F.col(order_col).desc() if descending else F.col(order_col).asc()
    inside = Window.partitionBy("_b").orderBy(o).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        order_col,
        *[F.col(c).alias(f"{c}_here") for c in sum_cols],
        *[(F.sum(c).over(inside) + F.col(f"_o_{c}")).alias(c) for c in sum_cols],
        (F.sum("_one").over(inside) + F.col("_o__one")).cast("int").alias("rank"),
    )
    return out


def zip_by_position(
    left: DataFrame, left_order: Sequence[str], left_bucket: Column,
    right: DataFrame, right_order: Sequence[str], right_bucket: Column,
) -> DataFrame:
    """Two tables side by side, row by row: the i-th row of ``left`` (in its
    order) beside the i-th row of ``right``; the longer table's extra rows
    get nulls on the other side.

    Both sides are numbered with :func:`ordinal` (parallel, in range
    buckets of each order) and joined on the position with a full outer
    join, so no side is collected or numbered in a single task.  Column
    names must differ between the sides.
    """
    a = ordinal(left, [], list(left_order), left_bucket, "_pos")
    b = ordinal(right, [], list(right_order), right_bucket, "_pos")
    return a.join(b, "_pos", "full_outer").withColumnRenamed("_pos", "position")
