"""Table profiling: shapes, null counts, descriptive statistics, frequency
tables, distribution summaries and correlations.

Every profile is computed in as few passes as possible: one aggregate over
all columns at once, then an ``unpivot`` to a long table of one row per
column.  Charts are represented by the tables behind them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabwright.operators.quantiles import quantile_columns


def _long(df: DataFrame, columns: Sequence[str], cast: str = "double") -> DataFrame:
    """Unpivot ``columns`` to ``(column, value)``, cast to one type."""
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(cast).alias("value")) for c in columns])
        ).alias("_cell")
    ).select("_cell.column", "_cell.value")


def _spark_type_name(dt: T.DataType) -> str:
    return dt.simpleString()


# Bytes per value of fixed-width types.
_TYPE_WIDTH = {
    T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8,
    T.FloatType: 4, T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
}


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, table rows, non-null count and
    logical size in bytes (UTF-8 bytes for text, type width for numbers)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.col(f.name)).alias(f"_nn{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.coalesce(F.sum(F.octet_length(F.col(f.name))), F.lit(0)).cast("long").alias(f"_b{i}"))
    one = df.agg(*aggs)
    cells = []
    for i, f in enumerate(fields):
        nn = F.col(f"_nn{i}")
        if isinstance(f.dataType, T.StringType):
            size = F.col(f"_b{i}")
        else:
            size = nn * F.lit(_TYPE_WIDTH.get(type(f.dataType), 8))
        cells.append(
            F.struct(
                F.lit(f.name).alias("column"),
                F.lit(i).alias("position"),
                F.lit(_spark_type_name(f.dataType)).alias("data_type"),
                F.col("_rows").alias("rows"),
                nn.cast("long").alias("non_null"),
                size.cast("long").alias("logical_bytes"),
            )
        )
    return one.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def null_counts(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Per column: nulls, null share, and whether nulls exceed ``limit``."""
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    cells = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"_n{i}").cast("long").alias("nulls"),
            F.try_divide(F.col(f"_n{i}").cast("double"), F.col("_rows")).alias("null_share"),
            ((F.col(f"_n{i}") > F.lit(limit)) if limit is not None else F.lit(None).cast("boolean")).alias("over_limit"),
        )
        for i, c in enumerate(cols)
    ]
    return one.select(F.explode(F.array(*cells)).alias("r")).select("r.*")


def distinct_counts(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: exact distinct non-null values and whether a null occurs.

    The exact count unpivots to ``(column, value-as-text)`` and counts
    distinct pairs, a distributed two-level aggregate; doubles are compared
    by value through a canonical text form.  ``approximate=True`` uses
    HyperLogLog++ sketches in a single pass instead.
    """
    cols = df.columns
    if approximate:
        one = df.agg(
            *[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(cols)],
            *[F.max(F.col(c).isNull().cast("int")).alias(f"_h{i}") for i, c in enumerate(cols)],
        )
        cells = [
            F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("long").alias("distinct"),
                     (F.col(f"_h{i}") == 1).alias("has_null"))
            for i, c in enumerate(cols)
        ]
        return one.select(F.explode(F.array(*cells)).alias("r")).select("r.*")

    def canon(name: str):
        dt = df.schema[name].dataType
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            # -0.0 equals 0.0 by value; one text form per value
            v = F.col(name).cast("double")
            return F.when(v == 0, F.lit("0")).otherwise(v.cast("string"))
        text = F.col(name).cast("string")
        # Long text travels as its digest.
        return F.when(F.length(text) > 64, F.sha2(text, 256)).otherwise(text)

    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), canon(c).alias("v")) for c in cols])).alias("p")
    ).select("p.column", "p.v")
    per_value = pairs.groupBy("column", "v").agg(F.lit(1).alias("_one"))
    out = per_value.groupBy("column").agg(
        F.count("v").alias("distinct"),
        F.max(F.col("v").isNull()).alias("has_null"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return F.broadcast(names).join(out, "column", "left").select(
        "column", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
        F.coalesce("has_null", F.lit(False)).alias("has_null"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Statistics are over non-null values; a column without values has count
    0 and null statistics.  Quartiles use :func:`quantile_columns`, so they
    are exact and match ``quantile_cont``.
    """
    columns = list(columns)
    long = _long(df, columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quarts = quantile_columns(long, ["column"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    return (
        F.broadcast(names)
        .join(moments, "column", "left")
        .join(quarts, "column", "left")
        .select(
            "column",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "mean",
            F.when(F.col("count") >= 2, F.col("std")).alias("std"),
            "min", "q25", "q50", "q75", "max",
        )
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency per non-null value, share of non-null rows and rank
    (largest first, ties in ascending byte order of the value)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    total = Window.partitionBy()
    # ranking touches one row per distinct value, not per input row
    order = Window.orderBy(F.col("rows").desc(), F.col(column).cast("binary").asc())
    return counts.select(
        column,
        "rows",
        (F.col("rows") / F.sum("rows").over(total)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def column_agreement(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where ``a`` equals ``b`` (both non-null) against all others."""
    eq = F.coalesce(F.col(a) == F.col(b), F.lit(False))
    one = df.agg(F.count_if(eq).alias("t"), F.count(F.lit(1)).alias("n"))
    return one.select(
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("agree"), F.col("t").alias("rows"), F.col("n").alias("_n")),
                F.struct(F.lit(False).alias("agree"), (F.col("n") - F.col("t")).alias("rows"), F.col("n").alias("_n")),
            )
        ).alias("r")
    ).select(
        "r.agree",
        F.col("r.rows").cast("long").alias("rows"),
        F.try_divide(F.col("r.rows").cast("double"), F.col("r._n")).alias("share"),
    )


def iqr_box(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Box-plot summary per group: n, q1, q3, fences, whiskers, outliers."""
    keys = list(keys)
    vals = df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull())
    quart = quantile_columns(vals, keys, "_x", {"q1": 0.25, "q3": 0.75})
    # Equal values count once from here on, so a large group shrinks before it is shuffled.
    vals = vals.groupBy(*keys, "_x").agg(F.count(F.lit(1)).alias("_c"))
    fences = quart.select(
        *keys, "q1", "q3",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"),
    )
    if keys:
        joined = vals.join(fences, keys, "inner")
    else:
        f = fences.first()
        if f is None:
            return fences.select(F.lit(0).cast("long").alias("n"), "q1", "q3", "lo", "hi").limit(0)
        joined = vals.select("_x", "_c", *[F.lit(f[c]).alias(c) for c in ("q1", "q3", "lo", "hi")])
    inside = (F.col("_x") >= F.col("lo")) & (F.col("_x") <= F.col("hi"))
    return joined.groupBy(*keys).agg(
        F.sum("_c").alias("n"),
        F.first("q1").alias("q1"),
        F.first("q3").alias("q3"),
        F.first("lo").alias("lo"),
        F.first("hi").alias("hi"),
        F.min(F.when(inside, F.col("_x"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("_x"))).alias("whisker_hi"),
        F.sum(F.when(inside, 0).otherwise(F.col("_c"))).alias("n_outliers"),
    )


def histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max]; the maximum falls in the last
    bin, every bin is returned, density = rows / (N·width).  All values equal
    gives one row (bin 0, lo = hi = min, density null).

    Min, max and N are three scalars fetched once; binning is then a plain
    projection and a partial aggregate over at most ``bins`` keys.
    """
    vals = df.select(F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    st = vals.agg(F.min("_x").alias("mn"), F.max("_x").alias("mx"), F.count(F.lit(1)).alias("N")).first()
    spark = df.sparkSession
    schema = "bin int, lo double, hi double, rows bigint, density double"
    if st["N"] == 0:
        return spark.createDataFrame([], schema)
    mn, mx, n = float(st["mn"]), float(st["mx"]), int(st["N"])
    if mx == mn:
        return spark.createDataFrame([(0, mn, mn, n, None)], schema)
    w = (mx - mn) / bins
    counts = vals.select(
        F.least(F.floor((F.col("_x") - F.lit(mn)) / F.lit(w)), F.lit(bins - 1)).cast("int").alias("bin")
    ).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    # the grid has ``bins`` rows whatever the data size
    return F.broadcast(grid).join(counts, "bin", "left").select(
        "bin",
        (F.lit(mn) + F.col("bin") * F.lit(w)).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.lit(mx)).otherwise(F.lit(mn) + (F.col("bin") + 1) * F.lit(w)).alias("hi"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        (F.coalesce("rows", F.lit(0)) / F.lit(n * w)).alias("density"),
    )


def kernel_density(df: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` from min to max,
    bandwidth h = s·N^(-1/5) (s the sample std); no rows when h is 0 or N < 2.

    Repeated values are combined first, so the work is (distinct values ×
    grid points) rather than (rows × grid points); each distinct value
    emits its ``points`` contributions through a generator and a partial
    aggregate over ``points`` keys sums them.
    """
    vals = df.select(F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    st = vals.agg(
        F.min("_x").alias("mn"), F.max("_x").alias("mx"),
        F.count(F.lit(1)).alias("N"), F.stddev_samp("_x").alias("s"),
    ).first()
    spark = df.sparkSession
    schema = "grid_index int, x double, density double"
    n = int(st["N"])
    if n < 2 or st["s"] is None:
        return spark.createDataFrame([], schema)
    h = float(st["s"]) * n ** -0.2
    if not h > 0:
        return spark.createDataFrame([], schema)
    mn, mx = float(st["mn"]), float(st["mx"])
    step = (mx - mn) / (points - 1)
    distinct = vals.groupBy("_x").agg(F.count(F.lit(1)).alias("_c"))
    contrib = distinct.select("_x", "_c", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"))
    x = F.lit(mn) + F.col("grid_index") * F.lit(step)
    u = (x - F.col("_x")) / F.lit(h)
    summed = contrib.groupBy("grid_index").agg(F.sum(F.col("_c") * F.exp(-0.5 * u * u)).alias("_s"))
    return summed.select(
        F.col("grid_index").cast("int").alias("grid_index"),
        (F.lit(mn) + F.col("grid_index") * F.lit(step)).alias("x"),
        (F.col("_s") / F.lit(n * h * math.sqrt(2 * math.pi))).alias("density"),
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included), over rows where
    both values are present; null when n < 2 or either side is constant.

    All pairs come out of one aggregate pass over the table.
    """
    columns = list(columns)
    aggs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa = F.when(both, F.col(a).cast("double"))
            xb = F.when(both, F.col(b).cast("double"))
            aggs += [
                F.count(xa).alias(f"n_{i}_{j}"),
                F.covar_samp(xa, xb).alias(f"c_{i}_{j}"),
                F.stddev_samp(xa).alias(f"sa_{i}_{j}"),
                F.stddev_samp(xb).alias(f"sb_{i}_{j}"),
            ]
    one = df.agg(*aggs)
    cells = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            lo, hi = (i, j) if i <= j else (j, i)
            n = F.col(f"n_{lo}_{hi}")
            denom = F.col(f"sa_{lo}_{hi}") * F.col(f"sb_{lo}_{hi}")
            r = F.when((n >= 2) & (denom > 0), F.col(f"c_{lo}_{hi}") / denom)
            # guard rounding just outside [-1, 1]; least/greatest skip
            # nulls, so an undefined r must stay null explicitly
            r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
            cells.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), n.cast("long").alias("n"), r.alias("r")))
    out = one.select(F.explode(F.array(*cells)).alias("p")).select("p.*")
    return out.withColumn("abs_r", F.abs("r"))


def pair_grid(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """2-D bin counts for every ordered pair of distinct columns.

    Bin edges come from each pair's own rows (both values present); the
    maximum lies in the last bin and a constant column uses bin 0.
    """
    columns = list(columns)
    pairs = [(a, b) for a in columns for b in columns if a != b]
    long = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                         F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                for a, b in pairs
            ])
        ).alias("p")
    ).select("p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ranges = long.groupBy("col_x", "col_y").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1")
    )

    def bin_of(v, v0, v1):
        w = (F.col(v1) - F.col(v0)) / bins
        return F.when(F.col(v1) == F.col(v0), F.lit(0)).otherwise(
            F.least(F.floor((F.col(v) - F.col(v0)) / w), F.lit(bins - 1))
        ).cast("int")

    # ranges has one row per column pair: a fixed, tiny broadcast
    binned = long.join(F.broadcast(ranges), ["col_x", "col_y"]).select(
        "col_x", "col_y", bin_of("x", "x0", "x1").alias("bin_x"), bin_of("y", "y0", "y1").alias("bin_y")
    )
    return binned.groupBy("col_x", "col_y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("rows"))
