"""Row and column cleaning: null handling, sparse columns, interquartile
trimming (single and chained), rare-category collapse and sampling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.quantiles import quantiles


BROADCAST_LEVELS = 100_000


def any_null(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is null."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def null_column_count(columns: Sequence[str]) -> Column:
    """How many of ``columns`` are null in the row."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(c).isNull().cast("int")
    return total.cast("int")


def sparse_columns(df: DataFrame, columns: Sequence[str], limit: int) -> list[str]:
    """Columns whose null count is strictly above ``limit``: one aggregate
    pass, and only one number per column reaches the driver."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    return [c for c in columns if row[c] > limit]


@dataclass(frozen=True)
class Fence:
    """Interquartile fences of one column: keep lo <= x <= hi."""

    column: str
    q1: float | None
    q3: float | None

    @property
    def lo(self) -> float | None:
        return None if self.q1 is None else self.q1 - 1.5 * (self.q3 - self.q1)

    @property
    def hi(self) -> float | None:
        return None if self.q3 is None else self.q3 + 1.5 * (self.q3 - self.q1)

    def keep(self, value: Column | None = None) -> Column:
        """Inside both fences, ends included; nulls are not kept."""
        x = (value if value is not None else F.col(self.column)).cast("double")
        if self.q1 is None:
            return F.lit(False)
        return (x >= F.lit(self.lo)) & (x <= F.lit(self.hi))


def iqr_fence_and_count(df: DataFrame, column: str) -> tuple[Fence, int]:
    """Q1 and Q3 (linear interpolation) of ``column`` and its non-null
    count, from one order-statistics job; two scalars and a count."""
    long = quantiles(df, [], column, [0.25, 0.75])
    rows = {r["q"]: (r["value"], r["n"]) for r in long.collect()}
    if not rows:
        return Fence(column, None, None), 0
    return Fence(column, rows[0.25][0], rows[0.75][0]), int(rows[0.25][1])


def iqr_fence(df: DataFrame, column: str) -> Fence:
    """Q1 and Q3 (linear interpolation) of ``column``; two scalars."""
    return iqr_fence_and_count(df, column)[0]


def iqr_filter(df: DataFrame, column: str) -> tuple[DataFrame, Fence]:
    """Rows of ``df`` inside the fences of ``column``, and the fence used."""
    fence = iqr_fence(df, column)
    return df.where(fence.keep()), fence


def iqr_trim_chain(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, list[tuple[Fence, int, int]]]:
    """Trim ``columns`` one after another.

    Each step computes its fences on the rows the previous steps kept, so
    the steps cannot be merged.  The survivors of step k are the input
    filtered by the k fences so far; every step re-reads the (persisted or
    materialised) input with all earlier fences as pushed-down literal
    predicates, so the plan never grows deeper than one filter.  Each step
    is one job: the quantile pass also yields the step's row count, and the
    rows a step removed are the difference to the next step's count.

    The columns must hold no nulls.  Returns the survivors and, per step,
    ``(fence, rows_in, removed)``.
    """
    keep = F.lit(True)
    fences: list[Fence] = []
    counts: list[int] = []
    for c in columns:
        fence, n = iqr_fence_and_count(df.where(keep), c)
        fences.append(fence)
        counts.append(n)
        keep = keep & fence.keep()
    survivors = df.where(keep)
    final = survivors.count() if columns else 0
    nxt = counts[1:] + [final]
    audit = [(f, n, n - m) for f, n, m in zip(fences, counts, nxt)]
    return survivors, audit


def collapse_rare(df: DataFrame, column: str, limit: int, other: str) -> tuple[DataFrame, DataFrame]:
    """Relabel levels of ``column`` seen in fewer than ``limit`` rows.

    Returns the relabelled rows and the fitted level table
    ``(level, rows, kept)``.  Only the levels that stay are joined back: there
    are at most rows / limit of them, and up to ``BROADCAST_LEVELS`` they go to
    every task, so that the rows of a common level aren't gathered in one.
    """
    levels = df.groupBy(F.col(column).alias("_level")).agg(F.count(F.lit(1)).alias("_rows"))
    levels = levels.withColumn("_kept", F.col("_rows") >= F.lit(limit))
    kept = levels.where(F.col("_kept") & F.col("_level").isNotNull()).select("_level", "_kept")
    if kept.limit(BROADCAST_LEVELS + 1).count() <= BROADCAST_LEVELS:
        kept = F.broadcast(kept)
    joined = df.join(kept, df[column] == kept["_level"], "left")
    out = joined.withColumn(
        column, F.when(F.col("_kept") | F.col(column).isNull(), F.col(column)).otherwise(F.lit(other))
    ).drop("_level", "_kept")
    return out, levels.select(
        F.col("_level").alias("level"), F.col("_rows").alias("rows"), F.col("_kept").alias("kept")
    )


def seeded_uniform(seed: int, *key_cols: str | Column) -> Column:
    """A uniform number in [0, 1) from a seeded hash of the key columns.

    Unlike ``rand``, it depends only on the row's values and the seed, never
    on partitioning or task retries, so a lost executor recomputes the same
    assignment.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in key_cols]
    h = F.xxhash64(F.lit(seed), *cols)
    # 53 random bits → [0, 1)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))

