"""Runs of consecutive rows with a flag, and matching instants with intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.ordered import ordinal


def flagged_runs(rows: DataFrame, keys: Sequence[str], order: str, flag: Column, bucket: Column) -> DataFrame:
    """The flagged rows with ``run``, equal for rows that follow one another.

    A row's place among all rows less its place among the flagged ones stays the
    same until a row without the flag comes between.  Both places are counted in
    slices of the order (``bucket``, see :func:`tabwright.operators.ordered.ordinal`),
    so long series are spread over tasks and runs go on across slices.
    """
    placed = ordinal(rows, keys, [order], bucket, "_place").where(flag)
    return ordinal(placed, keys, [order], bucket, "_among").withColumn(
        "run", F.col("_place") - F.col("_among")).drop("_place", "_among")


def with_interval(instants: DataFrame, intervals: DataFrame, keys: Sequence[str], ts: str, start: str, end: str) -> DataFrame:
    """Each instant with the ``start`` of the interval of its keys that holds it, or null.

    Intervals of one key include both ends and don't overlap.  They meet the
    instants day by day, so one key's long history is spread over many tasks.
    """
    days = F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("_day")
    spans = intervals.select(*keys, F.col(start).alias("_from"), F.col(end).alias("_to"), days)
    a, b = instants.withColumn("_day", F.to_date(ts)).alias("a"), spans.alias("b")
    inside = F.col(f"a.{ts}").between(F.col("b._from"), F.col("b._to"))
    for key in [*keys, "_day"]:
        inside &= F.col(f"a.{key}") == F.col(f"b.{key}")
    return a.join(b, inside, "left").select(*(F.col(f"a.{c}") for c in instants.columns), F.col("b._from").alias(start))
