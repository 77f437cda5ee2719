"""How far quote requests have moved from the listings the price model learned from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.quantiles import ranked_values
from tabwright.plans import listing_features
from tabwright.plans.quotes import REQUEST_CATEGORIES, REQUEST_NUMERIC
from tabwright.session import materialize
from tabwright.tables import read_table


def _long(rows: DataFrame, columns: list[str], kind: str, *keep: str) -> DataFrame:
    """One row per non-null cell: the kept columns, ``column`` and ``value``."""
    cells = F.inline(F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).cast(kind).alias("value")) for c in columns)))
    return rows.select(*keep, cells).where("value is not null")


def largest_gaps(rows: DataFrame, group: str, known: DataFrame) -> DataFrame:
    """The largest difference between the cumulative shares of each group and of ``known``.

    Both have ``column`` and a numeric ``value``.  Ranks among all rows less ranks
    among ``rows`` count the known values up to any value, so no group is compared
    with every known value.  Columns: group, column, requests (its rows), distance.
    """

    def ranks(table: DataFrame, keys: list[str], name: str) -> DataFrame:
        return ranked_values(table, keys, "value").select(
            *keys, "_v", *(F.col(f"_{c}").alias(f"{name}_{c}") for c in ("start", "end", "n")))

    every = ranks(rows.select("column", "value").unionByName(known), ["column"], "all")
    own = ranks(rows, ["column"], "own")
    placed = ranks(rows, [group, "column"], "group").join(own, ["column", "_v"]).join(every, ["column", "_v"])
    size = F.col("all_n") - F.col("own_n")
    gaps = [F.abs(F.col(f"group_{c}") / F.col("group_n") - (F.col(f"all_{c}") - F.col(f"own_{c}")) / size) for c in ("start", "end")]
    return placed.where(size > 0).groupBy(group, "column").agg(
        F.max("group_n").alias("requests"), F.max(F.greatest(*gaps)).alias("distance"))


def level_gaps(rows: DataFrame, group: str, known: DataFrame) -> DataFrame:
    """Half the summed differences between the shares of each level, per group;
    columns as in :func:`largest_gaps`."""
    levels = known.groupBy("column", "value").agg(F.count("*").alias("known"))
    sizes = levels.groupBy("column").agg(F.sum("known").alias("all_known"))
    counts = rows.groupBy(group, "column", "value").agg(F.count("*").alias("n"))
    totals = counts.groupBy(group, "column").agg(F.sum("n").alias("requests")).join(sizes, "column")
    shared = counts.join(totals, [group, "column"]).join(levels, ["column", "value"], "left")
    share, known_share = F.col("n") / F.col("requests"), F.coalesce("known", F.lit(0)) / F.col("all_known")
    # Levels that a group lacks add their known share: all of it less what the group's levels have.
    return shared.groupBy(group, "column").agg(F.max("requests").alias("requests"), (
        (F.sum(F.abs(share - known_share)) + F.greatest(F.lit(0.0), 1 - F.sum(known_share))) / 2).alias("distance"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and feature, the distance between requests and training listings.

    0 for equal distributions, 1 for entirely different ones.  Request levels that
    the training data collapsed into one take its label first.
    """
    features = listing_features.build(spark, data_dir, "quote_feature_drift")
    requests = read_table(spark, data_dir, "quote_requests").withColumn("month", F.trunc("submitted_at", "month"))
    numbers = materialize(_long(requests, REQUEST_NUMERIC, "double", "month"), spark, "quote_feature_drift", "numbers", data_dir)
    labels = features.levels.where("level is not null").select("column", F.col("level").alias("value"), "label")
    levels = _long(requests, REQUEST_CATEGORIES, "string", "month").join(labels, ["column", "value"], "left").select(
        "month", "column", F.coalesce("label", "value").alias("value"))
    gaps = largest_gaps(numbers, "month", _long(features.rows, REQUEST_NUMERIC, "double"))
    return gaps.unionByName(level_gaps(levels, "month", _long(features.rows, REQUEST_CATEGORIES, "string")))
