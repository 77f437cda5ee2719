"""Brand-switching jobs: monthly brand shares and Markov chains of which of
two brands (P or C) each shopper buys, estimated and projected per region."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import markov
from tabwright.session import materialize
from tabwright.tables import read_table

BRANDS = ["P", "C"]
POWER_STEPS = [2, 3, 10]
PROJECTION_STEPS = [0, 1, 2, 3, 10]


def monthly_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (shopper_id, period): brand trimmed and upper-cased, and
    anything but P or C (or null) marked unobserved (null).  Rows repeated
    on (shopper_id, period) are copies and count once."""
    raw = read_table(spark, data_dir, "brand_choices")
    brand = F.upper(F.regexp_replace("brand", r"^\s+|\s+$", ""))
    norm = raw.select(
        "shopper_id", "period", "region", F.when(brand.isin(*BRANDS), brand).alias("brand")
    )
    return norm.groupBy("shopper_id", "period").agg(F.min("region").alias("region"), F.min("brand").alias("brand"))


def transition_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, P(brand next month | brand this month) with counts."""
    return markov.estimate_transitions(
        monthly_choices(spark, data_dir), "shopper_id", "period", "brand", ["region"], BRANDS
    )


def _complete_matrices(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Transition matrices of regions whose every entry is defined, stored
    once (four rows per region) because every matrix product reads them."""
    t = transition_estimate(spark, data_dir)
    bad = t.where(F.col("p").isNull()).select("region").distinct()
    m = t.join(bad, "region", "left_anti").select("region", "src", "dst", "p")
    return materialize(m, spark, job, "matrix", data_dir)


def markov_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """n-step switching probabilities per region for n = 2, 3 and 10."""
    m = _complete_matrices(spark, data_dir, "brand_markov_power")
    pw = markov.powers(m, ["region"], POWER_STEPS)
    parts = [pw[n].select("region", F.lit(n).alias("n"), "src", "dst", "p") for n in POWER_STEPS]
    return reduce(DataFrame.unionByName, parts)


def markov_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand shares per region after 0, 1, 2, 3 and 10 months, starting
    from the observed shares of the first month."""
    choices = monthly_choices(spark, data_dir)
    first = choices.where((F.col("period") == 1) & F.col("brand").isNotNull())
    counts = first.groupBy("region", F.col("brand").alias("state")).agg(F.count(F.lit(1)).alias("_c"))
    totals = first.groupBy("region").agg(F.count(F.lit(1)).alias("_t"))
    states = F.array(*[F.lit(b) for b in BRANDS])
    start = (
        totals.select("region", "_t", F.explode(states).alias("state"))
        .join(counts, ["region", "state"], "left")
        .select("region", "state", (F.coalesce("_c", F.lit(0)) / F.col("_t")).alias("mass"))
    )
    m = _complete_matrices(spark, data_dir, "brand_markov_projection")
    start = start.join(m.select("region").distinct(), "region", "left_semi")
    pw = markov.powers(m, ["region"], [n for n in PROJECTION_STEPS if n > 0])
    parts = [start.select("region", F.lit(0).alias("n"), "state", "mass")]
    for n in PROJECTION_STEPS:
        if n > 0:
            parts.append(markov.project(start, pw[n], ["region"]).select("region", F.lit(n).alias("n"), "state", "mass"))
    return reduce(DataFrame.unionByName, parts)


def share_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period and region: shoppers, P and C buyers, unobserved, P share."""
    c = monthly_choices(spark, data_dir)
    agg = c.groupBy("period", "region").agg(
        F.count_distinct("shopper_id").alias("shoppers"),
        F.count_if(F.col("brand") == "P").alias("p_count"),
        F.count_if(F.col("brand") == "C").alias("c_count"),
        F.count_if(F.col("brand").isNull()).alias("unobserved"),
    )
    return agg.select(
        "period", "region", "shoppers",
        F.col("p_count").cast("long").alias("p_count"),
        F.col("c_count").cast("long").alias("c_count"),
        F.col("unobserved").cast("long").alias("unobserved"),
        F.try_divide(F.col("p_count").cast("double"), (F.col("p_count") + F.col("c_count")).cast("double")).alias("p_share"),
    )
