"""The listing price-feature job: from stacked monthly listings to a numeric
model table, with the fitted cleaning state kept for scoring.

Steps, in order: drop columns with more than 300,000 nulls; drop rows with a
null in any other column; parse money and counts (unparseable rows go);
trim eight columns one after another at their interquartile fences; collapse
rare levels of three categories; count amenities and trim on the count;
encode t/f flags as 1/0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions import count_items, flag_to_int, parse_money, parse_number
from tabwright.operators.clean import Fence, any_null, collapse_rare, iqr_filter, iqr_trim_chain, sparse_columns
from tabwright.plans.listings_ingest import STACKED_COLUMNS, stacked_listings
from tabwright.session import job_path, materialize, write_table

SPARSE_LIMIT = 300_000
TRIM_COLUMNS = [
    "price", "extra_people", "host_listings_count", "accommodates",
    "bathrooms", "bedrooms", "beds", "minimum_nights",
]
# Category columns whose rare levels are relabelled: (column, minimum rows, label).
COLLAPSE_RULES = [
    ("property_type", 2000, "Outros"),
    ("bed_type", 9000, "Outros tipos de Cama"),
    ("cancellation_policy", 10000, "strict"),
]
FLAG_COLUMNS = ["host_is_superhost", "instant_bookable", "is_business_travel_ready"]
CATEGORY_COLUMNS = ["property_type", "room_type", "bed_type", "cancellation_policy"]

FEATURE_SCHEMA = [
    ("id", "bigint"), ("source_file", "string"), ("price", "double"), ("host_is_superhost", "int"),
    ("host_listings_count", "bigint"), ("latitude", "double"), ("longitude", "double"),
    ("property_type", "string"), ("room_type", "string"), ("accommodates", "bigint"),
    ("bathrooms", "double"), ("bedrooms", "double"), ("beds", "double"), ("bed_type", "string"),
    ("extra_people", "double"), ("minimum_nights", "bigint"), ("instant_bookable", "int"),
    ("cancellation_policy", "string"), ("is_business_travel_ready", "int"), ("ano", "int"),
    ("mes", "int"), ("n_amenities", "bigint"),
]
FEATURE_COLUMNS = [c for c, _ in FEATURE_SCHEMA]

JOB = "listing_price_features"


@dataclass
class PriceFeatures:
    """The feature rows and everything needed to clean new rows alike."""

    rows: DataFrame
    audit: DataFrame
    fences: list[tuple[int, Fence]]
    levels: DataFrame  # column, level, rows, label
    sparse: list[str]
    state_path: str


def _typed(stacked: DataFrame, sparse: list[str]) -> DataFrame:
    """Rows without nulls in the kept columns, with money and counts parsed;
    sparse columns become all-null and are ignored."""
    usable = [c for c in STACKED_COLUMNS if c not in sparse]
    rows = stacked.where(~any_null(usable))
    parsed = {
        "price": parse_money("price"),
        "extra_people": parse_money("extra_people"),
        "host_listings_count": parse_number("host_listings_count").try_cast("long"),
    }
    cols = []
    for c in STACKED_COLUMNS:
        expr = parsed.get(c, F.col(c))
        if c in sparse:
            expr = F.lit(None).cast(stacked.schema[c].dataType if c not in parsed else ("double" if c != "host_listings_count" else "long"))
        cols.append(expr.alias(c))
    typed = rows.select(*cols)
    must_parse = [c for c in parsed if c not in sparse]
    return typed.where(~any_null(must_parse)) if must_parse else typed


def build(spark: SparkSession, data_dir: str, job: str = JOB) -> PriceFeatures:
    """Run the cleaning steps and persist the feature table, the trim audit
    and the fitted cleaning state (fences and category levels) in the
    folders of ``job``, so jobs that build features never share files."""
    stacked = stacked_listings(spark, data_dir)
    sparse = sparse_columns(stacked, STACKED_COLUMNS, SPARSE_LIMIT)
    # scanned once per trim step: store it instead of recomputing it
    typed = materialize(_typed(stacked, sparse), spark, job, "typed", data_dir)

    trim_cols = [c for c in TRIM_COLUMNS if c not in sparse]
    trimmed, steps = iqr_trim_chain(typed, trim_cols)

    level_tables = []
    collapsed = trimmed
    for column, limit, label in COLLAPSE_RULES:
        if column in sparse:
            continue
        collapsed, levels = collapse_rare(collapsed, column, limit, label)
        level_tables.append(
            levels.select(
                F.lit(column).alias("column"), "level", "rows",
                F.when(F.col("kept"), F.col("level")).otherwise(F.lit(label)).alias("label"),
            )
        )
    collapsed = collapsed.withColumn("n_amenities", count_items("amenities"))
    collapsed = materialize(collapsed, spark, job, "collapsed", data_dir)
    final, fence9 = iqr_filter(collapsed, "n_amenities")
    counts9 = collapsed.agg(F.count(F.lit(1)).alias("n"), F.count_if(fence9.keep()).alias("k")).first()
    steps = [*steps, (fence9, int(counts9["n"]), int(counts9["n"]) - int(counts9["k"]))]

    out = final.select(
        *[
            (flag_to_int(c) if c in FLAG_COLUMNS else F.col(c)).cast(t).alias(c)
            for c, t in FEATURE_SCHEMA
        ]
    )
    path = job_path(spark, job, "features", data_dir)
    write_table(out, path)

    audit_rows = [
        (i + 1, f.column, f.q1, f.q3, f.lo, f.hi, rows_in, removed) for i, (f, rows_in, removed) in enumerate(steps)
    ]
    audit = spark.createDataFrame(
        audit_rows,
        "step int, column string, q1 double, q3 double, lo double, hi double, rows_in bigint, removed bigint",
    )
    state = job_path(spark, job, "state", data_dir)
    write_table(audit, f"{state}/fences")
    levels = (
        reduce(DataFrame.unionByName, level_tables)
        if level_tables
        else spark.createDataFrame([], "column string, level string, rows bigint, label string")
    )
    write_table(levels, f"{state}/levels")
    return PriceFeatures(
        rows=spark.read.parquet(path),
        audit=spark.read.parquet(f"{state}/fences"),
        fences=[(i + 1, f) for i, (f, _, _) in enumerate(steps)],
        levels=spark.read.parquet(f"{state}/levels"),
        sparse=sparse,
        state_path=state,
    )


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned numeric listing table for price models."""
    return build(spark, data_dir).rows


def trim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trim step: column, quartiles, fences, rows in and rows removed."""
    return build(spark, data_dir, "listing_trim_audit").audit
