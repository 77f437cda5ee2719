"""Listing exploration jobs: profiles, frequency tables, price summaries,
selections, slices and samples over the monthly listing snapshots.

Each public function takes ``(spark, data_dir)``, reads ``listings`` from
``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions import file_month, file_year, parse_iso_date, parse_money, parse_number
from tabwright.operators import profile
from tabwright.operators.clean import null_column_count
from tabwright.operators.ordered import occurrences, smallest_by_key
from tabwright.operators.quantiles import null_safe_join, quantile_columns
from tabwright.plans.listings_ingest import STACKED_COLUMNS, stacked_listings
from tabwright.session import job_path, write_table
from tabwright.tables import read_table

SPARSE_LIMIT = 300_000

NUMERIC_COLUMNS = [
    "latitude", "longitude", "accommodates", "bathrooms", "bedrooms", "beds", "square_feet",
    "guests_included", "minimum_nights", "maximum_nights", "number_of_reviews", "review_scores_rating",
]

TEXT_CELL_COLUMNS = [
    "last_scraped", "host_is_superhost", "host_listings_count", "host_total_listings_count",
    "property_type", "room_type", "bed_type", "amenities", "price", "weekly_price",
    "security_deposit", "cleaning_fee", "extra_people", "instant_bookable",
    "is_business_travel_ready", "cancellation_policy", "description",
]


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def _priced(df: DataFrame) -> DataFrame:
    return df.withColumn("price_value", parse_money("price"))


# --- profiles -----------------------------------------------------------------


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, and per column its position, type, non-null count and
    logical size in bytes: one aggregate pass."""
    return profile.schema_profile(_listings(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column, to decide which columns are too sparse to keep."""
    return profile.null_counts(_listings(spark, data_dir), SPARSE_LIMIT)


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric column."""
    return profile.describe(_listings(spark, data_dir), NUMERIC_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column and whether it holds a null."""
    return profile.distinct_counts(_listings(spark, data_dir))


def column_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where host_listings_count equals host_total_listings_count as text."""
    return profile.column_agreement(_listings(spark, data_dir), "host_listings_count", "host_total_listings_count")


def property_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each property type, most common first (bar chart table)."""
    return profile.value_counts(_listings(spark, data_dir), "property_type")


def file_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and year of each monthly file, from its name, with its rows."""
    df = _listings(spark, data_dir)
    counts = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "source_file", file_month("source_file").alias("mes"), file_year("source_file").alias("ano"), "rows"
    )


# --- price summaries ------------------------------------------------------------


def price_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot summary of parsed nightly price per room type."""
    df = _priced(_listings(spark, data_dir)).where(F.col("room_type").isNotNull())
    return profile.iqr_box(df, ["room_type"], "price_value")


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 equal-width bins of parsed nightly price, counts and densities."""
    return profile.histogram(_priced(_listings(spark, data_dir)), "price_value", 100)


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of parsed nightly price on a 200-point grid."""
    return profile.kernel_density(_priced(_listings(spark, data_dir)), "price_value", 200)


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total and mean price per 0.01-degree cell, with mean position."""
    df = _priced(_listings(spark, data_dir)).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("price_value").isNotNull()
    )
    cells = df.select(
        F.floor(F.col("latitude") / 0.01).cast("long").alias("cell_lat"),
        F.floor(F.col("longitude") / 0.01).cast("long").alias("cell_lon"),
        "price_value", "latitude", "longitude",
    )
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("price_value").alias("price_sum"),
        F.avg("price_value").alias("price_mean"),
        F.avg("latitude").alias("mean_lat"),
        F.avg("longitude").alias("mean_lon"),
    )


def monthly_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price profile per file period and room type, with late rows."""
    df = _priced(_listings(spark, data_dir)).select(
        file_year("source_file").alias("ano"),
        file_month("source_file").alias("mes"),
        "room_type", "price_value",
        parse_iso_date("last_scraped").alias("_scraped"),
    )
    file_month_index = F.col("ano") * 12 + F.col("mes")
    scrape_month_index = F.year("_scraped") * 12 + F.month("_scraped")
    keys = ["ano", "mes", "room_type"]
    base = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("price_value").alias("priced"),
        F.avg("price_value").alias("mean_price"),
        F.count_if(scrape_month_index < file_month_index).alias("late_rows"),
    )
    quarts = quantile_columns(df, keys, "price_value", {"q25": 0.25, "median": 0.5, "q75": 0.75})
    return null_safe_join(base, quarts, keys, "left").select(
        "ano", "mes", "room_type", "rows", "priced", "mean_price", "q25", "median", "q75",
        F.col("late_rows").cast("long").alias("late_rows"),
    )


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: distinct listings, rows, active months, median price and
    superhost share.  One host holds a large share of rows: counts use
    partial aggregation, distinct counts shuffle by (host, value) and the
    median splits the host's prices into range slices."""
    df = _priced(_listings(spark, data_dir))
    base = df.groupBy("host_id").agg(
        F.count_distinct("id").alias("listings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("months"),
        F.try_divide(
            F.count_if(F.col("host_is_superhost") == "t").cast("double"),
            F.count("host_is_superhost").cast("double"),
        ).alias("superhost_share"),
    )
    med = quantile_columns(df, ["host_id"], "price_value", {"median_price": 0.5})
    return null_safe_join(base, med, ["host_id"], "left").select(
        "host_id", "listings", "rows", "months", "median_price", "superhost_share"
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price deciles per room type from mergeable quantile sketches, for
    inputs too large for exact order statistics (rank error ≤ n/10,000)."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    df = _priced(_listings(spark, data_dir)).where(
        F.col("room_type").isNotNull() & F.col("price_value").isNotNull() & ~F.isnan("price_value")
    )
    est = df.groupBy("room_type").agg(F.percentile_approx("price_value", probs, 10_000).alias("_v"))
    return est.select(
        "room_type",
        F.posexplode("_v").alias("_i", "value"),
    ).select("room_type", F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("q"), "value")


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hosts and listings per monthly file from HyperLogLog++
    sketches (relative standard error 1%), one pass, no distinct shuffle."""
    return _listings(spark, data_dir).groupBy("source_file").agg(
        F.approx_count_distinct("host_id", 0.01).alias("hosts"),
        F.approx_count_distinct("id", 0.01).alias("listings"),
    )


# --- selections, slices and samples ----------------------------------------------


def filtered_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large or expensive whole-home listings with a derived stay class."""
    df = _priced(_listings(spark, data_dir))
    keep = ((F.col("price_value") > 500) & (F.col("room_type") == "Entire home/apt")) | (F.col("accommodates") >= 8)
    return df.where(F.coalesce(keep, F.lit(False))).select(
        "id", "source_file", "price_value", "accommodates", "room_type",
        F.when(F.col("minimum_nights") >= 30, F.lit("long")).otherwise(F.lit("short")).alias("stay_class"),
    )


def top_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most expensive rows by parsed nightly price (top-k: each task
    keeps its own ten, so only ten rows per task are merged)."""
    df = _priced(_listings(spark, data_dir)).where(F.col("price_value").isNotNull() & ~F.isnan("price_value"))
    top = df.select("id", "source_file", "price_value", "property_type").orderBy(
        F.col("price_value").desc(), F.col("id").asc(), F.col("source_file").cast("binary").asc()
    ).limit(10)
    w = Window.orderBy(F.col("price_value").desc(), F.col("id").asc(), F.col("source_file").cast("binary").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "source_file", "price_value", "property_type")


def row_slice(spark: SparkSession, data_dir: str, start: int = 30, stop: int = 40) -> DataFrame:
    """Rows at positions [start, stop) ordered by id, then source_file."""
    df = _listings(spark, data_dir).select("id", "source_file", "price")
    order = [F.col("id").asc(), F.col("source_file").cast("binary").asc(), F.col("price").asc_nulls_first()]
    head = df.orderBy(*order).limit(stop)
    w = Window.orderBy(*order)
    numbered = head.select((F.row_number().over(w) - 1).cast("long").alias("position"), "id", "source_file", "price")
    return numbered.where(F.col("position") >= start)


def sample_n(spark: SparkSession, data_dir: str, n: int = 50_000, seed: int = 7) -> DataFrame:
    """Exactly min(n, rows) row occurrences drawn without replacement.

    Every occurrence gets a seeded uniform key that depends only on its
    values and copy number, so the draw is repeatable whatever the
    partitioning; the n smallest keys win (see :func:`smallest_by_key`).
    """
    df = _listings(spark, data_dir).select("id", "source_file", "price", "latitude", "longitude")
    occ = occurrences(df, ["id", "source_file", "price", "latitude", "longitude"])
    return smallest_by_key(occ, n, seed, ["id", "source_file", "price", "latitude", "longitude", "_occurrence"]).select(
        "id", "source_file", "price", "latitude", "longitude"
    )


# --- raw cells and null rows ---------------------------------------------------------


def stack_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null text cell as (id, source_file, column, value)."""
    df = _listings(spark, data_dir)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in TEXT_CELL_COLUMNS])
    return (
        df.select("id", "source_file", F.explode(cells).alias("c"))
        .where(F.col("c.value").isNotNull())
        .select("id", "source_file", "c.column", "c.value")
    )


def rows_with_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked rows holding a null in any kept column, with the count."""
    df = stacked_listings(spark, data_dir)
    return df.withColumn("null_columns", null_column_count(STACKED_COLUMNS)).where(F.col("null_columns") >= 1)


# --- files -----------------------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Semicolon-separated text with a header; inner quotes doubled, null
    written as an empty field and empty text as ``""`` so the two stay
    apart; doubles in their exact shortest form."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read header CSV as text, match columns by header name, then cast to
    the declared types (never by position).

    An unquoted empty field reads as null and a quoted ``""`` as empty
    text; the null marker is set to a NUL character so that no real text
    is mistaken for null.
    """
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("nullValue", "\u0000")
        .csv(path)
    )
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all listing rows as ``;``-separated CSV and read them back with
    the table's own types."""
    df = _listings(spark, data_dir)
    path = job_path(spark, "listing_csv_round_trip", "csv", data_dir)
    write_csv(df, path)
    return read_csv_by_name(spark, path, df.schema)


def parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked rows the feature job cannot parse, with the first failing
    rule; written to a quarantine table for inspection."""
    df = stacked_listings(spark, data_dir)

    def bad_flag(c):
        return F.col(c).isNotNull() & ~F.col(c).isin("t", "f")

    reason = (
        F.when(F.col("ano").isNull(), F.lit("bad_date"))
        .when(parse_money("price").isNull(), F.lit("bad_price"))
        .when(parse_money("extra_people").isNull(), F.lit("bad_extra_people"))
        .when(parse_number("host_listings_count").isNull(), F.lit("bad_listings_count"))
        .when(bad_flag("host_is_superhost") | bad_flag("instant_bookable") | bad_flag("is_business_travel_ready"),
              F.lit("bad_flag"))
    )
    rejects = df.select("id", "source_file", reason.alias("reason")).where(F.col("reason").isNotNull())
    path = job_path(spark, "listing_parse_rejects", "quarantine", data_dir)
    write_table(rejects, path)
    return spark.read.parquet(path)


def host_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host and monthly file period (from the file name): rows with a
    parsed price, their median, and the change from the host's previous
    period with prices (absolute and relative; null for the first period or
    a zero previous median).

    Prices are reduced to one row per (host, period) before the per-host
    window, so the window never holds more than one row per period.
    """
    df = _priced(_listings(spark, data_dir)).select(
        "host_id", file_year("source_file").alias("ano"), file_month("source_file").alias("mes"), "price_value"
    ).where(F.col("ano").isNotNull() & F.col("mes").isNotNull() & F.col("price_value").isNotNull()
            & ~F.isnan("price_value"))
    keys = ["host_id", "ano", "mes"]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("priced"))
    med = quantile_columns(df, keys, "price_value", {"median_price": 0.5})
    per_period = counts.join(med, keys)
    w = Window.partitionBy("host_id").orderBy("ano", "mes")
    prev = F.lag("median_price").over(w)
    return per_period.select(
        *keys, "priced", "median_price", prev.alias("previous_median"),
    ).select(
        *keys, "priced", "median_price", "previous_median",
        (F.col("median_price") - F.col("previous_median")).alias("change"),
        F.try_divide(F.col("median_price") - F.col("previous_median"), F.col("previous_median")).alias("relative_change"),
    )
