"""Stacking monthly listing scrapes into one table, loading each file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions import parse_iso_date
from tabwright.session import job_path, path_exists
from tabwright.tables import read_table

# Columns the price work keeps from each monthly scrape, in output order.
KEPT_COLUMNS = [
    "id", "source_file", "host_is_superhost", "host_listings_count", "latitude", "longitude",
    "property_type", "room_type", "accommodates", "bathrooms", "bedrooms", "beds", "bed_type",
    "amenities", "price", "extra_people", "minimum_nights", "instant_bookable",
    "cancellation_policy", "is_business_travel_ready",
]

STACKED_SCHEMA = (
    "id bigint, source_file string, host_is_superhost string, host_listings_count string, "
    "latitude double, longitude double, property_type string, room_type string, accommodates bigint, "
    "bathrooms double, bedrooms double, beds double, bed_type string, amenities string, price string, "
    "extra_people string, minimum_nights bigint, instant_bookable string, cancellation_policy string, "
    "is_business_travel_ready string, ano int, mes int"
)

STACKED_COLUMNS = [*KEPT_COLUMNS, "ano", "mes"]


def stack_monthly(listings: DataFrame) -> DataFrame:
    """Kept columns by name, plus year and month of ``last_scraped`` read
    strictly as ``yyyy-MM-dd`` (null otherwise; the row stays)."""
    scraped = parse_iso_date(F.col("last_scraped"))
    return listings.select(
        *[F.col(c) for c in KEPT_COLUMNS],
        F.year(scraped).cast("int").alias("ano"),
        F.month(scraped).cast("int").alias("mes"),
    )


def file_contents(stacked: DataFrame) -> DataFrame:
    """``source_file`` and ``content``: its number of rows and the sum of their
    hashes, equal for equal rows in any order."""
    total = F.sum(F.shiftrightunsigned(F.xxhash64(*stacked.columns), 24))
    return stacked.groupBy("source_file").agg(F.concat_ws("-", F.count("*"), F.hex(total)).alias("content"))


def load_files_once(spark: SparkSession, stacked: DataFrame, table_path: str) -> DataFrame:
    """Load every source file that is new or has changed into a table partitioned
    by ``ano`` and ``mes``, and return the rows of each file's last content.

    Rows lie in a sub-folder for their file and its content.  A load that was
    interrupted is written again over what it left; a file's content enters the
    load log only after its rows are committed, and a corrected file's earlier rows
    are no longer read.  Only file names and contents, one per monthly file, reach
    the driver.
    """
    log_path = f"{table_path}__loaded"
    log_schema = "source_file string, content string, load bigint"
    log = spark.read.schema(log_schema).parquet(log_path).collect() if path_exists(spark, log_path) else []
    current = {r["source_file"]: r["content"] for r in sorted(log, key=lambda r: r["load"])}
    found = {r["source_file"]: r["content"] for r in file_contents(stacked).collect()}
    pending = [(name, content) for name, content in found.items() if current.get(name) != content]
    if pending:
        contents = F.broadcast(spark.createDataFrame(pending, "source_file string, content string"))
        # rebalance: adaptive execution sizes the write tasks per output
        # folder, splitting a large monthly file over many tasks and merging
        # small ones, so file counts follow the data size
        (
            stacked.join(contents, "source_file")
            .hint("rebalance", "ano", "mes", "source_file", "content")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ano", "mes", "source_file", "content")
            .parquet(table_path)
        )
        load = max((r["load"] for r in log), default=0) + 1
        spark.createDataFrame([(*p, load) for p in pending], log_schema).write.mode("append").parquet(log_path)
    current |= dict(pending)
    if not current:
        return spark.createDataFrame([], STACKED_SCHEMA).select(*STACKED_COLUMNS)
    latest = F.broadcast(spark.createDataFrame(list(current.items()), "source_file string, content string"))
    rows = spark.read.schema(f"{STACKED_SCHEMA}, content string").option("basePath", table_path).parquet(table_path)
    return rows.join(latest, ["source_file", "content"]).select(*STACKED_COLUMNS)


def monthly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack every monthly listing file into one table of the kept columns,
    with year and month from the scrape date; write it partitioned by
    ``ano`` and ``mes`` and return the stored rows."""
    stacked = stack_monthly(read_table(spark, data_dir, "listings"))
    return load_files_once(spark, stacked, job_path(spark, "listing_monthly_ingest", "stacked", data_dir))


def stacked_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked rows without the load bookkeeping, for jobs that start
    from the stacked table's definition."""
    return stack_monthly(read_table(spark, data_dir, "listings"))
