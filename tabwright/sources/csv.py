"""CSV deliveries: folders whose files differ in their headers, files without
declared types, and rows that only their place in the file identifies.

Text is read as written: an unquoted empty field is null, ``""`` is empty text,
and quotes are doubled inside quotes.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The null marker is a character that no text holds, so that only empty fields are null.
READ_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "inferSchema": "false", "nullValue": "\u0000",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "recursiveFileLookup": "true"}


def file_headers(spark: SparkSession, paths: Sequence[str], sep: str = ",") -> DataFrame:
    """``file`` and ``header`` (column names in order) of every file in ``paths``, files or folders.

    One job for all files: each part of a file is a task of its own that reads
    no further than its first few lines.
    """

    def first_line(batches):
        batch = next(iter(batches), None)
        if batch is not None and batch.column("start")[0].as_py() == 0:
            header = next(csv.reader([batch.column("value")[0].as_py()], delimiter=sep))
            yield pa.RecordBatch.from_pylist([{"file": batch.column("file")[0].as_py(), "header": header}],
                                             schema=pa.schema([("file", pa.string()), ("header", pa.list_(pa.string()))]))

    lines = spark.read.option("recursiveFileLookup", "true").text(list(paths)).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    return lines.mapInArrow(first_line, "file string, header array<string>")


def _grouped_by_header(spark: SparkSession, paths: Sequence[str], sep: str) -> list[tuple[list[str], list[str]]]:
    """(header, its files) for each different header; only file names reach the driver."""
    setting = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, spark.conf.get("spark.sql.files.maxPartitionBytes"))  # no two files share a task
    try:
        groups = file_headers(spark, paths, sep).groupBy("header").agg(F.sort_array(F.collect_list("file"))).collect()
    finally:
        spark.conf.set(setting, before)
    return sorted((list(header), [unquote(f) for f in files]) for header, files in groups)


def file_name(path: Column) -> Column:
    """The last part of a path, as Spark's file metadata give it, with its own letters."""
    return F.url_decode(F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B")))


def read_csv_folder(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], sep: str = ",",
                    types: dict[str, str] | None = None, source: Callable[[Column], Column] = file_name) -> DataFrame:
    """Rows of every CSV file in ``paths`` with the named ``columns``, matched by header name.

    A plain scan gives all files the columns of one header by position, which
    swaps values when files order their columns differently.  Here each different
    header has one scan over all of its files; a column that a file lacks is
    null.  ``source_file`` is made from each row's path by ``source``.  Text that
    can't be read as one of ``types`` becomes null.  Values may hold line
    breaks, so one task reads a file from start to end.
    """
    types = types or {}
    parts = []
    for header, files in _grouped_by_header(spark, paths, sep):
        schema = StructType([StructField(name, StringType()) for name in header])
        rows = spark.read.options(**READ_OPTIONS, multiLine="true", sep=sep).schema(schema).csv(files)
        parts.append(rows.select(*((F.col(f"`{c}`") if c in header else F.lit(None).cast("string")).alias(c) for c in columns),
                                 source(F.col("_metadata.file_path")).alias("source_file")))
    if not parts:
        parts = [spark.createDataFrame([], ", ".join(f"`{c}` string" for c in [*columns, "source_file"]))]
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.select("source_file", *(F.col(f"`{c}`").try_cast(types.get(c, "string")).alias(c) for c in columns))


# --- types ----------------------------------------------------------------------------

_INTEGER = r"^[+-]?\d++$"
_DECIMAL = r"^[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+|(?i:nan|inf|infinity))$"
# Each type is a bit; a cell sets the bits of all types that can hold it.
_TYPES = [("bigint", 1), ("double", 2), ("boolean", 4)]


def _fitting(cell: Column) -> Column:
    return (F.when(cell.rlike(_INTEGER), F.when(cell.try_cast("bigint").isNotNull(), 1 | 2).otherwise(2))
            .when(cell.rlike(_DECIMAL), 2).when(F.lower(cell).isin("true", "false"), 4).otherwise(0))


def inferred_types(table: DataFrame) -> DataFrame:
    """The narrowest type that holds every filled cell of each text column.

    Columns: column, position (from 0), inferred_type (bigint, double, boolean or
    string) and filled, the cells that are neither null nor empty.  All cells
    count; each column needs only two numbers per task: the types that fit
    everything so far, and the count.
    """
    found = table.agg(*(f for i, name in enumerate(table.columns) for cell in [F.col(f"`{name}`")] for f in (
        F.bit_and(F.when(cell != "", _fitting(cell))).alias(f"fit{i}"), F.count_if(cell != "").alias(f"filled{i}"))))

    def named(fit: Column) -> Column:
        out = F
        for name, bit in _TYPES:
            out = out.when(fit.bitwiseAND(F.lit(bit)) > 0, name)
        return out.otherwise("string")

    return found.select(F.inline(F.array(*(F.struct(
        F.lit(name).alias("column"), F.lit(i).alias("position"), named(F.col(f"fit{i}")).alias("inferred_type"),
        F.col(f"filled{i}").alias("filled")) for i, name in enumerate(table.columns)))))


def typed_by_content(table: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """``table`` with every text column cast to its inferred type; empty cells of
    other than text columns become null.  ``types``, a stored result of
    :func:`inferred_types`, saves reading the table for them again."""
    found = inferred_types(table) if types is None else types
    kinds = {r["column"]: r["inferred_type"] for r in found.collect()}  # one row per column
    return table.select(*(F.col(f"`{c}`").try_cast(kinds[c]).alias(c) for c in table.columns))


# --- places in files --------------------------------------------------------------------


def with_position(rows: DataFrame, position: str = "position") -> DataFrame:
    """Number the rows of a file scan 0, 1, 2, ... in file order, files by name.

    Each stretch of a file is read by one task in order, so a row's place in its
    stretch follows from Spark's increasing ids.  The stretches' lengths, one row
    each, give the number of rows before them.  However the files are divided for
    reading, the numbers are the same.
    """
    tagged = rows.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                         F.monotonically_increasing_id().alias("_id"))
    stretches = tagged.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1))
    starts = stretches.select("_file", "_start", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"))
    return tagged.join(F.broadcast(starts), ["_file", "_start"]).withColumn(
        position, F.col("_id") + F.col("_shift")).drop("_file", "_start", "_id", "_shift")


def side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Row n of one file scan beside row n of another, whose column names differ.

    Raises ``ValueError`` if the two don't have equally many rows.
    """
    sizes = left.count(), right.count()
    if sizes[0] != sizes[1]:
        raise ValueError(f"{sizes[0]} rows can't be matched with {sizes[1]} by position")
    return with_position(left, "_position").join(with_position(right, "_position"), "_position").drop("_position")
