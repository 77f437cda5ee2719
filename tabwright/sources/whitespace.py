"""Whitespace-separated numeric text with a preamble and records wrapped
over two lines, read as lines from a table (or text files)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_fields(line) -> F.Column:
    """Trim white space at both ends and split on runs of white space; a
    blank line has no fields."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def stitch_records(
    lines: DataFrame,
    file_col: str,
    line_no_col: str,
    line_col: str,
    skip: int,
    first_names: Sequence[str],
    second_names: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Rebuild records wrapped over two lines.

    Per file, lines numbered below ``skip`` are preamble.  The remaining
    lines pair up in line order (blank lines included): lines 0 and 1 of the
    body form record 0, lines 2 and 3 record 1, and so on.  A record is
    valid when its first line has ``len(first_names)`` fields, its second
    ``len(second_names)``, all readable as numbers.

    The body order is a window per file; a file holds a bounded number of
    lines, and different files are numbered in parallel.  The two halves
    are paired with an equi-join on (file, record).

    Returns ``(records, rejects)``: records with one double per name, and
    rejected records or unpaired lines with their line numbers and reason.
    """
    first_names = list(first_names)
    second_names = list(second_names)
    body = lines.where(F.col(line_no_col) >= skip)
    k = F.row_number().over(Window.partitionBy(file_col).orderBy(line_no_col)) - 1
    body = body.select(
        F.col(file_col).alias("file_name"),
        F.col(line_no_col).alias("line_no"),
        split_fields(F.col(line_col)).alias("fields"),
        k.alias("_k"),
    ).withColumn("record_no", F.floor(F.col("_k") / 2).cast("long")).withColumn("_half", F.col("_k") % 2)
    a = body.where(F.col("_half") == 0).select("file_name", "record_no", F.col("line_no").alias("line_a"), F.col("fields").alias("f1"))
    b = body.where(F.col("_half") == 1).select("file_name", "record_no", F.col("line_no").alias("line_b"), F.col("fields").alias("f2"))
    pairs = a.join(b, ["file_name", "record_no"], "full_outer")

    def numbers(arr, count):
        return [F.col(arr)[i].try_cast("double") for i in range(count)]

    n1 = numbers("f1", len(first_names))
    n2 = numbers("f2", len(second_names))
    all_numbers = F.lit(True)
    for c in n1 + n2:
        all_numbers = all_numbers & c.isNotNull()
    paired = F.col("line_a").isNotNull() & F.col("line_b").isNotNull()
    valid = paired & (F.size("f1") == len(first_names)) & (F.size("f2") == len(second_names)) & all_numbers
    records = pairs.where(valid).select(
        "file_name", "record_no",
        *[c.alias(name) for c, name in zip(n1, first_names)],
        *[c.alias(name) for c, name in zip(n2, second_names)],
    )
    rejects = pairs.where(~valid).select(
        "file_name", "record_no", "line_a", "line_b",
        F.when(~paired, F.lit("unpaired_line")).otherwise(F.lit("invalid_record")).alias("reason"),
    )
    return records, rejects
