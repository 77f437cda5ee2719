"""File round trips and the wrapped-record reader."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabwright.plans.listings import read_csv_by_name, write_csv
from tabwright.sources.whitespace import stitch_records


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # made-up rows for the test: quotes, separators, line breaks, accents,
    # empty text and nulls
    rows = [
        (1, 'say "hi"; ok', 1.0 / 3.0),
        (2, "line\nbreak, comma", 1e-300),
        (3, "", -0.0),
        (4, None, None),
        (5, "  padded  ", 123456789.123456789),
        (6, "março {Fan,\"Smart screen\"}", 2.5),
        (6, "março {Fan,\"Smart screen\"}", 2.5),
    ]
    df = spark.createDataFrame(rows, "id bigint, text string, x double")
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_csv_by_name(spark, path, df.schema)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_columns_matched_by_header_name(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 2.0)], "id bigint, s string, x double")
    path = str(tmp_path / "csv2")
    write_csv(df.select("x", "s", "id"), path)
    back = read_csv_by_name(spark, path, df.schema)
    assert back.collect() == df.collect()


def test_stitch_records_pairs_lines_and_quarantines(spark):
    lines = [("f", i, "preamble text") for i in range(2)]
    lines += [
        ("f", 2, "  1 2 3"), ("f", 3, "4 5  "),
        ("f", 4, "1 x 3"), ("f", 5, "4 5"),
        ("f", 6, ""), ("f", 7, "4 5"),
        ("f", 8, "7 8 9"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    recs, rejects = stitch_records(df, "file_name", "line_no", "line", 2, ["a", "b", "c"], ["d", "e"])
    got = [tuple(r) for r in recs.orderBy("record_no").collect()]
    assert got == [("f", 0, 1.0, 2.0, 3.0, 4.0, 5.0)]
    reasons = sorted((r["record_no"], r["reason"]) for r in rejects.collect())
    assert reasons == [(1, "invalid_record"), (2, "invalid_record"), (3, "unpaired_line")]
