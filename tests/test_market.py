"""Comparable listings, incidents and booking terms against plain Python."""

from __future__ import annotations

import math
import os
import re
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tabwright.functions.text import PORTUGUESE_MONTHS
from tabwright.operators.runs import flagged_runs, with_interval


def kilometres(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def month_of(name):
    year, month = re.search(r"(\d{4})\.csv$", name), PORTUGUESE_MONTHS.get(name[:3].lower())
    return date(int(year[1]), month, 1) if year and month else None


def price(text):
    return float(text.replace("$", "").replace(",", ""))


def test_runs_go_on_across_slices(spark):
    start = datetime(2020, 1, 31, 23, 0)
    flags = "0111001111111110" + "1" * 300 + "01"
    rows = spark.createDataFrame([(h, start + timedelta(minutes=10 * i), c == "1") for h in (1, 2) for i, c in enumerate(flags)],
                                 "host int, ts timestamp_ntz, bad boolean")
    runs = flagged_runs(rows, ["host"], "ts", F.col("bad"), F.to_date("ts")).groupBy("host", "run").count().collect()
    assert sorted((r["host"], r["count"]) for r in runs) == sorted((h, len(run)) for h in (1, 2) for run in re.findall("1+", flags))


def test_instants_within_intervals(spark):
    t = datetime(2020, 2, 28, 12)
    spans = spark.createDataFrame([(1, t, t + timedelta(days=3)), (1, t + timedelta(days=4), t + timedelta(days=4)), (2, t, t)],
                                  "host int, a timestamp_ntz, b timestamp_ntz")
    at = [(1, 0), (1, 2), (1, 3), (1, 3.5), (1, 4), (2, 1), (3, 0)]
    moments = spark.createDataFrame([(h, t + timedelta(days=d)) for h, d in at], "host int, ts timestamp_ntz")
    found = with_interval(moments, spans, ["host"], "ts", "a", "b").collect()
    assert sorted((r["host"], (r["ts"] - t).total_seconds() / 86400, r["a"] and (r["a"] - t).days) for r in found) == [
        (1, 0, 0), (1, 2, 0), (1, 3, 0), (1, 3.5, None), (1, 4, 4), (2, 1, None), (3, 0, None)]
