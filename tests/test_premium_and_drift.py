"""Amenity premiums and feature drift against plain Python."""

from __future__ import annotations

import os
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabwright.functions import list_items
from tabwright.plans import drift, listing_features
from tabwright.plans.quotes import REQUEST_CATEGORIES, REQUEST_NUMERIC
from tabwright.tables import read_table


def items_of(text):
    found, item, quoted = [], "", False
    for c in re.sub(r"^\{|\}$", "", text) + ",":
        quoted ^= c == '"'
        if c == "," and not quoted:
            found.append(item[1:-1] if len(item) > 1 and item[0] == item[-1] == '"' else item)
            item = ""
        else:
            item += c
    return set(found) - {""}


def test_list_items(spark):
    texts = ['{}', '{Fan,"Smart screen",Hob}', '{"a,b",a,,a," b",""}', '{é,untranslated: x.y}', None, "{" + "x," * 50_000 + "}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", list_items("t").alias("i")).collect()
    assert all(r["i"] is None if r["t"] is None else set(r["i"]) == items_of(r["t"]) and len(r["i"]) == len(set(r["i"])) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feature_drift(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    features = listing_features.build(spark, data_dir, "drift_test")
    known, label = features.rows.collect(), {(r["column"], r["level"]): r["label"] for r in features.levels.collect()}
    months = defaultdict(list)
    for r in read_table(spark, data_dir, "quote_requests").collect():
        months[r["submitted_at"].date().replace(day=1)].append(r)
    want = {}
    for month, rows in months.items():
        for c in REQUEST_NUMERIC + REQUEST_CATEGORIES:
            a = Counter(label.get((c, r[c]), r[c]) for r in rows if r[c] is not None)
            b = Counter(r[c] for r in known if r[c] is not None)
            if a and b:
                gap = {v: a[v] / a.total() - b[v] / b.total() for v in a | b}
                total, sums = 0.0, []
                for v in sorted(gap):
                    total += gap[v]
                    sums.append(abs(total))
                want[month, c] = (a.total(), pytest.approx(max(sums) if c in REQUEST_NUMERIC else sum(map(abs, gap.values())) / 2, abs=1e-9))
    got = {(r["month"], r["column"]): (r["requests"], r["distance"]) for r in drift.feature_drift(spark, data_dir).collect()}
    assert got == want and want


def test_equal_and_separate_distributions(spark):
    rows = spark.createDataFrame([("m", "c", float(i % 7)) for i in range(70)] + [("n", "c", 99.0)], "month string, column string, value double")
    known = rows.where("month = 'm'").select("column", "value")
    got = {r["month"]: r["distance"] for r in drift.largest_gaps(rows, "month", known).collect()}
    assert got == {"m": 0.0, "n": 1.0}
    text = rows.withColumn("value", F.col("value").cast("string"))
    got = {r["month"]: r["distance"] for r in drift.level_gaps(text, "month", text.where("month = 'm'").select("column", "value")).collect()}
    assert got == {"m": pytest.approx(0, abs=1e-12), "n": 1.0}
