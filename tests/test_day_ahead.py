"""Day-ahead forecasts against plain Python, and scaling there and back."""

from __future__ import annotations

import os
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tabwright.functions.scaling import in_units, mean_and_scale, scaled
from tabwright.plans.day_ahead import day_ahead
from tabwright.tables import read_table


def by_day(values):
    return statistics.fmean(values), statistics.pstdev(values) or 1.0


def standard(values, by):
    return [(v - by[0]) / by[1] for v in values]


def expected(rows):
    hours = defaultdict(lambda: ([], []))
    for station, text, p, t in {(r["station_id"], r["date_time"]): (r["station_id"], r["date_time"], r["p_mbar"], r["t_degc"]) for r in rows}.values():
        try:
            at = datetime.strptime(text, "%d.%m.%Y %H:%M:%S")
        except ValueError:
            continue
        for values, v in zip(hours[station, at.date(), at.hour], (p, t)):
            if v is not None:
                values.append(v)
    days = {}
    for station, day in {k[:2] for k in hours}:
        both = [hours.get((station, day, h), ([], [])) for h in range(24)]
        if all(p and t for p, t in both):
            days[station, day] = [[statistics.fmean(x[c]) for x in both] for c in (0, 1)]
    result, one = {}, timedelta(days=1)
    for (station, day), values in days.items():
        own = [by_day(v) for v in values]
        shape = [x for v, b in zip(values, own) for x in standard(v, b)]
        near = []
        for (other, past), old in days.items():
            if other == station and past < day and (station, past + one) in days:
                then = [x for v in old for x in standard(v, by_day(v))]
                near.append((sum((a - b) ** 2 for a, b in zip(shape, then)), past))
        if len(near) >= 5:
            for h in range(24):
                result[station, day + one, h] = tuple(statistics.fmean(
                    (days[station, past + one][c][h] - by_day(days[station, past][c])[0]) / by_day(days[station, past][c])[1]
                    for _, past in sorted(near)[:5]) * own[c][1] + own[c][0] for c in (0, 1))
    return result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_day_ahead(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {tuple(r[:3]): tuple(r[3:]) for r in day_ahead(spark, data_dir).collect()}
    want = expected(read_table(spark, data_dir, "weather_readings").collect())
    assert got.keys() == want.keys() and (got or folder == "odd")
    for key, values in want.items():
        assert got[key] == pytest.approx(values, abs=1e-6)


def test_scaled_values_return_to_their_units(spark):
    rows = spark.createDataFrame([([1.0, 2.0, 6.0],), ([4.0, 4.0, 4.0],), ([-1e6, 1e-3, 7.5],)], "v array<double>")
    rows = rows.withColumn("by", mean_and_scale("v")).withColumn("z", scaled("v", "by"))
    for r in rows.withColumn("back", F.transform("z", lambda z: in_units(z, "by"))).collect():
        assert r["back"] == pytest.approx(r["v"], abs=1e-9)
        assert sum(r["z"]) == pytest.approx(0, abs=1e-9)
        assert (r["by"]["scale"] == 1.0) if len(set(r["v"])) == 1 else sum(z * z for z in r["z"]) == pytest.approx(len(r["v"]))
