"""Sketch-based jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import numpy as np
import pytest

from compare import duck
from tabwright.plans import listings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_hosts_within_five_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r["source_file"]: (r["hosts"], r["listings"]) for r in listings.approx_distinct_hosts(spark, data_dir).collect()}
    exact = duck(data_dir).execute(
        "SELECT source_file, COUNT(DISTINCT host_id), COUNT(DISTINCT id) FROM listings GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for f, h, l in exact:
        assert abs(got[f][0] - h) <= 0.05 * h and abs(got[f][1] - l) <= 0.05 * l


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_deciles_within_rank_error(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = listings.approx_price_quantiles(spark, data_dir).toPandas()
    prices = duck(data_dir).execute(
        "SELECT room_type, TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) AS p FROM listings "
        "WHERE room_type IS NOT NULL"
    ).fetchall()
    by_room: dict = {}
    for room, p in prices:
        if p is not None:
            by_room.setdefault(room, []).append(p)
    for room, g in got.groupby("room_type"):
        vals = np.sort(np.array(by_room[room]))
        n = len(vals)
        g = g.sort_values("q")
        assert (np.diff(g["value"].to_numpy()) >= 0).all()
        for q, v in zip(g["q"], g["value"]):
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1
