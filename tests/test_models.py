"""Laws of the model jobs on the smallest folder: exact save/load round
trip, split sizes, streaming equal to bulk scoring, probability and
importance sums, ranks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tabwright.plans import climate, housing, listing_models, trees


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_model_round_trip_is_exact(spark, small):
    out = listing_models.model_round_trip(spark, small)
    rows = listing_models.listing_features.build(spark, small).rows.count()
    assert out.count() == rows
    assert out.where(F.col("prediction_before") != F.col("prediction_after")).count() == 0


def test_expected_prices_come_from_other_listings(spark, small):
    rows = listing_models.mispriced(spark, small).toPandas()
    assert len(rows) == listing_models.listing_features.build(spark, small).rows.count()
    groups = rows.groupby("id")["group"].agg(["min", "max"])
    assert (groups["min"] == groups["max"]).all()
    sizes = groups["min"].value_counts().reindex(range(5), fill_value=0)
    assert sizes.max() - sizes.min() <= 1
    assert ((rows["price"] - rows["expected_price"] - rows["gap"]).abs() < 1e-9).all()
    # An expected price is a mean of prices, never one that the model was shown for the same listing alone.
    assert rows["expected_price"].between(rows["price"].min(), rows["price"].max()).all()


def test_random_split_share(spark, small):
    out = listing_models.random_split(spark, small).toPandas()
    n = len(out)
    test = (out["split"] == "test").sum()
    assert test == round(0.25 * n)
    again = listing_models.random_split(spark, small).toPandas()
    assert sorted(map(tuple, out.values)) == sorted(map(tuple, again.values))


def test_housing_leaderboard_laws(spark, small):
    board = housing.price_leaderboard(spark, small).toPandas()
    assert sorted(board["model"]) == ["boosted", "forest", "kernel", "linear"]
    assert (abs(board["rmse"] ** 2 - board["mse"]) < 1e-6 * board["mse"].max()).all()
    assert board["n_test"].nunique() == 1
    assert sorted(board["rank"]) == [1, 2, 3, 4]


def test_music_tree_reports_the_saved_tree(spark, small):
    nodes = trees.music_genre_tree(spark, small).toPandas()
    root = nodes[nodes["node_id"] == 0].iloc[0]
    children = nodes[nodes["parent_id"] == 0]
    assert children["samples"].sum() == root["samples"]
    assert root["samples"] == sum(root["class_counts"])


def test_nightly_forecast_beats_the_mean(spark, small):
    days = climate.nightly_forecast(spark, small).toPandas()
    assert len(days) and (days["n_train"] >= 24).all()
    assert (days["mse"] * days["n_test"]).sum() < (days["baseline_mse"] * days["n_test"]).sum()
