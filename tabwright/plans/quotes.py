"""Pricing quote requests with the deployed listing model, in bulk."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.plans.listing_models import PriceModel, load_or_train_deployed
from tabwright.session import job_path, write_table
from tabwright.tables import read_table

REQUEST_NUMERIC = [
    "host_is_superhost", "host_listings_count", "latitude", "longitude", "accommodates", "bathrooms",
    "bedrooms", "beds", "extra_people", "minimum_nights", "instant_bookable", "ano", "mes", "n_amenities",
]
REQUEST_CATEGORIES = ["property_type", "room_type", "cancellation_policy"]


def _lookup(mapping: dict[str, str]):
    """A literal map column from training level to label (one entry per
    training level: the model's vocabulary, not data)."""
    if not mapping:
        return None
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def score_requests(requests: DataFrame, model: PriceModel) -> DataFrame:
    """``request_id``, ``status`` and ``predicted_price`` for each request.

    Categories match training levels by exact text; a collapsed training
    level and the collapsed label itself give the same price; an unseen level sets all of its
    column's indicators to 0 (status 'unknown_category').  Any null feature
    gives 'missing_value' and no price.  Stateless, so it serves both bulk
    tables and streaming micro-batches.
    """
    enc = model.encoding
    used_numeric = [c for c in enc.numeric if c not in enc.dropped]
    used_categories = [c for c in REQUEST_CATEGORIES if c not in enc.dropped]
    mapped = []
    known = F.lit(True)
    for c in used_categories:
        # A label that rare levels were collapsed to is a level itself.
        m = {v: v for v in enc.levels.get(c, [])} | model.level_map.get(c, {})
        look = _lookup(m)
        label = F.try_element_at(look, F.col(c)) if look is not None else F.lit(None).cast("string")
        mapped.append(label.alias(c))
        known = known & label.isNotNull()
    missing = F.lit(False)
    for c in [*used_numeric, *used_categories]:
        missing = missing | F.col(c).isNull()
    prepared = requests.select(
        "request_id",
        *[F.col(c) for c in used_numeric],
        *mapped,
        F.when(missing, F.lit("missing_value")).when(~known, F.lit("unknown_category")).otherwise(F.lit("scored")).alias("status"),
    )
    scored = model.predict(prepared, ["request_id", "status"])
    return scored.select(
        "request_id", "status",
        F.when(F.col("status") == "missing_value", F.lit(None).cast("double")).otherwise(F.col("prediction")).alias("predicted_price"),
    )


def bulk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every quote request with the deployed listing model; writes the
    scored requests and a quarantine of requests with missing values."""
    model = load_or_train_deployed(spark, data_dir)
    requests = read_table(spark, data_dir, "quote_requests")
    out = score_requests(requests, model)
    path = job_path(spark, "quote_bulk_score", "scored", data_dir)
    write_table(out, path)
    stored = spark.read.parquet(path)
    quarantine = requests.join(stored.where(F.col("status") == "missing_value").select("request_id"), "request_id", "left_semi")
    write_table(quarantine, job_path(spark, "quote_bulk_score", "quarantine", data_dir))
    return stored
