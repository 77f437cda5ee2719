"""Listing price models: one-hot vocabulary, seeded split, linear,
random-forest and extra-trees regressors, feature ablation, a deployable
model that carries its own cleaning state, and bulk scoring of quote
requests with it."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.clean import seeded_uniform
from tabwright.operators.evaluate import rank_models, regression_metrics
from tabwright.operators.forests import Forest, Growth, fit_forests
from tabwright.operators.linear import fit_least_squares
from tabwright.operators.ordered import held_out, occurrences, ordinal
from tabwright.plans import listing_features
from tabwright.plans.listing_features import CATEGORY_COLUMNS, FEATURE_COLUMNS
from tabwright.session import job_path, materialize, write_table

SPLIT_SEED = 10
TEST_SHARE = 0.25
LABEL = "price"
NUMERIC_FEATURES = [
    "host_is_superhost", "host_listings_count", "latitude", "longitude", "accommodates", "bathrooms",
    "bedrooms", "beds", "extra_people", "minimum_nights", "instant_bookable", "is_business_travel_ready",
    "ano", "mes", "n_amenities",
]
# Both forests have 100 fully grown trees that try every feature at each node.
FORESTS = {"forest": Growth(), "extra_trees": Growth(random_cuts=True, bootstrap=False)}
ABLATIONS = [
    ("all", []),
    ("no_business_travel", ["is_business_travel_ready"]),
    ("no_business_travel_no_bed_type", ["is_business_travel_ready", "bed_type"]),
]
DEPLOYED_VARIANT = "no_business_travel_no_bed_type"
PRICE_GROUPS = 5


# --- vocabulary and encoding ---------------------------------------------------------


def vocabulary_of(features: DataFrame) -> DataFrame:
    """Per category column, one row per distinct level: indicator name
    ``column_level``, position in ascending byte order, and rows."""
    parts = [
        features.groupBy(F.col(c).alias("level")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(c).alias("column"), "level", "rows"
        )
        for c in CATEGORY_COLUMNS
    ]
    long = reduce(DataFrame.unionByName, parts)
    # one row per (column, level): the vocabulary, not the data
    from pyspark.sql import Window

    w = Window.partitionBy("column").orderBy(F.col("level").cast("binary"))
    return long.select(
        "column", "level", F.concat(F.col("column"), F.lit("_"), F.col("level")).alias("indicator"),
        (F.row_number().over(w) - 1).cast("int").alias("position"), "rows",
    )


@dataclass
class Encoding:
    """Category levels per column (sorted) and the resulting feature order."""

    levels: dict[str, list[str]]
    numeric: list[str]
    dropped: list[str] = field(default_factory=list)

    @property
    def indicator_names(self) -> list[str]:
        return [f"{c}_{v}" for c in CATEGORY_COLUMNS if c not in self.dropped for v in self.levels.get(c, [])]

    @property
    def feature_names(self) -> list[str]:
        return [c for c in self.numeric if c not in self.dropped] + self.indicator_names

    def internal_names(self) -> list[str]:
        return [f"_x{i}" for i in range(len(self.feature_names))]

    def encode(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus one column per feature (``_x0``, ``_x1`` ...),
        indicators 1.0 where the text matches exactly, else 0.0."""
        cols = [F.col(c).cast("double") for c in self.numeric if c not in self.dropped]
        for c in CATEGORY_COLUMNS:
            if c in self.dropped:
                continue
            for v in self.levels.get(c, []):
                cols.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
        names = self.internal_names()
        return df.select(*keep, *[e.alias(n) for e, n in zip(cols, names)])

    def to_json(self) -> str:
        return json.dumps({"levels": self.levels, "numeric": self.numeric, "dropped": self.dropped})

    @staticmethod
    def from_json(text: str) -> Encoding:
        d = json.loads(text)
        return Encoding(d["levels"], d["numeric"], d["dropped"])


def fit_encoding(features: DataFrame, dropped: list[str] | None = None) -> Encoding:
    """Sorted levels of each category column: one small row per level.

    ``dropped`` columns, such as those too sparse to keep, are no features.
    """
    vocab = vocabulary_of(features).select("column", "level", "position").collect()
    levels: dict[str, list[str]] = {c: [] for c in CATEGORY_COLUMNS}
    for r in sorted(vocab, key=lambda r: (r["column"], r["position"])):
        if r["level"] is not None:
            levels[r["column"]].append(r["level"])
    return Encoding(levels, list(NUMERIC_FEATURES), list(dropped or []))


# --- split ----------------------------------------------------------------------------


def split_rows(features: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Every feature row (copies kept) with ``split`` 'train' or 'test'.

    Exactly the rounded ``test_share`` of the row occurrences is 'test', drawn
    by a seeded hash of values and copy number: repeatable and independent of
    partitioning; copies are counted first, so a row repeated very often is
    expanded by many tasks.
    """
    occ = occurrences(features, FEATURE_COLUMNS)
    drawn = held_out(occ, [*FEATURE_COLUMNS, "_occurrence"], test_share, seed, "_test")
    return drawn.withColumn("split", F.when(F.col("_test"), "test").otherwise("train")).drop("_occurrence", "_test")


# --- the deployable model ------------------------------------------------------------------


@dataclass
class PriceModel:
    """A fitted price model with everything needed to score raw rows:
    encoding (levels and feature order), the raw-level → collapsed-label
    map, the trim fences, and the learner itself."""

    kind: str
    encoding: Encoding
    learner: object
    level_map: dict[str, dict[str, str]]
    fences: list[dict]

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns and ``prediction`` for rows holding the model's
        input columns (categories already mapped to training labels)."""
        spark = df.sparkSession
        enc = self.encoding.encode(df, keep)
        names = self.encoding.internal_names()
        if self.kind in FORESTS:
            return enc.select(*keep, self.learner.predict_column(spark, names).alias("prediction"))
        intercept, coefs = self.learner
        expr: Column = F.lit(float(intercept))
        for n, b in zip(names, coefs):
            expr = expr + F.col(n) * F.lit(float(b))
        return enc.select(*keep, expr.alias("prediction"))

    def save(self, path: str, spark: SparkSession) -> None:
        meta = {
            "kind": self.kind,
            "encoding": self.encoding.to_json(),
            "level_map": self.level_map,
            "fences": self.fences,
        }
        if self.kind == "linear":
            intercept, coefs = self.learner
            meta["linear"] = {"intercept": float(intercept), "coefficients": [float(c) for c in coefs]}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").parquet(f"{path}/meta")
        if self.kind in FORESTS:
            self.learner.save(f"{path}/learner", spark)

    @staticmethod
    def load(path: str, spark: SparkSession) -> PriceModel:
        meta = json.loads(spark.read.parquet(f"{path}/meta").first()["meta"])
        kind = meta["kind"]
        if kind in FORESTS:
            learner = Forest.load(f"{path}/learner", spark)
        else:
            learner = (meta["linear"]["intercept"], np.array(meta["linear"]["coefficients"]))
        return PriceModel(kind, Encoding.from_json(meta["encoding"]), learner, meta["level_map"], meta["fences"])


def _level_map(prep: listing_features.PriceFeatures) -> dict[str, dict[str, str]]:
    rows = prep.levels.where(F.col("level").isNotNull()).select("column", "level", "label").collect()
    out: dict[str, dict[str, str]] = {}
    for r in rows:
        out.setdefault(r["column"], {})[r["level"]] = r["label"]
    return out


def _fences(prep: listing_features.PriceFeatures) -> list[dict]:
    return [
        {"step": step, "column": f.column, "q1": f.q1, "q3": f.q3, "lo": f.lo, "hi": f.hi}
        for step, f in prep.fences
    ]


def fit_model(kind: str, train_enc: DataFrame, encoding: Encoding, prep) -> PriceModel:
    names = encoding.internal_names()
    if kind == "linear":
        fit = fit_least_squares(train_enc, names, LABEL)
        learner = (fit.intercept, fit.coefficients)
    else:
        learner = fit_forests(train_enc, {kind: names}, LABEL, FORESTS[kind])[kind]
    return PriceModel(kind, encoding, learner, _level_map(prep), _fences(prep))


# --- jobs -----------------------------------------------------------------------------------


@dataclass
class Prepared:
    prep: listing_features.PriceFeatures
    rows: DataFrame  # feature rows with split


def prepared(spark: SparkSession, data_dir: str, job: str) -> Prepared:
    prep = listing_features.build(spark, data_dir, job)
    rows = materialize(split_rows(prep.rows), spark, job, "split_rows", data_dir)
    return Prepared(prep, rows)


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators of the cleaned categories in sorted order, with rows."""
    return vocabulary_of(listing_features.build(spark, data_dir, "listing_one_hot_vocabulary").rows)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned listing row assigned to train or test (25%), seeded."""
    return split_rows(listing_features.build(spark, data_dir, "listing_random_split").rows).select(
        "id", "source_file", "split"
    )


def _evaluate(models: dict[str, PriceModel], test: DataFrame) -> DataFrame:
    preds = [
        m.predict(test, ["id", "source_file", LABEL]).select(
            F.lit(name).alias("model"), "id", "source_file", F.col(LABEL).alias("actual"), "prediction"
        )
        for name, m in models.items()
    ]
    return reduce(DataFrame.unionByName, preds)


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, random-forest and extra-trees price models on the cleaned
    listings, ranked on the held-out 25% by R² then RMSE.  Writes the test
    predictions and saves the best model with its cleaning state."""
    job = "listing_price_model"
    p = prepared(spark, data_dir, job)
    encoding = fit_encoding(p.rows, p.prep.sparse)
    train = encoding.encode(p.rows.where(F.col("split") == "train"), [LABEL])
    train = materialize(train, spark, job, "train_encoded", data_dir)
    test = p.rows.where(F.col("split") == "test")
    models = {k: fit_model(k, train, encoding, p.prep) for k in ("linear", "forest", "extra_trees")}
    pred_path = job_path(spark, job, "test_predictions", data_dir)
    write_table(_evaluate(models, test), pred_path)
    preds = spark.read.parquet(pred_path)
    metrics = regression_metrics(preds, "actual", "prediction", ["model"])
    counts = p.rows.agg(F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")).first()
    ranked = rank_models(metrics, F.col("r2").desc(), F.col("rmse").asc()).select(
        "model", "rank", "r2", "rmse", "mae",
        F.lit(int(counts["n_train"])).cast("long").alias("n_train"),
        F.lit(int(counts["n_test"])).cast("long").alias("n_test"),
    )
    ranked = ranked.persist()
    best = ranked.where(F.col("rank") == 1).first()["model"]
    models[best].save(job_path(spark, job, "best_model", data_dir), spark)
    return ranked


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra-trees models refitted without feature groups on the same split;
    the smallest variant is saved as the deployed model."""
    job = "listing_feature_ablation"
    p = prepared(spark, data_dir, job)
    full = fit_encoding(p.rows, p.prep.sparse)
    rows = []
    test_raw = p.rows.where(F.col("split") == "test")
    train = materialize(full.encode(p.rows.where(F.col("split") == "train"), [LABEL]), spark, job, "train", data_dir)
    encoded = dict(zip(full.feature_names, full.internal_names()))
    encodings = {v: Encoding(full.levels, full.numeric, [*full.dropped, *dropped]) for v, dropped in ABLATIONS}
    forests = fit_forests(train, {v: [encoded[f] for f in e.feature_names] for v, e in encodings.items()}, LABEL,
                          FORESTS["extra_trees"])
    for variant, encoding in encodings.items():
        model = PriceModel("extra_trees", encoding, forests[variant], _level_map(p.prep), _fences(p.prep))
        preds = model.predict(test_raw, [LABEL]).select(F.col(LABEL).alias("actual"), "prediction")
        m = regression_metrics(preds, "actual", "prediction").first()
        rows.append((variant, len(encoding.feature_names), int(m["n"]), m["r2"], m["rmse"], m["mae"]))
        if variant == DEPLOYED_VARIANT:
            model.save(deployed_model_path(spark, data_dir), spark)
    return spark.createDataFrame(rows, "variant string, n_features int, n_test bigint, r2 double, rmse double, mae double")


def deployed_model_path(spark: SparkSession, data_dir: str) -> str:
    return job_path(spark, "listing_feature_ablation", "deployed_model", data_dir)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best price model with its cleaning state, load it back, and
    score every feature row with both copies."""
    job = "listing_model_round_trip"
    p = prepared(spark, data_dir, job)
    encoding = fit_encoding(p.rows, p.prep.sparse)
    train = materialize(encoding.encode(p.rows.where(F.col("split") == "train"), [LABEL]), spark, job, "train_encoded", data_dir)
    model = fit_model("extra_trees", train, encoding, p.prep)
    path = job_path(spark, job, "model", data_dir)
    model.save(path, spark)
    loaded = PriceModel.load(path, spark)
    rows = p.prep.rows.withColumn("_rid", F.monotonically_increasing_id())
    rows = materialize(rows, spark, job, "rows", data_dir)
    before = model.predict(rows, ["_rid", "id", "source_file"]).withColumnRenamed("prediction", "prediction_before")
    after = loaded.predict(rows, ["_rid"]).withColumnRenamed("prediction", "prediction_after")
    return before.join(after, "_rid").select("id", "source_file", "prediction_before", "prediction_after")


def dealt_ids(rows: DataFrame, groups: int, seed: int) -> DataFrame:
    """(id, group): the distinct ids dealt at random into groups whose sizes differ by at most one."""
    drawn = rows.select("id").distinct().withColumn("_u", seeded_uniform(seed, "id"))
    dealt = ordinal(drawn, [], ["_u", "id"], F.floor(F.col("_u") * 1024).cast("long"), "_place")
    return dealt.select("id", (F.col("_place") % groups).cast("int").alias("group"))


def mispriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price beside what a model expects that was trained without
    any row of that listing.

    The ids are dealt into five groups; an extra-trees model trained on four of
    them prices the fifth.  Writes R², RMSE and MAE over all rows.  Without rows
    in the other groups there is no expected price.
    """
    job = "listing_mispriced"
    prep = listing_features.build(spark, data_dir, job)
    encoding = fit_encoding(prep.rows, [*prep.sparse, *ABLATIONS[-1][1]])
    groups = materialize(dealt_ids(prep.rows, PRICE_GROUPS, SPLIT_SEED), spark, job, "groups", data_dir)
    kept = ["id", "source_file", "group", LABEL]
    rows = materialize(encoding.encode(prep.rows.join(groups, "id"), kept), spark, job, "rows", data_dir)
    names = encoding.internal_names()
    parts = []
    for group in range(PRICE_GROUPS):
        forest = fit_forests(rows.where(F.col("group") != group), {"others": names}, LABEL, FORESTS["extra_trees"])["others"]
        expected = F.nanvl(forest.predict_column(spark, names), F.lit(None).cast("double"))
        parts.append(rows.where(F.col("group") == group).select(*kept, expected.alias("expected_price")))
    priced = materialize(reduce(DataFrame.unionByName, parts), spark, job, "priced", data_dir)
    write_table(regression_metrics(priced.where("expected_price is not null"), LABEL, "expected_price"),
                job_path(spark, job, "metrics", data_dir))
    return priced.withColumn("gap", F.col(LABEL) - F.col("expected_price"))


def load_or_train_deployed(spark: SparkSession, data_dir: str) -> PriceModel:
    path = deployed_model_path(spark, data_dir)
    try:
        return PriceModel.load(path, spark)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        feature_ablation(spark, data_dir)
        return PriceModel.load(path, spark)
