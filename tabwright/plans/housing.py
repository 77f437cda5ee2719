"""Housing-tract jobs: ingest of wrapped whitespace-separated records,
descriptive statistics, a least-squares price fit and its residuals, and a
leaderboard of four price regressors."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import profile
from tabwright.operators.evaluate import rank_models, regression_metrics
from tabwright.operators.forests import Growth, fit_forest
from tabwright.operators.learners import (
    TREE_DEPTH,
    boosted_regressor,
    fit_kernel_regressor,
    vector_of,
)
from tabwright.operators.linear import fit_least_squares
from tabwright.operators.ordered import held_out
from tabwright.session import job_path, write_table
from tabwright.sources.whitespace import stitch_records
from tabwright.tables import read_table

FIRST_LINE = ["CRIM", "ZN", "INDUS", "CHAS", "NOX", "RM", "AGE", "DIS", "RAD", "TAX", "PTRATIO"]
SECOND_LINE = ["B", "LSTAT", "PRICE"]
FIELDS = [*FIRST_LINE, *SECOND_LINE]
FEATURES = [*FIRST_LINE, "B", "LSTAT"]
LABEL = "PRICE"
PREAMBLE_LINES = 21
SPLIT_SEED = 42
TEST_SHARE = 0.3


def records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, "housing_lines")
    return stitch_records(lines, "file_name", "line_no", "line", PREAMBLE_LINES, FIRST_LINE, ["B", "LSTAT", "MEDV"])


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skip each file's preamble, rejoin two-line records and name the 14
    fields (MEDV as PRICE).  Writes the record table and a quarantine of
    invalid records and unpaired lines; returns the stored records."""
    recs, rejects = records(spark, data_dir)
    recs = recs.withColumnRenamed("MEDV", "PRICE")
    path = job_path(spark, "housing_ingest", "records", data_dir)
    write_table(recs, path)
    write_table(rejects, job_path(spark, "housing_ingest", "quarantine", data_dir))
    return spark.read.parquet(path)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(spark, data_dir)[0].withColumnRenamed("MEDV", "PRICE")


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the 14 fields."""
    return profile.describe(_records(spark, data_dir), FIELDS)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares price on the 13 other fields over all records: one row
    per term with n and R²; none when the design is rank-deficient or there
    are fewer than 15 records."""
    recs = _records(spark, data_dir)
    fit = fit_least_squares(recs, FEATURES, LABEL)
    schema = "term string, coefficient double, n bigint, r2 double"
    if fit.n < len(FEATURES) + 2 or not fit.full_rank:
        return spark.createDataFrame([], schema)
    scored = recs.select(F.col(LABEL).alias("y"), fit.predict().alias("p"))
    r2 = regression_metrics(scored, "y", "p").first()["r2"]
    rows = [("intercept", fit.intercept, fit.n, r2)] + [
        (name, float(b), fit.n, r2) for name, b in zip(FEATURES, fit.coefficients)
    ]
    return spark.createDataFrame(rows, schema)


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-bin histogram of the all-records fit's residuals with the mean
    prediction per bin."""
    recs = _records(spark, data_dir)
    fit = fit_least_squares(recs, FEATURES, LABEL)
    res = recs.select(fit.predict().alias("prediction"), (F.col(LABEL) - fit.predict()).alias("residual"))
    st = res.agg(F.min("residual").alias("mn"), F.max("residual").alias("mx")).first()
    schema = "bin int, lo double, hi double, rows bigint, mean_prediction double"
    if st["mn"] is None:
        return spark.createDataFrame([], schema)
    mn, mx = float(st["mn"]), float(st["mx"])
    bins = 50
    w = (mx - mn) / bins
    b = F.least(F.floor((F.col("residual") - F.lit(mn)) / F.lit(w)), F.lit(bins - 1)) if w > 0 else F.lit(0)
    counts = res.select(b.cast("int").alias("bin"), "prediction").groupBy("bin").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("prediction").alias("mean_prediction")
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return F.broadcast(grid).join(counts, "bin", "left").select(
        "bin",
        (F.lit(mn) + F.col("bin") * F.lit(w)).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.lit(mx)).otherwise(F.lit(mn) + (F.col("bin") + 1) * F.lit(w)).alias("hi"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "mean_prediction",
    )


def split_records(recs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Seeded 70/30 split by record key, exact to the row and independent of partitioning."""
    drawn = held_out(recs, ["file_name", "record_no"], TEST_SHARE, SPLIT_SEED, "_test")
    return drawn.where("not _test").drop("_test"), drawn.where("_test").drop("_test")


def price_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, random-forest, boosted-tree and kernel regressors of price,
    evaluated on a held-out 30% and ranked by R², then RMSE."""
    recs = _records(spark, data_dir).na.drop(subset=FIELDS)
    recs = recs.persist()
    train, test = split_records(recs)
    preds = []
    fit = fit_least_squares(train, FEATURES, LABEL)
    preds.append(test.select(F.lit("linear").alias("model"), F.col(LABEL).alias("y"), fit.predict().alias("p")))
    forest = fit_forest(train, FEATURES, LABEL, Growth(max_depth=TREE_DEPTH))
    preds.append(test.select(F.lit("forest").alias("model"), F.col(LABEL).alias("y"), forest.predict_column(spark).alias("p")))
    boosted = boosted_regressor().fit(vector_of(train, FEATURES, LABEL))
    preds.append(boosted.transform(vector_of(test, FEATURES, LABEL)).select(
        F.lit("boosted").alias("model"), F.col("label").alias("y"), F.col("prediction").alias("p")))
    kernel = fit_kernel_regressor(train, FEATURES, LABEL)
    preds.append(kernel.transform(test).select(F.lit("kernel").alias("model"), F.col(LABEL).alias("y"),
                                               F.col("prediction").alias("p")))
    allp = reduce(DataFrame.unionByName, preds)
    path = job_path(spark, "housing_price_leaderboard", "test_predictions", data_dir)
    write_table(allp, path)
    m = regression_metrics(spark.read.parquet(path), "y", "p", ["model"])
    n_feat = len(FEATURES)
    m = m.select(
        "model", "r2",
        (F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - n_feat - 1)).alias("adj_r2"),
        "mae", "mse", "rmse", F.col("n").alias("n_test"),
    )
    out = rank_models(m, F.col("r2").desc(), F.col("rmse").asc())
    result = out.select("model", "rank", "r2", "adj_r2", "mae", "mse", "rmse", "n_test")
    recs.unpersist()
    return result
