"""Decision-tree jobs on text labels: a music-genre recommender reported node
by node from its saved copy, and a game-publisher classifier; plus the
advertising sales models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.evaluate import regression_metrics
from tabwright.operators.forests import Growth, fit_forest
from tabwright.operators.gini_tree import grow_gini_tree, leaves_by_gini, slice_columns, tree_class
from tabwright.operators.learners import TREE_DEPTH
from tabwright.operators.linear import fit_least_squares
from tabwright.operators.ordered import held_out, occurrences
from tabwright.session import job_path, materialize, write_table
from tabwright.tables import read_table

MUSIC_FEATURES = ["age", "gender"]
PUBLISHER_DEPTH = 12
SALES_SLICES = 64


def music_genre_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a full Gini tree of genre on age and gender, save it, load it back,
    write every listener's predicted genre and report the loaded tree node by node."""
    listeners = read_table(spark, data_dir, "music_listeners").where(F.col("age").isNotNull())
    nodes = materialize(grow_gini_tree(listeners, MUSIC_FEATURES, "genre"), spark, "music_genre_tree", "tree", data_dir)
    predicted = listeners.select("listener_id", tree_class(nodes).alias("predicted_genre"))
    write_table(predicted, job_path(spark, "music_genre_tree", "predictions", data_dir))
    return nodes


def game_publisher_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher from release year and global sales with one decision tree
    (every training publisher a class), against the majority-class baseline."""
    df = read_table(spark, data_dir, "game_sales").where(F.col("year").isNotNull() & F.col("publisher").isNotNull())
    columns = df.columns
    df = held_out(occurrences(df, columns), [*columns, "_occurrence"], 0.2, 5, "_test").persist()
    train = df.where(~F.col("_test"))
    test = df.where(F.col("_test"))
    # Rows that agree in publisher and slices are counted once; the tree needs no more of them.
    features = ["year", "global_sales"]
    sliced = df.select("publisher", "_test", *slice_columns(train, features, SALES_SLICES)).groupBy("publisher", *features).agg(
        F.count_if(~F.col("_test")).alias("known"), F.count_if("_test").alias("asked"))
    leaves = leaves_by_gini(sliced, features, "publisher", "known", PUBLISHER_DEPTH)
    per_leaf = leaves.groupBy("_node", "publisher").agg(F.sum("known").alias("known"), F.sum("asked").alias("asked"))
    # A leaf's class is its most frequent publisher, of equal ones the first in byte order.
    first = F.struct(-F.col("known"), F.col("publisher").cast("binary"))
    right = per_leaf.groupBy("_node").agg(F.min_by("asked", first).alias("right"), F.sum("asked").alias("asked"))
    acc = right.agg(F.try_divide(F.sum("right"), F.sum("asked")).alias("a")).first()["a"]
    counts = train.groupBy("publisher").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("publisher").cast("binary")).first()
    majority = top["publisher"] if top else None
    base_acc = test.agg(F.avg((F.col("publisher") == F.lit(majority)).cast("double")).alias("b")).first()["b"]
    n_classes = counts.count()
    n_train, n_test = train.count(), test.count()
    df.unpersist()
    return spark.createDataFrame(
        [(n_train, n_test, n_classes, acc, base_acc)],
        "n_train bigint, n_test bigint, n_classes bigint, accuracy double, baseline_accuracy double",
    )


AD_FEATURES = ["tv", "radio", "jornal"]
AD_COLUMNS = ["campaign_id", "market", "week_start", "tv", "radio", "jornal", "vendas"]


def ad_sales_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model and random forest of sales on the three spends, compared
    on a seeded 30% held out."""
    df = read_table(spark, data_dir, "ad_campaigns").na.drop(subset=[*AD_FEATURES, "vendas"])
    occ = occurrences(df, AD_COLUMNS)
    rows = held_out(occ, [*AD_COLUMNS, "_occurrence"], 0.3, 11, "_test").persist()
    train = rows.where(~F.col("_test"))
    test = rows.where(F.col("_test"))
    fit = fit_least_squares(train, AD_FEATURES, "vendas")
    lin = test.select(F.lit("linear").alias("model"), F.col("vendas").alias("y"), fit.predict().alias("p"))
    forest = fit_forest(train, AD_FEATURES, "vendas", Growth(max_depth=TREE_DEPTH))
    fp = test.select(F.lit("forest").alias("model"), F.col("vendas").alias("y"), forest.predict_column(spark).alias("p"))
    m = regression_metrics(lin.unionByName(fp), "y", "p", ["model"]).collect()
    rows.unpersist()
    return spark.createDataFrame(
        [(r["model"], r["r2"], r["mae"], r["mse"], r["rmse"], int(r["n"])) for r in m],
        "model string, r2 double, mae double, mse double, rmse double, n_test bigint",
    )
