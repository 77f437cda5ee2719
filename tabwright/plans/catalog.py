"""Summaries of the music-listener and video-game tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.tables import read_table


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners per genre and gender with age statistics."""
    df = read_table(spark, data_dir, "music_listeners")
    return df.groupBy("genre", "gender").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count("age").alias("with_age"),
        F.avg("age").alias("mean_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
    )


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling titles worldwide (top-k per task, then merged)."""
    df = read_table(spark, data_dir, "game_sales")
    order = [F.col("global_sales").desc_nulls_last(), F.col("game_id").asc()]
    top = df.select("game_id", "name", "platform", "publisher", "global_sales").orderBy(*order).limit(10)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "game_id", "name",
                      "platform", "publisher", "global_sales")


def publisher_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, distinct platforms and total sales per publisher, ranked by
    titles (ties in byte order of the name)."""
    df = read_table(spark, data_dir, "game_sales").where(F.col("publisher").isNotNull())
    agg = df.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_distinct("platform").alias("platforms"),
        F.sum("global_sales").alias("sales_sum"),
    )
    # one row per publisher
    w = Window.orderBy(F.col("titles").desc(), F.col("publisher").cast("binary").asc())
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))
