"""Tomorrow's weather from what followed the most similar days of the past."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.scaling import in_units, mean_and_scale, scaled
from tabwright.plans.climate import readings
from tabwright.session import job_path, materialize, write_table

SIMILAR_DAYS = 5


def _similar_days(days: pd.DataFrame) -> pd.DataFrame:
    """For each day of a station the most similar earlier ones that have a next day; of equal ones the earliest.

    A station has one row per calendar day, so its days fit in a task however
    many readings it sends.
    """
    days = days.sort_values("day", ignore_index=True)
    shapes, followed = np.array(days["shape"].tolist()).reshape(len(days), -1), days["followed"].to_numpy(bool)
    found = []
    for i in range(len(days)):
        earlier = np.flatnonzero(followed[:i])
        if len(earlier) >= SIMILAR_DAYS:
            distance = ((shapes[earlier] - shapes[i]) ** 2).sum(1)
            nearest = earlier[np.argsort(distance, kind="stable")[:SIMILAR_DAYS]]
            found += [(days["station_id"][i], days["day"][i], days["day"][j]) for j in nearest]
    return pd.DataFrame(found, columns=["station_id", "day", "past"])


def day_ahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly pressure and temperature of the next day, per station.

    A day with readings in all 24 hours is compared, each channel standardised by
    the day itself, with the complete days before it.  What followed the five
    nearest ones, standardised by them, is averaged and brought back to the units
    of the day.  Days with fewer than five such predecessors get no forecast.
    Writes the forecasts beside the actual values.
    """
    job = "climate_day_ahead"
    hourly = readings(spark, data_dir).groupBy("station_id", F.to_date("ts").alias("day"), F.hour("ts").alias("hour")).agg(
        F.avg("p_mbar").alias("p"), F.avg("t_degc").alias("t"))
    hourly = materialize(hourly, spark, job, "hourly", data_dir)
    days = hourly.dropna(subset=["p", "t"]).groupBy("station_id", "day").agg(
        F.sort_array(F.collect_list(F.struct("hour", "p", "t"))).alias("hours")).where(F.size("hours") == 24)
    days = days.select("station_id", "day", F.col("hours.p").alias("p"), F.col("hours.t").alias("t"))
    days = materialize(days.withColumns({"p_by": mean_and_scale("p"), "t_by": mean_and_scale("t")}), spark, job, "days", data_dir)

    following = days.select("station_id", F.date_sub("day", 1).alias("day"), F.col("p").alias("p_next"), F.col("t").alias("t_next"))
    pairs = days.join(following, ["station_id", "day"], "left")
    shapes = pairs.select("station_id", "day", F.concat(scaled("p", "p_by"), scaled("t", "t_by")).alias("shape"),
                          F.col("p_next").isNotNull().alias("followed"))
    similar = shapes.groupBy("station_id").applyInPandas(_similar_days, "station_id bigint, day date, past date")
    after = pairs.where("p_next is not null").select(
        "station_id", F.col("day").alias("past"), F.arrays_zip(scaled("p_next", "p_by").alias("p"), scaled("t_next", "t_by").alias("t")).alias("after"))
    means = similar.join(after, ["station_id", "past"]).select("station_id", "day", F.posexplode("after").alias("hour", "then")).groupBy(
        "station_id", "day", "hour").agg(F.avg("then.p").alias("p"), F.avg("then.t").alias("t"))
    forecast = means.join(days.select("station_id", "day", "p_by", "t_by"), ["station_id", "day"]).select(
        "station_id", F.date_add("day", 1).alias("day"), "hour",
        in_units(F.col("p"), "p_by").alias("p_forecast"), in_units(F.col("t"), "t_by").alias("t_forecast"))
    forecast = materialize(forecast, spark, job, "forecast", data_dir)
    write_table(forecast.join(hourly, ["station_id", "day", "hour"], "left").withColumnsRenamed({"p": "p_actual", "t": "t_actual"}),
                job_path(spark, job, "forecast_and_actual", data_dir))
    return forecast
