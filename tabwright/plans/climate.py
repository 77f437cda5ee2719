"""Climate jobs over the 10-minute weather archive: monthly profiles, the
hourly series, cyclical time signals, sliding-window samples, ordered
splits and window scaling statistics for next-hour forecasting."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tabwright.functions import cyclical, epoch_seconds, parse_day_month_year_time
from tabwright.functions.time import SECONDS_PER_DAY, SECONDS_PER_YEAR
from tabwright.operators.ordered import month_bucket, ordinal, sliding_windows, stride_sample
from tabwright.operators.ordered import ordered_split as position_split
from tabwright.session import job_path, materialize, write_table
from tabwright.tables import read_table

MEASURES = ["p_mbar", "t_degc", "tpot_k", "tdew_degc", "rh_pct", "wv_ms", "max_wv_ms", "wd_deg"]
WIND_SENTINEL = -9999.0
SIGNALS = ["day_sin", "day_cos", "year_sin", "year_cos"]
SPLIT_CUTS = [("train", 60_000), ("val", 65_000)]


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings, one per (station_id, date_time); unparseable
    timestamps dropped."""
    raw = read_table(spark, data_dir, "weather_readings")
    once = raw.dropDuplicates(["station_id", "date_time"])
    return once.withColumn("ts", parse_day_month_year_time("date_time")).where(F.col("ts").isNotNull())


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month: readings, temperature mean, min and
    max, mean pressure and the count of wind-speed sentinels."""
    r = readings(spark, data_dir)
    return r.groupBy("station_id", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("t_degc").alias("t_mean"),
        F.min("t_degc").alias("t_min"),
        F.max("t_degc").alias("t_max"),
        F.avg("p_mbar").alias("p_mean"),
        F.count_if(F.col("wv_ms") == WIND_SENTINEL).alias("wind_sentinel"),
    ).select("station_id", F.col("year").cast("int"), F.col("month").cast("int"), "readings", "t_mean", "t_min",
             "t_max", "p_mean", F.col("wind_sentinel").cast("long"))


def hourly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sixth reading per station in time order (positions 5, 11, ...),
    numbered per station in monthly slices."""
    r = readings(spark, data_dir)
    pos = ordinal(r, ["station_id"], ["ts"], month_bucket("ts"))
    return stride_sample(pos, "position", 5, 6).select("station_id", "ts", *MEASURES)


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series, written per station and returned from storage."""
    path = job_path(spark, "climate_hourly_series", "hourly", data_dir)
    write_table(hourly_rows(spark, data_dir), path, ["station_id"])
    # The folder names give station_id as text: without a schema its type would be guessed.
    kind = "station_id bigint, ts timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES)
    return spark.read.schema(kind).parquet(path)


def time_features(spark: SparkSession, data_dir: str, job: str = "climate_time_features") -> DataFrame:
    """Hourly temperature with day and year sine/cosine signals, and the
    hourly pressure attached by a left join on (station_id, ts)."""
    hourly = materialize(hourly_rows(spark, data_dir), spark, job, "hourly", data_dir)
    seconds = epoch_seconds("ts")
    day_sin, day_cos = cyclical(seconds, SECONDS_PER_DAY)
    year_sin, year_cos = cyclical(seconds, SECONDS_PER_YEAR)
    temp = hourly.select(
        "station_id", "ts", "t_degc",
        day_sin.alias("day_sin"), day_cos.alias("day_cos"), year_sin.alias("year_sin"), year_cos.alias("year_cos"),
    )
    pressure = hourly.select("station_id", "ts", "p_mbar")
    return temp.join(pressure, ["station_id", "ts"], "left").select(
        "station_id", "ts", "p_mbar", "t_degc", *SIGNALS
    )


def _positioned_features(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    feats = time_features(spark, data_dir, job)
    return ordinal(feats, ["station_id"], ["ts"], month_bucket("ts"))


def _windows(spark: SparkSession, data_dir: str, window: int, x_cols: list[str], y, job: str) -> DataFrame:
    pos = _positioned_features(spark, data_dir, job)
    x = F.array(*[F.col(c).cast("double") for c in x_cols]) if len(x_cols) > 1 else F.col(x_cols[0]).cast("double")
    return sliding_windows(pos, ["station_id"], "position", window, x, y, extra=["ts"])


def window_samples(spark: SparkSession, data_dir: str, job: str = "climate_window_samples") -> DataFrame:
    """Seven previous hours of the six channels → next-hour pressure and
    temperature, per station."""
    y = F.array(F.col("p_mbar").cast("double"), F.col("t_degc").cast("double"))
    w = _windows(spark, data_dir, 7, ["p_mbar", "t_degc", *SIGNALS], y, job)
    return w.select("station_id", "ts", "x", "y")


def temperature_windows(spark: SparkSession, data_dir: str, job: str = "climate_temperature_windows") -> DataFrame:
    """Five previous hourly temperatures → next-hour temperature."""
    w = _windows(spark, data_dir, 5, ["t_degc"], F.col("t_degc").cast("double"), job)
    return w.select("station_id", "ts", "x", "y")


def multivariate_windows(spark: SparkSession, data_dir: str, job: str = "climate_multivariate_windows") -> DataFrame:
    """Six previous hours of temperature and time signals → next-hour
    temperature."""
    w = _windows(spark, data_dir, 6, ["t_degc", *SIGNALS], F.col("t_degc").cast("double"), job)
    return w.select("station_id", "ts", "x", "y")


def ordered_split_of(samples: DataFrame) -> DataFrame:
    """Positions of samples per station in ts order and their part."""
    pos = ordinal(samples.select("station_id", "ts"), ["station_id"], ["ts"], month_bucket("ts"))
    return pos.select("station_id", "ts", "position", position_split(F.col("position"), SPLIT_CUTS, "test").alias("split"))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / validation / test parts of each station's samples by time
    position: 0-59,999, 60,000-64,999, then the rest."""
    return ordered_split_of(window_samples(spark, data_dir, "climate_ordered_split"))


def window_scaling_of(samples: DataFrame, split: DataFrame) -> DataFrame:
    """Mean and population std of channels 0 (p_mbar) and 1 (t_degc) over
    the training windows: each hourly value counts once per window that
    holds it; the same for the training targets."""
    train = samples.join(split.where(F.col("split") == "train"), ["station_id", "ts"], "left_semi")
    xs = train.select("station_id", F.explode("x").alias("row")).select(
        "station_id",
        F.explode(F.array(
            F.struct(F.lit("p_mbar").alias("channel"), F.lit("x").alias("part"), F.col("row")[0].alias("v")),
            F.struct(F.lit("t_degc").alias("channel"), F.lit("x").alias("part"), F.col("row")[1].alias("v")),
        )).alias("c"),
    )
    ys = train.select(
        "station_id",
        F.explode(F.array(
            F.struct(F.lit("p_mbar").alias("channel"), F.lit("y").alias("part"), F.col("y")[0].alias("v")),
            F.struct(F.lit("t_degc").alias("channel"), F.lit("y").alias("part"), F.col("y")[1].alias("v")),
        )).alias("c"),
    )
    vals = xs.unionByName(ys).select("station_id", "c.channel", "c.part", "c.v").where(F.col("v").isNotNull())
    return vals.groupBy("station_id", "channel", "part").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"), F.coalesce(F.stddev_pop("v"), F.lit(0.0)).alias("std")
    )


def window_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling statistics of pressure and temperature over training windows."""
    job = "climate_window_scaling"
    samples = materialize(window_samples(spark, data_dir, job), spark, job, "samples", data_dir)
    return window_scaling_of(samples, ordered_split_of(samples))


def forecast_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive next-hour temperature forecasts per station and ordered part:
    persistence (the previous hour), same hour of the previous day (24
    rows back) and the training mean, scored by mean squared error — the
    floor a forecaster has to beat.

    Row i is scored when both lags exist (i >= 24); its part follows the
    sample positions of the forecasting windows (i - 7, cut at 60,000 and
    65,000).  Lags are equi-joins on (station, position) of positions
    numbered in monthly slices, not a window per station.
    """
    job = "climate_forecast_baseline"
    hourly = materialize(hourly_rows(spark, data_dir), spark, job, "hourly", data_dir)
    pos = ordinal(hourly.select("station_id", "ts", "t_degc"), ["station_id"], ["ts"], month_bucket("ts"))
    pos = materialize(pos, spark, job, "positioned", data_dir)
    prev = pos.select("station_id", (F.col("position") + 1).alias("position"), F.col("t_degc").alias("t_prev"))
    day = pos.select("station_id", (F.col("position") + 24).alias("position"), F.col("t_degc").alias("t_day"))
    rows = pos.where(F.col("position") >= 24).join(prev, ["station_id", "position"]).join(day, ["station_id", "position"])
    rows = rows.withColumn("split", position_split(F.col("position") - 7, SPLIT_CUTS, "test"))
    train_mean = rows.where(F.col("split") == "train").groupBy("station_id").agg(F.avg("t_degc").alias("t_mean"))
    rows = rows.join(train_mean, "station_id", "left")
    ok = F.col("t_degc").isNotNull() & F.col("t_prev").isNotNull() & F.col("t_day").isNotNull()
    return rows.where(ok).groupBy("station_id", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col("t_degc") - F.col("t_prev"), 2)).alias("persistence_mse"),
        F.avg(F.pow(F.col("t_degc") - F.col("t_day"), 2)).alias("seasonal_mse"),
        F.avg(F.pow(F.col("t_degc") - F.col("t_mean"), 2)).alias("mean_mse"),
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _least_squares(sums: pd.Series) -> pd.Series:
    """Intercept and slopes from the flattened matrix of summed products of (1, x..., y)."""
    def solve(flat):
        size = int(len(flat) ** 0.5)
        products = np.asarray(flat, float).reshape(size, size)
        return np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=None)[0]

    return sums.map(solve)


def nightly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour temperature per station from a linear model of the five hours
    before, refitted every midnight on all earlier samples; each day's mean
    squared error beside that of the earlier mean.

    Days with fewer than 24 earlier samples are left out.  A fit needs only
    sums of products, so samples are added up per station and day and the days
    are then accumulated: no sample is read twice for later days.  Writes every
    forecast beside the actual temperature, and each station's newest
    coefficients (intercept first).
    """
    job = "climate_forecast_nightly"
    complete = F.col("y").isNotNull() & ~F.exists("x", lambda v: v.isNull())
    samples = temperature_windows(spark, data_dir, job).where(complete).withColumn("day", F.to_date("ts"))
    samples = materialize(samples, spark, job, "samples", data_dir)
    terms = [F.lit(1.0), *[F.col("x")[i] for i in range(5)], F.col("y")]
    size = range(len(terms))
    daily = samples.groupBy("station_id", "day").agg(
        *[F.sum(terms[i] * terms[j]).alias(f"s{i}{j}") for i in size for j in size if i <= j])

    def accumulated(last: int):
        days = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, last)
        return F.array(*[F.sum(f"s{min(i, j)}{max(i, j)}").over(days) for i in size for j in size])

    sums = materialize(daily.select("station_id", "day", accumulated(-1).alias("earlier"), accumulated(0).alias("so_far")),
                       spark, job, "sums", data_dir)
    newest = sums.groupBy("station_id").agg(F.max_by("so_far", "day").alias("so_far"))
    write_table(newest.select("station_id", _least_squares("so_far").alias("coefficients")),
                job_path(spark, job, "coefficients", data_dir))

    models = sums.where(F.col("earlier")[0] >= 24).select(
        "station_id", "day", F.col("earlier")[0].cast("bigint").alias("n_train"),
        (F.col("earlier")[len(terms) - 1] / F.col("earlier")[0]).alias("mean"), _least_squares("earlier").alias("b"))
    forecast = sum((F.col("b")[i] * terms[i] for i in range(1, 6)), F.col("b")[0])
    forecasts = materialize(samples.join(models, ["station_id", "day"]).select(
        "station_id", "ts", "day", "n_train", "mean", F.col("y").alias("actual"), forecast.alias("forecast")),
        spark, job, "forecasts", data_dir)
    return forecasts.groupBy("station_id", "day", "n_train").agg(
        F.count("*").alias("n_test"), F.avg((F.col("actual") - F.col("forecast")) ** 2).alias("mse"),
        F.avg((F.col("actual") - F.col("mean")) ** 2).alias("baseline_mse"),
    ).select("station_id", "day", "n_train", "n_test", "mse", "baseline_mse")
