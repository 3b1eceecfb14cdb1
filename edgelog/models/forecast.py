"""Forecast hourly clean traffic from its trend and its daily and weekly seasonality."""

import math
from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit

from edgelog.functions.clock import HOUR, as_utc
from edgelog.models.linear import fit_linear
from edgelog.storage.scratch import Scratch
from edgelog.warehouse.star import Star

WEEK_HOURS = 168
DAILY_HARMONICS = 4
HALF_LIFE_WEEKS = 8


def forecast_hourly_traffic(
    star: Star, cutoff: datetime, horizon_hours: int = WEEK_HOURS
) -> DataFrame:
    """Return hourly forecasts and actual counts from ``cutoff`` on, training on earlier hours."""
    spark = star.facts.sparkSession
    cutoff_hour = int(as_utc(cutoff).timestamp()) // HOUR
    hour = expr(f"floor(unix_seconds(time) / {HOUR}) AS hour")
    counts, metrics = Scratch(spark).save_and_measure(
        star.clean(star.facts.filter("time IS NOT NULL")).groupBy(hour).count(),
        history=count_if(col("hour") < cutoff_hour),
    )
    forecast = (
        _fit_forecast_model(counts, cutoff_hour) if metrics["history"] else lit(0.0)
    )
    horizon_df = spark.range(
        cutoff_hour, cutoff_hour + horizon_hours, numPartitions=1
    ).toDF("hour")
    return horizon_df.join(counts, "hour", "left").select(
        expr(f"timestamp_seconds(hour * {HOUR}) AS hour_start"),
        expr("coalesce(count, 0) AS actual"),
        forecast.alias("forecast"),
    )


def _fit_forecast_model(counts: DataFrame, cutoff_hour: int) -> Column:
    """Fit a regression to the square root of past counts, to stabilize variance and damp spikes.

    Recent weeks have higher weight. Hours without requests are filled with 0, but a whole date
    without requests is treated as missing data and excluded.
    """
    train_df = (
        counts.selectExpr("hour - pmod(hour, 24) AS midnight")
        .distinct()
        .selectExpr("explode(sequence(midnight, midnight + 23)) AS hour")
        .filter(col("hour") < cutoff_hour)
        .join(counts, "hour", "left")
    )
    week_offset = f"(hour - {cutoff_hour}) / {WEEK_HOURS}"
    weekday_dummies = [
        f"double(pmod(floor(hour / 24), 7) = {day})" for day in range(1, 7)
    ]
    fourier_terms = [
        f"{trig_fn}(pmod(hour, 24) * {2 * math.pi * harmonic / 24}D)"
        for harmonic in range(1, DAILY_HARMONICS + 1)
        for trig_fn in ("sin", "cos")
    ]
    sqrt_forecast = fit_linear(
        LinearRegression(solver="normal", weightCol="weight", regParam=1e-3),
        train_df.withColumn(
            "weight", expr(f"pow(2, {week_offset} / {HALF_LIFE_WEEKS})")
        ),
        features=[week_offset, *weekday_dummies, *fourier_terms],
        label="sqrt(coalesce(count, 0))",
    )
    return F.pow(greatest(sqrt_forecast, lit(0.0)), 2)
