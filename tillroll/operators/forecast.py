"""Least-squares spending trend and the six-month projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.spending import thousands

HORIZON = 6


def spend_trend(indexed: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Least-squares line with intercept of monthly spend on the month index.

    Input rows carry ``month``, ``spend`` and ``idx`` (see ``month_index``). The
    fit is a pair of built-in aggregates, so every group is fitted in one
    partial-and-final aggregation. A single month gives slope 0 and an
    intercept equal to its spend, a flat line. No months give no row.
    """
    y = F.col("spend").cast("double")
    x = F.col("idx").cast("double")
    fit = indexed.groupBy(*by).agg(
        F.count(F.lit(1)).alias("months"),
        F.max("month").alias("last_month"),
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"),
        F.avg(y).alias("_mean"),
    )
    single = F.col("months") == 1
    return fit.where(F.col("months") > 0).select(
        *by, "months", "last_month",
        F.when(single, F.lit(0.0)).otherwise(F.col("_slope")).alias("slope"),
        F.when(single, F.col("_mean")).otherwise(F.col("_intercept")).alias("intercept"),
    )


def spend_forecast(trend: DataFrame, by: Sequence[str] = ("user_id",), horizon: int = HORIZON) -> DataFrame:
    """Spend projected ``horizon`` months past each group's last observed month.

    ``forecast = intercept + slope * (months + h)``, dated ``h`` calendar months
    after the last observed month (not after the period end); it may be negative.
    """
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    steps = trend.select(*by, "months", "last_month", "slope", "intercept", h)
    forecast = F.col("intercept") + F.col("slope") * (F.col("months") + F.col("h"))
    return steps.select(
        *by, "h",
        F.add_months("last_month", F.col("h")).alias("month"),
        forecast.alias("forecast"),
        (forecast / 1000).alias("forecast_k"),
    )


def spend_timeline(monthly: DataFrame, forecast: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Actual monthly spend followed by the projected months, in thousands, as one series."""
    actual = monthly.select(*by, "month", F.lit("actual").alias("kind"), thousands("spend").alias("value_k"))
    projected = forecast.select(*by, "month", F.lit("forecast").alias("kind"), F.col("forecast_k").alias("value_k"))
    return actual.unionByName(projected)


def user_spend_summary(kpis: DataFrame, trend: DataFrame, forecast: DataFrame,
                       by: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per group: months, total, mean, trend line and next month's projection."""
    next_month = forecast.where(F.col("h") == 1).select(
        *by, F.col("month").alias("next_month"), F.col("forecast").alias("next_forecast"))
    return (
        kpis.select(*by, "months", "total", "mean")
        .join(trend.select(*by, "slope", "intercept"), list(by))
        .join(next_month, list(by))
        .select(*by, "months", "total", "mean", "slope", "intercept", "next_month", "next_forecast")
    )


def forecast_errors(forecast: DataFrame, actual: DataFrame, kpis: DataFrame) -> DataFrame:
    """How far users' forecasts lie from what they then spent, per number of months ahead.

    Months without purchases are left out. ``flat_abs_error`` is the error of
    forecasting each user's mean month instead of the trend line.
    """
    spent = F.col("spend").cast("double")
    met = forecast.join(actual.select("user_id", "month", "spend"), ["user_id", "month"]).join(
        kpis.select("user_id", "mean"), "user_id")
    return met.groupBy("h").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg("forecast").alias("mean_forecast"),
        F.avg(spent).alias("mean_actual"),
        F.avg(F.abs(F.col("forecast") - spent)).alias("mean_abs_error"),
        F.avg(F.abs(F.col("mean") - spent)).alias("flat_abs_error"))
