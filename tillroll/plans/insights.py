"""Spending insights beyond the period report: seasonality, anomalies, period comparison.

All three are aggregates over purchase headers (net paid), computed for every
user in one job. Per-user baselines come from aggregates that combine map-side,
so a user holding a large share of all purchases costs one partial row per map
task, not a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.labels import month_start
from tillroll.functions.money import sum_or_zero
from tillroll.operators.common import DateLike, in_period
from tillroll.sources import tables

# How many standard deviations from a user's own mean make a purchase or month unusual.
ANOMALY_Z = 3.0
# A baseline needs at least this many observations to judge anything against it.
MIN_BASELINE = 5


def user_months(purchases: DataFrame) -> DataFrame:
    """Net paid per user and calendar month, every month that has a purchase."""
    return purchases.groupBy("user_id", month_start("purchase_date").alias("month")).agg(
        sum_or_zero("net_paid").alias("spend"))


def spend_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Each user's spend by calendar month of the year against their usual month.

    ``seasonal_index`` is the user's mean spend in that month of the year over
    their mean spend across all their observed months: 1.2 means that month
    usually runs 20% above the user's typical month. ``years`` counts how many
    times that calendar month was observed, so one-off months can be told from
    recurring ones.
    """
    monthly = user_months(tables.purchases(spark, root))
    baseline = monthly.groupBy("user_id").agg(
        F.avg(F.col("spend").cast("double")).alias("user_mean"), F.count(F.lit(1)).alias("user_months"))
    by_month = monthly.groupBy("user_id", F.month("month").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("years"), F.avg(F.col("spend").cast("double")).alias("mean_spend"))
    return by_month.join(baseline, "user_id").select(
        "user_id", "month_of_year", "years", "mean_spend", "user_mean", "user_months",
        F.when(F.col("user_mean") != 0, F.col("mean_spend") / F.col("user_mean")).alias("seasonal_index"))


def spend_anomalies(spark: SparkSession, root: str, z: float = ANOMALY_Z) -> DataFrame:
    """Purchases and months whose net paid lies ``z`` or more standard deviations
    from the user's own mean, judged only against baselines of at least five
    observations. One row per flagged purchase or month."""
    purchases = tables.purchases(spark, root).where(F.col("net_paid").isNotNull())
    amount = F.col("amount")

    def flag(rows: DataFrame, kind: str, id_col, date_col) -> DataFrame:
        base = rows.groupBy("user_id").agg(
            F.avg(amount).alias("baseline_mean"), F.stddev_samp(amount).alias("baseline_stddev"),
            F.count(F.lit(1)).alias("baseline_n"))
        scored = rows.join(base, "user_id").where(
            (F.col("baseline_n") >= MIN_BASELINE) & (F.col("baseline_stddev") > 0))
        score = (amount - F.col("baseline_mean")) / F.col("baseline_stddev")
        return scored.select(
            F.lit(kind).alias("kind"), "user_id", id_col.alias("purchase_id"), date_col.alias("period_start"),
            amount, "baseline_mean", "baseline_stddev", score.alias("z_score"),
        ).where(F.abs(F.col("z_score")) >= z)

    per_purchase = purchases.select("user_id", "purchase_id", "purchase_date",
                                    F.col("net_paid").cast("double").alias("amount"))
    per_month = user_months(purchases).select("user_id", "month", F.col("spend").cast("double").alias("amount"))
    return flag(per_purchase, "purchase", F.col("purchase_id"), F.col("purchase_date")).unionByName(
        flag(per_month, "month", F.lit(None).cast("bigint"), F.col("month")))


def period_comparison(spark: SparkSession, root: str,
                      first: tuple[DateLike, DateLike] = (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
                      second: tuple[DateLike, DateLike] = (dt.date(2025, 1, 1), dt.date(2025, 12, 31))) -> DataFrame:
    """Each user's spend and purchase count in two periods, with the change.

    Both periods are summed in one aggregation over headers of either period,
    so there is no join. ``change_pct`` is null when the first period spent 0.
    """
    a = in_period("purchase_date", *first)
    b = in_period("purchase_date", *second)
    rows = tables.purchases(spark, root).where(a | b)
    zero = F.lit(0).cast(schemas.SUM_MONEY)
    agg = rows.groupBy("user_id").agg(
        F.count_if(a).alias("purchases_first"),
        F.count_if(b).alias("purchases_second"),
        F.coalesce(F.sum(F.when(a, F.col("net_paid"))), zero).cast(schemas.SUM_MONEY).alias("spend_first"),
        F.coalesce(F.sum(F.when(b, F.col("net_paid"))), zero).cast(schemas.SUM_MONEY).alias("spend_second"),
    )
    change = (F.col("spend_second") - F.col("spend_first")).cast("decimal(29,4)")
    pct = F.when(F.col("spend_first") != 0,
                 F.lit(100.0) * change.cast("double") / F.col("spend_first").cast("double"))
    return agg.select("user_id", "purchases_first", "spend_first", "purchases_second", "spend_second",
                      change.alias("change"), pct.alias("change_pct"))
