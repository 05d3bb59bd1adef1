"""Monthly spend from purchase headers and the period's indicators.

Spend always comes from headers (net paid), never from summed items, so a
purchase without items still counts and item totals never count twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import currency_label, month_label, month_start, thousands_label
from tillroll.functions.money import sum_or_zero
from tillroll.operators.common import DateLike, headers_in_period
from tillroll.operators.selection import purchases_by_store


def thousands(col) -> F.Column:
    """A decimal amount in thousands, as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return (c / F.lit(1000)).cast("double")


def monthly_spend(purchases: DataFrame, start: DateLike, end: DateLike, by: Sequence[str] = ()) -> DataFrame:
    """Net paid summed per calendar month of the period.

    Months without purchases are absent and gaps are not filled. Nulls are
    ignored and a month whose amounts are all null spends 0. Without ``by`` the
    rows ascend by month.
    """
    rows = headers_in_period(purchases, start, end)
    monthly = (
        rows.groupBy(*by, month_start("purchase_date").alias("month"))
        .agg(sum_or_zero("net_paid").alias("spend"))
        .select(*by, "month", month_label("month").alias("month_label"), "spend")
    )
    return monthly if by else monthly.orderBy("month")


def monthly_spend_by_store_name(purchases: DataFrame, stores: DataFrame, names: Sequence[str] | None,
                                start: DateLike, end: DateLike, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Monthly spend over the purchases made at the selected store names, in any city."""
    return monthly_spend(purchases_by_store(purchases, stores, names, start, end), start, end, by)


def period_kpis(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Period total and mean monthly spend, each also in thousands.

    The mean divides by the observed months only. No months, no row.
    """
    kpis = monthly.groupBy(*by).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("spend").cast("decimal(28,4)").alias("total"),
    )
    mean = F.col("total").cast("double") / F.col("months")
    return (
        kpis.where(F.col("months") > 0)
        .withColumn("mean", mean)
        .select(*by, "months", "total", "mean",
                thousands("total").alias("total_k"), (F.col("mean") / 1000).alias("mean_k"))
    )


def _window(by: Sequence[str]) -> Window:
    # Without a grouping column the window covers one series of at most one row
    # per calendar month, which is safe in a single partition.
    return Window.partitionBy(*by) if by else Window.partitionBy()


def month_index(monthly: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Number each group's observed months 1 to n in date order; gaps collapse."""
    w = _window(by).orderBy("month")
    return monthly.select(*by, "month", "spend", F.row_number().over(w).alias("idx"))


def monthly_mean_line(monthly: DataFrame, by: Sequence[str] = ("user_id",), min_months: int = 3) -> DataFrame:
    """Mean monthly spend in thousands beside each month, for groups with at least three months."""
    w = _window(by)
    spend_k = thousands("spend")
    mean_line = F.when(F.count(F.lit(1)).over(w) >= min_months, F.avg(spend_k).over(w))
    return monthly.select(*by, "month", spend_k.alias("spend_k"), mean_line.alias("mean_line"))


def monthly_spend_labels(monthly: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Monthly spend in thousands with one decimal and `` mil``, e.g. ``1.2 mil``."""
    return monthly.select(*by, "month", "month_label", thousands_label(thousands("spend")).alias("spend_label"))


def spend_kpi_labels(kpis: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Period total and monthly mean as currency, e.g. ``R$ 1,234.50``."""
    return kpis.select(*by, currency_label("total").alias("total_label"), currency_label("mean").alias("mean_label"))
