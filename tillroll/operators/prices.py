"""Price statistics per product and the largest price swings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.labels import month_start, percent_label
from tillroll.functions.money import exact_mean
from tillroll.operators.common import numbered, stored

STAT_COLUMNS = ["mean_price", "max_price", "min_price", "n"]
PRODUCT_KEY = ("code", "description")
TOP_K = 10


def _price_stats(details: DataFrame, keys: Sequence[str]) -> DataFrame:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return details.where(present).groupBy(*keys).agg(
        exact_mean("unit_price").alias("mean_price"),
        F.max("unit_price").alias("max_price"),
        F.min("unit_price").alias("min_price"),
        F.count("unit_price").alias("n"),
    )


def product_price_stats(details: DataFrame, by: Sequence[str] = (), keys: Sequence[str] = PRODUCT_KEY) -> DataFrame:
    """Unweighted mean, max, min and count of unit prices per product.

    A product is a (code, description) pair compared exactly; unit and store
    play no part, so every typed-in line with one description is one product.
    Rows with a null key are dropped. The mean is the exact decimal sum over the
    count, so it does not depend on how rows are partitioned. Aggregation is
    partial before the shuffle, so each map task sends one row per product.
    """
    return _price_stats(details, [*by, *keys])


def price_variation(stats: DataFrame) -> DataFrame:
    """How far the highest and lowest price lie above and below the mean, in percent.

    These compare the extremes with the mean, not consecutive purchases. Both
    are null when the mean is null or 0.
    """
    mean = F.col("mean_price")
    ok = mean.isNotNull() & (mean != 0)
    up = F.when(ok, F.lit(100.0) * (F.col("max_price").cast("double") - mean) / mean)
    down = F.when(ok, F.lit(100.0) * (F.col("min_price").cast("double") - mean) / mean)
    return stats.withColumns({"up_pct": up, "down_pct": down})


def item_price_summary(details: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same statistics per description alone, merging codes, in description order.

    With ``by`` the rows are only sorted within each partition: a global sort
    of every user's summary would add a sampling job and a range shuffle that
    no reader of per-user tables needs.
    """
    stats = _price_stats(details, [*by, "description"])
    return stats.sortWithinPartitions(*by, "description") if by else stats.orderBy("description")


def price_moved() -> Column:
    """Whether a product's price changed at all: else it is no swing, whatever rounding does to its mean."""
    return (F.col("n") > 1) & (F.col("max_price") > F.col("min_price"))


def _top(variation: DataFrame, metric: str, descending: bool, by: Sequence[str], k: int) -> DataFrame:
    order = [F.col(metric).desc() if descending else F.col(metric).asc(), F.col("code").asc(), F.col("description").asc()]
    cols = [*by, "rank", "code", "description", *STAT_COLUMNS, metric]
    eligible = variation.where(price_moved())
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = eligible.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        return ranked.select(*cols)
    # A global top-k is a bounded sort per partition followed by a merge of
    # k rows each, never a sort of every product in one task.
    top = eligible.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(*cols)


def top_price_increases(variation: DataFrame, by: Sequence[str] = (), k: int = TOP_K) -> DataFrame:
    """The k eligible products whose highest price lies furthest above their mean.

    Eligible products have more than one price and a maximum above the minimum.
    Ties are broken by code, then description. With ``by`` the ranking is per
    group: Spark limits each group to k rows before the window's shuffle.
    """
    return _top(variation, "up_pct", True, by, k)


def top_price_drops(variation: DataFrame, by: Sequence[str] = (), k: int = TOP_K) -> DataFrame:
    """The k eligible products whose lowest price lies furthest below their mean."""
    return _top(variation, "down_pct", False, by, k)


def price_change_labels(increases: DataFrame, drops: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The two top lists' percentages as chart labels, e.g. ``12.3%``."""
    up = increases.select(*by, F.lit("increase").alias("direction"), "rank", "code", "description",
                          percent_label("up_pct").alias("label"))
    down = drops.select(*by, F.lit("drop").alias("direction"), "rank", "code", "description",
                        percent_label("down_pct").alias("label"))
    return up.unionByName(down)


def store_price_comparison(details: DataFrame) -> DataFrame:
    """What each product costs on average at each store name, against the cheapest one.

    Only products bought at two or more store names can be compared. Prices are
    summed per product and store before the shuffle, so the window over a
    product holds one row per store name.
    """
    product = Window.partitionBy("code", "description")
    means = details.dropna(subset=["code", "description", "unit_price"]).groupBy(
        "code", "description", "store_name").agg(
        F.count(F.lit(1)).alias("n"), exact_mean("unit_price").alias("mean_price"))
    compared = means.withColumn("cheapest_price", F.min("mean_price").over(product)).withColumn(
        "names", F.count(F.lit(1)).over(product))
    above = F.lit(100.0) * (F.col("mean_price") - F.col("cheapest_price")) / F.col("cheapest_price")
    return compared.where("names > 1").select(
        "code", "description", "store_name", "n", "mean_price", "cheapest_price",
        F.when(F.col("cheapest_price") != 0, above).alias("above_pct"))


def price_change_between_purchases(details: DataFrame) -> DataFrame:
    """How the price that a user pays for a product moves from one purchase date to the next.

    A date's price is the highest of that date, so repeated rows change nothing.
    Products with prices on a single date are left out. A change from a price
    of zero is undefined.
    """
    product = ["user_id", "code", "description"]
    daily = details.dropna(subset=["code", "description", "unit_price"]).groupBy(*product, "purchase_date").agg(
        F.max("unit_price").alias("price"))
    earlier = F.lag("price").over(Window.partitionBy(*product).orderBy("purchase_date"))
    change = F.lit(100.0) * (F.col("price") - F.col("earlier")).cast("double") / F.col("earlier").cast("double")
    changes = daily.withColumn("earlier", earlier).withColumn("change", F.when(F.col("earlier") != 0, change))
    last = F.max_by(F.struct("price", "change"), "purchase_date")
    return changes.groupBy(*product).agg(
        F.count(F.lit(1)).alias("dates"), F.max("purchase_date").alias("last_date"), last.alias("last"),
        F.max("change").alias("max_change_pct"), F.min("change").alias("min_change_pct"),
    ).where("dates > 1").select(
        *product, "dates", "last_date", F.col("last.price").alias("last_price"),
        F.col("last.change").alias("last_change_pct"), "max_change_pct", "min_change_pct")


def grocery_price_index(details: DataFrame) -> DataFrame:
    """A chained price index: how prices move from each month to the next, over products bought in both.

    A month's change is the geometric mean of its products' price ratios to
    the month before it in the data. The index starts at 100, and a month that
    shares no product with the one before leaves it unchanged. Prices are
    averaged per product and month before anything is compared, so the series
    over calendar months is short, whatever the number of items.
    """
    product = ["code", "description"]
    monthly = details.dropna(subset=[*product, "unit_price"]).groupBy(
        *product, month_start("purchase_date").alias("month")).agg(exact_mean("unit_price").alias("price")).where(
        "price != 0")
    by_month = Window.orderBy("month")
    months = monthly.select("month").distinct().withColumn("before", F.lag("month").over(by_month))
    earlier = F.lag(F.struct("month", "price")).over(Window.partitionBy(*product).orderBy("month"))
    ratios = monthly.withColumn("earlier", earlier).join(months, "month")
    ratio = F.when(F.col("earlier.month") == F.col("before"), F.ln(F.col("price") / F.col("earlier.price")))
    changes = ratios.groupBy("month").agg(F.count(ratio).alias("matched"), F.avg(ratio).alias("log_change"))
    return changes.select(
        "month", "matched",
        (F.lit(100.0) * (F.exp("log_change") - 1)).alias("change_pct"),
        (F.lit(100.0) * F.exp(F.coalesce(F.sum("log_change").over(by_month), F.lit(0.0)))).alias("price_index"))


def monthly_price_sums(details: DataFrame) -> DataFrame:
    """What each month's prices of a product add to its statistics: their sum, number and extremes."""
    known = details.where(F.col("code").isNotNull() & F.col("description").isNotNull())
    return known.groupBy(month_start("purchase_date").alias("month"), *PRODUCT_KEY).agg(
        F.sum("unit_price").cast("decimal(28,4)").alias("price_sum"),
        F.count("unit_price").alias("n"),
        F.max("unit_price").alias("max_price"),
        F.min("unit_price").alias("min_price"))


def merged_price_stats(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Product price statistics from ``monthly_price_sums``, equal to those taken from the prices themselves."""
    merged = monthly.groupBy(*by, *PRODUCT_KEY).agg(
        (F.sum("price_sum").cast("double") / F.nullif(F.sum("n"), F.lit(0))).alias("mean_price"),
        F.max("max_price").alias("max_price"), F.min("min_price").alias("min_price"), F.sum("n").alias("n"))
    return merged.select(*by, *PRODUCT_KEY, *STAT_COLUMNS)


def basket_store_comparison(details: DataFrame) -> DataFrame:
    """What the products that each user buys cost at each of their stores, against what they paid.

    A price at a store name is the unweighted mean of all users' prices there.
    Rows are first summed per user and product, and prices per product and store
    name. So what is joined grows with the products that people buy, not with
    their purchases. Every product of a user meets every store of the user; as
    these are the most rows by far, they carry numbers instead of texts.
    """
    product = ["code", "description", "unit"]
    bought = stored(details.where(
        F.col("code").isNotNull() & F.col("description").isNotNull() & F.col("unit_price").isNotNull()
        & (F.col("quantity") > 0)).select("user_id", *product, "store_name", "quantity", "unit_price"), "bought")
    products = numbered(bought.select(*product).distinct(), "product")
    shops = numbered(bought.select("store_name").distinct(), "shop")
    visits = numbered(bought.select("user_id", "store_name").distinct(), "visit")
    known = products.select("product", *[F.col(c).alias(f"_{c}") for c in product])
    bought = bought.join(known, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in product])
    prices = bought.where(F.col("unit").isNotNull()).groupBy("product", "store_name").agg(
        exact_mean("unit_price").alias("price")).join(shops, "store_name").select("product", "shop", "price")
    baskets = stored(bought.groupBy("user_id", "product").agg(
        F.sum("quantity").cast("double").alias("quantity"),
        F.sum(F.col("quantity") * F.col("unit_price")).cast("double").alias("spent")), "baskets")
    sizes = baskets.groupBy("user_id").agg(F.count(F.lit(1)).alias("basket_products"))
    pairs = baskets.join(visits.join(shops, "store_name").select("user_id", "visit", "shop"), "user_id").drop("user_id")
    compared = pairs.join(prices, ["product", "shop"]).groupBy("visit").agg(
        F.count(F.lit(1)).alias("products"), F.sum("spent").alias("paid"),
        F.sum(F.col("quantity") * F.col("price")).alias("cost_here"))
    return compared.join(visits, "visit").join(sizes, "user_id").select(
        "user_id", "store_name", "basket_products", "products", "paid", "cost_here",
        F.when(F.col("paid") > 0, 100 * F.col("cost_here") / F.col("paid")).alias("cost_pct"))


def spend_change_drivers(before: DataFrame, now: DataFrame) -> DataFrame:
    """How far prices, quantities, and new or dropped products each changed users' spending between two periods.

    Products bought in both periods are compared at the old prices. A product
    counts in a period if its quantity and spend there are above 0.
    """
    product = ["user_id", "code", "description", "unit"]

    def when(now: bool, column: str) -> Column:
        return F.sum(F.when(F.col("now") == F.lit(now), F.col(column)))

    rows = before.withColumn("now", F.lit(False)).unionByName(now.withColumn("now", F.lit(True)))
    sums = rows.where(F.col("description").isNotNull()).groupBy(*product).agg(
        when(False, "quantity").alias("old_quantity"), when(False, "line_total").alias("old_spend"),
        when(True, "quantity").alias("new_quantity"), when(True, "line_total").alias("new_spend"))
    old = F.coalesce((F.col("old_quantity") > 0) & (F.col("old_spend") > 0), F.lit(False))
    new = F.coalesce((F.col("new_quantity") > 0) & (F.col("new_spend") > 0), F.lit(False))
    at_old_prices = F.col("new_quantity").cast("double") * F.col("old_spend").cast("double") / F.col(
        "old_quantity").cast("double")

    def total(condition: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("decimal(28,4)")

    users = sums.groupBy("user_id").agg(
        total(old & new, "old_spend").alias("kept_before"), total(old & new, "new_spend").alias("kept_now"),
        F.sum(F.when(old & new, at_old_prices)).alias("kept_at_old_prices"),
        total(old & ~new, "old_spend").alias("dropped"), total(new & ~old, "new_spend").alias("added"))
    kept = users.where(F.col("kept_at_old_prices").isNotNull())
    return kept.select(
        "user_id", "kept_before", "kept_now", "kept_at_old_prices",
        (100 * F.col("kept_now").cast("double") / F.col("kept_at_old_prices")).alias("price_index"),
        (100 * F.col("kept_at_old_prices") / F.col("kept_before").cast("double")).alias("quantity_index"),
        "dropped", "added")
