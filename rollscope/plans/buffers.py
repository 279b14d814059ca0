"""The paper sellers keep: stock when they write to support, and time between emergency orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import calendar_day, parse_stock_pct, percent
from rollscope.operators.aggregates import stage_counts
from rollscope.operators.matching import DAY_KEY, SELLER_KEY
from rollscope.operators.scopes import emergency_orders
from rollscope.plans.funnels import converted_contacts, tiered
from rollscope.sources.tables import Tables


def emergency_reorder_interval(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per tier: calendar days between consecutive emergency agent orders of one seller and site.

    ``median_days`` and ``p90_days`` are the smallest intervals that 50% and 90%
    of a tier's intervals don't exceed; all three figures are NULL without intervals.
    """
    orders = (
        emergency_orders(t.service_orders, p)
        .groupBy("order_id", *SELLER_KEY).agg(F.min("requested_ts").alias("requested_ts"))
        .withColumn("day", calendar_day("requested_ts"))
    )
    # Orders of one day are 0 days apart, so only a seller's days are sorted, however many orders they have.
    days = orders.groupBy(*SELLER_KEY, "day").agg(F.count(F.lit(1)).alias("orders"))
    since = F.date_diff("day", F.lag("day").over(Window.partitionBy(*SELLER_KEY).orderBy("day")))
    interval = lambda days, n: F.struct(days.alias("days"), n.cast("long").alias("n"))
    same_day = F.when(F.col("day").isNotNull(), F.lit(0))
    gaps = days.withColumn("since", since).select(*SELLER_KEY, F.inline(F.array(interval(F.col("since"), F.lit(1)), interval(same_day, F.col("orders") - 1)))).filter("n > 0")
    # Equal intervals of a seller are counted first, so a very active seller adds few rows to its tier.
    counts = gaps.groupBy(*SELLER_KEY, "days").agg(F.sum("n").alias("n"))
    per_value = tiered(counts, t, p).groupBy("sub_segment", "days").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("sellers")
    )
    by_days = Window.partitionBy("sub_segment").orderBy("days")
    real = F.when(F.col("days").isNotNull(), F.col("n"))
    ranked = per_value.withColumn("upto", F.sum(real).over(by_days)).withColumn("all", F.sum(real).over(Window.partitionBy("sub_segment")))
    quantile = lambda share: F.min(F.when(F.col("upto") >= F.col("all") * share, F.col("days")))
    repeat = tiered(counts.filter(F.col("days").isNotNull()).select(*SELLER_KEY).distinct(), t, p).groupBy("sub_segment").agg(
        F.count(F.lit(1)).alias("repeat_sellers")
    )
    return (
        ranked.groupBy("sub_segment")
        .agg(
            F.sum(F.when(F.col("days").isNull(), F.col("sellers"))).alias("sellers"),  # each seller has one first order
            F.coalesce(F.sum(real), F.lit(0)).alias("intervals"),
            (F.sum(F.col("days") * F.col("n")) / F.sum(real)).alias("mean_days"),
            quantile(0.5).alias("median_days"),
            quantile(0.9).alias("p90_days"),
        )
        .join(repeat, "sub_segment", "left")
        .select("sub_segment", "sellers", F.coalesce("repeat_sellers", F.lit(0)).alias("repeat_sellers"), "intervals", "mean_days", "median_days", "p90_days")
    )


def conversion_by_stock_band(t: Tables, p: Params = DEFAULTS, width: int = 10) -> DataFrame:
    """Chats and conversion per ``width``-point band of the seller's paper stock when the chat began.

    A chat takes the readable stock level of its seller, site and day nearest in
    time, the lowest of equally near ones; chats without one have a NULL band. Chats
    and levels are sorted into one timeline per seller day, never paired.
    """
    chats = converted_contacts(t, p).select(*DAY_KEY, F.col("created_ts").alias("at"), "contact_id", "converted")
    levels = (
        t.stock_levels.select("seller_id", "site", calendar_day("read_ts").alias("day"), F.col("read_ts").alias("at"), parse_stock_pct("stock_pct").alias("stock"))
        .filter(F.col("stock").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy(*DAY_KEY, "at").agg(F.min("stock").alias("stock"))
    )
    reading = F.when(F.col("stock").isNotNull(), F.struct("at", "stock"))
    time = Window.partitionBy(*DAY_KEY).orderBy("at", F.col("stock").isNull())  # a level of the same moment comes first
    timeline = (
        chats.unionByName(levels, allowMissingColumns=True)
        .withColumn("before", F.last(reading, ignorenulls=True).over(time.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("after", F.first(reading, ignorenulls=True).over(time.rowsBetween(0, Window.unboundedFollowing)))
        .filter(F.col("converted").isNotNull())
    )
    since = F.timestamp_diff("MICROSECOND", F.col("before.at"), F.col("at"))
    until = F.timestamp_diff("MICROSECOND", F.col("at"), F.col("after.at"))
    stock = (
        F.when(F.col("before").isNull() | (until < since), F.col("after.stock"))
        .when(F.col("after").isNull() | (since < until), F.col("before.stock"))
        .otherwise(F.least("before.stock", "after.stock"))
    )
    band = F.when(stock.isNotNull(), F.least(F.greatest(F.floor(stock / width) * width, F.lit(0)), F.lit(100))).cast("int")
    return stage_counts(timeline.withColumn("band", band), ["band"], ("converted",)).withColumn("conversion_pct", percent("converted", "contacts"))
