"""Payment volume: seller and tier monthly totals and the no-order cohort.

Payments are the largest table and one aggregator seller receives a large
share of them. Every analysis here aggregates payments per seller (and month)
first, so partial aggregation collapses the hot seller map-side, and only the
small per-seller totals take part in joins.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import change_badge, month_key, percent, regroup_tier, round_half_up, tier_rank
from rollscope.operators.aggregates import stage_counts, top_k_per_group
from rollscope.operators.scopes import active_snapshot, filter_period
from rollscope.plans.funnels import converted_contacts, tiered
from rollscope.sources.tables import Tables


def paying_rows(payments: DataFrame, start: date, end: date) -> DataFrame:
    """Payments with a seller and an approval day in ``[start, end)``; repeats count."""
    return filter_period(payments.filter(F.col("seller_id").isNotNull()), "approved_ts", start, end)


def seller_monthly_volume(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Payment total and count per seller and approval month over the volume months."""
    return (
        paying_rows(t.payments, p.volume_start, p.volume_end)
        .groupBy("seller_id", month_key("approved_ts").alias("month"))
        .agg(F.sum("amount_usd").cast("decimal(28,2)").alias("volume_usd"), F.count(F.lit(1)).alias("payments"))
    )


def two_month_volume(t: Tables, p: Params) -> DataFrame:
    """Per seller: total of the base month and of the next month, NULL for a month without payments."""
    rows = paying_rows(t.payments, p.base_start, p.next_end)
    in_next = F.col("approved_ts") >= F.lit(p.next_start.isoformat()).cast(rows.schema["approved_ts"].dataType)
    return rows.groupBy("seller_id").agg(
        F.sum(F.when(~in_next, F.col("amount_usd"))).alias("base_usd"),
        F.sum(F.when(in_next, F.col("amount_usd"))).alias("next_usd"),
    )


def base_month_contacts(t: Tables, p: Params, *, regroup: bool) -> DataFrame:
    """In-scope chats of the base month with conversion and tier(s)."""
    return tiered(converted_contacts(t, p, start=p.base_start, end=p.next_start), t, p, regroup=regroup)


def no_order_cohort(t: Tables, p: Params = DEFAULTS, *, regroup: bool = False) -> DataFrame:
    """Distinct (seller, site, tier) with an unconverted in-scope chat in the base month."""
    return (
        base_month_contacts(t, p, regroup=regroup)
        .filter(~F.col("converted"))
        .select("seller_id", "site", "sub_segment")
        .distinct()
    )


def _impact(cohort: DataFrame, volumes: DataFrame) -> DataFrame:
    base = F.avg("base_usd")
    nxt = F.avg("next_usd")
    return (
        cohort.join(volumes, "seller_id", "left")
        .groupBy("sub_segment")
        .agg(F.count_distinct("seller_id").alias("sellers"), base.alias("_base"), nxt.alias("_next"))
        .select(
            "sub_segment",
            "sellers",
            round_half_up(F.col("_base"), 2).cast("double").alias("avg_base_usd"),
            round_half_up(F.col("_next"), 2).cast("double").alias("avg_next_usd"),
            round_half_up(
                percent(F.col("_next").cast("double") - F.col("_base").cast("double"), F.col("_base")), 1
            ).alias("change_pct"),
        )
    )


def cohort_volume_impact(t: Tables, p: Params = DEFAULTS, *, regroup: bool = False) -> DataFrame:
    """For the base-month no-order cohort, per tier: sellers, mean base and next month volume, change.

    Means run over cohort rows (a seller on two sites counts twice) and skip
    rows without payments in that month; the change uses the unrounded means.
    """
    out = _impact(no_order_cohort(t, p, regroup=regroup), two_month_volume(t, p))
    return out.orderBy(tier_rank("sub_segment", p.tier_order), "sub_segment")


def cohort_impact_table(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Cohort impact per merged tier, with all in-scope base-month chats of that tier."""
    chats = base_month_contacts(t, p, regroup=True)
    contacts = stage_counts(chats, ["sub_segment"], ()).withColumnRenamed("contacts", "base_month_contacts")
    cohort = chats.filter(~F.col("converted")).select("seller_id", "site", "sub_segment").distinct()
    impact = _impact(cohort, two_month_volume(t, p))
    return (
        impact.join(contacts, "sub_segment", "left")
        .select(
            "sub_segment",
            F.coalesce(F.col("base_month_contacts"), F.lit(0)).cast("bigint").alias("base_month_contacts"),
            "sellers",
            "avg_base_usd",
            "avg_next_usd",
            "change_pct",
        )
        .orderBy(tier_rank("sub_segment", p.tier_order), "sub_segment")
    )


# Chances that a seller is drawn at most 0, 1, 2, ... times when as many are drawn as there are: the Poisson distribution with mean 1.
DRAWN_AT_MOST = [sum(math.exp(-1) / math.factorial(k) for k in range(n + 1)) for n in range(10)]


def cohort_change_interval(t: Tables, p: Params = DEFAULTS, draws: int = 1000) -> DataFrame:
    """The cohort's volume change per merged tier with bounds that hold 95% of the changes found when its sellers are drawn anew.

    Each seller gets a number of copies in each of the draws from a hash of its id, so one
    pass over the cohort computes all draws, and a rerun gives the same bounds. Sums are exact decimals, whatever
    the order of rows.
    """
    seller = (
        no_order_cohort(t, p, regroup=True).join(two_month_volume(t, p), "seller_id", "left").groupBy("sub_segment", "seller_id")
        .agg(F.sum("base_usd").alias("base"), F.count("base_usd").alias("base_n"), F.sum("next_usd").alias("next"), F.count("next_usd").alias("next_n"))
    )
    mean = lambda total, n: F.try_divide(F.sum(total).cast("double"), F.sum(n))
    change = percent(mean("next", "next_n") - mean("base", "base_n"), mean("base", "base_n")).alias("change_pct")
    point = seller.groupBy("sub_segment").agg(F.count(F.lit(1)).alias("sellers"), change)

    chance = F.pmod(F.xxhash64("seller_id", "draw"), F.lit(1 << 53)) / float(1 << 53)
    copies = sum(((chance >= at_most).cast("int") for at_most in DRAWN_AT_MOST), F.lit(0))
    drawn = seller.select("*", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw")).withColumn("copies", copies).filter("copies > 0")
    weighted = drawn.select("sub_segment", "draw", *((F.col(c) * F.col("copies")).alias(c) for c in ("base", "base_n", "next", "next_n")))
    bound = lambda share: F.percentile("change_pct", F.lit(share))
    bounds = weighted.groupBy("sub_segment", "draw").agg(change).groupBy("sub_segment").agg(bound(0.025).alias("low_pct"), bound(0.975).alias("high_pct"))
    known = lambda c: F.when(F.col("change_pct").isNotNull(), F.col(c)).alias(c)
    return point.join(bounds, "sub_segment", "left").select("sub_segment", "sellers", "change_pct", known("low_pct"), known("high_pct"))


def cohort_change_badges(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Red when the cohort's mean volume fell, green when it held or rose."""
    return cohort_impact_table(t, p).select("sub_segment", "change_pct", change_badge("change_pct").alias("badge"))


def cohort_volume_all_months(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Mean monthly volume of the merged-tier cohort for every volume month with payers."""
    cohort = no_order_cohort(t, p, regroup=True)
    monthly = seller_monthly_volume(t, p).select("seller_id", "month", "volume_usd")
    return (
        cohort.join(monthly, "seller_id", "inner")
        .groupBy("sub_segment", "month")
        .agg(F.count(F.lit(1)).alias("paying_rows"), F.avg(F.col("volume_usd").cast("double")).alias("avg_usd"))
    )


def volume_change_distribution(t: Tables, p: Params = DEFAULTS, flat_band: float = 0.1) -> DataFrame:
    """Cohort sellers per merged tier whose volume fell, held, rose, started or stayed at 0."""
    sellers = no_order_cohort(t, p, regroup=True).select("seller_id", "sub_segment").distinct()
    v = two_month_volume(t, p)
    base = F.coalesce(F.col("base_usd"), F.lit(0)).cast("double")
    nxt = F.coalesce(F.col("next_usd"), F.lit(0)).cast("double")
    r = (nxt - base) / base
    bucket = (
        F.when((base == 0) & (nxt == 0), F.lit("no_volume"))
        .when(base == 0, F.lit("new"))
        .when(r < -flat_band, F.lit("fell"))
        .when(r > flat_band, F.lit("rose"))
        .otherwise(F.lit("flat"))
    )
    return (
        sellers.join(v, "seller_id", "left")
        .groupBy("sub_segment", bucket.alias("bucket"))
        .agg(F.count_distinct("seller_id").alias("sellers"))
    )


def cohort_vs_converted_volume(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Mean base and next month volume of blocked sellers versus sellers whose chats all converted."""
    per_seller = (
        converted_contacts(t, p, start=p.base_start, end=p.next_start)
        .groupBy("seller_id")
        .agg(F.min("converted").alias("all_converted"))
        .select(
            "seller_id",
            F.when(F.col("all_converted"), F.lit("converted")).otherwise(F.lit("blocked")).alias("group_name"),
        )
    )
    return (
        per_seller.join(two_month_volume(t, p), "seller_id", "left")
        .groupBy("group_name")
        .agg(
            F.count(F.lit(1)).alias("sellers"),
            F.avg(F.col("base_usd").cast("double")).alias("avg_base_usd"),
            F.avg(F.col("next_usd").cast("double")).alias("avg_next_usd"),
        )
        .withColumn("change_pct", percent(F.col("avg_next_usd") - F.col("avg_base_usd"), F.col("avg_base_usd")))
    )


def seller_tiers_any_site(t: Tables, p: Params) -> DataFrame:
    """Distinct merged snapshot tiers per seller over all sites."""
    snap = active_snapshot(t.seller_segments, p, in_scope_sites=False)
    tier = regroup_tier(F.coalesce(F.col("sub_segment"), F.lit(p.default_sub_segment)), p.tier_mapping)
    return snap.select("seller_id", tier.alias("sub_segment")).distinct()


def tier_monthly_volume(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Payment volume per month and merged tier (by the seller's snapshot tier on any site)."""
    per_seller = (
        t.payments.filter(F.col("seller_id").isNotNull() & F.col("approved_ts").isNotNull())
        .groupBy("seller_id", month_key("approved_ts").alias("month"))
        .agg(F.sum("amount_usd").alias("v"))
    )
    default = regroup_tier(F.lit(p.default_sub_segment), p.tier_mapping)
    return (
        per_seller.join(seller_tiers_any_site(t, p), "seller_id", "left")
        .withColumn("sub_segment", F.coalesce(F.col("sub_segment"), default))
        .groupBy("month", "sub_segment")
        .agg(F.count(F.lit(1)).alias("sellers"), F.sum("v").cast("double").alias("volume_usd"))
        .withColumn("mean_seller_usd", F.col("volume_usd") / F.col("sellers"))
    )


def top_sellers_by_volume(t: Tables, p: Params = DEFAULTS, k: int = 10) -> DataFrame:
    """The ``k`` largest sellers by next-month payment volume per site, ties to the smaller id."""
    per_seller = (
        paying_rows(t.payments, p.next_start, p.next_end)
        .groupBy("site", "seller_id")
        .agg(F.sum("amount_usd").cast("decimal(28,2)").alias("volume_usd"))
    )
    ranked = top_k_per_group(
        per_seller, ["site"], [F.desc("volume_usd"), F.asc("seller_id")], k, spread_col="seller_id"
    )
    return ranked.select("site", F.col("rank").cast("int").alias("rank"), "seller_id", "volume_usd")


def approx_volume_quantiles(t: Tables, p: Params = DEFAULTS, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of seller monthly volume per month (rank error <= 1/accuracy)."""
    q = F.percentile_approx(F.col("volume_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        seller_monthly_volume(t, p)
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("sellers"), q.alias("q"))
        .select("month", "sellers", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


