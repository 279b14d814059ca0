"""The report: scorecard per merged tier, totals, KPIs, cost projection and policy savings.

Tiers are merged before anything is counted or averaged, because distinct
counts, means and modes do not add up across tiers. Every operator extends the
same lazy plan over the fact tables; nothing is collected to the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import conversion_badge, month_key, percent, regroup_tier, round_half_up
from rollscope.operators.aggregates import stage_counts
from rollscope.operators.matching import attach_tier, attach_tier_weights, snapshot_weights, tier_lookup
from rollscope.operators.scopes import active_snapshot, emergency_orders
from rollscope.plans.funnels import converted_contacts, tiered
from rollscope.plans.supply import dropped_sellers, emergency_cost, stock_at_order
from rollscope.sources.tables import Tables

SCORECARD_COLUMNS = [
    "sub_segment",
    "volume_band",
    "contacts",
    "converted",
    "conversion_pct",
    "avg_stock_pct",
    "emergency_orders",
    "emergency_cost_usd",
]


def volume_band_counts(t: Tables, p: Params = DEFAULTS, *, regroup: bool = False) -> DataFrame:
    """Active snapshot rows per tier and volume band, without missing and '0' bands.

    Counts rows (repeats count again), over all active sellers whether or not
    they made contact. Sorted by tier, then count descending.
    """
    tier = F.coalesce(F.col("sub_segment"), F.lit(p.default_sub_segment))
    if regroup:
        tier = regroup_tier(tier, p.tier_mapping)
    return (
        active_snapshot(t.seller_segments, p)
        .filter(F.col("volume_band").isNotNull() & (F.col("volume_band") != F.lit("0")))
        .groupBy(tier.alias("sub_segment"), "volume_band")
        .agg(F.count(F.lit(1)).alias("sellers"))
        .orderBy("sub_segment", F.desc("sellers"), "volume_band")
    )


def modal_volume_band(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Most frequent volume band per merged tier; ties go to the smallest label."""
    counts = volume_band_counts(t, p, regroup=True)
    best = F.min_by(F.struct("volume_band", "sellers"), F.struct(-F.col("sellers"), F.col("volume_band")))
    return counts.groupBy("sub_segment").agg(best.alias("b")).select(
        "sub_segment", F.col("b.volume_band").alias("volume_band"), F.col("b.sellers").alias("sellers")
    )


def _scorecard(t: Tables, p: Params, exclude_segments: tuple[str, ...] = ()) -> DataFrame:
    """Scorecard rows with the unrounded conversion rate kept as ``_rate``."""
    chats = converted_contacts(t, p)
    if exclude_segments:
        chats = chats.join(dropped_sellers(t, p, exclude_segments), ["seller_id", "site"], "left_anti")
        snap = active_snapshot(t.seller_segments, p).filter(
            F.col("segment").isNull() | ~F.col("segment").isin(list(exclude_segments))
        )
        rows = attach_tier(chats, tier_lookup(snap, p, regroup=True), p, regroup=True)
    else:
        rows = tiered(chats, t, p, regroup=True)
    funnel = stage_counts(rows, ["sub_segment"], ("converted",))
    cost = emergency_cost(t, p, regroup=True, exclude_segments=exclude_segments)
    stock = stock_at_order(t, p, regroup=True, exclude_segments=exclude_segments)
    band = modal_volume_band(t, p).select("sub_segment", "volume_band")
    rate = percent("converted", "contacts")
    return (
        funnel.join(cost, "sub_segment", "full")
        .join(stock, "sub_segment", "left")
        .join(band, "sub_segment", "left")
        .select(
            "sub_segment",
            "volume_band",
            F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"),
            F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"),
            "avg_stock_pct",
            F.coalesce("emergency_orders", F.lit(0)).cast("bigint").alias("emergency_orders"),
        )
        .withColumn("_rate", rate)
        .withColumn("conversion_pct", round_half_up("_rate", 1))
        .withColumn("emergency_cost_usd", F.col("emergency_orders") * F.lit(p.unit_cost_usd))
    )


def segment_scorecard(t: Tables, p: Params = DEFAULTS, exclude_segments: tuple[str, ...] = ()) -> DataFrame:
    """The main table per merged tier: chats, conversion, modal band, stock and emergency cost.

    One row per merged tier with in-scope chats or emergency orders (a full
    join, so no cost is lost); missing counts and costs are 0.
    ``exclude_segments`` drops chats, pairs and emergency orders matched to
    snapshot rows of those segments.
    """
    return _scorecard(t, p, exclude_segments).select(*SCORECARD_COLUMNS)


def scorecard_without_big_sellers(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """The scorecard with the excluded segments (big sellers) left out."""
    return segment_scorecard(t, p, exclude_segments=p.excluded_segments)


def scorecard_totals(scorecard: DataFrame) -> DataFrame:
    """Append a ``Total`` row summing chats, converted chats, emergency orders and cost.

    Band, conversion and stock stay NULL on the total; an empty scorecard gets
    no total row. One ``rollup`` over the scorecard yields the tier rows and
    the total together, so the scorecard's plan runs once (a union with its
    own aggregate would plan it twice, differently pruned, with no reuse).
    """
    total = F.grouping("sub_segment") == 1

    def kept(c: str, cast: str) -> Column:
        # One scorecard row per tier, so max() returns that row's value.
        return F.when(~total, F.max(c)).cast(cast).alias(c)

    def summed(c: str, cast: str) -> Column:
        return F.when(total, F.sum(c)).otherwise(F.max(c)).cast(cast).alias(c)

    types = dict(scorecard.select(*SCORECARD_COLUMNS).dtypes)
    rolled = scorecard.rollup("sub_segment").agg(
        F.count(F.lit(1)).alias("_n"),
        total.alias("_total"),
        kept("volume_band", types["volume_band"]),
        summed("contacts", types["contacts"]),
        summed("converted", types["converted"]),
        kept("conversion_pct", types["conversion_pct"]),
        kept("avg_stock_pct", types["avg_stock_pct"]),
        summed("emergency_orders", types["emergency_orders"]),
        summed("emergency_cost_usd", types["emergency_cost_usd"]),
    )
    return (
        rolled.filter(~F.col("_total") | (F.col("_n") > 0))
        .withColumn("sub_segment", F.when(F.col("_total"), F.lit("Total")).otherwise(F.col("sub_segment")))
        .select(*SCORECARD_COLUMNS)
    )


def segment_scorecard_totals(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    return scorecard_totals(segment_scorecard(t, p))


def headline_kpis(scorecard: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """One row: emergency orders and cost, unit cost, pooled and mean tier conversion."""
    tier_rate = F.when(F.col("contacts") > 0, percent("converted", "contacts"))
    return scorecard.groupBy().agg(
        F.coalesce(F.sum("emergency_orders"), F.lit(0)).cast("bigint").alias("emergency_orders"),
        F.coalesce(F.sum("emergency_cost_usd"), F.lit(0.0)).alias("emergency_cost_usd"),
        F.lit(p.unit_cost_usd).alias("unit_cost_usd"),
        round_half_up(percent(F.sum("converted"), F.sum("contacts")), 1).alias("pooled_conversion_pct"),
        round_half_up(F.avg(tier_rate), 1).alias("mean_conversion_pct"),
    )


def segment_headline_kpis(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    return headline_kpis(segment_scorecard(t, p), p)


def _projection(observed, p: Params) -> dict:
    monthly = observed / F.lit(p.elapsed_months)
    remaining = monthly * F.lit(p.remaining_months)
    return {"observed": observed, "monthly": monthly, "remaining": remaining, "projected": observed + remaining}


def cost_projection(costs: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """Run-rate projection of emergency cost: observed, per month, remaining months, year."""
    observed = F.coalesce(F.sum("emergency_cost_usd"), F.lit(0.0)).cast("double")
    pr = _projection(observed, p)
    return costs.groupBy().agg(
        *[round_half_up(pr[k], 2).alias(f"{k}_usd") for k in ("observed", "monthly", "remaining", "projected")]
    )


def _selected(p: Params, tiers: tuple[str, ...] | None = None):
    blocked = list(tiers if tiers is not None else p.blocked_tiers)
    return F.coalesce(F.sum(F.when(F.col("sub_segment").isin(blocked), F.col("emergency_cost_usd"))), F.lit(0.0))


def cost_share(costs: DataFrame, p: Params = DEFAULTS, tiers: tuple[str, ...] | None = None) -> DataFrame:
    """Share of emergency cost that comes from the blocked tiers (1 dp)."""
    total = F.coalesce(F.sum("emergency_cost_usd"), F.lit(0.0))
    return costs.groupBy().agg(
        _selected(p, tiers).cast("double").alias("selected_usd"),
        total.cast("double").alias("total_usd"),
        round_half_up(percent(_selected(p, tiers), total), 1).alias("share_pct"),
    )


def blocking_savings(costs: DataFrame, p: Params = DEFAULTS, tiers: tuple[str, ...] | None = None) -> DataFrame:
    """Savings from closing the emergency channel: share of the projected year and of the remaining months."""
    total = F.coalesce(F.sum("emergency_cost_usd"), F.lit(0.0)).cast("double")
    share = F.coalesce(F.try_divide(_selected(p, tiers).cast("double"), total), F.lit(0.0))
    pr = _projection(total, p)
    return costs.groupBy().agg(
        round_half_up(share * pr["projected"], 2).alias("full_period_usd"),
        round_half_up(share * pr["remaining"], 2).alias("forward_usd"),
    )


def merged_emergency_cost(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Emergency cost per merged tier (the ``costs`` input of the projection operators)."""
    return emergency_cost(t, p, regroup=True)


def channel_eligibility(scorecard: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """Whether each tier keeps the emergency channel under the blocking policy."""
    return scorecard.select(
        "sub_segment",
        (~F.col("sub_segment").isin(list(p.blocked_tiers))).alias("eligible"),
        "emergency_cost_usd",
    )


def conversion_badges(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Traffic-light badge per scorecard tier from its unrounded conversion rate."""
    return _scorecard(t, p).select(
        "sub_segment", "conversion_pct", conversion_badge("_rate", p.band_low, p.band_high).alias("badge")
    )


def policy_savings_by_tier(costs: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """For each tier alone: its cost, its share, and the saving if only it lost the channel.

    ``costs`` has one row per tier label, so the window that adds the total
    spans a handful of rows.
    """
    total = F.sum("emergency_cost_usd").over(Window.partitionBy())
    share = F.try_divide(F.col("cost_usd"), F.col("_total"))
    pr = _projection(F.col("_total"), p)
    return (
        costs.select("sub_segment", F.col("emergency_cost_usd").cast("double").alias("cost_usd"), "emergency_cost_usd")
        .withColumn("_total", total.cast("double"))
        .select(
            "sub_segment",
            "cost_usd",
            (share * 100).alias("share_pct"),
            (share * pr["projected"]).alias("full_period_usd"),
            (share * pr["remaining"]).alias("forward_usd"),
        )
    )


def policy_subsets(tiers: tuple[str, ...]) -> list[tuple[str, int, list[str]]]:
    """Every non-empty subset of ``tiers``, in tier order: (name, size, members)."""
    return [
        (",".join(combo), size, list(combo))
        for size in range(1, len(tiers) + 1)
        for combo in combinations(tiers, size)
    ]


def policy_scenarios(costs: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """Share and savings of every non-empty set of blocked tiers from the report order.

    Each tier's cost row is spread over the fixed list of ``2^n - 1`` subsets
    and summed per subset: the selected cost where the tier is a member, and
    the total over all tiers. The subset list comes from the parameters, so it
    does not grow with the data.
    """
    subsets = policy_subsets(p.tier_order)
    catalog = F.array(
        *[
            F.struct(F.lit(name).alias("blocked"), F.array(*[F.lit(m) for m in members]).alias("members"))
            for name, _, members in subsets
        ]
    )
    sums = (
        costs.select("sub_segment", F.col("emergency_cost_usd").cast("double").alias("cost"), F.explode(catalog).alias("s"))
        .groupBy(F.col("s.blocked").alias("blocked"))
        .agg(
            F.sum(F.when(F.array_contains(F.col("s.members"), F.col("sub_segment")), F.col("cost")).otherwise(0.0)).alias(
                "selected"
            ),
            F.sum("cost").alias("total"),
        )
    )
    schema = StructType([StructField("blocked", StringType(), False), StructField("blocked_tiers", IntegerType(), False)])
    names = costs.sparkSession.createDataFrame([(n, k) for n, k, _ in subsets], schema)
    total = F.coalesce(F.col("total"), F.lit(0.0))
    share = F.try_divide(F.coalesce(F.col("selected"), F.lit(0.0)), total)
    pr = _projection(total, p)
    return names.join(sums, "blocked", "left").select(
        "blocked",
        "blocked_tiers",
        F.coalesce(F.col("selected"), F.lit(0.0)).alias("selected_usd"),
        (share * 100).alias("share_pct"),
        (F.coalesce(share, F.lit(0.0)) * pr["projected"]).alias("full_period_usd"),
        (F.coalesce(share, F.lit(0.0)) * pr["remaining"]).alias("forward_usd"),
    )


def monthly_scorecard(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Chats, converted chats and emergency orders per month and merged tier."""
    rows = tiered(converted_contacts(t, p), t, p, regroup=True).withColumn("month", month_key("created_ts"))
    funnel = stage_counts(rows, ["month", "sub_segment"], ("converted",))
    per_seller = (
        emergency_orders(t.service_orders, p)
        .groupBy("seller_id", "site", month_key("requested_ts").alias("month"))
        .agg(F.count("order_id").alias("n"))
    )
    weights = snapshot_weights(active_snapshot(t.seller_segments, p), p, regroup=True)
    cost = (
        attach_tier_weights(per_seller, weights, p, regroup=True)
        .groupBy("month", "sub_segment")
        .agg(F.sum(F.col("n") * F.col("snap_rows")).cast("bigint").alias("emergency_orders"))
    )
    return funnel.join(cost, ["month", "sub_segment"], "full").select(
        "month",
        "sub_segment",
        F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"),
        F.coalesce("converted", F.lit(0)).cast("bigint").alias("converted"),
        F.coalesce("emergency_orders", F.lit(0)).cast("bigint").alias("emergency_orders"),
        (F.coalesce("emergency_orders", F.lit(0)) * F.lit(p.unit_cost_usd)).alias("emergency_cost_usd"),
    )
