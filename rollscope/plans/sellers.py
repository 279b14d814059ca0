"""One seller's paper supply over time: profile, episodes of need, run-out and the volume around a chat."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import calendar_day, parse_seller_ref, parse_stock_pct, regroup_tier
from rollscope.operators.matching import DAY_KEY, SELLER_KEY, flag_by_key, order_day_flags, same_day_flag, tier_lookup
from rollscope.operators.scopes import (
    active_snapshot,
    chat_or_proactive_orders,
    emergency_request,
    filter_since,
    filter_sites,
    known_seller,
    known_seller_orders,
    self_service_chat,
    topic_contacts,
)
from rollscope.plans.funnels import converted_contacts, delivered_numbers, tiered
from rollscope.plans.volume import base_month_contacts, seller_monthly_volume, two_month_volume
from rollscope.sources.tables import Tables


def delivered_orders(t: Tables, p: Params) -> DataFrame:
    """Paper-roll orders of known sellers, with ``delivered`` and ``emergency`` flags."""
    orders = known_seller_orders(t.service_orders, p).withColumn("emergency", F.coalesce(emergency_request(p), F.lit(False)))
    return flag_by_key(orders, delivered_numbers(t.shipments, p), "shipping_number", "delivered")


def seller_profile(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """One row per seller and site with an in-scope chat or a paper-roll order.

    It shows the merged tier (of several, the smallest label), chats and how they
    ended, orders by kind, emergency cost, the seller's payment volume in the base
    and the next month on all sites, and whether the tier keeps the emergency
    channel. Chats and orders collapse to one row per id, then per seller, before
    they meet, so neither multiplies the other.
    """
    days = order_day_flags(chat_or_proactive_orders(t.service_orders, p), converted=self_service_chat(p), ordered=F.lit(True))
    chats = (
        same_day_flag(topic_contacts(t.contacts, p), days, ("converted", "ordered"))
        .groupBy(*SELLER_KEY, "contact_id")
        .agg(F.max("converted").alias("converted"), F.max("ordered").alias("ordered"), F.min("ordered").alias("always"))
        .groupBy(*SELLER_KEY)
        .agg(
            F.count("contact_id").alias("contacts"),
            F.count_if("converted").alias("converted"),
            F.max("ordered").alias("had_order"),
            F.max(~F.col("always")).alias("had_no_order"),
        )
    )
    portal = F.coalesce(F.col("channel") == F.lit(p.portal_channel), F.lit(False))
    orders = (
        delivered_orders(t, p)
        .groupBy(*SELLER_KEY, "order_id")
        .agg(F.max(portal).alias("portal"), F.max("emergency").alias("emergency"), F.max("delivered").alias("delivered"))
        .groupBy(*SELLER_KEY)
        .agg(
            F.count("order_id").alias("orders"),
            F.count_if("portal").alias("portal_orders"),
            F.count_if("emergency").alias("emergency_orders"),
            F.count_if("delivered").alias("delivered_orders"),
        )
    )
    tiers = (
        tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=True)
        .groupBy(*SELLER_KEY).agg(F.min("sub_segment").alias("sub_segment"))
    )
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    flag = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    tier = F.coalesce("sub_segment", regroup_tier(F.lit(p.default_sub_segment), p.tier_mapping))
    return (
        chats.join(orders, SELLER_KEY, "full")
        .join(tiers, SELLER_KEY, "left")
        .join(two_month_volume(t, p), "seller_id", "left")
        .select(
            *SELLER_KEY, tier.alias("sub_segment"),
            count("contacts"), count("converted"), flag("had_order"), flag("had_no_order"),
            count("orders"), count("portal_orders"), count("emergency_orders"), count("delivered_orders"),
            (F.coalesce("emergency_orders", F.lit(0)) * F.lit(p.unit_cost_usd)).alias("emergency_cost_usd"),
            F.col("base_usd").cast("decimal(28,2)").alias("april_usd"),
            F.col("next_usd").cast("decimal(28,2)").alias("may_usd"),
            (~tier.isin(list(p.blocked_tiers))).alias("keeps_emergency"),
        )
    )


def supply_episodes(t: Tables, p: Params = DEFAULTS, quiet_hours: int = 168) -> DataFrame:
    """Chats and paper-roll orders of a seller and site, joined into episodes of need.

    An event more than ``quiet_hours`` (at least a day) after the one before it
    starts a new episode. Such a gap never lies within one calendar day, so episodes
    are found on one row per seller, site and day, however many events a seller has.
    """
    if quiet_hours < 24:
        raise ValueError("quiet_hours must be at least 24")
    chats = topic_contacts(t.contacts, p).select(*DAY_KEY, F.col("created_ts").alias("at"), "contact_id")
    orders = delivered_orders(t, p).select(*DAY_KEY, F.col("requested_ts").alias("at"), "order_id", "emergency", "delivered")
    events = chats.unionByName(orders, allowMissingColumns=True)

    by_day = Window.partitionBy(*SELLER_KEY).orderBy("day")
    quiet = F.timestamp_diff("MICROSECOND", F.lag("last").over(by_day), F.col("first")) > quiet_hours * 3_600_000_000
    episode = Window.partitionBy(*SELLER_KEY, "run")
    days = (
        events.groupBy(*DAY_KEY)
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.min(F.when(F.col("order_id").isNotNull(), F.col("at"))).alias("order"))
        .withColumn("starts", F.coalesce(quiet, F.lit(False)).cast("int"))
        .withColumn("run", F.sum("starts").over(by_day))
        .select(
            *DAY_KEY,
            F.min("first").over(episode).alias("started_ts"),
            F.max("last").over(episode).alias("ended_ts"),
            F.min("order").over(episode).alias("ordered_ts"),
        )
    )
    key = [*SELLER_KEY, "started_ts", "ended_ts", "ordered_ts"]
    early = F.col("contact_id").isNotNull() & (F.col("ordered_ts").isNull() | (F.col("at") < F.col("ordered_ts")))
    return (
        events.join(days, DAY_KEY)
        .groupBy(*key, "contact_id", "order_id")
        .agg(F.max("emergency").alias("emergency"), F.max("delivered").alias("delivered"), F.max(early).alias("early"))
        .groupBy(*key)
        .agg(
            F.count("contact_id").alias("contacts"),
            F.count("order_id").alias("orders"),
            F.count_if("emergency").alias("emergency_orders"),
            F.count_if("early").alias("contacts_before_order"),
            F.coalesce(F.max("delivered"), F.lit(False)).alias("delivered"),
        )
        .select(
            *SELLER_KEY, "started_ts", "ended_ts", "contacts", "orders", "emergency_orders", "contacts_before_order",
            (F.timestamp_diff("MICROSECOND", F.col("started_ts"), F.col("ordered_ts")) / 3_600_000_000).alias("hours_to_order"),
            "delivered",
        )
    )


def stock_runout_forecast(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per seller and site: the latest paper stock, its mean daily use and the days it will last.

    Use is measured between consecutive readings in which stock did not rise.
    Readings are compared within each month, then the last of a month with the first
    of the next, so a seller with very many readings is spread over several tasks.
    ``ordered_since`` tells whether paper is already on its way.
    """
    readings = (
        filter_sites(t.stock_levels, p.sites)
        .filter(known_seller("seller_id", p.excluded_sellers) & F.col("read_ts").isNotNull())
        .select(*SELLER_KEY, F.col("read_ts").alias("at"), parse_stock_pct("stock_pct").alias("stock"))
        .filter(F.col("stock").isNotNull())
        .groupBy(*SELLER_KEY, "at").agg(F.min("stock").alias("stock"))
        .select(*SELLER_KEY, F.trunc("at", "month").alias("month"), F.struct("at", "stock").alias("reading"))
    )

    def used(before: str, after: str, what: str):
        """Points fallen or days elapsed from one reading to the next; NULL where stock rose."""
        days = F.timestamp_diff("MICROSECOND", F.col(f"{before}.at"), F.col(f"{after}.at")) / 86_400_000_000
        fallen = F.col(f"{before}.stock") - F.col(f"{after}.stock")
        return F.when(fallen >= 0, fallen if what == "points" else days)

    within = Window.partitionBy(*SELLER_KEY, "month").orderBy("reading.at")
    months = (
        readings.withColumn("before", F.lag("reading").over(within))
        .groupBy(*SELLER_KEY, "month")
        .agg(
            F.min("reading").alias("first"), F.max("reading").alias("last"),
            F.sum(used("before", "reading", "points")).alias("points"), F.sum(used("before", "reading", "days")).alias("days"),
        )
        .withColumn("before", F.lag("last").over(Window.partitionBy(*SELLER_KEY).orderBy("month")))
    )
    total = lambda what: F.sum(F.coalesce(what, F.lit(0.0)) + F.coalesce(used("before", "first", what), F.lit(0.0)))
    sellers = months.groupBy(*SELLER_KEY).agg(F.max("last").alias("last"), F.try_divide(total("points"), total("days")).alias("daily_use"))
    orders = (
        filter_sites(t.service_orders, p.sites).filter(F.col("flow_type") == F.lit(p.flow_type))
        .groupBy(parse_seller_ref("seller_ref").alias("seller_id"), "site").agg(F.max("requested_ts").alias("ordered_ts"))
    )
    return sellers.join(orders, SELLER_KEY, "left").select(
        *SELLER_KEY, F.col("last.at").alias("read_ts"), F.col("last.stock").alias("stock_pct"), "daily_use",
        F.try_divide("last.stock", "daily_use").alias("days_left"),
        F.coalesce(F.col("ordered_ts") > F.col("last.at"), F.lit(False)).alias("ordered_since"),
    )


def volume_around_chat(t: Tables, p: Params = DEFAULTS, window_days: int = 14) -> DataFrame:
    """Sellers' daily payment volume from ``window_days`` before to as many after a chat day.

    Per merged tier and outcome (``converted`` or ``blocked``) of the chat day.
    Payments collapse to one sum per seller and day before they meet the chat days,
    each of which looks up its days one by one; days without payments count 0.
    """
    key = ["sub_segment", "outcome"]
    chat_days = (
        tiered(converted_contacts(t, p).select(*DAY_KEY, "converted").distinct(), t, p, regroup=True)
        .groupBy(*key[:1], F.when(F.col("converted"), "converted").otherwise("blocked").alias("outcome"), "seller_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("*", F.explode(F.sequence(F.lit(-window_days), F.lit(window_days))).alias("day_offset"))
        .withColumn("day", F.date_add("day", F.col("day_offset")))
    )
    daily = (
        filter_since(t.payments.filter(F.col("seller_id").isNotNull()), "approved_ts", p.start - timedelta(days=window_days))
        .groupBy("seller_id", calendar_day("approved_ts").alias("day")).agg(F.sum("amount_usd").alias("usd"))
    )
    return (
        chat_days.join(daily, ["seller_id", "day"], "left")
        .groupBy(*key, "day_offset")
        .agg(F.sum("n").alias("chat_days"), F.coalesce(F.sum(F.col("n") * F.col("usd")), F.lit(0)).cast("decimal(38,2)").alias("volume_usd"))
        .withColumn("mean_usd", F.col("volume_usd").cast("double") / F.col("chat_days"))
    )


def nearest_controls(sellers: DataFrame, group: list[str]) -> DataFrame:
    """``sellers`` with ``match``: in each group, the control whose ``size`` is nearest to the row's own.

    ``sellers`` has one row per group and ``size``, with ``control``, a struct that
    starts with (size, seller_id) or NULL. Ties go to the smaller seller_id. Sizes
    are cut into slices about 2% wide; the nearest controls below and above are sought
    within a slice, and beyond its ends among the outermost controls of the other slices.
    """
    slice_ = F.floor(F.signum("size") * F.log1p(F.abs("size").cast("double")) * 50)
    sellers = sellers.withColumn("slice", slice_.cast("long"))

    def seen(column: str, by, *keys: str, upto: int):
        return F.last(column, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, upto))

    ends = sellers.groupBy(*group, "slice").agg(F.min("control").alias("lowest"), F.max("control").alias("highest")).select(
        *group, "slice",
        seen("highest", F.asc("slice"), *group, upto=-1).alias("under"),
        seen("lowest", F.desc("slice"), *group, upto=-1).alias("over"),
    )
    below = F.coalesce(seen("control", F.asc("size"), *group, "slice", upto=0), "under")
    above = F.coalesce(seen("control", F.desc("size"), *group, "slice", upto=0), "over")
    down, up = F.col("size") - F.col("below.size"), F.col("above.size") - F.col("size")
    take_below = F.col("above").isNull() | (down < up) | ((down == up) & (F.col("below.seller_id") <= F.col("above.seller_id")))
    return (
        sellers.join(ends, [*group, "slice"])
        .withColumn("below", below).withColumn("above", above)
        .withColumn("match", F.when(take_below, F.col("below")).otherwise(F.col("above")))
        .drop("slice", "under", "over", "below", "above")
    )


def matched_cohort_impact(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Volume change of sellers left without an order, against similar sellers whose chats all converted.

    Every blocked member (seller, site and merged tier) of the base month is
    matched to the control of its site and tier whose volume in the month before was
    nearest. The three changes are means over matched pairs, NULL if there are none.
    """
    before = (p.base_start - timedelta(days=1)).strftime("%Y-%m")
    in_month = lambda month: F.coalesce(F.sum(F.when(F.col("month") == month, F.col("volume_usd"))), F.lit(0))
    volumes = seller_monthly_volume(t, p).groupBy("seller_id").agg(
        in_month(before).alias("size"), (in_month(p.next_month) - in_month(p.base_month)).alias("change")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("decimal(30,2)").alias(c)
    group = ["sub_segment", "site"]
    members = (
        base_month_contacts(t, p, regroup=True)
        .groupBy(*group, "seller_id").agg(F.min("converted").alias("is_control"))
        .join(volumes, "seller_id", "left")
        .select(*group, "seller_id", "is_control", zero("size"), zero("change"))
    )
    blocked = ~F.col("is_control")
    sizes = members.groupBy(*group, "size").agg(
        F.min(F.when(F.col("is_control"), F.struct("size", "seller_id", "change"))).alias("control"),
        F.count_if(blocked).alias("blocked"),
        F.sum(F.when(blocked, F.col("change"))).alias("change"),
    )
    pairs = (  # one row per control used, and one per group for members without any
        nearest_controls(sizes, group).filter(F.col("blocked") > 0)
        .groupBy(*group, "match").agg(F.sum("blocked").alias("blocked"), F.sum("change").cast("double").alias("change"))
    )
    matched = F.when(F.col("match").isNotNull(), F.col("blocked"))
    mean = lambda total: F.try_divide(F.sum(total), F.sum(matched))
    return (
        pairs.groupBy("sub_segment")
        .agg(
            F.sum("blocked").alias("blocked"),
            F.coalesce(F.sum(matched), F.lit(0)).alias("matched"),
            F.count("match").alias("controls"),
            mean(F.when(F.col("match").isNotNull(), F.col("change"))).alias("blocked_change_usd"),
            mean(F.col("match.change").cast("double") * F.col("blocked")).alias("control_change_usd"),
        )
        .withColumn("effect_usd", F.col("blocked_change_usd") - F.col("control_change_usd"))
    )
