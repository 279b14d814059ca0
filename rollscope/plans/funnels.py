"""Chat-to-order funnels.

A chat "converts" when a chat order of the same seller and site is placed on
the same calendar day, before or after the chat. Orders are reduced to one row
of flags per (seller, site, day) before they meet the chats, so a chat row is
never multiplied by the orders of its day; tiers come from the active rows of
one segmentation snapshot, and a seller with several tiers counts in each.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import calendar_day, month_key, percent, regroup_tier, round_half_up
from rollscope.operators.aggregates import stage_counts
from rollscope.operators.matching import (
    DAY_KEY,
    SELLER_KEY,
    attach_tier,
    flag_by_key,
    left_join_spread,
    order_day_flags,
    same_day_flag,
    tier_lookup,
)
from rollscope.operators.scopes import (
    active_snapshot,
    chat_or_proactive_orders,
    chat_orders,
    self_service_chat,
    topic_contacts,
)
from rollscope.sources.tables import Tables


def delivered_numbers(shipments: DataFrame, p: Params) -> DataFrame:
    """Shipping numbers with at least one delivered status (upper-cased, untrimmed)."""
    return (
        shipments.filter(F.upper(F.col("status")) == F.lit(p.delivered_status))
        .select("shipping_number")
        .distinct()
        .withColumn("delivered", F.lit(True))
    )


def converted_contacts(
    t: Tables, p: Params = DEFAULTS, *, start: date | None = None, end: date | None = None
) -> DataFrame:
    """In-scope chat rows with ``converted``: a same-day chat order exists."""
    contacts = topic_contacts(t.contacts, p, start=start, end=end)
    keys = order_day_flags(chat_orders(t.service_orders, p))
    return same_day_flag(contacts, keys).withColumnRenamed("hit", "converted")


def tiered(df: DataFrame, t: Tables, p: Params, *, regroup: bool = False) -> DataFrame:
    """Attach the snapshot tier(s) of each row's seller and site."""
    lookup = tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=regroup)
    return attach_tier(df, lookup, p, regroup=regroup)


def conversion_funnel(t: Tables, p: Params = DEFAULTS, *, regroup: bool = False) -> DataFrame:
    """Per tier: distinct in-scope chats and distinct chats with a same-day chat order."""
    rows = tiered(converted_contacts(t, p), t, p, regroup=regroup)
    return stage_counts(rows, ["sub_segment"], ("converted",)).select("sub_segment", "contacts", "converted")


def delivery_funnel(t: Tables, p: Params = DEFAULTS, *, regroup: bool = False) -> DataFrame:
    """Per tier: chats, chats with a same-day chat order, and those whose order was delivered.

    Shipments meet orders before chats do: orders get a delivered flag by
    shipping number, then collapse to flags per (seller, site, day).
    """
    orders = flag_by_key(chat_orders(t.service_orders, p), delivered_numbers(t.shipments, p), "shipping_number", "delivered")
    keys = order_day_flags(orders, converted=F.lit(True), delivered=F.col("delivered"))
    contacts = same_day_flag(topic_contacts(t.contacts, p), keys, ("converted", "delivered"))
    rows = tiered(contacts, t, p, regroup=regroup)
    return stage_counts(rows, ["sub_segment"], ("converted", "delivered")).select(
        "sub_segment", "contacts", "converted", "delivered"
    )


def monthly_funnel(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per month and seller segment: chats, chats without a same-day chat order, orders placed.

    Chats of unknown and excluded sellers stay in and count as blocked, since
    only orders drop those sellers. Segments are the distinct segments of the
    snapshot (default "no segment"), and the excluded segments are removed
    after defaulting. Orders are counted as rows, so the order-based
    conversion can pass 100%. Only months and segments with chats are kept.
    """
    seg = (
        active_snapshot(t.seller_segments, p)
        .select("seller_id", "site", "segment")
        .distinct()
    )
    excluded = list(p.excluded_segments)

    def with_segment(df: DataFrame, row_id: str) -> DataFrame:
        out = left_join_spread(df, seg, "seller_id", row_id, ("site",)).withColumn(
            "segment", F.coalesce(F.col("segment"), F.lit(p.default_segment))
        )
        return out.filter(~F.col("segment").isin(excluded)) if excluded else out

    orders = chat_orders(t.service_orders, p)
    contacts = topic_contacts(t.contacts, p, keep_unknown_sellers=True)
    # Chats without a seller match nothing; they may be many, so both joins spread them.
    flagged = left_join_spread(contacts, order_day_flags(orders), "seller_id", "contact_id", ("site", "day"))
    chats = (
        stage_counts(
            with_segment(flagged, "contact_id").withColumn("month", month_key("created_ts")).withColumn("blocked", F.col("hit").isNull()),
            ["month", "segment"],
            ("blocked",),
        )
    )
    placed = (
        with_segment(orders, "order_id")
        .withColumn("month", month_key("requested_ts"))
        .groupBy("month", "segment")
        .agg(F.count("order_id").alias("orders"), F.count_distinct("seller_id").alias("ordering_sellers"))
    )
    return (
        chats.join(placed, ["month", "segment"], "left")
        .select(
            "month",
            "segment",
            "contacts",
            "blocked",
            (F.col("contacts") - F.col("blocked")).alias("converted"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.col("ordering_sellers"), F.lit(0)).cast("bigint").alias("ordering_sellers"),
            round_half_up(percent(F.coalesce(F.col("orders"), F.lit(0)), "contacts"), 1).alias("conversion_pct"),
        )
        .orderBy("month", "segment")
    )


def seller_outcomes(t: Tables, p: Params = DEFAULTS, *, regroup: bool = False) -> DataFrame:
    """Distinct contacting sellers with segment, tier, band and the chat's outcome.

    A chat counts as ordered when a chat order or a proactive order of the same
    seller, site and day exists. Chats are reduced to (seller, site, outcome)
    before the snapshot lookup. A seller can have both outcomes. ``regroup``
    merges tiers as the report does.
    """
    keys = order_day_flags(chat_or_proactive_orders(t.service_orders, p))
    outcomes = (
        same_day_flag(topic_contacts(t.contacts, p), keys)
        .select(
            "seller_id",
            "site",
            F.when(F.col("hit"), F.lit("Pedido realizado")).otherwise(F.lit("Sem pedido")).alias("outcome"),
        )
        .distinct()
    )
    snap = active_snapshot(t.seller_segments, p).select("seller_id", "site", "segment", "sub_segment", "volume_band").distinct()
    tier = F.coalesce(F.col("sub_segment"), F.lit(p.default_sub_segment))
    return (
        outcomes.join(snap, SELLER_KEY, "left")
        .select(
            "seller_id",
            "site",
            F.coalesce(F.col("segment"), F.lit(p.default_segment)).alias("segment"),
            (regroup_tier(tier, p.tier_mapping) if regroup else tier).alias("sub_segment"),
            "volume_band",
            "outcome",
        )
        .distinct()
        .orderBy("seller_id", "site", "outcome")
    )


def outcome_counts_by_tier(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per tier: contacting sellers with only ordered, only unordered, or both outcomes."""
    per_seller = (
        seller_outcomes(t, p)
        .groupBy("sub_segment", "seller_id", "site")
        .agg(
            F.max(F.col("outcome") == F.lit("Pedido realizado")).alias("ordered"),
            F.max(F.col("outcome") == F.lit("Sem pedido")).alias("blocked"),
        )
    )
    return per_seller.groupBy("sub_segment").agg(
        F.count_if(F.col("ordered") & ~F.col("blocked")).cast("bigint").alias("ordered_only"),
        F.count_if(F.col("blocked") & ~F.col("ordered")).cast("bigint").alias("blocked_only"),
        F.count_if(F.col("ordered") & F.col("blocked")).cast("bigint").alias("both"),
    )


def site_month_funnel(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Chats and converted chats per site, month and tier, with the rounded rate."""
    rows = tiered(converted_contacts(t, p), t, p).withColumn("month", month_key("created_ts"))
    return stage_counts(rows, ["site", "month", "sub_segment"], ("converted",)).select(
        "site",
        "month",
        "sub_segment",
        "contacts",
        "converted",
        round_half_up(percent("converted", "contacts"), 1).alias("conversion_pct"),
    )


def _by_time_part(t: Tables, p: Params, name: str, part) -> DataFrame:
    rows = converted_contacts(t, p).withColumn(name, part)
    return stage_counts(rows, [name], ("converted",)).select(
        name, "contacts", "converted", percent("converted", "contacts").alias("conversion_pct")
    )


def hourly_conversion(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Conversion of in-scope chats by hour of opening (0-23), unrounded."""
    return _by_time_part(t, p, "hour", F.hour("created_ts").cast("int"))


def weekday_conversion(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Conversion of in-scope chats by ISO weekday of opening (1 Monday .. 7 Sunday)."""
    return _by_time_part(t, p, "weekday", (F.weekday("created_ts") + 1).cast("int"))


def seller_contact_summary(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per contacting seller and site: chats, converted chats, chat days and blocked days."""
    per_day = (
        converted_contacts(t, p)
        .groupBy(*DAY_KEY)
        .agg(
            F.count_distinct("contact_id").alias("n"),
            F.max("converted").alias("converted"),
            F.min("created_ts").alias("first_ts"),
            F.max("created_ts").alias("last_ts"),
        )
    )
    return per_day.groupBy(*SELLER_KEY).agg(
        F.sum("n").cast("bigint").alias("contacts"),
        F.sum(F.when(F.col("converted"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("converted"),
        F.count(F.lit(1)).alias("contact_days"),
        F.count_if(~F.col("converted")).cast("bigint").alias("blocked_days"),
        F.min("first_ts").alias("first_contact_ts"),
        F.max("last_ts").alias("last_contact_ts"),
    )


def repeat_blocked_sellers(t: Tables, p: Params = DEFAULTS, min_contacts: int = 2) -> DataFrame:
    """Seller days with at least ``min_contacts`` chats and no same-day chat order."""
    return (
        converted_contacts(t, p)
        .filter(~F.col("converted"))
        .groupBy(*DAY_KEY)
        .agg(F.count_distinct("contact_id").alias("contacts"))
        .filter(F.col("contacts") >= min_contacts)
        .select("seller_id", "site", "day", "contacts")
    )


def unknown_seller_contacts(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per site: in-scope chats that fall into the catch-all tier, by reason.

    ``no_row``: the seller and site have no snapshot row on the date;
    ``inactive``: rows, but none active; ``null_tier``: active rows, but none
    with a tier.
    """
    status = (
        t.seller_segments.filter(F.col("snapshot_date") == F.lit(p.snapshot_date))
        .filter(F.col("site").isin(list(p.sites)))
        .groupBy(*SELLER_KEY)
        .agg(
            F.max(F.col("active_flag") == 1).alias("active"),
            F.max((F.col("active_flag") == 1) & F.col("sub_segment").isNotNull()).alias("active_tier"),
            F.lit(True).alias("has_row"),
        )
    )
    rows = topic_contacts(t.contacts, p).join(status, SELLER_KEY, "left")
    reason = (
        F.when(F.col("has_row").isNull(), F.lit("no_row"))
        .when(~F.col("active"), F.lit("inactive"))
        .when(~F.col("active_tier"), F.lit("null_tier"))
    )
    rows = rows.withColumn("reason", reason)
    per_contact = rows.groupBy("site", "contact_id").agg(
        F.max(F.col("reason") == "no_row").alias("no_row"),
        F.max(F.col("reason") == "inactive").alias("inactive"),
        F.max(F.col("reason") == "null_tier").alias("null_tier"),
    )
    return per_contact.groupBy("site").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(F.col("no_row")).cast("bigint").alias("no_row"),
        F.count_if(F.col("inactive")).cast("bigint").alias("inactive"),
        F.count_if(F.col("null_tier")).cast("bigint").alias("null_tier"),
    )


def same_day_pairs(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Each in-scope chat with each chat order of the same seller, site and day."""
    # Repeated rows collapse before the join, so that they don't multiply its pairs.
    contacts = topic_contacts(t.contacts, p).groupBy(*DAY_KEY, "contact_id").agg(F.min("created_ts").alias("created_ts"))
    orders = chat_orders(t.service_orders, p).groupBy(*DAY_KEY, "order_id").agg(F.min("requested_ts").alias("requested_ts"))
    return (
        contacts.join(orders, DAY_KEY, "inner")
        .select(
            "contact_id",
            "order_id",
            "seller_id",
            "site",
            "day",
            (F.col("requested_ts") < F.col("created_ts")).alias("order_first"),
            F.timestamp_diff("MINUTE", F.col("created_ts"), F.col("requested_ts")).cast("bigint").alias("gap_minutes"),
        )
    )


def contact_outcomes(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per in-scope chat: same-day chat order, same-day proactive order, delivery, orders matched."""
    orders = chat_or_proactive_orders(t.service_orders, p)
    is_chat = self_service_chat(p)
    is_proactive = F.col("call_center") == F.lit(p.proactive_center)
    orders = flag_by_key(orders, delivered_numbers(t.shipments, p), "shipping_number", "delivered")
    keys = (
        orders.filter(F.col("seller_id").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(
            F.max(is_chat).alias("chat_order"),
            F.max(is_proactive).alias("proactive_order"),
            F.max(is_chat & F.col("delivered")).alias("delivered"),
            F.count_distinct(F.when(is_chat, F.col("order_id"))).alias("same_day_orders"),
        )
    )
    rows = topic_contacts(t.contacts, p).join(keys, DAY_KEY, "left")
    return rows.groupBy("contact_id").agg(
        F.coalesce(F.max("chat_order"), F.lit(False)).alias("chat_order"),
        F.coalesce(F.max("proactive_order"), F.lit(False)).alias("proactive_order"),
        F.coalesce(F.max("delivered"), F.lit(False)).alias("delivered"),
        F.coalesce(F.max("same_day_orders"), F.lit(0)).cast("bigint").alias("same_day_orders"),
    )


def order_attribution(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per chat order of the sites and period: in-scope chats of its seller, site and day.

    Orders whose seller reference is unreadable stay in with 0 chats; they
    skip the join, since a NULL key cannot match.
    """
    orders = chat_orders(t.service_orders, p, scoped=False)
    orders = orders.filter(F.col("site").isin(list(p.sites)) & (F.col("day") >= F.lit(p.start)))
    chats = topic_contacts(t.contacts, p).groupBy(*DAY_KEY).agg(F.count_distinct("contact_id").alias("n"))
    known = orders.filter(F.col("seller_id").isNotNull()).join(chats, DAY_KEY, "left").select("order_id", "n")
    unknown = orders.filter(F.col("seller_id").isNull()).select("order_id", F.lit(None).cast("bigint").alias("n"))
    return (
        known.unionByName(unknown)
        .groupBy("order_id")
        .agg(F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("contacts"))
        .withColumn("attributed", F.col("contacts") > 0)
    )


def next_day_orders(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per tier: unconverted chats, those with a chat order the next day, and within 6 hours."""
    first_order = (
        chat_orders(t.service_orders, p)
        .filter(F.col("seller_id").isNotNull())
        .groupBy(*DAY_KEY)
        .agg(F.min("requested_ts").alias("first_order_ts"))
        .withColumnRenamed("day", "order_day")
    )
    blocked = converted_contacts(t, p).filter(~F.col("converted")).withColumn("order_day", F.date_add("day", 1))
    rows = blocked.join(first_order, ["seller_id", "site", "order_day"], "left").select(
        "contact_id",
        "seller_id",
        "site",
        F.col("first_order_ts").isNotNull().alias("next_day"),
        (
            F.col("first_order_ts").isNotNull()
            & (F.col("first_order_ts") <= F.col("created_ts") + F.expr("INTERVAL 6 HOURS"))
        ).alias("within_6h"),
    )
    counts = stage_counts(tiered(rows, t, p), ["sub_segment"], ("next_day", "within_6h"))
    return counts.select(F.col("sub_segment"), F.col("contacts").alias("blocked"), "next_day", "within_6h")


def contact_order_reconciliation(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per month: converted chats next to chat orders placed, and orders matching no chat."""
    converted = (
        converted_contacts(t, p)
        .filter(F.col("converted"))
        .groupBy(month_key("created_ts").alias("month"))
        .agg(F.count_distinct("contact_id").alias("converted_contacts"))
    )
    chat_days = topic_contacts(t.contacts, p).select(*DAY_KEY).distinct().withColumn("matched", F.lit(True))
    orders = chat_orders(t.service_orders, p).join(chat_days, DAY_KEY, "left")
    flagged = orders.select(
        month_key("requested_ts").alias("month"), "order_id", F.col("matched").isNull().alias("unmatched_orders")
    )
    placed = stage_counts(flagged, ["month"], ("unmatched_orders",), id_col="order_id").withColumnRenamed(
        "contacts", "chat_orders"
    )
    return converted.join(placed, "month", "full").select(
        "month",
        F.coalesce("converted_contacts", F.lit(0)).cast("bigint").alias("converted_contacts"),
        F.coalesce("chat_orders", F.lit(0)).cast("bigint").alias("chat_orders"),
        F.coalesce("unmatched_orders", F.lit(0)).cast("bigint").alias("unmatched_orders"),
    )


def daily_funnel(t: Tables, p: Params = DEFAULTS, days: DataFrame | None = None) -> DataFrame:
    """Per calendar day and tier: chats and converted chats (distinct per day and tier).

    ``days`` (a one-column ``day`` DataFrame) restricts the work to those days;
    both chats and orders are cut to them before matching, which is exact
    because matching never crosses a day.
    """
    contacts = topic_contacts(t.contacts, p)
    orders = chat_orders(t.service_orders, p)
    if days is not None:
        contacts = contacts.join(days, "day", "left_semi")
        orders = orders.join(days, "day", "left_semi")
    rows = tiered(same_day_flag(contacts, order_day_flags(orders)).withColumnRenamed("hit", "converted"), t, p)
    return stage_counts(rows, ["day", "sub_segment"], ("converted",)).select("day", "sub_segment", "contacts", "converted")


def sampled_funnel_estimate(t: Tables, p: Params = DEFAULTS, modulus: int = 10, residue: int = 0) -> DataFrame:
    """Conversion per merged tier on a fixed sample of chats (``contact_id % modulus == residue``).

    The sample is chosen by id, so every copy of a chat is in or out together
    and reruns pick the same chats.
    """
    rows = converted_contacts(t, p).filter(F.pmod(F.col("contact_id"), F.lit(modulus)) == F.lit(residue))
    counts = stage_counts(tiered(rows, t, p, regroup=True), ["sub_segment"], ("converted",))
    return counts.select(
        "sub_segment",
        F.col("contacts").alias("sampled_contacts"),
        F.col("converted").alias("sampled_converted"),
        percent("converted", "contacts").alias("conversion_pct"),
    )


def approx_contacting_sellers(t: Tables, p: Params = DEFAULTS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct contacting sellers per site and month (HyperLogLog++)."""
    return (
        topic_contacts(t.contacts, p)
        .groupBy("site", month_key("created_ts").alias("month"))
        .agg(F.approx_count_distinct("seller_id", rsd).cast("double").alias("sellers"))
    )


def order_lead_time(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per merged tier: whether converted chats came before or after their day's chat orders.

    A chat is a distinct (chat id, seller, site) opened at its earliest time.
    For each converted chat, ``after_only`` means every same-day chat order
    came at or after the chat (the chat may have led to the order),
    ``before_only`` that all came before it (the seller had already ordered),
    ``both_sides`` that there were orders on both sides. For ``after_only``
    chats the whole minutes from the chat to the first order give an exact
    median and 90th percentile.

    Orders are reduced to the first and last order time per (seller, site,
    day) before they meet chats, so chats are never paired with individual
    orders. Lead times are whole minutes below a day, so the exact
    percentile's value counts stay bounded per group.
    """
    chats = (
        topic_contacts(t.contacts, p)
        .groupBy("contact_id", *SELLER_KEY)
        .agg(F.min("created_ts").alias("created_ts"))
        .withColumn("day", calendar_day("created_ts"))
    )
    orders = (
        chat_orders(t.service_orders, p)
        .groupBy(*DAY_KEY)
        .agg(F.min("requested_ts").alias("first_order_ts"), F.max("requested_ts").alias("last_order_ts"))
    )
    matched = chats.join(orders, DAY_KEY, "inner")
    after = F.col("first_order_ts") >= F.col("created_ts")
    before = F.col("last_order_ts") < F.col("created_ts")
    lead = F.when(after, F.timestamp_diff("MINUTE", F.col("created_ts"), F.col("first_order_ts")))
    rows = tiered(matched.withColumn("lead_min", lead), t, p, regroup=True)
    return (
        rows.groupBy("sub_segment")
        .agg(
            F.count(F.lit(1)).alias("converted_contacts"),
            F.count_if(after).cast("bigint").alias("after_only"),
            F.count_if(before).cast("bigint").alias("before_only"),
            F.count_if(~after & ~before).cast("bigint").alias("both_sides"),
            F.percentile("lead_min", F.lit(0.5)).alias("median_lead_min"),
            F.percentile("lead_min", F.lit(0.9)).alias("p90_lead_min"),
        )
        .withColumn("after_only_pct", percent("after_only", "converted_contacts"))
        .select(
            "sub_segment",
            "converted_contacts",
            "after_only",
            "before_only",
            "both_sides",
            "after_only_pct",
            "median_lead_min",
            "p90_lead_min",
        )
    )


def seller_contact_frequency(t: Tables, p: Params = DEFAULTS, repeat_at: int = 3) -> DataFrame:
    """Per month and merged tier: how often each contacting seller opens an in-scope chat.

    A seller is a (seller, site); chats are distinct chat ids. ``repeat_sellers``
    opened at least ``repeat_at`` chats in the month, ``max_chats`` is the most
    chats of one seller. Distinct chats are counted in two levels (per seller,
    month and chat id, then per seller and month), so a very active seller is
    combined map-side instead of landing whole in one task.
    """
    per_seller = (
        topic_contacts(t.contacts, p)
        .select(*SELLER_KEY, month_key("created_ts").alias("month"), "contact_id")
        .distinct()
        .groupBy(*SELLER_KEY, "month")
        .agg(F.count(F.lit(1)).alias("chats"))
    )
    lookup = tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=True)
    rows = attach_tier(per_seller, lookup, p, regroup=True)
    return (
        rows.groupBy("month", "sub_segment")
        .agg(
            F.count(F.lit(1)).alias("contacting_sellers"),
            F.sum("chats").cast("bigint").alias("chats"),
            F.count_if(F.col("chats") >= F.lit(repeat_at)).cast("bigint").alias("repeat_sellers"),
            F.max("chats").alias("max_chats"),
        )
        .withColumn("chats_per_seller", F.col("chats") / F.col("contacting_sellers"))
        .withColumn("repeat_seller_pct", percent("repeat_sellers", "contacting_sellers"))
        .select(
            "month",
            "sub_segment",
            "contacting_sellers",
            "chats",
            "chats_per_seller",
            "repeat_sellers",
            "repeat_seller_pct",
            "max_chats",
        )
    )


__all__ = [
    "approx_contacting_sellers",
    "contact_order_reconciliation",
    "contact_outcomes",
    "conversion_funnel",
    "converted_contacts",
    "daily_funnel",
    "delivered_numbers",
    "delivery_funnel",
    "hourly_conversion",
    "monthly_funnel",
    "next_day_orders",
    "order_attribution",
    "order_lead_time",
    "outcome_counts_by_tier",
    "repeat_blocked_sellers",
    "same_day_pairs",
    "sampled_funnel_estimate",
    "seller_contact_frequency",
    "seller_contact_summary",
    "seller_outcomes",
    "site_month_funnel",
    "tiered",
    "unknown_seller_contacts",
    "weekday_conversion",
]


def tier_at_chat(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Chats and converted chats per month, by merged tier in the fixed snapshot and in the one in force at the chat.

    In force is the latest snapshot date not after the chat's day. A seller without
    an active row, or with a NULL tier, has the default tier; of several tiers the
    smallest label counts. Snapshot dates, a short list, pass through Spark's driver.
    """
    default = F.lit(p.default_sub_segment)
    dates = [r[0] for r in t.seller_segments.select("snapshot_date").filter("snapshot_date is not null").distinct().collect()]
    in_force = F.array_max(F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda d: d <= F.col("day")))
    tiers = (
        t.seller_segments.filter(F.col("active_flag") == 1)
        .groupBy("seller_id", "site", "snapshot_date")
        .agg(F.min(regroup_tier(F.coalesce("sub_segment", default), p.tier_mapping)).alias("tier"))
    )
    fixed = tiers.filter(F.col("snapshot_date") == F.lit(p.snapshot_date)).select("seller_id", "site", F.col("tier").alias("april_tier"))
    rows = (
        converted_contacts(t, p).withColumn("snapshot_date", in_force)
        .join(fixed, ["seller_id", "site"], "left")
        .join(tiers.withColumnRenamed("tier", "chat_tier"), ["seller_id", "site", "snapshot_date"], "left")
        .withColumn("month", month_key("created_ts"))
        .withColumns({c: F.coalesce(c, regroup_tier(default, p.tier_mapping)) for c in ("april_tier", "chat_tier")})
    )
    return stage_counts(rows, ["month", "april_tier", "chat_tier"], ("converted",))
