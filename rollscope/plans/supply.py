"""Supply orders, shipments, stock readings and emergency costs.

Several of these analyses count rows of a fan-out join (an order with two
shipment rows counts twice; a reading is weighted by every chat of its order's
day). They are computed from per-key counts and sums joined at the coarsest
key, which gives the same numbers as the row-level join without materialising
its product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import month_key, parse_stock_pct, percent, regroup_tier, round_half_up
from rollscope.operators.aggregates import stage_counts
from rollscope.operators.matching import (
    DAY_KEY,
    SELLER_KEY,
    attach_tier,
    attach_tier_weights,
    flag_by_key,
    left_join_spread,
    snapshot_weights,
    tier_lookup,
)
from rollscope.operators.scopes import (
    active_snapshot,
    chat_orders,
    emergency_orders,
    emergency_request,
    known_seller_orders,
    paper_roll_orders,
    portal_orders,
    topic_contacts,
)
from rollscope.plans.funnels import converted_contacts, tiered
from rollscope.sources.tables import Tables


def _weights(t: Tables, p: Params, regroup: bool, exclude_segments: tuple[str, ...] = ()) -> DataFrame:
    snap = active_snapshot(t.seller_segments, p)
    if exclude_segments:
        snap = snap.filter(F.col("segment").isNull() | ~F.col("segment").isin(list(exclude_segments)))
    return snapshot_weights(snap, p, regroup=regroup)


def dropped_sellers(t: Tables, p: Params, exclude_segments: tuple[str, ...]) -> DataFrame:
    """(seller, site) keys whose active snapshot rows all have an excluded segment."""
    excluded = F.col("segment").isNotNull() & F.col("segment").isin(list(exclude_segments))
    return (
        active_snapshot(t.seller_segments, p)
        .groupBy(*SELLER_KEY)
        .agg(F.count_if(~excluded).alias("kept"))
        .filter(F.col("kept") == 0)
        .select(*SELLER_KEY)
    )


def portal_delivery_rate(t: Tables, p: Params = DEFAULTS, *, regroup: bool = False) -> DataFrame:
    """Per tier: portal order rows after the shipment and snapshot joins, delivered rows, rate.

    Each order row counts once per shipment row of its number (once if none)
    and once per snapshot row of its seller (once if none).
    """
    ships = t.shipments.groupBy("shipping_number").agg(
        F.count(F.lit(1)).alias("ship_rows"),
        F.count_if(F.upper(F.col("status")) == F.lit(p.delivered_status)).alias("ship_delivered"),
    )
    orders = portal_orders(t.service_orders, p)
    with_ships = left_join_spread(orders, ships, "shipping_number")
    per_seller = with_ships.groupBy(*SELLER_KEY).agg(
        F.sum(F.when(F.col("order_id").isNotNull(), F.coalesce(F.col("ship_rows"), F.lit(1))).otherwise(0)).alias("o_rows"),
        F.sum(F.coalesce(F.col("ship_delivered"), F.lit(0))).alias("o_delivered"),
    )
    rows = attach_tier_weights(per_seller, _weights(t, p, regroup), p, regroup=regroup)
    return (
        rows.groupBy("sub_segment")
        .agg(
            F.sum(F.col("o_rows") * F.col("snap_rows")).cast("bigint").alias("orders"),
            F.sum(F.col("o_delivered") * F.col("snap_rows")).cast("bigint").alias("delivered"),
        )
        .withColumn("delivery_pct", round_half_up(percent("delivered", "orders"), 1))
    )


def _stock_pairs(
    t: Tables, p: Params, *, regroup: bool, by_value: bool, exclude_segments: tuple[str, ...] = ()
) -> DataFrame:
    """Weighted chat x order x snapshot x reading combinations, per tier.

    Returns per tier (and per reading value if ``by_value``) the summed
    weight ``w`` of the combined rows with a readable stock and, if not
    ``by_value``, the weighted sum of stock. ``pairs`` counts the combined
    rows including those without a readable stock, so tiers with pairs but no
    reading are kept.
    """
    stock = parse_stock_pct("stock_pct")
    if by_value:
        readings = (
            t.stock_readings.select("shipping_number", stock.alias("stock"))
            .filter(F.col("stock").isNotNull())
            .groupBy("shipping_number", "stock")
            .agg(F.count(F.lit(1)).alias("r_n"))
        )
    else:
        readings = t.stock_readings.groupBy("shipping_number").agg(
            F.count(stock).alias("r_n"), F.sum(stock).alias("r_sum"), F.count(F.lit(1)).alias("r_rows")
        )
    orders = chat_orders(t.service_orders, p).filter(F.col("seller_id").isNotNull())
    joined = left_join_spread(orders, readings, "shipping_number")
    if by_value:
        per_day = joined.filter(F.col("r_n").isNotNull()).groupBy(*DAY_KEY, "stock").agg(F.sum("r_n").alias("o_n"))
    else:
        per_day = joined.groupBy(*DAY_KEY).agg(
            F.sum(F.coalesce("r_n", F.lit(0))).alias("o_n"),
            F.sum(F.coalesce("r_sum", F.lit(0.0))).alias("o_sum"),
            F.sum(F.coalesce("r_rows", F.lit(1))).alias("o_rows"),
        )
    chats = topic_contacts(t.contacts, p)
    if exclude_segments:
        chats = chats.join(dropped_sellers(t, p, exclude_segments), SELLER_KEY, "left_anti")
    chats = chats.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("c_n"))
    pairs = chats.join(per_day, DAY_KEY, "inner").groupBy(*SELLER_KEY, *(["stock"] if by_value else [])).agg(
        *(
            [F.sum(F.col("c_n") * F.col("o_n")).alias("w")]
            if by_value
            else [
                F.sum(F.col("c_n") * F.col("o_n")).alias("w"),
                F.sum(F.col("c_n") * F.col("o_sum")).alias("s"),
                F.sum(F.col("c_n") * F.col("o_rows")).alias("pairs"),
            ]
        )
    )
    rows = attach_tier_weights(pairs, _weights(t, p, regroup, exclude_segments), p, regroup=regroup)
    if by_value:
        return rows.groupBy("sub_segment", "stock").agg(F.sum(F.col("w") * F.col("snap_rows")).alias("w"))
    return rows.groupBy("sub_segment").agg(
        F.sum(F.col("w") * F.col("snap_rows")).alias("w"),
        F.sum(F.col("s") * F.col("snap_rows")).alias("s"),
        F.sum(F.col("pairs") * F.col("snap_rows")).alias("pairs"),
    )


def stock_at_order(
    t: Tables, p: Params = DEFAULTS, *, regroup: bool = False, exclude_segments: tuple[str, ...] = ()
) -> DataFrame:
    """Per tier with a matched chat-order pair: mean stock over the combined rows, 1 dp.

    Every chat row of the day, every order row, every snapshot row and every
    reading row weights a reading, as a row-level join would; tiers whose pairs
    have no readable stock get NULL.
    """
    agg = _stock_pairs(t, p, regroup=regroup, by_value=False, exclude_segments=exclude_segments)
    return agg.select(
        "sub_segment", round_half_up(F.try_divide(F.col("s"), F.col("w").cast("double")), 1).alias("avg_stock_pct")
    )


def stock_histogram(t: Tables, p: Params = DEFAULTS, width: int = 10) -> DataFrame:
    """Weighted readings per merged tier in ``width``-point bins, clamped to [0, 100]."""
    agg = _stock_pairs(t, p, regroup=True, by_value=True)
    b = F.least(F.greatest(F.floor(F.col("stock") / width) * width, F.lit(0)), F.lit(100)).cast("int")
    return agg.groupBy("sub_segment", b.alias("bin")).agg(F.sum("w").cast("bigint").alias("readings"))


def approx_stock_quantiles(t: Tables, p: Params = DEFAULTS, quantiles: tuple[float, float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of weighted stock readings per merged tier.

    The readings are the weighted rows a row-level chat x order x snapshot x
    reading join would make. Rather than expanding them, each tier's distinct
    stock values are ordered with their weights summed cumulatively, and a
    quantile ``q`` is the smallest value whose cumulative weight reaches
    ``q * readings``: the reading of rank ``ceil(q * readings)``, exact, with
    no rows materialised. The window per tier holds one row per distinct
    stock value, whose number is bounded by the reading precision, not by the
    data size.
    """
    agg = _stock_pairs(t, p, regroup=True, by_value=True).filter(F.col("w") > 0)
    by_value = Window.partitionBy("sub_segment").orderBy("stock")
    ranked = agg.withColumn("cum", F.sum("w").over(by_value.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "n", F.sum("w").over(Window.partitionBy("sub_segment"))
    )
    lo, hi = quantiles
    return ranked.groupBy("sub_segment").agg(
        F.max("n").cast("bigint").alias("readings"),
        F.min(F.when(F.col("cum") >= F.col("n") * F.lit(lo), F.col("stock"))).alias("p50"),
        F.min(F.when(F.col("cum") >= F.col("n") * F.lit(hi), F.col("stock"))).alias("p90"),
    )


def _emergency_per_seller(t: Tables, p: Params, extra: list | None = None) -> DataFrame:
    orders = emergency_orders(t.service_orders, p)
    keys = [*SELLER_KEY, *(extra or [])]
    return orders.groupBy(*keys).agg(F.count("order_id").alias("n"))


def emergency_cost(
    t: Tables, p: Params = DEFAULTS, *, regroup: bool = False, exclude_segments: tuple[str, ...] = ()
) -> DataFrame:
    """Per tier: emergency agent order rows (times snapshot rows) and their cost."""
    per_seller = _emergency_per_seller(t, p)
    if exclude_segments:
        per_seller = per_seller.join(dropped_sellers(t, p, exclude_segments), SELLER_KEY, "left_anti")
    rows = attach_tier_weights(per_seller, _weights(t, p, regroup, exclude_segments), p, regroup=regroup)
    return (
        rows.groupBy("sub_segment")
        .agg(F.sum(F.col("n") * F.col("snap_rows")).cast("bigint").alias("emergency_orders"))
        .withColumn("emergency_cost_usd", F.col("emergency_orders") * F.lit(p.unit_cost_usd))
    )


def emergency_cost_monthly(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Emergency agent order rows and cost per month and merged tier."""
    per_seller = _emergency_per_seller(t, p, [month_key("requested_ts").alias("month")])
    rows = attach_tier_weights(per_seller, _weights(t, p, True), p, regroup=True)
    return (
        rows.groupBy("month", "sub_segment")
        .agg(F.sum(F.col("n") * F.col("snap_rows")).cast("bigint").alias("emergency_orders"))
        .withColumn("emergency_cost_usd", F.col("emergency_orders") * F.lit(p.unit_cost_usd))
    )


def emergency_cost_by_site(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Distinct emergency agent orders, sellers and cost per site and month."""
    return (
        emergency_orders(t.service_orders, p)
        .groupBy("site", month_key("requested_ts").alias("month"))
        .agg(F.count_distinct("order_id").alias("orders"), F.count_distinct("seller_id").alias("sellers"))
        .withColumn("cost_usd", F.col("orders") * F.lit(p.unit_cost_usd))
    )


def emergency_repeat_sellers(t: Tables, p: Params = DEFAULTS, min_orders: int = 2) -> DataFrame:
    """Sellers with at least ``min_orders`` distinct emergency orders, with cost and tier.

    The tier is the merged snapshot tier of the seller on the order's site; with
    several, the smallest label.
    """
    per_site = emergency_orders(t.service_orders, p).groupBy(*SELLER_KEY).agg(
        F.count_distinct("order_id").alias("n")
    )
    tiers = (
        tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=True)
        .groupBy(*SELLER_KEY)
        .agg(F.min("sub_segment").alias("sub_segment"))
    )
    default = regroup_tier(F.lit(p.default_sub_segment), p.tier_mapping)
    return (
        per_site.join(tiers, SELLER_KEY, "left")
        .withColumn("sub_segment", F.coalesce(F.col("sub_segment"), default))
        .groupBy("seller_id")
        .agg(
            F.sum("n").cast("bigint").alias("orders"),
            F.min("sub_segment").alias("sub_segment"),
            F.count(F.lit(1)).alias("sites"),
        )
        .filter(F.col("orders") >= min_orders)
        .select(
            "seller_id",
            "sub_segment",
            "orders",
            (F.col("orders") * F.lit(p.unit_cost_usd)).alias("cost_usd"),
            "sites",
        )
    )


def _order_kind(p: Params):
    """``emergency`` for emergency agent orders, else ``other`` (a NULL request type is other)."""
    return F.when(F.coalesce(emergency_request(p), F.lit(False)), F.lit("emergency")).otherwise(F.lit("other"))


def stock_at_emergency(t: Tables, p: Params = DEFAULTS, low_at: float = 20.0) -> DataFrame:
    """Per merged tier: paper stock at ordering time of emergency agent orders against all other orders.

    An order is a distinct (order id, seller, site, shipping number) among the
    paper-roll orders of known sellers; its stock is the mean readable reading
    of its shipping number (NULL without one). For emergency agent orders and
    for the other paper-roll orders separately: orders, orders with a stock,
    their mean stock and the share of them below ``low_at`` percent.

    Readings collapse to one value per shipping number and orders to sums per
    (seller, site, kind) before the tier join, so neither side fans out and a
    very active seller is combined map-side.
    """
    stock = t.stock_readings.groupBy("shipping_number").agg(F.avg(parse_stock_pct("stock_pct")).alias("stock"))
    orders = (
        known_seller_orders(t.service_orders, p)
        .select("order_id", *SELLER_KEY, "shipping_number", (_order_kind(p) == F.lit("emergency")).alias("emergency"))
        .distinct()
    )
    with_stock = left_join_spread(orders, stock, "shipping_number")
    per_seller = with_stock.groupBy(*SELLER_KEY, "emergency").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("stock").alias("n_read"),
        F.sum("stock").alias("s"),
        F.count_if(F.col("stock") < F.lit(low_at)).alias("n_low"),
    )
    lookup = tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=True)
    rows = attach_tier(per_seller, lookup, p, regroup=True)

    def side(flag, prefix: str) -> list:
        def total(c: str):
            return F.sum(F.when(flag, F.col(c)).otherwise(F.lit(0))).cast("bigint")

        read = total("n_read")
        return [
            total("n").alias(f"{prefix}_orders"),
            read.alias(f"{prefix}_read"),
            F.try_divide(F.sum(F.when(flag, F.col("s"))), read.cast("double")).alias(f"{prefix}_avg_stock_pct"),
            percent(total("n_low"), read).alias(f"{prefix}_low_stock_pct"),
        ]

    return rows.groupBy("sub_segment").agg(*side(F.col("emergency"), "emergency"), *side(~F.col("emergency"), "other"))


def shipment_lead_time(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per merged tier and order kind: how long paper-roll orders take to be delivered.

    An order is a distinct (order id, seller, site, time, shipping number)
    among the paper-roll orders of known sellers; its delivery time is the
    first delivered status of its shipping number. Per tier and kind
    (``emergency`` agent orders or ``other``): orders, orders with a shipping
    number, delivered orders, and the exact median and 90th percentile of
    whole hours from order to delivery.

    Shipments collapse to one delivery time per shipping number before the
    join, so an order never meets more than one row; whole hours are bounded
    by the time span, which keeps the exact percentile's value counts small.
    """
    delivered = (
        t.shipments.filter(F.upper(F.col("status")) == F.lit(p.delivered_status))
        .groupBy("shipping_number")
        .agg(F.min("status_ts").alias("delivered_ts"))
    )
    orders = (
        known_seller_orders(t.service_orders, p)
        .select("order_id", *SELLER_KEY, "requested_ts", "shipping_number", _order_kind(p).alias("kind"))
        .distinct()
    )
    with_delivery = left_join_spread(orders, delivered, "shipping_number").withColumn(
        "hours", F.timestamp_diff("HOUR", F.col("requested_ts"), F.col("delivered_ts"))
    )
    lookup = tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=True)
    rows = attach_tier(with_delivery, lookup, p, regroup=True)
    return rows.groupBy("sub_segment", "kind").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipping_number").alias("shipped"),
        F.count("delivered_ts").alias("delivered"),
        F.percentile("hours", F.lit(0.5)).alias("median_hours"),
        F.percentile("hours", F.lit(0.9)).alias("p90_hours"),
    )


def emergency_after_blocked_chat(t: Tables, p: Params = DEFAULTS, window_days: int = 3) -> DataFrame:
    """Per merged tier: emergency agent orders that follow an in-scope chat which ended without an order.

    An emergency order (distinct id, seller, site and time) follows a blocked
    chat when its seller and site had an unconverted in-scope chat on the
    order's day or up to ``window_days`` days before: work the chat channel
    did not absorb. Returns emergency orders, those after a blocked chat,
    their share and their cost.

    Each order is expanded to its ``window_days + 1`` candidate days and
    left-joined to the distinct blocked chat days, an exact interval test
    whose size grows with the orders, never with chats times orders.
    """
    if window_days < 0:
        raise ValueError("window_days must be 0 or more")
    blocked = (
        converted_contacts(t, p)
        .filter(~F.col("converted"))
        .select(*DAY_KEY)
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    orders = emergency_orders(t.service_orders, p).select("order_id", *SELLER_KEY, "requested_ts", "day").distinct()
    order_key = ["order_id", *SELLER_KEY, "requested_ts"]
    candidates = orders.select(
        *order_key, F.explode(F.sequence(F.date_sub(F.col("day"), window_days), F.col("day"))).alias("day")
    )
    flagged = (
        candidates.join(blocked, DAY_KEY, "left")
        .groupBy(*order_key)
        .agg(F.max(F.coalesce(F.col("hit"), F.lit(False))).alias("after_blocked"))
    )
    lookup = tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=True)
    rows = attach_tier(flagged, lookup, p, regroup=True)
    return (
        rows.groupBy("sub_segment")
        .agg(
            F.count(F.lit(1)).alias("emergency_orders"),
            F.count_if(F.col("after_blocked")).cast("bigint").alias("after_blocked_chat"),
        )
        .withColumn("after_blocked_pct", percent("after_blocked_chat", "emergency_orders"))
        .withColumn("after_blocked_cost_usd", F.col("after_blocked_chat") * F.lit(p.unit_cost_usd))
    )


def reading_delay(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per merged tier: when the stock reading of a paper-roll order was taken, relative to the order.

    An order is a distinct (order id, seller, site, time, shipping number)
    among the paper-roll orders of known sellers that has a reading; its delay
    is the whole minutes from the order to the first reading of its shipping
    number (negative when the reading came first). Returns orders with a
    reading, those read before the order, within an hour after it and more
    than a day after it, and the exact median and 90th percentile delay.

    Readings collapse to their first time per shipping number before the join,
    so an order never meets more than one row.
    """
    first_read = t.stock_readings.groupBy("shipping_number").agg(F.min("read_ts").alias("read_ts"))
    orders = (
        known_seller_orders(t.service_orders, p)
        .filter(F.col("shipping_number").isNotNull())
        .select("order_id", *SELLER_KEY, "requested_ts", "shipping_number")
        .distinct()
    )
    delays = orders.join(first_read, "shipping_number", "inner").withColumn(
        "delay_min", F.timestamp_diff("MINUTE", F.col("requested_ts"), F.col("read_ts"))
    )
    lookup = tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=True)
    rows = attach_tier(delays, lookup, p, regroup=True)
    before = F.col("read_ts") < F.col("requested_ts")
    return rows.groupBy("sub_segment").agg(
        F.count(F.lit(1)).alias("orders_with_reading"),
        F.count_if(before).cast("bigint").alias("read_before_order"),
        F.count_if(~before & (F.col("delay_min") < 60)).cast("bigint").alias("read_within_hour"),
        F.count_if(F.col("delay_min") > 1440).cast("bigint").alias("read_after_day"),
        F.percentile("delay_min", F.lit(0.5)).alias("median_delay_min"),
        F.percentile("delay_min", F.lit(0.9)).alias("p90_delay_min"),
    )


def normalized_status(col: str = "status"):
    """Status with surrounding spaces removed and lower-cased."""
    return F.lower(F.trim(F.col(col)))


def status_summary(shipments: DataFrame) -> DataFrame:
    """Per shipment: ``latest``, a struct of its latest status and time (NULL if it has none), and its row count.

    Latest is the greatest ``status_ts``, ties to the greatest normalised status.
    One partial-aggregated ``max`` of a struct per shipment: no window, so a
    shipment with a very long history never lands whole in one task.
    """
    latest = F.max(F.when(F.col("status").isNotNull(), F.struct(F.col("status_ts"), normalized_status().alias("s"))))
    return shipments.groupBy("shipping_number").agg(latest.alias("latest"), F.count(F.lit(1)).alias("status_rows"))


def latest_statuses(summary: DataFrame, p: Params = DEFAULTS) -> DataFrame:
    """The rows of :func:`status_summary` that have a status, with its fields as columns and a ``delivered`` flag."""
    return summary.filter(F.col("latest").isNotNull()).select(
        "shipping_number",
        F.col("latest.s").alias("status"),
        F.col("latest.status_ts").alias("status_ts"),
        (F.col("latest.s") == F.lit(p.delivered_status.lower())).alias("delivered"),
        "status_rows",
    )


def shipment_current_status(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Latest status of every shipment with a non-NULL status, and its row count."""
    return latest_statuses(status_summary(t.get("shipments")), p)


def delivery_by_channel(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per merged tier and order channel: what became of paper-roll orders of known sellers.

    An order is delivered, failed or moving by the latest status of its shipping
    number, and unknown without one. A NULL channel is a group of its own.
    """
    current = shipment_current_status(t, p).select("shipping_number", F.col("status").alias("_status"))
    orders = left_join_spread(known_seller_orders(t.service_orders, p), current, "shipping_number")
    status = F.coalesce("_status", F.lit(""))
    outcome = F.when(status == "", "unknown").when(status == p.delivered_status.lower(), "delivered").when(status.isin("not_delivered", "cancelled"), "failed").otherwise("moving")
    outcomes = ("delivered", "failed", "moving", "unknown")
    flagged = orders.select("order_id", *SELLER_KEY, "channel", *[(outcome == o).alias(o) for o in outcomes])
    return (
        stage_counts(tiered(flagged, t, p, regroup=True), ["sub_segment", "channel"], outcomes, id_col="order_id")
        .withColumnRenamed("contacts", "orders")
        .withColumn("delivery_pct", percent("delivered", "orders"))
    )


def delivery_status_summary(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Shipments of paper-roll orders by latest normalised status ('missing' if none)."""
    numbers = (
        t.service_orders.filter((F.col("flow_type") == F.lit(p.flow_type)) & F.col("shipping_number").isNotNull())
        .select("shipping_number")
        .distinct()
    )
    current = shipment_current_status(t, p).select("shipping_number", "status")
    return (
        numbers.join(current, "shipping_number", "left")
        .groupBy(F.coalesce(F.col("status"), F.lit("missing")).alias("status"))
        .agg(F.count(F.lit(1)).alias("shipments"))
    )


def orders_without_shipment(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Paper-roll orders per channel without a shipping number, or whose number has no shipment."""
    known = t.shipments.select("shipping_number").distinct().withColumn("_ship", F.lit(True))
    orders = flag_by_key(paper_roll_orders(t.service_orders, p), known, "shipping_number", "_ship")
    flagged = orders.select(
        "channel",
        "order_id",
        F.col("shipping_number").isNull().alias("no_number"),
        (F.col("shipping_number").isNotNull() & ~F.col("_ship")).alias("no_shipment"),
    )
    return stage_counts(flagged, ["channel"], ("no_number", "no_shipment"), id_col="order_id").select(
        "channel", F.col("contacts").alias("orders"), "no_number", "no_shipment"
    )


def orphan_shipments(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Shipment numbers that no order refers to, with their row count and first status time."""
    per_number = t.get("shipments").groupBy("shipping_number").agg(
        F.count(F.lit(1)).alias("rows"), F.min("status_ts").alias("first_status_ts")
    )
    referenced = t.service_orders.filter(F.col("shipping_number").isNotNull()).select("shipping_number").distinct()
    return per_number.filter(F.col("shipping_number").isNotNull()).join(referenced, "shipping_number", "left_anti")


def order_channel_mix(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Paper-roll orders per month, channel and call centre, and their share of the month."""
    counts = (
        paper_roll_orders(t.service_orders, p)
        .withColumn("month", month_key("requested_ts"))
        .withColumn("emergency", F.col("request_type") == F.lit(p.emergency_type))
    )
    counts = stage_counts(counts, ["month", "channel", "call_center"], ("emergency",), id_col="order_id").select(
        "month", "channel", "call_center", F.col("contacts").alias("orders"), "emergency"
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return counts.withColumn("share_pct", percent(F.col("orders"), month_total))
