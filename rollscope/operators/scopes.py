"""Row scopes: which chats, orders and snapshot rows an analysis looks at.

Each scope is a filter of plain column predicates (pushed to the Parquet scan)
plus the derived columns every later step needs: the parsed seller id and the
calendar day of the event.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollscope.config import Params
from rollscope.functions.exprs import calendar_day, parse_seller_ref, ts_bound


def filter_sites(df: DataFrame, sites: tuple[str, ...], column: str = "site") -> DataFrame:
    return df.filter(F.col(column).isin(list(sites)))


def filter_since(df: DataFrame, ts: str, start: date) -> DataFrame:
    """Calendar day of ``ts`` on or after ``start``, no upper bound."""
    return df.filter(F.col(ts) >= ts_bound(df, ts, start))


def filter_period(df: DataFrame, ts: str, start: date, end: date) -> DataFrame:
    """Half-open day range ``[start, end)`` of ``ts``."""
    return df.filter((F.col(ts) >= ts_bound(df, ts, start)) & (F.col(ts) < ts_bound(df, ts, end)))


def known_seller(col: Column | str, excluded: tuple[int, ...]) -> Column:
    """Not NULL and not one of the excluded ids (an SQL ``NOT IN`` also drops NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c.isNotNull()
    if excluded:
        cond = cond & ~c.isin(list(excluded))
    return cond


def topic_contacts(
    contacts: DataFrame,
    p: Params,
    *,
    start: date | None = None,
    end: date | None = None,
    keep_unknown_sellers: bool = False,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """In-scope support chats: site, support line and exact topic, from ``start``.

    Returns the chat rows (copies included) with ``day`` and the columns ``also`` added. Unless
    ``keep_unknown_sellers``, chats without a seller or from an excluded
    account are dropped.
    """
    df = contacts.filter(
        F.col("site").isin(list(p.sites))
        & (F.col("flavor") == F.lit(p.flavor))
        & (F.col("topic") == F.lit(p.topic))
    )
    df = filter_since(df, "created_ts", start or p.start)
    if end is not None:
        df = df.filter(F.col("created_ts") < ts_bound(df, "created_ts", end))
    if not keep_unknown_sellers:
        df = df.filter(known_seller("seller_id", p.excluded_sellers))
    return df.select("contact_id", "seller_id", "site", "created_ts", calendar_day("created_ts").alias("day"), *also)


def first_loaded_contacts(contacts: DataFrame, p: Params) -> DataFrame:
    """In-scope support chats, each once: the copy that was loaded first."""
    columns = ["created_ts", "seller_id", "site", "day"]
    first = F.min(F.struct("loaded_ts", *columns)).alias("_first")
    rows = topic_contacts(contacts, p, also=("loaded_ts",)).groupBy("contact_id").agg(first)
    return rows.select("contact_id", *(F.col(f"_first.{c}").alias(c) for c in columns))


def _orders(orders: DataFrame, cond: Column, p: Params, scoped: bool) -> DataFrame:
    df = orders.filter((F.col("flow_type") == F.lit(p.flow_type)) & cond)
    if scoped:
        df = filter_since(df.filter(F.col("site").isin(list(p.sites))), "requested_ts", p.start)
    df = df.withColumn("seller_id", parse_seller_ref("seller_ref")).withColumn("day", calendar_day("requested_ts"))
    if scoped:
        df = df.filter(known_seller("seller_id", p.excluded_sellers))
    return df


def self_service_chat(p: Params) -> Column:
    """Whether an order came through the self-service centres on the chat channel."""
    return F.col("call_center").isin(list(p.self_service_centers)) & (F.col("channel") == F.lit(p.chat_channel))


def emergency_request(p: Params) -> Column:
    """Whether an order is an emergency request that agents handled."""
    return (F.col("call_center") == F.lit(p.emergency_center)) & (F.col("request_type") == F.lit(p.emergency_type))


def chat_orders(orders: DataFrame, p: Params, *, scoped: bool = True) -> DataFrame:
    """Paper-roll orders placed through the self-service centres on the chat channel.

    ``scoped`` also applies the site list, the period and the seller exclusions;
    when the orders are only matched to in-scope chats on seller, site and day,
    this changes nothing and lets the filters reach the scan.
    """
    return _orders(orders, self_service_chat(p), p, scoped)


def proactive_orders(orders: DataFrame, p: Params, *, scoped: bool = True) -> DataFrame:
    """Paper-roll orders from the proactive call centre, on any channel."""
    return _orders(orders, F.col("call_center") == F.lit(p.proactive_center), p, scoped)


def chat_or_proactive_orders(orders: DataFrame, p: Params, *, scoped: bool = True) -> DataFrame:
    cond = self_service_chat(p) | (F.col("call_center") == F.lit(p.proactive_center))
    return _orders(orders, cond, p, scoped)


def portal_orders(orders: DataFrame, p: Params) -> DataFrame:
    """Paper-roll orders from the help portal, any call centre."""
    return _orders(orders, F.col("channel") == F.lit(p.portal_channel), p, True)


def emergency_orders(orders: DataFrame, p: Params) -> DataFrame:
    """Emergency paper-roll orders handled by agents, any channel."""
    return _orders(orders, emergency_request(p), p, True)


def known_seller_orders(orders: DataFrame, p: Params) -> DataFrame:
    """Paper-roll orders of the sites and period from a known, not excluded seller, any class."""
    return _orders(orders, F.lit(True), p, True)


def paper_roll_orders(orders: DataFrame, p: Params) -> DataFrame:
    """All paper-roll orders of the sites and period, whatever their seller reference."""
    df = orders.filter((F.col("flow_type") == F.lit(p.flow_type)) & F.col("site").isin(list(p.sites)))
    return filter_since(df, "requested_ts", p.start).withColumn("day", calendar_day("requested_ts"))


def active_snapshot(
    segments: DataFrame,
    p: Params,
    snapshot_date: date | None = None,
    *,
    in_scope_sites: bool = True,
) -> DataFrame:
    """Snapshot rows of one date with the active flag set (repeats kept)."""
    df = segments.filter(
        (F.col("snapshot_date") == F.lit(snapshot_date or p.snapshot_date)) & (F.col("active_flag") == F.lit(1))
    )
    if in_scope_sites:
        df = df.filter(F.col("site").isin(list(p.sites)))
    return df
