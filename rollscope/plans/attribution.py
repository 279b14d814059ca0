"""Which order answers which chat: one order for one chat, and how long chats wait for an order."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollscope.config import Params
from rollscope.operators.matching import DAY_KEY, SELLER_KEY, attach_tier, tier_lookup
from rollscope.operators.scopes import active_snapshot, chat_orders, first_loaded_contacts
from rollscope.sources.sinks import write_dataset
from rollscope.sources.tables import Tables


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(start) if isinstance(start, str) else start, F.col(end) if isinstance(end, str) else end)


def nearest_pairs(events: DataFrame) -> DataFrame:
    """``events`` with the pair that each chat and each order would choose, and whether both choose it.

    A chat prefers the order nearest in time, then the smaller order_id; an order the nearest chat,
    then the smaller contact_id. A pair chosen by both is nearer than any other pair that
    either could be in. Events of a seller, site and day without any partner are left out.
    """
    day = Window.partitionBy(*DAY_KEY)
    earlier = day.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later = day.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def choice(is_order: bool) -> Column:
        """The id of the nearest event of a kind: the last one up to now, or the first one from now on."""
        kind = F.col("is_order") == is_order
        before = F.max(F.when(kind, F.struct("at", (-F.col("id")).alias("id")))).over(earlier)
        after = F.min(F.when(kind, F.struct("at", "id"))).over(later)
        gap = lambda other: F.when(other.isNotNull(), F.struct(F.abs(micros_between("at", other["at"])).alias("gap"), F.abs(other["id"]).alias("id")))
        return F.least(gap(F.when(before.isNotNull(), F.struct(before["at"].alias("at"), (-before["id"]).alias("id")))), gap(after))["id"]

    chosen = events.withColumn("_order", choice(True)).withColumn("_contact", choice(False)).select(
        *DAY_KEY, "is_order", "id", "at",
        F.when(F.col("is_order"), F.col("_contact")).otherwise(F.col("id")).alias("contact_id"),
        F.when(F.col("is_order"), F.col("id")).otherwise(F.col("_order")).alias("order_id"),
    )
    both = F.count(F.lit(1)).over(Window.partitionBy(*DAY_KEY, "contact_id", "order_id")) == 2
    return chosen.where("contact_id IS NOT NULL AND order_id IS NOT NULL").withColumn("paired", both)


def one_to_one_attribution(t: Tables, folder: str, p: Params) -> DataFrame:
    """Every in-scope chat with the one chat order it is credited with, if any, and the seconds from chat to order.

    Within a seller, site and day the nearest chat and order are paired and set aside, then the
    nearest two of the rest, and so on; of equally near pairs the smaller contact_id and then
    the smaller order_id go first. All pairs that prefer each other are set aside at once, which
    gives the same result, so a few passes over the shrinking rest are enough. ``folder`` keeps them.
    """
    contacts = first_loaded_contacts(t.contacts, p)
    orders = chat_orders(t.service_orders, p).select(*DAY_KEY, "order_id", "requested_ts").dropDuplicates(["order_id"])
    event = lambda is_order, key, at: (F.lit(is_order).alias("is_order"), F.col(key).alias("id"), F.col(at).alias("at"))
    rest = contacts.select(*DAY_KEY, *event(False, "contact_id", "created_ts")).unionByName(orders.select(*DAY_KEY, *event(True, "order_id", "requested_ts")))

    found, step = None, 0
    while True:
        path = os.path.join(folder, f"pass-{step}")
        write_dataset(nearest_pairs(rest), path)
        chosen = contacts.sparkSession.read.schema(nearest_pairs(rest).schema).parquet(path)
        pairs = chosen.where("paired AND is_order").select(F.col("contact_id").alias("_contact"), "order_id", F.col("at").alias("_requested_ts"))
        found = pairs if found is None else found.unionByName(pairs)
        rest, step = chosen.where("NOT paired").select(*DAY_KEY, "is_order", "id", "at"), step + 1
        if rest.isEmpty():
            break
    return contacts.join(found, F.col("contact_id") == F.col("_contact"), "left").select(
        "contact_id", "seller_id", "site", "created_ts", "order_id", (micros_between("created_ts", "_requested_ts") / 1e6).alias("gap_seconds")
    )


def order_outlook(chats: DataFrame, days: DataFrame) -> DataFrame:
    """For each seller, site and day in ``chats``: ``first_ts``, the day's first order, and ``later_ts``, the first one on a later day.

    ``days`` has one row (seller_id, site, day, first_ts) for each day with an order.
    """
    chat_days = chats.select(*DAY_KEY).distinct().withColumn("first_ts", F.lit(None).cast(days.schema["first_ts"].dataType))
    after = Window.partitionBy(*SELLER_KEY).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.unionByName(chat_days).groupBy(*DAY_KEY).agg(F.min("first_ts").alias("first_ts"))
        .select(*DAY_KEY, "first_ts", F.min("first_ts").over(after).alias("later_ts"))
    )


def next_chat_order(contacts: DataFrame, orders: DataFrame) -> DataFrame:
    """``contacts`` with ``next_ts``, the seller's first chat order on the site at or after the chat, on any day.

    Orders of the chat's own day are searched by time, later days through one row for each day
    with an order, so that no task has to sort all that a large seller did.
    """
    later = order_outlook(contacts, orders.groupBy(*DAY_KEY).agg(F.min("requested_ts").alias("first_ts"))).drop("first_ts")
    same = contacts.withColumn("_at", F.col("created_ts")).unionByName(orders.select(*DAY_KEY, F.col("requested_ts").alias("_at")), allowMissingColumns=True)
    coming = Window.partitionBy(*DAY_KEY).orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    order_at = F.when(F.col("contact_id").isNull(), F.col("_at"))
    return (
        same.withColumn("_same_ts", F.min(order_at).over(coming)).where("contact_id IS NOT NULL").join(later, DAY_KEY)
        .withColumn("next_ts", F.coalesce("_same_ts", "later_ts")).drop("_at", "_same_ts", "later_ts")
    )


def time_to_order_curve(t: Tables, p: Params, hours: int = 168) -> DataFrame:
    """Per merged tier and hour after the chat: how many chats still wait for an order, how many get it in that hour, and the share left without one.

    The share is a product over the hours so far of those who got no order among those who
    still waited. Chats too recent to tell leave the count when the orders end, and so neither
    raise nor lower it.
    """
    orders = chat_orders(t.service_orders, p).select(*DAY_KEY, "requested_ts")
    waits = next_chat_order(first_loaded_contacts(t.contacts, p), orders).crossJoin(F.broadcast(t.service_orders.agg(F.max("requested_ts").alias("known_until"))))
    hour = F.floor(micros_between("created_ts", F.coalesce("next_ts", "known_until")) / 3_600_000_000)
    tiers = tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=True)
    last = (
        attach_tier(waits.withColumn("last", F.least(F.coalesce(hour, F.lit(-1)), F.lit(hours))), tiers, p, regroup=True)
        .groupBy("sub_segment", "last").agg(F.count("*").alias("chats"), F.count("next_ts").alias("with_order"))
    )
    at = F.sequence(F.lit(0), F.lit(hours - 1))
    counts = last.groupBy("sub_segment").agg(F.collect_list(F.struct("last", "chats", "with_order")).alias("ends")).select("sub_segment", "ends", F.explode(at).alias("hour"))
    total = lambda keep, name: F.aggregate(F.filter("ends", keep), F.lit(0).cast("long"), lambda n, e: n + e[name])
    waiting = counts.select("sub_segment", "hour", total(lambda e: e["last"] >= F.col("hour"), "chats").alias("waiting"), total(lambda e: e["last"] == F.col("hour"), "with_order").alias("ordered"))
    left = F.when(F.col("waiting") == 0, F.lit(1.0)).otherwise(1 - F.try_divide("ordered", "waiting"))
    so_far = Window.partitionBy("sub_segment").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return waiting.select("sub_segment", "hour", "waiting", "ordered", F.aggregate(F.collect_list(left).over(so_far), F.lit(1.0), lambda product, x: product * x).alias("without_order"))
