"""Distinct chats and sellers, which cannot be summed over groups that overlap."""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollscope.config import Params
from rollscope.functions.exprs import month_key
from rollscope.operators.matching import DAY_KEY, attach_tier, tier_lookup
from rollscope.operators.scopes import active_snapshot, known_seller_orders, topic_contacts
from rollscope.sources.sinks import write_dataset
from rollscope.sources.tables import Tables

CUBE = ["site", "month", "sub_segment", "channel"]


def distinct_in_cube(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct values of ``key`` for every combination of the ``CUBE`` columns, each of which may also be 'ALL'.

    Values found in the same combinations are counted together, and only these sets of
    combinations are unfolded into subtotals, not the rows.
    """
    sets = rows.groupBy(key).agg(F.sort_array(F.collect_set(F.struct(*CUBE))).alias("cells")).groupBy("cells").agg(F.count("*").alias(name))
    # Each of the 16 numbers says by its bits which of the four columns are 'ALL'.
    totals = lambda cell: F.transform(
        F.sequence(F.lit(0), F.lit(15)), lambda bits: F.struct(*(F.when(F.getbit(bits, F.lit(k)) == 1, F.lit("ALL")).otherwise(cell[c]).alias(c) for k, c in enumerate(CUBE)))
    )
    cells = F.array_distinct(F.flatten(F.transform("cells", totals)))
    return sets.select(name, F.explode(cells).alias("cell")).groupBy(*(F.col(f"cell.{c}").alias(c) for c in CUBE)).agg(F.sum(name).alias(name))


def distinct_cube(t: Tables, p: Params) -> DataFrame:
    """Distinct in-scope chats and their sellers by site, month, merged tier and channel of the day's paper-roll orders, with every subtotal.

    The channel is 'NONE' on days without an order and 'UNKNOWN' where the order names none. A chat with
    several tiers or channels counts in each, but once in an 'ALL' row.
    """
    channels = known_seller_orders(t.service_orders, p).select(*DAY_KEY, F.coalesce("channel", F.lit("UNKNOWN")).alias("channel")).distinct()
    tiers = tier_lookup(active_snapshot(t.seller_segments, p), p, regroup=True)
    contacts = topic_contacts(t.contacts, p).select("contact_id", *DAY_KEY, month_key("created_ts").alias("month")).distinct()
    rows = attach_tier(contacts.join(channels, DAY_KEY, "left"), tiers, p, regroup=True).withColumn("channel", F.coalesce("channel", F.lit("NONE")))
    return distinct_in_cube(rows, "contact_id", "contacts").join(distinct_in_cube(rows, "seller_id", "sellers"), CUBE).select(*CUBE, "contacts", "sellers")


PRECISION = 14  # 2^14 registers: a standard error of 0.8%


def write_seller_sketches(contacts: DataFrame, path: str, p: Params) -> None:
    """Write one sketch of the contacting sellers for each site and day of ``contacts``, replacing the days that are there already."""
    days = topic_contacts(contacts, p).groupBy("day", "site").agg(F.hll_sketch_agg("seller_id", PRECISION).alias("sellers"))
    write_dataset(days, path, partition_by=["day"], only_written_partitions=True)


def sellers_by_range(sketches: DataFrame, start: date) -> DataFrame:
    """Estimated distinct sellers per site for every range of days since ``start``, from the daily sketches (day, site, sellers) alone."""
    last = sketches.agg(F.max("day").alias("last"))
    starts = sketches.crossJoin(F.broadcast(last)).select("site", "day", "sellers", "last", F.explode(F.sequence(F.lit(start), "day")).alias("from_day"))
    # A range gains a day at a time; days without a chat repeat the estimate of the day before.
    so_far = Window.partitionBy("site", "from_day").orderBy("day")
    merged = starts.select(
        "site", "from_day", "day", F.hll_sketch_estimate(F.hll_union_agg("sellers").over(so_far.rowsBetween(Window.unboundedPreceding, 0))).cast("double").alias("sellers"),
        F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), "last").alias("_until"),
    )
    return merged.select("site", "from_day", F.explode(F.sequence("day", "_until")).alias("to_day"), "sellers")


def seller_sketch_table(t: Tables, folder: str, p: Params) -> DataFrame:
    """Estimated distinct contacting sellers per site for every range of days from the start of the period.

    The daily sketches are written under ``folder`` first; the ranges come from them alone.
    """
    path = os.path.join(folder, "seller-sketches")
    write_seller_sketches(t.contacts, path, p)
    return sellers_by_range(t.contacts.sparkSession.read.schema("site string, sellers binary, day date").parquet(path), p.start)
