"""Joins between chats, orders, shipments, stock readings and segment snapshots.

The central relation is "same day": a chat and an order of the same seller and
site on the same calendar day. Orders are first reduced to one row of flags per
(seller, site, day), so matching never multiplies chat rows; the analyses that
do weight by multiplicity carry counts instead of duplicated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollscope.config import Params
from rollscope.functions.exprs import regroup_tier

DAY_KEY = ["seller_id", "site", "day"]
SELLER_KEY = ["seller_id", "site"]


def order_day_flags(orders: DataFrame, **flags: Column) -> DataFrame:
    """One row per (seller, site, day) with an order, and ``max`` of each flag.

    With no flags, the row carries ``hit = true``. Rows without a seller are
    dropped: a NULL key never matches.
    """
    keyed = orders.filter(F.col("seller_id").isNotNull())
    if not flags:
        return keyed.select(*DAY_KEY).distinct().withColumn("hit", F.lit(True))
    return keyed.groupBy(*DAY_KEY).agg(*[F.max(c).alias(n) for n, c in flags.items()])


def flag_by_key(df: DataFrame, flagged: DataFrame, key: str, flag: str) -> DataFrame:
    """Left join of orders on a nullable text key; rows without a match get ``flag = false``.

    NULL keys match nothing. They are spread over all tasks by their order id, which
    stands in for the key in a second equality; otherwise they would all hash to
    one shuffle partition.
    """
    return left_join_spread(df, flagged, key).withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def left_join_spread(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str = "order_id", also: tuple[str, ...] = ()
) -> DataFrame:
    """``rows`` left-joined to ``lookup`` on the nullable column ``key`` and the columns ``also``, reading the rows once.

    Rows with a NULL key are spread by ``row_id`` (see :func:`flag_by_key`).
    """
    names = {c: f"_{c}" for c in (key, *also)}
    spread = F.coalesce(F.col(key), F.col(row_id).cast(rows.schema[key].dataType))
    match = spread == F.col(names[key])
    for c, other in names.items():
        match = match & (F.col(c) == F.col(other))
    return rows.join(lookup.withColumnsRenamed(names), match, "left").drop(*names.values())


def same_day_flag(contacts: DataFrame, keys: DataFrame, flags: tuple[str, ...] = ("hit",)) -> DataFrame:
    """Left join of chats to per-day order flags; a missing flag becomes false."""
    joined = contacts.join(keys, DAY_KEY, "left")
    for f in flags:
        joined = joined.withColumn(f, F.coalesce(F.col(f), F.lit(False)))
    return joined


def tier_lookup(snapshot: DataFrame, p: Params, *, regroup: bool = False, with_segment: bool = False) -> DataFrame:
    """Distinct (seller, site, tier) of snapshot rows; a NULL tier is the default tier.

    Distinct rows make this a lookup that adds one row per distinct tier of a
    seller, never per repeated snapshot row.
    """
    tier = F.coalesce(F.col("sub_segment"), F.lit(p.default_sub_segment))
    if regroup:
        tier = regroup_tier(tier, p.tier_mapping)
    cols = [F.col("seller_id"), F.col("site"), tier.alias("sub_segment")]
    if with_segment:
        cols.append(F.coalesce(F.col("segment"), F.lit(p.default_segment)).alias("segment"))
    return snapshot.select(*cols).distinct()


def attach_tier(df: DataFrame, lookup: DataFrame, p: Params, *, regroup: bool = False) -> DataFrame:
    """Left join on seller and site; sellers without a row get the default tier."""
    default = p.default_sub_segment
    if regroup:
        default_col = regroup_tier(F.lit(default), p.tier_mapping)
    else:
        default_col = F.lit(default)
    return df.join(lookup, SELLER_KEY, "left").withColumn(
        "sub_segment", F.coalesce(F.col("sub_segment"), default_col)
    )


def snapshot_weights(snapshot: DataFrame, p: Params, *, regroup: bool = False) -> DataFrame:
    """Snapshot rows per (seller, site, tier): the fan-out a row-level join would make."""
    tier = F.coalesce(F.col("sub_segment"), F.lit(p.default_sub_segment))
    if regroup:
        tier = regroup_tier(tier, p.tier_mapping)
    return snapshot.groupBy("seller_id", "site", tier.alias("sub_segment")).agg(F.count(F.lit(1)).alias("snap_rows"))


def attach_tier_weights(df: DataFrame, weights: DataFrame, p: Params, *, regroup: bool = False) -> DataFrame:
    """Left join to :func:`snapshot_weights`; unmatched rows get the default tier and weight 1."""
    default = regroup_tier(F.lit(p.default_sub_segment), p.tier_mapping) if regroup else F.lit(p.default_sub_segment)
    return (
        df.join(weights, SELLER_KEY, "left")
        .withColumn("sub_segment", F.coalesce(F.col("sub_segment"), default))
        .withColumn("snap_rows", F.coalesce(F.col("snap_rows"), F.lit(1)))
    )
