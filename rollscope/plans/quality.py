"""Data-quality reports on the raw tables and snapshot tier movements."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import is_malformed_seller_ref
from rollscope.sources.tables import Tables

RAW_TABLES = ("contacts", "service_orders", "seller_segments", "shipments", "stock_readings", "payments")


def row_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct full row (NULLs equal) with its number of copies ``n``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest of the full row: two hashes with different seeds, over all values and where NULLs are."""
    parts = [*df.columns, *(F.col(c).isNull() for c in df.columns)]
    return F.struct(F.xxhash64(*parts), F.xxhash64(F.lit(1), *reversed(parts)))


def duplicate_rows_report(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per raw table: rows, distinct full rows and rows that repeat another row.

    Rows are compared by digest, so that 16 bytes of each are shuffled, not all columns.
    """
    parts = []
    for name in RAW_TABLES:
        df = t.get(name)
        parts.append(
            row_repeats(df.select(row_digest(df).alias("digest")))
            .groupBy()
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "rows", "distinct_rows")
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))


def invalid_seller_refs(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Malformed seller references in orders (raw text), with distinct orders and rows."""
    return (
        t.service_orders.filter(is_malformed_seller_ref("seller_ref"))
        .groupBy("seller_ref")
        .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows"))
    )


def snapshot_conflicts(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Per snapshot date: seller-site keys, keys with disagreeing rows, and exactly repeated rows."""
    per_key = (
        row_repeats(t.seller_segments)
        .groupBy("snapshot_date", "seller_id", "site")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows"))
    )
    return per_key.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("variants") >= 2).cast("bigint").alias("conflicting_keys"),
        F.sum(F.col("rows") - F.col("variants")).cast("bigint").alias("repeated_rows"),
    )


def tiers_on(segments: DataFrame, day, p: Params) -> DataFrame:
    """Per seller and site with a row on ``day``: each distinct active tier, or the default tier."""
    rows = segments.filter(F.col("snapshot_date") == F.lit(day))
    keys = rows.select("seller_id", "site").distinct()
    active = (
        rows.filter(F.col("active_flag") == 1)
        .select("seller_id", "site", F.coalesce(F.col("sub_segment"), F.lit(p.default_sub_segment)).alias("tier"))
        .distinct()
    )
    return keys.join(active, ["seller_id", "site"], "left").withColumn(
        "tier", F.coalesce(F.col("tier"), F.lit(p.default_sub_segment))
    )


def tier_migrations(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Seller-site pairs per (tier on the snapshot date, tier on the next snapshot date)."""
    seg = t.seller_segments
    before = tiers_on(seg, p.snapshot_date, p).withColumnRenamed("tier", "from_tier")
    after = tiers_on(seg, p.next_snapshot_date, p).withColumnRenamed("tier", "to_tier")
    return (
        before.join(after, ["seller_id", "site"], "inner")
        .groupBy("from_tier", "to_tier")
        .agg(F.count_distinct("seller_id", "site").alias("sellers"))
    )
