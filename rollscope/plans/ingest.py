"""Ingest jobs: load raw tables with a checked schema, set aside bad rows, write clean tables.

Each job writes its clean table (and a quarantine table of rejected rows,
raw text kept) under an output folder, overwriting what an earlier run wrote,
and returns the clean table read back. Copies of a key collapse through an
aggregation (a ``min`` over a struct led by the load time), not a window, so
even a key with a very large number of copies is combined map-side.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import (
    calendar_day,
    is_malformed_seller_ref,
    is_malformed_stock_pct,
    month_key,
    parse_seller_ref,
    parse_stock_pct,
)
from rollscope.sources.schemas import SCHEMAS
from rollscope.sources.sinks import write_dataset
from rollscope.sources.tables import Tables, check_schema


def _raw(t: Tables, table: str) -> DataFrame:
    """The raw table with every declared column checked."""
    return check_schema(t.get(table), table, tuple(f.name for f in SCHEMAS[table].fields))


def first_copy(df: DataFrame, key: str, order: list[str], rest: list[str]) -> DataFrame:
    """One row per ``key``: the copy smallest in ``order`` (then in the other columns)."""
    cols = [*order, *[c for c in rest if c not in order]]
    return df.groupBy(key).agg(F.min(F.struct(*cols)).alias("_r")).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def ingest_contacts(t: Tables, out: str, p: Params = DEFAULTS) -> DataFrame:
    """Clean chat table: one row per chat id from its earliest-loaded copy, partitioned by day.

    Rows without an id or creation time are quarantined.
    """
    raw = _raw(t, "contacts")
    ok = F.col("contact_id").isNotNull() & F.col("created_ts").isNotNull()
    write_dataset(raw.filter(~ok), os.path.join(out, "quarantine", "contacts"))
    cols = ["seller_id", "site", "created_ts", "flavor", "topic", "subject", "loaded_ts"]
    clean = first_copy(raw.filter(ok), "contact_id", ["loaded_ts"], cols).withColumn(
        "created_day", calendar_day("created_ts")
    )
    path = os.path.join(out, "contacts")
    write_dataset(clean, path, partition_by=["created_day"])
    return t.spark.read.schema(clean.schema).parquet(path).select(
        "contact_id", "seller_id", "site", "created_ts", "created_day", "flavor", "topic", "subject", "loaded_ts"
    )


def ingest_service_orders(t: Tables, out: str, p: Params = DEFAULTS) -> DataFrame:
    """Clean order table with the seller reference parsed; malformed references quarantined."""
    raw = _raw(t, "service_orders")
    bad = is_malformed_seller_ref("seller_ref")
    write_dataset(raw.filter(bad), os.path.join(out, "quarantine", "service_orders"))
    cols = ["seller_id", "site", "requested_ts", "flow_type", "call_center", "channel", "request_type", "shipping_number"]
    parsed = raw.filter(~bad).withColumn("seller_id", parse_seller_ref("seller_ref")).drop("seller_ref")
    clean = first_copy(parsed, "order_id", [], cols).withColumn("request_day", calendar_day("requested_ts"))
    path = os.path.join(out, "service_orders")
    write_dataset(clean, path, partition_by=["request_day"])
    return t.spark.read.schema(clean.schema).parquet(path).select(
        "order_id",
        "seller_id",
        "site",
        "requested_ts",
        "request_day",
        "flow_type",
        "call_center",
        "channel",
        "request_type",
        "shipping_number",
    )


SEGMENT_KEY = ["seller_id", "site", "snapshot_date"]


def distinct_snapshots(raw: DataFrame) -> DataFrame:
    """Distinct snapshot rows; ``conflict`` tells whether another one has the same key, in which NULL is a value of its own."""
    variants = F.count(F.lit(1)).over(Window.partitionBy(*SEGMENT_KEY))
    return raw.distinct().withColumn("conflict", variants > 1)


def ingest_seller_segments(t: Tables, out: str, p: Params = DEFAULTS) -> DataFrame:
    """Distinct snapshot rows with a conflict flag; conflicting keys listed separately."""
    flagged = distinct_snapshots(_raw(t, "seller_segments"))
    path = os.path.join(out, "seller_segments")
    write_dataset(flagged, path, partition_by=["snapshot_date"])
    written = t.spark.read.schema(flagged.schema).parquet(path)
    # The list is read from the written flags, so that they are computed only once.
    write_dataset(written.filter("conflict").select(*SEGMENT_KEY).distinct(), os.path.join(out, "segment_conflicts"))
    return written.select(
        "seller_id", "site", "snapshot_date", "active_flag", "segment", "sub_segment", "volume_band", "conflict"
    )


def ingest_stock_readings(t: Tables, out: str, p: Params = DEFAULTS) -> DataFrame:
    """Stock readings with the percentage parsed; unreadable text quarantined; repeats kept."""
    raw = _raw(t, "stock_readings")
    bad = is_malformed_stock_pct("stock_pct")
    write_dataset(raw.filter(bad), os.path.join(out, "quarantine", "stock_readings"))
    clean = raw.filter(~bad).select("shipping_number", parse_stock_pct("stock_pct").alias("stock_pct"), "read_ts")
    path = os.path.join(out, "stock_readings")
    write_dataset(clean, path)
    return t.spark.read.schema(clean.schema).parquet(path).select("shipping_number", "stock_pct", "read_ts")


def ingest_payments(t: Tables, out: str, p: Params = DEFAULTS) -> DataFrame:
    """One row per payment id, partitioned by approval month (NULL month kept); rows without an id quarantined."""
    raw = _raw(t, "payments")
    write_dataset(raw.filter(F.col("payment_id").isNull()), os.path.join(out, "quarantine", "payments"))
    cols = ["seller_id", "site", "approved_ts", "amount_usd"]
    clean = first_copy(raw.filter(F.col("payment_id").isNotNull()), "payment_id", [], cols).withColumn(
        "approved_month", month_key("approved_ts")
    )
    path = os.path.join(out, "payments")
    write_dataset(clean, path, partition_by=["approved_month"])
    back = t.spark.read.schema(clean.schema).parquet(path)
    return back.select(
        "payment_id",
        "seller_id",
        "site",
        "approved_ts",
        F.col("approved_month").cast("string").alias("approved_month"),
        F.col("amount_usd").cast("decimal(18,2)").alias("amount_usd"),
    )
