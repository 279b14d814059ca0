"""Declared schemas of the six raw tables.

Timestamps may arrive with or without a zone (``timestamp`` or
``timestamp_ntz``); both are accepted. Every column is nullable and no key is
assumed unique.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


CONTACTS = _schema(
    ("contact_id", LongType()),
    ("seller_id", LongType()),
    ("site", StringType()),
    ("created_ts", TimestampNTZType()),
    ("flavor", StringType()),
    ("topic", StringType()),
    ("subject", StringType()),
    ("loaded_ts", TimestampNTZType()),
)

SERVICE_ORDERS = _schema(
    ("order_id", LongType()),
    ("seller_ref", StringType()),
    ("site", StringType()),
    ("requested_ts", TimestampNTZType()),
    ("flow_type", StringType()),
    ("call_center", StringType()),
    ("channel", StringType()),
    ("request_type", StringType()),
    ("shipping_number", StringType()),
)

SELLER_SEGMENTS = _schema(
    ("seller_id", LongType()),
    ("site", StringType()),
    ("snapshot_date", DateType()),
    ("active_flag", IntegerType()),
    ("segment", StringType()),
    ("sub_segment", StringType()),
    ("volume_band", StringType()),
)

SHIPMENTS = _schema(
    ("shipping_number", StringType()),
    ("status", StringType()),
    ("status_ts", TimestampNTZType()),
)

STOCK_READINGS = _schema(
    ("shipping_number", StringType()),
    ("stock_pct", StringType()),
    ("read_ts", TimestampNTZType()),
)

PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("seller_id", LongType()),
    ("site", StringType()),
    ("approved_ts", TimestampNTZType()),
    ("amount_usd", DecimalType(18, 2)),
)

STOCK_LEVELS = _schema(
    ("seller_id", LongType()),
    ("site", StringType()),
    ("read_ts", TimestampNTZType()),
    ("stock_pct", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "contacts": CONTACTS,
    "service_orders": SERVICE_ORDERS,
    "seller_segments": SELLER_SEGMENTS,
    "shipments": SHIPMENTS,
    "stock_readings": STOCK_READINGS,
    "payments": PAYMENTS,
    "stock_levels": STOCK_LEVELS,
}

# Columns a table cannot do without; optional ones (free text, load times)
# are only required by the jobs that read them.
REQUIRED: dict[str, tuple[str, ...]] = {
    "contacts": ("contact_id", "seller_id", "site", "created_ts", "flavor", "topic"),
    "service_orders": (
        "order_id",
        "seller_ref",
        "site",
        "requested_ts",
        "flow_type",
        "call_center",
        "channel",
        "request_type",
        "shipping_number",
    ),
    "seller_segments": (
        "seller_id",
        "site",
        "snapshot_date",
        "active_flag",
        "segment",
        "sub_segment",
        "volume_band",
    ),
    "shipments": ("shipping_number", "status"),
    "stock_readings": ("shipping_number", "stock_pct"),
    "payments": ("seller_id", "approved_ts", "amount_usd"),
    "stock_levels": ("seller_id", "site", "read_ts", "stock_pct"),
}


def compatible(expected: DataType, actual: DataType) -> bool:
    """Whether a column read as ``actual`` can stand for ``expected``."""
    timestamps = (TimestampType, TimestampNTZType)
    if isinstance(expected, timestamps):
        return isinstance(actual, timestamps)
    if isinstance(expected, DecimalType):
        return isinstance(actual, DecimalType) and actual.scale == expected.scale
    if isinstance(expected, (LongType, IntegerType)):
        return isinstance(actual, (LongType, IntegerType))
    return type(expected) is type(actual)
