"""Sources (raw-table scans with schema checks) and sinks (dataset writers)."""

from rollscope.sources.tables import (
    SchemaError,
    Tables,
    check_schema,
    read_source,
    scan_contacts,
    scan_payments,
    scan_seller_segments,
    scan_service_orders,
    scan_shipments,
    scan_stock_readings,
    table_path,
)

__all__ = [
    "SchemaError",
    "Tables",
    "check_schema",
    "read_source",
    "scan_contacts",
    "scan_payments",
    "scan_seller_segments",
    "scan_service_orders",
    "scan_shipments",
    "scan_stock_readings",
    "table_path",
]
