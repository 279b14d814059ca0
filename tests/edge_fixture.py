"""A small hand-made set of tables whose results were worked out by hand.

All rows are made up for the tests. Columns not listed take the in-scope
value: site MLB, flavor 'support', topic 'Coil shipping', flow PAPER_ROLL.
The excluded seller id is 99.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from rollscope.config import DEFAULTS
from rollscope.sources.tables import Tables

PARAMS = replace(DEFAULTS, excluded_sellers=(99,))


def ts(month: int, day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2026, month, day, hour, minute)


CONTACTS = [
    # contact_id, seller_id, site, created_ts
    (1, 1, "MLB", ts(4, 10, 9)),  # the order came first
    (2, 1, "MLB", ts(4, 10, 15)),  # same order again
    (3, 1, "MLB", ts(4, 20, 23, 59)),  # order just after midnight
    (4, 2, "MLB", ts(4, 11, 10)),  # proactive order only
    (5, 3, "MLB", ts(4, 12, 10)),  # big seller
    (6, 4, "MLB", ts(4, 13, 10)),  # inactive in the snapshot
    (7, 4, "MLA", ts(4, 13, 11)),  # second site
    (8, 6, "MLB", ts(4, 14, 10)),  # unknown seller, no May payment
    (9, 99, "MLB", ts(4, 15, 10)),  # excluded id
    (10, None, "MLB", ts(4, 15, 10)),  # no seller
    (11, 1, "MLB", ts(5, 5, 10)),  # two orders
    (12, 1, "MLB", ts(3, 31, 23, 59)),  # before the period
    (13, 1, "MCO", ts(4, 10, 10)),  # site out of scope
]

ORDERS = [
    # order_id, seller_ref, requested_ts, call_center, channel, request_type, shipping_number
    (101, "1", ts(4, 10, 8), "FAQ", "CHAT", "REGULAR", "S1"),
    (102, "1", ts(4, 21, 0, 1), "FAQ", "CHAT", "REGULAR", None),
    (103, "2", ts(4, 11), "PROACTIVO_CX", "OTHER", "REGULAR", None),
    (104, "3", ts(4, 12), "PROACTIVO_WIDGET", "CHAT", "REGULAR", "S4"),
    (105, "99", ts(4, 15), "FAQ", "CHAT", "REGULAR", None),
    (106, "1", ts(5, 5, 11), "FAQ", "CHAT", "REGULAR", "S6"),
    (107, "1", ts(5, 5, 12), "FAQ", "CHAT", "REGULAR", None),
    (108, "2", ts(4, 16), "FAQ", "PORTAL", "REGULAR", "S8"),
    (109, "5", ts(4, 17), "CX", "OTHER", "EMERGENCY", None),
    (110, "5", ts(6, 1), "FAQ", "CHAT", "REGULAR", None),
    (111, "2", ts(4, 18), "CX", "OTHER", "EMERGENCY", None),
]

SEGMENTS = [
    # seller_id, snapshot_date, active_flag, segment, sub_segment, volume_band
    (1, date(2026, 4, 1), 1, "SMB", "SMB1", "B"),
    (2, date(2026, 4, 1), 1, "SMB", "SMB2", "A"),
    (3, date(2026, 4, 1), 1, "BIG SELLERS", "LM1", "C"),
    (4, date(2026, 4, 1), 0, "LONGTAIL", "HILO", "A"),
    (4, date(2026, 5, 1), 1, "LONGTAIL", "HILO", "A"),
    (5, date(2026, 4, 1), 1, "LONGTAIL", "HILO", "0"),
    (5, date(2026, 4, 1), 1, "LONGTAIL", "HILO", "0"),
    (7, date(2026, 4, 1), 1, "SMB", "SMB1", "C"),
]

SHIPMENTS = [("S1", "delivered"), ("S4", "shipped"), ("S8", "shipped"), ("S8", "DELIVERED")]

READINGS = [("S1", "30"), ("S6", "90")]

PAYMENTS = [
    (1, ts(4, 5), "60"),
    (1, ts(4, 25), "40"),
    (1, ts(5, 31, 23, 59), "150"),
    (1, ts(6, 1, 0, 0), "999"),
    (2, ts(4, 5), "0"),
    (2, ts(5, 5), "10"),
    (4, ts(4, 5), "100"),
    (4, ts(5, 5), "250"),
    (6, ts(4, 5), "400"),
    (None, ts(4, 5), "777"),
]


def build(spark) -> Tables:
    contacts = spark.createDataFrame(
        [(cid, sid, site, t, "support", "Coil shipping", None, t) for cid, sid, site, t in CONTACTS],
        "contact_id long, seller_id long, site string, created_ts timestamp_ntz, flavor string, topic string, "
        "subject string, loaded_ts timestamp_ntz",
    )
    orders = spark.createDataFrame(
        [(oid, ref, "MLB", t, "PAPER_ROLL", cc, ch, rt, sn) for oid, ref, t, cc, ch, rt, sn in ORDERS],
        "order_id long, seller_ref string, site string, requested_ts timestamp_ntz, flow_type string, "
        "call_center string, channel string, request_type string, shipping_number string",
    )
    segments = spark.createDataFrame(
        [(sid, "MLB", d, a, seg, sub, band) for sid, d, a, seg, sub, band in SEGMENTS],
        "seller_id long, site string, snapshot_date date, active_flag int, segment string, sub_segment string, "
        "volume_band string",
    )
    shipments = spark.createDataFrame(
        [(sn, st, ts(4, 20)) for sn, st in SHIPMENTS], "shipping_number string, status string, status_ts timestamp_ntz"
    )
    readings = spark.createDataFrame(
        [(sn, v, ts(4, 10)) for sn, v in READINGS], "shipping_number string, stock_pct string, read_ts timestamp_ntz"
    )
    payments = spark.createDataFrame(
        [(i, sid, "MLB", t, Decimal(a)) for i, (sid, t, a) in enumerate(PAYMENTS)],
        "payment_id long, seller_id long, site string, approved_ts timestamp_ntz, amount_usd decimal(18,2)",
    )
    return Tables.of(
        spark,
        contacts=contacts,
        service_orders=orders,
        seller_segments=segments,
        shipments=shipments,
        stock_readings=readings,
        payments=payments,
    )
