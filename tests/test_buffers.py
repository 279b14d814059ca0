"""Stock at chat time and emergency intervals, worked out by hand."""

from datetime import datetime

from rollscope.plans import buffers
from rollscope.sources.tables import Tables
from tests import edge_fixture as fx


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_days_between_emergency_orders(spark):
    t = fx.build(spark)
    # Made up for the test: seller 1 reorders after 0, 3 and 10 days; order 4 is repeated.
    times = [(1, "1", datetime(2026, 4, 10, 9)), (2, "1", datetime(2026, 4, 10, 23)), (3, "1", datetime(2026, 4, 13, 1)), (4, "1", datetime(2026, 4, 23)), (4, "1", datetime(2026, 4, 23)), (5, "2", datetime(2026, 4, 11))]
    new = spark.createDataFrame(times, "order_id long, seller_ref string, requested_ts timestamp_ntz")
    orders = new.join(t.service_orders.filter("order_id = 109").drop("order_id", "seller_ref", "requested_ts"))
    got = buffers.emergency_reorder_interval(Tables.of(spark, service_orders=orders, seller_segments=t.seller_segments), fx.PARAMS)
    assert rows(got) == [("SMB1", 1, 1, 3, 13 / 3, 3, 10), ("SMB2", 1, 0, 0, None, None, None)]


def test_only_days_of_a_seller_are_sorted(spark):
    plan = buffers.emergency_reorder_interval(fx.build(spark), fx.PARAMS)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line and "lag(" in line]
    assert windows and not any("requested_ts" in line or "order_id" in line for line in windows)


def test_chats_take_the_nearest_stock_level(spark):
    t = fx.build(spark)
    # Chats of seller 1 on 10 April at 9:00 and 15:00 convert; seller 2's on 11 April at 10:00 does not.
    levels = [
        (1, datetime(2026, 4, 10, 8), "45"), (1, datetime(2026, 4, 10, 10), "12"), (1, datetime(2026, 4, 10, 15), " 100 "), (1, datetime(2026, 4, 10, 15), "100"),
        (1, datetime(2026, 4, 10, 9), "n/a"), (2, datetime(2026, 4, 11, 23), "19.5"), (2, datetime(2026, 4, 12, 0), "70"), (None, datetime(2026, 4, 11, 10), "1"),
    ]
    stock = spark.createDataFrame([(s, "MLB", at, v) for s, at, v in levels], "seller_id long, site string, read_ts timestamp_ntz, stock_pct string")
    given = Tables.of(spark, contacts=t.contacts, service_orders=t.service_orders, stock_levels=stock)
    got = {r["band"]: (r["contacts"], r["converted"], r["conversion_pct"]) for r in buffers.conversion_by_stock_band(given, fx.PARAMS).collect()}
    assert got[10] == (2, 1, 50.0) and got[100] == (1, 1, 100.0) and set(got) == {10, 100, None}
