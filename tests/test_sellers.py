"""Episodes, stock run-out and matching of similar sellers, worked out by hand."""

from dataclasses import replace
from datetime import datetime

import pytest

from rollscope.plans import sellers
from rollscope.sources.tables import Tables
from tests import edge_fixture as fx


def test_an_episode_ends_after_a_quiet_week(spark):
    got = {(r["seller_id"], r["site"], r["started_ts"]): r for r in sellers.supply_episodes(fx.build(spark), fx.PARAMS).collect()}
    first = got[1, "MLB", datetime(2026, 4, 10, 8)]  # order at 8:00, chats at 9:00 and 15:00, then 10 quiet days
    assert (first["contacts"], first["orders"], first["contacts_before_order"], first["hours_to_order"], first["delivered"]) == (2, 1, 0, 0.0, True)
    second = got[1, "MLB", datetime(2026, 4, 20, 23, 59)]  # the order comes two minutes later, on the next day
    assert (second["contacts"], second["orders"], second["contacts_before_order"]) == (1, 1, 1)
    assert second["hours_to_order"] == pytest.approx(2 / 60)
    silent = got[6, "MLB", datetime(2026, 4, 14, 10)]  # never got an order
    assert (silent["contacts_before_order"], silent["hours_to_order"], silent["delivered"]) == (1, None, False)
    assert got[2, "MLB", datetime(2026, 4, 11, 10)]["emergency_orders"] == 1


def test_an_event_exactly_a_week_later_belongs_to_the_episode(spark):
    t = fx.build(spark)
    # Made up for the test: chats 168 hours, and 168 hours and a microsecond, after the one before.
    times = [datetime(2026, 5, 1, 10), datetime(2026, 5, 8, 10), datetime(2026, 5, 15, 10, 0, 0, 1)]
    chats = spark.createDataFrame([(i, ts) for i, ts in enumerate(times)], "contact_id long, created_ts timestamp_ntz")
    contacts = chats.join(t.contacts.filter("contact_id = 8").drop("contact_id", "created_ts"))
    given = Tables.of(spark, contacts=contacts, service_orders=t.service_orders.limit(0), shipments=t.shipments)
    assert sorted(r["contacts"] for r in sellers.supply_episodes(given, fx.PARAMS).collect()) == [1, 2]
    with pytest.raises(ValueError):
        sellers.supply_episodes(given, fx.PARAMS, quiet_hours=5)


def test_stock_use_is_measured_across_months_and_not_over_refills(spark):
    # Made up for the test: 10 points in 2 days over the end of April, a refill, then 20 points in 4 days.
    days = [(4, 29, "50"), (5, 1, "40"), (5, 3, "90"), (5, 7, "70"), (5, 7, " 75 "), (5, 8, "n/a")]
    rows = [(1, "MLB", datetime(2026, m, d), v) for m, d, v in days] + [(2, "MLB", datetime(2026, 5, 1), "30"), (99, "MLB", datetime(2026, 5, 1), "30")]
    rows += [(3, "MLB", datetime(2026, 5, d), "30") for d in (1, 2)]
    levels = spark.createDataFrame(rows, "seller_id long, site string, read_ts timestamp_ntz, stock_pct string")
    t = Tables.of(spark, stock_levels=levels, service_orders=fx.build(spark).service_orders)
    got = {r["seller_id"]: tuple(r)[2:] for r in sellers.stock_runout_forecast(t, fx.PARAMS).collect()}
    assert got == {
        1: (datetime(2026, 5, 7), 70.0, 5.0, 14.0, False),
        2: (datetime(2026, 5, 1), 30.0, None, None, False),
        3: (datetime(2026, 5, 2), 30.0, 0.0, None, False),
    }


def test_volume_counts_for_every_chat_day_whose_window_holds_it(spark):
    got = {(r["sub_segment"], r["outcome"], r["day_offset"]): (r["chat_days"], float(r["volume_usd"])) for r in sellers.volume_around_chat(fx.build(spark), fx.PARAMS).collect()}
    # Seller 1 chatted on 10 April and 5 May with an order; 60 USD on 5 April and 40 USD on 25 April.
    assert got["SMB", "converted", -5] == (2, 60.0) and got["SMB", "converted", -10] == (2, 40.0)
    assert got["SMB", "blocked", 5] == (2, 40.0)  # seller 1 on 20 April; seller 2 got a proactive order only
    assert len(got) % 29 == 0


def test_nearest_control_by_brute_force(spark):
    # Made up for the test: sizes below zero, at zero, close together, far apart, and equally near ones.
    sizes = [(-40, 7), (0, 9), (10, 4), (12, 3), (5000, 2), (5002, 1), (900000, 5)]
    asked = [-500, -20, 0, 5, 11, 13, 400, 2506, 5001, 100000, 2000000]
    text = lambda s, i: f"named_struct('size', {s}D, 'seller_id', {i}L)"
    rows = spark.sql(" UNION ALL ".join(
        [f"SELECT 'g' AS g, {s}D AS size, {text(s, i)} AS control" for s, i in sizes]
        + [f"SELECT 'g', {s}D, NULL" for s in asked if s not in dict(sizes)] + ["SELECT 'alone', 1D, NULL"]
    ))
    got = {(r["g"], r["size"]): r["match"] and r["match"]["seller_id"] for r in sellers.nearest_controls(rows, ["g"]).collect()}
    for s in asked:
        assert got["g", s] == min((abs(s - size), i) for size, i in sizes)[1], s
    assert got["alone", 1.0] is None


def test_profile_keeps_sellers_without_chats_or_orders(spark):
    got = {(r["seller_id"], r["site"]): r for r in sellers.seller_profile(fx.build(spark), replace(fx.PARAMS, blocked_tiers=("HILO",))).collect()}
    only_orders, only_chats = got[5, "MLB"], got[6, "MLB"]
    assert (only_orders["contacts"], only_orders["orders"], only_orders["emergency_cost_usd"], only_orders["keeps_emergency"]) == (0, 2, 4.5, False)
    assert (only_chats["contacts"], only_chats["had_order"], only_chats["had_no_order"], only_chats["orders"], only_chats["may_usd"]) == (1, False, True, 0, None)
    assert got[1, "MLB"]["had_order"] and got[1, "MLB"]["had_no_order"] and float(got[1, "MLB"]["april_usd"]) == 100
