"""One order for one chat, waiting times and sketches, against plain Python and hand-worked rows made up for the tests."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from rollscope import jobs
from rollscope.config import DEFAULTS
from rollscope.plans import attribution, distinct
from rollscope.sources.tables import Tables
from tests.compare import duck

DAY = datetime(2026, 4, 10, 9)
CHAT = "contact_id long, seller_id long, site string, created_ts timestamp_ntz, flavor string, topic string, subject string, loaded_ts timestamp_ntz"
ORDER = "order_id long, seller_ref string, site string, requested_ts timestamp_ntz, flow_type string, call_center string, channel string, request_type string, shipping_number string"


def tables(spark, chats, orders):
    """Chats (contact_id, seller_id, minute) and chat orders (order_id, seller_ref, minute), in scope."""
    at = lambda minute: DAY + timedelta(minutes=minute)
    return Tables.of(
        spark,
        contacts=spark.createDataFrame([(i, s, "MLB", at(m), "support", "Coil shipping", None, at(m)) for i, s, m in chats], CHAT),
        service_orders=spark.createDataFrame([(i, s, "MLB", at(m), "PAPER_ROLL", "FAQ", "CHAT", "REGULAR", None) for i, s, m in orders], ORDER),
        seller_segments=spark.createDataFrame([], "seller_id long, site string, snapshot_date date, active_flag int, segment string, sub_segment string, volume_band string"),
    )


def pairs(spark, tmp_path, chats, orders):
    got = attribution.one_to_one_attribution(tables(spark, chats, orders), str(tmp_path), DEFAULTS).collect()
    return {r["contact_id"]: (r["order_id"], r["gap_seconds"]) for r in got}


def test_nearest_pairs_go_first(spark, tmp_path):
    # Order 20 is nearest to chat 2, so chat 1 gets the farther order 10; chat 3 is left over.
    assert pairs(spark, tmp_path, [(1, 7, 0), (2, 7, 10), (3, 7, 60)], [(20, "7", 8), (10, "7", -30), (10, "7", -30)]) == {1: (10, -1800.0), 2: (20, -120.0), 3: (None, None)}


def test_ties_go_to_smaller_ids(spark, tmp_path):
    assert pairs(spark, tmp_path, [(5, 7, 0), (4, 7, 20), (6, 8, 0), (3, 8, 0)], [(11, "7", 10), (9, "8", 5), (8, "8", 5)]) == {4: (11, -600.0), 5: (None, None), 3: (8, 300.0), 6: (9, 300.0)}


def test_gaps_that_shrink_need_several_passes(spark, tmp_path):
    times = [0, 50, 90, 120, 140, 150]
    got = pairs(spark, tmp_path, [(i, 7, times[2 * i]) for i in range(3)], [(10 + i, "7", times[2 * i + 1]) for i in range(3)])
    assert {i: order for i, (order, _) in got.items()} == {2: 12, 1: 11, 0: 10}


def test_no_orders_and_no_chats(spark, tmp_path):
    assert pairs(spark, tmp_path / "a", [(1, 7, 0)], []) == {1: (None, None)}
    assert pairs(spark, tmp_path / "b", [], [(1, "7", 0)]) == {}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pairs_equal_a_greedy_search(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    got = {r["contact_id"]: (r["order_id"], r["gap_seconds"]) for r in jobs.one_to_one_attribution(spark, root).collect()}
    scope = "site IN ('MLB', 'MLA', 'MLM', 'MLC') AND CAST({0} AS DATE) >= DATE '2026-04-01'"
    con = duck(root)
    chats = con.execute(
        f"SELECT arg_min(struct_pack(seller_id, site, created_ts), loaded_ts), contact_id FROM contacts WHERE {scope.format('created_ts')} AND flavor = 'support' "
        "AND topic = 'Coil shipping' AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013) GROUP BY contact_id"
    ).fetchall()
    orders = con.execute(
        f"SELECT DISTINCT order_id, try_cast(trim(seller_ref) AS BIGINT), site, requested_ts FROM service_orders WHERE {scope.format('requested_ts')} AND flow_type = 'PAPER_ROLL' "
        "AND call_center IN ('FAQ', 'PROACTIVO_WIDGET') AND channel = 'CHAT' AND regexp_full_match(trim(seller_ref), '[+-]?[0-9]+')"
    ).fetchall()
    days = defaultdict(lambda: ([], []))
    for chat, i in chats:
        days[chat["seller_id"], chat["site"], chat["created_ts"].date()][0].append((i, chat["created_ts"]))
    for i, seller, site, at in orders:
        days[seller, site, at.date()][1].append((i, at))
    want = {i: (None, None) for _, i in chats}
    for own, placed in days.values():
        used = set()
        for _, chat, order, gap in sorted((abs(b - a), i, j, (b - a).total_seconds()) for i, a in own for j, b in placed):
            if ("chat", chat) not in used and ("order", order) not in used:
                used |= {("chat", chat), ("order", order)}
                want[chat] = (order, gap)
    assert got.keys() == want.keys() and sum(o is not None for o, _ in want.values()) > 10
    assert all(got[i][0] == o and (o is None or abs(got[i][1] - gap) < 1e-6) for i, (o, gap) in want.items())


def test_waiting_chats_leave_when_nothing_more_is_known(spark):
    hour = 60
    chats = [(1, 7, 0), (2, 8, 0), (3, 9, 2 * hour), (4, 9, 30 * 24 * hour)]  # chat 4 is after the last order
    orders = [(1, "7", hour + 1), (2, "7", -5), (3, "1", 4 * hour)]
    got = {r["hour"]: r[2:] for r in attribution.time_to_order_curve(tables(spark, chats, orders), DEFAULTS).collect()}
    want = {0: (3, 0, 1), 1: (3, 1, 2 / 3), 2: (2, 0, 2 / 3), 4: (1, 0, 2 / 3), 5: (0, 0, 2 / 3), 167: (0, 0, 2 / 3)}
    assert len(got) == 168 and all(got[hour] == pytest.approx(row) for hour, row in want.items())


def test_sketches_answer_every_range(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.01")
    got = {(r["site"], r["from_day"], r["to_day"]): r["sellers"] for r in jobs.seller_sketch_table(spark, root).collect()}
    rows = duck(root).execute(
        "SELECT DISTINCT site, CAST(created_ts AS DATE) AS day, seller_id FROM contacts WHERE site IN ('MLB', 'MLA', 'MLM', 'MLC') AND flavor = 'support' AND topic = 'Coil shipping' "
        "AND created_ts >= '2026-04-01' AND seller_id IS NOT NULL AND seller_id NOT IN (2990000007, 2990000013)"
    ).fetchall()
    last, sellers = max(day for _, day, _ in rows), defaultdict(set)
    for site, day, seller in rows:
        sellers[site, day].add(seller)
    ranges = 0
    for site in {site for site, _ in sellers}:
        for start in range((last - date(2026, 4, 1)).days + 1):
            seen, day = set(), date(2026, 4, 1) + timedelta(start)
            first = day
            while day <= last:
                seen |= sellers.get((site, day), set())
                if seen:
                    ranges += 1
                    assert abs(got[site, first, day] - len(seen)) <= 0.05 * len(seen)
                day += timedelta(1)
    assert ranges == len(got)


def test_a_day_can_be_written_again_alone(spark, tmp_path):
    path = str(tmp_path / "sketches")
    read = lambda: {r["day"]: r["n"] for r in spark.read.parquet(path).selectExpr("day", "hll_sketch_estimate(sellers) AS n").collect()}
    distinct.write_seller_sketches(tables(spark, [(1, 7, 0), (2, 8, 0), (3, 8, 1440)], []).contacts, path, DEFAULTS)
    assert read() == {date(2026, 4, 10): 2, date(2026, 4, 11): 1}
    distinct.write_seller_sketches(tables(spark, [(1, 7, 1440), (2, 8, 1440), (3, 9, 1440)], []).contacts, path, DEFAULTS)
    assert read() == {date(2026, 4, 10): 2, date(2026, 4, 11): 3}
