"""Volume shifts against every possible split, and forecasts against last month's volume."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from rollscope import jobs
from rollscope.config import DEFAULTS
from rollscope.plans import trends
from rollscope.sources.tables import Tables
from tests.compare import duck
from tests.edge_fixture import build

START, DAYS = date(2026, 3, 1), 122


def with_payments(spark, rows) -> Tables:
    """The edge tables with payments (seller, day from the start, dollars) made up for the test."""
    start = datetime(2026, 3, 1, 12)
    rows = [(i, seller, "MLB", start + timedelta(day), usd and Decimal(usd)) for i, (seller, day, usd) in enumerate(rows)]
    payments = spark.createDataFrame(rows, "payment_id long, seller_id long, site string, approved_ts timestamp_ntz, amount_usd decimal(18,2)")
    old = build(spark)
    return Tables.of(spark, payments=payments, **{n: old.get(n) for n in ("contacts", "service_orders", "seller_segments", "shipments", "stock_readings")})


def splits(series):
    """Squared differences from the parts' means for every split, and without one, as exact fractions."""
    def around(part):
        mean = Fraction(sum(part), len(part))
        return sum((x - mean) ** 2 for x in part)

    return {n: around(series[:n]) + around(series[n:]) for n in range(14, DAYS - 13)}, around(series)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_shifts_equal_the_best_of_all_splits(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    got = {r["seller_id"]: r for r in jobs.volume_change_points(spark, root).collect()}
    con, series = duck(root), defaultdict(lambda: [0] * DAYS)
    for seller, day, cents in con.execute(
        "SELECT seller_id, CAST(approved_ts AS DATE) - DATE '2026-03-01', CAST(SUM(amount_usd) * 100 AS BIGINT) FROM payments "
        "WHERE seller_id IS NOT NULL AND approved_ts >= '2026-03-01' AND approved_ts < '2026-07-01' GROUP BY ALL"
    ).fetchall():
        series[seller][day] = cents
    blocked = defaultdict(set)
    for r in jobs.contact_outcomes(spark, root).where("not chat_order").join(spark.read.parquet(os.path.join(root, "contacts.parquet")).selectExpr("contact_id", "seller_id AS s", "to_date(created_ts) AS d").distinct(), "contact_id").collect():
        blocked[r["s"]].add(r["d"])
    assert got.keys() == {s for s, cents in series.items() if len(set(cents)) > 1} and len(got) > 20
    for seller, r in got.items():
        cents = series[seller]
        errors, whole = splits(cents)
        n = min(errors, key=errors.get)
        day = START + timedelta(n)
        assert r["change_day"] == day
        assert (r["before_usd"], r["after_usd"]) == pytest.approx((sum(cents[:n]) / n / 100, sum(cents[n:]) / (DAYS - n) / 100))
        assert r["explained"] == pytest.approx(float(1 - errors[n] / whole))
        assert r["blocked_day"] == max((d for d in blocked[seller] if day - timedelta(14) <= d <= day), default=None)


def test_shift_with_a_chat_before_it(spark):
    # Seller 2's chat of April 11 had no chat order; the volume stops on April 20.
    rows = [(2, day, "5.00") for day in range(50)] + [(8, 60, "1.00"), (8, 61, "-1.00")] + [(9, day, "3.00") for day in range(DAYS)]
    got = {r["seller_id"]: r for r in trends.volume_change_points(with_payments(spark, rows)).collect()}
    assert set(got) == {2, 8}
    assert tuple(got[2])[1:] == (date(2026, 4, 20), 5.0, 0.0, pytest.approx(1), date(2026, 4, 11))


def test_shifts_of_sellers_with_odd_days(spark):
    # Made up for the test: 1 has a day of unknown amounts, 2 one such payment among others, 3 to 5 cancel out before, in or after the
    # days that may be a shift, 6 has two equally good splits, 7 pays on the first and last day, 8 has a day with a sum of 0, 9 no seller id.
    rows = [(1, 20, "5.00"), (1, 30, None), (2, 20, "5.00"), (2, 20, "5.00"), (2, 20, None), (3, 3, "1.00"), (3, 4, "-1.00"), (4, 50, "1.00"), (4, 52, "-1.00")]
    rows += [(5, 115, "1.00"), (5, 116, "-1.00"), (6, 40, "7.00"), (6, 81, "7.00"), (7, 0, "2.00"), (7, 121, "2.00"), (8, 60, "0.00"), (8, 90, "3.00"), (None, 60, "4.00")]
    got = {r["seller_id"]: r for r in trends.volume_change_points(with_payments(spark, rows)).collect()}
    assert got.keys() == {2, 3, 4, 5, 6, 7, 8}
    for seller, r in got.items():
        series = [sum(int(Decimal(usd) * 100) for s, day, usd in rows if s == seller and day == d and usd) for d in range(DAYS)]
        errors, whole = splits(series)
        n = min(errors, key=errors.get)
        assert r["change_day"] == START + timedelta(n)
        assert (r["before_usd"], r["after_usd"]) == pytest.approx((sum(series[:n]) / n / 100, sum(series[n:]) / (DAYS - n) / 100))
        assert r["explained"] == pytest.approx(float(1 - errors[n] / whole))


def test_shifts_of_very_large_volumes_are_exact(spark):
    # Made up for the test: two splits are equally good for seller 1, and a single cent decides for the others.
    usd = ("4000000000000.00", "-4000000000000.00", "-4000000000000.00", "4000000000000.00")
    rows = [(seller, day, amount) for seller in (1, 2, 3) for day, amount in zip((30, 50, 71, 91), usd)] + [(2, 91, "0.01"), (3, 30, "0.01")]
    got = {r["seller_id"]: (r["change_day"] - START).days for r in trends.volume_change_points(with_payments(spark, rows)).collect()}
    for seller, n in got.items():
        errors, _ = splits([sum(int(Decimal(amount) * 100) for s, day, amount in rows if (s, day) == (seller, d)) for d in range(DAYS)])
        assert n == min(errors, key=errors.get)
    assert got == {1: 31, 2: 91, 3: 31}


def test_shifts_are_found_without_functions_interpreted_for_each_day(spark):
    plan = trends.volume_change_points(with_payments(spark, [(1, 0, "1.00")]))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "aggregate(" not in plan and "transform(" not in plan


def test_forecasts_start_with_the_first_payment_and_know_no_later_one(spark):
    rows = [(1, 0, "100.00"), (1, 31, "100.00"), (1, 61, "900.00"), (2, 70, "50.00"), (3, 5, "-8.00"), (4, 100, "7.00")]
    got = {(r["seller_id"], r["month"]): (r["forecast_usd"], r["actual_usd"]) for r in trends.seller_volume_forecast(with_payments(spark, rows)).collect()}
    assert got.keys() == {(s, m) for s, ms in ((1, "567"), (2, "67"), (3, "567"), (4, "7")) for m in (f"2026-0{k}" for k in ms)}
    assert got[1, "2026-05"] == (pytest.approx(100), 900) and 100 < got[1, "2026-06"][0] < 900 and got[1, "2026-06"][1] == 0
    assert got[2, "2026-06"] == (pytest.approx(50), 0) and got[3, "2026-05"] == (0, 0) and got[4, "2026-07"] == (pytest.approx(7), None)


def test_forecasts_beat_last_months_volume(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    june = {r["seller_id"]: r for r in jobs.seller_volume_forecast(spark, root).where("month = '2026-06'").collect()}
    may = {r["seller_id"]: float(r["volume_usd"]) for r in jobs.seller_monthly_volume(spark, root).where("month = '2026-05'").collect()}
    error = sum(abs(r["forecast_usd"] - float(r["actual_usd"])) for r in june.values())
    assert len(june) > 1000 and error < 0.9 * sum(abs(may.get(s, 0) - float(r["actual_usd"])) for s, r in june.items())
