"""Runs that meet late rows end with the same tables as a full build."""

import os
import tempfile
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rollscope import jobs
from rollscope.functions.exprs import parse_seller_ref, parse_stock_pct
from rollscope.plans import funnels, history, ingest, supply
from rollscope.session import RUN_NAME_KEY
from rollscope.sources.sinks import read_marker, write_dataset
from rollscope.sources.tables import Tables
from tests import edge_fixture as fx

NAMES = ("contacts", "service_orders", "seller_segments", "shipments", "stock_readings", "payments")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def fresh():
    return tempfile.mkdtemp(prefix="rollscope-test-")


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables.parquet(spark, os.path.join(data_dir, "odd"))


def having(t, **changed):
    return Tables.of(t.spark, **({n: t.get(n) for n in NAMES} | changed))


def test_upsert_takes_chats_that_reach_an_applied_day_later(t):
    out, noon = fresh(), F.lit("2026-05-10 12:00:00").cast(t.contacts.schema["loaded_ts"].dataType)
    history.contacts_upsert(having(t, contacts=t.contacts.filter(F.col("loaded_ts") < noon)), out)
    assert rows(history.contacts_upsert(t, out)) == rows(history.contacts_upsert(t, fresh()))


def test_day_refresh_takes_late_orders_and_goes_on_after_a_stop(t):
    out = fresh()
    early = having(t, service_orders=t.service_orders.filter("order_id % 2 = 0"))
    before = rows(history.daily_partition_refresh(early, out, days_per_commit=30))
    after = rows(history.daily_partition_refresh(t, out))
    assert before != after == rows(funnels.daily_funnel(t))


def test_late_snapshot_removes_stale_intervals(t):
    out, all_dates = fresh(), t.seller_segments
    history.write_segment_history(having(t, seller_segments=all_dates.filter(F.col("snapshot_date") != F.lit(date(2026, 4, 1)))), out)
    assert rows(history.write_segment_history(t, out)) == rows(history.segment_history(t))


def test_only_a_missing_marker_means_no_progress(spark):
    broken = os.path.join(fresh(), "marker")
    assert read_marker(spark, broken) is None
    os.mkdir(broken)
    with open(os.path.join(broken, "part-0.parquet"), "w") as f:
        f.write("deliberately no Parquet file")
    with pytest.raises(Exception):
        read_marker(spark, broken)


def test_named_runs_resume(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    spark.conf.set(RUN_NAME_KEY, f"test-{datetime.now():%H%M%S%f}")
    try:
        first = rows(jobs.stream_monthly_volume(spark, root))
        again = rows(jobs.stream_monthly_volume(spark, root))
        assert jobs.publish_report(spark, root).count() == jobs.publish_report(spark, root).count() == 5
    finally:
        spark.conf.unset(RUN_NAME_KEY)
    assert first == again and first


def test_numbers_followed_by_a_newline_are_malformed(spark):
    text = spark.createDataFrame([("123\n", "5\n"), (" 123 ", "5")], "ref string, pct string")
    assert rows(text.select(parse_seller_ref("ref"), parse_stock_pct("pct"))) == [(123, 5.0), (None, None)]


def test_merged_tiers(spark):
    t = fx.build(spark)
    assert rows(supply.portal_delivery_rate(t, fx.PARAMS, regroup=True)) == [("SMB", 2, 1, 50.0)]
    tiers = {r["sub_segment"] for r in funnels.seller_outcomes(t, fx.PARAMS, regroup=True).collect()}
    assert tiers == {"SMB", "LM", "LOLO"}


def test_delivery_funnel_reads_orders_once(spark, data_dir):
    plan = jobs.delivery_funnel(spark, os.path.join(data_dir, "odd"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("seller_ref") and plan.count("Relation [order_id") == 1


def test_payments_without_an_id_are_set_aside(spark):
    pays = fx.build(spark).payments
    lost = pays.limit(1).withColumn("payment_id", F.lit(None).cast("long"))
    out = fresh()
    assert ingest.ingest_payments(Tables.of(spark, payments=pays.union(lost)), out).count() == pays.count()
    assert spark.read.parquet(os.path.join(out, "quarantine", "payments")).count() == 1


def test_only_a_newer_status_replaces_a_shipments_status(spark):
    out = fresh()
    at = lambda day: datetime(2026, 4, day)

    def apply(batch, *events):
        given = Tables.of(spark, shipments=spark.createDataFrame(events, "shipping_number string, status string, status_ts timestamp_ntz"))
        return {r["shipping_number"]: (r["status"], r["delivered"], r["status_rows"]) for r in history.shipment_current_status(given, out, fx.PARAMS, batch).collect()}

    assert apply(0, ("A", "shipped", at(5)), ("B", " Shipped", at(5)), ("C", None, at(5))) == {"A": ("shipped", False, 1), "B": ("shipped", False, 1)}
    second = [("A", "ready_to_ship", at(4)), ("B", "DELIVERED ", at(6)), ("C", "shipped", at(1))]
    want = {"A": ("shipped", False, 2), "B": ("delivered", True, 2), "C": ("shipped", False, 2)}
    assert apply(1, *second) == want == apply(1, *second)


def test_ingest_of_empty_tables(spark, t):
    none = Tables.of(spark, **{n: t.get(n).limit(0) for n in ("contacts", "service_orders", "seller_segments", "stock_readings", "payments")})
    jobs_of = (ingest.ingest_contacts, ingest.ingest_service_orders, ingest.ingest_seller_segments, ingest.ingest_stock_readings, ingest.ingest_payments)
    for job in (*jobs_of, history.contacts_upsert):
        assert job(none, fresh(), fx.PARAMS).count() == 0


def test_deliveries_by_channel(spark):
    assert rows(supply.delivery_by_channel(fx.build(spark), fx.PARAMS)) == [
        ("HILO", "CHAT", 1, 0, 0, 0, 1, 0.0), ("HILO", "OTHER", 1, 0, 0, 0, 1, 0.0), ("LM", "CHAT", 1, 0, 0, 1, 0, 0.0),
        ("SMB", "CHAT", 4, 1, 0, 0, 3, 25.0), ("SMB", "OTHER", 2, 0, 0, 0, 2, 0.0), ("SMB", "PORTAL", 1, 0, 0, 1, 0, 0.0),
    ]


def test_tier_at_chat_follows_the_snapshot_in_force(spark):
    # Seller 1 has an April row only, so its May chat falls to the default tier.
    assert rows(funnels.tier_at_chat(fx.build(spark), fx.PARAMS)) == [
        ("2026-04", "LM", "LM", 1, 1), ("2026-04", "LOLO", "LOLO", 3, 0), ("2026-04", "SMB", "SMB", 4, 2), ("2026-05", "SMB", "LOLO", 1, 1),
    ]


def test_snapshots_are_flagged_without_a_join(spark, monkeypatch):
    # Made up for the test: copies, missing keys, missing values and three versions of one key.
    day, other, out, plans = date(2026, 4, 1), date(2026, 5, 1), fresh(), []
    given = [
        (1, "MLB", day, 1, "SMB", "SMB1", "a"), (1, "MLB", day, 1, "SMB", "SMB1", "a"), (1, "MLB", other, 1, "SMB", "SMB1", "a"), (1, "MLB", other, 0, "SMB", "SMB1", "a"),
        (1, "MLB", other, None, "SMB", "SMB1", "a"), (None, "MLB", day, 1, "SMB", None, "a"), (None, "MLB", day, 1, "SMB", "", "a"), (None, None, None, 1, None, None, None),
        (None, None, None, 1, None, None, None), (2, None, day, 1, "LM", "LM1", "b"), (2, None, day, 1, "LM", "lm1", "b"), (2, "MLA", day, 1, "LM", "LM1", "b"),
    ]
    segments = spark.createDataFrame(given, "seller_id long, site string, snapshot_date date, active_flag int, segment string, sub_segment string, volume_band string")

    def write(df, *args, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write_dataset(df, *args, **options)

    monkeypatch.setattr(ingest, "write_dataset", write)
    got = rows(ingest.ingest_seller_segments(Tables.of(spark, seller_segments=segments), out))
    versions = Counter(r[:3] for r in set(given))
    assert got == sorted(((*r, versions[r[:3]] > 1) for r in set(given)), key=repr)
    assert rows(spark.read.parquet(os.path.join(out, "segment_conflicts"))) == sorted((k for k, n in versions.items() if n > 1), key=repr)
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
