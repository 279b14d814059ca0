"""Incremental jobs: staged runs, replays and restarts give the same tables as one full run."""

import os
import tempfile
from datetime import date, datetime

import pytest

from rollscope.plans import funnels, history, ingest
from rollscope.sources.tables import Tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def t(spark, root):
    return Tables.parquet(spark, root)


def fresh():
    return tempfile.mkdtemp(prefix="rollscope-test-")


def test_day_refresh_matches_full_build(t):
    out = fresh()
    staged = history.daily_partition_refresh(t, out, until=datetime(2026, 5, 1))
    assert staged.count() > 0
    refreshed = history.daily_partition_refresh(t, out)
    assert rows(refreshed) == rows(funnels.daily_funnel(t))


def test_upsert_resumes_and_replays_without_change(spark, t):
    out = fresh()
    history.contacts_upsert(t, out, until=date(2026, 4, 15), batches_per_commit=20)
    final = rows(history.contacts_upsert(t, out))
    again = rows(history.contacts_upsert(t, out))
    expected = rows(ingest.ingest_contacts(t, fresh()).drop("created_day"))
    assert final == again == expected


def test_segment_history_merge_is_idempotent(t):
    out = fresh()
    a = rows(history.write_segment_history(t, out))
    b = rows(history.write_segment_history(t, out))
    assert a == b == rows(history.segment_history(t))


def test_publish_report_writes_each_dataset_and_rerun_replaces(spark, t):
    from rollscope.plans import report, volume

    out = fresh()
    first = {r.dataset: r.rows for r in history.publish_report(t, out).collect()}
    again = {r.dataset: r.rows for r in history.publish_report(t, out).collect()}
    assert first == again
    scorecard = report.segment_scorecard(t)
    expected = {
        "scorecard_totals": report.scorecard_totals(scorecard),
        "headline_kpis": report.headline_kpis(scorecard),
        "cost_projection": report.cost_projection(report.merged_emergency_cost(t)),
        "blocking_savings": report.blocking_savings(report.merged_emergency_cost(t)),
        "cohort_impact_table": volume.cohort_impact_table(t),
    }
    assert set(first) == set(expected)
    for name, df in expected.items():
        back = spark.read.parquet(os.path.join(out, name))
        assert back.columns == df.columns
        assert rows(back) == rows(df), name
        assert first[name] == len(rows(df))


def test_day_refresh_keeps_untouched_days_under_static_default(spark, t):
    # The refresh must replace only the days it recomputed even when the
    # session's default overwrite mode would replace the whole table.
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "static")
    try:
        out = fresh()
        history.daily_partition_refresh(t, out, until=datetime(2026, 5, 1))
        refreshed = history.daily_partition_refresh(t, out)
        assert rows(refreshed) == rows(funnels.daily_funnel(t))
    finally:
        spark.conf.set(key, before)


def test_partitioned_ingest_writes_few_files_per_folder(spark, t):
    # Rows of one day are rebalanced into few tasks before the write, so a day
    # folder holds a file or two, not one per upstream task.
    # Without merging of small partitions every upstream task holds many days.
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set(coalesce, "false")
    try:
        out = fresh()
        ingest.ingest_contacts(t, out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
        spark.conf.set(coalesce, "true")
    folders = [d for d in os.listdir(os.path.join(out, "contacts")) if d.startswith("created_day=")]
    assert folders
    for d in folders:
        files = [f for f in os.listdir(os.path.join(out, "contacts", d)) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 2, d
