"""Stateful jobs and models on empty tables, on a single site and on chats without a load time."""

import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from rollscope import jobs
from rollscope.plans import history
from rollscope.sources.tables import Tables
from tests.test_attribution import DAY, tables

RAW = ("contacts", "service_orders", "seller_segments", "shipments", "stock_readings", "payments")
STATEFUL = [n for n in dir(jobs) if n.startswith("stream_")] + [
    "unanswered_chat_alerts", "segment_history", "contacts_upsert", "daily_partition_refresh", "shipment_current_status", "one_to_one_attribution",
    "seller_sketch_table", "distinct_cube", "time_to_order_curve", "conversion_propensity_model", "volume_drop_model",
]


@pytest.fixture(scope="module")
def empty(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="rollscope-test-")
    for name in RAW:
        spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet")).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", STATEFUL)
def test_empty_tables_give_no_rows(spark, empty, name):
    assert getattr(jobs, name)(spark, empty).count() == 0


def test_models_learn_from_one_site(spark, data_dir):
    t = Tables.parquet(spark, os.path.join(data_dir, "sf0.01"))
    one = Tables.of(spark, **{n: t.get(n).where("site = 'MLB'") if "site" in t.get(n).columns else t.get(n) for n in RAW})
    for model in (jobs.models.conversion_propensity_model, jobs.models.volume_drop_model):
        scored = model(one)
        assert scored.count() > 0 and scored.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").count() == 0


def test_chats_without_a_load_time_are_kept(spark, tmp_path):
    t = tables(spark, [(1, 7, 0), (2, 7, 5), (3, 7, 9)], [])
    undated = Tables.of(spark, contacts=t.contacts.withColumn("loaded_ts", F.when(F.col("contact_id") < 3, F.col("loaded_ts"))).union(t.contacts.where("contact_id = 2").withColumn("loaded_ts", F.lit(None).cast("timestamp_ntz"))))
    for _ in range(2):
        got = history.contacts_upsert(undated, str(tmp_path)).collect()
        assert {r["contact_id"]: r["loaded_ts"] for r in got} == {1: DAY, 2: DAY + timedelta(minutes=5), 3: None} and len(got) == 3
