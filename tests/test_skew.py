"""Results stay exact when one seller holds a third of the chats and orders."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollscope import jobs
from tests.compare import RAW_TABLES, diff

HOT = 2990000001
QUERIES = (
    "conversion_funnel",
    "shipment_lead_time",
    "orders_without_shipment",
    "scorecard_totals",
    "stock_at_order",
    "emergency_cost",
    "order_lead_time",
    "seller_contact_frequency",
    "emergency_after_blocked_chat",
)


@pytest.fixture(scope="module")
def skewed_root(spark, data_dir):
    # Made up for the test: every third chat and order of the odd tables is
    # moved to one seller, so that seller's keys hold a third of the rows.
    src = os.path.join(data_dir, "odd")
    out = tempfile.mkdtemp(prefix="rollscope-skew-")
    for name in RAW_TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        if name == "contacts":
            df = df.withColumn(
                "seller_id", F.when(F.pmod("contact_id", F.lit(3)) == 0, F.lit(HOT)).otherwise(F.col("seller_id"))
            )
        elif name == "service_orders":
            df = df.withColumn(
                "seller_ref", F.when(F.pmod("order_id", F.lit(3)) == 0, F.lit(str(HOT))).otherwise(F.col("seller_ref"))
            )
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_hot_seller_delivery_funnel(spark, skewed_root):
    rows = jobs.delivery_funnel(spark, skewed_root).collect()
    assert all(r["delivered"] <= r["converted"] for r in rows) and any(r["delivered"] for r in rows)
    first = sorted((r["sub_segment"], r["contacts"], r["converted"]) for r in rows)
    assert first == sorted(map(tuple, jobs.conversion_funnel(spark, skewed_root).collect()))
