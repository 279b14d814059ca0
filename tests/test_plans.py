"""Physical plans: filters reach the scan, no cartesian products, no Python evaluation."""

import contextlib
import io
import os

import pytest

from rollscope import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "name",
    ["conversion_funnel", "delivery_funnel", "segment_scorecard", "cohort_impact_table", "stock_at_order",
     "portal_delivery_rate", "monthly_funnel", "policy_scenarios", "top_sellers_by_volume", "scorecard_totals",
     "order_lead_time", "seller_contact_frequency", "stock_at_emergency", "shipment_lead_time",
     "emergency_after_blocked_chat", "reading_delay", "approx_stock_quantiles"],
)
def test_no_cartesian_product_or_python(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_chat_filters_reach_the_scan(spark, root):
    text = plan_text(jobs.conversion_funnel(spark, root))
    assert "PushedFilters: [IsNotNull(flavor), IsNotNull(topic), IsNotNull(created_ts)" in text or (
        "EqualTo(topic,Coil shipping)" in text and "GreaterThanOrEqual(created_ts" in text
    )
    assert "EqualTo(flow_type,PAPER_ROLL)" in text


def test_payment_scan_reads_only_needed_columns(spark, root):
    text = plan_text(jobs.cohort_volume_impact(spark, root))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema") and "amount_usd" in line]
    assert schemas and all("payment_id" not in s for s in schemas)
