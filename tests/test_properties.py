"""Invariants that hold on any input tables."""

import os

import pytest
from pyspark.sql import DataFrame

from rollscope.plans import funnels, report
from rollscope.sources.tables import Tables

NAMES = ("contacts", "service_orders", "seller_segments", "shipments", "stock_readings", "payments")


@pytest.fixture(scope="module")
def base(spark, data_dir):
    return Tables.parquet(spark, os.path.join(data_dir, "odd"))


def sorted_rows(df: DataFrame):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_funnel_stages_are_nested(base):
    for r in funnels.delivery_funnel(base).collect():
        assert r.delivered <= r.converted <= r.contacts


def test_duplicated_rows_change_no_distinct_count(spark, base):
    doubled = Tables.of(spark, **{n: base.get(n).unionByName(base.get(n)) for n in NAMES})
    assert sorted_rows(funnels.delivery_funnel(doubled)) == sorted_rows(funnels.delivery_funnel(base))
    assert sorted_rows(funnels.seller_outcomes(doubled)) == sorted_rows(funnels.seller_outcomes(base))


def test_partitioning_changes_nothing(spark, base):
    shuffled = Tables.of(spark, **{n: base.get(n).repartition(7) for n in NAMES})
    assert sorted_rows(report.segment_scorecard(shuffled)) == sorted_rows(report.segment_scorecard(base))


def test_empty_inputs_give_empty_funnels(spark, base):
    empty = Tables.of(spark, **{n: base.get(n).limit(0) for n in NAMES})
    assert funnels.conversion_funnel(empty).count() == 0
    assert report.scorecard_totals(report.segment_scorecard(empty)).count() == 0
