"""Runnable jobs: each takes a Spark session and the folder of raw tables.

The folder holds one Parquet dataset per raw table (``contacts.parquet``,
``service_orders.parquet``, ...). Each job builds the analysis's lazy plan
and returns the result DataFrame; persisting jobs also write their tables
under the session's shared folder and return what they read back.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollscope.config import DEFAULTS, Params
from rollscope.plans import attribution, buffers, distinct, funnels, history, ingest, models, quality, report, sellers, signals, supply, trends, volume
from rollscope.session import job_folder
from rollscope.sources.tables import Tables
from rollscope.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def _on_tables(fn: Callable[[Tables, Params], DataFrame]) -> Job:
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, p: Params = DEFAULTS) -> DataFrame:
        return fn(Tables.parquet(spark, root), p)

    return run


def _on_scorecard(fn: Callable[[DataFrame, Params], DataFrame]) -> Job:
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, p: Params = DEFAULTS) -> DataFrame:
        return fn(report.segment_scorecard(Tables.parquet(spark, root), p), p)

    return run


def _on_costs(fn: Callable[[DataFrame, Params], DataFrame]) -> Job:
    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, p: Params = DEFAULTS) -> DataFrame:
        return fn(report.merged_emergency_cost(Tables.parquet(spark, root), p), p)

    return run


def _writing(fn: Callable[[Tables, str, Params], DataFrame]) -> Job:
    """A job that writes under a fresh folder of the shared root and returns what it read back."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, p: Params = DEFAULTS) -> DataFrame:
        return fn(Tables.parquet(spark, root), job_folder(spark, fn.__name__), p)

    return run


# Funnels.
monthly_funnel = _on_tables(funnels.monthly_funnel)
seller_outcomes = _on_tables(funnels.seller_outcomes)
delivery_funnel = _on_tables(funnels.delivery_funnel)
conversion_funnel = _on_tables(funnels.conversion_funnel)
site_month_funnel = _on_tables(funnels.site_month_funnel)
seller_contact_summary = _on_tables(funnels.seller_contact_summary)
repeat_blocked_sellers = _on_tables(funnels.repeat_blocked_sellers)
hourly_conversion = _on_tables(funnels.hourly_conversion)
weekday_conversion = _on_tables(funnels.weekday_conversion)
unknown_seller_contacts = _on_tables(funnels.unknown_seller_contacts)
same_day_pairs = _on_tables(funnels.same_day_pairs)
contact_outcomes = _on_tables(funnels.contact_outcomes)
order_attribution = _on_tables(funnels.order_attribution)
next_day_orders = _on_tables(funnels.next_day_orders)
contact_order_reconciliation = _on_tables(funnels.contact_order_reconciliation)
outcome_counts_by_tier = _on_tables(funnels.outcome_counts_by_tier)
sampled_funnel_estimate = _on_tables(funnels.sampled_funnel_estimate)
approx_contacting_sellers = _on_tables(funnels.approx_contacting_sellers)
daily_funnel = _on_tables(funnels.daily_funnel)
tier_at_chat = _on_tables(funnels.tier_at_chat)
order_lead_time = _on_tables(funnels.order_lead_time)
seller_contact_frequency = _on_tables(funnels.seller_contact_frequency)

# Orders, shipments, stock and emergency cost.
portal_delivery_rate = _on_tables(supply.portal_delivery_rate)
stock_at_order = _on_tables(supply.stock_at_order)
stock_at_emergency = _on_tables(supply.stock_at_emergency)
shipment_lead_time = _on_tables(supply.shipment_lead_time)
emergency_after_blocked_chat = _on_tables(supply.emergency_after_blocked_chat)
reading_delay = _on_tables(supply.reading_delay)
stock_histogram = _on_tables(supply.stock_histogram)
approx_stock_quantiles = _on_tables(supply.approx_stock_quantiles)
emergency_cost = _on_tables(supply.emergency_cost)
emergency_cost_monthly = _on_tables(supply.emergency_cost_monthly)
emergency_cost_by_site = _on_tables(supply.emergency_cost_by_site)
emergency_repeat_sellers = _on_tables(supply.emergency_repeat_sellers)
delivery_by_channel = _on_tables(supply.delivery_by_channel)
delivery_status_summary = _on_tables(supply.delivery_status_summary)
orders_without_shipment = _on_tables(supply.orders_without_shipment)
orphan_shipments = _on_tables(supply.orphan_shipments)
order_channel_mix = _on_tables(supply.order_channel_mix)

# Payment volume and the no-order cohort.
cohort_volume_impact = _on_tables(volume.cohort_volume_impact)
cohort_impact_table = _on_tables(volume.cohort_impact_table)
cohort_change_badges = _on_tables(volume.cohort_change_badges)
cohort_volume_all_months = _on_tables(volume.cohort_volume_all_months)
volume_change_distribution = _on_tables(volume.volume_change_distribution)
cohort_vs_converted_volume = _on_tables(volume.cohort_vs_converted_volume)
seller_monthly_volume = _on_tables(volume.seller_monthly_volume)
tier_monthly_volume = _on_tables(volume.tier_monthly_volume)
top_sellers_by_volume = _on_tables(volume.top_sellers_by_volume)
approx_volume_quantiles = _on_tables(volume.approx_volume_quantiles)

# Paper that sellers keep.
emergency_reorder_interval = _on_tables(buffers.emergency_reorder_interval)
conversion_by_stock_band = _on_tables(buffers.conversion_by_stock_band)

# Sellers over time.
seller_profile = _writing(history.write_seller_profile)
supply_episodes = _on_tables(sellers.supply_episodes)
stock_runout_forecast = _on_tables(sellers.stock_runout_forecast)
volume_around_chat = _on_tables(sellers.volume_around_chat)
matched_cohort_impact = _on_tables(sellers.matched_cohort_impact)

# The report.
volume_band_counts = _on_tables(report.volume_band_counts)
modal_volume_band = _on_tables(report.modal_volume_band)
segment_scorecard = _on_tables(report.segment_scorecard)
scorecard_without_big_sellers = _on_tables(report.scorecard_without_big_sellers)
scorecard_totals = _on_tables(report.segment_scorecard_totals)
headline_kpis = _on_tables(report.segment_headline_kpis)
conversion_badges = _on_tables(report.conversion_badges)
monthly_scorecard = _on_tables(report.monthly_scorecard)
channel_eligibility = _on_scorecard(report.channel_eligibility)
cost_projection = _on_costs(report.cost_projection)
cost_share = _on_costs(report.cost_share)
blocking_savings = _on_costs(report.blocking_savings)
policy_scenarios = _on_costs(report.policy_scenarios)
policy_savings_by_tier = _on_costs(report.policy_savings_by_tier)

# Data quality and snapshot movements.
duplicate_rows_report = _on_tables(quality.duplicate_rows_report)
invalid_seller_refs = _on_tables(quality.invalid_seller_refs)
snapshot_conflicts = _on_tables(quality.snapshot_conflicts)
tier_migrations = _on_tables(quality.tier_migrations)

# Ingest.
ingest_contacts = _writing(ingest.ingest_contacts)
ingest_service_orders = _writing(ingest.ingest_service_orders)
ingest_seller_segments = _writing(ingest.ingest_seller_segments)
ingest_stock_readings = _writing(ingest.ingest_stock_readings)
ingest_payments = _writing(ingest.ingest_payments)

# Keyed and incremental tables, and the published report.
shipment_current_status = _writing(history.shipment_current_status)
contacts_upsert = _writing(history.contacts_upsert)
segment_history = _writing(history.write_segment_history)
daily_partition_refresh = _writing(history.daily_partition_refresh)
publish_report = _writing(history.publish_report)


def _streaming(fn: Callable[..., DataFrame]) -> Job:
    """A streaming job run over everything available, with state in its shared folder."""

    @functools.wraps(fn)
    def run(spark: SparkSession, root: str, p: Params = DEFAULTS) -> DataFrame:
        return fn(spark, root, job_folder(spark, fn.__name__), p)

    return run


# Streams.
stream_contact_dedup = _streaming(streams.stream_contact_dedup)
stream_daily_conversion = _streaming(streams.stream_daily_conversion)
stream_monthly_volume = _streaming(streams.stream_monthly_volume)
stream_emergency_orders = _streaming(streams.stream_emergency_orders)
stream_late_arrivals = _streaming(streams.stream_late_arrivals)
stream_hourly_contacts = _streaming(streams.stream_hourly_contacts)
stream_shipment_status = _streaming(streams.stream_shipment_status)
unanswered_chat_alerts = _streaming(streams.unanswered_chat_alerts)

# Models.
conversion_propensity_model = _on_tables(models.conversion_propensity_model)
volume_drop_model = _on_tables(models.volume_drop_model)
emergency_demand_forecast = _on_tables(models.emergency_demand_forecast)

# Chats matched to single orders, waiting times and distinct counts.
one_to_one_attribution = _writing(attribution.one_to_one_attribution)
time_to_order_curve = _on_tables(attribution.time_to_order_curve)
distinct_cube = _on_tables(distinct.distinct_cube)
seller_sketch_table = _writing(distinct.seller_sketch_table)
cohort_change_interval = _on_tables(volume.cohort_change_interval)

# Shifts and forecasts of payment volume, and signs of failing chats.
volume_change_points = _on_tables(trends.volume_change_points)
seller_volume_forecast = _on_tables(trends.seller_volume_forecast)
unusual_days = _on_tables(signals.unusual_days)
subject_terms_by_outcome = _on_tables(signals.subject_terms_by_outcome)
