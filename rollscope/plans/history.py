"""Incremental and keyed jobs: chat upserts, segment history, day-partition refresh, report publishing."""

from __future__ import annotations

import json
import os
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.functions.exprs import calendar_day, ts_bound
from rollscope.plans import report, volume
from rollscope.plans.funnels import daily_funnel
from rollscope.plans.sellers import seller_profile
from rollscope.plans.supply import latest_statuses, status_summary
from rollscope.sources.sinks import BATCH_COL, read_batches, read_dataset, read_keyed, read_marker, write_batch, write_dataset, write_marker
from rollscope.sources.tables import Tables

CONTACT_COLUMNS = ["contact_id", "seller_id", "site", "created_ts", "flavor", "topic", "subject", "loaded_ts"]


def batch_days(contacts: DataFrame) -> list[date]:
    """Calendar days of ``loaded_ts`` present, in order (a short list: one entry per day)."""
    return [r[0] for r in contacts.filter(F.col("loaded_ts").isNotNull()).select(calendar_day("loaded_ts").alias("d")).distinct().orderBy("d").collect()]


UNDATED_BATCH = 2**40  # after the batch of any load day


def contacts_upsert(
    t: Tables,
    out: str,
    p: Params = DEFAULTS,
    until: date | None = None,
    batches_per_commit: int | None = None,
) -> DataFrame:
    """Merge chat batches (one per load day) into a keyed chat table, resumably.

    Each batch is stored as its own ``_batch`` partition and the table's
    current view keeps every chat id's row from its earliest batch (earliest
    load time inside it): a chat already present stays unchanged, a new one is
    inserted, and rewriting a batch changes nothing. Because the view resolves
    keys by batch, several pending batches can be committed in one write
    (``batches_per_commit``, default all). The last committed batch is recorded
    after each commit. A later run applies that load day again, since more of its
    chats may have arrived, and goes on from there; ``until`` stops after that
    load day. Chats without a load time come after all others, in a batch that every full run
    writes anew.
    """
    spark = t.spark
    contacts = t.contacts.filter(F.col("contact_id").isNotNull())
    table = os.path.join(out, "contacts")
    progress = os.path.join(out, "_progress")
    done = read_marker(spark, progress)
    pending = [
        d
        for d in batch_days(contacts)
        if (done is None or d.isoformat() >= done) and (until is None or d <= until)
    ]
    step = batches_per_commit or max(len(pending), 1)
    for i in range(0, len(pending), step):
        group = pending[i : i + step]
        day = calendar_day("loaded_ts")
        rows = contacts.filter((day >= F.lit(group[0])) & (day <= F.lit(group[-1])))
        rows = rows.withColumn("_day", F.unix_date(day).cast("long")).select(*CONTACT_COLUMNS, "_day")
        write_batch(rows, table, batch_from="_day")
        write_marker(spark, progress, group[-1].isoformat())
    columns = contacts.select(*CONTACT_COLUMNS)
    undated = columns.filter(F.col("loaded_ts").isNull())
    if until is None and not undated.isEmpty():
        write_batch(undated, table, UNDATED_BATCH)
    return read_keyed(spark, table, ["contact_id"], columns.schema, keep="first", order=["loaded_ts"]).select(*CONTACT_COLUMNS)


def shipment_current_status(t: Tables, out: str, p: Params = DEFAULTS, batch: int = 0) -> DataFrame:
    """Merge the shipment rows of ``t`` into a table of current statuses, and return it.

    The table keeps one row per shipment and batch. A later batch changes a
    shipment's status only by a newer one; applying a batch number again replaces
    what it brought before.
    """
    table = os.path.join(out, "shipment_status")
    summary = status_summary(t.get("shipments"))
    write_batch(summary, table, batch)
    batches = t.spark.read.schema(summary.schema).parquet(table)
    merged = batches.groupBy("shipping_number").agg(F.max("latest").alias("latest"), F.sum("status_rows").alias("status_rows"))
    return latest_statuses(merged, p)


def _resolved_snapshots(segments: DataFrame) -> DataFrame:
    """One row per (seller, site, date); conflicts resolved to the smallest row, NULL after any value."""
    attrs = ["sub_segment", "segment", "volume_band", "active_flag"]
    parts = []
    for a in attrs:
        parts += [F.col(a).isNull().alias(f"_{a}_null"), F.col(a)]
    best = F.min(F.struct(*parts))
    return segments.groupBy("seller_id", "site", "snapshot_date").agg(best.alias("_b")).select(
        "seller_id", "site", "snapshot_date", *[F.col(f"_b.{a}").alias(a) for a in attrs]
    )


def segment_history(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """Validity intervals per seller and site from the dated snapshots.

    Consecutive snapshot dates with equal flag, segment, tier and band form one
    interval; it is valid until the next date present (NULL for the last one).
    The window runs per seller and site over one row per snapshot date, so its
    size is bounded by the number of snapshots.
    """
    snaps = _resolved_snapshots(t.seller_segments)
    key = ["seller_id", "site"]
    attrs = ["active_flag", "segment", "sub_segment", "volume_band"]
    w = Window.partitionBy(*key).orderBy("snapshot_date")
    same = None
    for a in attrs:
        eq = F.lag(a).over(w).eqNullSafe(F.col(a))
        same = eq if same is None else (same & eq)
    starts = F.when(F.lag("snapshot_date").over(w).isNull() | ~same, 1).otherwise(0)
    runs = (
        snaps.withColumn("_start", starts)
        .withColumn("_next", F.lead("snapshot_date").over(w))
        .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return runs.groupBy(*key, "_run").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("_next", "snapshot_date").alias("valid_to"),
        *[F.first(a).alias(a) for a in attrs],
        F.count(F.lit(1)).alias("snapshots"),
    ).select("seller_id", "site", "valid_from", "valid_to", *attrs, "snapshots")


def write_segment_history(t: Tables, out: str, p: Params = DEFAULTS) -> DataFrame:
    """Merge the history into a table keyed by seller, site and interval start.

    The history is recomputed from all snapshots and written as a new batch. The
    current view is that batch alone: a snapshot that arrives late can split or
    join intervals, and those that no longer exist must go.
    """
    table = os.path.join(out, "segment_history")
    last = read_marker(t.spark, os.path.join(out, "_history_batch"))
    batch = int(last) + 1 if last is not None else 0
    history = segment_history(t, p)
    write_batch(history, table, batch)
    write_marker(t.spark, os.path.join(out, "_history_batch"), str(batch))
    return read_batches(t.spark, table, history.schema).filter(F.col(BATCH_COL) == F.lit(batch)).select(
        "seller_id", "site", "valid_from", "valid_to", "active_flag", "segment", "sub_segment", "volume_band", "snapshots"
    )


def day_digests(t: Tables, p: Params) -> dict[str, str]:
    """A digest of the chats and orders of each calendar day from the period start.

    It counts the rows and sums their hashes, so it changes when a row arrives
    late, whichever table it is in. One short text per day reaches Spark's driver.
    """
    chats = t.contacts.select(calendar_day("created_ts").alias("day"), F.xxhash64("contact_id", "seller_id", "site", "topic", "created_ts").alias("hash"))
    orders = t.service_orders.select(
        calendar_day("requested_ts").alias("day"),
        F.xxhash64("order_id", "seller_ref", "site", "requested_ts", "flow_type", "call_center", "channel").alias("hash"),
    )
    sums = (
        chats.unionByName(orders).filter(F.col("day") >= F.lit(p.start))
        .groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("hash").cast("decimal(20,0)")).alias("total"))
    )
    return {r["day"].isoformat(): f"{r['n']}:{r['total']}" for r in sums.collect()}


def daily_partition_refresh(
    t: Tables,
    out: str,
    p: Params = DEFAULTS,
    until: datetime | None = None,
    days_per_commit: int | None = None,
) -> DataFrame:
    """Keep a day-partitioned table of daily chats and conversions current.

    Every run compares each day's chats and orders (see :func:`day_digests`) with
    those the table was built from, recomputes the days that differ and overwrites
    only their partitions. Digests are recorded after each commit of
    ``days_per_commit`` days (default all), so a stopped run goes on with the days
    it had not finished. ``until`` leaves out chats loaded later.
    """
    spark = t.spark
    table = os.path.join(out, "daily_funnel")
    mark = os.path.join(out, "_day_digests")
    contacts = t.contacts
    if until is not None:
        contacts = contacts.filter(F.col("loaded_ts") <= ts_bound(contacts, "loaded_ts", until))
    visible = Tables.of(spark, **{**{n: t.get(n) for n in ("service_orders", "seller_segments")}, "contacts": contacts})
    known = json.loads(read_marker(spark, mark) or "{}")
    digests = day_digests(visible, p)
    changed = sorted(d for d in digests if digests[d] != known.get(d))
    step = days_per_commit or max(len(changed), 1)
    for i in range(0, len(changed), step):
        group = changed[i : i + step]
        days = spark.createDataFrame([(date.fromisoformat(d),) for d in group], "day date")
        write_dataset(daily_funnel(visible, p, days), table, partition_by=["day"], only_written_partitions=True)
        known |= {d: digests[d] for d in group}
        write_marker(spark, mark, json.dumps(known))
    columns = "day date, sub_segment string, contacts bigint, converted bigint"
    if not known:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(table).select("day", "sub_segment", "contacts", "converted")


def write_seller_profile(t: Tables, out: str, p: Params = DEFAULTS) -> DataFrame:
    """Write the seller profiles as a table, replacing that of an earlier run, and read it back."""
    table = os.path.join(out, "seller_profile")
    profile = seller_profile(t, p)
    write_dataset(profile, table)
    return t.spark.read.schema(profile.schema).parquet(table)


REPORT_DATASETS = ("scorecard_totals", "headline_kpis", "cost_projection", "blocking_savings", "cohort_impact_table")


def publish_report(t: Tables, out: str, p: Params = DEFAULTS, fmt: str = "parquet") -> DataFrame:
    """Write each report dataset to its own folder, read it back and check its row count.

    Each dataset is persisted while it is written and counted, so it is
    computed once; the small scorecard is persisted for the whole run and
    feeds four datasets (its per-tier emergency cost is the cost input of
    the projection and the savings). A rerun overwrites the folders.
    """
    spark = t.spark
    scorecard = report.segment_scorecard(t, p).persist()
    costs = scorecard.select("sub_segment", "emergency_orders", "emergency_cost_usd")
    datasets = {
        "scorecard_totals": report.scorecard_totals(scorecard),
        "headline_kpis": report.headline_kpis(scorecard, p),
        "cost_projection": report.cost_projection(costs, p),
        "blocking_savings": report.blocking_savings(costs, p),
        "cohort_impact_table": volume.cohort_impact_table(t, p),
    }
    written = []
    try:
        for name in REPORT_DATASETS:
            df = datasets[name].persist()
            path = os.path.join(out, name)
            write_dataset(df, path, fmt)
            n_query = df.count()
            back = read_dataset(spark, path, fmt, schema=df.schema if fmt == "csv" else None)
            n_back = back.count()
            df.unpersist()
            if n_back != n_query:
                raise RuntimeError(f"{name}: wrote {n_query} rows, read back {n_back}")
            written.append((name, n_back))
    finally:
        scorecard.unpersist()
    return spark.createDataFrame(written, "dataset string, rows bigint")
