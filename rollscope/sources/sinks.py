"""Dataset sinks: Parquet or CSV folders written whole, and read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType


def write_dataset(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    only_written_partitions: bool = False,
) -> None:
    """Write ``df`` to ``path``, replacing what a previous run wrote there.

    By default the whole dataset is replaced. With ``only_written_partitions``
    only the partitions present in ``df`` are replaced and the others are
    kept, whatever the session's default overwrite mode.

    A partitioned write is first rebalanced on the partition columns: rows of
    one value go to few tasks, so each folder gets a few files rather than one
    per upstream task, and adaptive execution splits a very large value over
    several tasks and merges small ones. Rows are then sorted by the partition
    columns inside each task, so a task keeps one output file open at a time.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by)
    mode = "dynamic" if only_written_partitions else "static"
    w = df.write.mode("overwrite").option("partitionOverwriteMode", mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    r = spark.read.format(fmt)
    if fmt == "csv":
        r = r.option("header", "true")
        r = r.schema(schema) if schema is not None else r.option("inferSchema", "true")
    return r.load(path)


def dataset_path(root: str, *parts: str) -> str:
    return os.path.join(root, *parts)


BATCH_COL = "_batch"


def write_batch(
    df: DataFrame,
    path: str,
    batch: int | None = None,
    partition_by: list[str] | None = None,
    batch_from: str | None = None,
    sort_by: list[str] | None = None,
) -> None:
    """Write batches of a keyed table, each as its own ``_batch=<n>`` partition.

    The batch number is ``batch`` for the whole frame, or the value of column
    ``batch_from`` per row (several batches in one commit). Rewriting a batch
    replaces only its partition (dynamic overwrite), so applying a batch twice
    leaves the table as it was. ``sort_by`` orders rows inside each file after
    the partition columns, so Parquet statistics can skip row groups.
    """
    from pyspark.sql import functions as F

    if batch_from is not None:
        df = df.withColumnRenamed(batch_from, BATCH_COL)
    else:
        df = df.withColumn(BATCH_COL, F.lit(int(batch)).cast("long"))
    parts = [BATCH_COL, *(partition_by or [])]
    if partition_by:
        # As in write_dataset: few files per folder, large values split.
        df = df.hint("rebalance", *parts)
    (
        df.sortWithinPartitions(*parts, *(sort_by or []))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a batch-partitioned table with their batch; none if no batch with rows was written yet."""
    whole = StructType([*schema, StructField(BATCH_COL, LongType())])
    return spark.createDataFrame([], whole) if file_status(spark, path) is None else spark.read.schema(whole).parquet(path)


def read_keyed(
    spark: SparkSession, path: str, keys: list[str], schema: StructType, *, keep: str = "last", order: list[str] | None = None
) -> DataFrame:
    """Current rows of a batch-partitioned keyed table with the columns in ``schema``: one row per key.

    ``keep="last"`` takes a key's row from its latest batch (upsert);
    ``keep="first"`` from its earliest (insert if absent). ``order`` breaks ties
    inside a batch. One partial-aggregated ``max``/``min`` of a struct per key.
    """
    from pyspark.sql import functions as F

    raw = read_batches(spark, path, schema)
    rest = [c for c in raw.columns if c not in keys and c != BATCH_COL]
    lead = [BATCH_COL, *(order or [])]
    pick = F.max if keep == "last" else F.min
    s = F.struct(*lead, *[c for c in rest if c not in lead])
    return raw.groupBy(*keys).agg(pick(s).alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest])


def file_status(spark: SparkSession, path: str):
    """Hadoop's status of ``path`` on whatever file system holds it, or None if nothing is there."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(target) if fs.exists(target) else None


MARKER = "position bigint, value string"


def write_marker(spark: SparkSession, path: str, value: str) -> None:
    """Record a small progress value at ``path``.

    Each value is added as a row after the earlier ones, so a stop in the
    middle of a write leaves the last value in place.
    """
    position = 0 if file_status(spark, path) is None else spark.read.schema(MARKER).parquet(path).count()
    spark.createDataFrame([(position, value)], MARKER).coalesce(1).write.mode("append").parquet(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The value last recorded by :func:`write_marker`; None only if ``path`` does not exist or has no value."""
    if file_status(spark, path) is None:
        return None
    last = spark.read.schema(MARKER).parquet(path).orderBy("position", ascending=False).first()
    return last["value"] if last else None
