"""Scans of the raw tables.

A scan reads Parquet (a file or a folder of files) or a catalog table, checks
the declared columns and their types, and returns a lazy DataFrame. It selects
nothing itself: later projections prune the Parquet read schema and filters
reach the scan as pushed predicates.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rollscope.sources.schemas import REQUIRED, SCHEMAS, compatible


class SchemaError(ValueError):
    """Raised when a source lacks a declared column or has the wrong type."""


def check_schema(df: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Raise :class:`SchemaError` unless ``df`` has ``table``'s declared columns."""
    declared = SCHEMAS[table]
    wanted = REQUIRED[table] if columns is None else columns
    actual = {f.name: f.dataType for f in df.schema.fields}
    for name in wanted:
        if name not in actual:
            raise SchemaError(f"{table}: missing column {name!r}")
        if not compatible(declared[name].dataType, actual[name]):
            raise SchemaError(
                f"{table}.{name}: expected {declared[name].dataType.simpleString()}, "
                f"found {actual[name].simpleString()}"
            )
    return df


def read_source(spark: SparkSession, src: str, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read one raw table from a path or catalog name and check its schema."""
    if "/" in src or src.endswith(".parquet"):
        df = spark.read.parquet(src)
    else:
        df = spark.read.table(src)
    return check_schema(df, table, columns)


def table_path(root: str, table: str) -> str:
    """Location of ``table`` under a folder holding one Parquet dataset per table."""
    return os.path.join(root, f"{table}.parquet")


def scan_contacts(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "contacts")


def scan_service_orders(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "service_orders")


def scan_seller_segments(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "seller_segments")


def scan_shipments(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "shipments")


def scan_stock_readings(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "stock_readings")


def scan_payments(spark: SparkSession, src: str) -> DataFrame:
    return read_source(spark, src, "payments")


@dataclass
class Tables:
    """The bundle of raw tables an analysis reads, loaded on first use."""

    spark: SparkSession
    frames: dict[str, DataFrame] = field(default_factory=dict)
    root: str | None = None

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> "Tables":
        """Tables stored as ``<root>/<name>.parquet``."""
        return cls(spark=spark, root=root)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """Tables given directly as DataFrames (each checked on first use)."""
        return cls(spark=spark, frames=dict(frames))

    def get(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given")
            self.frames[name] = read_source(self.spark, table_path(self.root, name), name)
        else:
            check_schema(self.frames[name], name)
        return self.frames[name]

    @property
    def contacts(self) -> DataFrame:
        return self.get("contacts")

    @property
    def service_orders(self) -> DataFrame:
        return self.get("service_orders")

    @property
    def seller_segments(self) -> DataFrame:
        return self.get("seller_segments")

    @property
    def shipments(self) -> DataFrame:
        return self.get("shipments")

    @property
    def stock_readings(self) -> DataFrame:
        return self.get("stock_readings")

    @property
    def payments(self) -> DataFrame:
        return self.get("payments")

    @property
    def stock_levels(self) -> DataFrame:
        return self.get("stock_levels")
