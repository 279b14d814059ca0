"""Aggregation helpers that stay exact and partial-aggregation friendly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def stage_counts(df: DataFrame, by: list[str], stages: tuple[str, ...], id_col: str = "contact_id") -> DataFrame:
    """Distinct ids per group, and distinct ids meeting each boolean stage.

    Two levels instead of several ``count(distinct)``: first one row per group
    and id with ``max`` of each stage (map-side combined), then plain counts.
    This avoids the row-multiplying ``Expand`` of multiple distinct aggregates.
    The first column is named ``contacts``; each stage keeps its name.
    """
    keyed = df.filter(F.col(id_col).isNotNull())
    if stages:
        per_id = keyed.groupBy(*by, id_col).agg(*[F.max(s).alias(s) for s in stages])
    else:
        per_id = keyed.select(*by, id_col).distinct()
    return per_id.groupBy(*by).agg(
        F.count(F.lit(1)).alias("contacts"), *[F.count_if(F.col(s)).cast("bigint").alias(s) for s in stages]
    )


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    spread_col: str | None = None,
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows per group in ``order``, ranked 1..k.

    A window over a whole group would send every row of a large group to one
    task. Rows are first ranked inside ``spread`` hash slices of the group (by
    ``spread_col``), only each slice's first ``k`` survive, and the final rank
    runs over at most ``spread * k`` rows per group.
    """
    if spread_col is not None:
        slice_col = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread))
        df = (
            df.withColumn("_slice", slice_col)
            .withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order)))
            .filter(F.col("_local") <= k)
            .drop("_local", "_slice")
        )
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
