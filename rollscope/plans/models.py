"""Predictive jobs: chat conversion propensity, next-month volume drop, emergency demand forecast.

Training runs on Spark MLlib (distributed L-BFGS logistic regression), on
features built with DataFrame expressions. Rows are split into training and
held-out sets by a hash of their id, so the split is the same on every run
and every copy of a row falls on the same side. Features are computed once
and checkpointed before training reads them repeatedly.
"""

from __future__ import annotations

import warnings
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollscope.config import DEFAULTS, Params
from rollscope.operators.scopes import emergency_orders
from rollscope.plans.funnels import converted_contacts, tiered
from rollscope.plans.volume import no_order_cohort, paying_rows
from rollscope.session import shared_root
from rollscope.sources.tables import Tables


def holdout(col: str, share_pct: int = 20):
    """True for the rows of the held-out set: about ``share_pct`` percent, chosen by hash of ``col``."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(100)) < F.lit(share_pct)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once into the session's checkpoint folder, its lineage cut.

    Training passes over its rows many times (category indexing, every
    optimizer iteration, then scoring). Reading the written rows back keeps
    each pass from recomputing the joins behind them, and a lost executor
    re-reads files instead of replaying the whole lineage.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _scored(rows: DataFrame, categorical: list[str], numeric: list[str], most_passes: int) -> DataFrame:
    """``rows`` with ``probability``, the chance of ``label`` = 1 by a logistic regression on those not ``held_out``.

    Categorical columns are one-hot encoded; those with a single value say nothing and
    are left out. Warns if ``most_passes`` end before the model converges. Without a row to
    learn from, the probability is NULL.
    """
    train = rows.filter(~F.col("held_out"))
    values = train.agg(*(F.count_distinct(c).alias(c) for c in categorical), F.count(F.lit(1)).alias("_rows")).first()
    if not values["_rows"]:
        return rows.withColumn("probability", F.lit(None).cast("double"))
    told = [c for c in categorical if values[c] > 1]
    stages = [SQLTransformer(statement="SELECT *, 0D AS _none FROM __THIS__")]  # a model needs a column, if only this
    if told:
        # One indexer over all categorical columns counts their values in a single pass.
        stages.append(StringIndexer(inputCols=told, outputCols=[f"{c}_i" for c in told], handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in told], outputCols=[f"{c}_v" for c in told]))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in told] + numeric + ["_none"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=most_passes, regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    if model.stages[-1].summary.totalIterations >= most_passes:
        warnings.warn(f"the model had not converged after {most_passes} passes", stacklevel=2)
    return model.transform(rows).withColumn("probability", vector_to_array("probability")[1])


def propensity_features(t: Tables, p: Params = DEFAULTS) -> DataFrame:
    """One row per in-scope chat: site, merged tier, hour, weekday and whether it converted."""
    rows = tiered(converted_contacts(t, p), t, p, regroup=True)
    # Copies of a chat share its fields; min picks the same row on every run
    # (and on every recomputation), which first() does not promise.
    per_chat = rows.groupBy("contact_id").agg(
        F.min("site").alias("site"),
        F.min("sub_segment").alias("sub_segment"),
        F.min("created_ts").alias("created_ts"),
        F.max("converted").cast("double").alias("label"),
    )
    return per_chat.select(
        "contact_id",
        "site",
        "sub_segment",
        F.hour("created_ts").cast("string").alias("hour"),
        (F.weekday("created_ts") + 1).cast("string").alias("weekday"),
        "label",
    )


def conversion_propensity_model(t: Tables, p: Params = DEFAULTS, most_passes: int = 50) -> DataFrame:
    """Score every in-scope chat with its learned chance of converting.

    A logistic regression on one-hot site, tier, hour and weekday is fit on the
    training chats; ``held_out`` marks the chats kept out of training, on which
    its accuracy is measured. Training makes up to ``most_passes`` over the chats.
    """
    feats = materialized(propensity_features(t, p).withColumn("held_out", holdout("contact_id")))
    return _scored(feats, ["site", "sub_segment", "hour", "weekday"], [], most_passes).select(
        "contact_id",
        "site",
        "sub_segment",
        F.col("hour").cast("int").alias("hour"),
        F.col("weekday").cast("int").alias("weekday"),
        F.col("label").cast("boolean").alias("converted"),
        "probability",
        "held_out",
    )


def volume_drop_features(t: Tables, p: Params = DEFAULTS, fall_below: float = 0.9) -> DataFrame:
    """Per unconverted base-month seller and site: tier, prior and base month volume, next-month fall."""
    cohort = no_order_cohort(t, p, regroup=True)
    prior_start = date(p.base_start.year - (p.base_start.month == 1), (p.base_start.month - 2) % 12 + 1, 1)
    rows = paying_rows(t.payments, prior_start, p.next_end)
    ts = rows.schema["approved_ts"].dataType

    def at(d: date):
        return F.lit(d.isoformat()).cast(ts)

    per_seller = rows.groupBy("seller_id").agg(
        F.sum(F.when(F.col("approved_ts") < at(p.base_start), F.col("amount_usd"))).alias("prior_usd"),
        F.sum(F.when((F.col("approved_ts") >= at(p.base_start)) & (F.col("approved_ts") < at(p.next_start)), F.col("amount_usd"))).alias("base_usd"),
        F.sum(F.when(F.col("approved_ts") >= at(p.next_start), F.col("amount_usd"))).alias("next_usd"),
    )
    out = cohort.join(per_seller, "seller_id", "left")
    for c in ("prior_usd", "base_usd", "next_usd"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("double"))
    return (
        out.filter(F.col("base_usd") > 0)
        .withColumn("log_base", F.log1p("base_usd"))
        .withColumn("log_prior", F.log1p("prior_usd"))
        .withColumn("label", (F.col("next_usd") < F.col("base_usd") * F.lit(fall_below)).cast("double"))
    )


def volume_drop_model(t: Tables, p: Params = DEFAULTS, most_passes: int = 50) -> DataFrame:
    """Chance that an unconverted seller's volume falls next month, learned from tier, site and past volume.

    Sellers with base-month volume are scored; a fall is next-month volume
    below 90% of the base month. Trained on the sellers not ``held_out``, in up to ``most_passes``.
    """
    feats = materialized(volume_drop_features(t, p).withColumn("held_out", holdout("seller_id")))
    return _scored(feats, ["site", "sub_segment"], ["log_base", "log_prior"], most_passes).select(
        "seller_id",
        "site",
        "sub_segment",
        "prior_usd",
        "base_usd",
        "next_usd",
        F.col("label").cast("boolean").alias("fell"),
        "probability",
        "held_out",
    )


def daily_emergency_counts(t: Tables, p: Params = DEFAULTS, until: date | None = None) -> tuple[DataFrame, date | None]:
    """Distinct emergency agent orders per site and day over the observed period.

    Every calendar day from the period start to the last observed order day
    appears for every site with orders, with 0 on days without one. Returns the
    counts and the last observed day.
    """
    orders = emergency_orders(t.service_orders, p)
    if until is not None:
        orders = orders.filter(F.col("day") <= F.lit(until))
    last = orders.agg(F.max("day")).collect()[0][0]
    counts = orders.groupBy("site", "day").agg(F.count_distinct("order_id").alias("orders"))
    if last is None:
        return counts, None
    calendar = orders.select("site").distinct().select("site", F.explode(F.sequence(F.lit(p.start), F.lit(last))).alias("day"))
    daily = calendar.join(counts, ["site", "day"], "left").withColumn("orders", F.coalesce(F.col("orders"), F.lit(0)))
    return daily, last


def emergency_demand_forecast(t: Tables, p: Params = DEFAULTS, until: date | None = None) -> DataFrame:
    """Daily emergency agent orders per site for the remaining months, from weekday means.

    The forecast for a future day is the site's mean daily count on that
    weekday over the observed period (days without orders count as 0); the
    horizon is ``remaining_months`` after the last observed day. The cost uses
    the unit cost of an emergency order.
    """
    daily, last = daily_emergency_counts(t, p, until)
    schema = "site string, day date, weekday int, forecast_orders double, forecast_cost_usd double"
    if last is None:
        return t.spark.createDataFrame([], schema)
    weekday = (F.weekday("day") + 1).cast("int")
    means = daily.groupBy("site", weekday.alias("weekday")).agg(F.avg("orders").alias("forecast_orders"))
    horizon = int(round(p.remaining_months * 30.4375))
    future = (
        daily.select("site")
        .distinct()
        .select("site", F.explode(F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon))).alias("day"))
        .withColumn("weekday", weekday)
    )
    return future.join(means, ["site", "weekday"], "left").select(
        "site",
        "day",
        "weekday",
        F.coalesce(F.col("forecast_orders"), F.lit(0.0)).alias("forecast_orders"),
        (F.coalesce(F.col("forecast_orders"), F.lit(0.0)) * F.lit(p.unit_cost_usd)).alias("forecast_cost_usd"),
    )
