"""Models: held-out quality, complete scoring, and the forecast against a brute-force version."""

import math
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rollscope.plans import funnels, models
from rollscope.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, data_dir):
    return Tables.parquet(spark, os.path.join(data_dir, "sf0.01"))


def log_loss(y, q):
    q = min(max(q, 1e-9), 1 - 1e-9)
    return -(y * math.log(q) + (1 - y) * math.log(1 - q))


def test_propensity_scores_every_chat_once_and_beats_constant_rate(spark, data_dir):
    t = Tables.parquet(spark, os.path.join(data_dir, "sf0.1"))  # smaller tables have too few chats to learn hours and weekdays
    scored = models.conversion_propensity_model(t).cache()
    n_chats = funnels.converted_contacts(t).select("contact_id").distinct().count()
    assert scored.count() == n_chats == scored.select("contact_id").distinct().count()
    train_rate = scored.filter(~F.col("held_out")).agg(F.avg(F.col("converted").cast("double"))).collect()[0][0]
    test = scored.filter(F.col("held_out")).select(F.col("converted").cast("double"), "probability").collect()
    assert len(test) > 50
    model_loss = sum(log_loss(y, q) for y, q in test) / len(test)
    base_loss = sum(log_loss(y, train_rate) for y, _ in test) / len(test)
    assert model_loss < base_loss


def test_volume_drop_model_probabilities(t):
    rows = models.volume_drop_model(t).collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.fell == (r.next_usd < 0.9 * r.base_usd) for r in rows)
    rate = sum(r.fell for r in rows if not r.held_out) / sum(not r.held_out for r in rows)
    test = [r for r in rows if r.held_out]
    assert sum(log_loss(r.fell, r.probability) for r in test) < sum(log_loss(r.fell, rate) for r in test)


def test_forecast_matches_weekday_means(spark, t):
    got = models.emergency_demand_forecast(t).toPandas()
    orders = models.emergency_orders(t.service_orders, models.DEFAULTS).select("site", "day", "order_id").toPandas()
    last = orders["day"].max()
    rows = []
    for site in orders["site"].unique():
        for day in pd.date_range("2026-04-01", last):
            n = orders[(orders.site == site) & (orders.day == day.date())]["order_id"].nunique()
            rows.append((site, day.isoweekday(), n))
    means = pd.DataFrame(rows, columns=["site", "weekday", "n"]).groupby(["site", "weekday"])["n"].mean()
    assert len(got) == orders["site"].nunique() * round(7 * 30.4375)
    for r in got.itertuples():
        assert r.forecast_orders == pytest.approx(means[(r.site, r.weekday)])
