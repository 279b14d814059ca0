"""The bounds of the cohort's volume change against sellers drawn anew with numpy."""

import os

import numpy as np
import pytest

from rollscope.config import DEFAULTS
from rollscope.plans import volume
from rollscope.sources.tables import Tables


def test_bounds_equal_those_of_sellers_drawn_anew(spark, data_dir):
    t = Tables.parquet(spark, os.path.join(data_dir, "sf0.1"))
    got = {r["sub_segment"]: r for r in volume.cohort_change_interval(t).collect()}
    table = {r["sub_segment"]: r for r in volume.cohort_impact_table(t).collect()}
    rows = volume.no_order_cohort(t, DEFAULTS, regroup=True).join(volume.two_month_volume(t, DEFAULTS), "seller_id", "left").toPandas()
    assert got.keys() == table.keys()
    random, checked = np.random.default_rng(1), 0
    for tier, own in rows.groupby("sub_segment"):
        r = got[tier]
        assert r["sellers"] == table[tier]["sellers"] and r["change_pct"] == pytest.approx(table[tier]["change_pct"], abs=0.051)
        usd = own[["base_usd", "next_usd"]].astype(float)
        seller = own["seller_id"].to_numpy()
        totals, counts = usd.fillna(0).groupby(seller).sum().to_numpy(), usd.notna().groupby(seller).sum().to_numpy()
        drawn = random.multinomial(len(totals), np.full(len(totals), 1 / len(totals)), 3000)
        base, following = ((drawn @ totals) / (drawn @ counts)).T
        low, high = np.percentile((following - base) / base * 100, [2.5, 97.5])
        if len(totals) >= 30:
            checked += 1
            assert abs(r["low_pct"] - low) < 0.15 * (high - low) and abs(r["high_pct"] - high) < 0.15 * (high - low)
    assert checked > 2


def test_the_order_of_rows_changes_nothing(spark, data_dir):
    t = Tables.parquet(spark, os.path.join(data_dir, "odd"))
    mixed = Tables.of(spark, **{n: t.get(n).repartition(7) for n in ("contacts", "service_orders", "seller_segments", "payments")})
    assert sorted(volume.cohort_change_interval(t).collect()) == sorted(volume.cohort_change_interval(mixed).collect())
