"""Approximate aggregates stay within their stated error of a brute force."""

import math
import os

import pytest

from rollscope import jobs
from rollscope.plans.oracle import oracle_queries
from tests.compare import duck

# In-scope chats, read from the conversion funnel's reference statement.
_CHATS = oracle_queries()["conversion_funnel"].split("), o AS (")[0] + ")"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_contacting_sellers_within_five_percent(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    exact = dict(
        ((site, month), n)
        for site, month, n in duck(root)
        .execute(_CHATS + " SELECT site, strftime(created_ts, '%Y-%m'), COUNT(DISTINCT seller_id) FROM c GROUP BY 1, 2")
        .fetchall()
    )
    got = {(r.site, r.month): r.sellers for r in jobs.approx_contacting_sellers(spark, root).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_volume_quantile_ranks_within_one_percent(spark, data_dir, name):
    root = os.path.join(data_dir, name)
    volumes: dict[str, list[float]] = {}
    sql = (
        "SELECT strftime(approved_ts, '%Y-%m') AS month, SUM(amount_usd) FROM payments "
        "WHERE seller_id IS NOT NULL AND CAST(approved_ts AS DATE) >= DATE '2026-03-01' "
        "AND CAST(approved_ts AS DATE) < DATE '2026-07-01' GROUP BY seller_id, month"
    )
    for month, v in duck(root).execute(sql).fetchall():
        volumes.setdefault(month, []).append(float(v))
    got = {r.month: r for r in jobs.approx_volume_quantiles(spark, root).collect()}
    assert set(got) == set(volumes)
    for month, values in volumes.items():
        n = len(values)
        r = got[month]
        assert r.sellers == n
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # The returned value occupies ranks below..at; one of them must be
            # within 1% of n (at least one rank) from the exact rank.
            below = sum(v < x for v in values)
            at = sum(v <= x for v in values)
            target = math.ceil(q * n)
            slack = max(1.0, 0.01 * n)
            assert below - slack <= target <= at + slack, (month, q)
