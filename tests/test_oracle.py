"""Every analysis with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from rollscope import jobs
from rollscope.plans.oracle import oracle_queries
from tests.compare import diff, duck, rows_of_duck, rows_of_spark

QUERIES = oracle_queries()
DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=DATASETS)
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, tables, name):
    root, con = tables
    got = rows_of_spark(getattr(jobs, name)(spark, root))
    want = rows_of_duck(con, QUERIES[name])
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"
