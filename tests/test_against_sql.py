"""Every job with SQL returns the same rows as that SQL."""

import pytest

from tests.helpers import assert_same, duck_rows
from threadline.plans import jobs
from threadline.plans.query_sql import available, query_sql
from threadline.streaming import jobs as streams


def job(name):
    return getattr(jobs, "run_" + name, None) or getattr(streams, "run_" + name)


@pytest.mark.parametrize("name", available())
def test_job_matches_sql_small(spark, data_root, name):
    tables = f"{data_root}/sf0.001"
    cols, expected = duck_rows(tables, query_sql(name))
    assert_same(job(name)(spark, tables), cols, expected)


@pytest.mark.parametrize("name", available())
def test_job_matches_sql_odd_rows(spark, data_root, name):
    """The same on the copy of the tables with nulls and repeated keys."""
    tables = f"{data_root}/odd"
    cols, expected = duck_rows(tables, query_sql(name))
    assert_same(job(name)(spark, tables), cols, expected)
