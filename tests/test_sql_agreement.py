"""Every job agrees with the plain-SQL statement of its result."""

import pytest

from grantscope import jobs
from grantscope.plans import sql as result_sql
from tests.oracle import assert_same, duck

NAMES = [n for n in result_sql.available() if hasattr(jobs, n)]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_at_sf001(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), duck(sf001, name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), duck(odd_dir, name))


def test_every_statement_is_self_contained():
    for name in result_sql.available():
        text = result_sql.statement(name)
        assert "-- uses" not in text
