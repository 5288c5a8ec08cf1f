"""Tests that every job with a companion SQL file returns exactly the same rows as that query."""

from pathlib import Path

import pytest

from mostrador import plans, streaming
from mostrador.cli import jobs
from mostrador.plans.statements import get_equivalent_sql
from tests.helpers import assert_same_rows, query, collect_records

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if get_equivalent_sql(job)}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(spark, shop_dir, name):
    expected = query(shop_dir, get_equivalent_sql(JOBS_WITH_SQL[name]))
    result_df = JOBS_WITH_SQL[name](spark, shop_dir)
    assert expected, "the shop gives this job nothing to do"
    assert result_df.columns == list(expected[0])
    assert_same_rows(collect_records(result_df), expected)


def test_every_sql_file_belongs_to_a_job():
    package_dirs = [Path(package.__file__).parent for package in (plans, streaming)]
    assert {
        path.stem for package_dir in package_dirs for path in package_dir.rglob("*.sql")
    } == set(JOBS_WITH_SQL)
