"""Weekly tag trends and dormant devices against their SQL statements."""

from __future__ import annotations

import pytest

from tagloom.plans import load_sql
from tagloom.plans import trends as jobs
from conftest import assert_same_rows, duck_for, duck_rows, spark_rows

CASES = [("tag_weekly_trend", jobs.tag_weekly_trend), ("dormant_devices", jobs.dormant_devices)]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, job):
    assert_same_rows(spark_rows(job(spark, sf_dir)), duck_rows(duck, load_sql(name)))


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job):
    assert_same_rows(spark_rows(job(spark, odd_dir)), duck_rows(duck_for(odd_dir), load_sql(name)))
