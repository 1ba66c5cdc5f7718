"""Every job with a reference SQL statement returns exactly what the SQL returns."""

from __future__ import annotations

import pytest

from basketry import jobs, jobs_sql
from compare import diff
from conftest import duck

NAMES = sorted(n.lower() for n in dir(jobs_sql)
               if n.isupper() and not n.startswith("_") and n not in ("MIN_SUPPORT", "MIN_CONFIDENCE"))


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, small_dir, con, name):
    df = getattr(jobs, name)(spark, small_dir)
    spark_rows = [tuple(r) for r in df.collect()]
    cur = con.execute(getattr(jobs_sql, name.upper()))
    assert [c[0] for c in cur.description] == df.columns
    problem = diff(spark_rows, cur.fetchall())
    assert not problem, problem
