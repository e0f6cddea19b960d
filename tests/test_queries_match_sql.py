"""Each query with a SQL statement of what it returns matches DuckDB on the
small test tables and on the table copy with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from microsurvey.plans import jobs

from compare import SQL_DIR, compare_job

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, name, folder):
    sql = (SQL_DIR / f"{name}.sql").read_text()
    problem = compare_job(spark, getattr(jobs, name), f"{data_root}/{folder}", sql)
    assert problem is None, problem
