"""The household table equals its blocks joined one by one, and every
register household appears once."""

from __future__ import annotations

import pytest

from microsurvey.plans import jobs

from compare import same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_household_table_is_its_blocks(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    table = jobs.household_database(spark, d)
    keys = ["ecv_year", "hh_id"]
    blocks = [
        jobs.housing_tenure(spark, d),
        jobs.household_adult_counts(spark, d),
        jobs.household_age_profile(spark, d),
        jobs.household_head_features(spark, d),
        jobs.household_activity(spark, d),
    ]
    expected = jobs.household_base(spark, d)
    for b in blocks:
        expected = expected.join(b, keys, "left")
    expected = expected.select(*table.columns)
    assert len(table.columns) == 68
    rows = [tuple(r) for r in table.collect()]
    assert len({r[:2] for r in rows}) == len(rows) == jobs.household_base(spark, d).count()
    problem = same_rows(table.columns, [tuple(r) for r in expected.collect()], rows)
    assert problem is None, problem
