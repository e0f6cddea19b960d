"""The yearly indicator panel equals the separate yearly reports side by side."""

from __future__ import annotations

import pytest

from microsurvey.plans import jobs

from compare import same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_panel_is_its_parts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    panel = jobs.yearly_indicator_panel(spark, d)
    report = jobs.poverty_report(spark, d).select("ecv_year", "ymean", "inc_med", "pov_line", "pov")
    pop = jobs.household_deciles(spark, d).groupBy("ecv_year").agg({"w": "sum"}).withColumnRenamed("sum(w)", "population")
    parts = [pop, jobs.gini_by_year(spark, d), jobs.s80_s20(spark, d), jobs.palma_ratio(spark, d),
             jobs.deprivation_rate(spark, d).select("ecv_year", "matdep_rate")]
    expected = report
    for p in parts:
        expected = expected.join(p, ["ecv_year"], "left")
    expected = expected.select(*panel.columns)
    problem = same_rows(panel.columns, [tuple(r) for r in expected.collect()], [tuple(r) for r in panel.collect()])
    assert problem is None, problem
