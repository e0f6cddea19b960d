"""The sketch-guided quantiles keep their weighted-rank error bound, and the
sketch Gini stays within 1% of the exact Gini, checked by brute force."""

from __future__ import annotations

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from microsurvey.plans import income, jobs
from microsurvey.sources.tables import SurveyTables


def _rows(spark, d):
    rows = income.analysis_rows(SurveyTables(spark, d)).select("ecv_year", "x", "w").collect()
    by = defaultdict(list)
    for r in rows:
        if r["x"] is not None and r["w"] is not None and r["w"] > 0:
            by[r["ecv_year"]].append((r["x"], r["w"]))
    return by


def _within(vals, q, p, tol=0.005):
    total = sum(w for _, w in vals)
    below = sum(w for x, w in vals if x < q) / total
    upto = sum(w for x, w in vals if x <= q) / total
    return below <= p + tol and upto >= p - tol and any(x == q for x, _ in vals)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_lines_and_limits_within_rank_bound(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    by = _rows(spark, d)
    for r in jobs.approx_poverty_line(spark, d).collect():
        vals = by[r["ecv_year"]]
        assert _within(vals, r["inc_med"], 0.5)
        assert r["pov_line"] == pytest.approx(0.6 * r["inc_med"])
        exact = sum(w for x, w in vals if x < r["pov_line"]) / sum(w for _, w in vals)
        assert r["pov"] == pytest.approx(exact)
    limits = defaultdict(dict)
    for r in jobs.approx_decile_limits(spark, d).collect():
        limits[r["ecv_year"]][r["k"]] = r["limit"]
    for year, lim in limits.items():
        vals = by[year]
        assert lim[0] == min(x for x, _ in vals) and lim[10] == max(x for x, _ in vals)
        for k in range(1, 10):
            assert _within(vals, lim[k], k / 10)
        assert all(lim[k] <= lim[k + 1] for k in range(10))


def test_approx_gini_within_one_percent(spark, data_root):
    d = f"{data_root}/sf0.001"
    exact_year = {r["ecv_year"]: r["gini"] for r in jobs.gini_by_year(spark, d).collect()}
    exact_region = {(r["ecv_year"], r["region"]): r["gini"] for r in jobs.gini_by_region(spark, d).collect()}
    for r in jobs.approx_gini(spark, d).collect():
        ref = exact_year[r["ecv_year"]] if r["region"] is None else exact_region[(r["ecv_year"], r["region"])]
        if ref is None:
            assert r["gini"] is None
        else:
            assert abs(r["gini"] - ref) <= 0.01 * abs(ref) + 1e-12
