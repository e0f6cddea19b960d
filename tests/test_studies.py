"""Studies against plain numpy and dictionary versions on the small tables."""

from __future__ import annotations

import json
from collections import defaultdict

import numpy as np
import pytest

from microsurvey.operators.jackknife import jackknifed_indicators
from microsurvey.plans import income as inc
from microsurvey.plans import studies
from microsurvey.sources.tables import SurveyTables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return SurveyTables(spark, f"{data_root}/{request.param}")


def counted_rows(t):
    return [r for r in inc.regional_rows(t).collect() if r.x is not None and r.w is not None and r.w > 0]


def plain_indicators(x, w):
    order = np.argsort(x, kind="stable")
    x, w = x[order], w[order]
    c = np.cumsum(w)
    median = x[np.searchsorted(c, c[-1] / 2)]
    rank = (c - w / 2) / c[-1]
    return median, w[x < 0.6 * median].sum() / c[-1], 2 * (w * x * rank).sum() / (w * x).sum() - 1


def test_standard_errors_equal_separate_runs(tables):
    by_year = defaultdict(list)
    for r in counted_rows(tables):
        by_year[r.ecv_year].append((r.x, r.w, r.hh_id % studies.REPLICATES))
    found = {r.ecv_year: r for r in studies.indicator_standard_errors(tables).collect()}
    assert set(found) == set(by_year)
    for year, rows in by_year.items():
        x, w, g = map(np.array, zip(*rows, strict=True))
        whole, groups = np.array(plain_indicators(x, w)), np.unique(g)
        off = np.array([plain_indicators(x[g != k], w[g != k]) for k in groups]) - whole
        errors = np.sqrt((len(groups) - 1) / len(groups) * (off**2).sum(0))
        r = found[year]
        assert r.n_groups == len(groups)
        assert [r.inc_med, r.pov, r.gini] == pytest.approx(whole.tolist())
        assert [r.inc_med_se, r.pov_se, r.gini_se] == pytest.approx(errors.tolist(), rel=1e-6)


def test_standard_errors_do_not_depend_on_bucket_size(spark):
    rows = [(y, i, float(i * 37 % 211), 1.0 + i % 3) for y in (1, 2) for i in range(400)] + [(3, 5, 1.0, 1.0), (3, 55, 2.0, 1.0)]
    table = spark.createDataFrame(rows, "y int, k long, x double, w double")
    one, many = ({r.y: r for r in jackknifed_indicators(table, "x", "w", "k", "y", 10, size).collect()} for size in (1000, 30))
    for y in (1, 2):
        assert list(one[y]) == pytest.approx(list(many[y]))
    assert one[3].n_groups == 1 and one[3].median == 1.0 and one[3].median_se is one[3].gini_se is None


def test_regression_equals_one_with_all_year_constants(tables):
    rows = {(r.ecv_year, r.hh_id): r for r in counted_rows(tables) if r.x > 0 and r.DB100 is not None}
    adults = {(r.ecv_year, r.indiv_id): r for r in studies.pers.harmonised_adults(tables).collect()}
    z, y, w, years = [], [], [], sorted({k[0] for k in rows})
    for r in rows.values():
        a = adults.get((r.ecv_year, r.HB080))
        if a is None or a.hh_id != r.hh_id or None in (a.age, a.female, a.educ):
            continue
        age, e = (a.age - 50) / 10, a.educ
        z.append([age, age**2, a.female, e == 1, e == 2, e in (3, 4), e >= 5, r.DB100 == 1, r.DB100 == 3, *(r.ecv_year == k for k in years)])
        y.append(np.log(r.x))
        w.append(r.w)
    z, y, w = np.array(z, float), np.array(y), np.array(w)
    inverse = np.linalg.pinv((z * w[:, None]).T @ z)
    coefs = inverse @ (z.T @ (w * y))
    score = z * (w * (y - z @ coefs))[:, None]
    errors = np.sqrt(np.diag(inverse @ (score.T @ score) @ inverse) * len(y) / (len(y) - 1))
    found = studies.income_determinants(tables).collect()
    assert [r.term for r in found] == ["age", "age_sq", "female", "educ_prim", "educ_sec_lo", "educ_sec_hi", "educ_tertiary", "urb_hi", "urb_lo"]
    assert {r.n for r in found} == {len(y)}
    assert [r.coef for r in found] == pytest.approx(coefs[:9].tolist(), rel=1e-6)
    assert [r.se for r in found] == pytest.approx(errors[:9].tolist(), rel=1e-6)


@pytest.mark.parametrize("bucket", [40, 10**6])
def test_curves_are_compared_at_every_bend(tables, monkeypatch, bucket):
    monkeypatch.setattr(studies.curve_differences, "__defaults__", (bucket,))
    groups, order = defaultdict(lambda: defaultdict(float)), {}
    for r in counted_rows(tables):
        if r.region is not None:
            groups[r.ecv_year, r.region][r.x] += r.w
            order[r.region] = r.label_order
    curves = defaultdict(dict)
    for (year, region), values in groups.items():
        x, w = map(np.array, zip(*sorted(values.items()), strict=True))
        if (w * x).sum() > 0:
            curves[year][region] = np.append(0, w.cumsum() / w.sum()), np.append(0, (w * x).cumsum() / (w * x).sum()), (w * x).sum() / w.sum()
    expected = {}
    for year, own in curves.items():
        names = sorted(own, key=order.get)
        for i, a in enumerate(names):
            for b in names[i + 1 :]:
                p = np.union1d(own[a][0], own[b][0])
                la, lb = (np.interp(p, *own[c][:2]) for c in (a, b))
                expected[year, a, b] = [f(d) for d in (la - lb, own[a][2] * la - own[b][2] * lb) for f in (np.max, np.min)]
    found = {tuple(r[:3]): r for r in studies.regional_lorenz_comparison(tables).collect()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        r = found[key]
        assert list(r[3:7]) == pytest.approx(values, abs=2e-6, rel=1e-9)
        assert (r.more_equal == key[1]) == (r.lorenz_min == 0 < r.lorenz_max) and (r.better_off == key[2]) == (r.general_max == 0 > r.general_min)
