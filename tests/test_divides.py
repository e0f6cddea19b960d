"""Studies of what divides rich and poor, against plain Python versions over the
collected household table."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from microsurvey.operators.inequality import concentrations, group_differences
from microsurvey.operators.logistic import grouped_logit
from microsurvey.plans import divides
from microsurvey.plans import income as inc
from microsurvey.plans.database import household_database
from microsurvey.sources.tables import SurveyTables

LEVELS = ["none", "prim", "sec_lo", "sec_hi", "sup"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    return SurveyTables(spark, f"{data_root}/{request.param}")


@pytest.fixture(scope="module")
def homes(tables):
    """Counted households by year, each as a dictionary of all columns, with ``pov``."""
    features = {(r.ecv_year, r.hh_id): r.asDict() for r in household_database(tables).collect()}
    by_year = defaultdict(list)
    for r in inc.analysis_rows(tables).collect():
        if r.x is not None and r.w is not None and r.w > 0:
            by_year[r.ecv_year].append({**features[r.ecv_year, r.hh_id], **r.asDict()})
    for rows in by_year.values():
        rows.sort(key=lambda r: r["x"])
        weights = np.cumsum([r["w"] for r in rows])
        line = 0.6 * rows[np.searchsorted(weights, weights[-1] / 2)]["x"]
        for r in rows:
            r["pov"] = float(r["x"] < line)
    return by_year


def first_of(row, prefix, names):
    return next((n for n in names if row[f"{prefix}_{n}"] == 1), None)


def test_divisions_of_inequality(tables, homes):
    states = ["wage_full", "wage_part", "self_full", "self_part", "unem", "retired", "other_inactive"]

    def activity(r):
        most = max(r[f"head_{s}"] or 0 for s in states)
        return next(s for s in states if r[f"head_{s}"] == most) if most else None

    factors = {
        "region": lambda r: r["hh_region"], "hh_type": lambda r: r["hh_type"], "density": lambda r: r["DB100"], "head_activity": activity,
        "tenure": lambda r: first_of(r, "hh_house", ["own", "rent", "free"]), "head_educ": lambda r: first_of(r, "head_educ", LEVELS),
        "head_origin": lambda r: first_of(r, "head_country", ["es", "eu", "other"]),
    }
    expected = {}
    for year, rows in homes.items():
        rows = [r for r in rows if r["x"] > 0]
        whole = sum(r["w"] for r in rows)
        mean = sum(r["w"] * r["x"] for r in rows) / whole
        for name, level in factors.items():
            groups = defaultdict(list)
            for r in rows:
                groups[level(r)].append(r)
            sums = [(sum(r["w"] for r in g), sum(r["w"] * r["x"] for r in g)) for g in groups.values()]
            between = sum(w / whole * np.log(mean * w / s) for w, s in sums)
            total = sum(r["w"] / whole * np.log(mean / r["x"]) for r in rows)
            expected[year, name] = [len(groups), total, between, total - between, between / total]
    found = {(r.ecv_year, r.factor): list(r)[2:] for r in divides.inequality_between_groups(tables).collect()}
    assert set(found) == set(expected)
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, abs=2e-9)


def test_equal_incomes_have_no_inequality(spark):
    rows = spark.createDataFrame([(1, 5.0, 2.0, "a"), (1, 5.0, 1.0, None)], "y int, x double, w double, f string")
    assert group_differences(rows, "x", "w", ["y"], ["f"]).first()[2:] == pytest.approx((2, 0, 0, 0))


@pytest.mark.parametrize("bucket", [20, 10**6])
def test_concentration_by_hand_and_in_buckets(spark, bucket):
    rows = [(i % 2, float(i * 13 % 50), float(i * 7 % 11 - 2), 1.0 + i % 3) for i in range(200)]
    found = {(r.y, r.order): r for r in concentrations(spark.createDataFrame(rows, "y int, a double, b double, w double"), ["a", "b"], "w", ["y"], bucket).collect()}
    for y in (0, 1):
        part = [r for r in rows if r[0] == y]
        whole = sum(r[3] for r in part)
        for order in (1, 2):
            rank = [(sum(q[3] for q in part if q[order] < r[order]) + sum(q[3] for q in part if q[order] == r[order]) / 2) / whole for r in part]
            for z in (1, 2):
                value = 2 * sum(r[3] * r[z] * f for r, f in zip(part, rank, strict=True)) / sum(r[3] * r[z] for r in part) - 1
                assert found[y, " ab"[order]][" ab"[z]] == pytest.approx(value)


def test_transfers_add_up(tables):
    found = defaultdict(dict)
    for r in divides.transfer_redistribution(tables).collect():
        found[r.ecv_year][r.transfer] = r
    rows = inc.analysis_rows(tables).where("w > 0 and HY020 is not null and HY022 is not null and HY023 is not null and HX240 <> 0")
    ginis = {r.ecv_year: r.gini for r in inc.gini(rows.selectExpr("ecv_year", "w", "HY020 / HX240 as z"), "z", "w", ["ecv_year"]).collect()}
    assert set(found) == set(ginis)
    for year, steps in found.items():
        assert set(steps) == {"pensions", "other", "all"}
        assert steps["all"].gini_after == steps["other"].gini_after == pytest.approx(ginis[year])
        assert steps["pensions"].gini_after == steps["other"].gini_before
        for r in steps.values():
            assert r.reranking >= 0 and r.reduction == pytest.approx(r.vertical - r.reranking, abs=3e-9)


def test_gap_between_immigrant_and_native_households(tables, homes):
    bands = [(0, 15), (16, 29), (30, 44), (45, 64), (65, 89)]
    expected = {}
    for year, rows in homes.items():
        cells = defaultdict(lambda: np.zeros((2, 2)))
        for r in rows:
            if r["head_country_es"] is not None:
                age = next((b for b in bands if r["head_age"] is not None and b[0] <= r["head_age"] <= b[1]), None)
                cells[age, first_of(r, "head_educ", LEVELS), r["hh_type"]][r["head_country_es"]] += [r["w"], r["w"] * r["pov"]]
        (wi, pi), (wn, pn) = sum(cells.values(), np.zeros((2, 2)))
        if not wi or not wn:
            continue
        both = np.array([c for c in cells.values() if c[0, 0] and c[1, 0]])
        gap, parts, shares = pi / wi - pn / wn, [None] * 3, [0, 0]
        if len(both):
            si, sn = (both[:, side, 0] / both[:, side, 0].sum() for side in (0, 1))
            ri, rn = (both[:, side, 1] / both[:, side, 0] for side in (0, 1))
            composition, remaining = ((si - sn) * rn).sum(), (si * (ri - rn)).sum()
            parts, shares = [composition, remaining, gap - composition - remaining], [both[:, 0, 0].sum() / wi, both[:, 1, 0].sum() / wn]
        expected[year] = [pi / wi, pn / wn, gap, *parts, *shares]
    found = {r.ecv_year: list(r)[1:] for r in divides.immigrant_poverty_gap(tables).collect()}
    assert set(found) == set(expected)
    for year, values in expected.items():
        assert found[year] == [None if v is None else pytest.approx(v, abs=2e-9) for v in values]


def test_logistic_regression_meets_its_equations(spark):
    draw = np.random.default_rng(5)
    rows = [(int(g), float(a), float(b), float(w), float(draw.random() < 1 / (1 + np.exp(1 + g / 3 - a + b / 2)))) for g, a, b, w in zip(draw.integers(0, 3, 600), draw.normal(40, 2, 600) - 40, draw.integers(0, 2, 600), draw.random(600) + 0.5, strict=True)]
    rows += [(9, 1.0, 1.0, 1.0, 1.0)] * 3  # a group without zeros
    found = grouped_logit(spark.createDataFrame(rows, "g int, a double, b double, w double, y double"), "y", ["a", "b"], "w", "g").collect()
    table = np.array(rows[:600])
    z, w, y = np.column_stack([table[:, 1:3], *(table[:, 0] == g for g in range(3))]), table[:, 3], table[:, 4]
    b = np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ b))
        bread = np.linalg.inv((z * (w * p * (1 - p))[:, None]).T @ z)
        b = b + bread @ (z.T @ (w * (y - p)))
    score = z * (w * (y - p))[:, None]
    errors = np.sqrt(np.diag(bread @ (score.T @ score) @ bread) * 600 / 599)
    assert [(r.term, r.n) for r in found] == [("a", 600), ("b", 600)]
    assert [r.coef for r in found] == pytest.approx(b[:2].tolist())
    assert [r.se for r in found] == pytest.approx(errors[:2].tolist())
    assert [r.odds_ratio for r in found] == pytest.approx(np.exp(b[:2]).tolist())


def test_people_at_risk_of_exclusion(tables, homes):
    ages = {(r.RB010, r.RB030): r for r in tables.person_register().collect()}
    work = defaultdict(lambda: [0, 0])
    for r in tables.adult_detail().collect():
        person = ages.get((r.PB010, r.PB030))
        if person is None or person.RB080 is None or not 18 <= r.PB010 - person.RB080 <= 59:
            continue
        for letter in "ABCDEFGHIJKL":
            code = r[f"PL210{letter}" if r.PB010 < 2009 else f"PL211{letter}"]
            student = code == (7 if r.PB010 < 2009 else 6) and r.PB010 - person.RB080 < 25
            if code is not None and not student:
                work[r.PB010, r.PB030 // 100][0] += 1
                work[r.PB010, r.PB030 // 100][1] += code in (1, 2, 3, 4)
    known = {(year, r["hh_id"]): r for year, rows in homes.items() for r in rows if r["vhMATDEP"] is not None}
    sums = defaultdict(lambda: np.zeros(8))
    for (year, person), r in ages.items():
        home = known.get((year, person // 100))
        if home is None or r.RB050 is None or r.RB050 <= 0:
            continue
        months, worked = work[year, person // 100]
        low = r.RB080 is not None and year - r.RB080 < 60 and months > 0 and worked / months < 0.2
        tests = [home["pov"] == 1, home["vhMATDEP"] == 1, low]
        sums[year] += r.RB050 * np.array([1, *tests, any(tests), all(tests), r.vrEU2020 is not None and int(r.vrEU2020) == 1, r.vrEU2020 is not None])
    found = {r.ecv_year: list(r)[1:] for r in divides.social_exclusion_report(tables).collect()}
    assert set(found) == set(sums)
    for year, s in sums.items():
        assert found[year] == [pytest.approx(s[0]), *(pytest.approx(v) for v in s[1:6] / s[0]), pytest.approx(s[6] / s[7]) if s[7] else None]
