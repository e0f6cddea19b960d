"""Estimators on small hand-made inputs with values worked out by hand, and
the bucketed running sums checked against a brute-force single sort.

Bucketed paths are forced with a tiny ``rows_per_bucket`` so that bounds,
offsets and the split of a very frequent value are all exercised.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from microsurvey.operators.inequality import gini, lorenz_points
from microsurvey.operators.prefix import running_sums
from microsurvey.operators.quantiles import assign_deciles, decile_limits, interpolated_quantiles, step_quantiles

G1 = [(10.0, 1.0), (20.0, 2.0), (30.0, 2.0), (100.0, 5.0)]


def frame(spark, rows, cols=("x", "w")):
    return spark.createDataFrame([(1, *r) for r in rows], ["g", *cols])


@pytest.mark.parametrize("rpb", [1_000_000, 1])
def test_step_and_interpolated_quantiles(spark, rpb):
    # rpb = 1 takes the bucketed path that sorts only the target buckets.
    df = frame(spark, G1)
    probs = [0.0, 0.1, 0.25, 0.5, 0.8, 1.0]
    step = step_quantiles(df, "x", "w", probs, ["g"], [f"q{i}" for i in range(6)], rows_per_bucket=rpb).first()
    assert [step[f"q{i}"] for i in range(6)] == [10, 10, 20, 30, 100, 100]
    interp = interpolated_quantiles(df, "x", "w", probs, ["g"], [f"q{i}" for i in range(6)], rows_per_bucket=rpb).first()
    assert [interp[f"q{i}"] for i in range(6)] == pytest.approx([10, 19, 22.5, 65, 100, 100])


def test_interpolated_quantile_above_minimum_with_light_weights(spark):
    df = frame(spark, [(10.0, 0.5), (20.0, 2.5), (30.0, 1.5)])
    q = interpolated_quantiles(df, "x", "w", [0.0, 0.75], ["g"], ["a", "b"]).first()
    assert q["a"] == 20 and q["b"] == pytest.approx(26.25)


@pytest.mark.parametrize("rpb", [1_000_000, 2])
def test_gini_and_lorenz(spark, rpb):
    df = frame(spark, G1)
    g = gini(df, "x", "w", ["g"], rows_per_bucket=rpb).first()["gini"]
    assert g == pytest.approx(41 / 122)
    pts = lorenz_points(df.withColumn("id", F.monotonically_increasing_id()), "x", "w", "id", ["g"], rows_per_bucket=rpb)
    got = sorted((r["x_rank"], r["income_share"]) for r in pts.collect())
    flat = [v for pair in got for v in pair]
    assert flat == pytest.approx([0.05, 1 / 61, 0.2, 5 / 61, 0.4, 11 / 61, 0.75, 1.0])


def test_deciles_of_twenty_values(spark):
    df = frame(spark, [(float(10 * i), 1.0) for i in range(1, 21)])
    lim = decile_limits(df, "x", "w", ["g"]).first()["limits"]
    assert lim == pytest.approx([10, 29, 48, 67, 86, 105, 124, 143, 162, 181, 200])
    d = assign_deciles(df, "x", decile_limits(df, "x", "w", ["g"]), ["g"])
    counts = {r["decile"]: r["n"] for r in d.groupBy("decile").agg(F.count("*").alias("n")).collect()}
    assert counts == {k: 2 for k in range(1, 11)}
    assert gini(df, "x", "w", ["g"]).first()["gini"] == pytest.approx(19 / 60)


def _brute_running(rows):
    out = {}
    for g in {r[0] for r in rows}:
        part = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2]))
        c = 0.0
        for r in part:
            c += r[3]
            out[(g, r[2])] = c
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_running_sums_match_brute_force_with_hot_values(spark, seed):
    rnd = random.Random(seed)
    rows = []
    key = 0
    for g in (2004, 2005):
        for _ in range(400):
            key += 1
            # A third of the rows share one value, to force a split by key.
            x = 50.0 if rnd.random() < 0.34 else float(rnd.randint(-20, 300))
            rows.append((g, x, key, rnd.choice([0.25, 0.5, 1.0, 2.75])))
    df = spark.createDataFrame(rows, "g int, x double, k long, w double")
    got = running_sums(df, ["g"], "x", {"c": "w"}, key="k", rows_per_bucket=20)
    expect = _brute_running(rows)
    totals = {g: sum(r[3] for r in rows if r[0] == g) for g in (2004, 2005)}
    for r in got.collect():
        assert r["c"] == pytest.approx(expect[(r["g"], r["k"])])
        assert r["c_total"] == pytest.approx(totals[r["g"]])


def test_gini_bucketed_equals_pairwise_definition(spark):
    rnd = random.Random(7)
    rows = [(1, float(rnd.choice([5, 5, 5, 12, 40, 41, 300])), rnd.choice([0.5, 1.0, 3.0])) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, x double, w double")
    g = gini(df, "x", "w", ["g"], rows_per_bucket=10).first()["gini"]
    W = sum(r[2] for r in rows)
    mu = sum(r[1] * r[2] for r in rows) / W
    pair = sum(a[2] * b[2] * abs(a[1] - b[1]) for a in rows for b in rows) / (2 * W * W * mu)
    assert g == pytest.approx(pair, rel=1e-9)


def test_null_region_is_its_own_group(spark):
    df = spark.createDataFrame(
        [("A", 1.0, 1.0), ("A", 3.0, 1.0), (None, 2.0, 1.0), (None, 6.0, 1.0)], "r string, x double, w double"
    )
    out = {r["r"]: r["q"] for r in step_quantiles(df, "x", "w", [0.5], ["r"], ["q"]).collect()}
    assert out == {"A": 1.0, None: 2.0}
    assert not math.isnan(out[None])


@pytest.mark.parametrize("seed", [3, 4])
def test_bucketed_quantiles_equal_single_sort(spark, seed):
    rnd = random.Random(seed)
    rows = [(g, float(rnd.choice([7, 7, 7, 7]) if rnd.random() < 0.3 else rnd.randint(-50, 500)), rnd.choice([0.25, 1.0, 2.5]))
            for g in (1, 2) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, x double, w double")
    probs = [k / 10 for k in range(11)]
    names = [f"q{k}" for k in range(11)]
    for fn in (step_quantiles, interpolated_quantiles):
        small = {r["g"]: [r[n] for n in names] for r in fn(df, "x", "w", probs, ["g"], names).collect()}
        big = {r["g"]: [r[n] for n in names] for r in fn(df, "x", "w", probs, ["g"], names, rows_per_bucket=10).collect()}
        assert small == big


def test_mixed_large_and_small_groups(spark):
    rnd = random.Random(11)
    rows, key = [], 0
    for g, n in ((2004, 400), (2005, 5), (None, 30)):
        for _ in range(n):
            key += 1
            rows.append((g, float(rnd.choice([3, 3, 9]) if rnd.random() < 0.4 else rnd.randint(0, 90)), key, rnd.choice([0.5, 1.0])))
    df = spark.createDataFrame(rows, "g int, x double, k long, w double")
    got = running_sums(df, ["g"], "x", {"c": "w"}, key="k", rows_per_bucket=20)
    expect = _brute_running(rows)
    for r in got.collect():
        assert r["c"] == pytest.approx(expect[(r["g"], r["k"])])
    names = [f"q{k}" for k in range(11)]
    probs = [k / 10 for k in range(11)]
    small = {r["g"]: [r[n] for n in names] for r in step_quantiles(df, "x", "w", probs, ["g"], names).collect()}
    mixed = {r["g"]: [r[n] for n in names] for r in step_quantiles(df, "x", "w", probs, ["g"], names, rows_per_bucket=20).collect()}
    assert small == mixed and set(small) == {2004, 2005, None}
