"""Inequality measures: weighted Gini, Lorenz curve, ranks, S80/S20, Palma.

Gini: with rows in ascending x, C_i the cumulative weight including row i,
W the total weight and mu = sum(w x) / W, F_i = (C_i - w_i / 2) / W and

    gini = 2 * sum((w_i / W)(x_i - mu) F_i) / mu = 2 * sum(w x F) / sum(w x) - 1

with no small-sample correction. The value does not depend on the order of
equal values, so equal values are merged before ranking; the rank step is
the distributed running sum of :mod:`microsurvey.operators.prefix`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microsurvey.functions.columns import keyed_join
from microsurvey.operators.prefix import DEFAULT_ROWS_PER_BUCKET, running_sums
from microsurvey.operators.quantiles import counted


def gini(
    df: DataFrame,
    x: str,
    w: str,
    by: Sequence[str] = (),
    name: str = "gini",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Weighted Gini coefficient of ``x`` per group, over rows with x and w known
    and w > 0. Null when the weighted mean is 0. Adds ``n_rows``, the number of
    rows counted."""
    by = list(by)
    rows = counted(df, x, w)
    vals = rows.groupBy(*by, x).agg(F.sum(w).alias("__w"), F.count(F.lit(1)).alias("__k"))
    ranked = running_sums(vals, by, x, {"__C": "__w"}, totals=True, rows_per_bucket=rows_per_bucket)
    cx, cw, cc, tot = F.col(x), F.col("__w"), F.col("__C"), F.col("__C_total")
    frac = (cc - cw / F.lit(2.0)) / tot
    agg = ranked.groupBy(*by).agg(
        F.sum(cw * cx * frac).alias("__swxf"),
        F.sum(cw * cx).alias("__swx"),
        F.sum("__k").alias("n_rows"),
    )
    value = F.when(F.col("__swx") != 0, F.lit(2.0) * F.col("__swxf") / F.col("__swx") - F.lit(1.0))
    return agg.select(*by, value.alias(name), "n_rows")


def concentrations(df: DataFrame, incomes: Sequence[str], w: str, by: Sequence[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Several incomes of the same people, each along the order of each.

    One row per group and ``order`` (the income that people are ranked by), with
    a column for every income: 2 * sum(w z F) / sum(w z) - 1, where F is the rank
    in that order and equal values share one. In its own order this is an
    income's Gini. ``<income>_mean`` has the weighted means. Incomes must be
    known and weights positive; a value is null if the mean is 0.
    """
    by = [*by, "order"]
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("order"), F.col(c).cast("double").alias("__x")) for c in incomes]))
    rows = df.select("*", each.alias("__each")).select(*[c for c in df.columns], "__each.*")
    merged = rows.groupBy(*by, "__x").agg(F.sum(w).alias("__w"), *[F.sum(F.col(w) * F.col(c)).alias(c) for c in incomes])
    ranked = running_sums(merged, by, "__x", {"__c": "__w"}, rows_per_bucket=rows_per_bucket)
    rank = (F.col("__c") - F.col("__w") / 2) / F.col("__c_total")
    values = [F.when(F.sum(c) != 0, 2 * F.sum(F.col(c) * rank) / F.sum(c) - 1).alias(c) for c in incomes]
    return ranked.groupBy(*by).agg(*values, *[(F.sum(c) / F.sum("__w")).alias(f"{c}_mean") for c in incomes])


def group_differences(df: DataFrame, x: str, w: str, by: Sequence[str], factors: Sequence[str]) -> DataFrame:
    """How much of the inequality within ``by`` lies between the groups of each factor.

    Inequality is the mean log deviation sum(w / W * ln(mean / x)). One row per
    value of ``by`` and ``factor``: ``n_groups``, ``total``, ``between`` (what is
    left if all members of a group had its mean) and ``within``. Null is a group
    of its own. Incomes and weights must be positive. All factors are summed in
    one pass; only group totals are shuffled.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).cast("string").alias("level")) for c in factors]))
    cx, cw = F.col(x), F.col(w)
    groups = df.select(*by, x, w, cells.alias("__f")).groupBy(*by, "__f.factor", "__f.level")
    groups = groups.agg(F.sum(cw).alias("__w"), F.sum(cw * cx).alias("__s"), F.sum(cw * F.log(cx)).alias("__l"))
    whole = F.log(F.sum("__s") / F.sum("__w"))
    parts = groups.groupBy(*by, "factor").agg(
        F.count("*").cast("int").alias("n_groups"),
        (whole - F.sum("__l") / F.sum("__w")).alias("total"),
        (whole - F.sum(F.col("__w") * F.log(F.col("__s") / F.col("__w"))) / F.sum("__w")).alias("between"),
    )
    return parts.withColumn("within", F.col("total") - F.col("between"))


def weighted_ranks(
    df: DataFrame,
    x: str,
    w: str,
    key: str,
    by: Sequence[str] = (),
    with_income: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per row: cumulative weight ``cum_weight`` in (x, key) order, group total
    ``total_weight`` and midpoint rank ``rank = (cum_weight - w / 2) / W``.

    With ``with_income`` also ``cum_income`` (running sum of w x) and
    ``total_income``. Rows with x or w unknown, or w <= 0, are left out.
    """
    by = list(by)
    rows = counted(df, x, w)
    sums = {"cum_weight": F.col(w)}
    if with_income:
        sums["cum_income"] = F.col(w) * F.col(x)
    ranked = running_sums(rows, by, x, sums, key=key, totals=True, rows_per_bucket=rows_per_bucket)
    ranked = ranked.withColumnRenamed("cum_weight_total", "total_weight")
    if with_income:
        ranked = ranked.withColumnRenamed("cum_income_total", "total_income")
    rank = (F.col("cum_weight") - F.col(w) / F.lit(2.0)) / F.col("total_weight")
    return ranked.withColumn("rank", rank)


def lorenz_points(
    df: DataFrame,
    x: str,
    w: str,
    key: str,
    by: Sequence[str] = (),
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """One Lorenz point per row: midpoint rank ``x_rank``, cumulative population
    share ``pop_share`` and cumulative income share ``income_share``.

    There is no origin point; the last row of a group reaches shares of 1
    while its midpoint rank stays below 1.
    """
    r = weighted_ranks(df, x, w, key, by, with_income=True, rows_per_bucket=rows_per_bucket)
    return r.select(
        *df.columns,
        F.col("rank").alias("x_rank"),
        (F.col("cum_weight") / F.col("total_weight")).alias("pop_share"),
        F.when(F.col("total_income") != 0, F.col("cum_income") / F.col("total_income")).alias("income_share"),
    )


def group_mean_ratio(
    means: DataFrame,
    by: Sequence[str],
    group: str,
    value: str,
    top: Sequence[int],
    bottom: Sequence[int],
    name: str,
) -> DataFrame:
    """Ratio of the top groups' mean to the sum of the bottom groups' means.

    ``means`` holds one row per (by, group). Groups are picked by number, not
    by position; the ratio is null when any picked group is missing or the
    divisor is 0. S80/S20 uses quintile 5 over quintile 1, Palma decile 10
    over deciles 1-4 (the sum of their means).
    """
    by = list(by)
    g, v = F.col(group), F.col(value)
    aggs = [F.sum(F.when(g.isin(list(top)), v)).alias("__top"), F.sum(F.when(g.isin(list(bottom)), v)).alias("__bot")]
    aggs += [F.max(F.when(g == k, F.lit(1))).alias(f"__has_{k}") for k in [*top, *bottom]]
    agg = means.groupBy(*by).agg(*aggs)
    present = None
    for k in [*top, *bottom]:
        term = F.col(f"__has_{k}").isNotNull()
        present = term if present is None else present & term
    ratio = F.when(present & (F.col("__bot") != 0), F.col("__top") / F.col("__bot"))
    return agg.select(*by, ratio.alias(name))


def attach(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join a per-group table (one row per group, bounded) onto rows."""
    return keyed_join(df, table, list(keys), "left", broadcast=True)
