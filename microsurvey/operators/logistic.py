"""Weighted logistic regression with a constant per group and robust errors.

The coefficients are found by Newton's method. A step needs one pass over the
rows, which sums products of the terms for each group; the driver only solves a
system of as many equations as there are terms and groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microsurvey.sources.store import materialised

#: Most steps; about seven are enough unless no finite solution exists.
MAX_STEPS = 25


def grouped_logit(df: DataFrame, y: str, terms: Sequence[str], w: str, by: str) -> DataFrame:
    """Rows (term, coef, se, odds_ratio, n): the coefficients b that maximise
    sum(w (y b'z - ln(1 + exp(b'z)))), z being the terms and a constant for each
    value of ``by``, with design-based errors sqrt(n / (n - 1) * diag(A^-1 B A^-1)),
    A = sum(w p (1 - p) z z') and B = sum(w^2 (y - p)^2 z z').

    ``y`` is 0 or 1, ``by`` an integer with few values (such as survey years); all
    values must be known and weights positive. Groups in which all ``y`` are equal
    are left out, as they have no finite constant. Terms that separate zeros from
    ones have no finite coefficients; those of the last step are returned.
    """
    terms = list(terms)
    rows = df.select(F.col(by).cast("long").alias("__g"), F.col(w).cast("double").alias("__w"), *[F.col(c).cast("double").alias(c) for c in (y, *terms)])
    rows = materialised(rows)
    spread = rows.groupBy("__g").agg(F.min(y).alias("low"), F.max(y).alias("high"), F.count("*").alias("n"), *[F.sum(c).alias(c) for c in terms])
    groups = spread.where("low < high").orderBy("__g").collect()  # one row for each survey year
    spark, schema = df.sparkSession, "term string, coef double, se double, odds_ratio double, n long"
    if not groups:
        return spark.createDataFrame([], schema)
    names, n, k = [g["__g"] for g in groups], sum(g["n"] for g in groups), len(terms)
    # Centred terms keep the equations well-conditioned; only the constants differ.
    rows = rows.where(F.col("__g").isin(names)).withColumns({c: F.col(c) - sum(g[c] for g in groups) / n for c in terms})
    pairs = [(i, j) for i in range(k) for j in range(i + 1)]

    def products(weight: Column) -> list[Column]:
        """Sums of one group: of products of two terms, of terms, of the weight."""
        weighted = [weight * F.col(c) for c in terms]
        return [F.sum(weighted[i] * F.col(terms[j])) for i, j in pairs] + [F.sum(c) for c in weighted] + [F.sum(weight)]

    def matrix(sums: dict[int, Sequence[float]]) -> np.ndarray:
        out = np.zeros((k + len(names), k + len(names)))
        for at, name in enumerate(names, k):
            for (i, j), v in zip(pairs, sums[name], strict=False):
                out[i, j] += v
                out[j, i] = out[i, j]
            out[at, :k] = out[:k, at] = sums[name][len(pairs) : len(pairs) + k]
            out[at, at] = sums[name][-1]
        return out

    # Coefficients come as a small table, one row a group: as literals they would
    # make Spark compile every step anew.
    score = F.col("__b")[k]
    for i, c in enumerate(terms):
        score = score + F.col("__b")[i] * F.col(c)
    p = F.col("__p")

    def sums_of(b: np.ndarray, *columns: Column) -> dict[int, Sequence[float]]:
        table = spark.createDataFrame([(g, [*b[:k].tolist(), c]) for g, c in zip(names, b[k:].tolist(), strict=True)], "__g long, __b array<double>")
        chances = rows.join(F.broadcast(table), "__g").withColumn("__p", 1 / (1 + F.exp(-score))).drop("__b")
        return {r[0]: r[1:] for r in chances.groupBy("__g").agg(*columns).collect()}

    b, slope = np.zeros(k + len(names)), F.col("__w") * (F.col(y) - p)
    for _ in range(MAX_STEPS):
        sums = sums_of(b, *[F.sum(slope * F.col(c)) for c in terms], F.sum(slope), *products(F.col("__w") * p * (1 - p)))
        slopes = np.append(np.sum([sums[g][:k] for g in names], 0), [sums[g][k] for g in names])
        inverse = np.linalg.pinv(matrix({g: s[k + 1 :] for g, s in sums.items()}), hermitian=True)
        step = inverse @ slopes
        b = b + step
        if np.abs(step).max() < 1e-9:
            break
    spread = np.diag(inverse @ matrix(sums_of(b, *products(slope * slope))) @ inverse)[:k]
    errors = np.sqrt(np.maximum(spread, 0) * n / (n - 1)).tolist()
    return spark.createDataFrame([(c, v, e, float(np.exp(v)), n) for c, v, e in zip(terms, b[:k].tolist(), errors, strict=True)], schema)
