"""Weighted least squares with a constant per group and robust errors.

The group constants are taken out by centring every variable on its group's
weighted mean, which leaves the other coefficients and their errors as they
are. What remains is a few sums of products over all rows and one small system
of equations, so the work is three passes whatever the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microsurvey.functions.columns import keyed_join
from microsurvey.sources.store import materialised


def grouped_regression(df: DataFrame, y: str, terms: Sequence[str], w: str, by: str) -> DataFrame:
    """Rows (term, coef, se, n): the coefficients that minimise the weighted sum
    of squared residuals of ``y``, with design-based standard errors
    sqrt(n / (n - 1) * diag(A^-1 B A^-1)), A = sum(w z z') and B = sum(w^2 e^2 z z').

    All values must be known and weights positive. Where terms depend on each
    other, the smallest of all best coefficients are taken.
    """
    terms = list(terms)
    rows = materialised(df.select(by, F.col(w).alias("__w"), *[F.col(c).cast("double").alias(c) for c in (y, *terms)]))
    means = rows.groupBy(by).agg(*[(F.sum(F.col("__w") * F.col(c)) / F.sum("__w")).alias(f"__m_{c}") for c in (y, *terms)])
    rows = keyed_join(rows, means, [by])
    rows = rows.select("__w", *[(F.col(c) - F.col(f"__m_{c}")).alias(c) for c in (y, *terms)])
    pairs = [(i, j) for i in range(len(terms)) for j in range(i + 1)]

    def products(weight) -> list:
        return [F.sum(weight * F.col(terms[i]) * F.col(terms[j])) for i, j in pairs]

    def matrix(values: Sequence[float]) -> np.ndarray:
        out = np.zeros((len(terms), len(terms)))
        for (i, j), v in zip(pairs, values, strict=True):
            out[i, j] = out[j, i] = v
        return out

    first = rows.agg(F.count("*"), *[F.sum(F.col("__w") * F.col(c) * F.col(y)) for c in terms], *products(F.col("__w"))).first()
    n, spark = first[0], df.sparkSession
    schema = "term string, coef double, se double, n long"
    if not n:
        return spark.createDataFrame([], schema)
    inverse = np.linalg.pinv(matrix(first[1 + len(terms) :]), hermitian=True)
    coefs = inverse @ np.array(first[1 : 1 + len(terms)])
    fitted = F.lit(0.0)
    for c, b in zip(terms, coefs.tolist(), strict=True):
        fitted = fitted + F.col(c) * b
    error = F.col("__w") * (F.col(y) - fitted)
    middle = matrix(rows.agg(*products(error * error)).first())
    spread = np.diag(inverse @ middle @ inverse)
    errors = np.sqrt(spread * n / (n - 1)).tolist() if n > 1 else [None] * len(terms)
    return spark.createDataFrame([(c, b, e, n) for c, b, e in zip(terms, coefs.tolist(), errors, strict=True)], schema)
