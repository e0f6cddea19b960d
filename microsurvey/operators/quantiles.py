"""Weighted quantiles, decile limits and decile assignment.

Two quantile rules are in use in survey practice and both are provided:

- the step rule: the smallest value whose cumulative weight reaches p x W;
- the interpolated frequency-weight rule: with h = 1 + (W - 1)p, the values
  at cumulative weights floor(h) and floor(h) + 1 are blended by the
  fractional part of h. It depends on the scale of the weights, which are
  therefore never normalised.

Both reduce to "the smallest value whose cumulative weight reaches t" for a
few targets t per group. Equal values are merged first (map-side combined),
small groups are ranked by one window each, and large groups sort only the
value buckets that hold a target (see :mod:`microsurvey.operators.approx`),
so no task ever sorts a whole survey year. The result is one small row per
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microsurvey.functions.columns import keyed_join
from microsurvey.operators.prefix import DEFAULT_ROWS_PER_BUCKET, large_groups, running_sums


def counted(df: DataFrame, x: str, w: str) -> DataFrame:
    """Rows that enter a weighted statistic: value and weight known, weight > 0."""
    return df.where(F.col(x).isNotNull() & F.col(w).isNotNull() & (F.col(w) > 0))


def value_weights(df: DataFrame, x: str, w: str, by: Sequence[str]) -> DataFrame:
    """Distinct values per group with their summed weight (ties merged).

    The merge is a map-side-combined aggregation, so a very frequent value
    costs no more than a rare one.
    """
    return counted(df, x, w).groupBy(*by, x).agg(F.sum(w).alias("__w"))


def _q_name(p: float) -> str:
    return "q_" + repr(float(p)).replace(".", "_").replace("-", "m")


def _values_at_weights(
    df: DataFrame, x: str, w: str, by: Sequence[str], targets, rows_per_bucket: int
) -> DataFrame:
    """Per group: ``__tot`` (total weight) and ``__v<i>``, the smallest x whose
    cumulative weight reaches target i (a function of the total), else the
    largest x.

    Small groups are ranked with one window per group. When any group is
    larger than ``rows_per_bucket``, bucket totals from a value sketch locate
    the buckets holding the targets and only those rows are sorted, so the
    sort never covers a whole year. Both paths are exact.
    """
    by = list(by)
    if not by:
        out = _values_at_weights(df.withColumn("__all", F.lit(0)), x, w, ["__all"], targets, rows_per_bucket)
        return out.drop("__all")
    rows = counted(df, x, w)
    _, large_keys = large_groups(rows, by, rows_per_bucket)

    def small_path(part: DataFrame) -> DataFrame:
        vals = part.groupBy(*by, x).agg(F.sum(w).alias("__vw"))
        upto = Window.partitionBy(*by).orderBy(x).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = vals.select(*by, x, F.sum("__vw").over(upto).alias("__C"), F.sum("__vw").over(Window.partitionBy(*by)).alias("__T"))
        top = F.max(F.col(x))
        return ranked.groupBy(*by).agg(
            F.max("__T").alias("__tot"),
            *[F.coalesce(F.min(F.when(F.col("__C") >= t(F.col("__T")), F.col(x))), top).alias(f"__v{i}") for i, t in enumerate(targets)],
        )

    if not large_keys:
        return small_path(rows)
    from microsurvey.operators.approx import values_at_weights

    # Keys of the large groups: at most rows / rows_per_bucket, so broadcast.
    keys = rows.sparkSession.createDataFrame(large_keys, rows.select(*by).schema)
    large = keyed_join(rows, keys, by, "left_semi", broadcast=True)
    small = keyed_join(rows, keys, by, "left_anti", broadcast=True)
    cols = [*by, "__tot", *[f"__v{i}" for i in range(len(targets))]]
    return values_at_weights(large, x, w, by, targets).select(*cols).unionByName(small_path(small).select(*cols))


def step_quantiles(
    df: DataFrame,
    x: str,
    w: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Step-rule weighted quantiles: smallest x with cumulative weight >= p x W.

    ``p = 0`` gives the minimum; when rounding leaves no value reaching p x W
    (only possible at p = 1) the maximum is returned.
    """
    by = list(by)
    names = list(names) if names else [_q_name(p) for p in probs]
    targets = [(lambda tot, p=float(p): F.lit(p) * tot) for p in probs]
    out = _values_at_weights(df, x, w, by, targets, rows_per_bucket)
    return out.select(*by, *[F.col(f"__v{i}").alias(n) for i, n in enumerate(names)])


def interpolated_quantiles(
    df: DataFrame,
    x: str,
    w: str,
    probs: Sequence[float],
    by: Sequence[str] = (),
    names: Sequence[str] | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Interpolated frequency-weight quantiles.

    With W the group's total weight and C the cumulative weight in ascending
    x: h = 1 + (W - 1)p, lo = max(floor(h), 1), hi = min(lo + 1, W),
    f = h - floor(h), Q(t) = smallest x with C >= t (else the maximum), and
    the result is (1 - f)Q(lo) + fQ(hi), or exactly Q(lo) when Q(lo) = Q(hi).
    """
    by = list(by)
    names = list(names) if names else [_q_name(p) for p in probs]

    def h(tot, p):
        return F.lit(1.0) + (tot - F.lit(1.0)) * F.lit(float(p))

    def lo(tot, p):
        return F.greatest(F.floor(h(tot, p)).cast("double"), F.lit(1.0))

    targets = []
    for p in probs:
        targets.append(lambda tot, p=p: lo(tot, p))
        targets.append(lambda tot, p=p: F.least(lo(tot, p) + F.lit(1.0), tot))
    out = _values_at_weights(df, x, w, by, targets, rows_per_bucket)
    cols = []
    for i, (p, n) in enumerate(zip(probs, names)):
        f = h(F.col("__tot"), p) - F.floor(h(F.col("__tot"), p))
        qlo, qhi = F.col(f"__v{2 * i}"), F.col(f"__v{2 * i + 1}")
        cols.append(F.when(qlo == qhi, qlo).otherwise((F.lit(1.0) - f) * qlo + f * qhi).alias(n))
    return out.select(*by, *cols)


DECILE_PROBS = [k / 10 for k in range(11)]


def decile_limits(df: DataFrame, x: str, w: str, by: Sequence[str] = (), rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Eleven interpolated decile limits per group, as an array ``limits``."""
    names = [f"__L{k}" for k in range(11)]
    q = interpolated_quantiles(df, x, w, DECILE_PROBS, by, names, rows_per_bucket)
    return q.select(*by, F.array(*[F.col(n) for n in names]).alias("limits"))


def decile_of(x: Column, limits: Column) -> Column:
    """Right-closed decile of ``x`` given eleven limits, the first bin also closed
    on the left; null outside [L0, L10]. A value equal to an inner limit goes
    to the lower decile, and repeated limits give the lowest bin.
    """
    inner = [F.when(limits.getItem(k) < x, F.lit(1)).otherwise(F.lit(0)) for k in range(1, 10)]
    count = inner[0]
    for term in inner[1:]:
        count = count + term
    inside = (x >= limits.getItem(0)) & (x <= limits.getItem(10))
    return F.when(inside, F.lit(1) + count).cast("int")


def quintile_of(decile: Column) -> Column:
    """Quintile from decile: deciles 1-2 are quintile 1, and so on."""
    return (F.floor((decile - F.lit(1)) / 2) + F.lit(1)).cast("int")


def assign_deciles(df: DataFrame, x: str, limits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``decile`` and ``quintile`` columns from per-group limits.

    ``limits`` has one row per group (see :func:`decile_limits`), a table
    bounded by the number of groups, so it is broadcast.
    """
    out = keyed_join(df, limits, by, "left", broadcast=True)
    out = out.withColumn("decile", decile_of(F.col(x), F.col("limits")))
    return out.withColumn("quintile", quintile_of(F.col("decile"))).drop("limits")
