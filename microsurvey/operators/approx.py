"""Fast weighted quantiles and Gini for monitoring, from a value sketch.

A per-group quantile sketch of the value (unweighted, one pass) cuts each
group into up to ``GRID`` buckets. One aggregation then gives each bucket's
weight, weighted income and value range, a small table of at most
``GRID`` rows per group.

- Quantiles: the bucket holding the p-th weight share is found from the
  bucket totals; only the rows of those few buckets are sorted, and the
  step-rule quantile is read exactly from them. The rank error is therefore
  zero, well inside any stated bound, while the sort touches about
  ``len(probs) / GRID`` of the rows.
- Gini: each bucket contributes exactly between buckets and, inside a bucket,
  as if its values were in random order; the error of that shortcut is
  bounded by the bucket's value range, and groups whose bound exceeds the
  tolerance are recomputed exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.functions.columns import keyed_join
from microsurvey.operators.inequality import gini
from microsurvey.operators.prefix import SKETCH_ACCURACY, _bucket_index
from microsurvey.operators.quantiles import counted
from microsurvey.sources.store import materialised

GRID = 1024


def _bucketed(df: DataFrame, x: str, w: str, by: Sequence[str], grid: int = GRID) -> tuple[DataFrame, int]:
    """Counted rows with a sketch bucket ``__b`` per group."""
    by = list(by)
    rows = counted(df, x, w).select(*by, F.col(x).cast("double").alias("__x"), F.col(w).cast("double").alias("__w"))
    probs = [i / grid for i in range(1, grid)]
    summary = rows.groupBy(*by).agg(F.percentile_approx("__x", probs, SKETCH_ACCURACY).alias("__q")).collect()
    bound_rows, n_max = [], 0
    for r in summary:
        bx = sorted(set(float(v) for v in (r["__q"] or [])))
        n_max = max(n_max, len(bx))
        bound_rows.append((*[r[b] for b in by], bx, [None] * len(bx), len(bx)))
    schema = T.StructType(
        [rows.schema[b] for b in by]
        + [
            T.StructField("__bx", T.ArrayType(T.DoubleType())),
            T.StructField("__bk", T.ArrayType(T.LongType())),
            T.StructField("__nb", T.IntegerType()),
        ]
    )
    bounds = df.sparkSession.createDataFrame(bound_rows, schema)
    # One row per group with at most GRID bounds: bounded, so broadcast.
    rows = keyed_join(rows, bounds, by, "inner", broadcast=True)
    rows = _bucket_index(rows, "__x", None, max(n_max, 1), "__b").drop("__bx", "__bk", "__nb")
    return rows, n_max


def sketch_step_quantiles(
    df: DataFrame, x: str, w: str, probs: Sequence[float], by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Step-rule weighted quantiles (smallest x with cumulative weight >= pW)
    per group, sorting only the buckets that hold the answers."""
    by = list(by)
    targets = [(lambda tot, p=float(p): F.lit(p) * tot) for p in probs]
    out = values_at_weights(df, x, w, by, targets)
    return out.select(*by, *[F.col(f"__v{i}").alias(n) for i, n in enumerate(names)])


def sketch_gini(df: DataFrame, x: str, w: str, by: Sequence[str], tolerance: float = 0.01) -> DataFrame:
    """Weighted Gini per group from bucket totals, within ``tolerance``
    (relative) of the exact value; groups whose error bound is too wide are
    recomputed exactly."""
    by = list(by)
    rows, _ = _bucketed(df, x, w, by)
    b = rows.groupBy(*by, "__b").agg(
        F.sum("__w").alias("__bw"),
        F.sum(F.col("__w") * F.col("__x")).alias("__bs"),
        (F.max("__x") - F.min("__x")).alias("__range"),
    )
    before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("__off", F.coalesce(F.sum("__bw").over(before), F.lit(0.0)))
    # sum over rows of w x F with F = (C - w/2)/W; inside a bucket the running
    # weight is replaced by its mean, off + bw/2.
    g = b.groupBy(*by).agg(
        F.sum("__bw").alias("__tot"),
        F.sum("__bs").alias("__S"),
        F.sum(F.col("__bs") * (F.col("__off") + F.col("__bw") / 2)).alias("__swxc"),
        F.sum(F.col("__range") * F.col("__bw") * F.col("__bw")).alias("__err"),
    )
    value = F.when(F.col("__S") != 0, F.lit(2.0) * F.col("__swxc") / (F.col("__tot") * F.col("__S")) - F.lit(1.0))
    bound = F.when(F.col("__S") != 0, F.col("__err") / (F.col("__tot") * F.abs(F.col("__S"))))
    g = g.select(*by, value.alias("gini"), bound.alias("__bound"))
    ok = F.col("__bound") <= F.lit(tolerance) * F.abs(F.col("gini"))
    good = g.where(ok).select(*by, "gini")
    loose = g.where(~ok | F.col("gini").isNull()).select(*by)
    redo = keyed_join(counted(df, x, w), loose, by, "left_semi", broadcast=True)
    exact = gini(redo, x, w, by).select(*by, "gini")
    return good.unionByName(exact)


def values_at_weights(df: DataFrame, x: str, w: str, by: Sequence[str], targets: Sequence[Callable[[Column], Column]]) -> DataFrame:
    """Per group, for each target t(W) (a function of the group's total
    weight W): the smallest x whose cumulative weight in ascending x reaches
    t(W), else the largest x. Returns ``by``, ``__tot`` (W) and ``__v0``,
    ``__v1``... in target order.

    Exact: bucket totals locate the bucket holding each target, and only the
    rows of those buckets are sorted (equal values merged first).
    """
    by = list(by)
    rows, _ = _bucketed(df, x, w, by)
    # The bucketed rows feed both the bucket totals and the refinement.
    rows = materialised(rows)
    per_bucket = rows.groupBy(*by, "__b").agg(F.sum("__w").alias("__bw"))
    upto = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.select(
        *by, "__b", "__bw", F.sum("__bw").over(upto).alias("__end"), F.sum("__bw").over(Window.partitionBy(*by)).alias("__tot")
    )
    tot = F.col("__tot")
    found = per_bucket.groupBy(*by).agg(
        F.max("__tot").alias("__tot"),
        F.max("__b").alias("__last"),
        *[F.min(F.when(F.col("__end") >= t(tot), F.col("__b"))).alias(f"__t{i}") for i, t in enumerate(targets)],
    )
    cells = [
        F.struct(F.lit(i).alias("i"), t(tot).alias("t"), F.coalesce(F.col(f"__t{i}"), F.col("__last")).alias("__b"))
        for i, t in enumerate(targets)
    ]
    wanted = found.select(*by, F.explode(F.array(*cells)).alias("c")).select(*by, "c.i", "c.t", "c.__b")
    starts = per_bucket.select(*by, "__b", (F.col("__end") - F.col("__bw")).alias("__off"))
    # One row per (group, target): a bounded table.
    wanted = keyed_join(wanted, starts, [*by, "__b"], "inner", broadcast=True)
    hot = wanted.select(*by, "__b").distinct()
    inside = keyed_join(rows, hot, [*by, "__b"], "left_semi", broadcast=True)
    vals = inside.groupBy(*by, "__b", "__x").agg(F.sum("__w").alias("__vw"))
    local = Window.partitionBy(*by, "__b").orderBy("__x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vals = vals.withColumn("__c", F.sum("__vw").over(local))
    joined = keyed_join(vals, wanted, [*by, "__b"], "inner", broadcast=True)
    reached = F.col("__off") + F.col("__c") >= F.col("t")
    picked = joined.groupBy(*by, "i").agg(F.coalesce(F.min(F.when(reached, F.col("__x"))), F.max("__x")).alias("q"))
    wide = picked.groupBy(*by).agg(*[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"__v{i}") for i in range(len(targets))])
    return keyed_join(wide, found.select(*by, "__tot"), by, "inner")
