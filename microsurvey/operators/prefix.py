"""Distributed running sums in value order, the base of every rank statistic.

Quantiles, deciles, the Gini coefficient and the Lorenz curve all need, per
group, the cumulative weight of the rows up to and including each row in
ascending value order. A window partitioned by the group alone runs one task
per group (a survey year can hold a third of all rows), and one without a
partition runs a single task. Instead:

1. One aggregation counts the rows of each group and folds the counts to a
   single row: the number of groups and the keys of the groups larger than
   one bucket. Only those large groups get a quantile sketch of the value
   (and of the tie-break key); the sketches are small (at most
   ``MAX_BUCKETS`` numbers per group) and are collected once to fix the
   bucket bounds, so every branch of the plan sees the same buckets. Small
   groups stay in one bucket.
2. Each row gets a bucket by binary search over its group's bounds, in the
   lexicographic order of (value, key). A value so frequent that it fills
   several buckets is split by key, so one hot value does not make one task.
3. Per-bucket totals, run through a window over that small table, give each
   bucket's offset within its group and the group total.
4. A running-sum window partitioned by (group, bucket) adds the offset.

Buckets only balance the work; the sums are exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from microsurvey.functions.columns import keyed_join

#: Upper limit on buckets per group, and the resolution of the sketch.
MAX_BUCKETS = 1024
#: Rows per bucket the planner aims at; a window task sorts about this many.
DEFAULT_ROWS_PER_BUCKET = 1_000_000
#: Relative accuracy parameter of the quantile sketch.
SKETCH_ACCURACY = 10_000
#: Offset tables up to this many rows are broadcast; larger ones are joined.
BROADCAST_ROWS = 2_000_000


def _pick_bounds(qx: list, qk: list | None, n_rows: int, rows_per_bucket: int):
    """Choose composite (value, key) bucket bounds for one group.

    ``qx``/``qk`` are sketch quantiles of value and key at 1/MAX_BUCKETS
    steps. A bound (v, k) separates rows with (x, key) <= (v, k) from the
    rest; k = None means "after every row with value v".
    """
    if not qx or n_rows <= rows_per_bucket:
        return [], []
    buckets = min(MAX_BUCKETS, max(1, math.ceil(n_rows / rows_per_bucket)))
    grid = len(qx) + 1
    chosen = [qx[min(len(qx) - 1, round(j * grid / buckets) - 1)] for j in range(1, buckets)]
    bx: list = []
    bk: list = []
    i = 0
    while i < len(chosen):
        v = chosen[i]
        run = 1
        while i + run < len(chosen) and chosen[i + run] == v:
            run += 1
        if qk and run > 1:
            # A hot value: split its rows by key at evenly spaced key quantiles.
            for j in range(1, run):
                key = qk[min(len(qk) - 1, (j * len(qk)) // run)]
                if not bk or bx[-1] != v or bk[-1] != key:
                    bx.append(v)
                    bk.append(key)
        if not bx or bx[-1] != v or bk[-1] is not None:
            bx.append(v)
            bk.append(None)
        i += run
    return bx, bk


def _bucket_index(df: DataFrame, x: str, key: str | None, n_max: int, out: str) -> DataFrame:
    """Number of bounds strictly below (x, key), by binary lifting.

    Each step is one ``when`` over array lookups, so the search stays inside
    generated code; steps are separate projections to keep expressions small.
    """
    df = df.withColumn(out, F.lit(0))
    step = 1
    while step * 2 <= n_max:
        step *= 2
    while step >= 1:
        cand = F.col(out) + F.lit(step)
        bxv = F.try_element_at(F.col("__bx"), cand)
        below = bxv < F.col(x)
        if key is not None:
            bkv = F.try_element_at(F.col("__bk"), cand)
            below = below | ((bxv == F.col(x)) & bkv.isNotNull() & (bkv < F.col(key)))
        take = (cand <= F.col("__nb")) & F.coalesce(below, F.lit(False))
        df = df.withColumn(out, F.when(take, cand).otherwise(F.col(out)))
        step //= 2
    return df


def large_groups(df: DataFrame, by: Sequence[str], rows_per_bucket: int) -> tuple[int, list]:
    """Number of groups and the keys of groups with more than
    ``rows_per_bucket`` rows, from one aggregation folded to a single row."""
    sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"))
    big = F.when(F.col("__n") > rows_per_bucket, F.struct(*[F.col(b) for b in by]))
    row = sizes.agg(F.count(F.lit(1)).alias("g"), F.collect_list(big).alias("big")).first()
    return row["g"], [tuple(r) for r in row["big"]]


def running_sums(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    sums: Mapping[str, Column | str],
    key: str | None = None,
    totals: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add inclusive running sums in ascending ``(x, key)`` order within ``by``.

    ``sums`` maps each output name to the column summed. With ``totals``, a
    column ``<name>_total`` holds the group total of each sum. Rows whose ``x``
    is null are not ranked and must be removed by the caller. ``key`` (an
    integer column, such as a household id) breaks ties in ``x``; without it
    the caller must ensure ``x`` is unique within a group (for instance by
    merging equal values first).
    """
    by = list(by)
    if key is not None and not isinstance(df.schema[key].dataType, T.IntegralType):
        raise ValueError(f"tie-break key {key!r} must be an integer column")
    if not by:
        out = running_sums(df.withColumn("__all", F.lit(0)), ["__all"], x, sums, key, totals, rows_per_bucket)
        return out.drop("__all")
    spark = df.sparkSession
    work = df.select(*df.columns, *[(F.col(v) if isinstance(v, str) else v).alias(f"__v_{n}") for n, v in sums.items()])
    names = list(sums)

    # Group sizes first, folded to one row: the largest group, the number of
    # groups and the keys of the groups larger than one bucket (at most
    # rows / rows_per_bucket of them). Small groups never reach the driver.
    n_groups, large_keys = large_groups(df, by, rows_per_bucket)
    bound_rows = []
    n_max = 0
    if large_keys:
        large = keyed_join(df, spark.createDataFrame(large_keys, df.select(*by).schema), by, "left_semi", broadcast=True)
        probs = [i / MAX_BUCKETS for i in range(1, MAX_BUCKETS)]
        aggs = [F.count(F.lit(1)).alias("__n"), F.percentile_approx(F.col(x), probs, SKETCH_ACCURACY).alias("__qx")]
        if key is not None:
            aggs.append(F.percentile_approx(F.col(key), probs, SKETCH_ACCURACY).alias("__qk"))
        for row in large.groupBy(*by).agg(*aggs).collect():
            bx, bk = _pick_bounds(row["__qx"], row["__qk"] if key is not None else None, row["__n"], rows_per_bucket)
            n_max = max(n_max, len(bx))
            bound_rows.append((*[row[b] for b in by], [float(v) for v in bx], bk, len(bx)))

    order = [F.col(x).asc()] + ([F.col(key).asc()] if key is not None else [])
    if n_max == 0:
        # Every group fits one bucket: one window per group does it all.
        win = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        whole = Window.partitionBy(*by)
        cols = [F.sum(F.col(f"__v_{n}")).over(win).alias(n) for n in names]
        if totals:
            cols += [F.sum(F.col(f"__v_{n}")).over(whole).alias(f"{n}_total") for n in names]
        return work.select(*df.columns, *cols)

    key_type = T.LongType()
    schema = T.StructType(
        [df.schema[b] for b in by]
        + [
            T.StructField("__bx", T.ArrayType(T.DoubleType())),
            T.StructField("__bk", T.ArrayType(key_type)),
            T.StructField("__nb", T.IntegerType()),
        ]
    )
    bounds = spark.createDataFrame(bound_rows, schema)
    xcol = "__xd"
    work = work.withColumn(xcol, F.col(x).cast("double"))
    # One row per large group with at most MAX_BUCKETS bounds: bounded, so
    # broadcast. Other groups find no bounds and stay in bucket 0.
    work = keyed_join(work, bounds, by, "left", broadcast=True)
    kcol = None
    if key is not None:
        kcol = "__kl"
        work = work.withColumn(kcol, F.col(key).cast("long"))
    work = _bucket_index(work, xcol, kcol, n_max, "__b").drop("__bx", "__bk", "__nb")

    per_bucket = work.groupBy(*by, "__b").agg(*[F.sum(F.col(f"__v_{n}")).alias(f"__t_{n}") for n in names])
    before = Window.partitionBy(*by).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by,
        "__b",
        *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in names],
        *([F.sum(f"__t_{n}").over(whole).alias(f"{n}_total") for n in names] if totals else []),
    )
    small = n_groups + sum(r[-1] for r in bound_rows) <= BROADCAST_ROWS
    work = keyed_join(work, offsets, [*by, "__b"], "inner", broadcast=small)

    win = (
        Window.partitionBy(*by, "__b")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cols = [(F.col(f"__o_{n}") + F.sum(F.col(f"__v_{n}")).over(win)).alias(n) for n in names]
    if totals:
        cols += [F.col(f"{n}_total") for n in names]
    return work.select(*df.columns, *cols)
