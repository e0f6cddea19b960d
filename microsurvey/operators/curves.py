"""Comparing Lorenz curves of many groups at every point where one bends.

Curves are piecewise linear, so the largest difference between two lies at a
bend of either. Every segment carries its start and slope; in order of the
population share p, the latest segment of each curve gives its height at any p.
So one pass in that order compares each bend with all other curves, instead of
joining the points of every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from microsurvey.functions.columns import keyed_join
from microsurvey.operators.prefix import DEFAULT_ROWS_PER_BUCKET, running_sums
from microsurvey.operators.quantiles import counted

#: Differences closer to zero than this count as none.
NEGLIGIBLE = 1e-6


def curve_differences(df: DataFrame, x: str, w: str, by: str, group: str, groups: list[str], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Rows (by, a, b, lorenz_max, lorenz_min, general_max, general_min): the
    largest and smallest difference of a's curve less b's, for each two of
    ``groups`` (few names, in order) that ``by`` has, a being the earlier one.

    The Lorenz curve of a group is its share of income held by its poorest part
    p; the general curve is that times its mean income. Groups without a
    positive mean are left out.
    """
    values = counted(df, x, w).where(F.col(group).isin(groups)).groupBy(by, group, F.col(x).alias("x")).agg(F.sum(w).alias("w"))
    ranked = running_sums(values, [by, group], "x", {"c": "w", "s": F.col("w") * F.col("x")}, rows_per_bucket=rows_per_bucket).where("s_total > 0")
    mean = F.col("s_total") / F.col("c_total")
    start = F.struct(
        ((F.col("c") - F.col("w")) / F.col("c_total")).alias("p"), ((F.col("s") - F.col("w") * F.col("x")) / F.col("s_total")).alias("height"),
        (F.col("x") / mean).alias("slope"), mean.alias("mean"),
    )
    segments = ranked.select(by, group, start.alias("at"))
    most = segments.groupBy(by).count().agg(F.max("count")).first()[0] or 0
    buckets = 1 + most // rows_per_bucket  # ranges of p, so that no task needs a whole year
    segments = segments.withColumn("bucket", F.floor(F.col("at.p") * buckets))

    # The latest segment of each curve before a range starts.
    latest = segments.groupBy(by, "bucket").agg(*[F.max(F.when(F.col(group) == g, F.col("at"))).alias(f"l{i}") for i, g in enumerate(groups)])
    earlier = Window.partitionBy(by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(by, "bucket", *[F.max(f"l{i}").over(earlier).alias(f"l{i}") for i in range(len(groups))])
    rows = keyed_join(segments, carried, [by, "bucket"])
    until = Window.partitionBy(by, "bucket").orderBy("at.p").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(by, group, "at", *[F.coalesce(F.max(F.when(F.col(group) == g, F.col("at"))).over(until), F.col(f"l{i}")).alias(f"l{i}") for i, g in enumerate(groups)])

    def lorenz(i: int) -> Column:
        other = F.col(f"l{i}")
        return other["height"] + (F.col("at.p") - other["p"]) * other["slope"]

    apart = [(F.col("at.height") - lorenz(i), F.col("at.height") * F.col("at.mean") - lorenz(i) * F.col(f"l{i}.mean")) for i in range(len(groups))]
    ends = [F.col("at.mean") - F.col(f"l{i}.mean") for i in range(len(groups))]  # at p = 1 the general curves reach their means
    other = F.array(*[
        F.struct(F.lit(i).alias("j"), F.max(d).alias("lorenz_max"), F.min(d).alias("lorenz_min"), F.greatest(F.max(g), F.max(end)).alias("general_max"), F.least(F.min(g), F.min(end)).alias("general_min"))
        for i, ((d, g), end) in enumerate(zip(apart, ends, strict=True))
    ])
    number = F.array_position(F.array(*map(F.lit, groups)), F.col(group)) - 1
    found = rows.groupBy(by, group).agg(other.alias("others")).select(by, number.alias("i"), F.explode("others").alias("o")).where("i <> o.j and o.lorenz_max is not null")
    forward, names = F.col("i") < F.col("o.j"), F.array(*map(F.lit, groups))
    turned = [F.when(forward, F.col(f"o.{n}_{e}")).otherwise(-F.col(f"o.{n}_{f}")).alias(f"{n}_{e}") for n in ("lorenz", "general") for e, f in (("max", "min"), ("min", "max"))]
    pairs = found.select(by, F.least("i", "o.j").alias("i"), F.greatest("i", "o.j").alias("j"), *turned).groupBy(by, "i", "j")
    extremes = [(F.max if c.endswith("max") else F.min)(c).alias(c) for c in ("lorenz_max", "lorenz_min", "general_max", "general_min")]
    clean = lambda c: F.when(F.abs(c) < NEGLIGIBLE, F.lit(0.0)).otherwise(F.col(c)).alias(c)
    pairs = pairs.agg(*extremes)
    at = lambda i: F.element_at(names, (F.col(i) + 1).cast("int"))
    return pairs.select(by, at("i").alias("a"), at("j").alias("b"), *[clean(c) for c in pairs.columns[3:]])
