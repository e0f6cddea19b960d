"""Delete-a-group jackknife of median, poverty rate and Gini.

Each replicate leaves one group of rows out and computes the indicators anew,
the poverty line included. Instead of ranking the rows once for every
replicate, they are ranked once over all and once within their group:

- the Gini of a replicate follows from running sums of weight and income in
  both rankings, added up for each group;
- its median lies near the overall one, within the weight of one group, so only
  rows there are looked at, with a running weight for each group;
- the poverty rates of all replicates come from one pass, given their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microsurvey.functions.columns import keyed_join
from microsurvey.operators.poverty import POVERTY_FRACTION
from microsurvey.operators.prefix import DEFAULT_ROWS_PER_BUCKET, running_sums
from microsurvey.operators.quantiles import counted
from microsurvey.sources.store import materialised


def jackknifed_indicators(
    df: DataFrame, x: str, w: str, key: str, by: str, groups: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per value of ``by``: ``median``, ``pov``, ``gini``, each with its standard
    error ``<name>_se``, and ``n_groups``.

    A row's group is ``key`` (an integer that is unique within ``by``) modulo
    ``groups``. With K groups present, a standard error is sqrt((K - 1) / K *
    sum of squared differences between replicates and the whole); it is null
    for K < 2 and where any of these values is null.
    """
    rows = counted(df, x, w).select(by, F.col(x).cast("double").alias("x"), F.col(w).cast("double").alias("w"), F.col(key).alias("key"))
    rows = rows.withColumn("g", F.pmod("key", F.lit(groups)).cast("int"))
    wx = F.col("w") * F.col("x")
    ranked = running_sums(rows, [by], "x", {"c": "w", "s": wx}, "key", rows_per_bucket=rows_per_bucket)
    ranked = materialised(running_sums(ranked, [by, "g"], "x", {"cg": "w", "sg": wx}, "key", rows_per_bucket=rows_per_bucket))

    later_income = (F.col("s_total") - F.col("s")) - (F.col("sg_total") - F.col("sg"))
    parts = ranked.groupBy(by, "g").agg(
        F.sum("w").alias("t"), F.sum(wx).alias("i"), F.sum(wx * F.col("c")).alias("a"), F.sum(wx * F.col("w") / 2).alias("b"), F.sum(F.col("w") * later_income).alias("d")
    )
    whole = parts.groupBy(by).agg(
        *[F.sum(c).alias(f"all_{c}") for c in "tiab"],
        F.max("t").alias("most"),
        F.map_from_entries(F.collect_list(F.struct("g", "t"))).alias("weights"),  # one entry for each group
        F.count("*").cast("int").alias("n_groups"),
    )

    def ratio(area: Column, weight: Column, income: Column) -> Column:
        return F.when((weight > 0) & (income != 0), 2 * area / (weight * income) - 1)

    parts = keyed_join(parts, whole, [by])
    all_of, less = (lambda c: F.col(f"all_{c}")), (lambda c: F.col(f"all_{c}") - F.col(c))
    ginis = parts.select(by, "g", ratio(less("a") - F.col("d") - less("b"), less("t"), less("i")).alias("gini_g"))

    medians = _medians(ranked, whole, by, groups, rows_per_bucket)
    lined = keyed_join(ranked.select(by, "x", "w", "g"), medians, [by])
    line = lambda i: F.element_at("medians", i + 1) * POVERTY_FRACTION
    poor = lambda i: F.coalesce(F.sum(F.when((F.col("x") < line(i)) & (F.col("g") != i), F.col("w"))), F.lit(0.0))
    rates = lined.groupBy(by).agg(F.array(*[poor(i) for i in range(groups)], poor(groups)).alias("poor"))

    each = keyed_join(keyed_join(keyed_join(ginis, medians, [by]), rates, [by]), whole, [by])
    own = lambda array: F.element_at(array, F.col("g") + 1)
    left = F.col("all_t") - F.col("weights")[F.col("g")]
    values = {
        "median": (own("medians"), F.element_at("medians", -1)),
        "pov": (F.when(left > 0, own("poor") / left), F.element_at("poor", -1) / all_of("t")),
        "gini": (F.col("gini_g"), ratio(all_of("a") - all_of("b"), all_of("t"), all_of("i"))),
    }
    each = each.select(by, "n_groups", *[v.alias(n) for n, (_, v) in values.items()], *[((r - v) * (r - v)).alias(f"{n}_off") for n, (r, v) in values.items()])
    k = F.col("n_groups")
    errors = [F.when((k > 1) & (F.count(f"{n}_off") == k), F.sqrt((k - 1) / k * F.sum(f"{n}_off"))).alias(f"{n}_se") for n in values]
    return each.groupBy(by, "n_groups", *values).agg(*errors).select(by, *[c for n in values for c in (n, f"{n}_se")], "n_groups")


def _medians(ranked: DataFrame, whole: DataFrame, by: str, groups: int, rows_per_bucket: int) -> DataFrame:
    """Array ``medians`` per value of ``by``: the step-rule median without each
    group, and at last that of all rows."""
    near = keyed_join(ranked.select(by, "x", "w", "key", "g", "c"), whole.select(by, "all_t", "most", "weights"), [by])
    middle = F.col("all_t") / 2
    before = near.where(F.col("c") < middle - F.col("most")).groupBy(by, "g").agg(F.sum("w").alias("t"))
    before = before.groupBy(by).agg(F.map_from_entries(F.collect_list(F.struct("g", "t"))).alias("before"))
    near = near.where((F.col("c") >= middle - F.col("most")) & (F.col("c") - F.col("w") <= middle + F.col("most")))
    sums = {f"c{i}": F.when(F.col("g") == i, F.col("w")).otherwise(0.0) for i in range(groups)}
    near = keyed_join(running_sums(near, [by], "x", sums, "key", totals=False, rows_per_bucket=rows_per_bucket), before, [by], "left")
    of = lambda table, i: F.coalesce(F.try_element_at(table, F.lit(i)), F.lit(0.0))

    def median(i: int) -> Column:
        enough = F.col("c") - of("before", i) - F.col(f"c{i}") >= (F.col("all_t") - of("weights", i)) / 2
        return F.min(F.when(enough & (F.col("all_t") > of("weights", i)), F.col("x")))

    return near.groupBy(by).agg(F.array(*[median(i) for i in range(groups)], F.min(F.when(F.col("c") >= middle, F.col("x")))).alias("medians"))
