"""Income, poverty and inequality reports over the household table.

Every report starts from the analysis rows of :func:`income_rows`: one per
register household, weighted by register weight x members (so statistics
describe people), with income per consumption unit ``x``. Rows with a known
positive weight form the survey design; those that also have a known income
are the counted rows of the income statistics.

National lines and deciles are computed per year and then broadcast onto the
rows, so subgroups (regions, household types, tenure...) are always measured
against the national line and national deciles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microsurvey.functions.columns import keyed_join, safe_div
from microsurvey.operators.estimates import survey_means, weighted_mean
from microsurvey.operators.inequality import attach, gini, group_mean_ratio, lorenz_points, weighted_ranks
from microsurvey.operators.poverty import attach_lines, headcount, poverty_lines, with_poverty_flags
from microsurvey.operators.prefix import running_sums
from microsurvey.operators.quantiles import (
    assign_deciles,
    counted,
    decile_limits,
    step_quantiles,
)
from microsurvey.plans.households import income_rows, tenure_columns, with_region
from microsurvey.sources.tables import SurveyTables

YEAR = ["ecv_year"]


def analysis_rows(t: SurveyTables) -> DataFrame:
    return income_rows(t.hh_register(), t.hh_detail())


def regional_rows(t: SurveyTables) -> DataFrame:
    """Analysis rows with ``region`` (label or null) and its ``label_order``."""
    rows = with_region(analysis_rows(t), t.region_labels(), out="region", order="label_order")
    return rows


def national_lines(rows: DataFrame) -> DataFrame:
    """Yearly step-rule median and poverty line (60% of it)."""
    return poverty_lines(rows, "x", "w", YEAR)


# ---------------------------------------------------------------- report

def poverty_report(t: SurveyTables) -> DataFrame:
    """Yearly weighted mean income per consumption unit with standard error,
    step-rule median, poverty line and FGT(0, 1, 2) with standard errors."""
    return poverty_report_of(analysis_rows(t))


def poverty_report_of(rows: DataFrame) -> DataFrame:
    from microsurvey.sources.store import materialised

    rows = materialised(rows.select("ecv_year", "hh_id", "x", "w"))
    lines = national_lines(rows)
    flags = with_poverty_flags(attach_lines(rows, lines, YEAR), "x")
    est = survey_means(
        flags,
        ["x", "pov", "pov_gap", "pov_gap_sq"],
        "w",
        YEAR,
        mean_names=["ymean", "pov", "pov_gap", "pov_gap_sq"],
    )
    out = keyed_join(est, lines, YEAR, "left")
    return out.select(
        F.col("ecv_year").cast("int").alias("ecv_year"),
        "ymean", "ymean_se", "inc_med", "pov_line",
        "pov", "pov_se", "pov_gap", "pov_gap_se", "pov_gap_sq", "pov_gap_sq_se",
    )


def fgt_long(t: SurveyTables) -> DataFrame:
    """The yearly FGT indices as (year, measure, value) rows for charting."""
    report = poverty_report(t)
    kept = report.drop(*[c for c in report.columns if c.endswith("_se")])
    return kept.select("ecv_year", "pov", "pov_gap", "pov_gap_sq").unpivot(
        ["ecv_year"], ["pov", "pov_gap", "pov_gap_sq"], "measure", "value"
    )


# ---------------------------------------------------------------- inequality

def gini_by_year(t: SurveyTables) -> DataFrame:
    g = gini(analysis_rows(t), "x", "w", YEAR)
    return g.select(F.col("ecv_year").cast("int").alias("ecv_year"), "gini")


def gini_by_region(t: SurveyTables) -> DataFrame:
    g = gini(regional_rows(t), "x", "w", [*YEAR, "region", "label_order"])
    return g.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), "region", "label_order", "gini",
        F.col("n_rows").alias("n_sample"),
    )


def interpolated_lines(rows: DataFrame) -> DataFrame:
    """Yearly interpolated weighted median and the 60% line."""
    return poverty_lines(rows, "x", "w", YEAR, method="interpolated")


def gini_among_poor(t: SurveyTables) -> DataFrame:
    rows = analysis_rows(t)
    lines = interpolated_lines(rows)
    poor = attach_lines(counted(rows, "x", "w"), lines, YEAR).where(F.col("x") < F.col("pov_line"))
    g = gini(poor, "x", "w", YEAR)
    return g.select(F.col("ecv_year").cast("int").alias("ecv_year"), "gini", F.col("n_rows").alias("n_poor"))


def weighted_rank(t: SurveyTables) -> DataFrame:
    r = weighted_ranks(analysis_rows(t), "x", "w", "hh_id", YEAR)
    return r.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), "hh_id", F.col("x").alias("inc_cu"), "w",
        "cum_weight", "rank",
    )


def lorenz_curve(t: SurveyTables) -> DataFrame:
    rows = analysis_rows(t).select("ecv_year", "hh_id", "x", "w")
    pts = lorenz_points(rows, "x", "w", "hh_id", YEAR)
    return pts.select(F.col("ecv_year").cast("int").alias("ecv_year"), "hh_id", "x_rank", "pop_share", "income_share")


def decile_limits_by_year(t: SurveyTables) -> DataFrame:
    lim = decile_limits(analysis_rows(t), "x", "w", YEAR)
    return lim.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), F.posexplode("limits").alias("k", "limit")
    ).select("ecv_year", F.col("k").cast("int").alias("k"), (F.col("k") / F.lit(10.0)).alias("p"), "limit")


def deciles_of(rows: DataFrame) -> DataFrame:
    """Counted rows with national decile and quintile of their year."""
    c = counted(rows, "x", "w")
    return assign_deciles(c, "x", decile_limits(c, "x", "w", YEAR), YEAR)


def household_deciles(t: SurveyTables) -> DataFrame:
    d = deciles_of(analysis_rows(t))
    return d.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), F.col("hh_id").cast("long").alias("hh_id"),
        F.col("x").alias("inc_cu"), "w", "decile", "quintile",
    )


def _group_means(d: DataFrame, group: str) -> DataFrame:
    return (
        d.where(F.col(group).isNotNull())
        .groupBy("ecv_year", group)
        .agg(F.sum("w").alias("population"), (F.sum(F.col("w") * F.col("inc_cu")) / F.sum("w")).alias("mean_inc"))
    )


def mean_income_by_decile(t: SurveyTables) -> DataFrame:
    return _group_means(household_deciles(t), "decile")


def mean_income_by_quintile(t: SurveyTables) -> DataFrame:
    return _group_means(household_deciles(t), "quintile")


def _ratio_by_year(d: DataFrame, group: str, top, bottom, name: str) -> DataFrame:
    ratio = group_mean_ratio(_group_means(d, group), YEAR, group, "mean_inc", top, bottom, name)
    years = d.select("ecv_year").distinct()
    return keyed_join(years, ratio, YEAR, "left", broadcast=True)


def s80_s20(t: SurveyTables) -> DataFrame:
    return _ratio_by_year(household_deciles(t), "quintile", [5], [1], "s80_s20")


def palma_ratio(t: SurveyTables) -> DataFrame:
    return _ratio_by_year(household_deciles(t), "decile", [10], [1, 2, 3, 4], "palma")


def imputed_rent_effect(t: SurveyTables) -> DataFrame:
    rows = analysis_rows(t).withColumn("x_ir", safe_div(F.col("vhRentaAIa"), F.col("HX240")))
    means = rows.groupBy("ecv_year").agg(
        weighted_mean(F.col("x"), F.col("w")).alias("mean_inc"),
        weighted_mean(F.col("x_ir"), F.col("w")).alias("mean_inc_ir"),
    )
    g = gini(rows, "x", "w", YEAR).select("ecv_year", "gini")
    g_ir = gini(rows, "x_ir", "w", YEAR).select("ecv_year", F.col("gini").alias("gini_ir"))
    out = keyed_join(g, means, YEAR, "left")
    out = keyed_join(out, g_ir, YEAR, "left")
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), "mean_inc", "mean_inc_ir", "gini", "gini_ir")


# ---------------------------------------------------------------- means and rates

def regional_mean_income_se(t: SurveyTables) -> DataFrame:
    est = survey_means(regional_rows(t), ["x"], "w", [*YEAR, "region", "label_order"], mean_names=["mean_inc"])
    return est.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), "region", "label_order",
        F.col("__W").alias("population"), "mean_inc", F.col("mean_inc_se").alias("se"),
        F.col("__m").alias("n_sample"),
    )


def fgt_by_region(t: SurveyTables) -> DataFrame:
    rows = regional_rows(t)
    lines = national_lines(rows)
    flags = with_poverty_flags(attach_lines(rows, lines, YEAR), "x")
    est = survey_means(flags, ["pov", "pov_gap", "pov_gap_sq"], "w", [*YEAR, "region", "label_order"])
    return est.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), "region", "label_order",
        "pov", "pov_se", "pov_gap", "pov_gap_se", "pov_gap_sq", "pov_gap_sq_se",
    )


def income_summary_unweighted(t: SurveyTables) -> DataFrame:
    """Unweighted yearly mean, exact median and 60% line.

    The median is taken from ranks (a running count over distinct values),
    not by gathering a year's values into one task.
    """
    return income_summary_of(analysis_rows(t))


def income_summary_of(rows: DataFrame) -> DataFrame:
    known = rows.where(F.col("x").isNotNull())
    stats = known.groupBy("ecv_year").agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean_inc"))
    vals = known.groupBy("ecv_year", "x").agg(F.count(F.lit(1)).alias("__k"))
    ranked = running_sums(vals, YEAR, "x", {"__C": "__k"})
    n = F.col("__C_total")
    lo = F.floor((n + F.lit(1)) / F.lit(2))
    hi = F.ceil((n + F.lit(1)) / F.lit(2))
    med = ranked.groupBy("ecv_year").agg(
        F.min(F.when(F.col("__C") >= lo, F.col("x"))).alias("__lo"),
        F.min(F.when(F.col("__C") >= hi, F.col("x"))).alias("__hi"),
    )
    median = F.when(F.col("__lo") == F.col("__hi"), F.col("__lo")).otherwise((F.col("__lo") + F.col("__hi")) / F.lit(2.0))
    med = med.select("ecv_year", median.alias("median_inc"))
    out = keyed_join(stats, med, YEAR, "left")
    return out.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), "n", "mean_inc", "median_inc",
        (F.lit(0.6) * F.col("median_inc")).alias("pov_line"),
    )


def poverty_rate_unweighted(t: SurveyTables) -> DataFrame:
    rows = analysis_rows(t)
    summary = income_summary_of(rows).select("ecv_year", "pov_line")
    known = attach(rows.where(F.col("x").isNotNull()), summary, YEAR)
    rate = known.groupBy("ecv_year").agg(
        (F.count(F.when(F.col("x") < F.col("pov_line"), F.lit(1))) / F.count(F.lit(1))).alias("pov_rate")
    )
    return rate.select(F.col("ecv_year").cast("int").alias("ecv_year"), "pov_rate")


def per_head_decile_cuts(t: SurveyTables) -> DataFrame:
    rows = analysis_rows(t).withColumn("x_pc", safe_div(F.col("vhRentaa"), F.col("HX040")))
    names = [f"q{k}" for k in range(11)]
    q = step_quantiles(rows, "x_pc", "w", [k / 10 for k in range(11)], YEAR, names)
    return q.select(F.col("ecv_year").cast("int").alias("ecv_year"), *names)


def deprivation_rate(t: SurveyTables) -> DataFrame:
    rows = analysis_rows(t)
    ok = rows.where(F.col("w").isNotNull() & (F.col("w") > 0) & F.col("vhMATDEP").isNotNull())
    out = ok.groupBy("ecv_year").agg(
        (F.sum(F.when(F.col("vhMATDEP") == 1, F.col("w")).otherwise(F.lit(0.0))) / F.sum("w")).alias("matdep_rate"),
        F.count(F.lit(1)).alias("n"),
    )
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), "matdep_rate", "n")


def poverty_before_transfers(t: SurveyTables) -> DataFrame:
    from microsurvey.plans.households import transfers

    rows = analysis_rows(t)
    lines = national_lines(rows)
    rows = attach_lines(rows, lines.select("ecv_year", "pov_line"), YEAR)
    hh_tr = transfers(F.col("HY022_F"), F.col("HY020"), F.col("HY022"))
    hh_trp = transfers(F.col("HY022_F"), F.col("HY020"), F.col("HY023"))
    cu = F.col("HX240")
    incomes = {
        "rate_after": F.col("x"),
        "rate_before_other": safe_div(F.col("vhRentaa") - hh_tr, cu),
        "rate_before_all": safe_div(F.col("vhRentaa") - hh_trp, cu),
    }
    out = rows.groupBy("ecv_year").agg(
        *[weighted_mean(headcount(inc, F.col("pov_line")), F.col("w")).alias(n) for n, inc in incomes.items()]
    )
    # Years with no analysis row that has a line still appear, with null rates.
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), *incomes)


def official_flag_agreement(t: SurveyTables) -> DataFrame:
    rows = analysis_rows(t)
    lines = national_lines(rows)
    c = attach_lines(counted(rows, "x", "w"), lines.select("ecv_year", "pov_line"), YEAR).where(
        F.col("vhPobreza").isNotNull()
    )
    computed = F.col("x") < F.col("pov_line")
    official = F.col("vhPobreza") == 1
    w = F.col("w")
    out = c.groupBy("ecv_year").agg(
        F.count(F.lit(1)).alias("n"),
        (F.sum(F.when(computed, w).otherwise(0.0)) / F.sum(w)).alias("computed_rate"),
        (F.sum(F.when(official, w).otherwise(0.0)) / F.sum(w)).alias("official_rate"),
        (F.sum(F.when(computed == official, w).otherwise(0.0)) / F.sum(w)).alias("agreement"),
        F.count(F.when(computed != official, F.lit(1))).alias("n_disagree"),
    )
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), "n", "computed_rate", "official_rate", "agreement", "n_disagree")


# ---------------------------------------------------------------- subgroups

def _poverty_profile(rows: DataFrame, group: list[str], extra=()) -> DataFrame:
    """Population, weighted headcount against the national line and sample
    size per (year, group) over counted rows."""
    lines = national_lines(rows)
    c = attach_lines(counted(rows, "x", "w"), lines.select("ecv_year", "pov_line"), YEAR)
    w = F.col("w")
    return c.groupBy("ecv_year", *group).agg(
        F.sum(w).alias("population"),
        (F.sum(F.when(F.col("x") < F.col("pov_line"), w).otherwise(0.0)) / F.sum(w)).alias("pov_rate"),
        F.count(F.lit(1)).alias("n_sample"),
        (F.sum(w * F.col("x")) / F.sum(w)).alias("mean_inc"),
        *extra,
    )


def regional_poverty_profile(t: SurveyTables) -> DataFrame:
    rows = regional_rows(t)
    prof = _poverty_profile(rows, ["region", "label_order"])
    g = gini(rows, "x", "w", [*YEAR, "region", "label_order"]).select(*YEAR, "region", "label_order", "gini")
    out = keyed_join(prof, g, [*YEAR, "region", "label_order"], "left")
    return out.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), "region", "label_order", "population", "mean_inc", "pov_rate", "gini"
    )


def poverty_by_household_type(t: SurveyTables) -> DataFrame:
    from microsurvey.plans.households import household_type

    rows = analysis_rows(t).withColumn("hh_type", household_type(F.col("HX060")))
    prof = _poverty_profile(rows, ["hh_type"])
    return prof.select(F.col("ecv_year").cast("int").alias("ecv_year"), "hh_type", "population", "pov_rate", "n_sample")


def gini_by_household_type(t: SurveyTables) -> DataFrame:
    """Weighted Gini of income per consumption unit within each household type
    and year; unknown types are a group of their own."""
    from microsurvey.plans.households import household_type

    rows = analysis_rows(t).withColumn("hh_type", household_type(F.col("HX060")))
    population = counted(rows, "x", "w").groupBy("ecv_year", "hh_type").agg(F.sum("w").alias("population"))
    g = keyed_join(gini(rows, "x", "w", [*YEAR, "hh_type"]), population, [*YEAR, "hh_type"])
    return g.select(F.col("ecv_year").cast("int").alias("ecv_year"), "hh_type", "gini", "population", F.col("n_rows").alias("n_sample"))


def poverty_by_urbanisation(t: SurveyTables) -> DataFrame:
    rows = analysis_rows(t).withColumn("density", F.col("DB100").cast("int"))
    prof = _poverty_profile(rows, ["density"])
    return prof.select(F.col("ecv_year").cast("int").alias("ecv_year"), "density", "population", "mean_inc", "pov_rate")


def tenure_label() -> F.Column:
    """``own``, ``rent`` or ``free`` by the tenure dummies, else null."""
    return F.coalesce(*[F.when(F.col(f"hh_house_{name}") == 1, F.lit(name)) for name in ("own", "rent", "free")])


def poverty_by_tenure(t: SurveyTables) -> DataFrame:
    rows = analysis_rows(t).withColumns(tenure_columns(F.col("ecv_year"))).withColumn("tenure", tenure_label())
    mort = F.col("hh_mortgage")
    w = F.col("w")
    extra = [
        (
            F.sum(F.when(mort == 1, w).when(mort.isNotNull(), F.lit(0.0)))
            / F.sum(F.when(mort.isNotNull(), w))
        ).alias("mortgage_share")
    ]
    prof = _poverty_profile(rows, ["tenure"], extra)
    return prof.select(F.col("ecv_year").cast("int").alias("ecv_year"), "tenure", "population", "pov_rate", "mortgage_share")


def population_totals(t: SurveyTables) -> DataFrame:
    rows = regional_rows(t)
    out = rows.groupBy("ecv_year", "region", "label_order").agg(
        F.sum("DB090").alias("households"),
        F.coalesce(F.sum(F.when(F.col("HX040").isNotNull(), F.col("DB090") * F.col("HX040"))), F.lit(0.0)).alias("persons"),
        F.count(F.lit(1)).alias("n_sample"),
    )
    return out.select(
        F.col("ecv_year").cast("int").alias("year"), "region", "label_order", "households", "persons", "n_sample"
    )


def poverty_interpolated_line_of(rows: DataFrame, people: DataFrame) -> DataFrame:
    """Interpolated-median line with headcounts for all, women and men and the
    mean gap. ``people`` holds (ecv_year, hh_id, women, men) per household.

    Each rate counts the rows whose own weight is known and positive, so a
    household of unknown size still counts for its women and men."""
    lines = interpolated_lines(rows)
    c = rows.where(F.col("x").isNotNull()).join(people, ["ecv_year", "hh_id"], "left")
    c = attach_lines(c, lines, YEAR).where(F.col("pov_line").isNotNull())
    x, z = F.col("x"), F.col("pov_line")
    poor = headcount(x, z)
    gap = F.when(x <= z, safe_div(z - x, z)).when(x > z, F.lit(0.0))
    w_women = F.col("DB090") * F.col("women")
    w_men = F.col("DB090") * F.col("men")
    out = c.groupBy("ecv_year").agg(
        F.first("inc_med", ignorenulls=True).alias("inc_med"),
        F.first("pov_line", ignorenulls=True).alias("pov_line"),
        weighted_mean(poor, F.col("w")).alias("rate"),
        weighted_mean(poor, w_women).alias("rate_women"),
        weighted_mean(poor, w_men).alias("rate_men"),
        weighted_mean(gap, F.col("w")).alias("gap"),
    )
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), "inc_med", "pov_line", "rate", "rate_women", "rate_men", "gap")


def mean_income_by_sex_of(rows: DataFrame, people: DataFrame) -> DataFrame:
    r = rows.join(people, ["ecv_year", "hh_id"], "left")
    x = F.col("x")
    out = r.groupBy("ecv_year").agg(
        weighted_mean(x, F.col("w")).alias("mean_all"),
        weighted_mean(x, F.col("DB090") * F.col("women")).alias("mean_women"),
        weighted_mean(x, F.col("DB090") * F.col("men")).alias("mean_men"),
    )
    return out.where(F.col("mean_all").isNotNull()).select(
        F.col("ecv_year").cast("int").alias("ecv_year"), "mean_all", "mean_women", "mean_men"
    )


def decile_sex_shares_of(deciles: DataFrame, people: DataFrame) -> DataFrame:
    """Share of each year's women (and men) living in each national decile.

    ``deciles`` are analysis rows with ``decile`` and the register weight
    ``DB090``; a household's women and men come from ``people``.
    """
    from pyspark.sql import Window

    d = deciles.where(F.col("decile").isNotNull()).select("ecv_year", "hh_id", "decile", "DB090")
    d = d.join(people, ["ecv_year", "hh_id"], "left")
    per = d.groupBy("ecv_year", "decile").agg(
        F.sum(F.col("DB090") * F.col("women")).alias("__fw"),
        F.sum(F.col("DB090") * F.col("men")).alias("__mw"),
    )
    year = Window.partitionBy("ecv_year")
    return per.select(
        F.col("ecv_year").cast("int").alias("ecv_year"),
        F.col("decile").cast("int").alias("decile"),
        safe_div(F.col("__fw"), F.sum("__fw").over(year)).alias("women_share"),
        safe_div(F.col("__mw"), F.sum("__mw").over(year)).alias("men_share"),
    )


# ---------------------------------------------------------------- monitoring

def approx_poverty_line(t: SurveyTables) -> DataFrame:
    """Sketch-guided weighted median, 60% line and headcount by year."""
    from microsurvey.operators.approx import sketch_step_quantiles

    rows = analysis_rows(t)
    med = sketch_step_quantiles(rows, "x", "w", [0.5], YEAR, ["inc_med"])
    lines = med.withColumn("pov_line", F.lit(0.6) * F.col("inc_med"))
    c = attach_lines(counted(rows, "x", "w"), lines, YEAR)
    w = F.col("w")
    out = c.groupBy("ecv_year").agg(
        F.first("inc_med").alias("inc_med"),
        F.first("pov_line").alias("pov_line"),
        (F.sum(F.when(F.col("x") < F.col("pov_line"), w).otherwise(0.0)) / F.sum(w)).alias("pov"),
    )
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), "inc_med", "pov_line", "pov")


def approx_decile_limits(t: SurveyTables) -> DataFrame:
    """Sketch-guided weighted decile limits by year; the ends are the exact
    minimum and maximum."""
    from microsurvey.operators.approx import sketch_step_quantiles

    rows = analysis_rows(t)
    names = [f"L{k}" for k in range(1, 10)]
    inner = sketch_step_quantiles(rows, "x", "w", [k / 10 for k in range(1, 10)], YEAR, names)
    ends = counted(rows, "x", "w").groupBy("ecv_year").agg(F.min("x").alias("L0"), F.max("x").alias("L10"))
    wide = keyed_join(ends, inner, YEAR, "left")
    cells = [F.struct(F.lit(k).alias("k"), F.col(f"L{k}").alias("limit")) for k in range(11)]
    long = wide.select("ecv_year", F.explode(F.array(*cells)).alias("c"))
    return long.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), F.col("c.k").cast("int").alias("k"),
        (F.col("c.k") / F.lit(10.0)).alias("p"), F.col("c.limit").alias("limit"),
    )


def approx_gini(t: SurveyTables) -> DataFrame:
    """Weighted Gini by year (region null: the whole year) and by year and
    region label, within 1% of the exact value."""
    from microsurvey.operators.approx import sketch_gini

    rows = regional_rows(t)
    years = sketch_gini(rows, "x", "w", YEAR).select("ecv_year", F.lit(None).cast("string").alias("region"), "gini")
    regions = sketch_gini(rows.where(F.col("region").isNotNull()), "x", "w", [*YEAR, "region"])
    out = years.unionByName(regions.select("ecv_year", "region", "gini"))
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), "region", "gini")


def bottom_decile_share_by_region(t: SurveyTables) -> DataFrame:
    """Share of each region's people in the national first decile, by year."""
    d = deciles_of(regional_rows(t)).where(F.col("decile").isNotNull())
    w = F.col("w")
    out = d.groupBy("ecv_year", "region", "label_order").agg(
        (F.sum(F.when(F.col("decile") == 1, w).otherwise(F.lit(0.0))) / F.sum(w)).alias("d1_share")
    )
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), "region", "label_order", "d1_share")


def lorenz_by_region(t: SurveyTables) -> DataFrame:
    """Lorenz points within each region label and year: every counted
    household's midpoint rank and cumulative population and income shares
    among the households of its region (the null region is its own group)."""
    rows = regional_rows(t).select("ecv_year", "region", "label_order", "hh_id", "x", "w")
    pts = lorenz_points(rows, "x", "w", "hh_id", ["ecv_year", "region"])
    return pts.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), "region", "label_order", "hh_id", "x_rank", "pop_share", "income_share"
    )
