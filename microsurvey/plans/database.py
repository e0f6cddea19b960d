"""The 68-column household table, the 2018 single-wave income table, and
reports that need person-level features rolled up to households.

Every feature block is keyed by (ecv_year, hh_id) and aggregated before it is
joined, so the assembly is a chain of joins on one key: after the first
exchange on that key the following joins reuse its partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microsurvey.functions.columns import keyed_join, safe_div
from microsurvey.operators.poverty import attach_lines
from microsurvey.operators.quantiles import assign_deciles, counted, decile_limits
from microsurvey.plans import households as hh
from microsurvey.plans import income as inc
from microsurvey.plans import persons as pers
from microsurvey.sources import waves
from microsurvey.sources.tables import SurveyTables, by_key
from microsurvey.sources.typed_csv import latest_files, read_declared

HH = ["ecv_year", "hh_id"]

#: Column order of the household table.
HOUSEHOLD_COLUMNS = [
    "ecv_year", "hh_id", "hh_weight", "hh_region", "hh_urb_hi", "hh_urb_lo", "hh_size", "hh_cunits",
    "hh_type", "hh_inc", "hh_tr", "hh_trp", "hh_arope", "hh_matdep",
    "hh_house_own", "hh_house_rent", "hh_house_free", "hh_mortgage",
    "hh_n_female", "hh_educ_none", "hh_educ_prim", "hh_educ_sec_lo", "hh_educ_sec_hi", "hh_educ_sup",
    "hh_bad_health", "hh_never_worked", "hh_white_collar",
    "hh_mean_age", "hh_n_lt5", "hh_n_5_14", "hh_n_ge_65",
    "head_id", "head_indiv_factor", "head_birth_year", "head_age", "head_female", "hh_low_job", "hh_eu2020",
    "head_partner", "head_bad_health", "head_country_es", "head_country_eu", "head_country_other",
    "head_nation_es", "head_nation_eu", "head_nation_other", "head_educ_none", "head_educ_prim",
    "head_educ_sec_lo", "head_educ_sec_hi", "head_educ_sup", "head_never_worked", "head_exper",
    "head_white_collar",
    "head_wage_full", "head_wage_part", "head_self_full", "head_self_part", "head_unem", "head_retired",
    "head_other_inactive",
    "hh_wage_full", "hh_wage_part", "hh_self_full", "hh_self_part", "hh_unem", "hh_retired",
    "hh_other_inactive",
]


def household_database(t: SurveyTables) -> DataFrame:
    """One row per register household and year with base, housing, adult,
    age, head and activity features. Feature blocks a household lacks stay
    null (not 0).

    The register-detail join gives base and housing columns in one pass; the
    adult table (de-duplicated once) feeds the adult roll-up and the head
    lookup; persons feed the age profile. All roll-ups are keyed by
    (ecv_year, hh_id), the key of the final joins.
    """
    register = by_key(t.hh_register(), "DB010", "DB030")
    rows = hh.with_region(hh.household_rows(register, t.hh_detail()), t.region_labels())
    base = rows.select(
        *[c for c in hh.base_columns()],
        *[c.cast("int").alias(n) for n, c in hh.tenure_columns(F.col("ecv_year")).items()],
        F.col("HB080").alias("head_id"),
    )
    adults = pers.harmonised_adults(t, with_months=True)
    # Head ids come from the detail rows alone; the base join is not repeated.
    head_ids = t.hh_detail().select(
        F.col("HB010").alias("ecv_year"), F.col("HB030").alias("hh_id"), F.col("HB080").alias("head_id")
    )
    heads = pers.head_features_of(head_ids, adults).drop("head_id")
    out = (
        base.join(pers.household_adult_rollup(adults), HH, "left")
        .join(pers.household_age_profile(t), HH, "left")
        .join(heads, HH, "left")
    )
    return out.select(*HOUSEHOLD_COLUMNS)


def income_distribution(t: SurveyTables) -> DataFrame:
    """Household income table with age-sex composition, region, and each
    year's deciles and quintiles of income per consumption unit."""
    rows = hh.with_region(hh.household_rows(t.hh_register(), t.hh_detail()), t.region_labels(), out="region")
    rows = rows.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), F.col("hh_id").cast("long").alias("hh_id"),
        F.col("HX040").alias("people"), F.col("HX240").alias("cunits"), F.col("DB090").alias("weight"),
        F.col("vhRentaa").alias("ydisp_hh"), F.col("vhRentaAIa").alias("ydisp_ir_hh"),
        safe_div(F.col("vhRentaa"), F.col("HX240")).alias("ydisp_cu"),
        safe_div(F.col("vhRentaAIa"), F.col("HX240")).alias("ydisp_ir_cu"),
        "region",
        (F.col("DB090") * F.col("HX040")).alias("__w"),
    )
    # Limits need no composition, so persons are joined and read only once.
    limits = decile_limits(counted(rows, "ydisp_cu", "__w"), "ydisp_cu", "__w", ["ecv_year"])
    rows = assign_deciles(rows, "ydisp_cu", limits, ["ecv_year"])
    rows = rows.join(pers.age_sex_composition_of(t.person_register()), HH, "left")
    bands = ["age_15", "age_16_29", "age_30_44", "age_45_64", "age_65"]
    counts = [f"f_{b}" for b in bands] + [f"m_{b}" for b in bands] + ["men", "women"] + bands
    return rows.select(
        *HH, "people", "cunits", "weight", "ydisp_hh", "ydisp_ir_hh", "ydisp_cu", "ydisp_ir_cu", *counts,
        "region", "decile", "quintile",
    )


def income_distribution_2018(t: SurveyTables, year: int = 2018) -> DataFrame:
    """The income table of one wave."""
    wave = t.with_frames(
        hh_register=t.hh_register().where(F.col("DB010") == year),
        hh_detail=t.hh_detail().where(F.col("HB010") == year),
        person_register=t.raw("person_register").where(F.col("RB010") == year),
    )
    return income_distribution(wave).drop("ecv_year")


def income_study(spark: SparkSession, files: DataFrame, dictionary: DataFrame, regions: DataFrame) -> DataFrame:
    """The income table of every delivered year, from CSV wave files.

    ``files`` has one row for each delivered file: type (d, h, r or p), year,
    chunk_id, delivered_at and path; the latest delivery of a chunk counts.
    """
    wanted = waves.wanted_variables(dictionary)
    paths: dict[str, dict[int, list[str]]] = {}
    for r in latest_files(files).orderBy("year", "path").collect():  # one row for each file
        paths.setdefault(r["type"], {}).setdefault(r["year"], []).append(r["path"])
    frames = {
        waves.TABLE_OF_TYPE[kind]: read_declared(spark, paths.get(kind, {}).values(), wanted[kind], waves.KEY_VARIABLES[kind])
        for kind in ("d", "h", "r")
    }
    return income_distribution(SurveyTables.from_frames(spark, {**frames, "region_labels": regions}))


def _distinct_count_by_year(df: DataFrame, year: str, key: str, name: str) -> DataFrame:
    return df.select(F.col(year).alias("year"), F.col(key).alias("__k")).distinct().groupBy("year").agg(
        F.count(F.lit(1)).alias(name)
    )


def household_link_audit(t: SurveyTables) -> DataFrame:
    """Yearly counts of missing, orphan and repeated records across the four
    stacked tables. Each count is a small per-year table; they are stacked
    and folded into one row per year."""
    reg = t.hh_register().select(F.col("DB010").alias("y"), F.col("DB030").alias("h")).distinct()
    det_raw = t.hh_detail()
    det = det_raw.select(F.col("HB010").alias("y"), F.col("HB030").alias("h")).distinct()
    pr_raw = t.raw("person_register")
    ad_raw = t.raw("adult_detail")
    persons = t.person_register()
    adults = t.adult_detail()
    pkeys = persons.select(F.col("RB010").alias("y"), F.col("RB030").alias("i"))
    akeys = adults.select(F.col("PB010").alias("y"), F.col("PB030").alias("i"))

    def per_year(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.col("y").alias("year")).agg(F.count(F.lit(1)).alias("n")).withColumn("metric", F.lit(name))

    heads = det_raw.select(F.col("HB010").alias("y"), F.col("HB030").alias("h"), F.col("HB080").alias("i"))
    reg_heads = reg.join(heads, ["y", "h"], "left")
    akeys_h = akeys.withColumn("h", F.floor(F.col("i") / 100).cast("long")).withColumn("__a", F.lit(1))
    # Null head ids are unresolved without a join (null keys would crowd one partition).
    head_res = (
        reg_heads.where(F.col("i").isNotNull())
        .join(akeys_h, ["y", "h", "i"], "left")
        .where(F.col("__a").isNull())
        .select("y", "h", "i")
        .unionByName(reg_heads.where(F.col("i").isNull()).select("y", "h", "i"))
    )

    old_p = persons.where((F.col("RB010") - F.col("RB080")) >= 16).select(
        F.col("RB010").alias("y"), F.col("RB030").alias("i")
    )
    parts = [
        per_year(reg, "n_households"),
        per_year(reg.join(det, ["y", "h"], "left_anti"), "detail_missing"),
        per_year(det.join(reg, ["y", "h"], "left_anti"), "detail_orphans"),
        per_year(
            pkeys.withColumn("h", F.floor(F.col("i") / 100).cast("long")).join(reg, ["y", "h"], "left_anti"),
            "person_orphans",
        ),
        per_year(akeys.join(pkeys, ["y", "i"], "left_anti"), "adult_orphans"),
        per_year(old_p.join(akeys, ["y", "i"], "left_anti"), "adults_missing"),
        per_year(head_res, "head_unresolved"),
        pr_raw.groupBy(F.col("RB010").alias("year")).agg(F.count(F.lit(1)).alias("n")).withColumn("metric", F.lit("person_rows")),
        per_year(pkeys, "person_distinct"),
        ad_raw.groupBy(F.col("PB010").alias("year")).agg(F.count(F.lit(1)).alias("n")).withColumn("metric", F.lit("adult_rows")),
        per_year(akeys, "adult_distinct"),
        per_year(det, "__detail_years"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def m(name: str):
        return F.coalesce(F.sum(F.when(F.col("metric") == name, F.col("n"))), F.lit(0)).cast("long")

    out = stacked.groupBy("year").agg(
        m("n_households").alias("n_households"),
        m("detail_missing").alias("detail_missing"),
        m("detail_orphans").alias("detail_orphans"),
        m("person_orphans").alias("person_orphans"),
        m("adult_orphans").alias("adult_orphans"),
        m("adults_missing").alias("adults_missing"),
        m("head_unresolved").alias("head_unresolved"),
        (m("person_rows") - m("person_distinct")).alias("person_repeats"),
        (m("adult_rows") - m("adult_distinct")).alias("adult_repeats"),
    )
    return out.select(F.col("year").cast("int").alias("year"), *[c for c in out.columns if c != "year"])


def sample_sizes(t: SurveyTables) -> DataFrame:
    """Yearly households, persons and adults in the sample, and people
    represented (register weight x members)."""
    rows = hh.household_rows(t.hh_register(), t.hh_detail())
    base = rows.groupBy(F.col("ecv_year").alias("year")).agg(
        F.count(F.lit(1)).alias("households"),
        F.sum(F.when(F.col("HX040").isNotNull(), F.col("DB090") * F.col("HX040"))).alias("population"),
    )
    persons = _distinct_count_by_year(t.raw("person_register"), "RB010", "RB030", "persons")
    adults = _distinct_count_by_year(t.raw("adult_detail"), "PB010", "PB030", "adults")
    out = base.join(persons, ["year"], "left").join(adults, ["year"], "left")
    return out.select(
        F.col("year").cast("int").alias("year"), "households",
        F.coalesce(F.col("persons"), F.lit(0)).cast("long").alias("persons"),
        F.coalesce(F.col("adults"), F.lit(0)).cast("long").alias("adults"),
        "population",
    )


def head_rows(t: SurveyTables) -> DataFrame:
    """Analysis rows with the head's features attached."""
    rows = inc.analysis_rows(t.with_frames(hh_register=by_key(t.hh_register(), "DB010", "DB030")))
    head = pers.household_head_features(t)
    return rows.join(head, HH, "left")


def combined_indicator_rate(t: SurveyTables) -> DataFrame:
    rows = head_rows(t)
    w = F.col("w")
    ok = w.isNotNull() & (w > 0)
    rows = rows.where(ok)

    def rate(col: str):
        c = F.col(col)
        known = c.isNotNull()
        den = F.sum(F.when(known, w))
        return F.when(den > 0, F.sum(F.when(known & (c == 1), w).when(known, F.lit(0.0))) / den)

    out = rows.groupBy("ecv_year").agg(rate("hh_eu2020").alias("eu2020_rate"), rate("hh_low_job").alias("low_job_rate"))
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), "eu2020_rate", "low_job_rate")


def _profile_by(rows: DataFrame, group: str) -> DataFrame:
    lines = inc.national_lines(rows)
    c = attach_lines(counted(rows, "x", "w"), lines.select("ecv_year", "pov_line"), ["ecv_year"])
    w = F.col("w")
    return c.groupBy("ecv_year", group).agg(
        F.sum(w).alias("population"),
        (F.sum(F.when(F.col("x") < F.col("pov_line"), w).otherwise(0.0)) / F.sum(w)).alias("pov_rate"),
        F.count(F.lit(1)).alias("n_sample"),
    )


def head_main_activity(states: list[str]) -> F.Column:
    """The state with the most head months; ties go to the earlier state in
    ``states``; null when every state is 0 or null."""
    best = F.greatest(*[F.coalesce(F.col(f"head_{s}"), F.lit(0.0)) for s in states])
    out = None
    for s in states:
        cond = (F.coalesce(F.col(f"head_{s}"), F.lit(0.0)) == best) & (best > 0)
        out = F.when(cond, F.lit(s)) if out is None else out.when(cond, F.lit(s))
    return out


def poverty_by_head_activity(t: SurveyTables) -> DataFrame:
    rows = head_rows(t).withColumn("head_activity", head_main_activity(pers.STATES))
    prof = _profile_by(rows, "head_activity")
    return prof.select(F.col("ecv_year").cast("int").alias("ecv_year"), "head_activity", "population", "pov_rate", "n_sample")


def head_trait(prefix: str, names: list[str]) -> F.Column:
    """The first of ``names`` whose dummy ``head_<prefix>_<name>`` is 1, else null."""
    return F.coalesce(*[F.when(F.col(f"head_{prefix}_{name}") == 1, F.lit(name)) for name in names])


EDUCATION_LEVELS = ["none", "prim", "sec_lo", "sec_hi", "sup"]


def poverty_by_head_education(t: SurveyTables) -> DataFrame:
    rows = head_rows(t).withColumn("head_educ", head_trait("educ", EDUCATION_LEVELS))
    prof = _profile_by(rows, "head_educ")
    return prof.select(F.col("ecv_year").cast("int").alias("ecv_year"), "head_educ", "population", "pov_rate", "n_sample")


def poverty_by_age_band(t: SurveyTables) -> DataFrame:
    """Headcount of people in each age band, weighting each household by its
    register weight times its members in the band."""
    rows = inc.analysis_rows(t)
    lines = inc.national_lines(rows)
    comp = pers.age_sex_composition(t)
    c = attach_lines(counted(rows, "x", "w"), lines.select("ecv_year", "pov_line"), ["ecv_year"])
    c = c.join(comp, HH, "left")
    years = lines.select("ecv_year")
    aggs = []
    bands = [b for b, _, _ in pers.BANDS]
    for b in bands:
        v = F.col("DB090") * F.col(b)
        aggs.append(F.sum(v).alias(f"p_{b}"))
        aggs.append(F.sum(F.when(F.col("x") < F.col("pov_line"), v).when(v.isNotNull(), F.lit(0.0))).alias(f"q_{b}"))
    agg = c.groupBy("ecv_year").agg(*aggs)
    agg = keyed_join(years, agg, ["ecv_year"], "left")
    cells = [
        F.struct(F.lit(b).alias("band"), F.coalesce(F.col(f"p_{b}"), F.lit(0.0)).alias("people"), F.col(f"q_{b}").alias("poor"))
        for b in bands
    ]
    long = agg.select("ecv_year", F.explode(F.array(*cells)).alias("c"))
    return long.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), F.col("c.band").alias("band"), F.col("c.people").alias("people"),
        safe_div(F.col("c.poor"), F.col("c.people")).alias("pov_rate"),
    )


def yearly_indicator_panel(t: SurveyTables) -> DataFrame:
    """Headline indicators per year: population, mean, median, line,
    headcount, Gini, S80/S20, Palma and deprivation rate."""
    rows = inc.analysis_rows(t)
    report = inc.poverty_report_of(rows)
    pop = counted(rows, "x", "w").groupBy("ecv_year").agg(F.sum("w").alias("population"))
    g = inc.gini(rows, "x", "w", ["ecv_year"]).select("ecv_year", "gini")
    d = inc.deciles_of(rows).withColumn("inc_cu", F.col("x"))
    s = inc._ratio_by_year(d, "quintile", [5], [1], "s80_s20")
    p = inc._ratio_by_year(d, "decile", [10], [1, 2, 3, 4], "palma")
    dep = inc.deprivation_rate(t).select("ecv_year", "matdep_rate")
    out = report.select("ecv_year", "ymean", "inc_med", "pov_line", "pov")
    for part in (pop, g, s, p, dep):
        out = keyed_join(out, part.withColumn("ecv_year", F.col("ecv_year").cast("int")), ["ecv_year"], "left")
    return out.select("ecv_year", "population", "ymean", "inc_med", "pov_line", "pov", "gini", "s80_s20", "palma", "matdep_rate")
