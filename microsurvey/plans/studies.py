"""Studies over the survey tables: how sure the indicators are, what goes with
income, how regions and generations compare, and whether flags fit their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from microsurvey.functions.columns import indicator, keyed_join, safe_div
from microsurvey.operators.curves import curve_differences
from microsurvey.operators.jackknife import jackknifed_indicators
from microsurvey.operators.poverty import attach_lines
from microsurvey.operators.quantiles import counted
from microsurvey.operators.regression import grouped_regression
from microsurvey.plans import income as inc
from microsurvey.plans import persons as pers
from microsurvey.sources.tables import SurveyTables

#: Groups of households that standard errors are taken over.
REPLICATES = 50
#: Consecutive waves that are pooled for small regions.
POOLED_WAVES = 3


def indicator_standard_errors(t: SurveyTables) -> DataFrame:
    """Yearly median, poverty rate and Gini with standard errors that include
    the uncertainty of the poverty line."""
    out = jackknifed_indicators(inc.analysis_rows(t), "x", "w", "hh_id", "ecv_year", REPLICATES)
    out = out.withColumnsRenamed({"median": "inc_med", "median_se": "inc_med_se"})
    return out.withColumn("ecv_year", F.col("ecv_year").cast("int"))


def income_determinants(t: SurveyTables) -> DataFrame:
    """How log income per consumption unit goes with the head's age, sex and
    education and with density, over all years at once."""
    adults = pers.harmonised_adults(t).select("ecv_year", "hh_id", F.col("indiv_id").alias("HB080"), "age", "female", "educ")
    rows = counted(inc.analysis_rows(t), "x", "w").where("x > 0 and DB100 is not null and HB080 is not null")
    rows = rows.select("ecv_year", "hh_id", "HB080", "x", "w", "DB100").join(adults, ["ecv_year", "hh_id", "HB080"])
    rows = rows.where("age is not null and female is not null and educ is not null")
    age, educ = (F.col("age") - 50) / 10, F.col("educ")
    terms = {
        "age": age, "age_sq": age * age, "female": F.col("female"),
        "educ_prim": indicator(educ == 1), "educ_sec_lo": indicator(educ == 2), "educ_sec_hi": indicator(educ.isin(3, 4)), "educ_tertiary": indicator(educ >= 5),
        "urb_hi": indicator(F.col("DB100") == 1), "urb_lo": indicator(F.col("DB100") == 3),
    }
    return grouped_regression(rows.select("ecv_year", "w", F.log("x").alias("log_income"), *[c.alias(n) for n, c in terms.items()]), "log_income", list(terms), "w", "ecv_year")


def regional_lorenz_comparison(t: SurveyTables) -> DataFrame:
    """Every two regions of a year: which is more equal (its Lorenz curve is
    nowhere lower), and which is better off (its generalised one isn't)."""
    order = t.region_labels().groupBy("label").agg(F.min("label_order").alias("o")).orderBy("o", "label")
    regions = [r["label"] for r in order.collect()]  # a fixed list
    pairs = curve_differences(inc.regional_rows(t), "x", "w", "ecv_year", "region", regions)

    def above(curve: str):
        high, low = F.col(f"{curve}_max"), F.col(f"{curve}_min")
        return F.when((low == 0) & (high > 0), F.col("a")).when((high == 0) & (low < 0), F.col("b"))

    return pairs.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), F.col("a").alias("region_a"), F.col("b").alias("region_b"),
        "lorenz_max", "lorenz_min", "general_max", "general_min", above("lorenz").alias("more_equal"), above("general").alias("better_off"),
    )


def parent_child_education(t: SurveyTables) -> DataFrame:
    """Adults by their own and their parents' highest education level. Both
    parents are found in one join along the family links."""
    adults = pers.harmonised_adults(t).where("educ is not null").select("ecv_year", "indiv_id", "educ", "adult_factor")
    parents = F.array_distinct(F.array(F.col("RB220").cast("long"), F.col("RB230").cast("long")))
    links = t.person_register().select(F.col("RB010").cast("int").alias("ecv_year"), F.col("RB030").cast("long").alias("child"), F.explode(parents).alias("indiv_id")).where("indiv_id is not null")
    above = links.join(adults.drop("adult_factor"), ["ecv_year", "indiv_id"]).groupBy("ecv_year", F.col("child").alias("indiv_id")).agg(F.max("educ").alias("parent_educ"))
    cells = adults.join(above, ["ecv_year", "indiv_id"]).groupBy("ecv_year", "parent_educ", F.col("educ").alias("child_educ"))
    cells = cells.agg(F.count("*").alias("n"), F.sum("adult_factor").alias("people"))
    whole = F.sum("people").over(Window.partitionBy("ecv_year", "parent_educ"))
    return cells.withColumn("share", safe_div(F.col("people"), whole))


def flag_consistency_audit(t: SurveyTables) -> DataFrame:
    """Each variable with a flag, by year: how often it is filled, missing or
    not applicable, and how often value and flag disagree. Each table is read
    once for all of its variables."""
    parts = []
    for rows in (t.hh_detail(), t.person_register(), t.adult_detail()):
        year, cells = rows.columns[0], []
        names = [c for c in rows.columns if f"{c}_F" in rows.columns]
        for name in names:
            value, flag = F.col(name), F.col(f"{name}_F")
            if rows.schema[f"{name}_F"].dataType.simpleString() == "string":  # text flags pack several marks
                filled, missing, absent = flag != "-1", flag == "-1", F.lit(False)
            else:
                filled, missing, absent = flag == 1, flag == -1, flag == -2
            known = F.coalesce(filled | missing | absent, F.lit(False))
            tests = [F.lit(True), filled, missing, absent, ~known, filled & value.isNull(), (missing | absent) & value.isNotNull()]
            cells.append(F.struct(F.lit(name).alias("var"), *[F.count_if(test).alias(n) for n, test in zip(_FLAG_COUNTS, tests, strict=True)]))
        counts = rows.groupBy(F.col(year).cast("int").alias("year")).agg(F.array(*cells).alias("cells"))
        parts.append(counts.select("year", F.inline("cells")))
    return parts[0].union(parts[1]).union(parts[2])


_FLAG_COUNTS = ["n_rows", "n_filled", "n_missing", "n_not_applicable", "n_no_flag", "n_filled_null", "n_unexpected_value"]


def poverty_persistence_by_region(t: SurveyTables) -> DataFrame:
    """Poverty rate by region over three consecutive waves, each household
    judged by the line of its own year. Years without both waves before them
    are left out."""
    rows = inc.regional_rows(t)
    lined = attach_lines(counted(rows, "x", "w"), inc.national_lines(rows), ["ecv_year"])
    poor = F.when(F.col("x") < F.col("pov_line"), F.col("w")).otherwise(0.0)
    waves = lined.groupBy(F.col("ecv_year").cast("int").alias("wave"), "region", "label_order").agg(F.sum(poor).alias("poor"), F.sum("w").alias("w"), F.count("*").alias("n"))
    reach = F.explode(F.sequence(F.col("wave"), F.col("wave") + POOLED_WAVES - 1))
    complete = waves.select("wave").distinct().select(reach.alias("ecv_year")).groupBy("ecv_year").count().where(F.col("count") == POOLED_WAVES)
    pooled = keyed_join(waves.withColumn("ecv_year", reach), complete.select("ecv_year"), ["ecv_year"], "left_semi")
    return pooled.groupBy("ecv_year", "region", "label_order").agg(
        (F.sum("poor") / F.sum("w")).alias("pov_rate"), (F.sum("w") / POOLED_WAVES).alias("population"), F.sum("n").alias("n_sample"), F.count("*").cast("int").alias("n_waves")
    )
