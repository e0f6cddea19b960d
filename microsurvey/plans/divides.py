"""What divides rich and poor: which groups differ, what transfers even out, why
immigrant households are poor more often, and who is at risk of exclusion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microsurvey.functions.columns import household_of, indicator, safe_div
from microsurvey.operators.inequality import concentrations, group_differences
from microsurvey.operators.logistic import grouped_logit
from microsurvey.operators.poverty import attach_lines, headcount
from microsurvey.operators.quantiles import counted
from microsurvey.plans import households as hh
from microsurvey.plans import income as inc
from microsurvey.plans import persons as pers
from microsurvey.plans.database import EDUCATION_LEVELS, HH, head_main_activity, head_rows, head_trait
from microsurvey.sources.tables import SurveyTables

#: Differences smaller than this are rounding errors.
TINY = 1e-9
#: Steps from income before all transfers to disposable income.
TRANSFERS = {"pensions": ("first", "middle"), "other": ("middle", "final"), "all": ("first", "final")}
#: What the odds of being poor are explained by.
RISK_TERMS = [
    "head_age", "head_female", "head_partner", "head_bad_health", "head_country_eu", "head_country_other",
    "head_educ_none", "head_educ_prim", "head_educ_sec_lo", "head_educ_sec_hi",
    "head_unem", "head_retired", "head_other_inactive", "hh_house_rent", "hh_house_free", "hh_urb_hi", "hh_urb_lo",
]


def settled_zero(c: Column) -> Column:
    return F.when(F.abs(c) < TINY, 0.0).otherwise(c)


def with_poverty(rows: DataFrame) -> DataFrame:
    """Counted analysis rows with ``pov``, 1 below the national line of the year."""
    lined = attach_lines(counted(rows, "x", "w"), inc.national_lines(rows).select("ecv_year", "pov_line"), ["ecv_year"])
    return lined.withColumn("pov", headcount(F.col("x"), F.col("pov_line")))


def inequality_between_groups(t: SurveyTables) -> DataFrame:
    """Share of each year's inequality that lies between the groups of seven divisions."""
    rows = hh.with_region(head_rows(t), t.region_labels(), out="region").withColumns(hh.tenure_columns(F.col("ecv_year")))
    rows = counted(rows, "x", "w").where("x > 0").withColumns({
        "hh_type": hh.household_type(F.col("HX060")), "tenure": inc.tenure_label(), "density": F.col("DB100").cast("int"),
        "head_activity": head_main_activity(pers.STATES), "head_educ": head_trait("educ", EDUCATION_LEVELS),
        "head_origin": head_trait("country", ["es", "eu", "other"]),
    })
    out = group_differences(rows, "x", "w", ["ecv_year"], ["region", "hh_type", "tenure", "density", "head_activity", "head_educ", "head_origin"])
    out = out.withColumns({c: settled_zero(F.col(c)) for c in ("total", "between", "within")})
    return out.select(F.col("ecv_year").cast("int").alias("ecv_year"), "factor", "n_groups", "total", "between", "within", safe_div(F.col("between"), F.col("total")).alias("between_share"))


def transfer_redistribution(t: SurveyTables) -> DataFrame:
    """How much pensions and other transfers reduce inequality (``vertical``), and
    how much of that is lost as households change places (``reranking``)."""
    incomes = {"first": "HY023", "middle": "HY022", "final": "HY020"}
    rows = inc.analysis_rows(t).where("w > 0").select("ecv_year", "w", *[safe_div(F.col(c), F.col("HX240")).alias(n) for n, c in incomes.items()])
    along = concentrations(rows.dropna(subset=list(incomes)), list(incomes), "w", ["ecv_year"])
    # Three small rows a year become one.
    in_order = lambda order, value: F.max(F.when(F.col("order") == order, F.col(value)))
    steps = [
        F.struct(
            F.lit(name).alias("transfer"), in_order(y, f"{y}_mean").alias("mean_before"), in_order(y, f"{z}_mean").alias("mean_after"),
            in_order(y, y).alias("gini_before"), in_order(z, z).alias("gini_after"), in_order(y, z).alias("concentration"),
        )
        for name, (y, z) in TRANSFERS.items()
    ]
    out = along.groupBy(F.col("ecv_year").cast("int").alias("ecv_year")).agg(F.array(*steps).alias("steps")).select("ecv_year", F.inline("steps"))
    before, after, moved = F.col("gini_before"), F.col("gini_after"), F.col("concentration")
    return out.withColumns({"vertical": settled_zero(before - moved), "reranking": settled_zero(after - moved), "reduction": settled_zero(before - after)})


def immigrant_poverty_gap(t: SurveyTables) -> DataFrame:
    """Splits the difference in poverty between immigrant and native households
    into what goes with the head's age and education and the household type
    (``composition``), what remains among alike households, and what lies in kinds
    of households that only one side has (``unshared``)."""
    age = F.coalesce(*[F.when(F.col("head_age").between(low, high), F.lit(name)) for name, low, high in pers.BANDS])
    rows = with_poverty(head_rows(t)).where("head_country_es is not null")
    cell = [age.alias("age"), head_trait("educ", EDUCATION_LEVELS).alias("educ"), hh.household_type(F.col("HX060")).alias("hh_type")]
    weight = lambda side: F.when(F.col("head_country_es") == side, F.col("w")).otherwise(0.0)
    sums = [F.sum(weight(side) * value).alias(name) for side, names in enumerate((("i", "i_poor"), ("n", "n_poor"))) for name, value in zip(names, (F.lit(1.0), F.col("pov")), strict=True)]
    cells = rows.groupBy("ecv_year", *cell).agg(*sums)
    shared = (F.col("i") > 0) & (F.col("n") > 0)
    total, within = (lambda c: F.sum(c)), (lambda c: F.sum(F.when(shared, c)))
    as_native = F.col("i") * F.col("n_poor") / F.col("n")  # poor immigrants, were they poor as often as natives alike
    years = cells.groupBy(F.col("ecv_year").cast("int").alias("ecv_year")).agg(
        *[total(c).alias(c) for c in ("i", "i_poor", "n", "n_poor")], *[within(F.col(c)).alias(f"shared_{c}") for c in ("i", "i_poor", "n", "n_poor")], within(as_native).alias("as_native")
    ).where("i > 0 and n > 0")
    years = years.select(
        "ecv_year", (F.col("i_poor") / F.col("i")).alias("pov_immigrant"), (F.col("n_poor") / F.col("n")).alias("pov_native"),
        (F.col("as_native") / F.col("shared_i") - F.col("shared_n_poor") / F.col("shared_n")).alias("composition"),
        ((F.col("shared_i_poor") - F.col("as_native")) / F.col("shared_i")).alias("remaining"),
        *[F.coalesce(F.col(f"shared_{c}") / F.col(c), F.lit(0.0)).alias(name) for c, name in (("i", "shared_immigrant"), ("n", "shared_native"))],
    )
    gap = F.col("pov_immigrant") - F.col("pov_native")
    parts = {"gap": gap, "composition": F.col("composition"), "remaining": F.col("remaining"), "unshared": gap - F.col("composition") - F.col("remaining")}
    return years.select("ecv_year", "pov_immigrant", "pov_native", *[settled_zero(c).alias(n) for n, c in parts.items()], "shared_immigrant", "shared_native")


def poverty_risk_factors(t: SurveyTables) -> DataFrame:
    """How traits of a household and its head change its odds of being poor, all
    others being equal: one logistic regression over all years."""
    rows = with_poverty(head_rows(t)).withColumns(hh.tenure_columns(F.col("ecv_year")))
    rows = rows.withColumns({"hh_urb_hi": indicator(F.col("DB100") == 1), "hh_urb_lo": indicator(F.col("DB100") == 3)})
    return grouped_logit(rows.select("ecv_year", "w", "pov", *RISK_TERMS).dropna(), "pov", RISK_TERMS, "w", "ecv_year")


def household_work(t: SurveyTables) -> DataFrame:
    """Per household, the months that members aged 18 to 59 report an activity for
    (``months``), and those in work (``worked``). Months that members under 25
    spend as students count in neither."""
    year = F.col("PB010")
    ages = t.person_register().select(F.col("RB010").alias("PB010"), F.col("RB030").alias("PB030"), (F.col("RB010") - F.col("RB080")).alias("age"))
    members = t.adult_detail().join(ages, ["PB010", "PB030"]).where("age between 18 and 59")
    student = F.when(year < 2009, 7).otherwise(6)
    months, worked = F.lit(0), F.lit(0)
    for code in pers.month_codes(year):
        months = months + F.when(code.isNotNull() & ~((code == student) & (F.col("age") < 25)), 1).otherwise(0)
        worked = worked + F.when(code.between(1, 4), 1).otherwise(0)
    members = members.select(year.cast("int").alias("ecv_year"), household_of(F.col("PB030")).alias("hh_id"), months.alias("months"), worked.alias("worked"))
    return members.groupBy(*HH).agg(F.sum("months").alias("months"), F.sum("worked").alias("worked"))


def social_exclusion_report(t: SurveyTables) -> DataFrame:
    """Yearly share of people who are poor, severely deprived or in a household
    with little work, and of those for whom any or all of these hold."""
    homes = with_poverty(inc.analysis_rows(t)).where("vhMATDEP is not null")
    homes = homes.select(F.col("ecv_year").cast("int").alias("ecv_year"), F.col("hh_id").cast("long").alias("hh_id"), "pov", "vhMATDEP")
    people = t.person_register().where("RB050 > 0").select(F.col("RB010").cast("int").alias("ecv_year"), household_of(F.col("RB030")).alias("hh_id"), *[c.alias(n) for n, c in pers.person_fields(F.col("RB010")).items()])
    rows = people.join(homes, HH).join(household_work(t), HH, "left")
    poor, deprived = F.col("pov") == 1, F.col("vhMATDEP") == 1
    low_work = F.coalesce((F.col("age") < 60) & (F.col("months") > 0) & (5 * F.col("worked") < F.col("months")), F.lit(False))
    w = F.col("indiv_factor")
    rate = lambda test: F.sum(F.when(test, w).otherwise(0.0)) / F.sum(w)
    known = F.when(F.col("eu2020").isNotNull(), w)
    return rows.groupBy("ecv_year").agg(
        F.sum(w).alias("population"), rate(poor).alias("poor_rate"), rate(deprived).alias("deprived_rate"), rate(low_work).alias("low_work_rate"),
        rate(poor | deprived | low_work).alias("at_risk_rate"), rate(poor & deprived & low_work).alias("all_three_rate"),
        (F.sum(F.when(F.col("eu2020") == 1, known).when(F.col("eu2020").isNotNull(), 0.0)) / F.sum(known)).alias("official_rate"),
    )
