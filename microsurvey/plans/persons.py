"""Person-level harmonisation and household roll-ups.

The questionnaire changed over the years; each harmonised field picks its
source variable and coding by survey year (an era switch), so one column
means the same thing in every wave:

- birth country and nationality: PB210 / PB220A up to 2020, RB280 / RB290 after;
- education: PE040 up to 2013 (0 when flagged not applicable), PE040 / 100 in
  2014-2020, PE041 / 100 from 2021;
- never worked: PL015 = 2 up to 2020, PL016 = 1 after;
- occupation: PL050 up to 2010, PL051 to 2020, then PL051A or else PL051B;
- monthly activity: PL210A-L up to 2008, PL211A-L (renumbered codes) after.

Roll-ups to households follow the rule that a sum is unknown when any
member's value is unknown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microsurvey.functions.columns import (
    household_of,
    if_else,
    indicator,
    null_if,
    strict_mean,
    strict_sum,
)
from microsurvey.sources.tables import SurveyTables, without_repeats

HH = ["ecv_year", "hh_id"]
MONTH_LETTERS = "ABCDEFGHIJKL"
STATES = ["wage_full", "wage_part", "self_full", "self_part", "unem", "retired", "other_inactive"]


def person_fields(year: Column) -> dict[str, Column]:
    """Register fields shared by individuals and adults."""
    return {
        "indiv_factor": F.col("RB050"),
        "birth_year": F.col("RB080").cast("int"),
        "age": (year - F.col("RB080")).cast("int"),
        "female": indicator(F.col("RB090") == 2),
        "low_job": null_if(F.col("vrLOWJOB"), 9).cast("int"),
        "eu2020": F.col("vrEU2020").cast("int"),
    }


def harmonised_individuals(t: SurveyTables) -> DataFrame:
    """One row per registered person with age, sex dummy, work-intensity and
    combined-risk fields, and a child flag (no adult record that year)."""
    r = t.person_register()
    adults = t.adult_detail().select(F.col("PB010").alias("RB010"), F.col("PB030").alias("RB030")).withColumn(
        "__adult", F.lit(1)
    )
    j = r.join(adults, ["RB010", "RB030"], "left")
    year = F.col("RB010")
    fields = person_fields(year)
    return j.select(
        year.cast("int").alias("ecv_year"),
        F.col("RB030").cast("long").alias("indiv_id"),
        household_of(F.col("RB030")).alias("hh_id"),
        *[c.alias(n) for n, c in fields.items()],
        F.when(F.col("__adult").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("child"),
    )


def education_level(year: Column) -> Column:
    pe040, pe041 = F.col("PE040"), F.col("PE041")
    return (
        F.when((year < 2014) & (F.col("PE040_F") == -2), F.lit(0))
        .when(year < 2014, pe040)
        .when(year < 2021, F.floor(pe040 / 100))
        .when(year >= 2021, F.floor(pe041 / 100))
        .cast("int")
    )


def adult_fields(year: Column) -> dict[str, Column]:
    """Era-independent adult fields (see the module notes)."""
    old = year < 2021
    country = if_else(old, F.col("PB210"), F.col("RB280"))
    nation = if_else(old, F.col("PB220A"), F.col("RB290"))
    educ = education_level(year)
    never = if_else(old, indicator(F.col("PL015") == 2), indicator(F.col("PL016") == 1))
    occupation = (
        F.when(year < 2011, F.col("PL050"))
        .when(year < 2021, F.col("PL051"))
        .when(year >= 2021, F.coalesce(F.col("PL051A"), F.col("PL051B")))
    )
    return {
        "partner": indicator((F.col("PB190") == 2) | (F.col("PB200") == 1) | (F.col("PB200") == 2)),
        "bad_health": indicator((F.col("PH010") == 4) | (F.col("PH010") == 5)),
        "country_es": indicator(country == 1),
        "country_eu": indicator(country == 2),
        "country_other": indicator(country > 2),
        "nation_es": indicator(nation == 1),
        "nation_eu": indicator(nation == 2),
        "nation_other": indicator(nation > 2),
        "educ": educ,
        "educ_none": indicator(educ == 0),
        "educ_prim": indicator(educ == 1),
        "educ_sec_lo": indicator(educ == 2),
        "educ_sec_hi": indicator((educ == 3) | (educ == 4)),
        "educ_sup": indicator(educ == 5),
        "never_worked": never,
        "exper": F.when(never == 1, F.lit(0)).when(never == 0, F.col("PL200")).cast("int"),
        "white_collar": indicator(occupation.between(10, 39)),
    }


def harmonised_adults(t: SurveyTables, with_months: bool = False) -> DataFrame:
    """One row per adult record, linked to its register row, with harmonised
    origin, nationality, education, work history, occupation, partner and
    health fields. With ``with_months`` the seven activity month counts are
    added from the same row, so household roll-ups need one adult table.

    Both sides are de-duplicated on their (year, id) key, so the join reuses
    that partitioning instead of shuffling again.
    """
    p = t.adult_detail()
    r = t.person_register().withColumnsRenamed({"RB010": "PB010", "RB030": "PB030"})
    j = p.join(r, ["PB010", "PB030"], "left")
    year = F.col("PB010")
    months = [c.alias(n) for n, c in era_month_counts(year).items()] if with_months else []
    return j.select(
        year.cast("int").alias("ecv_year"),
        F.col("PB030").cast("long").alias("indiv_id"),
        household_of(F.col("PB030")).alias("hh_id"),
        F.col("PB040").alias("adult_factor"),
        *[c.alias(n) for n, c in person_fields(year).items()],
        *[c.alias(n) for n, c in adult_fields(year).items()],
        *months,
    )


def month_codes(year: Column) -> list[Column]:
    """The twelve monthly activity codes in the year's coding."""
    return [F.when(year < 2009, F.col(f"PL210{m}")).otherwise(F.col(f"PL211{m}")) for m in MONTH_LETTERS]


def state_tests(year: Column, code: Column) -> dict[str, Column]:
    """Whether a monthly code falls in each of the seven harmonised states."""
    old = year < 2009
    return {
        "wage_full": code == 1,
        "wage_part": code == 2,
        "self_full": code == 3,
        "self_part": code == 4,
        "unem": code == 5,
        "retired": F.when(old, code == 6).otherwise(code == 7),
        "other_inactive": F.when(old, code.isin(7, 8, 9)).otherwise(code.isin(6, 8, 9, 10, 11)),
    }


def era_month_counts(year: Column) -> dict[str, Column]:
    """Months in each state, summed over the twelve monthly code columns.

    The era test is taken once per row: before 2009 the PL210 calendar with
    its coding, from 2009 the PL211 calendar with the renumbered codes.
    """
    old_codes = {
        "wage_full": [1], "wage_part": [2], "self_full": [3], "self_part": [4], "unem": [5],
        "retired": [6], "other_inactive": [7, 8, 9],
    }
    new_codes = {
        "wage_full": [1], "wage_part": [2], "self_full": [3], "self_part": [4], "unem": [5],
        "retired": [7], "other_inactive": [6, 8, 9, 10, 11],
    }

    def months_in(prefix: str, codes: list[int]) -> Column:
        total = None
        for m in MONTH_LETTERS:
            c = F.col(f"{prefix}{m}")
            test = c == codes[0] if len(codes) == 1 else c.isin(*codes)
            term = F.when(test, F.lit(1)).otherwise(F.lit(0))
            total = term if total is None else total + term
        return total

    return {
        s: F.when(year < 2009, months_in("PL210", old_codes[s])).otherwise(months_in("PL211", new_codes[s])).cast("int")
        for s in STATES
    }


def activity_months(t: SurveyTables) -> DataFrame:
    """Months per adult in each activity state; a null month counts nowhere.

    The twelve months are summed as columns rather than unpivoted to twelve
    rows. Repeated rows are dropped afterwards: seven counts take less room than
    the 24 codes that they come from.
    """
    year = F.col("PB010")
    months = t.raw("adult_detail").select(
        year.cast("int").alias("ecv_year"),
        F.col("PB030").cast("long").alias("indiv_id"),
        *[c.alias(n) for n, c in era_month_counts(year).items()],
    )
    return without_repeats(months, ["ecv_year", "indiv_id"])


def monthly_activity_rates(t: SurveyTables) -> DataFrame:
    """Weighted share of adults in each state, per year and month.

    One aggregation per year computes all 12 x 8 weighted sums at once; the
    small result is then reshaped to (year, month, state) rows. Only the codes of
    the year's own calendar are kept while repeated rows are dropped.
    """
    year = F.col("PB010")
    w = F.col("PB040")
    p = t.raw("adult_detail").select("PB010", "PB030", "PB040", *[c.alias(f"m_{i}") for i, c in enumerate(month_codes(year), start=1)])
    p = without_repeats(p, ["PB010", "PB030"])
    codes = [F.col(f"m_{i}") for i in range(1, 13)]
    aggs = []
    for i, code in enumerate(codes, start=1):
        ok = code.isNotNull() & (w > 0)
        aggs.append(F.sum(F.when(ok, w)).alias(f"d_{i}"))
        for state, test in state_tests(year, code).items():
            aggs.append(F.sum(F.when(ok & test, w).when(ok, F.lit(0.0))).alias(f"s_{i}_{state}"))
    agg = p.groupBy(year.alias("ecv_year")).agg(*aggs)
    cells = [
        F.struct(F.lit(i).alias("month"), F.lit(s).alias("state"), F.col(f"d_{i}").alias("den"), F.col(f"s_{i}_{s}").alias("num"))
        for i in range(1, 13)
        for s in STATES
    ]
    long = agg.select(F.col("ecv_year").cast("int").alias("ecv_year"), F.explode(F.array(*cells)).alias("c"))
    long = long.where(F.col("c.den") > 0)
    return long.select(
        "ecv_year",
        F.col("c.month").cast("int").alias("month"),
        F.col("c.state").alias("state"),
        (F.col("c.num") / F.col("c.den")).alias("share"),
    )


def children(t: SurveyTables) -> DataFrame:
    """Registered persons with no adult record that year."""
    r = t.person_register()
    adults = t.adult_detail().select(F.col("PB010").alias("RB010"), F.col("PB030").alias("RB030"))
    c = r.join(adults, ["RB010", "RB030"], "left_anti")
    return c.select(
        F.col("RB010").cast("int").alias("ecv_year"),
        F.col("RB030").cast("long").alias("indiv_id"),
        household_of(F.col("RB030")).alias("hh_id"),
        (F.col("RB010") - F.col("RB080")).cast("int").alias("age"),
    )


BANDS = [("age_15", 0, 15), ("age_16_29", 16, 29), ("age_30_44", 30, 44), ("age_45_64", 45, 64), ("age_65", 65, 89)]


def age_sex_composition_of(persons: DataFrame) -> DataFrame:
    """Members by sex and left-closed age band per household.

    ``persons`` has RB010, RB030, RB080, RB090. Bands are 0-15, 16-29,
    30-44, 45-64 and 65-89; other or unknown ages have no band. A count is
    unknown when any member's test is undecided.
    """
    year = F.col("RB010")
    age = year - F.col("RB080")
    band = None
    for name, lo, hi in BANDS:
        band = F.when(age.between(lo, hi), F.lit(name)) if band is None else band.when(age.between(lo, hi), F.lit(name))
    sex = F.when(F.col("RB090") == 2, F.lit("F")).when(F.col("RB090") == 1, F.lit("M"))
    rows = persons.select(
        year.cast("int").alias("ecv_year"), household_of(F.col("RB030")).alias("hh_id"), band.alias("band"), sex.alias("sex")
    )
    aggs = []
    for s in ("F", "M"):
        for name, _, _ in BANDS:
            test = (F.col("sex") == s) & (F.col("band") == name)
            aggs.append(strict_sum(indicator(test)).alias(f"{s.lower()}_{name}"))
    agg = rows.groupBy(*HH).agg(*aggs)

    def total(cols):
        out = None
        for c in cols:
            out = F.col(c) if out is None else out + F.col(c)
        return out

    bands = [b for b, _, _ in BANDS]
    return agg.select(
        *HH,
        *[f"f_{b}" for b in bands],
        *[f"m_{b}" for b in bands],
        total([f"m_{b}" for b in bands]).alias("men"),
        total([f"f_{b}" for b in bands]).alias("women"),
        *[(F.col(f"f_{b}") + F.col(f"m_{b}")).alias(b) for b in bands],
    )


def age_sex_composition(t: SurveyTables) -> DataFrame:
    return age_sex_composition_of(t.person_register())


def household_age_profile(t: SurveyTables) -> DataFrame:
    """Mean age and counts of young, school-age and older members per
    household, straight from the de-duplicated person register."""
    persons = t.person_register()
    ind = persons.select(
        F.col("RB010").cast("int").alias("ecv_year"),
        household_of(F.col("RB030")).alias("hh_id"),
        (F.col("RB010") - F.col("RB080")).cast("int").alias("age"),
    )
    age = F.col("age")
    return ind.groupBy(*HH).agg(
        strict_mean(age).alias("hh_mean_age"),
        strict_sum(indicator(age < 5)).alias("hh_n_lt5"),
        strict_sum(indicator((age >= 5) & (age < 15))).alias("hh_n_5_14"),
        strict_sum(indicator(age >= 65)).alias("hh_n_ge_65"),
    )


ADULT_COUNTS = {
    "hh_n_female": "female",
    "hh_educ_none": "educ_none",
    "hh_educ_prim": "educ_prim",
    "hh_educ_sec_lo": "educ_sec_lo",
    "hh_educ_sec_hi": "educ_sec_hi",
    "hh_educ_sup": "educ_sup",
    "hh_bad_health": "bad_health",
    "hh_never_worked": "never_worked",
    "hh_white_collar": "white_collar",
}


def household_adult_counts(t: SurveyTables) -> DataFrame:
    adults = harmonised_adults(t)
    return adults.groupBy(*HH).agg(*[strict_sum(F.col(src).cast("long")).alias(n) for n, src in ADULT_COUNTS.items()])


def household_activity(t: SurveyTables) -> DataFrame:
    act = activity_months(t).withColumn("hh_id", household_of(F.col("indiv_id")))
    return act.groupBy(*HH).agg(*[(F.sum(s) / F.lit(12.0)).alias(f"hh_{s}") for s in STATES])


HEAD_FIELDS = [
    "indiv_factor", "birth_year", "age", "female", "low_job", "eu2020", "partner", "bad_health",
    "country_es", "country_eu", "country_other", "nation_es", "nation_eu", "nation_other",
    "educ_none", "educ_prim", "educ_sec_lo", "educ_sec_hi", "educ_sup", "never_worked", "exper", "white_collar",
]


def head_column_name(field: str) -> str:
    """Household-level name of a head attribute; the head's work intensity and
    combined indicator describe the household."""
    return {"low_job": "hh_low_job", "eu2020": "hh_eu2020"}.get(field, f"head_{field}")


HEAD_ORDER = [
    "head_indiv_factor", "head_birth_year", "head_age", "head_female", "hh_low_job", "hh_eu2020",
    "head_partner", "head_bad_health", "head_country_es", "head_country_eu", "head_country_other",
    "head_nation_es", "head_nation_eu", "head_nation_other", "head_educ_none", "head_educ_prim",
    "head_educ_sec_lo", "head_educ_sec_hi", "head_educ_sup", "head_never_worked", "head_exper",
    "head_white_collar",
]


def head_features_of(households: DataFrame, adults: DataFrame) -> DataFrame:
    """Attach the head's attributes and activity shares to each household.

    ``households`` has (ecv_year, hh_id, head_id); ``adults`` is
    :func:`harmonised_adults` with months. One join on (year, head id) finds
    the head's adult row: its attributes count only when that adult belongs
    to the household, while its activity counts whatever its household, as
    activity is keyed by (year, person) alone.
    """
    a = adults.select(
        "ecv_year", F.col("indiv_id").alias("head_id"), F.col("hh_id").alias("__head_hh"),
        *[F.col(f).alias(head_column_name(f)) for f in HEAD_FIELDS],
        *[(F.col(s) / F.lit(12.0)).alias(f"head_{s}") for s in STATES],
    )
    # Households without a head id skip the join: null keys would all hash to
    # one shuffle partition, and they match nothing anyway.
    known = households.where(F.col("head_id").isNotNull())
    unknown = households.where(F.col("head_id").isNull())
    j = known.join(a, ["ecv_year", "head_id"], "left")
    same = F.col("__head_hh") == F.col("hh_id")
    found = j.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), F.col("hh_id").cast("long").alias("hh_id"),
        F.col("head_id").cast("long").alias("head_id"),
        *[F.when(same, F.col(c)).alias(c) for c in HEAD_ORDER],
        *[f"head_{s}" for s in STATES],
    )
    missing = unknown.select(
        F.col("ecv_year").cast("int").alias("ecv_year"), F.col("hh_id").cast("long").alias("hh_id"),
        F.col("head_id").cast("long").alias("head_id"),
        *[F.lit(None).cast(found.schema[c].dataType).alias(c) for c in HEAD_ORDER],
        *[F.lit(None).cast("double").alias(f"head_{s}") for s in STATES],
    )
    return found.unionByName(missing)


def register_heads(t: SurveyTables) -> DataFrame:
    """(ecv_year, hh_id, head_id) of every register household."""
    reg = t.hh_register().select(F.col("DB010").alias("ecv_year"), F.col("DB030").alias("hh_id"))
    det = t.hh_detail().select(F.col("HB010").alias("ecv_year"), F.col("HB030").alias("hh_id"), F.col("HB080").alias("head_id"))
    return reg.join(det, HH, "left")


def household_head_features(t: SurveyTables) -> DataFrame:
    """Each register household with its head's harmonised attributes and the
    head's yearly activity shares (months / 12)."""
    return head_features_of(register_heads(t), harmonised_adults(t, with_months=True))


def household_adult_rollup(adults: DataFrame) -> DataFrame:
    """Adult counts and activity person-years per household in one
    aggregation over the adult table with months."""
    return adults.groupBy(*HH).agg(
        *[strict_sum(F.col(src).cast("long")).alias(n) for n, src in ADULT_COUNTS.items()],
        *[(F.sum(s) / F.lit(12.0)).alias(f"hh_{s}") for s in STATES],
    )
