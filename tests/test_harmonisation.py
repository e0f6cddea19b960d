"""Era switches and missing-value rules on small hand-made records.

The records are made up for the test; each checks one rule on both sides of
a questionnaire change or one way a value can be missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

from microsurvey.plans import households as hh
from microsurvey.plans import persons as pers
from microsurvey.sources.tables import SurveyTables

P_COLS = ["PB010", "PB030", "PB040", "PB190", "PB200", "PB210", "PB220A", "PE040", "PE040_F", "PE041", "PL015",
          "PL016", "PL050", "PL051", "PL051A", "PL051B", "PL200", "PH010"] + \
         [f"PL210{m}" for m in "ABCDEFGHIJKL"] + [f"PL211{m}" for m in "ABCDEFGHIJKL"]
R_COLS = ["RB010", "RB030", "RB050", "RB080", "RB090", "RB280", "RB290", "vrLOWJOB", "vrEU2020"]


def _schema(cols):
    return T.StructType([T.StructField(c, T.LongType() if c.endswith("030") else
                                       T.DoubleType() if c in ("PB040", "RB050") else T.IntegerType()) for c in cols])


def adult(year, pid, **values):
    row = {c: None for c in P_COLS}
    row.update(PB010=year, PB030=pid, PB040=1.0)
    row.update(values)
    return tuple(row[c] for c in P_COLS)


def person(year, pid, **values):
    row = {c: None for c in R_COLS}
    row.update(RB010=year, RB030=pid, RB050=1.0, RB080=year - 40, RB090=1)
    row.update(values)
    return tuple(row[c] for c in R_COLS)


def tables(spark, adults, persons):
    return SurveyTables.from_frames(spark, {
        "adult_detail": spark.createDataFrame(adults, _schema(P_COLS)),
        "person_register": spark.createDataFrame(persons, _schema(R_COLS)),
    })


def by_id(df, key="indiv_id"):
    return {r[key]: r for r in df.collect()}


def test_monthly_activity_codes_by_era(spark):
    twelve = lambda prefix, code: {f"{prefix}{m}": code for m in "ABCDEFGHIJKL"}
    t = tables(spark, [
        adult(2008, 101, **twelve("PL210", 6)),
        adult(2009, 201, **twelve("PL211", 6)),
        adult(2009, 301),
        adult(2009, 401, **{**twelve("PL211", 7), "PL211C": None, "PL211D": 10}),
    ], [])
    got = by_id(pers.activity_months(t))
    assert got[101]["retired"] == 12 and got[101]["other_inactive"] == 0
    assert got[201]["other_inactive"] == 12 and got[201]["retired"] == 0
    assert [got[301][s] for s in pers.STATES] == [0] * 7
    assert got[401]["retired"] == 10 and got[401]["other_inactive"] == 1


def test_education_origin_and_work_history_by_era(spark):
    t = tables(spark, [
        adult(2013, 101, PE040=3, PE040_F=-2, PB210=1, PL015=2, PL200=7),
        adult(2014, 201, PE040=344, PB210=2, PL015=1, PL200=7),
        adult(2021, 301, PE041=500, PL016=1),
        adult(2015, 401, PL015=None, PL200=7),
        adult(2020, 501, PB190=None, PB200=1),
        adult(2020, 601, PB190=None, PB200=3),
    ], [person(2021, 301, RB280=3, RB290=2)])
    got = by_id(pers.harmonised_adults(t))
    assert got[101]["educ"] == 0 and got[101]["educ_none"] == 1 and got[101]["country_es"] == 1
    assert got[101]["never_worked"] == 1 and got[101]["exper"] == 0
    assert got[201]["educ"] == 3 and got[201]["educ_sec_hi"] == 1 and got[201]["country_eu"] == 1
    assert got[201]["exper"] == 7
    assert got[301]["educ"] == 5 and got[301]["country_other"] == 1 and got[301]["nation_eu"] == 1
    assert got[301]["never_worked"] == 1
    assert got[401]["never_worked"] is None and got[401]["exper"] is None
    assert got[501]["partner"] == 1 and got[601]["partner"] is None


def test_white_collar_null_makes_household_count_null(spark):
    t = tables(spark, [adult(2012, 10001, PL051=20), adult(2012, 10002, PL051=None)], [])
    counts = pers.household_adult_counts(t).collect()
    assert len(counts) == 1 and counts[0]["hh_white_collar"] is None


def test_age_bands_and_the_ninety_plus_rule(spark):
    t = tables(spark, [], [
        person(2018, 10001, RB080=2003, RB090=2),
        person(2018, 10002, RB080=2002, RB090=2),
        person(2018, 10003, RB080=1929, RB090=1),
        person(2018, 20001, RB080=1928, RB090=1),
        person(2018, 20002, RB080=1990, RB090=2),
    ])
    got = by_id(pers.age_sex_composition(t), "hh_id")
    assert got[100]["f_age_15"] == 1 and got[100]["f_age_16_29"] == 1 and got[100]["m_age_65"] == 1
    assert got[100]["women"] == 2 and got[100]["men"] == 1
    # Age 90 has no band: every male count of that household is unknown.
    assert got[200]["m_age_65"] is None and got[200]["men"] is None and got[200]["f_age_16_29"] == 1


def test_household_type_transfers_and_tenure(spark):
    det = spark.createDataFrame([
        (2007, 1, 3, 100.0, 80.0, 60.0, "0", 1, None, -2, None),
        (2007, 2, None, 100.0, 80.0, 60.0, "0.00000", 1, None, 1, None),
        (2012, 3, 15, 100.0, 80.0, 60.0, None, None, 1, None, None),
        (2012, 4, 14, 100.0, 80.0, 60.0, "12100.00000", None, 4, None, None),
    ], "HB010 int, HB030 long, HX060 int, HY020 double, HY022 double, HY023 double, HY022_F string, "
       "HH020 int, HH021 int, HS010_F int, HS011_F int")
    reg = spark.createDataFrame([(2007, 1), (2007, 2), (2012, 3), (2012, 4), (2012, 5)], "DB010 int, DB030 long")
    rows = by_id(hh.household_rows(reg, det).select(
        "hh_id", hh.household_type(hh.F.col("HX060")).alias("hh_type"),
        hh.transfers(hh.F.col("HY022_F"), hh.F.col("HY020"), hh.F.col("HY022")).alias("tr"),
        *[c.alias(n) for n, c in hh.tenure_columns(hh.F.col("ecv_year")).items()],
    ), "hh_id")
    assert rows[1]["hh_type"] == "HH_03" and rows[1]["tr"] == 0.0 and rows[1]["hh_mortgage"] == 0
    assert rows[2]["hh_type"] is None and rows[2]["tr"] == 20.0 and rows[2]["hh_mortgage"] == 1
    assert rows[3]["hh_type"] is None and rows[3]["tr"] is None and rows[3]["hh_mortgage"] == 1
    assert rows[4]["hh_type"] == "HH_14" and rows[4]["hh_house_rent"] == 1 and rows[4]["hh_mortgage"] == 0
    assert rows[5]["hh_house_own"] is None and rows[5]["hh_mortgage"] is None
