"""Household-level tables: the linked register and detail rows, the base
household table, harmonised housing tenure, and the income rows that every
income statistic starts from.

Statistics describe people: a household row is weighted by its register
weight times its number of members, and income is divided by the household's
consumption units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microsurvey.functions.columns import indicator, safe_div

REGISTER_COLUMNS = ["DB010", "DB030", "DB040", "DB090", "DB100"]


def household_rows(register: DataFrame, detail: DataFrame) -> DataFrame:
    """Every register household with its detail row on (year, id), null fields
    when it has none. Keys come out as ``ecv_year`` and ``hh_id``; every other
    register and detail column is kept under its survey name.
    """
    reg = register.withColumnsRenamed({"DB010": "ecv_year", "DB030": "hh_id"})
    det = detail.withColumnsRenamed({"HB010": "ecv_year", "HB030": "hh_id"})
    return reg.join(det, ["ecv_year", "hh_id"], "left")


def with_region(rows: DataFrame, regions: DataFrame, code: str = "DB040", out: str = "hh_region", order: str | None = None) -> DataFrame:
    """Label of the region whose code equals ``code`` exactly (case and spaces
    matter), else null. The lookup has one row per code and does not grow with
    the data, so it is broadcast."""
    cols = [F.col("code").alias("__code"), F.col("label").alias(out)]
    if order:
        cols.append(F.col("label_order").alias(order))
    lookup = F.broadcast(regions.select(*cols))
    return rows.join(lookup, rows[code] == lookup["__code"], "left").drop("__code")


def household_type(hx060: F.Column) -> F.Column:
    """``HH_01`` ... ``HH_14`` for household types 1-14, else null."""
    return F.when(hx060.between(1, 14), F.format_string("HH_%02d", hx060))


def transfers(flag: F.Column, income: F.Column, before: F.Column) -> F.Column:
    """Social transfers: 0 when the income flag is exactly the text '0' (no
    such income), the difference otherwise, null when the flag is null. The
    flag is compared as text, so '0.00000' counts as income present."""
    return F.when(flag == F.lit("0"), F.lit(0.0)).when(flag.isNotNull(), income - before)


def household_base(register: DataFrame, detail: DataFrame, regions: DataFrame) -> DataFrame:
    """The base household table: weight, region label, density dummies, size,
    consumption units, type label, income, transfers and official flags."""
    rows = with_region(household_rows(register, detail), regions)
    return rows.select(*base_columns())


def base_columns() -> list[F.Column]:
    """Base household columns over linked register/detail rows with region."""
    return [
        F.col("ecv_year").cast("int").alias("ecv_year"),
        F.col("hh_id").cast("long").alias("hh_id"),
        F.col("DB090").alias("hh_weight"),
        F.col("hh_region"),
        indicator(F.col("DB100") == 1).alias("hh_urb_hi"),
        indicator(F.col("DB100") == 3).alias("hh_urb_lo"),
        F.col("HX040").alias("hh_size"),
        F.col("HX240").alias("hh_cunits"),
        household_type(F.col("HX060")).alias("hh_type"),
        F.col("vhRentaa").alias("hh_inc"),
        transfers(F.col("HY022_F"), F.col("HY020"), F.col("HY022")).alias("hh_tr"),
        transfers(F.col("HY022_F"), F.col("HY020"), F.col("HY023")).alias("hh_trp"),
        F.col("vhPobreza").alias("hh_arope"),
        F.col("vhMATDEP").alias("hh_matdep"),
    ]


def tenure_columns(year: F.Column) -> dict[str, F.Column]:
    """Housing tenure and mortgage dummies across questionnaire eras.

    Up to 2010 tenure is HH020 (1 own, 2-3 rent, 4 free); from 2011 HH021
    (1-2 own, 3-4 rent, 5 free). Mortgage: owner with HS010_F != -2 up to
    2007, owner with HS011_F != -2 in 2008-2010, HH021 = 1 from 2011. Dummies
    are null when undecided under three-valued logic.
    """
    hh020, hh021 = F.col("HH020"), F.col("HH021")
    own = F.when(year <= 2010, indicator(hh020 == 1)).when(year > 2010, indicator(hh021.between(1, 2)))
    rent = F.when(year <= 2010, indicator(hh020.between(2, 3))).when(year > 2010, indicator(hh021.between(3, 4)))
    free = F.when(year <= 2010, indicator(hh020 == 4)).when(year > 2010, indicator(hh021 == 5))
    mortgage = (
        F.when(year <= 2007, indicator((own == 1) & (F.col("HS010_F") != -2)))
        .when(year <= 2010, indicator((own == 1) & (F.col("HS011_F") != -2)))
        .when(year > 2010, indicator(hh021 == 1))
    )
    return {"hh_house_own": own, "hh_house_rent": rent, "hh_house_free": free, "hh_mortgage": mortgage}


def housing_tenure(register: DataFrame, detail: DataFrame) -> DataFrame:
    """Four harmonised housing dummies per register household."""
    rows = household_rows(register, detail)
    cols = tenure_columns(F.col("ecv_year"))
    return rows.select(
        F.col("ecv_year").cast("int").alias("ecv_year"),
        F.col("hh_id").cast("long").alias("hh_id"),
        *[c.cast("int").alias(n) for n, c in cols.items()],
    )


def income_rows(register: DataFrame, detail: DataFrame) -> DataFrame:
    """Analysis rows: one per register household, with
    ``w`` = register weight x members and ``x`` = income per consumption
    unit (null if either part is null or the units are 0). All linked columns
    stay available for grouping."""
    rows = household_rows(register, detail)
    return rows.withColumns(
        {
            "w": F.col("DB090") * F.col("HX040"),
            "x": safe_div(F.col("vhRentaa"), F.col("HX240")),
        }
    )
