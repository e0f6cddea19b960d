"""Column helpers that give survey code its missing-value rules.

Survey roll-ups here follow R's rules for missing values, which differ from
SQL's in a few places (a sum with an unknown member is unknown, an undecided
condition gives an unknown result). Each helper states the rule it
implements so the difference is visible where it is used.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def indicator(cond: Column) -> Column:
    """Boolean to a 0/1 integer; an undecided (null) condition stays null."""
    return cond.cast("int")


def strict_sum(c: Column | str) -> Column:
    """Sum that is null when any input in the group is null.

    Spark's ``sum`` skips nulls; survey roll-ups need "unknown if any member
    is unknown".
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_mean(c: Column | str) -> Column:
    """Mean that is null when any input in the group is null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null when either is null or the divisor is 0."""
    return F.when(den != 0, num / den)


def null_if(c: Column, sentinel) -> Column:
    """The value, or null when it equals ``sentinel`` (a code for missing)."""
    return F.when(c != F.lit(sentinel), c)


def household_of(person_id: Column) -> Column:
    """Household id of a person id (person id = household id x 100 + member)."""
    return F.floor(person_id / 100).cast("long")


def if_else(cond: Column, yes: Column, no: Column) -> Column:
    """Two-way choice that is null when the condition is null."""
    return F.when(cond, yes).when(~cond, no)


def keyed_join(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner", broadcast: bool = False
) -> DataFrame:
    """Join on ``keys`` where a null key matches a null key.

    Used for group tables in which a null group (for instance an unknown
    region) is a group of its own. The right side's key columns are renamed
    before the join so no column reference is ambiguous. ``broadcast`` marks
    the right side for a broadcast join; callers pass it only for tables
    whose size they have bounded.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("keyed_join needs at least one key")
    renamed = right.select(
        *[F.col(k).alias(f"__rk_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    if broadcast:
        renamed = F.broadcast(renamed)
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__rk_{k}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__rk_{k}" for k in keys])
