"""Poverty lines and Foster-Greer-Thorbecke indices.

The line is a fraction (60%) of a weighted median. For a row with income x
and line z:

    pov        = 1 if x < z else 0
    pov_gap    = pov * (z - x) / z       (not clipped: negative income gives > 1)
    pov_gap_sq = pov_gap ** 2

FGT(0), FGT(1) and FGT(2) are the weighted means of these three, with
design-based standard errors that treat the line as fixed. Lines are
computed per group (``line_by``) and reported per domain (``by``), so a
region can be measured against the national line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microsurvey.functions.columns import keyed_join, safe_div
from microsurvey.operators.prefix import DEFAULT_ROWS_PER_BUCKET
from microsurvey.operators.quantiles import interpolated_quantiles, step_quantiles

POVERTY_FRACTION = 0.6


def poverty_lines(
    df: DataFrame,
    x: str,
    w: str,
    by: Sequence[str],
    fraction: float = POVERTY_FRACTION,
    method: str = "step",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per group: ``inc_med`` (weighted median, step or interpolated rule) and
    ``pov_line`` = fraction x median."""
    quant = step_quantiles if method == "step" else interpolated_quantiles
    med = quant(df, x, w, [0.5], by, ["inc_med"], rows_per_bucket)
    return med.withColumn("pov_line", F.lit(float(fraction)) * F.col("inc_med"))


def with_poverty_flags(df: DataFrame, x: str, line: str = "pov_line") -> DataFrame:
    """Add ``pov``, ``pov_gap`` and ``pov_gap_sq`` (null when x or the line is)."""
    cx, z = F.col(x), F.col(line)
    pov = F.when(cx < z, F.lit(1.0)).when(cx >= z, F.lit(0.0))
    # Not poor means no gap, even when a zero line leaves the ratio undefined.
    gap = F.when(pov == 0, F.lit(0.0)).otherwise(pov * safe_div(z - cx, z))
    return df.withColumns({"pov": pov, "pov_gap": gap}).withColumn("pov_gap_sq", F.col("pov_gap") * F.col("pov_gap"))


def attach_lines(df: DataFrame, lines: DataFrame, line_by: Sequence[str]) -> DataFrame:
    """Put each group's line on its rows. One row per line group (survey years),
    a bounded table, so it is broadcast."""
    return keyed_join(df, lines, list(line_by), "left", broadcast=True)


def headcount(x: F.Column, line: F.Column) -> F.Column:
    """1.0 below the line, 0.0 at or above it, null if either is null."""
    return F.when(x < line, F.lit(1.0)).when(x >= line, F.lit(0.0))
