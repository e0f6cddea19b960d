"""Plan checks: statistics stay on the JVM (no Python in their plans),
row-level ranking never runs as a single unpartitioned window, and scans read
only the columns a query needs."""

from __future__ import annotations

import re

import pytest

from microsurvey.plans import jobs
from microsurvey.sources import waves
from microsurvey.sources.tables import SurveyTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["household_database", "gini_by_region", "lorenz_curve", "household_deciles", "regional_mean_income_se",
     "ingest_household_detail", "monthly_activity_rates", "approx_gini"],
)
def test_no_python_in_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["lorenz_curve", "weighted_rank", "household_deciles"])
def test_row_level_ranking_is_partitioned(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows
    for line in windows:
        # A logical window prints [expressions], [partition columns] and, when
        # ordered, [order].
        partition = re.search(r"\], \[([^\]]*)\](, \[|$)", line)
        assert partition is not None and partition.group(1).strip(), line


def test_report_scan_prunes_columns(spark, data_root):
    from microsurvey.plans import income
    from microsurvey.sources.tables import SurveyTables

    plan = _plan(income.gini_by_year(SurveyTables(spark, f"{data_root}/sf0.001")))
    schemas = [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]
    read = " ".join(schemas) if schemas else plan
    assert "HY020" not in read and "DB040" not in read and "vhRentaAIa" not in read


def test_adults_are_spread_over_all_partitions_before_repeats_are_dropped(spark, data_root):
    adults = SurveyTables(spark, f"{data_root}/sf0.001").adult_detail()
    assert adults.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to be broadcast unasked."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_of_a_delivery_are_not_gathered_in_one_task(spark, data_root, large_tables):
    t = SurveyTables(spark, f"{data_root}/sf0.001")
    for rows in (waves.malformed_lines(t.wave_lines()), waves.latest_deliveries(t.wave_lines())):
        assert "SortMergeJoin" not in _plan(rows)


@pytest.mark.parametrize("name", ["household_activity", "monthly_activity_rates"])
def test_monthly_codes_are_reduced_before_repeats_are_dropped(spark, data_root, name):
    assert "first(PL2" not in _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize("name", ["household_database", "inequality_between_groups"])
def test_households_keep_the_number_of_partitions(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert re.search(r"hashpartitioning\(DB010#\d+, DB030#\d+L?, \d+\), REPARTITION_BY_NUM", plan)
