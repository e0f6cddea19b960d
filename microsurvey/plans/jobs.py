"""Runnable jobs: each takes a session and the folder holding the survey's
Parquet tables and returns the job's result as a DataFrame.

These are the entry points a scheduler or notebook calls; the DataFrame-level
logic lives in the ``plans`` modules they delegate to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microsurvey.plans import divides
from microsurvey.plans import households as hh
from microsurvey.plans import income as inc
from microsurvey.plans import persons as pers
from microsurvey.plans import studies
from microsurvey.sources.tables import SurveyTables


def _t(spark: SparkSession, data_dir: str) -> SurveyTables:
    return SurveyTables(spark, data_dir)


# -- household tables

def household_base(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return hh.household_base(t.hh_register(), t.hh_detail(), t.region_labels())


def housing_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return hh.housing_tenure(t.hh_register(), t.hh_detail())


def household_adult_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.household_adult_counts(_t(spark, data_dir))


def household_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.household_age_profile(_t(spark, data_dir))


def household_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.household_activity(_t(spark, data_dir))


def household_head_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.household_head_features(_t(spark, data_dir))


def harmonised_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.harmonised_individuals(_t(spark, data_dir))


def harmonised_adults(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.harmonised_adults(_t(spark, data_dir))


def activity_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.activity_months(_t(spark, data_dir))


def monthly_activity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.monthly_activity_rates(_t(spark, data_dir))


def children(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.children(_t(spark, data_dir))


def age_sex_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return pers.age_sex_composition(_t(spark, data_dir))


# -- income reports

def poverty_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.sources.store import saved

    return saved(spark, inc.poverty_report(_t(spark, data_dir)), "poverty_report", data_dir)


def fgt_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.fgt_long(_t(spark, data_dir))


def gini_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.gini_by_year(_t(spark, data_dir))


def gini_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.gini_by_region(_t(spark, data_dir))


def gini_by_household_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.gini_by_household_type(_t(spark, data_dir))


def gini_among_poor(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.gini_among_poor(_t(spark, data_dir))


def weighted_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.weighted_rank(_t(spark, data_dir))


def lorenz_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.lorenz_curve(_t(spark, data_dir))


def decile_limits_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.decile_limits_by_year(_t(spark, data_dir))


def household_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.household_deciles(_t(spark, data_dir))


def mean_income_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.mean_income_by_decile(_t(spark, data_dir))


def mean_income_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.mean_income_by_quintile(_t(spark, data_dir))


def s80_s20(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.s80_s20(_t(spark, data_dir))


def palma_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.palma_ratio(_t(spark, data_dir))


def imputed_rent_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.imputed_rent_effect(_t(spark, data_dir))


def regional_mean_income_se(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.regional_mean_income_se(_t(spark, data_dir))


def fgt_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.fgt_by_region(_t(spark, data_dir))


def income_summary_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.income_summary_unweighted(_t(spark, data_dir))


def poverty_rate_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.poverty_rate_unweighted(_t(spark, data_dir))


def per_head_decile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.per_head_decile_cuts(_t(spark, data_dir))


def deprivation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.deprivation_rate(_t(spark, data_dir))


def poverty_before_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.poverty_before_transfers(_t(spark, data_dir))


def official_flag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.official_flag_agreement(_t(spark, data_dir))


def regional_poverty_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.regional_poverty_profile(_t(spark, data_dir))


def poverty_by_household_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.poverty_by_household_type(_t(spark, data_dir))


def poverty_by_urbanisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.poverty_by_urbanisation(_t(spark, data_dir))


def poverty_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.poverty_by_tenure(_t(spark, data_dir))


def population_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.population_totals(_t(spark, data_dir))


def poverty_interpolated_line(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    people = pers.age_sex_composition(t).select("ecv_year", "hh_id", "women", "men")
    return inc.poverty_interpolated_line_of(inc.analysis_rows(t), people)


def mean_income_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    people = pers.age_sex_composition(t).select("ecv_year", "hh_id", "women", "men")
    return inc.mean_income_by_sex_of(inc.analysis_rows(t), people)


def decile_sex_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    people = pers.age_sex_composition(t).select("ecv_year", "hh_id", "women", "men")
    return inc.decile_sex_shares_of(inc.deciles_of(inc.analysis_rows(t)), people)


# -- household table and head-based reports

def household_database(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.plans import database

    return database.household_database(_t(spark, data_dir))


def income_distribution_2018(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.plans import database

    return database.income_distribution_2018(_t(spark, data_dir))


def household_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.plans import database

    return database.household_link_audit(_t(spark, data_dir))


def sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.plans import database

    return database.sample_sizes(_t(spark, data_dir))


def combined_indicator_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.plans import database

    return database.combined_indicator_rate(_t(spark, data_dir))


def poverty_by_head_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.plans import database

    return database.poverty_by_head_activity(_t(spark, data_dir))


def poverty_by_head_education(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.plans import database

    return database.poverty_by_head_education(_t(spark, data_dir))


def poverty_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.plans import database

    return database.poverty_by_age_band(_t(spark, data_dir))


def yearly_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.plans import database

    return database.yearly_indicator_panel(_t(spark, data_dir))


# -- raw wave deliveries

def dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.sources import waves

    return waves.dictionary_scan(_t(spark, data_dir).variable_dictionary())


def variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.sources import waves

    t = _t(spark, data_dir)
    return waves.variable_catalog(t.wave_lines(), t.wave_manifest())


def variable_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.sources import waves

    t = _t(spark, data_dir)
    return waves.variable_availability(t.wave_lines(), t.wave_manifest(), t.variable_dictionary())


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.sources import waves

    t = _t(spark, data_dir)
    return waves.manifest_scan(t.wave_lines(), t.wave_manifest())


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.session import output_dir
    from microsurvey.sources.stacking import write_quarantine

    t = _t(spark, data_dir)
    return write_quarantine(spark, t.wave_lines(), output_dir(spark, "quarantine", data_dir))


def delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.sources import waves

    return waves.delivery_log(_t(spark, data_dir).wave_lines())


def _ingest(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    from microsurvey.session import output_dir
    from microsurvey.sources import waves
    from microsurvey.sources.stacking import write_quarantine, write_typed

    t = _t(spark, data_dir)
    lines = t.wave_lines()
    name = waves.TABLE_OF_TYPE[kind]
    # A folder for each job: jobs that run at the same time do not replace each other's files.
    write_quarantine(spark, lines, output_dir(spark, f"waves/{name}_quarantine", data_dir))
    rows = waves.ingest_type(lines, t.wave_manifest(), t.variable_dictionary(), kind)
    return write_typed(spark, rows, kind, output_dir(spark, f"waves/{name}", data_dir))


def ingest_household_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "d")


def ingest_household_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "h")


def ingest_person_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "r")


def ingest_adult_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "p")


def stack_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    from microsurvey.session import output_dir
    from microsurvey.sources import stacking

    return stacking.stack_waves(spark, _t(spark, data_dir), output_dir(spark, "stacked", data_dir))


def poverty_report_all_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and stack the delivered waves, then report every year."""
    from microsurvey.session import output_dir
    from microsurvey.sources import stacking
    from microsurvey.sources.store import saved

    t = _t(spark, data_dir)
    target = output_dir(spark, "stacked", data_dir)
    stacking.stack_waves(spark, t, target)
    stacked = stacking.stacked_tables(spark, target, t)
    return saved(spark, inc.poverty_report(stacked), "poverty_report_all_waves", data_dir)


def incremental_poverty_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the delivered waves, then update the indicators of changed years."""
    from microsurvey.plans.monitor import poverty_monitor
    from microsurvey.session import output_dir
    from microsurvey.sources import stacking

    t = _t(spark, data_dir)
    stacked = output_dir(spark, "stacked", data_dir)
    stacking.stack_waves(spark, t, stacked)
    return poverty_monitor(spark, t, stacked, output_dir(spark, "poverty_monitor", data_dir))


#: Persons whose households one task of the export joins and writes.
PERSONS_PER_TASK = 250_000


def export_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the household table as CSV, a folder for each year.

    The number of tasks follows the number of persons, so that a task needs the same
    memory whatever the size of the survey. Parquet keeps that number, so counting
    reads no rows.
    """
    from microsurvey.plans import database
    from microsurvey.session import WIDE_ROWS, output_dir, session_settings
    from microsurvey.sources import stacking

    t = _t(spark, data_dir)
    tasks = -(-t.raw("person_register").count() // PERSONS_PER_TASK)
    settings = {
        "spark.sql.shuffle.partitions": str(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))),
        # Small codes take some thirty times their shuffled size in memory.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    with session_settings(spark, WIDE_ROWS | settings):
        households = database.household_database(t)
        return stacking.export_by_year(spark, households, output_dir(spark, "export", data_dir))


# -- continuous ingest

def _wave_stream(spark: SparkSession, data_dir: str, name: str, report: bool):
    from microsurvey.session import output_dir, state_dir
    from microsurvey.streaming import waves as stream

    t = _t(spark, data_dir)
    dictionary = t.variable_dictionary()
    hook = (lambda s, tables: stream.refresh_poverty_report(s, tables, dictionary)) if report else None
    return stream.run_wave_stream(
        spark,
        f"{data_dir}/wave_lines.{{parquet}}",  # as a pattern it may be one file or a folder of part files
        t.wave_manifest(),
        dictionary,
        output_dir(spark, name, data_dir),
        state_dir(spark, name, data_dir),
        on_batch=hook,
    )


def stream_wave_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream over the delivered lines and return the chunk
    summary (typed rows and quarantine are written beside it)."""
    from microsurvey.streaming import waves as stream

    tables = _wave_stream(spark, data_dir, "stream_wave_ingest", report=False)
    return stream.chunk_summary(spark, tables)


def stream_new_wave_poverty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream, refreshing the poverty report of the new waves
    after every batch, and return the report."""
    tables = _wave_stream(spark, data_dir, "stream_new_wave_poverty", report=True)
    return spark.read.parquet(tables.report())


# -- monitoring

def approx_poverty_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.approx_poverty_line(_t(spark, data_dir))


def approx_decile_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.approx_decile_limits(_t(spark, data_dir))


def approx_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.approx_gini(_t(spark, data_dir))


def bottom_decile_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.bottom_decile_share_by_region(_t(spark, data_dir))


def lorenz_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return inc.lorenz_by_region(_t(spark, data_dir))


# -- studies

def indicator_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.indicator_standard_errors(_t(spark, data_dir))


def income_determinants(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.income_determinants(_t(spark, data_dir))


def regional_lorenz_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.regional_lorenz_comparison(_t(spark, data_dir))


def parent_child_education(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.parent_child_education(_t(spark, data_dir))


def flag_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.flag_consistency_audit(_t(spark, data_dir))


def poverty_persistence_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.poverty_persistence_by_region(_t(spark, data_dir))


def inequality_between_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return divides.inequality_between_groups(_t(spark, data_dir))


def transfer_redistribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return divides.transfer_redistribution(_t(spark, data_dir))


def immigrant_poverty_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return divides.immigrant_poverty_gap(_t(spark, data_dir))


def poverty_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return divides.poverty_risk_factors(_t(spark, data_dir))


def social_exclusion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return divides.social_exclusion_report(_t(spark, data_dir))


def delivery_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare redelivered chunks with what they replace; the changed records
    are written beside the other outputs."""
    from microsurvey.session import output_dir
    from microsurvey.sources.revisions import revision_report

    t = _t(spark, data_dir)
    return revision_report(spark, t.wave_lines(), t.wave_manifest(), t.variable_dictionary(), output_dir(spark, "revisions", data_dir))
