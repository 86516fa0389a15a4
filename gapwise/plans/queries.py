"""Read-only queries over a snapshot store, one function of ``(spark, folder)`` per result.

Each function reads the project tables under ``folder``, uses the latest run unless told otherwise,
and returns a lazy DataFrame with the columns its docstring names. Parameters default to the standard
configuration in :mod:`gapwise.config`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.config import DEFAULTS
from gapwise.operators import  history, quality, staging
from gapwise.plans.context import run_context
from gapwise.sources.tables import SnapshotStore, resolve_run, run_index

# --- Staging views -----------------------------------------------------------------------------


def coerce_double(spark: SparkSession, folder: str, field: str = "NumericValue") -> DataFrame:
    """Every estimate record's ``field`` as JSON text and as a DOUBLE (all runs)."""
    return staging.coerce_field(SnapshotStore(spark, folder).estimate_records, field, staging.DOUBLE)


def coerce_int(spark: SparkSession, folder: str, field: str = "TimeDim") -> DataFrame:
    """Every estimate record's ``field`` as JSON text and as a 32-bit INT (all runs)."""
    return staging.coerce_field(SnapshotStore(spark, folder).estimate_records, field, staging.INT)


def filter_country_list(spark: SparkSession, folder: str, countries: list[str] | None = None) -> DataFrame:
    """Record rows of both feeds and every run whose country code is in the configured list."""
    store = SnapshotStore(spark, folder)
    return staging.filter_country_list(store.estimate_records, store.survey_records, store.country_codes, countries)


def quarantine_view(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Present, non-null numeric and year fields of the run that cannot be read."""
    ctx = run_context(spark, folder, run)
    return staging.quarantine_invalid_fields(ctx.store.estimate_records, ctx.store.survey_records, ctx.run)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable numeric fields per run, feed, indicator and field, over every run."""
    store = SnapshotStore(spark, folder)
    return staging.quarantine_summary(store.estimate_records, store.survey_records)


# --- Quality checks and profiles ---------------------------------------------------------------


def _check(spark: SparkSession, folder: str, column: str, run: str | None) -> DataFrame:
    ctx = run_context(spark, folder, run)
    return quality.count_violations(ctx.fact(), column, ctx.store.indicator_catalog, ctx.defaults)


def check_unique_key(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Fact-table key groups (country, year, indicator, source) holding more than one row."""
    return _check(spark, folder, "unique_key", run)


def check_value_not_null(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Fact rows with a NULL value."""
    return _check(spark, folder, "value_not_null", run)


def check_country_not_null(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Fact rows with a NULL country code."""
    return _check(spark, folder, "country_not_null", run)


def check_year_not_null(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Fact rows with a NULL year."""
    return _check(spark, folder, "year_not_null", run)


def check_year_range(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Fact rows with a year outside 1930 to 2030."""
    return _check(spark, folder, "year_range", run)


def check_percent_range(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Fact rows of percentage indicators outside 0 to 100 (NaN included)."""
    return _check(spark, folder, "percent_range", run)


def profile_dimension_values(
    spark: SparkSession, folder: str, dimension: str = "sex_dimension", run: str | None = None
) -> DataFrame:
    """Staged estimate rows per indicator and value of one breakdown column."""
    return quality.profile_dimension_values(run_context(spark, folder, run).stg_who(), dimension)


def profile_rows_per_key(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Distribution of staged estimate rows per (indicator, country, year) key."""
    return quality.profile_rows_per_key(run_context(spark, folder, run).stg_who())


def profile_recall_coverage(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Distinct surveys and year span per survey indicator and recall period."""
    return quality.profile_recall_coverage(run_context(spark, folder, run).stg_dhs())


# --- Reconciliation ----------------------------------------------------------------------------


# --- Snapshot scans and manifests --------------------------------------------------------------


# --- History -----------------------------------------------------------------------------------


def revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates whose value changed between successive runs that contain them."""
    return history.revision_log(SnapshotStore(spark, folder).estimate_records)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records added, removed, changed and unchanged between the latest run and the one before."""
    store = SnapshotStore(spark, folder)
    index = run_index(store.snapshot_files)
    return history.snapshot_diff(
        store.estimate_records, store.survey_records, index.latest, index.previous(index.latest)
    )


# --- Preview -----------------------------------------------------------------------------------
