"""Declared schemas of the staging tables, the fact table and the derived results."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


STG_WHO_SCHEMA = _schema(
    ("indicator", StringType()),
    ("country_iso3", StringType()),
    ("spatial_type", StringType()),
    ("year", IntegerType()),
    ("sex_dimension", StringType()),
    ("dim2_type", StringType()),
    ("dim2", StringType()),
    ("dim3_type", StringType()),
    ("dim3", StringType()),
    ("value", DoubleType()),
    ("value_low", DoubleType()),
    ("value_high", DoubleType()),
    ("ingested_at", StringType()),
)

STG_DHS_SCHEMA = _schema(
    ("indicator", StringType()),
    ("country_dhs", StringType()),
    ("country_name", StringType()),
    ("year", IntegerType()),
    ("survey_id", StringType()),
    ("characteristic", StringType()),
    ("recall_period", StringType()),
    ("value", DoubleType()),
    ("ingested_at", StringType()),
)

DIM_COUNTRY_SCHEMA = _schema(
    ("country_iso3", StringType()),
    ("country_dhs", StringType()),
    ("country_name", StringType()),
)

FACT_SCHEMA = _schema(
    ("country_iso3", StringType()),
    ("country_name", StringType()),
    ("year", IntegerType()),
    ("indicator", StringType()),
    ("source", StringType()),
    ("value", DoubleType()),
    ("value_low", DoubleType()),
    ("value_high", DoubleType()),
    ("recall_period", StringType()),
    ("ingested_at", StringType()),
)

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# One raw record row of either feed, as stored in a landed snapshot.
RAW_RECORD_SCHEMA = _schema(
    ("run_date", StringType()),
    ("source", StringType()),
    ("indicator_code", StringType()),
    ("indicator_name", StringType()),
    ("ingested_at", StringType()),
    ("row_pos", IntegerType()),
    ("record", StringType()),
)

# The manifest of a landed snapshot: one row per envelope.
MANIFEST_SCHEMA = _schema(
    ("path", StringType()),
    ("run_date", StringType()),
    ("source", StringType()),
    ("indicator_code", StringType()),
    ("indicator_name", StringType()),
    ("ingested_at", StringType()),
    ("has_rows", BooleanType()),
    ("row_count", LongType()),
)

QUALITY_REPORT_SCHEMA = _schema(
    ("check_name", StringType()),
    ("failures", LongType()),
    ("passed", BooleanType()),
)

# The fact table merged run by run: key columns first, then the rest, and the run that wrote the row.
_MERGE_KEY = ["country_iso3", "year", "indicator", "source"]
MERGED_FACT_SCHEMA = StructType(
    [f for k in _MERGE_KEY for f in FACT_SCHEMA.fields if f.name == k]
    + [f for f in FACT_SCHEMA.fields if f.name not in _MERGE_KEY]
    + [StructField("run_date", StringType(), True)]
)

# Every published fact with the runs it was valid from and to.
HISTORY_SCHEMA = StructType(
    [f for k in _MERGE_KEY for f in FACT_SCHEMA.fields if f.name == k]
    + [StructField("valid_from", StringType(), True), StructField("valid_to", StringType(), True)]
    + [f for f in FACT_SCHEMA.fields if f.name not in (*_MERGE_KEY, "ingested_at")]
)

# One row for each run of a replay: what became of it, its counts, and the flagship result.
REPLAY_SCHEMA = _schema(
    ("run_date", StringType()),
    ("status", StringType()),
    ("who_rows", LongType()),
    ("dhs_rows", LongType()),
    ("fact_rows", LongType()),
    ("failed_checks", LongType()),
    ("n", LongType()),
    ("mean_diff", DoubleType()),
    ("mean_pct", DoubleType()),
    ("dhs_higher", LongType()),
    ("published_run", StringType()),
)

# --- The project tables of a snapshot store, read with these declared schemas --------------------

RECORD_TABLE_SCHEMA = _schema(
    ("run_date", StringType()),
    ("indicator_code", StringType()),
    ("indicator_name", StringType()),
    ("ingested_at", StringType()),
    ("row_pos", IntegerType()),
    ("record", StringType()),
)

SNAPSHOT_FILES_SCHEMA = _schema(
    ("path", StringType()),
    ("run_date", StringType()),
    ("source", StringType()),
    ("indicator_code", StringType()),
    ("indicator_name", StringType()),
    ("ingested_at", StringType()),
    ("has_rows", BooleanType()),
)

INDICATOR_CATALOG_SCHEMA = _schema(
    ("indicator_code", StringType()),
    ("indicator_name", StringType()),
    ("feed", StringType()),
    ("unit", StringType()),
    ("recall_period", StringType()),
    ("percent_bounded", BooleanType()),
    ("pairs_with", StringType()),
    ("window_years", IntegerType()),
)

STORE_SCHEMAS = {
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "estimate_records": RECORD_TABLE_SCHEMA,
    "survey_records": RECORD_TABLE_SCHEMA,
    "country_codes": DIM_COUNTRY_SCHEMA,
    "indicator_catalog": INDICATOR_CATALOG_SCHEMA,
}
