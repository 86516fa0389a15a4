"""Typing raw records into the two staging tables, and the raw-field views around it.

Staging declares its columns instead of inferring them: each column is one JSON field of the record,
read as text exactly as it arrived, or coerced to INT or DOUBLE by the rules of
:mod:`gapwise.functions.coerce`. Unknown fields are ignored, missing ones become NULL, and no row is
dropped, so a staging table has exactly as many rows as the run has records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwise.config import DEFAULTS
from gapwise.functions import coerce
from gapwise.functions.sql_text import LATEST_RUN, jdouble, jint, jtext

TEXT, INT, DOUBLE = "text", "int", "double"

# Staging column, JSON field and kind, in column order (the envelope's indicator name comes first
# and its ingest time last). Estimates:
ESTIMATE_FIELDS = [
    ("country_iso3", "SpatialDim", TEXT),
    ("spatial_type", "SpatialDimType", TEXT),
    ("year", "TimeDim", INT),
    ("sex_dimension", "Dim1", TEXT),
    ("dim2_type", "Dim2Type", TEXT),
    ("dim2", "Dim2", TEXT),
    ("dim3_type", "Dim3Type", TEXT),
    ("dim3", "Dim3", TEXT),
    ("value", "NumericValue", DOUBLE),
    ("value_low", "Low", DOUBLE),
    ("value_high", "High", DOUBLE),
]

# Surveys:
SURVEY_FIELDS = [
    ("country_dhs", "DHS_CountryCode", TEXT),
    ("country_name", "CountryName", TEXT),
    ("year", "SurveyYear", INT),
    ("survey_id", "SurveyId", TEXT),
    ("characteristic", "CharacteristicLabel", TEXT),
    ("recall_period", "ByVariableLabel", TEXT),
    ("value", "Value", DOUBLE),
]

# Numeric fields whose unreadable values the quarantine lists, per feed.
QUARANTINE_FIELDS = {
    DEFAULTS.estimate_feed: [("TimeDim", INT), ("NumericValue", DOUBLE), ("Low", DOUBLE), ("High", DOUBLE)],
    DEFAULTS.survey_feed: [("SurveyYear", INT), ("Value", DOUBLE)],
}

_KIND = {TEXT: "text", INT: "int", DOUBLE: "double"}


def stage_records(records: DataFrame, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Type raw record rows by a field map; one output row per input row."""
    renamed = records.select(F.col("indicator_name").alias("indicator"), "ingested_at", "record")
    typed = coerce.read_fields(renamed, [(name, fld, _KIND[kind]) for name, fld, kind in fields], ["indicator", "ingested_at"])
    return typed.select("indicator", *[name for name, _, _ in fields], "ingested_at")


def stage_estimates(estimate_records: DataFrame, run: str) -> DataFrame:
    """The 13-column estimate staging table of one run."""
    return stage_records(estimate_records.where(F.col("run_date") == F.lit(run)), ESTIMATE_FIELDS)


def stage_surveys(survey_records: DataFrame, run: str) -> DataFrame:
    """The 9-column survey staging table of one run; empty, with its schema, when the run has none."""
    return stage_records(survey_records.where(F.col("run_date") == F.lit(run)), SURVEY_FIELDS)


def stage_surveys_with(survey_records: DataFrame, run: str, *more: tuple[str, str, str]) -> DataFrame:
    """The survey staging table of one run with further fields of the records, each (column, JSON field, kind)."""
    return stage_records(survey_records.where(F.col("run_date") == F.lit(run)), [*SURVEY_FIELDS, *more])


def coerce_field(records: DataFrame, json_field: str, kind: str) -> DataFrame:
    """One raw field of every record row, as its JSON text and as the coerced value."""
    typed = coerce.read_fields(
        records, [("value", json_field, _KIND[kind])], ["run_date", "indicator_name", "row_pos", "record"],
        keep_variants=True,
    )
    return typed.select(
        "run_date",
        "indicator_name",
        "row_pos",
        coerce.field_json(F.col("record"), F.col(f"_f_{json_field}"), json_field).alias("raw_text"),
        "value",
    )


def quarantine_invalid_fields(estimate_records: DataFrame, survey_records: DataFrame, run: str) -> DataFrame:
    """Numeric and year fields of one run that are present and not null, yet unreadable.

    One row per record row and field; ``raw_text`` is a string's content or the value's JSON text.
    """
    parts = []
    for feed, records in ((DEFAULTS.estimate_feed, estimate_records), (DEFAULTS.survey_feed, survey_records)):
        checked = QUARANTINE_FIELDS[feed]
        typed = coerce.read_fields(
            records.where(F.col("run_date") == F.lit(run)),
            [(f"_c_{fld}", fld, _KIND[kind]) for fld, kind in checked],
            ["indicator_name", "row_pos", "record"],
            keep_variants=True,
        )
        flagged = F.array(
            *[
                F.struct(
                    F.lit(fld).alias("field"),
                    coerce.is_unreadable(F.col(f"_f_{fld}"), F.col(f"_c_{fld}")).alias("bad"),
                    F.when(
                        coerce.is_json_string(F.col(f"_f_{fld}")), coerce.field_text(F.col(f"_f_{fld}"))
                    ).otherwise(F.get_json_object(F.col("record"), f"$.{fld}")).alias("raw_text"),
                )
                for fld, _ in checked
            ]
        )
        parts.append(
            typed.select(F.lit(feed).alias("source"), "indicator_name", "row_pos", F.explode(flagged).alias("_c"))
            .where(F.col("_c.bad"))
            .select("source", "indicator_name", "row_pos", F.col("_c.field").alias("field"), F.col("_c.raw_text").alias("raw_text"))
        )
    return parts[0].unionByName(parts[1])


def quarantine_summary(estimate_records: DataFrame, survey_records: DataFrame) -> DataFrame:
    """Per run, feed, indicator and numeric field: how many records carry the field and how many of
    those values cannot be read, over every run, so feed quality can be tracked from week to week.

    ``present`` counts records where the field exists and is not JSON null; ``unreadable`` counts those
    whose coercion still gives NULL. One grouped pass with partial aggregation per feed.
    """
    parts = []
    for feed, records in ((DEFAULTS.estimate_feed, estimate_records), (DEFAULTS.survey_feed, survey_records)):
        checked = QUARANTINE_FIELDS[feed]
        typed = coerce.read_fields(
            records,
            [(f"_c_{fld}", fld, _KIND[kind]) for fld, kind in checked],
            ["run_date", "indicator_name"],
            keep_variants=True,
        )
        per_field = F.array(
            *[
                F.struct(
                    F.lit(fld).alias("field"),
                    (F.col(f"_f_{fld}").isNotNull() & ~F.is_variant_null(F.col(f"_f_{fld}"))).alias("present"),
                    coerce.is_unreadable(F.col(f"_f_{fld}"), F.col(f"_c_{fld}")).alias("bad"),
                )
                for fld, _ in checked
            ]
        )
        parts.append(
            typed.select(F.lit(feed).alias("source"), "run_date", "indicator_name", F.explode(per_field).alias("_c"))
            .groupBy("run_date", "source", "indicator_name", F.col("_c.field").alias("field"))
            .agg(
                F.count_if(F.col("_c.present")).cast("bigint").alias("present"),
                F.count_if(F.col("_c.bad")).cast("bigint").alias("unreadable"),
            )
        )
    return parts[0].unionByName(parts[1])


def filter_country_list(
    estimate_records: DataFrame,
    survey_records: DataFrame,
    country_codes: DataFrame,
    countries: list[str] | None = None,
) -> DataFrame:
    """Record rows of every run whose country code is in the configured list, record text unchanged.

    ``countries`` restricts the crosswalk to those three-letter codes; by default every crosswalk row
    counts. Estimates match on ``SpatialDim`` and surveys on ``DHS_CountryCode``, exactly.
    """
    codes = country_codes if countries is None else country_codes.where(F.col("country_iso3").isin(countries))
    parts = []
    for feed, records, code_field, code_col in (
        (DEFAULTS.estimate_feed, estimate_records, "SpatialDim", "country_iso3"),
        (DEFAULTS.survey_feed, survey_records, "DHS_CountryCode", "country_dhs"),
    ):
        keyed = coerce.read_fields(
            records.withColumn("feed", F.lit(feed)),
            [("_code", code_field, "text")],
            ["feed", "run_date", "indicator_name", "row_pos", "record"],
        )
        allowed = codes.select(F.col(code_col).alias("_code")).distinct()
        parts.append(keyed.join(allowed, "_code", "left_semi").drop("_code"))
    return parts[0].unionByName(parts[1])


# --- Expected results as DuckDB SQL over the project tables ------------------------------------


def _stage_sql(table: str, fields: list[tuple[str, str, str]]) -> str:
    kinds = {TEXT: jtext, INT: jint, DOUBLE: jdouble}
    cols = ",\n       ".join(f"{kinds[kind]('record', fld)} AS {name}" for name, fld, kind in fields)
    return f"SELECT indicator_name AS indicator,\n       {cols},\n       ingested_at\nFROM {table} WHERE run_date = {LATEST_RUN}"


STAGE_ESTIMATES_SQL = _stage_sql("estimate_records", ESTIMATE_FIELDS)
STAGE_SURVEYS_SQL = _stage_sql("survey_records", SURVEY_FIELDS)

COERCE_DOUBLE_SQL = f"""
SELECT run_date, indicator_name, row_pos,
       json_extract(record, '$.NumericValue')::VARCHAR AS raw_text,
       {jdouble('record', 'NumericValue')} AS value
FROM estimate_records
"""

COERCE_INT_SQL = f"""
SELECT run_date, indicator_name, row_pos,
       json_extract(record, '$.TimeDim')::VARCHAR AS raw_text,
       {jint('record', 'TimeDim')} AS value
FROM estimate_records
"""


def _quarantine_sql() -> str:
    kinds = {INT: jint, DOUBLE: jdouble}
    parts = []
    for feed, table in ((DEFAULTS.estimate_feed, "estimate_records"), (DEFAULTS.survey_feed, "survey_records")):
        for fld, kind in QUARANTINE_FIELDS[feed]:
            parts.append(
                f"SELECT '{feed}' AS source, indicator_name, row_pos, '{fld}' AS field, "
                f"{jtext('record', fld)} AS raw_text FROM {table} "
                f"WHERE run_date = {LATEST_RUN} AND json_type(record, '$.{fld}') <> 'NULL' "
                f"AND {kinds[kind]('record', fld)} IS NULL"
            )
    return "\nUNION ALL\n".join(parts)


QUARANTINE_INVALID_FIELDS_SQL = _quarantine_sql()

FILTER_COUNTRY_LIST_SQL = """
SELECT 'who' AS feed, run_date, indicator_name, row_pos, record FROM estimate_records
WHERE json_extract_string(record, '$.SpatialDim') IN (SELECT country_iso3 FROM country_codes)
UNION ALL
SELECT 'dhs' AS feed, run_date, indicator_name, row_pos, record FROM survey_records
WHERE json_extract_string(record, '$.DHS_CountryCode') IN (SELECT country_dhs FROM country_codes)
"""


def _quarantine_summary_sql() -> str:
    kinds = {INT: jint, DOUBLE: jdouble}
    parts = []
    for feed, table in ((DEFAULTS.estimate_feed, "estimate_records"), (DEFAULTS.survey_feed, "survey_records")):
        for fld, kind in QUARANTINE_FIELDS[feed]:
            present = f"coalesce(json_type(record, '$.{fld}') <> 'NULL', false)"
            parts.append(
                f"SELECT run_date, '{feed}' AS source, indicator_name, '{fld}' AS field, "
                f"CAST(count(*) FILTER (WHERE {present}) AS BIGINT) AS present, "
                f"CAST(count(*) FILTER (WHERE {present} AND {kinds[kind]('record', fld)} IS NULL) AS BIGINT) AS unreadable "
                f"FROM {table} GROUP BY run_date, indicator_name"
            )
    return "\nUNION ALL\n".join(parts)


QUARANTINE_SUMMARY_SQL = _quarantine_summary_sql()
