"""Changes between runs: revisions per record, run-to-run diffs, and the merged current fact table.

Records keep a stable identity across runs (``Id`` for estimates, ``DataId`` for surveys). Within one
run the copy at the greatest envelope position counts. All comparisons are null-safe, and NaN equals
NaN, as Spark's ``<=>`` defines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gapwise.config import DEFAULTS
from gapwise.functions import coerce
from gapwise.functions.sql_text import jbigint, jdouble
from gapwise.schemas import FACT_COLUMNS, HISTORY_SCHEMA

IDENTITY_FIELD = {DEFAULTS.estimate_feed: "Id", DEFAULTS.survey_feed: "DataId"}
VALUE_FIELD = {DEFAULTS.estimate_feed: "NumericValue", DEFAULTS.survey_feed: "Value"}
FACT_KEY = ["country_iso3", "year", "indicator", "source"]


def identified(records: DataFrame, feed: str) -> DataFrame:
    """(record_id, run_date, indicator_name, row_pos, value) of record rows with a readable identity."""
    fields = [("record_id", IDENTITY_FIELD[feed], "bigint"), ("value", VALUE_FIELD[feed], "double")]
    typed = coerce.read_fields(records, fields, ["run_date", "indicator_name", "row_pos"])
    return typed.select("record_id", "run_date", "indicator_name", "row_pos", "value").where(
        F.col("record_id").isNotNull()
    )


def revision_log(estimate_records: DataFrame) -> DataFrame:
    """Every record whose value changed between successive runs that contain it.

    Copies are first reduced per (id, run, indicator) to their greatest position and the value there;
    the aggregate keeps only fixed-width buffers, so it hashes and combines map-side, and even an id
    repeated across a large share of the rows reaches the shuffle as one row per map task. A window per
    id (at most a few rows per run) then keeps each run's last copy and compares every run with the
    previous one containing the id.
    """
    ids = identified(estimate_records, DEFAULTS.estimate_feed)
    per_run = ids.groupBy("record_id", "run_date", "indicator_name").agg(
        F.max("row_pos").alias("_pos"), F.max_by("value", "row_pos").alias("value")
    )
    by_position = Window.partitionBy("record_id").orderBy("run_date", "_pos")
    last = per_run.withColumn("_next_run", F.lead("run_date").over(by_position)).where(
        F.col("_next_run").isNull() | (F.col("_next_run") != F.col("run_date"))
    )
    by_run = Window.partitionBy("record_id").orderBy("run_date")
    compared = (
        last.withColumn("from_run", F.lag("run_date").over(by_run))
        .withColumn("old_value", F.lag("value").over(by_run))
        .where(F.col("from_run").isNotNull() & ~F.col("old_value").eqNullSafe(F.col("value")))
    )
    return compared.select(
        "record_id",
        "indicator_name",
        "from_run",
        F.col("run_date").alias("to_run"),
        "old_value",
        F.col("value").alias("new_value"),
    )


def snapshot_diff(estimate_records: DataFrame, survey_records: DataFrame, latest: str, previous: str | None) -> DataFrame:
    """Records added, removed, changed and unchanged per source and indicator between two runs.

    Both runs are read together and grouped once by (source, indicator, id), so no join between the
    runs is needed.
    """
    runs = [latest] + ([previous] if previous else [])
    parts = []
    for feed, records in ((DEFAULTS.estimate_feed, estimate_records), (DEFAULTS.survey_feed, survey_records)):
        ids = identified(records.where(F.col("run_date").isin(runs)), feed)
        parts.append(ids.withColumn("source", F.lit(feed)))
    ids = parts[0].unionByName(parts[1])
    in_latest = F.when(F.col("run_date") == F.lit(latest), F.col("row_pos"))
    in_previous = F.when(F.col("run_date") == F.lit(previous), F.col("row_pos"))
    # max_by skips rows whose ordering is NULL, so each run's last copy is picked in one pass; the
    # buffers are fixed-width, so the aggregate hashes and combines map-side.
    per_id = ids.groupBy("source", "indicator_name", "record_id").agg(
        F.max(in_latest).alias("_l_pos"),
        F.max_by("value", in_latest).alias("_l_value"),
        F.max(in_previous).alias("_p_pos"),
        F.max_by("value", in_previous).alias("_p_value"),
    )
    in_l, in_p = F.col("_l_pos").isNotNull(), F.col("_p_pos").isNotNull()
    same = F.col("_l_value").eqNullSafe(F.col("_p_value"))
    return per_id.groupBy("source", "indicator_name").agg(
        F.count_if(in_l & ~in_p).cast("bigint").alias("added"),
        F.count_if(in_p & ~in_l).cast("bigint").alias("removed"),
        F.count_if(in_l & in_p & ~same).cast("bigint").alias("changed"),
        F.count_if(in_l & in_p & same).cast("bigint").alias("unchanged"),
    )


def merge_fact_run(current: DataFrame | None, run_fact: DataFrame, run_date: str) -> DataFrame:
    """Upsert one checked run into the current fact table by key.

    A key of the run replaces the stored row, a new key is inserted, and stored keys absent from the
    run are kept: the stored rows whose key the run holds are removed with an anti-join, then the run's
    rows are added with ``run_date`` set.
    """
    incoming = run_fact.select(*FACT_KEY, *[c for c in FACT_COLUMNS if c not in FACT_KEY]).withColumn(
        "run_date", F.lit(run_date)
    )
    if current is None:
        return incoming
    kept = current.join(incoming.select(*FACT_KEY), [current[k].eqNullSafe(incoming[k]) for k in FACT_KEY], "left_anti")
    return kept.unionByName(incoming)


def changed_series(stored: DataFrame | None, run_fact: DataFrame) -> DataFrame:
    """Per source, indicator and country, how many facts a run adds or gives another value (NaN equals NaN)."""
    keys = ["source", "indicator", "country_iso3"]
    if stored is not None:
        before = stored.select(*FACT_KEY, F.col("value").alias("_before"), F.lit(True).alias("_known"))
        joined = run_fact.join(before, FACT_KEY, "left")
        run_fact = joined.where(F.col("_known").isNull() | ~F.col("value").eqNullSafe(F.col("_before")))
    return run_fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("changed"))


def continue_history(valid: DataFrame, run_fact: DataFrame, run_date: str) -> DataFrame:
    """The facts valid so far, carried on by a published run.

    A fact that the run holds unchanged stays valid; one that it changes or lacks gets ``valid_to``; a new or changed one begins a
    row. Returned are the rows valid after the run and those that it closed. A fact's key must be unique and not null.
    """
    names = [f.name for f in HISTORY_SCHEMA.fields]
    dates = {"valid_from": F.lit(run_date), "valid_to": F.lit(None).cast("string")}
    old = valid.select(*FACT_KEY, F.struct(*names).alias("old"))
    new = run_fact.select(*FACT_KEY, F.struct(*(dates.get(c, F.col(c)).alias(c) for c in names)).alias("new"))
    compared = ("value", "value_low", "value_high", "recall_period")
    same = reduce(Column.__and__, (F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in compared), F.expr("old IS NOT NULL AND new IS NOT NULL"))
    closed = F.when(F.col("old").isNotNull(), F.col("old").withField("valid_to", F.lit(run_date)))
    rows = F.when(same, F.array("old")).otherwise(F.array_compact(F.array(closed, "new")))
    return old.join(new, FACT_KEY, "full_outer").select(F.inline(rows))


# --- Expected results as DuckDB SQL over the project tables ------------------------------------

_EST_IDS = f"""SELECT {jbigint('record', 'Id')} AS record_id, run_date, indicator_name, row_pos,
       {jdouble('record', 'NumericValue')} AS value
FROM estimate_records"""

REVISION_LOG_SQL = f"""WITH ids AS ({_EST_IDS}),
last AS (SELECT record_id, run_date, arg_max_null(indicator_name, row_pos) AS indicator_name,
                arg_max_null(value, row_pos) AS value
         FROM ids WHERE record_id IS NOT NULL GROUP BY record_id, run_date),
seq AS (SELECT *, lag(run_date) OVER (PARTITION BY record_id ORDER BY run_date) AS from_run,
               lag(value) OVER (PARTITION BY record_id ORDER BY run_date) AS old_value FROM last)
SELECT record_id, indicator_name, from_run, run_date AS to_run, old_value, value AS new_value
FROM seq WHERE from_run IS NOT NULL AND old_value IS DISTINCT FROM value
"""

SNAPSHOT_DIFF_SQL = f"""WITH runs AS (SELECT DISTINCT run_date FROM snapshot_files),
l AS (SELECT max(run_date) AS r FROM runs),
p AS (SELECT max(run_date) AS r FROM runs WHERE run_date < (SELECT r FROM l)),
ids AS (
  SELECT 'who' AS source, {jbigint('record', 'Id')} AS record_id, run_date, indicator_name, row_pos,
         {jdouble('record', 'NumericValue')} AS value FROM estimate_records
  UNION ALL
  SELECT 'dhs', {jbigint('record', 'DataId')}, run_date, indicator_name, row_pos,
         {jdouble('record', 'Value')} FROM survey_records),
per AS (
  SELECT source, indicator_name, record_id,
         bool_or(run_date = (SELECT r FROM l)) AS in_l, bool_or(run_date = (SELECT r FROM p)) AS in_p,
         arg_max_null(value, row_pos) FILTER (WHERE run_date = (SELECT r FROM l)) AS vl,
         arg_max_null(value, row_pos) FILTER (WHERE run_date = (SELECT r FROM p)) AS vp
  FROM ids WHERE record_id IS NOT NULL
    AND (run_date = (SELECT r FROM l) OR run_date = (SELECT r FROM p))
  GROUP BY 1, 2, 3)
SELECT source, indicator_name,
       CAST(count(*) FILTER (WHERE in_l AND NOT in_p) AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE in_p AND NOT in_l) AS BIGINT) AS removed,
       CAST(count(*) FILTER (WHERE in_l AND in_p AND vl IS DISTINCT FROM vp) AS BIGINT) AS changed,
       CAST(count(*) FILTER (WHERE in_l AND in_p AND vl IS NOT DISTINCT FROM vp) AS BIGINT) AS unchanged
FROM per GROUP BY 1, 2
"""
