"""Jobs that write tables: load, transform and publish, analysis report, refresh, exports, merges and history.

Every job writes to a warehouse (see :mod:`gapwise.sources.warehouse`): a new version of a table shows only when it is complete, so a
job can be stopped at any point and started again, and frames that it returned stay readable. Versions know what they were made
from. The facts of a run are built and checked once for the same input; publishing them is a switch to what is already written.

``folder`` is the folder of a snapshot store, or an opened store such as a landed snapshot.

Tables in a warehouse::

    stg_who  stg_dhs              staging of the last loaded run
    load_report                   (table_name, run_date, row_count) of that load
    quarantine                    unreadable numeric fields of the last loaded run
    dim_country                   country crosswalk
    build/<run>                   facts of a run and how many violations of each rule they hold, in parts by series
    fct_health_indicators         published, checked facts
    fact_current/<run>            facts merged run by run (upsert by key), as they stood after that run
    fact_history/<run>            every published fact with the runs it was valid from and to, as known after that run
    dashboard                     the newest published value of every country, indicator and source
    inequality                    breakdown values of the latest run beside their national totals
    preview_csv/                  the browsable preview export
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.config import DEFAULTS, DIM_COUNTRY, FACT_TABLE, STG_DHS, STG_WHO
from gapwise.operators import export, harmonise, history, quality, reconcile, staging
from gapwise.plans.context import RunContext, run_context
from gapwise.schemas import HISTORY_SCHEMA, MERGED_FACT_SCHEMA, REPLAY_SCHEMA, STG_DHS_SCHEMA, STG_WHO_SCHEMA
from gapwise.session import default_warehouse
from gapwise.sources import envelopes, snapshots
from gapwise.sources.tables import SnapshotError, SnapshotStore, open_store, run_index
from gapwise.sources.warehouse import Version, Warehouse, part_of

log = logging.getLogger(__name__)

LOAD_REPORT = "load_report"
QUARANTINE = "quarantine"
FACT_CURRENT = "fact_current"
FACT_HISTORY = "fact_history"
PREVIEW_CSV = "preview_csv"
DASHBOARD = "dashboard"
INEQUALITY = "inequality"
# The facts of one source and indicator are a part of their table, which is replaced on its own.
SERIES = ("source", "indicator")
# The part of the history that holds the rows still valid.
OPEN = "open"


class NoPublishedTable(RuntimeError):
    """The analysis needs a published fact table and there is none."""


def open_warehouse(spark: SparkSession, folder: str | SnapshotStore, root: str | None = None) -> Warehouse:
    """The warehouse at ``root``, or the one that belongs to a store by default."""
    return Warehouse(spark, root or default_warehouse(spark, open_store(spark, folder).folder))


# --- Load -------------------------------------------------------------------------------------

# The load report of the latest run, as DuckDB SQL over the project tables.
LOAD_RUN_SQL = """
SELECT 'stg_who' AS table_name, max_run AS run_date,
       (SELECT CAST(count(*) AS BIGINT) FROM estimate_records WHERE run_date = max_run) AS row_count
FROM (SELECT max(run_date) AS max_run FROM snapshot_files)
UNION ALL
SELECT 'stg_dhs', max_run, (SELECT CAST(count(*) AS BIGINT) FROM survey_records WHERE run_date = max_run)
FROM (SELECT max(run_date) AS max_run FROM snapshot_files)
"""


def load_run(
    spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Stage a run (default: the latest) into ``stg_who`` and ``stg_dhs`` and report their row counts.

    The latest run is chosen over both sources; a broken envelope in it fails the load before anything
    is written. Both tables are replaced; a source without envelopes yields an empty typed table.
    """
    return _load(run_context(spark, folder, run), open_warehouse(spark, folder, warehouse), (STG_WHO, STG_DHS))


def _load(ctx: RunContext, tables: Warehouse, names: tuple[str, ...]) -> DataFrame:
    """Replace staging tables with those of the context's run; returns the load report."""
    staged = {STG_WHO: (ctx.stg_who, STG_WHO_SCHEMA), STG_DHS: (ctx.stg_dhs, STG_DHS_SCHEMA)}
    counts = []
    for name in names:
        stage, schema = staged[name]
        typed = stage().select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        counts.append((name, ctx.run, tables.write(name, typed, ctx.stamp).row_count))
    return _record_load(tables, counts)


def _record_load(tables: Warehouse, entries: list[tuple[str, str, int]]) -> DataFrame:
    """Replace the load report's rows for the given staging tables, keeping the others. It has two rows at most."""
    existing = tables.read(LOAD_REPORT)
    replaced = {name for name, _, _ in entries}
    kept = [] if existing is None else [tuple(r) for r in existing.collect() if r["table_name"] not in replaced]
    rows = sorted(kept + list(entries), key=lambda r: r[0], reverse=True)
    report = tables.spark.createDataFrame(rows, "table_name string, run_date string, row_count bigint")
    return tables.open(tables.write(LOAD_REPORT, report))


def stage_estimates(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """Write ``stg_who`` of the latest run (full refresh) and return it read back."""
    return _stage(spark, folder, warehouse, STG_WHO)


def stage_surveys(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """Write ``stg_dhs`` of the latest run (full refresh) and return it read back."""
    return _stage(spark, folder, warehouse, STG_DHS)


def _stage(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None, name: str) -> DataFrame:
    tables = open_warehouse(spark, folder, warehouse)
    _load(run_context(spark, folder), tables, (name,))
    return tables.read(name)


def load_envelope_files(spark: SparkSession, root: str, warehouse: str, run: str | None = None) -> DataFrame:
    """Stage a run of a tree of envelope files (default: the latest) into ``stg_who`` and ``stg_dhs``.

    Both tables are replaced; a source without files leaves its table empty, and a document without rows fails the
    job. Returns the rows of both tables, each with its ``table_name`` and NULL in the columns that only the other has.
    """
    tables = Warehouse(spark, warehouse)
    run, sources = snapshots.envelope_run(spark, root, run)
    run_dir, staged = f"{root.rstrip('/')}/{run}", []
    for name, feed, stage, schema in (
        (STG_WHO, DEFAULTS.estimate_feed, staging.stage_estimates, STG_WHO_SCHEMA),
        (STG_DHS, DEFAULTS.survey_feed, staging.stage_surveys, STG_DHS_SCHEMA),
    ):
        found = feed in sources
        table = stage(snapshots.envelope_records(spark, run_dir, feed), run) if found else spark.createDataFrame([], schema)
        staged.append((name, tables.write(name, table, f"envelope files in {run_dir}")))
    _record_load(tables, [(name, run, version.row_count) for name, version in staged])
    who, dhs = (tables.open(version).select(F.lit(name).alias("table_name"), "*") for name, version in staged)
    both = who.unionByName(dhs, allowMissingColumns=True)
    return both.select(*[c for c in both.columns if c != "ingested_at"], "ingested_at")


def write_quarantine(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """Write the unreadable numeric fields of the latest run beside staging."""
    tables, ctx = open_warehouse(spark, folder, warehouse), run_context(spark, folder)
    df = staging.quarantine_invalid_fields(ctx.store.estimate_records, ctx.store.survey_records, ctx.run)
    return tables.open(tables.write(QUARANTINE, df))


# --- Transform and publish ---------------------------------------------------------------------


def _staged(ctx: RunContext, tables: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Both staging tables of the run: the loaded ones if they were made from its present input, else computed anew."""
    loaded = [tables.newest(name, ctx.stamp) for name in (STG_WHO, STG_DHS)]
    return tuple(map(tables.open, loaded)) if all(loaded) else (ctx.stg_who(), ctx.stg_dhs())


def write_dim_country(
    spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None, countries: list[str] | None = None
) -> DataFrame:
    """Write the country dimension as a full refresh and return it read back."""
    tables = open_warehouse(spark, folder, warehouse)
    return tables.open(tables.write(DIM_COUNTRY, harmonise.dim_country(open_store(spark, folder).country_codes, countries)))


def built_facts(ctx: RunContext, tables: Warehouse, finished: bool = False) -> Version:
    """The facts of a run; what was built from the same input is used again.

    The violations of all rules but the one on unique keys are measured while the facts are written. With ``finished`` the caller
    knows that the run's input hasn't changed since they were last built.
    """
    name = f"build/{ctx.run}"
    known = tables.newest(name, None if finished else ctx.stamp)
    if known:
        return known
    catalog = ctx.store.indicator_catalog
    fact = harmonise.build_fact(*_staged(ctx, tables), ctx.dim(), catalog, ctx.defaults)
    by_source = [F.count_if(F.col("source") == tag).alias(f"rows_{tag}") for tag in (ctx.defaults.estimate_source, ctx.defaults.survey_source)]
    measures = [*by_source, *quality.violation_measures(catalog, ctx.defaults)]
    return tables.write_parts(name, fact, part_of(*SERIES), ctx.stamp, measures)


def checked_facts(ctx: RunContext, tables: Warehouse, finished: bool = False) -> Version:
    """The facts of a run, with the violations of every rule among their measures. Only the rule on unique keys reads the facts again."""
    facts = built_facts(ctx, tables, finished)
    if "unique_key" in facts.measures:
        return facts
    repeated = quality.count_violations(tables.open(facts), "unique_key", ctx.store.indicator_catalog).first()["failures"]
    return tables.switch(f"build/{ctx.run}", replace(facts, measures=facts.measures | {"unique_key": repeated}))


def write_fact_candidate(
    spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Build the fact table of a run and return it read back; it isn't published by this."""
    tables = open_warehouse(spark, folder, warehouse)
    return tables.open(built_facts(run_context(spark, folder, run), tables))


def check_and_publish(
    spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Build the fact table, run the quality gate on it, and publish it only when every rule passes.

    Returns the six report rows; raises :class:`~gapwise.operators.quality.QualityGateError` after
    reporting when a rule fails, leaving the published table as it was.
    """
    return _publish(run_context(spark, folder, run), open_warehouse(spark, folder, warehouse))


def _publish(ctx: RunContext, tables: Warehouse) -> DataFrame:
    facts = checked_facts(ctx, tables)
    log.info("%s of run %s: %s", FACT_TABLE, ctx.run, {k: n for k, n in facts.measures.items() if k.startswith("row")})
    report = quality.gate(ctx.spark, facts.measures, raise_on_failure=True)
    if tables.newest(FACT_TABLE, ctx.stamp) is None:
        tables.switch(FACT_TABLE, facts)
    return report


def transform_run(
    spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None, run: str | None = None
) -> DataFrame:
    """Write the country dimension, build and check the fact table, publish it if it passes."""
    write_dim_country(spark, folder, warehouse)
    return check_and_publish(spark, folder, warehouse, run)


def publish_dashboard(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """Check and publish the latest run, then replace the dashboard table with its newest values.

    A failed check fails the job and leaves the earlier dashboard table as it was.
    """
    tables, ctx = open_warehouse(spark, folder, warehouse), run_context(spark, folder)
    _publish(ctx, tables)
    return tables.open(tables.write(DASHBOARD, reconcile.newest_values(_published(ctx, tables), ctx.store.indicator_catalog)))


def write_inequality_table(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """Write the latest run's breakdown values beside their national totals, as a table of its own; returns it read back."""
    tables, ctx = open_warehouse(spark, folder, warehouse), run_context(spark, folder)
    fact = tables.open(built_facts(ctx, tables))
    surveys = staging.stage_surveys_with(ctx.store.survey_records, ctx.run, ("category", "CharacteristicCategory", staging.TEXT))
    table = harmonise.inequality_table(ctx.stg_who(), surveys, ctx.dim(), ctx.store.indicator_catalog, fact, ctx.defaults)
    return tables.open(tables.write(INEQUALITY, table))


def published_fact(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """The published fact table of the latest run; fails when that run hasn't been published as it is now."""
    return _published(run_context(spark, folder), open_warehouse(spark, folder, warehouse))


def _published(ctx: RunContext, tables: Warehouse) -> DataFrame:
    version = tables.newest(FACT_TABLE, ctx.stamp)
    if version is None:
        raise NoPublishedTable(f"run {ctx.run} of {ctx.store.folder} isn't published under {tables.root}; run the transform first")
    return tables.open(version)


def replace_table_twice(
    spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None, first_run: str | None = None
) -> DataFrame:
    """Write the fact table of an earlier run, then of the latest run, to one name; return it read back."""
    tables = open_warehouse(spark, folder, warehouse)
    index = run_index(open_store(spark, folder).snapshot_files)
    for run in (first_run or index.previous(index.latest) or index.latest, index.latest):
        tables.write("replaced_fact", run_context(spark, folder, run).fact())
    return tables.read("replaced_fact")


# --- Analysis ----------------------------------------------------------------------------------


def reconcile_report(spark: SparkSession, folder: str, warehouse: str | None = None, defaults=DEFAULTS) -> DataFrame:
    """Naive, shifted, window-corrected and per-era gaps of the published fact table, as one result.

    Reads the published table without modifying it and fails when there is none. The naive row is the
    shift-0 row of the sweep, so the same-year pairs are joined once.
    """
    fact = published_fact(spark, folder, warehouse)
    surveys = reconcile.survey_series(fact, defaults.survey_indicator, defaults.survey_source)
    estimates = reconcile.estimate_series(fact, defaults.estimate_indicator, defaults.estimate_source)
    w = defaults.window_years
    sweep = reconcile.gap_shift_sweep(surveys, estimates, w)
    baseline = reconcile.window_baseline(surveys, estimates, w)
    window = reconcile.gap_summary(baseline, "who_window")
    era = reconcile.gap_by_era(baseline, defaults)
    null_int, null_text = F.lit(None).cast("int"), F.lit(None).cast("string")
    null_double, null_long = F.lit(None).cast("double"), F.lit(None).cast("bigint")
    cols = ["method", "shift", "era", "n", "mean_diff", "mean_pct", "dhs_higher"]
    naive_row = sweep.where(F.col("shift") == 0).select(
        F.lit("naive").alias("method"), null_int.alias("shift"), null_text.alias("era"), "n", "mean_diff", "mean_pct", "dhs_higher"
    )
    shift_rows = sweep.select(F.lit("shift").alias("method"), "shift", null_text.alias("era"), "n", "mean_diff", "mean_pct", "dhs_higher")
    window_row = window.select(F.lit("window").alias("method"), null_int.alias("shift"), null_text.alias("era"), "*")
    era_rows = era.select(
        F.lit("era").alias("method"), null_int.alias("shift"), "era", "n", null_double.alias("mean_diff"), "mean_pct",
        null_long.alias("dhs_higher"),
    )
    return naive_row.select(*cols).unionByName(shift_rows.select(*cols)).unionByName(window_row.select(*cols)).unionByName(
        era_rows.select(*cols)
    )


def refresh_from_snapshot(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """Load, transform (with the gate) and analyse the latest run; return its window-corrected summary.

    A refresh stopped after any step and started again ends with the same tables and row. A failed quality gate raises before
    the analysis runs.
    """
    tables, ctx = open_warehouse(spark, folder, warehouse), run_context(spark, folder)
    _refresh(ctx, tables)
    return _flagship(ctx, tables)


def _refresh(ctx: RunContext, tables: Warehouse) -> None:
    _load(ctx, tables, (STG_WHO, STG_DHS))
    tables.write(DIM_COUNTRY, ctx.dim())
    _publish(ctx, tables)


def _flagship(ctx: RunContext, tables: Warehouse) -> DataFrame:
    """The window-corrected gap summary of the published facts."""
    baseline = reconcile.window_baseline(*ctx.series(fact=_published(ctx, tables)), ctx.defaults.window_years)
    return reconcile.gap_summary(baseline, "who_window")


def replay_weekly_runs(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """Put every run through the weekly cycle, in order: land it, load what was landed, check, publish and summarise.

    One row for each run. A run with a broken envelope is 'broken' and one that fails a check 'rejected'; neither stops the
    replay, and the facts published before it stay. ``published_run`` names the run whose facts stand published afterwards.
    """
    store, tables = open_store(spark, folder), open_warehouse(spark, folder, warehouse)
    tables = Warehouse(spark, f"{tables.root}/replay")
    landing, records, rows, published = f"{tables.root}/landed", snapshots.raw_records(store), [], None
    for run in run_index(store.snapshot_files).runs:
        of_run = F.col("run_date") == F.lit(run)
        snapshots.sink_raw_snapshot(records.where(of_run), store.snapshot_files.where(of_run), landing)
        landed = snapshots.open_landed(spark, landing, store.country_codes, store.indicator_catalog)
        ctx = run_context(spark, landed, run)
        status, counts, summary = "published", (None,) * 4, (None,) * 4
        try:
            _refresh(ctx, tables)
            summary, published = tuple(_flagship(ctx, tables).first()), run
        except SnapshotError as fault:
            status = "broken"
            log.warning("run %s isn't loaded: %s", run, fault)
        except quality.QualityGateError as fault:
            status = "rejected"
            log.warning("run %s isn't published: %s", run, fault)
        if status != "broken":
            facts = checked_facts(ctx, tables)
            staged = [tables.newest(name, ctx.stamp).row_count for name in (STG_WHO, STG_DHS)]
            counts = (*staged, facts.row_count, len(quality.violated(facts.measures)))
        rows.append((run, status, *counts, *summary, published))
    return spark.createDataFrame(rows, REPLAY_SCHEMA)


# --- Exports -----------------------------------------------------------------------------------


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened preview rows of the latest run, in preview order with positions."""
    ctx = run_context(spark, folder)
    flat = export.preview_flatten(ctx.store.estimate_records, ctx.store.survey_records, ctx.run)
    return export.preview_sorted(flat)


def preview_export(spark: SparkSession, folder: str, warehouse: str | None = None) -> DataFrame:
    """Write the sorted preview of the latest run as one CSV file; return its lines."""
    lines = export.csv_lines(preview_rows(spark, folder))
    export.write_csv_lines(lines, f"{open_warehouse(spark, folder, warehouse).root}/{PREVIEW_CSV}", single_file=True)
    return lines


# --- Raw snapshot landing ----------------------------------------------------------------------


def land_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land every record row of both feeds and all runs as a partitioned snapshot, then its manifest."""
    root = root or f"{default_warehouse(spark, folder)}/raw_snapshot"
    store = SnapshotStore(spark, folder)
    snapshots.sink_raw_snapshot(snapshots.raw_records(store), store.snapshot_files, root)
    return snapshots.read_raw_snapshot(spark, root)


def write_envelope_files(spark: SparkSession, folder: str | SnapshotStore, root: str | None = None) -> DataFrame:
    """Write every run's envelopes as a folder tree of JSON documents; returns (path, document) read back."""
    root = root or f"{open_warehouse(spark, folder).root}/envelope_files"
    envelopes.write_envelope_files(open_store(spark, folder), root)
    return envelopes.read_documents(spark, root)


# --- Merged and historical facts ----------------------------------------------------------------


@dataclass(frozen=True)
class Step:
    """A run's checked facts, and a stamp of all that led up to them: the input of this run and of those before."""

    ctx: RunContext
    facts: Version
    stamp: str


def passing_runs(spark: SparkSession, folder: str | SnapshotStore, tables: Warehouse, since: str = "") -> Iterator[Step]:
    """The runs without broken envelopes or violated rules, in order. The input of those before ``since`` is known to be unchanged."""
    store = open_store(spark, folder)
    index = run_index(store.snapshot_files)
    broken, stamp = {run for run, _ in index.broken}, ""
    for run in index.runs:
        if run in broken:
            log.warning("run %s skipped: it holds broken envelopes", run)
            continue
        ctx = RunContext(store, run, index)
        facts = checked_facts(ctx, tables, finished=run < since)
        if quality.violated(facts.measures):
            log.warning("run %s skipped: it fails the quality gate", run)
            continue
        stamp = hashlib.sha256(f"{stamp} {facts.stamp}".encode()).hexdigest()
        yield Step(ctx, facts, stamp)


def merged_facts(step: Step, before: Version | None, tables: Warehouse) -> Version:
    """The facts as they stand after a run: the run's rows replace those of the same key.

    Only the series that the run holds are read and written anew. What was merged from the same input is used again, so a
    restart goes on where it stopped, and a corrected run is merged again, as are those after it.
    """
    name = f"{FACT_CURRENT}/{step.ctx.run}"
    known = tables.newest(name, step.stamp)
    if known is None:
        stored = tables.open(before, list(step.facts.folders)) if before else None
        merged = history.merge_fact_run(stored, tables.open(step.facts), step.ctx.run)
        known = tables.write_parts(name, merged, part_of(*SERIES), step.stamp, onto=before)
    return known


def fact_merge_upsert(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """Merge each run's checked fact rows into a current table by key, in run order.

    A run that holds a broken envelope or fails a quality rule is skipped.
    """
    tables, current = open_warehouse(spark, folder, warehouse), None
    for step in passing_runs(spark, folder, tables):
        current = merged_facts(step, current, tables)
    return spark.createDataFrame([], MERGED_FACT_SCHEMA) if current is None else tables.open(current)


def fact_history(spark: SparkSession, folder: str | SnapshotStore, warehouse: str | None = None) -> DataFrame:
    """Every published fact with the run it was first published in and the one that changed or dropped it.

    A run adds what it closed to the rows that are final, and rewrites those still valid. Like merged facts, what was written from
    the same input is used again.
    """
    tables, current = open_warehouse(spark, folder, warehouse), None
    for step in passing_runs(spark, folder, tables):
        name = f"{FACT_HISTORY}/{step.ctx.run}"
        known = tables.newest(name, step.stamp)
        if known is None:
            valid = tables.open(current, [OPEN]) if current else spark.createDataFrame([], HISTORY_SCHEMA)
            part = F.when(F.col("valid_to").isNull(), OPEN).otherwise(f"until-{step.ctx.run}")
            final = replace(current, folders={p: f for p, f in current.folders.items() if p != OPEN}) if current else None
            rows = history.continue_history(valid, tables.open(step.facts), step.ctx.run)
            known = tables.write_parts(name, rows, part, step.stamp, onto=final)
        current = known
    return spark.createDataFrame([], HISTORY_SCHEMA) if current is None else tables.open(current)
