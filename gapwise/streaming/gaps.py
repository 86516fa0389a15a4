"""Keep the window-corrected gap of every catalogued pair current as weekly runs arrive.

Facts are merged run by run. A run's new and revised facts tell which series and countries have to be looked at again; for these the
gaps are recomputed from the merged facts, as counts and sums for each pair and country. All other sums stay as they are, in their
files, and a pair's statistics are the total over its countries.

The stream follows the manifest of a landed snapshot, which is written after the records. Its checkpoint remembers the runs that it
has seen, so a restart goes on with the next one. A run that is sent again unchanged leaves all rows as they were; a corrected one
is worked out anew, and so are the runs after it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapwise.operators import history, reconcile
from gapwise.plans.jobs import Step, merged_facts, passing_runs
from gapwise.schemas import MANIFEST_SCHEMA
from gapwise.sources.snapshots import MANIFEST_DIR
from gapwise.sources.tables import SnapshotStore
from gapwise.sources.warehouse import WHOLE, Version, Warehouse, part_name, part_of

GAPS_BY_RUN = "gaps_by_run"


def refresh_gaps(spark: SparkSession, folder: str | SnapshotStore, tables: Warehouse, since: str = "") -> DataFrame | None:
    """The gap of every pair after each merged run, and how many facts the run changed; None before the first run.

    Only runs from ``since`` on are looked at for new input.
    """
    facts = sums = None
    by_run: dict[str, Version] = {}
    for step in passing_runs(spark, folder, tables, since):
        merged = merged_facts(step, facts, tables)
        sums, by_run[step.ctx.run] = _refreshed(step, facts, merged, sums, tables)
        facts = merged
    if not by_run:
        return None
    # The result is made of the runs' own files.
    folders = {run: version.folders[WHOLE] for run, version in by_run.items()}
    return tables.open(tables.switch(GAPS_BY_RUN, Version(by_run[max(by_run)].schema, folders)))


def _refreshed(step: Step, before: Version | None, merged: Version, sums: Version | None, tables: Warehouse) -> tuple[Version, Version]:
    """The sums of each pair and country after a run, and the run's rows of the result."""
    run, defaults = step.ctx.run, step.ctx.defaults
    names = [f"{table}/{run}" for table in ("gap_changes", "gap_sums", GAPS_BY_RUN)]
    known = [tables.newest(name, step.stamp) for name in names]
    if all(known):
        return known[1], known[2]
    stored = tables.open(before, list(step.facts.folders)) if before else None
    series = history.changed_series(stored, tables.open(step.facts))
    pairs = step.ctx.pairs()
    sides = F.array(
        F.struct(F.lit(defaults.survey_source).alias("source"), F.col("survey_indicator").alias("indicator")),
        F.struct(F.lit(defaults.estimate_source).alias("source"), F.col("estimate_indicator").alias("indicator")),
    )
    of_pair = pairs.select("survey_indicator", "estimate_indicator", F.inline(sides)).join(series, ["source", "indicator"])
    grouped = of_pair.groupBy("survey_indicator", "estimate_indicator", "country_iso3").agg(F.sum("changed").alias("changed"))
    changes = tables.open(tables.write(names[0], grouped, step.stamp))

    touched = changes.select("survey_indicator", "estimate_indicator").distinct().collect()
    if touched or sums is None:
        parts = {part_name(defaults.survey_source, s) for s, _ in touched} | {part_name(defaults.estimate_source, e) for _, e in touched}
        wanted = changes.select("country_iso3", F.inline(sides)).distinct()
        fact = tables.open(merged, sorted(parts)).join(wanted, ["source", "indicator", "country_iso3"], "left_semi")
        fresh = reconcile.gap_sums(reconcile.multi_pair_baseline(fact, pairs, defaults), ["survey_indicator", "country_iso3"])
        if sums:
            old = tables.open(sums, [part_name(s) for s, _ in touched])
            fresh = fresh.unionByName(old.join(changes, ["survey_indicator", "country_iso3"], "left_anti"))
        sums = tables.write_parts(names[1], fresh, part_of("survey_indicator"), step.stamp, onto=sums)
    else:
        sums = tables.switch(names[1], sums.made_from(step.stamp))

    counted = changes.groupBy("survey_indicator").agg(F.sum("changed").alias("changed_facts"))
    rows = pairs.join(counted, "survey_indicator", "left").join(
        reconcile.summary_of_sums(tables.open(sums), ["survey_indicator"]), "survey_indicator", "left"
    )
    none = F.lit(0).cast("bigint")
    result = rows.select(
        F.lit(run).alias("run_date"), "survey_indicator", "estimate_indicator", F.coalesce("changed_facts", none).alias("changed_facts"),
        F.coalesce("n", none).alias("n"), "mean_diff", "mean_pct", "dhs_higher",
    )
    return sums, tables.write(names[2], result, step.stamp)


def start_gap_refresh(
    spark: SparkSession, landing_root: str, open_landed: Callable[[], SnapshotStore], tables: Warehouse, checkpoint_path: str
) -> StreamingQuery:
    """Refresh the gaps for every run that has arrived in a landed snapshot since the last start, then stop.

    ``open_landed`` opens the snapshot with the lookup tables of the day (see :func:`gapwise.sources.snapshots.open_landed`).
    """
    manifest = spark.readStream.schema(MANIFEST_SCHEMA).parquet(f"{landing_root.rstrip('/')}/{MANIFEST_DIR}")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("run_date")).first()[0]
        if first is not None:
            refresh_gaps(batch.sparkSession, open_landed(), tables, since=first)

    writer = manifest.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(refresh)
    return writer.trigger(availableNow=True).start()
