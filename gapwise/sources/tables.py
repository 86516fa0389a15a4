"""The project's input tables and the choice of snapshot run.

A snapshot store holds five tables under one folder, each as ``<folder>/<name>.parquet``:

* ``snapshot_files``: the manifest, one row per envelope file of a run;
* ``estimate_records`` / ``survey_records``: one row per raw record, with its envelope fields;
* ``country_codes``: the crosswalk between the two feeds' country codes;
* ``indicator_catalog``: the configured indicators with their recall and pairing rules.

Run selection reads only the manifest, which has one row per run and indicator, so the latest run is a
small scalar the record scans can then prune on.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise import config
from gapwise.schemas import STORE_SCHEMAS


class SnapshotError(RuntimeError):
    """A snapshot run is missing or holds a broken envelope."""


@dataclass
class SnapshotStore:
    """Lazy readers of the five project tables under one folder.

    Each table is opened once per store (file listing and footer reads happen at open), and the same
    DataFrame is reused by every plan built from this store.
    """

    spark: SparkSession
    folder: str
    _opened: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        """One project table, read with its declared schema (unknown extra columns are ignored)."""
        if name not in self._opened:
            reader = self.spark.read
            if name in STORE_SCHEMAS:
                reader = reader.schema(STORE_SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self._opened[name]

    @property
    def snapshot_files(self) -> DataFrame:
        return self.table(config.SNAPSHOT_FILES)

    @property
    def estimate_records(self) -> DataFrame:
        return self.table(config.ESTIMATE_RECORDS)

    @property
    def survey_records(self) -> DataFrame:
        return self.table(config.SURVEY_RECORDS)

    @property
    def country_codes(self) -> DataFrame:
        return self.table(config.COUNTRY_CODES)

    @property
    def indicator_catalog(self) -> DataFrame:
        return self.table(config.INDICATOR_CATALOG)

    def records(self, feed: str) -> DataFrame:
        """The record table of one feed, 'who' (estimates) or 'dhs' (surveys)."""
        if feed == config.DEFAULTS.estimate_feed:
            return self.estimate_records
        if feed == config.DEFAULTS.survey_feed:
            return self.survey_records
        raise ValueError(f"unknown feed {feed!r}")


def open_store(spark: SparkSession, source: str | SnapshotStore) -> SnapshotStore:
    """The store in a folder, or the store itself where the caller has opened one."""
    return source if isinstance(source, SnapshotStore) else SnapshotStore(spark, source)


@dataclass(frozen=True)
class RunIndex:
    """Run dates of a manifest in ascending order, and the broken envelopes of each run."""

    runs: tuple[str, ...]
    broken: frozenset[tuple[str, str]]  # (run_date, source) pairs holding an envelope without rows

    @property
    def latest(self) -> str:
        if not self.runs:
            raise SnapshotError("no snapshot run found: the manifest is empty")
        return self.runs[-1]

    def previous(self, run: str) -> str | None:
        earlier = [r for r in self.runs if r < run]
        return earlier[-1] if earlier else None

    def require_intact(self, run: str, source: str | None = None) -> None:
        """Fail when the run (optionally one source of it) holds an envelope without rows."""
        bad = sorted(s for r, s in self.broken if r == run and (source is None or s == source))
        if bad:
            raise SnapshotError(f"run {run} holds envelopes without rows for source(s) {', '.join(bad)}")


def run_index(snapshot_files: DataFrame) -> RunIndex:
    """One small aggregate over the manifest: every run date and its broken sources."""
    rows = (
        snapshot_files.groupBy("run_date", "source")
        .agg(F.count_if(~F.col("has_rows")).alias("broken"))
        .collect()
    )
    runs = tuple(sorted({r["run_date"] for r in rows if r["run_date"] is not None}))
    broken = frozenset((r["run_date"], r["source"]) for r in rows if r["broken"])
    return RunIndex(runs, broken)


def latest_run(snapshot_files: DataFrame) -> str:
    """The run date that sorts last over all sources together; fails on an empty manifest."""
    latest = snapshot_files.agg(F.max("run_date").alias("latest")).first()["latest"]
    if latest is None:
        raise SnapshotError("no snapshot run found: the manifest is empty")
    return latest


def resolve_run(store: SnapshotStore, run: str | None) -> str:
    """The requested run, or the latest one when ``run`` is None."""
    return run if run is not None else latest_run(store.snapshot_files)
