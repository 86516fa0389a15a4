"""Shared plan fragments: the chosen run, its staging tables and its fact table.

Each helper reads the project tables lazily; the only eager step is the small aggregate over the
manifest that picks the run and refuses a run holding a broken envelope. That run date is then a
literal in every record scan, so Parquet row-group statistics (and partition pruning, for a snapshot
landed partitioned by run) skip the other runs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.config import DEFAULTS
from gapwise.operators import harmonise, reconcile, staging
from gapwise.sources.tables import RunIndex, SnapshotStore, open_store, run_index


@dataclass
class RunContext:
    """Lazy views of one snapshot run of a store."""

    store: SnapshotStore
    run: str
    index: RunIndex
    defaults: object = DEFAULTS

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    @cached_property
    def stamp(self) -> str:
        """A checksum of all that the run's tables are built from: its envelopes and records, the catalogue and the crosswalk.

        It depends on the rows alone, not on their files or order; so a run that is landed again unchanged keeps its stamp,
        and one with any other record, rule or country gets a new one.
        """
        store = self.store
        tables = [t.where(F.col("run_date") == F.lit(self.run)) for t in (store.snapshot_files, store.estimate_records, store.survey_records)]
        tables += [store.country_codes, store.indicator_catalog]
        rows = [
            t.select(F.xxhash64(F.lit(n), *t.columns, *(F.isnull(c) for c in t.columns)).alias("row")) for n, t in enumerate(tables)
        ]
        hashed = reduce(DataFrame.unionAll, rows).agg(F.count("*"), F.bit_xor("row")).first()
        return ":".join(map(str, (self.run, *hashed)))

    def stg_who(self) -> DataFrame:
        self.index.require_intact(self.run)
        return staging.stage_estimates(self.store.estimate_records, self.run)

    def stg_dhs(self) -> DataFrame:
        self.index.require_intact(self.run)
        return staging.stage_surveys(self.store.survey_records, self.run)

    def dim(self) -> DataFrame:
        return harmonise.dim_country(self.store.country_codes)

    def fact(self) -> DataFrame:
        return harmonise.build_fact(
            self.stg_who(), self.stg_dhs(), self.dim(), self.store.indicator_catalog, self.defaults
        )

    def series(
        self,
        survey_indicator: str | None = None,
        estimate_indicator: str | None = None,
        fact: DataFrame | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        fact = self.fact() if fact is None else fact
        s = survey_indicator or self.defaults.survey_indicator
        e = estimate_indicator or self.defaults.estimate_indicator
        return (
            reconcile.survey_series(fact, s, self.defaults.survey_source),
            reconcile.estimate_series(fact, e, self.defaults.estimate_source),
        )

    def pairs(self) -> DataFrame:
        return reconcile.catalog_pairs(self.store.indicator_catalog, self.defaults.survey_feed)


def run_context(spark: SparkSession, source: str | SnapshotStore, run: str | None = None, defaults=DEFAULTS) -> RunContext:
    """The context of ``run`` (default: the latest run over both sources) of a store, or of the store in a folder."""
    store = open_store(spark, source)
    index = run_index(store.snapshot_files)
    chosen = run if run is not None else index.latest
    if chosen not in index.runs:
        raise ValueError(f"run {chosen} is not in the snapshot manifest")
    return RunContext(store, chosen, index, defaults)
