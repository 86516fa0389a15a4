"""Keep the current raw estimate record per record Id from a stream of weekly runs.

The stream reads a landed raw snapshot (see :mod:`gapwise.sources.snapshots`) as new Parquet files arrive; its checkpoint lists the
files already read, so a restarted query resumes where it stopped. Each record row is keyed by its JSON ``Id``; rows without a
readable Id are dropped.

The table itself is all the state there is. For each Id and indicator it holds the copy of the latest run: there, that of the
envelope's newest fetch, and of that the one at the greatest position. A batch is merged into the parts of the indicators that it
holds. Because the kept row is a maximum, the order in which runs arrive doesn't matter, and a run or batch that comes again changes
nothing. Ids missing from later runs keep their last state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gapwise.config import DEFAULTS
from gapwise.functions import coerce
from gapwise.functions.sql_text import jbigint
from gapwise.schemas import RAW_RECORD_SCHEMA
from gapwise.sources.warehouse import Warehouse, part_of

CURRENT_RECORDS = "current_records"
ENVELOPE_ORDER = ["run_date", "ingested_at", "row_pos"]
#: Rows of an indicator that one task merges; a larger indicator is cut into slices by record Id.
SLICE_ROWS = 1_000_000


def keyed_estimates(raw: DataFrame, feed: str = DEFAULTS.estimate_feed) -> DataFrame:
    """(record_id, run_date, row_pos, ingested_at, indicator_name, record) of a feed's rows with a readable Id."""
    kept = ["run_date", "row_pos", "ingested_at", "indicator_name", "record"]
    keyed = coerce.read_fields(raw.where(F.col("source") == F.lit(feed)), [("record_id", "Id", "bigint")], kept)
    return keyed.select("record_id", *kept).where(F.col("record_id").isNotNull())


def newest_copies(keyed: DataFrame, *dealt_by: str) -> DataFrame:
    """The copy that counts for each Id and indicator: the latest run's, there the newest fetch's, there the last one.

    Rows that were dealt out by the indicator and by columns that depend on the Id stay where they are, if these are named.
    """
    newest = F.max(F.struct(*ENVELOPE_ORDER, "record")).alias("_newest")
    return keyed.groupBy("record_id", "indicator_name", *dealt_by).agg(newest).select("record_id", "indicator_name", "_newest.*")


def latest_per_id(keyed: DataFrame) -> DataFrame:
    """One row for each Id; where several indicators have it, the latest run's at the greatest position."""
    return _latest_of_copies(newest_copies(keyed))


def _latest_of_copies(copies: DataFrame) -> DataFrame:
    latest = F.max(F.struct("run_date", "row_pos", "indicator_name", "record")).alias("_latest")
    return copies.groupBy("record_id").agg(latest).select(
        "record_id", *(F.col(f"_latest.{c}").alias(c) for c in ("run_date", "indicator_name", "record"))
    )


def merge_batch(raw: DataFrame, tables: Warehouse) -> None:
    """Merge new raw rows into the table, rewriting only the indicators that they belong to.

    The records are shuffled once, by indicator, which serves both the merge and the files written.
    """
    rows, names = keyed_estimates(raw), raw.select("indicator_name")
    stored = tables.newest(CURRENT_RECORDS)
    if stored is not None:
        arrived = [r["part"] for r in raw.select(part_of("indicator_name").alias("part")).distinct().collect()]
        before = tables.open(stored, arrived)
        rows, names = before.unionByName(rows), names.unionAll(before.select("indicator_name"))
    largest = names.groupBy("indicator_name").count().agg(F.max("count")).first()[0] or 0
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64("record_id"), F.lit(largest // SLICE_ROWS + 1)))
    merged = newest_copies(sliced.repartition("indicator_name", "_slice"), "_slice")
    tables.write_parts(CURRENT_RECORDS, merged, part_of("indicator_name"), onto=stored, dealt=True)


def start_current_records(
    spark: SparkSession,
    landing_root: str,
    tables: Warehouse,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from a landed snapshot into the current-record table.

    With ``available_now`` the query processes every file present and stops (a weekly job); otherwise
    it keeps polling for new runs. ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(RAW_RECORD_SCHEMA).option("basePath", landing_root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.parquet(landing_root)
    writer = raw.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(lambda batch, _: merge_batch(batch, tables))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_records(tables: Warehouse) -> DataFrame:
    """(record_id, run_date, indicator_name, record): one row per record Id ever seen."""
    stored = tables.read(CURRENT_RECORDS)
    if stored is None:
        return tables.spark.createDataFrame([], "record_id bigint, run_date string, indicator_name string, record string")
    return _latest_of_copies(stored)


# The final state as DuckDB SQL over the project tables: the latest copy of every readable Id.
CURRENT_RECORDS_SQL = f"""
WITH ids AS (SELECT {jbigint('record', 'Id')} AS record_id, run_date, row_pos, indicator_name, record
             FROM estimate_records),
ranked AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY run_date DESC, row_pos DESC) AS rn
           FROM ids WHERE record_id IS NOT NULL)
SELECT record_id, run_date, indicator_name, record FROM ranked WHERE rn = 1
"""
