"""Weekly collection: fetch every catalogued indicator from both web APIs and land a dated snapshot.

Estimates come from the OData reader and surveys from the paged reader of
:mod:`gapwise.sources.webapi`, one input partition per indicator (and country batch), fetched on the
executors. The fetched rows are checkpointed once, so nothing is requested twice, then landed with
:func:`gapwise.sources.snapshots.sink_raw_snapshot`: records first, the manifest (one row per
catalogued indicator, empty fetches included) last.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapwise.config import DEFAULTS
from gapwise.sources import snapshots, webapi

log = logging.getLogger(__name__)

READER = {DEFAULTS.estimate_feed: "gapwise_odata", DEFAULTS.survey_feed: "gapwise_paged"}
COUNTRY_CODE = {DEFAULTS.estimate_feed: "country_iso3", DEFAULTS.survey_feed: "country_dhs"}


def fetch_feed(
    spark: SparkSession,
    feed: str,
    indicator_codes: list[str],
    country_codes: list[str],
    base_url: str,
    options: dict | None = None,
) -> DataFrame:
    """Fetch a feed's indicators once and return (indicator_code, row_pos, record, fetched_at).

    Positions run over an indicator's concatenated responses: each country batch is offset by the
    sizes of the batches before it, computed from one small count per (indicator, batch).
    """
    webapi.register(spark)
    reader = spark.read.format(READER[feed]).option("base_url", base_url)
    reader = reader.option("indicators", ",".join(indicator_codes)).option("countries", ",".join(country_codes))
    for key, value in (options or {}).items():
        if value is not None:
            reader = reader.option(key, str(value))
    fetched = reader.load().checkpoint(eager=True)
    sizes = fetched.groupBy("indicator_code", "batch").agg(
        F.count(F.lit(1)).alias("_n"), F.min("fetched_at").alias("_fetched")
    )
    by_indicator = Window.partitionBy("indicator_code").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "indicator_code",
        "batch",
        F.coalesce(F.sum("_n").over(by_indicator), F.lit(0)).alias("_offset"),
        F.min("_fetched").over(Window.partitionBy("indicator_code")).alias("_fetched"),
    )
    return fetched.join(offsets, ["indicator_code", "batch"]).select(
        "indicator_code",
        (F.col("_offset") + F.col("row_pos")).cast("int").alias("row_pos"),
        "record",
        F.col("_fetched").alias("fetched_at"),
    )


def ingest_run(
    spark: SparkSession,
    indicator_catalog: DataFrame,
    country_codes: DataFrame,
    snapshot_root: str,
    base_urls: dict[str, str],
    run_date: str | None = None,
    options: dict | None = None,
    feeds: tuple[str, ...] = (DEFAULTS.estimate_feed, DEFAULTS.survey_feed),
) -> DataFrame:
    """Fetch every catalogued indicator of ``feeds`` and land them as run ``run_date``.

    ``base_urls`` maps feed ('who', 'dhs') to its API root. The catalogue and the crosswalk are
    configuration tables (one row per indicator or country), read to the driver to plan the requests.
    Returns the run's manifest, with per-envelope row counts; an empty indicator is logged, not fatal.
    """
    run_date = run_date or datetime.now(timezone.utc).strftime("%Y-%m-%d")
    run_time = datetime.now(timezone.utc).isoformat()
    catalog = indicator_catalog.select("indicator_code", "indicator_name", "feed")
    parts, manifests = [], []
    for feed in feeds:
        entries = [r for r in catalog.where(F.col("feed") == F.lit(feed)).collect()]
        if not entries:
            continue
        codes = [r["indicator_code"] for r in entries]
        countries = [r[0] for r in country_codes.select(COUNTRY_CODE[feed]).distinct().collect()]
        rows = fetch_feed(spark, feed, codes, countries, base_urls[feed], options)
        names = catalog.where(F.col("feed") == F.lit(feed)).select("indicator_code", "indicator_name")
        records = rows.join(names, "indicator_code").select(
            F.lit(run_date).alias("run_date"),
            F.lit(feed).alias("source"),
            "indicator_code",
            "indicator_name",
            F.col("fetched_at").alias("ingested_at"),
            "row_pos",
            "record",
        )
        fetched_at = records.groupBy("indicator_name").agg(F.min("ingested_at").alias("_at"))
        manifest = names.join(fetched_at, "indicator_name", "left").select(
            F.concat_ws("/", F.lit(run_date), F.lit(feed), F.concat(F.col("indicator_name"), F.lit(".json"))).alias("path"),
            F.lit(run_date).alias("run_date"),
            F.lit(feed).alias("source"),
            "indicator_code",
            "indicator_name",
            F.coalesce(F.col("_at"), F.lit(run_time)).alias("ingested_at"),
            F.lit(True).alias("has_rows"),
        )
        parts.append(records)
        manifests.append(manifest)
    if not parts:
        raise ValueError("the catalogue lists no indicator for the requested feeds")
    records, manifest = parts[0], manifests[0]
    for r, m in zip(parts[1:], manifests[1:]):
        records, manifest = records.unionByName(r), manifest.unionByName(m)
    snapshots.sink_raw_snapshot(records, manifest, snapshot_root)
    landed = snapshots.read_manifest(spark, snapshot_root).where(F.col("run_date") == F.lit(run_date))
    nothing = [f"{r['source']}/{r['indicator_name']}" for r in landed.where("row_count = 0").collect()]
    if nothing:
        log.warning("run %s has no records for: %s", run_date, ", ".join(sorted(nothing)))
    return landed
