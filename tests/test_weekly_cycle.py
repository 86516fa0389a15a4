"""Several weekly runs: landing, replay, merged facts, history and gaps kept current. All runs are made up for the tests."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from gapwise.plans import jobs
from gapwise.plans.context import run_context
from gapwise.sources.warehouse import Warehouse
from gapwise.streaming import gaps
from tests.golden import COUNTRIES, U5, estimate, golden_records, write_store

RECORD_TABLES = ("estimate_records", "survey_records", "snapshot_files")
WHO, DHS = golden_records()


def revised(country, year, value):
    return [(n, dict(r, NumericValue=value) if (r["SpatialDim"], r["TimeDim"]) == (country, year) else r) for n, r in WHO]


CLEAN, REVISED = (WHO, DHS, ()), (revised("KEN", 2003, 892), DHS, ())
REPEATED_KEY = (WHO + [(U5, estimate("NGA", 2003, 1))], DHS, ())
BROKEN = (WHO, DHS, ("child_stunting_rate",))


@pytest.fixture()
def store_of(spark, tmp_path):
    """Writes a store of several runs, each (estimates, surveys, broken indicators), and returns its folder."""

    def build(runs, name="all", **lookups):
        folder = str(tmp_path / name)
        for run, (who, dhs, broken) in runs.items():
            one = write_store(spark, f"{folder}-{run}", who=who, dhs=dhs, run=run, broken=broken, **lookups)
            for table in RECORD_TABLES:
                mode = "overwrite" if run == min(runs) else "append"
                spark.read.parquet(f"{one}/{table}.parquet").write.mode(mode).parquet(f"{folder}/{table}.parquet")
        for table in ("indicator_catalog", "country_codes"):
            spark.read.parquet(f"{one}/{table}.parquet").write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
        return folder

    return build


def rows(df):
    return sorted((tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in df.collect()), key=str)


def test_replay_keeps_what_was_published(spark, store_of, warehouse):
    runs = {"2026-01-05": BROKEN, "2026-01-12": CLEAN, "2026-01-19": REPEATED_KEY, "2026-01-26": REVISED}
    folder = store_of(runs)
    # The survey of KEN 2003 is 120; the mean of its window is 96, and 256 once the last estimate is revised to 892.
    expected = [
        ("2026-01-05", "broken", *[None] * 8, None),
        ("2026-01-12", "published", 34, 13, 36, 0, 4, 8.5, 6.3, 2, "2026-01-12"),
        ("2026-01-19", "rejected", 35, 13, 37, 1, *[None] * 4, "2026-01-12"),
        ("2026-01-26", "published", 34, 13, 36, 0, 4, -31.5, -13.3, 1, "2026-01-26"),
    ]
    assert rows(jobs.replay_weekly_runs(spark, folder, warehouse)) == expected
    assert rows(jobs.replay_weekly_runs(spark, folder, warehouse)) == expected


def test_merged_facts_follow_their_input(spark, store_of, warehouse):
    folder = store_of({"2026-01-05": CLEAN, "2026-01-12": REVISED, "2026-01-19": REPEATED_KEY})
    merged = jobs.fact_merge_upsert(spark, folder, warehouse)
    assert merged.count() == 36 and {r[0] for r in merged.select("run_date").distinct().collect()} == {"2026-01-12"}
    assert merged.where("country_iso3 = 'KEN' AND year = 2003 AND source = 'WHO'").first()["value"] == 892.0
    # One more country in the crosswalk brings its estimate and its survey in; the frame returned before stays readable.
    more = store_of({"2026-01-05": CLEAN, "2026-01-12": REVISED}, countries=[*COUNTRIES, ("TZA", "TZ", "Tanzania")])
    assert jobs.fact_merge_upsert(spark, more, warehouse).count() == 38
    assert merged.count() == 36


def test_series_that_a_run_lacks_keep_their_files(spark, store_of, warehouse):
    only_mortality = ([r for r in WHO if r[0] == U5], [], ())
    folder, tables = store_of({"2026-01-05": CLEAN, "2026-01-12": only_mortality}), Warehouse(spark, warehouse)
    merged = jobs.fact_merge_upsert(spark, folder, warehouse)
    first, second = (tables.newest(f"fact_current/{run}").folders for run in ("2026-01-05", "2026-01-12"))
    assert sum(first[part] != second[part] for part in first) == 1 and len(first) == 4
    assert merged.groupBy("run_date").count().orderBy("run_date").collect() == [("2026-01-05", 8), ("2026-01-12", 28)]


def test_history_gives_back_every_published_run(spark, store_of, warehouse):
    fewer = ([r for r in WHO if r[1]["SpatialDim"] != "GHA"], DHS, ())
    runs = {"2026-01-05": CLEAN, "2026-01-12": fewer, "2026-01-19": REPEATED_KEY, "2026-01-26": REVISED}
    folder = store_of(runs)
    history = jobs.fact_history(spark, folder, warehouse)
    assert rows(jobs.fact_history(spark, folder, warehouse)) == rows(history)
    ghana = history.where("country_iso3 = 'GHA' AND source = 'WHO' AND year = 2003").select("valid_from", "valid_to")
    assert rows(ghana) == [("2026-01-05", "2026-01-12"), ("2026-01-26", None)]
    columns = [c for c in history.columns if not c.startswith("valid")]
    for run in ("2026-01-05", "2026-01-12", "2026-01-26"):
        then = history.where((F.col("valid_from") <= run) & (F.col("valid_to").isNull() | (F.col("valid_to") > run)))
        assert rows(then.select(columns)) == rows(run_context(spark, folder, run).fact().select(columns))
