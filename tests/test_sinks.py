"""Round trips through the writers: raw snapshots, envelope files, the CSV preview and table replacement."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gapwise.operators import staging
from gapwise.plans import jobs

MANIFEST_SCHEMA = (
    "path string, run_date string, source string, indicator_code string, indicator_name string, "
    "ingested_at string, has_rows boolean"
)


def raw(run, name, records, source="who"):
    return [(run, source, "C_" + name, name, f"{run}T06:00:00+00:00", i, r) for i, r in enumerate(records)]


def manifest(run, names, source="who"):
    return [(f"{run}/{source}/{n}.json", run, source, "C_" + n, n, f"{run}T06:00:00+00:00", True) for n in names]


def test_preview_positions_follow_sort_order(spark, golden):
    rows = jobs.preview_rows(spark, golden).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["source"], r["indicator"], r["country"] or "None") for r in rows]
    assert keys == sorted(keys)


def test_replace_table_keeps_no_old_rows(spark, golden, warehouse):
    replaced = jobs.replace_table_twice(spark, golden, warehouse)
    assert replaced.count() == 36
    assert replaced.where(F.col("source") == "WHO").count() == 29
