"""The current-record stream: runs arriving one by one, restart from the checkpoint, replayed runs."""

from __future__ import annotations

import json

from gapwise.schemas import RAW_RECORD_SCHEMA
from gapwise.sources.warehouse import Warehouse
from gapwise.streaming import upsert

MANIFEST_SCHEMA = (
    "path string, run_date string, source string, indicator_code string, indicator_name string, "
    "ingested_at string, has_rows boolean"
)


def current(spark, table):
    return {r["record_id"]: (r["run_date"], json.loads(r["record"])["v"]) for r in upsert.current_records(Warehouse(spark, table)).collect()}


def test_batch_form_agrees(spark):
    rows = [("2026-01-05", "who", "C1", "alpha", "t", 0, '{"Id": 7, "v": 1}'),
            ("2026-01-12", "who", "C1", "alpha", "t", 3, '{"Id": 7, "v": 2}'),
            ("2026-01-12", "who", "C1", "alpha", "t", 1, '{"Id": 7, "v": 3}')]
    latest = upsert.latest_per_id(upsert.keyed_estimates(spark.createDataFrame(rows, RAW_RECORD_SCHEMA))).collect()
    assert [(r["record_id"], json.loads(r["record"])["v"]) for r in latest] == [(7, 2)]


def test_a_merge_shuffles_each_record_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "SLICE_ROWS", 3)
    tables, plans, write = Warehouse(spark, str(tmp_path / "t")), [], Warehouse.write_parts

    def noted(self, name, df, part, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, name, df, part, **options)

    monkeypatch.setattr(Warehouse, "write_parts", noted)
    # Made-up runs: the second one has every other Id again.
    for run, step in (("2026-01-05", 1), ("2026-01-12", 2)):
        rows = [(run, "who", "C1", name, "t", i, json.dumps({"Id": i, "v": run})) for name in ("a", "b") for i in range(0, 10, step)]
        upsert.merge_batch(spark.createDataFrame(rows, RAW_RECORD_SCHEMA), tables)
    assert [plan.split("== Initial Plan ==")[-1].count("Exchange") for plan in plans] == [1, 1]
    assert current(spark, tables.root) == {i: ("2026-01-05" if i % 2 else "2026-01-12",) * 2 for i in range(10)}
    assert tables.read(upsert.CURRENT_RECORDS).count() == 20
