"""Envelope files written, read back and loaded; and what is left after a write that fails. The records are made up for the tests."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gapwise.plans import jobs
from gapwise.sources import envelopes
from gapwise.sources.tables import SnapshotStore
from tests.golden import RUN, golden_records, write_store


@pytest.mark.parametrize(
    "record",
    ['{"a": 1, "b": "é\\n\\u00e9\\"", "c": null, "d": true, "e": -1.5}', '{"a":1,"b":[1,{"c":[]},"x"],"d":{}}', "{}", '{"a": "} , : ["}', "[1, 2]", '"x"'],
)
def test_records_are_indented_as_json_is(record):
    pad = "\n    "
    want = json.dumps(json.loads(record), indent=2).replace("\n", pad)
    assert envelopes.indented_record(record) == envelopes.indented(record, 2) == want


def test_numbers_and_repeated_fields_stay_as_written():
    assert envelopes.indented_record('{"a": 1.50, "a": 1E400, "b": 12345678901234567890.10}') == (
        '{\n      "a": 1.50,\n      "a": 1E400,\n      "b": 12345678901234567890.10\n    }'
    )


def test_written_files_hold_every_envelope(spark, tmp_path, warehouse):
    who, dhs = golden_records()
    folder = write_store(spark, str(tmp_path / "store"), who, dhs, broken={"unlisted_survey_indicator"})
    root = tmp_path / "tree"
    for _ in range(2):  # writing again replaces the files
        documents = {r["path"]: r["document"] for r in jobs.write_envelope_files(spark, folder, str(root)).collect()}
    listed = {r["path"]: r for r in SnapshotStore(spark, folder).snapshot_files.collect()}
    assert set(documents) == set(listed)
    for path, text in documents.items():
        told, feed = json.loads(text), who if "/who/" in path else dhs
        rows = [record for name, record in feed if name == listed[path]["indicator_name"]]
        want = {"source": listed[path]["source"], **{c: listed[path][c] for c in ("indicator_code", "indicator_name", "ingested_at")}}
        want |= {"row_count": len(rows), "rows": rows} if listed[path]["has_rows"] else {"row_count": 0}
        assert text == json.dumps(want, indent=2) and list(told) == list(want)
    assert not [p for p in root.rglob(".staging*")]


def test_the_loader_reads_what_was_written(spark, golden, tmp_path, warehouse):
    jobs.write_envelope_files(spark, golden, str(tmp_path / "tree"))
    loaded = jobs.load_envelope_files(spark, str(tmp_path / "tree"), warehouse, RUN)
    stored = jobs.stage_estimates(spark, golden, f"{warehouse}-stored")
    both = loaded.where("table_name = 'stg_who'").select(*stored.columns), stored
    assert [sorted(map(tuple, df.collect()), key=str) for df in both][0] == sorted(map(tuple, stored.collect()), key=str)


def test_a_failed_write_leaves_no_file(spark, golden, tmp_path, monkeypatch):
    root = tmp_path / "tree"
    jobs.write_envelope_files(spark, golden, str(root))
    before = {p: p.read_text() for p in root.rglob("*") if p.is_file()}
    real = envelopes.envelope_rows
    record = F.when(F.col("row_pos") == 7, F.raise_error("made to fail").cast("string")).otherwise(F.lit('{"new": 1}'))
    monkeypatch.setattr(envelopes, "envelope_rows", lambda store: real(store).withColumn("record", record))
    with pytest.raises(Exception, match="made to fail"):
        envelopes.write_envelope_files(SnapshotStore(spark, golden), str(root))
    assert {p: p.read_text() for p in Path(root).rglob("*") if p.is_file()} == before
