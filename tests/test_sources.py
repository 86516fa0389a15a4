"""The web API readers: request shape, paging stop rules and retries, with made-up responses."""

from __future__ import annotations

import json
import os

import pytest

from gapwise.sources import webapi


def read(spark, fmt, scenario, calls, **options):
    webapi.register(spark)
    reader = spark.read.format(fmt).option("base_url", "fake://api").option("pause", "0")
    reader = reader.option("transport", "tests.fakes:scenario_transport").option("transport_arg", f"{scenario}|{calls}")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().collect()


def test_odata_one_request_per_indicator_and_batch(spark, tmp_path):
    calls = str(tmp_path / "calls")
    rows = read(spark, "gapwise_odata", "odata_ok", calls, indicators="A,B", countries="NGA,GHA,KEN", country_batch="2")
    assert len(os.listdir(calls)) == 4  # two indicators, two country batches each
    assert sorted((r["indicator_code"], r["batch"]) for r in rows) == [("A", 0), ("A", 0), ("A", 1), ("B", 0), ("B", 0), ("B", 1)]
    assert all(json.loads(r["record"])["SpatialDim"] == "X" for r in rows)


def test_odata_without_value_yields_nothing(spark, tmp_path):
    assert read(spark, "gapwise_odata", "no_value", str(tmp_path / "c"), indicators="A", countries="NGA") == []


def test_paged_stops_at_first_empty_page(spark, tmp_path):
    calls = str(tmp_path / "c")
    rows = read(spark, "gapwise_paged", "paged_empty_second", calls, indicators="A", countries="NG")
    assert sorted(json.loads(r["record"])["Label"] for r in rows) == ["p1-0", "p1-1"]
    assert len(os.listdir(calls)) == 2


@pytest.mark.parametrize("scenario", ["paged_missing_total", "paged_null_total", "paged_zero_total"])
def test_paged_without_total_reads_one_page(spark, tmp_path, scenario):
    rows = read(spark, "gapwise_paged", scenario, str(tmp_path / "c"), indicators="A", countries="NG")
    assert len(rows) == 2


def test_paged_walks_every_page_in_order(spark, tmp_path):
    rows = read(spark, "gapwise_paged", "paged_three", str(tmp_path / "c"), indicators="A", countries="NG")
    assert [r["row_pos"] for r in sorted(rows, key=lambda r: r["row_pos"])] == list(range(6))
    assert [json.loads(r["record"])["Label"] for r in sorted(rows, key=lambda r: r["row_pos"])][:3] == ["p1-0", "p1-1", "p2-0"]


def test_two_failures_then_success(spark, tmp_path):
    calls = str(tmp_path / "c")
    rows = read(spark, "gapwise_odata", "flaky", calls, indicators="A", countries="NGA")
    assert len(rows) == 1 and len(os.listdir(calls)) == 3


def test_three_failures_fail_the_job(spark, tmp_path):
    calls = tmp_path / "c"
    with pytest.raises(Exception, match="Python worker"):
        read(spark, "gapwise_odata", "down", str(calls), indicators="A", countries="NGA")
    assert len(os.listdir(calls)) == 3


def test_fetched_records_become_rows_a_batch_at_a_time():
    taken = []
    records = (taken.append(n) or {"Id": n, "name": "é"} for n in range(2500))
    batches = webapi._row_batches(webapi.IndicatorPartition("I1", ["KEN"], 3), records, "now")
    first = next(batches)
    assert len(taken) == first.num_rows == webapi.BATCH_RECORDS
    rows = [first, *batches]
    assert [p for b in rows for p in b.column(2).to_pylist()] == list(range(2500))
    assert rows[-1].slice(499).to_pylist() == [
        {"indicator_code": "I1", "batch": 3, "row_pos": 2499, "record": '{"Id":2499,"name":"é"}', "fetched_at": "now"}
    ]
