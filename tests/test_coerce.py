"""Coercion of raw JSON fields: numbers, numeric text, and everything that must give NULL."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from gapwise.functions import coerce

# JSON value, expected integer, expected double; the values are made up for the test.
CASES = [
    ("2003", 2003, 2003.0),
    ('"2003"', 2003, 2003.0),
    ('" 2003 "', 2003, 2003.0),
    ("2003.7", 2003, 2003.7),
    ("-2003.7", -2003, -2003.7),
    ('"2003.0"', None, 2003.0),
    ('"+12"', 12, 12.0),
    ("true", 1, 1.0),
    ("false", 0, 0.0),
    ("null", None, None),
    ('""', None, None),
    ('"n/a"', None, None),
    ('"-"', None, None),
    ("[1]", None, None),
    ('{"a": 1}', None, None),
    ('"NaN"', None, "nan"),
    ('"1_000"', None, None),
    ('"12.5d"', None, 12.5),
    ('"1.5f"', None, 1.5),
    ('"1e3"', None, 1000.0),
    ('"Infinity"', None, None),
    ('"inf"', None, None),
    ('"nan"', None, None),
    ('"0x1p3"', None, None),
    ("3000000000", None, 3.0e9),
]


@pytest.fixture(scope="module")
def coerced(spark):
    rows = [(i, '{"x": ' + value + "}") for i, (value, _, _) in enumerate(CASES)] + [(len(CASES), '{"y": 1}')]
    df = spark.createDataFrame(rows, "i int, record string")
    read = coerce.read_fields(df, [("as_int", "x", "int"), ("as_double", "x", "double"), ("as_text", "x", "text")], ["i"])
    single = df.select(
        "i",
        coerce.coerce_int(coerce.field(coerce.parse_record("record"), "x")).alias("one_int"),
        coerce.coerce_double(coerce.field(coerce.parse_record("record"), "x")).alias("one_double"),
    )
    return {r["i"]: r.asDict() for r in read.join(single, "i").collect()}


def _same(actual, expected):
    if expected == "nan":
        return actual is not None and math.isnan(actual)
    return actual == expected


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(coerced, i):
    value, as_int, as_double = CASES[i]
    got = coerced[i]
    assert got["as_int"] == as_int and got["one_int"] == as_int, value
    assert _same(got["as_double"], as_double) and _same(got["one_double"], as_double), value


def test_missing_field_is_null(coerced):
    got = coerced[len(CASES)]
    assert got["as_int"] is None and got["as_double"] is None and got["as_text"] is None


def test_text_keeps_strings_exactly(spark):
    records = [json.dumps({"x": " Total "}), json.dumps({"x": "Ashqüzoriá"}), '{"x": 57.0}']
    df = spark.createDataFrame([(r,) for r in records], "record string")
    got = [r["t"] for r in coerce.read_fields(df, [("t", "x", "text")], []).collect()]
    assert got == [" Total ", "Ashqüzoriá", "57.0"]


def test_malformed_record_gives_nulls(spark):
    df = spark.createDataFrame([("{not json",)], "record string")  # corrupted text made up for the test
    row = coerce.read_fields(df, [("t", "x", "text"), ("d", "x", "double")], []).first()
    assert row["t"] is None and row["d"] is None


def test_field_json_text(spark):
    df = spark.createDataFrame([('{"x": 57.0}',), ('{"x": "n/a"}',), ('{"x": null}',), ("{}",)], "record string")
    parsed = coerce.parse_record("record")
    got = [r[0] for r in df.select(coerce.field_json(F.col("record"), coerce.field(parsed, "x"), "x")).collect()]
    assert got == ["57.0", '"n/a"', "null", None]
