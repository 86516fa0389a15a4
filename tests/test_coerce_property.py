"""Coercion against a plain-Python statement of the rules, on generated JSON values (made up for the test)."""

from __future__ import annotations

import json
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gapwise.functions import coerce

INT_TEXT = re.compile(r"[+-]?[0-9]+")
DOUBLE_TEXT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?")


def expected_int(value):
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, int):
        return value if -(2**31) <= value < 2**31 else None
    if isinstance(value, float):
        truncated = math.trunc(value)
        return truncated if -(2**31) <= truncated < 2**31 else None
    if isinstance(value, str):
        text = value.strip()
        if INT_TEXT.fullmatch(text):
            number = int(text)
            return number if -(2**31) <= number < 2**31 else None
    return None


def expected_double(value):
    if isinstance(value, bool):
        return float(value)
    if isinstance(value, (int, float)):
        return float(value)
    if isinstance(value, str):
        text = value.strip()
        if text == "NaN":
            return "nan"
        if DOUBLE_TEXT.fullmatch(text):
            return float(text.rstrip("dDfF"))
    return None


numeric_text = st.from_regex(r"\A *[+-]?[0-9]{0,6}(\.[0-9]{0,4})?([eE][+-]?[0-9]{1,2})?[dDfFx_]? *\Z")
values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**40), max_value=2**40),
    st.floats(min_value=-1e15, max_value=1e15, allow_nan=False, allow_infinity=False),
    numeric_text,
    st.sampled_from(["NaN", "nan", "Infinity", "n/a", "-", "", "1_000", "0x1p3", " 2003 "]),
    st.lists(st.integers(), max_size=2),
)


def _same(got, want):
    if want == "nan":
        return got is not None and math.isnan(got)
    if want is None or got is None:
        return want is None and got is None
    return got == want or math.isclose(got, want, rel_tol=1e-12, abs_tol=0.0)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(values, min_size=50, max_size=120))
def test_coercion_matches_the_rules(spark, batch):
    records = [(i, json.dumps({"x": v})) for i, v in enumerate(batch)]
    df = spark.createDataFrame(records, "i int, record string")
    got = {
        r["i"]: r
        for r in coerce.read_fields(df, [("as_int", "x", "int"), ("as_double", "x", "double")], ["i"]).collect()
    }
    for i, value in enumerate(batch):
        assert got[i]["as_int"] == expected_int(value), value
        assert _same(got[i]["as_double"], expected_double(value)), value
