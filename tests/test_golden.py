"""The hand-checked store: every filter drops its planted row, and the gap statistics come out exactly."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapwise.plans import queries as q
from gapwise.plans.context import run_context


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staging_keeps_every_record(spark, golden):
    ctx = run_context(spark, golden)
    assert ctx.stg_who().count() == 34
    assert ctx.stg_dhs().count() == 13


def test_fact_table_counts(spark, golden):
    fact = run_context(spark, golden).fact()
    by_source = {r["source"]: r["count"] for r in fact.groupBy("source").count().collect()}
    assert by_source == {"WHO": 29, "DHS": 7}
    kept_percent = fact.where(F.col("indicator") == "dtp3_immunization_coverage").collect()
    assert [(r["country_name"], r["value"], r["recall_period"]) for r in kept_percent] == [("Nigeria", 29.0, None)]
    stunting = fact.where(F.col("indicator") == "child_stunting_rate").collect()
    assert [(r["value"], r["recall_period"]) for r in stunting] == [(42.0, "")]


def test_quality_checks_pass(spark, golden):
    assert rows(q.check_unique_key(spark, golden)) == [(0,)]
    for check in (q.check_value_not_null, q.check_country_not_null, q.check_year_not_null, q.check_year_range,
                  q.check_percent_range):
        assert rows(check(spark, golden)) == [(0,)]


def test_profiles(spark, golden):
    sex = {(i, v): n for i, v, n in rows(q.profile_dimension_values(spark, golden))}
    assert sex[("dtp3_immunization_coverage", None)] == 1
    assert sex[("under_five_mortality_rate", "SEX_MLE")] == 1
    per_key = {(i, k): c for i, k, c in rows(q.profile_rows_per_key(spark, golden))}
    assert per_key[("under_five_mortality_rate", 4)] == 1  # NGA 2003 and its three planted copies
    coverage = {(i, p): (s, lo, hi, n) for i, p, s, lo, hi, n in rows(q.profile_recall_coverage(spark, golden))}
    assert coverage[("child_stunting_rate", "")] == (1, 2003, 2003, 1)
    assert coverage[("child_stunting_rate", None)] == (1, 2003, 2003, 1)
