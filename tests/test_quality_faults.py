"""Planted faults: each rule counts exactly its own violations, and the gate raises after reporting.

The fact rows are made up for the tests.
"""

from __future__ import annotations

import pytest

from gapwise.operators import quality
from gapwise.schemas import FACT_SCHEMA

CATALOG = [
    ("S_ST", "child_stunting_rate", "dhs", "percent", "", True, None, None),
    ("E_U5", "under_five_mortality_rate", "who", "per 1000 live births", None, False, None, None),
]
CATALOG_SCHEMA = (
    "indicator_code string, indicator_name string, feed string, unit string, recall_period string, "
    "percent_bounded boolean, pairs_with string, window_years int"
)


def fact_row(country="NGA", year=2000, indicator="under_five_mortality_rate", source="WHO", value=100.0):
    return (country, "Nigeria", year, indicator, source, value, None, None, None, "t")


def counts(spark, fact_rows):
    fact = spark.createDataFrame(fact_rows, FACT_SCHEMA)
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    return quality.check_counts(fact, catalog).first().asDict()


def test_clean_table_passes(spark):
    assert set(counts(spark, [fact_row(year=y) for y in range(1990, 2000)]).values()) == {0}


def test_key_three_times_is_one_failure(spark):
    c = counts(spark, [fact_row(), fact_row(), fact_row(), fact_row(year=2001)])
    assert c["unique_key"] == 1


def test_null_keys_group_together(spark):
    c = counts(spark, [fact_row(year=None), fact_row(year=None)])
    assert c["unique_key"] == 1
    assert c["year_not_null"] == 2
    assert c["year_range"] == 0


def test_null_value_country_and_year(spark):
    c = counts(spark, [fact_row(value=None, year=1), fact_row(country=None, year=2), fact_row(year=None)])
    assert (c["value_not_null"], c["country_not_null"], c["year_not_null"]) == (1, 1, 1)
    assert c["year_range"] == 2  # years 1 and 2 are out of range; the NULL year is not counted


def test_year_range_ends_pass(spark):
    c = counts(spark, [fact_row(year=y) for y in (1929, 1930, 2030, 2031)])
    assert c["year_range"] == 2


def test_percent_range_only_for_bounded_indicators(spark):
    stunting = [fact_row(indicator="child_stunting_rate", source="DHS", year=2000 + i, value=v)
                for i, v in enumerate([-1.0, 0.0, 100.0, 101.0, float("nan")])]
    c = counts(spark, stunting + [fact_row(value=201.0)])
    assert c["percent_range"] == 3  # -1, 101 and NaN; 0 and 100 pass; mortality is not bounded


def test_gate_reports_all_six_then_raises(spark, caplog):
    fact = spark.createDataFrame([fact_row(), fact_row(), fact_row(year=1800, value=None)], FACT_SCHEMA)
    catalog = spark.createDataFrame(CATALOG, CATALOG_SCHEMA)
    report = [tuple(r) for r in quality.quality_report(quality.check_counts(fact, catalog)).collect()]
    assert [name for name, _, _ in report] == [name for _, name in quality.CHECKS]
    assert {name: failures for name, failures, _ in report}["no duplicate country-year-indicator-source"] == 1
    with pytest.raises(quality.QualityGateError):
        quality.run_quality_gate(fact, catalog)
    assert "3 of 6 rules hold" in caplog.text and "years within a sane range" in caplog.text
