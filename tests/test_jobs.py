"""The writing jobs: load, check-before-publish, analysis of the published table, refresh and merge."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapwise.operators.quality import QualityGateError
from gapwise.plans import jobs
from gapwise.plans import queries as q
from gapwise.plans.context import run_context
from gapwise.sources.warehouse import Warehouse
from tests.golden import estimate, golden_records, write_store


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_load_run_reports_and_is_repeatable(spark, golden, warehouse):
    first = sorted(rows(jobs.load_run(spark, golden, warehouse)))
    assert first == [("stg_dhs", "2026-12-07", 13), ("stg_who", "2026-12-07", 34)]
    assert sorted(rows(jobs.load_run(spark, golden, warehouse))) == first
    assert Warehouse(spark, warehouse).read("stg_who").count() == 34


def test_transform_publishes_and_report_reads_it(spark, golden, warehouse):
    with pytest.raises(jobs.NoPublishedTable):
        jobs.reconcile_report(spark, golden, warehouse)
    jobs.load_run(spark, golden, warehouse)
    report = rows(jobs.transform_run(spark, golden, warehouse))
    assert len(report) == 6 and all(passed for _, _, passed in report)
    assert Warehouse(spark, warehouse).read("dim_country").count() == 6
    analysis = rows(jobs.reconcile_report(spark, golden, warehouse))
    by_method = {(m, s, e): (n, d, p, h) for m, s, e, n, d, p, h in analysis}
    assert by_method[("naive", None, None)] == (5, 17.6, 15.3, 4)
    assert by_method[("shift", 0, None)] == (5, 17.6, 15.3, 4)
    assert by_method[("window", None, None)] == (4, 8.5, 6.3, 2)
    assert by_method[("era", None, "2000s")] == (2, None, 22.5, None)
    assert len(analysis) == 1 + 5 + 1 + 3


def test_failed_gate_leaves_published_table(spark, golden, warehouse, tmp_path):
    jobs.transform_run(spark, golden, warehouse)
    before = sorted(rows(Warehouse(spark, warehouse).read("fct_health_indicators")), key=str)
    who, dhs = golden_records()
    faulty = write_store(spark, str(tmp_path / "faulty"), who=who + [("under_five_mortality_rate", estimate("NGA", 2003, 1))], dhs=dhs)
    with pytest.raises(QualityGateError):
        jobs.transform_run(spark, faulty, warehouse)
    after = sorted(rows(Warehouse(spark, warehouse).read("fct_health_indicators")), key=str)
    assert after == before


def test_refresh_returns_the_window_row_and_reruns_cleanly(spark, golden, warehouse):
    assert rows(jobs.refresh_from_snapshot(spark, golden, warehouse)) == [(4, 8.5, 6.3, 2)]
    assert rows(jobs.refresh_from_snapshot(spark, golden, warehouse)) == [(4, 8.5, 6.3, 2)]
    assert Warehouse(spark, warehouse).read("fct_health_indicators").count() == 36


def test_staging_writes_keep_the_load_report_true(spark, golden, warehouse):
    jobs.load_run(spark, golden, warehouse)
    jobs.stage_estimates(spark, golden, warehouse)
    report = sorted(rows(Warehouse(spark, warehouse).read("load_report")))
    assert report == [("stg_dhs", "2026-12-07", 13), ("stg_who", "2026-12-07", 34)]
    stamp = run_context(spark, golden).stamp
    assert Warehouse(spark, warehouse).newest("stg_who", stamp) and Warehouse(spark, warehouse).newest("stg_dhs", stamp)


def test_staging_of_other_input_is_not_used_again(spark, golden, warehouse, tmp_path):
    """After a clean load, a store with a fault but the same run date and envelopes fails the gate."""
    jobs.load_run(spark, golden, warehouse)
    who, dhs = golden_records()
    faulty = write_store(spark, str(tmp_path / "faulty"), who=who + [("under_five_mortality_rate", estimate("NGA", 2003, 1))], dhs=dhs)
    with pytest.raises(QualityGateError):
        jobs.transform_run(spark, faulty, warehouse)


def test_report_refuses_a_table_of_an_older_run(spark, golden, warehouse, tmp_path):
    jobs.transform_run(spark, golden, warehouse)
    who, dhs = golden_records()
    newer = write_store(spark, str(tmp_path / "newer"), who=who, dhs=dhs, run="2026-12-14")
    with pytest.raises(jobs.NoPublishedTable):
        jobs.reconcile_report(spark, newer, warehouse)


def test_single_checks_count_without_grouping(spark, golden):
    for check in (q.check_value_not_null, q.check_country_not_null, q.check_year_not_null, q.check_year_range, q.check_percent_range):
        df = check(spark, golden)
        assert df.first()["failures"] == 0
        assert "hashpartitioning(country_iso3" not in df._jdf.queryExecution().toString()
