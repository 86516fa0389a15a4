"""Uncertainty bounds, the dashboard table and loading from envelope files, on rows worked by hand."""

from __future__ import annotations

import json

import pytest

from gapwise.operators.quality import QualityGateError
from gapwise.plans import jobs
from gapwise.sources.warehouse import Warehouse
from tests.golden import U5, U5_DHS, estimate, survey, write_store


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def bounded(country, years, low, high):
    return [(U5, dict(estimate(country, year, 50.0), Low=low, High=high)) for year in years]


def test_dashboard_has_the_newest_values(spark, tmp_path, warehouse):
    who = [(U5, estimate("NGA", year, value)) for year, value in ((2001, 9.0), (2010, 7.25), (2004, 8.0))]
    dhs = [(U5_DHS, survey("NG", 2008, 6.0))]
    folder = write_store(spark, str(tmp_path / "store"), who, dhs)
    unit, recall = "per 1000 live births", "Five years preceding the survey"
    expected = [
        ("NGA", U5, "WHO", "Nigeria", unit, None, 2010, 7.25, 7.25, 7.25, 2004, 8.0),
        ("NGA", U5_DHS, "DHS", "Nigeria", unit, recall, 2008, 6.0, None, None, None, None),
    ]
    assert rows(jobs.publish_dashboard(spark, folder, warehouse)) == expected
    # A repeated key fails the check, and the table stays.
    faulty = write_store(spark, str(tmp_path / "faulty"), who + who[:1], dhs)
    with pytest.raises(QualityGateError):
        jobs.publish_dashboard(spark, faulty, warehouse)
    assert rows(Warehouse(spark, warehouse).read("dashboard")) == expected


def write_envelope(root, run, source, name, records):
    envelope = {"source": source, "indicator_code": "C", "indicator_name": name, "ingested_at": f"{run}T06:00:00+00:00"}
    folder = root / run / source
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{name}.json").write_text(json.dumps(envelope | ({} if records is None else {"rows": records}), indent=2))
