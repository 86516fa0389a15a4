"""Breakdowns beside totals, recall periods compared, and what goes along with gaps; worked by hand on made-up records."""

from __future__ import annotations

import pytest

from gapwise.plans import jobs
from tests.golden import  U5, U5_DHS, estimate, survey, write_store

TEN = "Ten years preceding the survey"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_breakdowns_beside_their_total(spark, tmp_path, warehouse):
    who = [
        (U5, estimate("NGA", 2000, 80.0)),
        (U5, estimate("NGA", 2000, 100.0, dim3="WEALTHQUINTILE_WQ1")), (U5, estimate("NGA", 2000, 100.0, dim3="WEALTHQUINTILE_WQ1")),
        (U5, estimate("NGA", 2001, 90.0, sex="SEX_MLE", dim3=None)),  # no total in that year
        (U5, estimate("NGA", 2000, 70.0, dim3="WEALTHQUINTILE_WQ5", spatial="REGION")), (U5, estimate("TZA", 2000, 1.0, sex="SEX_MLE")),
        (U5, estimate("KEN", 2000, 0.0)), (U5, estimate("KEN", 2000, 3.0, sex="SEX_FMLE")),
        (U5, estimate("GHA", 2000, 5.0)), (U5, estimate("GHA", 2000, 6.0)), (U5, estimate("GHA", 2000, 7.0, sex="SEX_FMLE")),  # two totals
    ]
    urban = dict(survey("NG", 2003, 50.0, characteristic="Urban"), CharacteristicCategory="Residence")
    dhs = [
        (U5_DHS, dict(survey("NG", 2003, 60.0), CharacteristicCategory="Total")), (U5_DHS, urban),
        (U5_DHS, dict(urban, ByVariableLabel=TEN)), (U5_DHS, survey("NG", 2003, 40.0, characteristic="Rural")),  # no category
    ]
    folder = write_store(spark, str(tmp_path / "store"), who, dhs)
    table, quintile = jobs.write_inequality_table(spark, folder, warehouse), "WEALTHQUINTILE"
    assert rows(table) == [
        ("GHA", "Ghana", 2000, U5, "WHO", "SEX_FMLE", quintile, "WEALTHQUINTILE_TOTL", 7.0, None, None, None),
        ("KEN", "Kenya", 2000, U5, "WHO", "SEX_FMLE", quintile, "WEALTHQUINTILE_TOTL", 3.0, 0.0, 3.0, None),
        ("NGA", "Nigeria", 2000, U5, "WHO", "SEX_BTSX", quintile, "WEALTHQUINTILE_WQ1", 100.0, 80.0, 20.0, 1.25),
        ("NGA", "Nigeria", 2001, U5, "WHO", "SEX_MLE", None, None, 90.0, None, None, None),
        ("NGA", "Nigeria", 2003, U5_DHS, "DHS", None, "Residence", "Urban", 50.0, 60.0, -10.0, 50.0 / 60.0),
    ]
