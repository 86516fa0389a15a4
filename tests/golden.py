"""A small snapshot store whose results can be worked out by hand.

All codes, names and values are made up for the tests. Estimates of under-five mortality:

* NGA 1994..2013 falling by 5 a year from 200; KEN 1999..2003: 100, 98, 96, 94, 92; GHA 2001..2003:
  100, 90, 80;
* copies of the NGA 2003 row that one filter each must drop (REGION, male, a wealth band, an unknown
  country), a GHA 2000 row whose value is unreadable, and one kept percentage row without breakdowns.

Surveys (five-year recall, 'Total'): NG 1998 190, NG 2003 198, NG 2013 92, KE 2003 120, GH 2003 100,
SN 2005 130, plus copies of NG 2003 that each filter must drop and one kept stunting row with the
empty recall period.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import SparkSession

RUN = "2026-12-07"
INGESTED = "2026-12-07T06:00:00.000001+00:00"
FIVE = "Five years preceding the survey"
U5 = "under_five_mortality_rate"
U5_DHS = "under_five_mortality_rate_dhs"
DTP3 = "dtp3_immunization_coverage"
STUNTING = "child_stunting_rate"

COUNTRIES = [
    ("NGA", "NG", "Nigeria"),
    ("GHA", "GH", "Ghana"),
    ("KEN", "KE", "Kenya"),
    ("SEN", "SN", "Senegal"),
    ("EGY", "EG", "Egypt"),
    ("ZAF", "ZA", "South Africa"),
]

CATALOG = [
    # code, name, feed, unit, recall_period, percent_bounded, pairs_with, window_years
    ("E_U5", U5, "who", "per 1000 live births", None, False, None, None),
    ("E_DTP3", DTP3, "who", "percent", None, True, None, None),
    ("S_U5", U5_DHS, "dhs", "per 1000 live births", FIVE, False, U5, 5),
    ("S_ST", STUNTING, "dhs", "percent", "", True, None, None),
]

CATALOG_SCHEMA = (
    "indicator_code string, indicator_name string, feed string, unit string, recall_period string, "
    "percent_bounded boolean, pairs_with string, window_years int"
)
RECORD_SCHEMA = (
    "run_date string, indicator_code string, indicator_name string, ingested_at string, row_pos int, record string"
)
FILES_SCHEMA = (
    "path string, run_date string, source string, indicator_code string, indicator_name string, "
    "ingested_at string, has_rows boolean"
)


def estimate(country, year, value, spatial="COUNTRY", sex="SEX_BTSX", dim3="WEALTHQUINTILE_TOTL", code="E_U5"):
    return {
        "Id": zlib.crc32(repr((country, year, spatial, sex, dim3, code)).encode()),
        "IndicatorCode": code,
        "SpatialDimType": spatial,
        "SpatialDim": country,
        "TimeDim": year,
        "Dim1": sex,
        "Dim2Type": None,
        "Dim2": None,
        "Dim3Type": "WEALTHQUINTILE" if dim3 else None,
        "Dim3": dim3,
        "NumericValue": value,
        "Low": None if value is None else value,
        "High": None if value is None else value,
    }


def survey(country, year, value, characteristic="Total", recall=FIVE, name="Nigeria"):
    return {
        "DataId": zlib.crc32(repr((country, year, characteristic, recall, value)).encode()),
        "CountryName": name,
        "DHS_CountryCode": country,
        "SurveyId": f"{country}{year}DHS",
        "SurveyYear": year,
        "CharacteristicLabel": characteristic,
        "ByVariableLabel": recall,
        "Value": value,
    }


def golden_records():
    """(indicator_name, record) rows of both feeds."""
    who = [(U5, estimate("NGA", y, 200 - 5 * (y - 1994))) for y in range(1994, 2014)]
    who += [(U5, estimate("KEN", y, v)) for y, v in zip(range(1999, 2004), [100, 98, 96, 94, 92])]
    who += [(U5, estimate("GHA", y, v)) for y, v in zip(range(2001, 2004), [100, 90, 80])]
    who += [
        (U5, estimate("NGA", 2003, 155, spatial="REGION")),
        (U5, estimate("NGA", 2003, 155, sex="SEX_MLE")),
        (U5, estimate("NGA", 2003, 155, dim3="WEALTHQUINTILE_WQ1")),
        (U5, estimate("GHA", 2000, "n/a")),
        (U5, estimate("TZA", 2003, 155)),
        (DTP3, estimate("NGA", 2003, 29, sex=None, dim3=None, code="E_DTP3")),
    ]
    dhs = [
        (U5_DHS, survey("NG", 1998, 190)),
        (U5_DHS, survey("NG", 2003, 198)),
        (U5_DHS, survey("NG", 2013, 92)),
        (U5_DHS, survey("KE", 2003, 120, name="Kenya")),
        (U5_DHS, survey("GH", 2003, 100, name="Ghana")),
        (U5_DHS, survey("SN", 2005, 130, name="Senegal")),
        (U5_DHS, survey("NG", 2003, None)),
        (U5_DHS, survey("NG", 2003, 198, characteristic="Urban")),
        (U5_DHS, survey("NG", 2003, 198, recall="Ten years preceding the survey")),
        ("unlisted_survey_indicator", survey("NG", 2003, 198)),
        (STUNTING, survey("NG", 2003, 40, recall=None)),
        (U5_DHS, survey("TZ", 2003, 198, name="Tanzania")),
        (STUNTING, survey("NG", 2003, 42, recall="")),
    ]
    return who, dhs


def write_store(
    spark: SparkSession, folder: str, who=None, dhs=None, catalog=None, countries=None, run=RUN, broken=()
) -> str:
    """Write the five project tables of a store to ``folder`` and return it.

    Envelopes whose indicator name is in ``broken`` are listed as lacking their rows.
    """
    default_who, default_dhs = golden_records()
    who = default_who if who is None else who
    dhs = default_dhs if dhs is None else dhs
    catalog = CATALOG if catalog is None else catalog
    countries = COUNTRIES if countries is None else countries
    codes = {name: code for code, name, *_ in catalog}

    def rows(items):
        return [
            (run, codes.get(name, "X_UNLISTED"), name, INGESTED, pos, json.dumps(rec))
            for pos, (name, rec) in enumerate(items)
        ]

    spark.createDataFrame(rows(who), RECORD_SCHEMA).write.mode("overwrite").parquet(f"{folder}/estimate_records.parquet")
    spark.createDataFrame(rows(dhs), RECORD_SCHEMA).write.mode("overwrite").parquet(f"{folder}/survey_records.parquet")
    names = {("who", n) for n, _ in who} | {("dhs", n) for n, _ in dhs}
    files = [
        (f"{run}/{feed}/{name}.json", run, feed, codes.get(name, "X_UNLISTED"), name, INGESTED, name not in broken)
        for feed, name in sorted(names)
    ]
    spark.createDataFrame(files, FILES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/snapshot_files.parquet")
    spark.createDataFrame(catalog, CATALOG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/indicator_catalog.parquet")
    spark.createDataFrame(countries, "country_iso3 string, country_dhs string, country_name string").write.mode(
        "overwrite"
    ).parquet(f"{folder}/country_codes.parquet")
    return folder
