"""Default parameters of the harmonisation and reconciliation rules.

Every value here is a parameter of some operator; the defaults are the standard configuration of the
two feeds. Country codes, recall periods and percentage bounds come from the indicator catalogue and
the country crosswalk tables, not from code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Defaults:
    # Source tags written into the fact table's `source` column.
    estimate_source: str = "WHO"
    survey_source: str = "DHS"
    # Feed names used in snapshot paths and in the catalogue's `feed` column.
    estimate_feed: str = "who"
    survey_feed: str = "dhs"
    # Totals kept by the breakdown filters.
    country_level: str = "COUNTRY"
    sex_total: str = "SEX_BTSX"
    wealth_total: str = "WEALTHQUINTILE_TOTL"
    survey_total: str = "Total"
    # Wealth bands compared by the inequality view.
    poorest_band: str = "WEALTHQUINTILE_WQ1"
    richest_band: str = "WEALTHQUINTILE_WQ5"
    # The series reconciled by default and its recall window in years.
    survey_indicator: str = "under_five_mortality_rate_dhs"
    estimate_indicator: str = "under_five_mortality_rate"
    window_years: int = 5
    # Plausible year range of the quality gate (both ends pass).
    year_lo: int = 1930
    year_hi: int = 2030
    # Era boundaries of the by-era split: before 2000, the 2000s, 2010 onward.
    era_2000: int = 2000
    era_2010: int = 2010
    # Number of rows in the largest-gap report.
    top_k: int = 6


DEFAULTS = Defaults()

# Names of the project tables, each stored as `<folder>/<name>.parquet`.
SNAPSHOT_FILES = "snapshot_files"
ESTIMATE_RECORDS = "estimate_records"
SURVEY_RECORDS = "survey_records"
COUNTRY_CODES = "country_codes"
INDICATOR_CATALOG = "indicator_catalog"

# Names of the tables this library writes.
STG_WHO = "stg_who"
STG_DHS = "stg_dhs"
DIM_COUNTRY = "dim_country"
FACT_TABLE = "fct_health_indicators"
