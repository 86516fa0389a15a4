"""The fact table's quality gate and the staging profiles that motivate the filters.

Each rule counts violations and passes at zero. All six are computed in one pass: the fact table is
grouped once by its key (country, year, indicator, source) with partial aggregation, which gives the
duplicate-key count directly and carries per-key counts for the other five rules into a final global
aggregate. Grouping by ``run_date`` as well checks many runs in the same job.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwise.config import DEFAULTS
from gapwise.operators.harmonise import STAGING_CTE
from gapwise.schemas import QUALITY_REPORT_SCHEMA

log = logging.getLogger(__name__)

FACT_KEY = ["country_iso3", "year", "indicator", "source"]

# Count column and reported name of each rule, in report order.
CHECKS = [
    ("unique_key", "no duplicate country-year-indicator-source"),
    ("value_not_null", "no null values"),
    ("country_not_null", "no null countries"),
    ("year_not_null", "no null years"),
    ("year_range", "years within a sane range"),
    ("percent_range", "percentage indicators between 0 and 100"),
]


class QualityGateError(RuntimeError):
    """Raised after reporting when at least one rule found violations."""


def percent_indicators(indicator_catalog: DataFrame) -> DataFrame:
    """Names of the indicators whose values must lie in 0 to 100."""
    return (
        indicator_catalog.where(F.col("percent_bounded"))
        .select(F.col("indicator_name").alias("indicator"))
        .distinct()
        .withColumn("_bounded", F.lit(True))
    )


def check_counts(
    fact: DataFrame,
    indicator_catalog: DataFrame,
    by: list[str] | None = None,
    year_lo: int = DEFAULTS.year_lo,
    year_hi: int = DEFAULTS.year_hi,
) -> DataFrame:
    """One row (per ``by`` group) holding the violation count of each rule."""
    by = list(by or [])
    value = F.col("value")
    flagged = fact.join(percent_indicators(indicator_catalog), "indicator", "left")
    per_key = flagged.groupBy(*by, *FACT_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(value.isNull()).alias("null_values"),
        # NaN sorts above every number in Spark, so a NaN value fails the upper bound.
        F.count_if(F.coalesce(F.col("_bounded"), F.lit(False)) & ((value < 0) | (value > 100))).alias("pct_bad"),
    )
    rows = F.col("rows")
    year = F.col("year")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return per_key.groupBy(*by).agg(
        F.count_if(rows > 1).cast("bigint").alias("unique_key"),
        total(F.col("null_values")).alias("value_not_null"),
        total(F.when(F.col("country_iso3").isNull(), rows)).alias("country_not_null"),
        total(F.when(year.isNull(), rows)).alias("year_not_null"),
        total(F.when((year < year_lo) | (year > year_hi), rows)).alias("year_range"),
        total(F.col("pct_bad")).alias("percent_range"),
    )


def quality_report(counts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The counts as (check_name, failures, passed) rows, in rule order."""
    by = list(by or [])
    stacked = counts.unpivot(by, [c for c, _ in CHECKS], "_check", "failures")
    names = F.create_map(*[F.lit(x) for pair in CHECKS for x in pair])
    order = F.create_map(*[F.lit(x) for i, (c, _) in enumerate(CHECKS) for x in (c, i)])
    return (
        stacked.select(
            *by,
            names[F.col("_check")].alias("check_name"),
            F.col("failures").cast("bigint").alias("failures"),
            (F.col("failures") == 0).alias("passed"),
            order[F.col("_check")].alias("_order"),
        )
        .orderBy(*by, "_order")
        .drop("_order")
    )


def violation_measures(indicator_catalog: DataFrame, defaults=DEFAULTS) -> list[Column]:
    """Aggregates counting the violations of every rule but the one on unique keys, to be taken while the facts are written.

    The names of the indicators in percent come from the catalogue, a configuration table.
    """
    value, year = F.col("value"), F.col("year")
    bounded = [r["indicator"] for r in percent_indicators(indicator_catalog).collect()]
    return [
        F.count_if(value.isNull()).alias("value_not_null"),
        F.count_if(F.col("country_iso3").isNull()).alias("country_not_null"),
        F.count_if(year.isNull()).alias("year_not_null"),
        F.count_if((year < defaults.year_lo) | (year > defaults.year_hi)).alias("year_range"),
        F.count_if(F.col("indicator").isin(bounded) & ((value < 0) | (value > 100))).alias("percent_range"),
    ]


def violated(counts: dict[str, int]) -> list[str]:
    """The rules, by reported name, that the counts show violations of."""
    return [f"{name} ({counts[rule]})" for rule, name in CHECKS if counts[rule]]


def gate(spark: SparkSession, counts: dict[str, int], raise_on_failure: bool = True) -> DataFrame:
    """The report on counted violations, six rows; logs it, and raises if any rule was violated."""
    report = spark.createDataFrame([(name, counts[rule], not counts[rule]) for rule, name in CHECKS], QUALITY_REPORT_SCHEMA)
    faults = violated(counts)
    log.log(
        logging.WARNING if faults else logging.INFO,
        "quality gate: %d of %d rules hold%s", len(CHECKS) - len(faults), len(CHECKS), "".join(f"\n  violated: {fault}" for fault in faults),
    )
    if raise_on_failure and faults:
        raise QualityGateError(f"the fact table breaks {len(faults)} rule(s): {', '.join(faults)}")
    return report


def run_quality_gate(fact: DataFrame, indicator_catalog: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Run all six rules on any fact table, log one summary of them, and raise if any was violated."""
    return gate(fact.sparkSession, check_counts(fact, indicator_catalog).first().asDict(), raise_on_failure)


def count_violations(fact: DataFrame, rule: str, indicator_catalog: DataFrame, defaults=DEFAULTS) -> DataFrame:
    """One row (failures) for a single rule. Only the rule on unique keys groups the table; the others count rows where they lie."""
    value, year = F.col("value"), F.col("year")
    if rule == "unique_key":
        keys = fact.groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("rows"))
        return keys.agg(F.count_if(F.col("rows") > 1).alias("failures"))
    if rule == "percent_range":
        bounded = fact.join(percent_indicators(indicator_catalog), "indicator", "left_semi")
        return bounded.agg(F.count_if((value < 0) | (value > 100)).alias("failures"))
    broken = {
        "value_not_null": value.isNull(),
        "country_not_null": F.col("country_iso3").isNull(),
        "year_not_null": year.isNull(),
        "year_range": ~year.between(defaults.year_lo, defaults.year_hi),
    }
    return fact.agg(F.count_if(broken[rule]).alias("failures"))


# --- Profiles of the staging tables ------------------------------------------------------------


def profile_dimension_values(stg_who: DataFrame, dimension: str = "sex_dimension") -> DataFrame:
    """Rows per indicator and value of one breakdown column, NULL counted as its own value."""
    if dimension not in ("sex_dimension", "dim2", "dim3"):
        raise ValueError(f"unknown breakdown column {dimension!r}")
    return stg_who.groupBy("indicator", F.col(dimension).alias("dimension_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def profile_rows_per_key(stg_who: DataFrame) -> DataFrame:
    """How many (indicator, country, year) keys hold exactly n rows, per indicator."""
    per_key = stg_who.groupBy("indicator", "country_iso3", "year").agg(F.count(F.lit(1)).alias("rows_per_key"))
    return per_key.groupBy("indicator", "rows_per_key").agg(F.count(F.lit(1)).alias("key_count"))


def profile_recall_coverage(stg_dhs: DataFrame) -> DataFrame:
    """Distinct surveys, year span and rows per survey indicator and recall period."""
    return stg_dhs.groupBy("indicator", "recall_period").agg(
        F.countDistinct("survey_id").alias("surveys"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("row_count"),
    )


# --- Expected results as DuckDB SQL over the project tables ------------------------------------

PROFILE_DIMENSION_VALUES_SQL = f"""WITH {STAGING_CTE}
SELECT indicator, sex_dimension AS dimension_value, CAST(count(*) AS BIGINT) AS row_count
FROM stg_who GROUP BY ALL
"""

PROFILE_ROWS_PER_KEY_SQL = f"""WITH {STAGING_CTE}
SELECT indicator, rows_per_key, CAST(count(*) AS BIGINT) AS key_count FROM (
  SELECT indicator, country_iso3, year, CAST(count(*) AS BIGINT) AS rows_per_key FROM stg_who GROUP BY ALL)
GROUP BY ALL
"""

PROFILE_RECALL_COVERAGE_SQL = f"""WITH {STAGING_CTE}
SELECT indicator, recall_period, CAST(count(DISTINCT survey_id) AS BIGINT) AS surveys,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       CAST(count(*) AS BIGINT) AS row_count
FROM stg_dhs GROUP BY ALL
"""
