"""Gap statistics between a survey value and its baseline, as JVM-side expressions.

With ``s`` a survey value and ``b`` its baseline (a same-year, shifted or window-mean estimate):

* ``n`` counts pairs;
* ``mean_diff`` is the mean of ``s - b``;
* ``mean_pct`` is the mean of ``100 * (s - b) / b`` over pairs with ``b != 0`` (a mean of ratios);
* ``dhs_higher`` counts pairs with ``s > b`` strictly.

Means are rounded to one decimal with halves away from zero, after aggregation. With no pairs ``n`` is
0 and the other three are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gapwise.config import DEFAULTS


def round1(x: Column) -> Column:
    """One decimal, halves away from zero.

    Scaling first makes ties such as 4.25 round on the exact half instead of on the binary
    expansion of the double, which ``round(x, 1)`` would do.
    """
    return F.round(x * F.lit(10.0), 0) / F.lit(10.0)


def pct_gap(s: Column, b: Column) -> Column:
    """100 * (s - b) / b, or NULL when the baseline is zero."""
    return F.when(b != F.lit(0.0), F.lit(100.0) * (s - b) / b)


def gap_summary_aggs(s: Column, b: Column) -> list[Column]:
    """Aggregates of the gap summary, for ``agg`` after an optional ``groupBy``."""
    return [
        F.count(F.lit(1)).alias("n"),
        round1(F.avg(s - b)).alias("mean_diff"),
        round1(F.avg(pct_gap(s, b))).alias("mean_pct"),
        F.sum(F.when(s > b, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("dhs_higher"),
    ]


def era_label(year: Column, era_2000: int = DEFAULTS.era_2000, era_2010: int = DEFAULTS.era_2010) -> Column:
    """'pre-2000', '2000s' or '2010+' for a survey year."""
    return (
        F.when(year < F.lit(era_2000), F.lit("pre-2000"))
        .when(year < F.lit(era_2010), F.lit("2000s"))
        .otherwise(F.lit("2010+"))
    )
