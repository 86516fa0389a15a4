"""Properties that must hold on real tables: equivalent alignments agree and layouts change nothing."""

from __future__ import annotations

import math
from pyspark.sql import functions as F
from gapwise.plans.context import run_context


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staging_keeps_the_run_record_count(spark, data_dir):
    ctx = run_context(spark, str(data_dir / "sf0.01"))
    records = ctx.store.estimate_records.where(F.col("run_date") == ctx.run).count()
    assert ctx.stg_who().count() == records
