"""Versions of written tables: whole, in parts, and after writes that fail."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gapwise.sources.warehouse import Warehouse, part_name, part_of


@pytest.fixture()
def tables(spark, warehouse):
    return Warehouse(spark, warehouse)


def numbers(spark, n, more=0):
    return spark.range(n).select((F.col("id") + more).alias("n"), F.element_at(F.array(F.lit("a/b c"), F.lit(None), F.lit("é")), (F.col("id") % 3 + 1).cast("int")).alias("s"))


def test_a_frame_outlives_the_next_write(spark, tables):
    assert tables.read("t") is None and tables.newest("t") is None
    first = tables.write("t", numbers(spark, 5), "one", [F.count_if(F.col("n") > 2).alias("large")])
    frame = tables.open(first)
    assert first.measures == {"row_count": 5, "large": 2}
    tables.write("t", numbers(spark, 3), "two")
    assert (frame.count(), tables.read("t").count()) == (5, 3)
    assert tables.newest("t", "one") is None and tables.newest("t", "two").number == 2


def test_a_failed_write_leaves_the_table(spark, tables):
    tables.write("t", numbers(spark, 5))
    failing = numbers(spark, 9).withColumn("n", F.when(F.col("n") == 8, F.raise_error("made to fail").cast("bigint")).otherwise(F.col("n")))
    with pytest.raises(Exception, match="made to fail"):
        tables.write("t", failing)
    assert tables.read("t").count() == 5


def test_only_the_parts_with_rows_are_replaced(spark, tables):
    first = tables.write_parts("t", numbers(spark, 9), part_of("s"))
    second = tables.write_parts("t", numbers(spark, 9, 100).where("s = 'é'"), part_of("s"), onto=first)
    kept = {p for p in first.folders if first.folders[p] == second.folders[p]}
    assert len(first.folders) == 3 and set(first.folders) - kept == {part_name("é")}
    assert sorted(r["n"] for r in tables.read("t").collect()) == [0, 1, 3, 4, 6, 7, 102, 105, 108]
    assert sorted(r["n"] for r in tables.open(second, [part_name("a/b c"), part_name("unknown")]).collect()) == [0, 3, 6]


def test_empty_tables_keep_their_columns(spark, tables):
    empty = numbers(spark, 0)
    for version in (tables.write("t", empty), tables.write_parts("p", empty, part_of("s"))):
        assert tables.open(version).count() == version.row_count == 0
        assert tables.open(version).columns == ["n", "s"]
