"""Small helpers that several operators use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Rows up to which a checked table is sent to every executor.
BROADCAST_ROWS = 100_000


def broadcast_if_small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """The table, marked for a broadcast if a count finds at most ``most`` rows; beyond that Spark joins by a shuffle."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= most else table


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores after it as long as the table has such a column."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def deal_groups(members: DataFrame, key: str, member: str, group_size: int) -> DataFrame:
    """Bring the rows of each key together, sorted by key, in groups of bounded size.

    A key with more than ``group_size`` rows is split into blocks by a hash of ``member``, and each pair of blocks is a
    group, so that any two members still meet in one. The column ``cell`` numbers a key's groups.
    """
    large = members.groupBy(key).count().where(F.col("count") > group_size)
    blocks = large.select(key, F.ceil(F.col("count") / group_size).alias("blocks"))
    own = F.pmod(F.xxhash64(member), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    cells = F.transform(others, lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    cell = F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("bigint"))).otherwise(cells)
    placed = members.join(blocks, key, "left").withColumn("cell", F.explode(cell)).drop("blocks")
    return placed.repartition(key, "cell").sortWithinPartitions(key, "cell")


def sorted_runs(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole runs, with where each run starts and the last ends; rows with equal first ``columns`` form a run."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if held and held[-1].num_rows and batch.num_rows:
            last = [held[-1].column(c)[-1] for c in range(columns)]
            if last == [batch.column(c)[-1] for c in range(columns)]:
                held.append(batch)
                continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        edges = _edges(table, columns)
        if len(edges) > 2:
            yield table.slice(0, edges[-2]), edges[:-1]
            held = table.slice(edges[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _edges(table, columns)


def _edges(table: pa.Table, columns: int) -> np.ndarray:
    changed = np.zeros(max(0, table.num_rows - 1), bool)
    for c in range(columns):
        values = table.column(c).to_numpy()
        changed |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]]).astype(int)
