"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked where few bits differ.

Candidates come from the pigeonring principle. The 64 bits form a ring of ``distance + 1`` segments. If two
fingerprints differ in at most ``distance`` bits, the ring has a segment from which every chain of ``l`` segments holds at
most ``l * distance / (distance + 1)`` differences: none in the first segment, at most one in the first two, and so on.
One difference leaves a half of the second segment unchanged, so the first segment with either half is a key to join
on. The longer chains prune what shares a key, before the full distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from gapwise.llm.components import connected_components
from gapwise.llm.shared import deal_groups, sorted_runs

_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, hashed by XXH64 with seed 42; 0 if it has no word."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        part = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Rows (doc_id, fingerprint); the fingerprint is the signed 64-bit integer of the same bits."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, "doc_id bigint, fingerprint bigint")


def _segments(distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment of the ring."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _keys(distance: int) -> Column:
    """An array of join keys: a segment's bits, with either half of the next one's, below the number of the chain."""
    ring, keys = _segments(distance), []

    def bits(low: int, width: int) -> Column:
        return F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1)

    for i, (low, width) in enumerate(ring):
        after, next_width = ring[(i + 1) % len(ring)]
        half = next_width // 2
        for part, (start, size) in enumerate(((after, half), (after + half, next_width - half))):
            keys.append(F.lit((2 * i + part) << 32) + F.shiftleft(bits(low, width), size) + bits(start, size))
    return F.array(*keys)


def _groups_within(prints: np.ndarray, chain: int, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions that are linked inside one key's group: a first one, and those it reaches."""
    ring = _segments(distance)
    masks, mask = [], 0
    for step in range(distance + 1):
        low, width = ring[(chain // 2 + step) % len(ring)]
        mask |= ((1 << width) - 1) << low
        masks.append((np.uint64(mask), (step + 1) * distance // (distance + 1)))
    left = np.arange(len(prints))
    while len(left) > 1:
        root, left = left[0], left[1:]
        todo, reached = [root], []
        while todo and len(left):
            differ = prints[left] ^ prints[todo.pop()]
            near = np.arange(len(left))
            for mask, most in masks[1:]:
                near = near[np.bitwise_count(differ[near] & mask) <= most]
            todo += left[near].tolist()
            reached.append(left[near])
            left = np.delete(left, near)
        if reached and sum(map(len, reached)):
            yield root, np.concatenate(reached)


def link_fingerprints(prints: DataFrame, distance: int = 4, group_size: int = 4096) -> DataFrame:
    """Links (a, b) between nodes whose fingerprints differ in at most ``distance`` bits, from rows (node, fingerprint).

    Not every such pair is listed, but each is connected by the links. Fingerprints must be distinct. A key shared by more than
    ``group_size`` of them is split into blocks, and each pair of blocks is compared in a group of its own.
    """
    keyed = prints.select(F.explode(_keys(distance)).alias("key"), "node", "fingerprint")
    dealt = deal_groups(keyed, "key", "fingerprint", group_size).select("key", "cell", "node", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, edges in sorted_runs(batches, 2):
            keys, _, nodes, values = (c.to_numpy() for c in table.columns)
            a, b = [np.array([], np.int64)], [np.array([], np.int64)]
            for at in np.flatnonzero(np.diff(edges) > 1):
                own = slice(edges[at], edges[at + 1])
                for root, reached in _groups_within(values[own].astype(np.uint64), int(keys[own.start] >> 32), distance):
                    a.append(np.full(len(reached), nodes[own][root]))
                    b.append(nodes[own][reached])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return dealt.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document: its group's smallest document id.

    Two documents are linked if their fingerprints differ in at most ``distance`` bits, and a group is all that links reach. Texts
    without a word, null ones included, have fingerprint 0 and are linked like any other. Rows that repeat an id fall in
    one group only if their texts do. A fingerprint held only by rows without an id stays unlinked, and its group is null. Other columns are ignored.
    """
    every = fingerprints(docs, shingle_words).checkpoint()
    nodes = every.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    roots = connected_components(link_fingerprints(nodes, distance))
    grouped = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return every.join(grouped, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
