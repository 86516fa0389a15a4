"""Line deduplication: remove lines that repeat an earlier line, exactly or within a few edits.

The edits allowed grow with a line's length. A line is cut into one segment more than the edits it may have, so one segment is unchanged
in every close line, and near its old place. Lines that share such a segment are told apart by counts of short substrings. The edit
distance of what is left is computed within a band, a bit for each row of it and many pairs at a time. No close line is left out.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from gapwise.llm.shared import broadcast_if_small, free_name
from gapwise.session import checkpoint_root, remove_folder


def edits_allowed(length: int | np.ndarray, most: int, chars_per_edit: int) -> np.ndarray:
    """How many edits a line of this length may differ by: ``most``, or one for every ``chars_per_edit`` characters if that is more."""
    return np.maximum(most, length // chars_per_edit if chars_per_edit else 0 * length)


def within_edits(a: list[str], b: list[str], most: np.ndarray) -> np.ndarray:
    """Whether at most ``most[n]`` insertions, deletions and substitutions turn ``a[n]`` into ``b[n]``, for all pairs at once."""
    sizes = np.array([[len(x), len(y)] for x, y in zip(a, b)], np.int64).reshape(-1, 2)
    found, most = np.zeros(len(a), bool), np.asarray(most, np.int64)
    pairs = np.flatnonzero(abs(sizes[:, 0] - sizes[:, 1]) <= most)
    pairs = pairs[np.argsort(sizes[pairs].min(axis=1), kind="stable")]
    # Pairs of like length are worked on together, as many as have about a million characters.
    for some in np.split(pairs, np.flatnonzero(np.diff(np.cumsum(sizes[pairs].sum(axis=1)) >> 20)) + 1):
        if len(some):
            longer, shorter = zip(*((a[n], b[n]) if len(a[n]) >= len(b[n]) else (b[n], a[n]) for n in some))
            # A few pairs with wide bands take less time one by one than a column of all of them at a time.
            if len(some) < most[some].max() // 8:
                found[some] = [_edits_of_pair(x, y, int(k)) <= k for x, y, k in zip(longer, shorter, most[some])]
            else:
                found[some] = _edits_in_band(longer, shorter, most[some]) <= most[some]
    return found


def _edits_in_band(longer: tuple[str, ...], shorter: tuple[str, ...], most: np.ndarray) -> np.ndarray:
    """The edit distance of each pair if it is at most ``most``, else some larger number.

    The table of distances has a row for each character of the longer text and a column for each of the shorter one. Only the diagonals
    that ``most`` edits can reach and come back from count, so a column's band has ``most`` + 1 rows at most, a bit each. ``up`` and
    ``down`` tell where a row is one edit more or less than the row above it. The band moves down a row with each column, and so the
    diagonal that ends in the last cell keeps its bit. Distances never fall along it: a pair is given up once it has too many there.
    """
    rows, columns = (np.fromiter(map(len, texts), np.int64, len(texts)) for texts in (longer, shorter))
    apart, words = rows - columns, int(most.max()) // 64 + 1
    above = (most - apart) // 2
    masks, steps = _places_of_characters(longer, shorter, rows, columns, above + 1, words)
    edits, live, last = apart.copy(), np.arange(len(rows)), apart + above
    bits = np.arange(words)[:, None] * 64
    up = np.where(above >= bits + 64, 0, ~np.uint64(0) << np.clip(above - bits, 0, 63).astype(np.uint64)).astype(np.uint64)
    down, across, one = np.zeros_like(up), np.zeros_like(up), np.uint64(1)
    for column in range(int(columns.max(initial=0))):
        if column % 16 == 0:
            going = (columns[live] > column) & (edits[live] <= most[live])
            live, up, down, across = live[going], up[:, going], down[:, going], across[:, going]
            if not len(live):
                break
            word, bit, every = last[live] >> 6, (last[live] & 63).astype(np.uint64), np.arange(len(live))
        first, shift = divmod(column + 1, 64)
        near = masks[steps[column, live], first : first + words + 1].T
        same = near[:-1] >> np.uint64(shift)
        if shift:
            same |= near[1:] << np.uint64(64 - shift)
        carry = np.zeros(len(live), np.uint64)
        for w in range(words):
            part = (same[w] & up[w]) + up[w]
            total = part + carry
            carry = ((part < up[w]) | (total < part)).astype(np.uint64)
            across[w] = (total ^ up[w]) | same[w] | down[w]
        more, fewer, below = down | ~(across | up), across & up, across >> one
        below[:-1] |= across[1:] << np.uint64(63)
        up, down = fewer | ~(below | more), below & more
        edits[live] += ((across[word, every] >> bit & one) == 0) & (column < columns[live])
    return edits


def _edits_of_pair(longer: str, shorter: str, most: int) -> int:
    """What ``_edits_in_band`` gives for one pair, with the whole band in one integer."""
    apart = len(longer) - len(shorter)
    above, every = (most - apart) // 2, (1 << most + 1) - 1
    places: dict[str, int] = {}
    for place, character in enumerate(longer, above + 1):
        places[character] = places.get(character, 0) | 1 << place
    edits, up, down = apart, every >> above << above, 0
    for column, character in enumerate(shorter, 1):
        same = places.get(character, 0) >> column & every
        across = (((same & up) + up) ^ up | same | down) & every
        more, fewer, below = down | every ^ (across | up), across & up, across >> 1
        up, down = fewer | every ^ (below | more), below & more
        edits += not across >> apart + above & 1
        if edits > most:
            break
    return edits


def _places_of_characters(longer: tuple[str, ...], shorter: tuple[str, ...], rows: np.ndarray, columns: np.ndarray, start: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair and character, a bit for every place it has in the longer text, from bit ``start`` on; and by column and pair, which of these rows of bits the shorter text's character has."""
    a, b = _code_points(longer).astype(np.int64), _code_points(shorter).astype(np.int64)
    number = np.zeros(max(a.max(initial=0), b.max(initial=0)) + 1, np.int64)
    number[a] = 1
    kinds = int(number.sum()) + 1
    number *= np.cumsum(number)
    pair_a, pair_b = np.repeat(np.arange(len(rows)), rows), np.repeat(np.arange(len(rows)), columns)
    used = np.zeros(len(rows) * kinds, np.int32)
    used[pair_a * kinds + number[a]] = 1
    used *= np.cumsum(used, dtype=np.int32)
    bit = np.arange(len(a)) - (np.cumsum(rows) - rows - start)[pair_a]
    width = int(max(bit.max(initial=0), columns.max(initial=0))) // 64 + words + 2
    masks = np.zeros((int(used.max(initial=0)) + 1) * width, np.uint64)
    np.bitwise_or.at(masks, used[pair_a * kinds + number[a]].astype(np.int64) * width + (bit >> 6), np.uint64(1) << (bit & 63).astype(np.uint64))
    steps = np.zeros((int(columns.max(initial=0)), len(rows)), np.int32)
    steps[np.arange(len(b)) - (np.cumsum(columns) - columns)[pair_b], pair_b] = used[pair_b * kinds + number[b]]
    return masks.reshape(-1, width), steps


def _code_points(lines: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)


def segment_size(lengths: np.ndarray, allowed: np.ndarray) -> int:
    """Characters that every segment of these lines has at least, 16 at most; a line has one segment more than the edits allowed."""
    return int(min((lengths // (allowed + 1)).min(initial=16), 16))


def _eights(texts: list[str]) -> np.ndarray:
    """The eight characters from each place on in the joined texts, a byte for each; different characters may have the same byte."""
    total = sum(map(len, texts))
    single, done = np.zeros(total + 24, np.uint8), 0
    for some in batched(texts, 1000):
        points = _code_points(some)
        single[done : done + len(points)] = points ^ points >> 8
        done += len(points)
    return np.ndarray(total + 16, np.uint64, single, strides=(1,))


def _hashes(eights: np.ndarray, places: np.ndarray | slice, size: int) -> np.ndarray:
    """Hashes of the ``size`` characters from each place on, 16 at most; their first bits are the ones to go by."""
    found = np.array(eights[places])
    if size < 8:
        found &= np.uint64((1 << 8 * size) - 1)
    found *= np.uint64(0x9E3779B97F4A7C15)
    if size > 8:
        found ^= found >> np.uint64(32)
        found += eights[size - 8 :][places]
        found *= np.uint64(0xC2B2AE3D27D4EB4F)
    return found


class LineBlock:
    """Some distinct lines, where each stands first, and what is known of them so far."""

    def __init__(self, lines: pa.Table):
        self.line, self.doc_id, self.at = (lines[c].to_numpy() for c in ("line", "doc_id", "at"))
        self.texts = lines["clean"].to_pylist()
        self.lengths = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.eights = _eights(self.texts)
        self.repeated = np.zeros(len(self.texts), bool)
        # A key has a line's number in its last bits, a place in that line before them, and a hash in the rest.
        self.line_bits = len(self.texts).bit_length()
        self.place_bits = (int(self.lengths.max(initial=0)) + 1).bit_length()
        self._substrings: dict[int, np.ndarray] = {}
        self._counts: dict[tuple[int, int], np.ndarray] = {}

    def _parts(self, size: int) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Some lines at a time: the lines, their characters, and those characters that no substring of this size starts with."""
        edges = np.flatnonzero(np.diff(np.cumsum(self.lengths) >> 17, prepend=-1))
        for first, last in zip(edges, [*edges[1:], len(self.texts)]):
            start, ends = self.starts[first], self.starts[first:last] + self.lengths[first:last]
            late = np.maximum(ends[:, None] - np.arange(1, size), self.starts[first:last, None])[self.lengths[first:last] > 0]
            yield slice(first, last), slice(start, ends[-1]), late.ravel() - start

    def keys(self, hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The lowest key that a substring with this hash can have at this place or after it."""
        low = self.line_bits + self.place_bits
        places = np.clip(places, 0, (1 << self.place_bits) - 1).astype(np.uint64)
        return hashes >> np.uint64(low) << np.uint64(low) | places << np.uint64(self.line_bits)

    def substrings(self, size: int) -> np.ndarray:
        """The keys of all substrings of this size, in order."""
        if size not in self._substrings:
            self._substrings = {}
            low, line_bits = np.uint64(self.line_bits + self.place_bits), np.uint64(self.line_bits)
            keys, none = np.empty(int(self.lengths.sum()), np.uint64), 0
            for lines, characters, late in self._parts(size):
                own = _hashes(self.eights, characters, size)
                own >>= low
                own <<= low
                own += np.arange(characters.start, characters.stop, dtype=np.uint64) << line_bits
                own += np.repeat(np.arange(lines.start, lines.stop) - (self.starts[lines] << self.line_bits), self.lengths[lines]).view(np.uint64)
                own[late] = ~np.uint64(0)
                none += len(np.unique(late))
                keys[characters] = own
            keys.sort()
            self._substrings[size] = keys[: len(keys) - none]
        return self._substrings[size]

    def counts(self, size: int, bits: int) -> np.ndarray:
        """For each line, how many of its substrings of this size fall into each of ``2**bits`` classes, 255 at most."""
        if (size, bits) not in self._counts:
            self._counts = {}
            found = np.zeros((len(self.texts), 1 << bits), np.uint8)
            for lines, characters, late in self._parts(size):
                kind = self.eights[characters].astype(np.uint32)
                kind &= np.uint32((1 << 8 * size) - 1)
                kind *= np.uint32(0x9E3779B1)
                kind >>= np.uint32(32 - bits)
                total = lines.stop - lines.start << bits
                kind = kind + np.repeat(np.arange(0, total, 1 << bits), self.lengths[lines])
                kind[late] = total
                found[lines] = np.minimum(np.bincount(kind, minlength=total + 1)[:total], 255).reshape(-1, 1 << bits)
            self._counts[size, bits] = found
        return self._counts[size, bits]


def _order(numbers: np.ndarray) -> np.ndarray:
    """The places of some numbers under 2**32 in their order; equal ones stay as they are."""
    keys = numbers.astype(np.uint64) << np.uint64(32) | np.arange(len(numbers), dtype=np.uint64)
    keys.sort()
    return (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)


def mark_repeated(shorter: LineBlock, longer: LineBlock, most: int, chars_per_edit: int) -> None:
    """Mark the lines of two blocks that are within the edits allowed of a line of the other block that stands before them.

    Only lines of ``longer`` that are at least as long as the other line count, so that each pair is compared once; a block may be
    compared with itself. A line is cut into one segment more than the edits allowed. Of the segments that are then unchanged in the
    other line, one has at most as many edits before it as there are segments before it, and the rest behind it, which bounds how far
    it moves. Counts of short substrings tell most other pairs apart before their edit distance is computed.
    """
    allowed = edits_allowed(longer.lengths, most, chars_per_edit)
    able = np.flatnonzero((longer.lengths - allowed <= shorter.lengths.max(initial=0)) & (longer.lengths >= shorter.lengths.min(initial=0)))
    if not len(able) or not len(shorter.texts):
        return
    size = segment_size(longer.lengths[able], allowed[able])
    held: list[np.ndarray] = []
    # Some four million characters at a time.
    for some in np.split(able, np.flatnonzero(np.diff(np.cumsum(longer.lengths[able]) >> 22)) + 1):
        for a, b in _meetings(shorter, longer, some, allowed, size):
            held.append(_like_pairs(shorter, longer, a, b, allowed))
            # Few pairs take as long as many, so they wait for others.
            if sum(map(len, held)) > 10_000:
                _compare(shorter, longer, np.concatenate(held), allowed)
                held = []
    if held:
        _compare(shorter, longer, np.concatenate(held), allowed)


def _meetings(shorter: LineBlock, longer: LineBlock, able: np.ndarray, allowed: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lines of ``shorter``, and those of ``able`` in ``longer`` that share a segment of this size with them, many at a time."""
    owner = np.repeat(able, allowed[able] + 1)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(allowed[able] + 1) - allowed[able] - 1, allowed[able] + 1)
    start = longer.lengths[owner] * number // (allowed[owner] + 1)
    hashes = _hashes(longer.eights, longer.starts[owner] + start, size)
    order = _order(hashes >> np.uint64(32))
    hashes, owner, number, start = hashes[order], owner[order], number[order], start[order]
    behind, less = allowed[owner] - number, longer.lengths[owner] - shorter.lengths.min()
    lowest = start + np.maximum(-number, -np.minimum(allowed[owner], less) - behind)
    highest = start + np.minimum(number, behind - np.maximum(0, longer.lengths[owner] - shorter.lengths.max()))

    keys = shorter.substrings(size)
    low = np.searchsorted(keys, shorter.keys(hashes, lowest))
    counts = np.where(lowest <= highest, np.searchsorted(keys, shorter.keys(hashes, highest + 1)) - low, 0)
    some = np.flatnonzero(counts > 0)
    some = some[_order(owner[some])]
    # Many meetings at a time, with all those of a line together, so that two lines that share many segments are compared once.
    lines = np.flatnonzero(np.diff(owner[some], prepend=-1))
    for part in np.split(some, lines[np.flatnonzero(np.diff(np.cumsum(counts[some])[lines] >> 18)) + 1] if len(lines) else []):
        segment = np.repeat(part, counts[part])
        met = keys[np.arange(len(segment)) + np.repeat(low[part] - np.cumsum(counts[part]) + counts[part], counts[part])].view(np.int64)
        a, b = met & (1 << shorter.line_bits) - 1, owner[segment]
        place, less = met >> shorter.line_bits & (1 << shorter.place_bits) - 1, longer.lengths[b] - shorter.lengths[a]
        moved = place - start[segment]
        near = (abs(moved) <= number[segment]) & (abs(moved + less) <= behind[segment])
        near &= (less >= 0) & (less <= allowed[b])
        near &= (less > 0) | (shorter.line[a] < longer.line[b])
        yield a[near], b[near]


def _open_pairs(shorter: LineBlock, longer: LineBlock, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs can still tell something new, and whether the longer line is the later one."""
    after = (longer.doc_id[b] > shorter.doc_id[a]) | ((longer.doc_id[b] == shorter.doc_id[a]) & (longer.at[b] > shorter.at[a]))
    same = (longer.doc_id[b] == shorter.doc_id[a]) & (longer.at[b] == shorter.at[a])
    return ~same & ~np.where(after, longer.repeated[b], shorter.repeated[a]), after


def _like_pairs(shorter: LineBlock, longer: LineBlock, a: np.ndarray, b: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """The pairs that may be within the edits allowed, by counts of short substrings; each as one number, ``a`` before ``b``."""
    going, _ = _open_pairs(shorter, longer, a, b)
    pairs = np.unique(a[going] << 32 | b[going])
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    # An edit changes two substrings of each size per character; the longer the lines, the longer those that tell them apart.
    longest = int(longer.lengths.max())
    size, bits = int(np.searchsorted([250, 1500], longest)) + 2, min(max(longest.bit_length(), 7), 16)
    of_a, of_b, like = shorter.counts(size, bits), longer.counts(size, bits), np.zeros(len(a), bool)
    for first in range(0, len(a), at_once := max(1, 1 << 20 >> bits)):
        own = slice(first, first + at_once)
        x, y = of_a[a[own]], of_b[b[own]]
        like[own] = (np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.uint32) <= 2 * size * allowed[b[own]]
    return pairs[like]


def _compare(shorter: LineBlock, longer: LineBlock, pairs: np.ndarray, allowed: np.ndarray) -> None:
    """Mark the later line of each pair that is within the edits allowed for the longer one."""
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    # One close line is enough, so each later line is compared with one other, then with two more, four more and so on.
    some = 1
    while len(a):
        going, after = _open_pairs(shorter, longer, a, b)
        a, b, after = a[going], b[going], after[going]
        later = np.where(after, b + len(shorter.texts), a)
        order = np.argsort(later, kind="stable")
        a, b, after, later = a[order], b[order], after[order], later[order]
        now = np.arange(len(a)) - np.searchsorted(later, later) < some
        hit = within_edits([shorter.texts[n] for n in a[now]], [longer.texts[n] for n in b[now]], allowed[b[now]])
        longer.repeated[b[now][hit & after[now]]] = True
        shorter.repeated[a[now][hit & ~after[now]]] = True
        a, b, some = a[~now], b[~now], 2 * some


def _clean(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _lines(docs: DataFrame, shortest: int) -> DataFrame:
    """Rows (line, size, clean, doc_id, at): every line of at least ``shortest`` characters, its hash, and where it stands."""
    every = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("at", "raw"))
    every = every.select("doc_id", "at", _clean(F.col("raw")).alias("clean")).withColumn("size", F.length("clean"))
    return every.where(F.col("size") >= shortest).select(F.xxhash64("clean").alias("line"), "size", "clean", "doc_id", "at")


def plan_blocks(sizes: list[tuple[int, int]], most_chars: int) -> list[tuple[int, int, int]]:
    """For each length of lines, from (length, number of lines) in order: the length, its first block and how many blocks it has.

    Neighbouring lengths share a block as long as it has at most ``most_chars`` characters.
    """
    blocks, block, held = [], -1, most_chars + 1
    for size, lines in sizes:
        chars = size * lines
        if held + chars > most_chars:
            block, held = block + 1, 0
        several = max(1, -(-chars // most_chars))
        blocks.append((size, block, several))
        block, held = block + several - 1, held + chars if several == 1 else most_chars + 1
    return blocks


def close_lines(docs: DataFrame, first: DataFrame, shortest: int, most: int, chars_per_edit: int = 0, block_chars: int = 1 << 23) -> DataFrame:
    """Rows (line): lines within the edits allowed of a line that stands before them.

    ``first`` has (line, size, first, n): where each line stands first, and how often in all. The distinct lines are written once, in
    blocks of lines of like length. Each task then compares one block with all those that may hold a close line, and reads them one
    after the other. So every pair of like length is looked at, but no text is shuffled more than once.
    """
    spark = docs.sparkSession
    sizes = first.where(F.col("size") >= shortest).groupBy("size").count().orderBy("size").collect()
    # Small tables get smaller blocks, so that there are some for every core.
    chars = sum(size * lines for size, lines in sizes)
    planned = plan_blocks([tuple(row) for row in sizes], min(block_chars, max(chars // 48, block_chars // 8)))
    if not planned:
        return first.select("line").limit(0)
    folder = f"{checkpoint_root(spark)}/lines-{uuid.uuid4().hex}"
    places = F.broadcast(spark.createDataFrame(planned, "size int, block int, blocks int"))
    # Of lines with very many copies, only the first one is sent.
    often = broadcast_if_small(first.where("n > 1000").select("line", "first"), 1_000_000)
    texts = _lines(docs, shortest).join(often, "line", "left").where(F.col("first").isNull() | (F.struct("doc_id", "at") == F.col("first")))
    texts = texts.join(places, "size").withColumn("block", (F.col("block") + F.pmod("line", "blocks")).cast("int"))
    count = planned[-1][1] + planned[-1][2]
    distinct = texts.repartition(count, "block").groupBy("block", "line").agg(F.min(F.struct("doc_id", "at", "clean")).alias("own"))
    distinct.select("block", "line", "own.*").write.option("compression", "zstd").partitionBy("block").parquet(folder)

    shortest_of, longest_of = np.full(count, np.iinfo(np.int64).max), np.zeros(count, np.int64)
    for size, block, several in planned:
        shortest_of[block : block + several] = np.minimum(shortest_of[block : block + several], size)
        longest_of[block : block + several] = size

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))

        def read(block: int) -> LineBlock | None:
            """A block's lines; one that no line was dealt to has no folder."""
            path = f"{root}/block={block}"
            if store.get_file_info(path).type == fs.FileType.NotFound:
                return None
            return LineBlock(pq.read_table(path, columns=["line", "doc_id", "at", "clean"], filesystem=store, partitioning=None))

        for number in (n for batch in batches for n in batch.column(0).to_pylist()):
            if (own := read(number)) is None:
                continue
            reach = shortest_of - edits_allowed(shortest_of, most, chars_per_edit)
            for other in np.flatnonzero((longest_of >= shortest_of[number]) & (reach <= longest_of[number])):
                if (longer := own if other == number else read(other)) is None:
                    continue
                mark_repeated(own, longer, most, chars_per_edit)
                if longer is not own:
                    yield pa.RecordBatch.from_arrays([pa.array(longer.line[longer.repeated])], ["line"])
            yield pa.RecordBatch.from_arrays([pa.array(own.line[own.repeated])], ["line"])

    close = spark.range(0, count, 1, count).mapInArrow(compare, "line bigint").distinct().checkpoint()
    remove_folder(spark, folder)
    return close


def remove_repeated_lines(docs: DataFrame, shortest: int = 40, most: int = 2, chars_per_edit: int = 0, shortest_copy: int = 12) -> DataFrame:
    """The documents without their repeated lines; all columns stay, and ``text`` changes.

    A line is removed if one that stands before it, in a document with a smaller id or higher up in its own, is equal to it or
    within ``most`` edits of it, without the white space around them. With ``chars_per_edit``, the longer of the two lines may have one
    edit for every so many characters, if that is more. What counts is the input, not what is left of it.

    Lines of under ``shortest`` characters go only if they are equal to an earlier one, such as short licence notes: a few edits
    make another line of them. Those of under ``shortest_copy`` characters, mostly one or two words, stay: they repeat in good
    texts too. A document without any line left has an empty text. Null texts stay null. Rows that repeat an id share the places
    of their lines, so equal lines at equal places don't remove each other; documents without an id stay as they are.
    """
    known = docs.where("doc_id is not null")
    places = _lines(known, min(shortest, shortest_copy)).drop("clean").checkpoint()
    first = places.groupBy("line").agg(F.min("size").alias("size"), F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
    close = close_lines(known, first, shortest, most, chars_per_edit)
    repeated = first.join(close.withColumn("close", F.lit(True)), "line", "left").where("n > 1 or close")
    gone = places.join(repeated, "line").where(F.col("close").isNotNull() | (F.struct("doc_id", "at") != F.col("first")))
    name, key = free_name(docs, "gone"), free_name(docs, "of")
    gone = gone.select("doc_id", "at").checkpoint()
    by_document = gone.groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("at").alias(name))
    # Two million places take some 80 MB at most; beyond that, the documents are shuffled to them.
    by_document = F.broadcast(by_document) if gone.count() <= 2_000_000 else by_document

    @F.pandas_udf("string")
    def rest(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([_without(text, places_) for text, places_ in zip(texts, removed)], dtype=object)

    text = F.when(F.col(name).isNull(), F.col("text")).otherwise(rest(F.when(F.col(name).isNotNull(), F.col("text")), name))
    joined = docs.join(by_document, docs["doc_id"] == by_document[key], "left")
    return joined.withColumn("text", text).select(*docs.columns)


def _without(text: str | None, places: np.ndarray | None) -> str | None:
    if text is None or places is None:
        return text
    removed = set(places.tolist())
    return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in removed)
