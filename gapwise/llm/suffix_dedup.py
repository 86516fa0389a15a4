"""Repeated passages: find every string of a given length that also starts in an earlier document, and remove it.

This is a radix sort of the corpus's suffixes, most significant digit first, that stops at the given depth: suffixes that are
equal so far stay in a group, groups within one document drop out, and what shares a group at the end is repeated. To sort
far fewer suffixes than there are bytes, the digits follow the text's own marks:

1. The first digit of a window is the least hash of the short strings in it. Equal windows have equal ones, and neighbouring
   windows mostly share theirs, so a run of windows is sorted as one.
2. The second digit is the run's whole text. Runs that are equal are repeated in full.
3. Only where runs differ but share the first digit are their windows sorted one by one, to the full depth.

Documents are dealt into chunks. Each pass sends every chunk's digits, each once, to the group that sorts them, and only what is
repeated comes back; so a passage that very many documents share counts once for each chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

#: Length of the short strings that the first digit is taken from.
MARK = 24
_BLOCK = 1 << 19
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_LAST = np.iinfo(np.int64).max
#: The part of a first digit that the first pass compares; what it takes for equal, the later ones tell apart.
_UPPER = np.uint64(0xFFFFFFFFFFFF0000)

_SENT = "digit int, chunk int, first binary, second binary, doc binary"
_TOLD = "chunk int, kind int, digits binary, doc binary, several binary"


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as integers."""
    out = np.empty(max(0, len(data) - 7), np.uint64)
    for r in range(min(8, len(out))):
        out[r::8] = np.frombuffer(data, "<u8", (len(data) - r) // 8, r)
    return out


def _least_marks(data: np.ndarray, depth: int) -> np.ndarray:
    """For each window of ``depth`` bytes, the least hash of a string of ``MARK`` bytes in it."""
    words = _words(data)
    count = len(data) - MARK + 1
    hashes = words[:count] * _MIX[0] + words[8 : count + 8] * _MIX[1] + words[16 : count + 16] * _MIX[2]
    hashes ^= hashes >> np.uint64(31)
    hashes *= _MIX[3]
    width, have = depth - MARK + 1, 1
    while have < width:
        step = min(have, width - have)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        have += step
    return hashes


class _Runs:
    """The runs of some documents: neighbouring windows with the same first digit, by document and start."""

    def __init__(self, texts: list[bytes], docs: np.ndarray, depth: int):
        self.data, self.depth = b"".join(texts), depth
        ends = np.cumsum([len(t) for t in texts])
        data, starts, firsts = np.frombuffer(self.data, np.uint8), [], []
        for at in range(0, len(data) - depth + 1, _BLOCK):
            marks = _least_marks(data[at : at + _BLOCK + depth - 1], depth)
            new = np.concatenate([[True], marks[1:] != marks[:-1]])
            inside = ends[(ends > at) & (ends < at + len(marks))] - at
            new[inside] = True
            # Windows that reach into the next document aren't any.
            cut = np.maximum(ends[(ends > at) & (ends - depth + 1 < at + len(marks))] - depth + 1 - at, 0)
            new[cut[cut < len(marks)]] = True
            found = np.flatnonzero(new)
            starts.append(found + at)
            firsts.append(marks[found])
        self.start = np.concatenate([*starts, np.array([], np.int64)]).astype(np.int64)
        self.first = np.concatenate([*firsts, np.array([], np.uint64)])
        self.end = np.append(self.start[1:], max(0, len(data) - depth + 1))[: len(self.start)]
        owner = np.searchsorted(ends, self.start, side="right")
        whole = self.end + depth - 1 <= ends[np.minimum(owner, len(ends) - 1)]
        self.start, self.end, self.first, self.owner = self.start[whole], self.end[whole], self.first[whole], owner[whole]
        self.doc = docs[self.owner]

    def seconds(self, chosen: np.ndarray) -> np.ndarray:
        digest, data, more = xxhash.xxh3_64_intdigest, self.data, self.depth - 1
        spans = zip(self.start[chosen].tolist(), self.end[chosen].tolist())
        return np.fromiter((digest(data[a : b + more]) for a, b in spans), np.uint64, len(chosen))

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window of the chosen runs: where it starts, and the hash of its text."""
        sizes = self.end[chosen] - self.start[chosen]
        at = np.repeat(self.start[chosen] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        digest, data, depth = xxhash.xxh3_64_intdigest, self.data, self.depth
        return at, np.fromiter((digest(data[a : a + depth]) for a in at.tolist()), np.uint64, len(at))


def _batches(texts: pa.ChunkedArray, docs: np.ndarray, depth: int) -> Iterator[tuple[int, list[bytes], _Runs]]:
    """The documents of a chunk, some at a time, with the number of the first."""
    held, size, first = [], 0, 0
    for at, text in enumerate(texts):
        held.append((text.as_py() or "").encode())
        size += len(held[-1])
        if size >= _BLOCK:
            yield first, held, _Runs(held, docs[first : at + 1], depth)
            held, size, first = [], 0, at + 1
    if held:
        yield first, held, _Runs(held, docs[first:], depth)


def _least(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key once, with its smallest document."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]
    return keys[new], docs[new]


def _docs(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(_LAST).to_numpy()


def _deal(chunk: int, digits: int, first: np.ndarray, second: np.ndarray | None, docs: np.ndarray | None) -> pa.Table:
    """One row for each digit group with what a chunk has for it; ``first`` is sorted."""
    edges = np.searchsorted(first, (np.arange(1, digits, dtype=object) * (1 << 64) // digits).astype(np.uint64))
    edges = [0, *edges.tolist(), len(first)]
    rows = [
        (d, chunk, first[a:b].tobytes(), None if second is None else second[a:b].tobytes(), None if docs is None else _short(docs[a:b]).tobytes())
        for d, (a, b) in enumerate(zip(edges, edges[1:]))
        if b > a
    ]
    kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    columns = list(zip(*rows)) or [()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["digit", "chunk", "first", "second", "doc"])


#: A step that stands for itself only as a part of a longer one.
_WIDE = np.uint64(0xFFFFFFFF)


def _as_steps(digits: np.ndarray) -> np.ndarray:
    """Sorted first digits as the first one and the steps to the next ones, four bytes each; a step too long for that takes several."""
    upper = digits >> np.uint64(16)
    whole, rest = np.divmod(np.diff(upper), _WIDE)
    steps = np.full(len(rest) + int(whole.sum()), _WIDE, np.uint32)
    steps[np.cumsum(whole + np.uint64(1)).astype(np.int64) - 1] = rest
    return np.concatenate([upper[:1].view(np.uint32), steps])


def _from_steps(told: bytes) -> np.ndarray:
    """The first digits that ``_as_steps`` wrote."""
    steps = np.frombuffer(told, np.uint32, offset=8)
    upper = np.cumsum(np.concatenate([np.frombuffer(told, np.uint64, 1), steps]), dtype=np.uint64)
    return upper[np.append(True, steps != _WIDE)] << np.uint64(16)


def _join(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), kind)


def _short(docs: np.ndarray) -> np.ndarray:
    """Document ids in four bytes each, where they fit."""
    return docs.astype(np.uint32) if len(docs) and docs.min() >= 0 and docs.max() < 1 << 32 else docs


def _join_docs(docs: pa.ChunkedArray, digits: pa.ChunkedArray) -> np.ndarray:
    """The document ids beside some digits of eight bytes; a row's ids have four or eight."""
    parts = [
        np.frombuffer(d, np.int64 if len(d) == len(v) else np.uint32).astype(np.int64)
        for d, v in zip(docs.to_pylist(), digits.to_pylist())
        if d
    ]
    return np.concatenate([np.array([], np.int64), *parts])


def _tell(chunk: np.ndarray, kind: int, digits: np.ndarray, docs: np.ndarray | None = None, several: np.ndarray | None = None, form: Callable = np.asarray) -> pa.Table:
    """One row for each chunk with what it has to know; ``form`` is how its digits are written."""
    order = np.argsort(chunk, kind="stable")
    chunks, starts = np.unique(chunk[order], return_index=True)
    parts = list(zip(starts, [*starts[1:], len(chunk)]))

    def cut(values: np.ndarray | None, form: Callable = np.asarray) -> list[bytes | None]:
        return [None if values is None else form(values[order[a:b]]).tobytes() for a, b in parts]

    return pa.table(
        [
            pa.array(chunks, pa.int32()), pa.array([kind] * len(chunks), pa.int32()),
            pa.array(cut(digits, form), pa.binary()), pa.array(cut(docs, _short), pa.binary()), pa.array(cut(several), pa.binary()),
        ],
        ["chunk", "kind", "digits", "doc", "several"],
    )


def repeated_passages(docs: DataFrame, depth: int = 50, chunk_bytes: int = 8 << 20) -> DataFrame:
    """One row (doc_id, kept, spans) per document: its remaining bytes, and the removed ones as runs of start and end.

    A byte of the UTF-8 text is removed if it lies in a string of ``depth`` bytes that also starts in a document with a smaller id.
    Strings are judged on the input, and never cross documents. A null text is an empty one. Rows that repeat an id
    don't remove each other's text; rows without an id count as the last ones. Other columns are ignored.

    Strings are compared by 64-bit hashes. ``chunk_bytes`` is about the text that a task holds at a time.
    """
    if depth < MARK:
        raise ValueError(f"depth must be {MARK} or more")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = size // chunk_bytes + 1
    digits = chunks
    number = F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int")
    dealt = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").withColumn("chunk", number)

    def first_digits(table: pa.Table) -> pa.Table:
        found = [runs.first for _, _, runs in _batches(table["text"], _docs(table), depth)]
        dealt = _deal(table["chunk"][0].as_py(), digits, np.unique(np.concatenate(found) & _UPPER), None, None)
        steps = [_as_steps(np.frombuffer(v, np.uint64)).tobytes() for v in dealt["first"].to_pylist()]
        return dealt.set_column(2, "first", pa.array(steps, pa.binary()))

    def shared_digits(table: pa.Table) -> pa.Table:
        sent = [_from_steps(v) for v in table["first"].to_pylist()]
        first, chunk = np.concatenate(sent), np.repeat(table["chunk"].to_numpy(), [len(v) for v in sent])
        order = np.argsort(first, kind="stable")
        same = first[order[1:]] == first[order[:-1]]
        shared = order[np.append(same, False) | np.append(False, same)]
        return _tell(chunk[shared], 0, first[shared], form=_as_steps)

    def second_digits(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _deal(0, 1, np.array([], np.uint64), None, None)
        ids, parts = _docs(table), []
        batches = [(runs.first, runs.doc) for _, _, runs in _batches(table["text"], ids, depth)]
        first, doc = (np.concatenate(c) for c in zip(*batches))
        pairs = np.unique(np.rec.fromarrays([first & _UPPER, doc]))["f0"]
        shared = np.union1d(np.concatenate([np.array([], np.uint64), *map(_from_steps, told["digits"].to_pylist())]), pairs[1:][pairs[1:] == pairs[:-1]])
        for _, _, runs in _batches(table["text"], ids, depth):
            chosen = np.flatnonzero(np.isin(runs.first & _UPPER, shared))
            parts.append((runs.first[chosen], runs.seconds(chosen), runs.doc[chosen]))
        first, second, doc = (np.concatenate(c) for c in zip(*parts))
        order = np.lexsort((doc, second, first))
        first, second, doc = first[order], second[order], doc[order]
        new = np.concatenate([[True], (second[1:] != second[:-1]) | (first[1:] != first[:-1])])[: len(first)]
        return _deal(table["chunk"][0].as_py(), digits, first[new], second[new], doc[new])

    def repeated_runs(table: pa.Table) -> pa.Table:
        chunk = np.repeat(table["chunk"].to_numpy(), [len(v) // 8 for v in table["first"].to_pylist()])
        first, second, doc = _join(table["first"], np.uint64), _join(table["second"], np.uint64), _join_docs(table["doc"], table["first"])
        order = np.lexsort((doc, second, first))
        first, second, doc, chunk = first[order], second[order], doc[order], chunk[order]
        new_first = np.concatenate([[True], first[1:] != first[:-1]])
        new = new_first | np.concatenate([[True], second[1:] != second[:-1]])
        run, group = np.cumsum(new) - 1, np.cumsum(new_first) - 1
        several = (np.bincount(group[new]) > 1)[group]
        return _tell(chunk, 1, second, doc[new][run], several)

    def windows(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _deal(0, 1, np.array([], np.uint64), None, None)
        parts = [(np.array([], np.uint64), np.array([], np.int64))]
        parts += [_single(runs, state)[1:] for _, _, runs, state in _judged(table, told, depth)]
        found, doc = _least(*(np.concatenate(c) for c in zip(*parts)))
        return _deal(table["chunk"][0].as_py(), digits, found, None, doc)

    def repeated_windows(table: pa.Table) -> pa.Table:
        chunk = np.repeat(table["chunk"].to_numpy(), [len(v) // 8 for v in table["first"].to_pylist()])
        found, doc = _join(table["first"], np.uint64), _join_docs(table["doc"], table["first"])
        order = np.argsort(found, kind="stable")
        same = found[order[1:]] == found[order[:-1]]
        shared = order[np.append(same, False) | np.append(False, same)]
        keys, least = _least(found[shared], doc[shared])
        return _tell(chunk[shared], 2, found[shared], least[np.searchsorted(keys, found[shared])])

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        kept, spans = [], []
        if table.num_rows:
            judged = [(texts, runs, state, *_single(runs, state)) for _, texts, runs, state in _judged(table, told, depth)]
            known = told.filter(pa.array(told["kind"].to_numpy() == 2))
            found = np.concatenate([_join(known["digits"], np.uint64), *(j[4] for j in judged)])
            shared, least = _least(found, np.concatenate([_join_docs(known["doc"], known["digits"]), *(j[5] for j in judged)]))
            for texts, runs, state, at, found, doc in judged:
                hit = at[least[np.searchsorted(shared, found)] < doc]
                start = np.concatenate([runs.start[state == 1], hit])
                _cut(texts, start, np.concatenate([runs.end[state == 1] - 1, hit]) + depth, kept, spans)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        ids = table["doc_id"] if table.num_rows else pa.array([], pa.int64())
        return pa.table([ids, pa.array(kept, pa.binary()), pa.array(spans, span)], ["doc_id", "kept", "spans"])

    by_chunk = dealt.groupBy("chunk")
    shared = by_chunk.applyInArrow(first_digits, _SENT).groupBy("digit").applyInArrow(shared_digits, _TOLD)
    runs = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(second_digits, _SENT).groupBy("digit").applyInArrow(repeated_runs, _TOLD)
    single = by_chunk.cogroup(runs.groupBy("chunk")).applyInArrow(windows, _SENT).groupBy("digit").applyInArrow(repeated_windows, _TOLD)
    schema = "doc_id bigint, kept binary, spans array<struct<start:bigint,`end`:bigint>>"
    return by_chunk.cogroup(runs.union(single).groupBy("chunk")).applyInArrow(remove, schema)


def _judged(table: pa.Table, told: pa.Table, depth: int) -> Iterator[tuple[int, list[bytes], _Runs, np.ndarray]]:
    """The chunk's runs with 1 where an earlier document has the whole run, and 2 where it may have some of its windows."""
    known = told.filter(pa.array(told["kind"].to_numpy() == 1))
    second, doc, several = _join(known["digits"], np.uint64), _join_docs(known["doc"], known["digits"]), _join(known["several"], bool)
    order = np.argsort(second, kind="stable")
    second, doc, several = second[order], doc[order], several[order]
    for first, texts, runs in _batches(table["text"], _docs(table), depth):
        state = np.zeros(len(runs.start), np.int8)
        if len(second):
            own = runs.seconds(np.arange(len(runs.start)))
            place = np.minimum(np.searchsorted(second, own), len(second) - 1)
            hit = second[place] == own
            state[hit & several[place]] = 2
            state[hit & (doc[place] < runs.doc)] = 1
        yield first, texts, runs, state


def _single(runs: _Runs, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that have to be sorted one by one: start, hash and document."""
    chosen = np.flatnonzero(state == 2)
    at, found = runs.windows(chosen)
    return at, found, np.repeat(runs.doc[chosen], runs.end[chosen] - runs.start[chosen])


def _cut(texts: list[bytes], start: np.ndarray, end: np.ndarray, kept: list[bytes], spans: list[list[dict]]) -> None:
    """Take the covered bytes out of neighbouring texts; positions count from the first text on."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    at = 0
    for text in texts:
        a, b = np.searchsorted(start, [at, at + len(text)])
        merged: list[list[int]] = []
        for s, e in zip((start[a:b] - at).tolist(), (end[a:b] - at).tolist()):
            if merged and s <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], e)
            else:
                merged.append([s, e])
        edges = [0, *(x for span in merged for x in span), len(text)]
        kept.append(b"".join(text[x:y] for x, y in zip(edges[::2], edges[1::2])))
        spans.append([{"start": s, "end": e} for s, e in merged])
        at += len(text)
