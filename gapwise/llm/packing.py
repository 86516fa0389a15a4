"""Harmonic packing: cut tokenised documents into pieces and fill fixed-length training sequences.

A sequence holds ``capacity`` tokens. A piece whose length lies just under ``capacity / k`` belongs to class
``k``, and a sequence of class ``k`` is full after exactly ``k`` pieces, so a bin needs no search. Documents are
first cut so that their pieces fall just under such a reciprocal length. Every task fills its own bins, so no
row moves between executors.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

# Two adjacent characters of Unicode white space, which byte-level tokenizers split by their own rule.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SPACES = re.compile(f"[{_SPACE}][{_SPACE}]")

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, `offset` bigint"
)


def _printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _encoder(path: str) -> Callable[[str], list[int]]:
    """The encoder of a tokenizer file; a special token's string in a text is ordinary text.

    A plain byte-level vocabulary whose ids follow the order of its merges is run by ``tiktoken``, which gives the
    same ids several times faster; any other file is run by ``tokenizers``.
    """
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    model, split = told["model"], told.get("pre_tokenizer") or {}
    vocab, merges = model.get("vocab"), model.get("merges") or []
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    plain = split == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if plain and model["type"] == "BPE" and not (told["normalizer"] or model["dropout"] or model["ignore_merges"]):
        merged = [vocab[a + b] for a, b in pairs]
        if merged == sorted(merged) and merged[0] >= 256:
            import tiktoken

            byte = _printable_bytes()
            special = {t["content"] for t in told["added_tokens"]}
            ranks = {bytes(byte[c] for c in token): rank for token, rank in vocab.items() if token not in special}
            return tiktoken.Encoding("file", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


# The split pattern that byte-level tokenizers use.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class CachedTokenizer:
    """Token ids of texts, remembering the ids of the first ``size`` different words.

    A byte-level tokenizer never joins a word with white space after it, so where no two white-space characters meet,
    a text's ids are those of its words, each with the one space or line feed before it.
    """

    def __init__(self, path: str, size: int = 300_000):
        self.encode_text = _encoder(path)
        self.size = size
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array("I", self.encode_text(text)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if _SPACES.search(text):
            return np.frombuffer(self._ids(text), np.uint32)
        first, *words = text.replace("\n", " \n").split(" ")
        known = self.known
        found = list(map(known.get, words))
        if None in found:
            for at, word in enumerate(words):
                if found[at] is None:
                    found[at] = known.get(word) or self._ids(word if word[:1] == "\n" else " " + word)
                    if len(known) < self.size:
                        known[word] = found[at]
        return np.frombuffer(self._ids(first) + b"".join(found), np.uint32)


@cache
def shared_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return CachedTokenizer(path)


def cut_lengths(total: int, capacity: int, slack: int) -> Iterator[tuple[int, int]]:
    """Cut ``total`` tokens into (class, length) pieces; a bin full of one class leaves at most ``slack`` empty."""
    for _ in range(total // capacity):
        yield 1, capacity
    rest = total % capacity
    while rest:
        fits = capacity // rest
        length = rest if capacity - fits * rest <= slack else capacity // (fits + 1)
        yield capacity // length, length
        rest -= length


class _Bins:
    """One open bin for each class; pieces are (doc_id, start, ids, doc_tokens)."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list] = {}

    def add(self, kind: int, piece: tuple) -> list[tuple]:
        held = self.open.setdefault(kind, [])
        held.append(piece)
        return self._close(self.open.pop(kind)) if len(held) == kind else []

    def rest(self) -> Iterator[tuple]:
        """The pieces of bins that stayed open, largest first into the fullest bin with room."""
        pieces = sorted((p for held in self.open.values() for p in held), key=lambda p: -len(p[2]))
        bins: list[list] = []
        for piece in pieces:
            room = [b for b in bins if b[0] >= len(piece[2])]
            best = min(room, key=lambda b: b[0], default=None)
            if best is None:
                bins.append(best := [self.capacity, []])
            best[0] -= len(piece[2])
            best[1].append(piece)
        for _, held in bins:
            yield from self._close(held)

    def _close(self, held: list[tuple]) -> list[tuple]:
        rows, offset = [], 0
        for doc_id, start, ids, doc_tokens in held:
            rows.append((doc_id, start, len(ids), ids.tobytes(), doc_tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1
        return rows


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    slack: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: the document, the piece's first token and length in it, the token ids as
    little-endian unsigned 32-bit integers, the document's token count with its end token, the sequence and the
    piece's offset in it. Each token lies in exactly one piece, and a sequence has no gaps.

    ``tokenizer_path`` must be readable on every executor. A null or empty text yields its end token alone; rows
    that repeat a document id are packed as documents of their own; other columns are ignored; no rows give no
    sequences.
    """
    slack = capacity // 50 if slack is None else slack

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        bins = _Bins(capacity, TaskContext.get().partitionId() << 32)
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4", copy=False)
                start = 0
                for kind, length in cut_lengths(len(ids), capacity, slack):
                    full = bins.add(kind, (doc_id, start, ids[start : start + length].copy(), len(ids)))
                    start += length
                    rows += full
                    held += capacity * bool(full)
                if held > 4_000_000:
                    yield _batch(rows)
                    rows, held = [], 0
        rows += bins.rest()
        if rows:
            yield _batch(rows)

    chosen = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(pack, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
