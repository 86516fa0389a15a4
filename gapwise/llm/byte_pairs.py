"""Byte-level BPE: texts to token ids and back, without replaying the merges of every text.

A sequence of tokens is the one that the merges give exactly if each two neighbours stand side by side when their own bytes
are merged. So a piece of text is read from the left: take the longest token that starts here and suits the token before it;
where none does, step back and shorten the last one. Which tokens start where comes from one pass of an Aho-Corasick
automaton, and whether two tokens suit each other is remembered. A position that led nowhere is never entered again, so the
work grows with a piece's length, however long it is.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

# The split pattern of the vocabularies that this module reads; each match is encoded on its own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for texts of ASCII characters alone; ``re`` splits these in less than half the time.
ASCII_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"""


class BytePairCodec:
    """Encodes and decodes by a file of ranks: a line for each token, with its bytes in base 64 and its rank, the id.

    ``remembered`` bounds the pieces whose ids are kept; any others are encoded each time they occur.
    """

    def __init__(self, path: str, split: str = SPLIT, remembered: int = 400_000):
        with open(path, "rb") as file:
            lines = (line.split() for line in file if line.strip())
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.bytes_of = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(split).findall
        self.ascii_pieces = re.compile(ASCII_SPLIT).findall if split == SPLIT else self.pieces
        self.known: dict[str, bytes] = {}
        self.remembered = remembered
        # The automaton reads text, so each byte stands for the character with its number.
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.shorter = {rank: self._longest_start(token) for token, rank in self.ranks.items()}
        self.suit = lru_cache(maxsize=300_000)(self._suit)

    def _longest_start(self, token: bytes) -> int | None:
        """The longest other token that this one starts with."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _suit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens leaves just these two."""
        pair = [self.bytes_of[left], self.bytes_of[right]]
        return self.merge(b"".join(pair)) == pair

    def merge(self, data: bytes) -> list[bytes]:
        """Join neighbours, the lowest rank first, until none can be joined."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            at = joined.index(min(joined))
            if joined[at] == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest, size = [0] * len(piece), self.bytes_of
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - len(size[token])] = token  # a start's matches come in order of length
        tokens: list[int] = []
        at, following, leads_nowhere = 0, longest[0], bytearray(len(piece) + 1)
        while at < len(piece):
            while following is not None:
                end = at + len(size[following])
                if not leads_nowhere[end] and (not tokens or self.suit(tokens[-1], following)):
                    break
                following = self.shorter[following]
            if following is None:
                leads_nowhere[at] = 1
                last = tokens.pop()
                at, following = at - len(size[last]), self.shorter[last]
            else:
                tokens.append(following)
                at, following = end, longest[end] if end < len(piece) else None
        return tokens

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, as unsigned 32-bit integers."""
        pieces, known = (self.ascii_pieces if text.isascii() else self.pieces)(text), self.known
        found = list(map(known.get, pieces))
        if None in found:
            for at, piece in enumerate(pieces):
                if found[at] is None:
                    found[at] = known.get(piece) or array("I", self.encode_piece(piece.encode())).tobytes()
                    if len(known) < self.remembered and len(piece) < 100:
                        known[piece] = found[at]
        return np.frombuffer(b"".join(found), np.uint32)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))

    @cached_property
    def tokens(self) -> pa.Array:
        """The bytes of every token, each at the place that its id names."""
        return pa.array(map(self.bytes_of.get, range(max(self.bytes_of) + 1)), pa.large_binary())

    def decode_all(self, ids: pa.ListArray) -> Iterator[bytes]:
        """What ``decode`` gives for each of some lists; a null gives no bytes."""
        for own in ids:
            if not own.is_valid or not len(own):
                yield b""
                continue
            found = self.tokens.take(own.values)
            if found.null_count:
                raise KeyError("an id that the vocabulary doesn't have")
            # The tokens' bytes lie side by side, so together they are the text.
            yield found.buffers()[2].to_pybytes()


@cache
def shared_codec(path: str) -> BytePairCodec:
    """One codec for all tasks that a Python worker runs."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids): every text as the ids of its tokens.

    ``ranks_path`` must be readable on every executor. A null or empty text has no ids; rows with a repeated or null document
    id are encoded as they are; other columns are ignored; no rows give none. Special tokens aren't known: their strings are
    ordinary text. Letters, digits and white space are told apart by the Unicode version of the ``regex`` module.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(ranks_path)
        for batch in batches:
            found = [codec.encode(text.as_py() or "") for text in batch.column(1)]
            ends = np.cumsum([0, *map(len, found)])
            ids = pa.array(np.concatenate([*found, np.empty(0, np.uint32)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)], ["doc_id", "ids"])

    chosen = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    return chosen.mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids, decoded): the bytes that each row's ids stand for; null or no ids give no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_codec(ranks_path)
        for batch in batches:
            texts = pa.array(codec.decode_all(batch.column(1)), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, decoded binary")
