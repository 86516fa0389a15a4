"""Encoding against the library that the vocabulary was made for, and decoding as a round trip."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies as st

from gapwise.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(ranks_path):
    return byte_pairs.BytePairCodec(ranks_path)


@pytest.fixture(scope="module")
def expected(codec):
    return tiktoken.Encoding("expected", pat_str=byte_pairs.SPLIT, mergeable_ranks=codec.ranks, special_tokens={}).encode_ordinary


@settings(max_examples=400, deadline=None)
@given(text=st.text(alphabet="abeinorst éüß漢字かな한국жд019 \n\t.!?'-<|>", max_size=60))
def test_ids_are_those_of_the_merges(codec, expected, text):
    ids = codec.encode(text).tolist()
    assert ids == expected(text)
    assert codec.decode(ids) == text.encode()


def test_long_pieces_take_time_with_their_length(codec, expected):
    letters = "".join(random.Random(1).choices("abcdefgh", k=20_000))
    for text in (letters, "ab" * 10_000, " " * 20_000, "é" * 20_000):
        assert codec.encode(text).tolist() == expected(text)
    assert codec.decode(codec.encode(letters * 50).tolist()) == (letters * 50).encode()


def test_texts_of_ascii_alone_are_split_like_any_other(codec):
    rng = random.Random(5)
    every = "".join(map(chr, range(128)))
    for _ in range(3000):
        text = "".join(rng.choices(every if rng.random() < 0.5 else "a1'stvrelmd_ \t\n\x1c\x1f", k=rng.randint(0, 40)))
        assert codec.ascii_pieces(text) == codec.pieces(text)


def test_lists_of_ids_are_decoded_like_single_ones(codec):
    texts = ["one two", "", "é漢字", "x" * 1000]
    ids = [codec.encode(text).tolist() for text in texts]
    assert list(codec.decode_all(pa.array([*ids, None], pa.list_(pa.int32())).slice(1))) == [*(text.encode() for text in texts[1:]), b""]
    with pytest.raises(LookupError):
        list(codec.decode_all(pa.array([[1, 2_000_000]], pa.list_(pa.int32()))))


def test_a_small_vocabulary_where_the_longest_token_is_wrong(tmp_path):
    """With ab before bc before abc, the merges of 'abcd' never reach cd, though a reading from the left may try it."""
    import base64

    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"bc", b"cd", b"abc", b"bcd"]
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    codec = byte_pairs.BytePairCodec(str(path))
    expected = tiktoken.Encoding("small", pat_str=byte_pairs.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    rng = random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
        assert codec.encode(text).tolist() == expected.encode_ordinary(text)


def test_tables_with_nulls_copies_and_other_columns(spark, ranks_path, expected):
    texts = [(1, "one two"), (1, "one two"), (None, "three"), (2, None), (3, ""), (4, "x" * 100_000), (5, "<|endoftext|>")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts], "doc_id bigint, text string, ids string")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks_path), ranks_path).collect()
    got = sorted(((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in rows), key=repr)
    assert got == sorted(((i, expected(t or ""), (t or "").encode()) for i, t in texts), key=repr)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs.limit(0), ranks_path), ranks_path).count() == 0
