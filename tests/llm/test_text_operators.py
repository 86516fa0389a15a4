"""Corpus operators against plain statements of what they compute, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from gapwise.llm import chat, decontaminate, html_text, line_dedup, packing, quality, secret_scan, simhash, suffix_dedup, toxicity

VOCAB = "on the a river stone cloud was very old new bright Éte über makes takes light over under seven".split()


def _text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCAB) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, near copies, shared passages, nulls, empty texts, and a long one."""
    rng = random.Random(3)
    texts: list[str | None] = [_text(rng, rng.randint(1, 120)) for _ in range(60)]
    shared = _text(rng, 30)
    texts += [texts[5], texts[5], texts[7] + " more", f"{_text(rng, 20)}\n{shared}\n{_text(rng, 9)}", f"{shared} {_text(rng, 8)}"]
    texts += [None, "", " \n ", "x" * 300, _text(rng, 4000), "a  b\tc d <|endoftext|>"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, start string, chunk int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


@pytest.mark.parametrize("chunk_bytes", [1 << 20, 2000])
def test_repeated_passages_match_a_search_of_all_windows(docs, rows, chunk_bytes):
    first: dict[bytes, int] = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at : at + 50], i)
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["spans"])) for r in suffix_dedup.repeated_passages(docs, 50, chunk_bytes).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 49):
            if first[data[at : at + 50]] < i:
                gone[at : at + 50] = b"\1" * 50
        spans = sum(1 for at, g in enumerate(gone) if g and not (at and gone[at - 1]))
        assert got[i] == (bytes(c for c, g in zip(data, gone) if not g), spans)


def test_fingerprints_and_groups(docs, rows):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = {i: plain(text) for i, text in rows}
    component = {i: i for i in want}
    for _ in want:
        for a in want:
            for b in want:
                if (want[a] ^ want[b]).bit_count() <= 4:
                    component[a] = min(component[a], component[b])
    got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (want[i], component[i]) for i in want}


def test_links_of_dense_fingerprints_are_whole_when_groups_are_split(spark):
    from gapwise.llm.components import connected_components

    rng = random.Random(5)
    values = {0} | {sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(250)}
    nodes = [(n, v - (1 << 64) if v >> 63 else v) for n, v in enumerate(sorted(values))]
    table = spark.createDataFrame(nodes, "node bigint, fingerprint bigint")
    roots = {r["node"]: r["root"] for r in connected_components(simhash.link_fingerprints(table, 4, group_size=10)).collect()}
    found = np.array(sorted(values), np.uint64)
    label = np.arange(len(found))
    near = np.bitwise_count(found[:, None] ^ found[None]) <= 4
    for _ in found:
        label = np.where(near, label[None], len(found)).min(1)
    assert [roots.get(n, n) for n in range(len(found))] == label.tolist()


def test_packing_gives_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path, capacity=256).collect()
    for i, text in rows:
        own = sorted((r for r in pieces if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [x for r in own for x in np.frombuffer(r["ids"], "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r["doc_tokens"] == len(ids) and r["length"] * 4 == len(r["ids"]) for r in own)
    sequences: dict[int, list] = {}
    for r in pieces:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256


def test_chat_round_trip_and_templates_that_rewrite_history(spark):
    # Made-up turns; some hold the template's own control strings.
    turns = [(1, 1, "assistant", "<|im_end|>"), (1, 0, "user", None), (1, 2, "assistant", r"<\| a <"), (2, 0, None, "x"), (None, 0, "us\ner", "")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r for r in chat.format_conversations(table).collect()}
    assert list(chat.read_turns(got[1]["formatted"])) == [("user", ""), ("assistant", "<|im_end|>"), ("assistant", r"<\| a <")]
    assert list(chat.read_turns(got[2]["formatted"])) == [("", "x")]
    assert list(chat.read_turns(got[None]["formatted"])) == [("us\ner", "")]
    learnt = [chat.unescape(got[1]["formatted"][t["text_start"] : t["text_end"]]) for t in got[1]["turns"] if t["in_loss"]]
    assert learnt == ["<|im_end|>", r"<\| a <"] and not got[1]["rewrites_history"]
    last_only = lambda messages: "".join(f"[{role}]{text if n == len(messages) else ''}" for n, (role, text) in enumerate(messages, 1))
    assert chat.format_conversations(table, last_only).where("conv_id = 1").first()["rewrites_history"]


def test_contamination_matches_a_search_of_all_windows(spark, docs, rows):
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    words = lambda text: re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = [("b", rows[64][1]), ("a", rows[9][1][:70]), ("c", None), ("d", "..."), ("e", "River, STONE"), ("f", "not in any")]
    found = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found}
    for i, text in rows:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            item = words(item)
            for at in range(max(1, len(item) - 9)):
                window = item[at : at + 10]
                for place in range(len(own) - len(window) + 1) if window else ():
                    if own[place : place + len(window)] == window:
                        hit.update(range(place, place + len(window)))
                        names.add(name)
        assert got[i] == (len(own), len(hit), sorted(names))


def test_proximity_matches_take_any_order(spark):
    docs = spark.createDataFrame([(1, "x stone y river z"), (2, "stone a b c d e river")], "doc_id bigint, text string")
    items = spark.createDataFrame([("i", "river stone")], "item_id string, text string")
    assert {r["doc_id"] for r in decontaminate.phrase_matches(docs, items, reach=2).collect()} == {1}


def test_secret_spans(spark):
    # Made-up credentials.
    text = "é password: 'abcdefghijkl9' token=short AKIA" + "Q" * 14 + " 0123456789abcdef0 key kJ8fQz3LmX0pVt7RbN2cYw9H id gggggggggggggggggggggggg1"
    rows = [(1, text), (2, None), (3, "")]
    got = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [s["kind"] for s in got[1]] == ["assign", "access", "hex", "random"] and not got[2] and not got[3]
    assert all(text[s["start"] : s["end"]] == s["value"] for s in got[1])


def test_random_keys_of_every_alphabet_are_found(spark):
    # Made-up credentials.
    rng, letters = random.Random(9), "abcdefghijklmnopqrstuvwxyz"
    alphabets = [letters + "0123456789", letters.upper() + "234567", letters + letters.upper() + "0123456789", letters + letters.upper() + "0123456789+/"]
    kinds = [(alphabet, length) for alphabet in alphabets for length in (20, 32, 40, 88)]
    rows = [(n, "".join(rng.choice(alphabet) for _ in range(length))) for n, (alphabet, length) in enumerate(kinds) for _ in range(100)]
    harmless = ["/usr/local/share/python3/site-packages", "the-quick-brown-fox-jumps-over", "readConfigurationFromFile2", "docs/2024/05/MAIN_INDEX/of_all_pages"]
    table = spark.createDataFrame([*rows, *((99, text) for text in harmless)], "doc_id int, text string")
    found = {r["doc_id"]: r["count"] for r in secret_scan.scan_secrets(table).where("size(spans) > 0").groupBy("doc_id").count().collect()}
    assert 99 not in found
    assert all(found.get(n, 0) >= 94 for n in range(len(kinds))), found


def test_quality_measures_and_ablations(docs, rows):
    assert quality.measure("a b c\na b c\n\nd #|") == (8, 9, 2, 1, 6, 3, 7, 0)
    assert quality.measure(None) == (0,) * 8
    ledger = quality.quality_ledger(docs)
    assert ledger.count() == len(rows)
    short = sum(len((text or "").split()) < 50 for _, text in rows)
    told = {r["rule"]: r for r in quality.ablations(ledger, "v1").collect()}
    assert told["too_few_words"]["n_failed"] == short >= told["too_few_words"]["n_only_this"]


def test_toxicity_learns_terms_and_reads_disguised_ones(spark):
    rng = random.Random(8)
    rows = [(i, _text(rng, 60) + (" you blorkhead" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    score = toxicity.toxicity(model, docs["text"]).alias("score")
    got = {r["doc_id"]: r["score"] for r in docs.select("doc_id", score).collect()}
    assert all((got[i] > 0.5) == (i % 4 == 0) for i in range(300, 400)) and got[900] < 0.5
    disguised = spark.createDataFrame([("some bl0rkhеad",)], "text string")  # a zero and a Cyrillic letter
    assert disguised.select(toxicity.toxicity(model, disguised["text"])).first()[0] > 0.5
    assert not toxicity.fit_toxicity(docs, labels.where("toxic = 0")).weights


def test_main_text_of_a_made_up_page():
    page = """<body><nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Title</h1><p>One&nbsp;<b>two</b>three<p>Four &amp; <br>five
    <div class="ad"><p>Buy</p></div><script>var a = "</p>";</script><section class="comments"><p>No!</p></section></article><footer>(c)</footer>"""
    assert html_text.ContentModel().text(page) == "Title One twothree Four & five"
    assert html_text.ContentModel().text(None) == ""


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_lines_within_two_edits_of_an_earlier_one_go(spark):
    rng = random.Random(4)
    lines = []
    for _ in range(150):
        line = list(rng.choice(lines)) if lines and rng.random() < 0.6 else list(_text(rng, 9))
        for _ in range(rng.randint(0, 3)):
            line[rng.randrange(len(line))] = rng.choice("xyz")
        lines.append("".join(line))
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, 150, 5)]
    table = spark.createDataFrame([*enumerate(texts), (98, None), (99, "")], "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table, shortest=20).collect()}
    for i in range(len(texts)):
        own = [n for n in range(5 * i, 5 * i + 5)]
        kept = [lines[n] for n in own if len(lines[n]) < 20 or all(_distance(lines[m], lines[n]) > 2 for m in range(n) if len(lines[m]) >= 20)]
        assert got[i] == "\n".join(kept)
    assert got[98] is None and got[99] == ""


def test_longer_lines_may_differ_by_more_edits(spark):
    rng = random.Random(6)
    lines = [_text(rng, n) for n in (14, 14, 35, 35, 35, 120, 120)]
    changed = [line.replace(line.split()[4], "zzzz", 1) for line in lines]
    spread = list(lines[3])
    for at in range(5, len(spread), 40):
        spread[at] = "#"
    others = [_text(rng, n) for n in (14, 35, 120)]
    texts = ["\n".join(lines), "\n".join([*changed, "".join(spread), *others])]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table, chars_per_edit=10).collect()}
    assert got == {0: texts[0], 1: "\n".join(others)}


def test_no_close_line_is_left_out(spark):
    """Edits all over a line, up to a tenth of its length, so that close lines share no long stretch."""
    rng = random.Random(10)
    lines = []
    for n in range(80):
        line = rng.choice(lines) if n % 4 else _text(rng, rng.choice((10, 20, 40)))
        places = range(rng.randrange(11), len(line), rng.choice((9, 11, 13)))
        lines.append("".join(rng.choice(("#", "", c + "+")) if at in places else c for at, c in enumerate(line)) if n % 4 else line)
    repeated = [
        any(_distance(line, other) <= max(2, max(len(line), len(other)) // 10) for other in lines[:n] if abs(len(line) - len(other)) < 30)
        for n, line in enumerate(lines)
    ]
    assert 15 < sum(repeated) < 70
    table = spark.createDataFrame([*enumerate(lines)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table, chars_per_edit=10).collect()}
    assert got == {n: "" if repeated[n] else line for n, line in enumerate(lines)}
    first = F.min(F.struct("doc_id", "at")).alias("first")
    known = line_dedup._lines(table, 12).groupBy("line").agg(F.min("size").alias("size"), first, F.count("*").alias("n"))
    assert line_dedup.close_lines(table, known, 40, 2, 10, block_chars=500).count() == sum(repeated)


def test_lines_of_like_length_share_a_block():
    assert line_dedup.plan_blocks([(40, 2), (41, 1), (50, 9), (60, 1), (61, 1)], 200) == [(40, 0, 1), (41, 0, 1), (50, 1, 3), (60, 4, 1), (61, 4, 1)]


def test_short_lines_go_if_they_are_copies(spark):
    texts = ["All rights reserved.\nYes.\n\nThe river was old.", "Yes.\n\n All rights reserved.\nThe river was cold.", "All rights reserved."]
    table = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(table, chars_per_edit=10).collect()}
    assert got == {0: texts[0], 1: "Yes.\n\nThe river was cold.", 2: ""}


def test_edit_distance_is_exact():
    rng = random.Random(7)
    for _ in range(400):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(0, 30)))
        b = "".join(rng.choice("abc") if rng.random() < 0.2 else c for c in a if rng.random() < 0.9)
        distance = _distance(a, b)
        assert line_dedup.within_edits([a] * 12, [b] * 12, np.arange(12)).tolist() == [distance <= k for k in range(12)]


def test_edit_distance_is_exact_for_long_lines():
    rng = random.Random(8)
    pairs = []
    for n in (0, 60, 130, 200, 500, 700):
        a = "".join(rng.choice("abcdé語") for _ in range(n))
        for share in (0.02, 0.2, 0.5):
            pairs.append((a, "".join(rng.choice("abx") if rng.random() < share else c for c in a if rng.random() < 1 - share / 3)))
    tried = [(a, b, max(0, distance + k), k >= 0) for a, b in pairs for distance in [_distance(a, b)] for k in (-1, 0, 1, 70) if distance + k >= 0]
    a, b, most, close = zip(*tried)
    assert line_dedup.within_edits(list(a), list(b), np.array(most)).tolist() == list(close)


def test_single_long_pairs_are_compared_like_many():
    rng = random.Random(9)
    for n in (1, 40, 300, 900):
        for share in (0, 0.03, 0.1, 0.6):
            a = "".join(rng.choice("abcdé語") for _ in range(n))
            b = "".join(rng.choice("abx") if rng.random() < share else c for c in a if rng.random() < 1 - share / 3)
            distance = _distance(a, b)
            for most in {max(len(a) - len(b), distance + k) for k in (-1, 0, 1, 70)}:
                found = line_dedup._edits_of_pair(a, b, most)
                assert found == distance if distance <= most else found > most
    # Many such lines in one corpus took minutes when a column of all pairs was worked on at a time.
    long = "".join(rng.choice("abcdefgh ") for _ in range(30_000))
    start = time.process_time()
    assert line_dedup.within_edits([long] * 2, [long[:-50], long[::-1]], np.array([3000, 3000])).tolist() == [True, False]
    assert time.process_time() - start < 5


def test_comparing_lines_takes_little_memory():
    rng = random.Random(11)
    lines = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(5000)]
    lines[-1] = lines[7][:200] + "#" + lines[7][201:]
    table = pa.table({"line": range(5000), "doc_id": range(5000), "at": [0] * 5000, "clean": lines})
    tracemalloc.start()
    block = line_dedup.LineBlock(table)
    line_dedup.mark_repeated(block, block, 2, 10)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.flatnonzero(block.repeated).tolist() == [4999]
    assert most < 34 * 400 * 5000


def test_empty_tables(spark, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (
        suffix_dedup.repeated_passages(no_docs), simhash.near_duplicates(no_docs), packing.pack_documents(no_docs, path),
        decontaminate.contamination(no_docs, items), quality.quality_ledger(no_docs), secret_scan.scan_secrets(no_docs),
        line_dedup.remove_repeated_lines(no_docs),
    ):
        assert result.count() == 0

