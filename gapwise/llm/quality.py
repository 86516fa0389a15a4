"""Quality rules as a ledger: every rule is evaluated once, and each document keeps its failures as bits.

Policies are sets of rules. They read the bits, so a new policy, or the effect of leaving a rule out, needs no text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
)

#: The bit of a rule is its place in this list; add new rules at the end. A rule holds for documents that fail it.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 5 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "n_letters >= 50 and 10 * n_capitals > 5 * n_letters",
}

#: Versioned policies: the rules that a kept document has to pass.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(RULES),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The numbers in ``MEASURES``; words are runs of anything but ASCII white space."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, b" \t\n\v\f\r"))
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    lower, upper = text.lower(), text.upper()
    letters = sum(map(str.__ne__, lower, upper)) if len(lower) == len(upper) == len(text) else _cased(text)
    capitals = sum(map(str.__ne__, lower, text)) if len(lower) == len(text) else sum(map(str.isupper, text))
    return (
        len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), _repeated(words), len(lines), letters, capitals,
    )


def _cased(text: str) -> int:
    return sum(c.isupper() or c.islower() for c in text)


def _repeated(words: list[bytes]) -> int:
    """How many words lie in a three-word window that occurs twice or more."""
    if len(words) < 4:
        return 0
    place: dict[bytes, int] = {}
    ids = np.array([place.setdefault(word, len(place)) for word in words], np.int64)
    pairs = ids[:-1] * len(place) + ids[1:]
    if len(place) >= 1 << 20:
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(place) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    twice = np.concatenate([order[1:][same], order[:-1][same]])
    hit = np.zeros(len(words), bool)
    for offset in range(3):
        hit[twice + offset] = True
    return int(hit.sum())


def quality_ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its id, the measures, and ``failures``, the bits of the rules it fails.

    A null or empty text measures zero throughout, so it fails the rule on few words. Rows that repeat an id each get
    their row. Other columns are ignored.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([measure(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", *MEASURES])

    schema = "doc_id bigint, " + ", ".join(f"{name} bigint" for name in MEASURES)
    measured = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(compute, schema)
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("bigint"))


def policy_bits(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many fail nothing else and would come back without it."""
    names, mask = list(RULES), policy_bits(policy)
    counts = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count("*").alias("documents"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).alias("bit")) for r in POLICIES[policy])))
    each = counts.select("failed", "documents", rules.alias("r")).select("failed", "documents", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("documents")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("documents")).otherwise(0)).alias("n_only_this"),
    )
