"""Toxicity scores from a weighted lexicon, learned from labelled documents and matched by Aho-Corasick.

Texts are folded first: lower case, letters that look alike, and digits that stand for letters become plain letters. A term
is a word or the beginning of one. What matches is weighted, normalised by the text's length, and turned into a probability.
Exception phrases hold a term but are harmless; a term inside one doesn't count.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Cyrillic, Greek and other letters by the Latin letter that they look like.
HOMOGLYPHS = {
    "a": "аαɑ", "b": "ЬВβ", "c": "сϲ", "d": "ԁ", "e": "еεє", "g": "ɡ", "h": "һн", "i": "іιıї", "j": "јϳ", "k": "кκ", "l": "ӏ",
    "m": "м", "n": "ո", "o": "оοσ", "p": "рρ", "r": "г", "s": "ѕ", "t": "тτ", "u": "υ", "v": "ѵν", "w": "ԝω", "x": "хχ", "y": "уγ", "z": "ᴢ",
}
#: Digits and signs by the letter that they are written for, next to other letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_ALIKE = {ord(c): latin for latin, others in HOMOGLYPHS.items() for c in others}
_INSIDE = re.compile(r"[013457@$](?=[^\W\d_])|(?<=[^\W\d_])[013457@](?=[^\W\d_]|\b)")
_APART = re.compile(r"[\W\d_]+")


def fold(text: str | None) -> str:
    """The folded words of a text, each between two spaces, so that neighbours don't share one."""
    text = (text or "").lower().translate(_ALIKE)
    text = _INSIDE.sub(lambda m: SUBSTITUTES[m[0]], text)
    return f" {_APART.sub('  ', text)} "


@dataclass
class ToxicityModel:
    """Terms (a space, then a word's beginning; with a space after it, the whole word), exceptions, and the scale."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    scale: tuple[float, float, float] = (-4.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in [*self.weights.items(), *((phrase, 0.0) for phrase in self.exceptions)]:
            found.add_word(term, weight)
        found.make_automaton()
        return found


def _features(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """The logarithm of the weight found, in total and per hundred words."""
    folded = fold(text)
    total = sum(weight for _, weight in automaton.iter_long(folded)) if len(automaton) else 0.0
    return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") / 2))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability, from 0 to 1, that a text is toxic; null and empty texts hold no term."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, (base, total, rate) = model.automaton(), model.scale
        for texts in batches:
            found = np.array([_features(automaton, t) for t in texts], float).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-(base + found @ [total, rate]))))

    return score(text)


def _terms(text: str | None) -> set[str]:
    """Every word, and every beginning of three to twelve letters."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {" " + w[:n] for w in words for n in range(3, min(12, len(w)) + 1)}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_size: int = 4000, evidence: float = 12.0, exceptions: tuple[str, ...] = ()
) -> ToxicityModel:
    """Learn terms, weights and scale from labelled documents: ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).

    The sample holds at most ``sample_size`` toxic documents and three times as many others, chosen by a hash of their
    ids. A term is a candidate if its counts tell more than ``evidence`` nats about the label. Of the candidates, those stay
    that find toxic documents which no term before them has found. ``exceptions`` are phrases to leave out, beside
    those that the sample's clean documents show. Without labels of both kinds the lexicon is empty.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = marked.where("toxic = 1").orderBy(order).limit(sample_size).union(
        marked.where("toxic = 0").orderBy(order).limit(3 * sample_size)
    )
    # The broadcast side has four times sample_size rows at most.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text").checkpoint()
    size = dict.fromkeys((0, 1), 0) | {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if not (size[0] and size[1]):
        return ToxicityModel()
    least = evidence / math.log((size[0] + size[1]) / size[1])
    toxic = _document_counts(sample.where("toxic = 1"), None).where(F.col("n") >= least)
    toxic_counts = dict(toxic.collect())
    clean_counts = dict(_document_counts(sample.where("toxic = 0"), frozenset(toxic_counts)).collect())
    weights = {}
    for term, hits in toxic_counts.items():
        others = clean_counts.get(term, 0)
        share = (hits + others) / (size[0] + size[1])
        weight = math.log((hits + 0.5) / (size[1] + 1)) - math.log((others + 0.5) / (size[0] + 1))
        if weight > math.log(10) and hits * math.log(hits / size[1] / share) > evidence:
            weights[term] = weight
    found = _matches(sample, frozenset(weights)).collect()
    chosen_terms = _cover([set(r["terms"]) for r in found if r["toxic"]], weights, toxic_counts, least)
    model = ToxicityModel({t: weights[t] for t in chosen_terms}, tuple(" " + "  ".join(p.split()) + " " for p in map(fold, exceptions)))
    model.exceptions += _harmless_phrases(found, set(chosen_terms))
    model.scale = _fit_scale(sample, model)
    return model


def _document_counts(sample: DataFrame, among: frozenset[str] | None) -> DataFrame:
    """Rows (term, n): in how many documents a term occurs, counted in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                terms = _terms(text.as_py())
                counts.update(terms if among is None else terms & among)
        yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["term", "n"])

    return sample.select("text").mapInArrow(count, "term string, n bigint").groupBy("term").agg(F.sum("n").alias("n"))


def _matches(sample: DataFrame, terms: frozenset[str]) -> DataFrame:
    """For each sampled document with a term: its label, its terms, and each term's word with the word before or after it."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = fold(text.as_py()).split()
                own, phrases = set(), set()
                for at, word in enumerate(words):
                    if hits := _terms(word) & terms:
                        own |= hits
                        near = {" ".join(words[max(0, at - 1) : at + 1]), " ".join(words[at : at + 2])} - {word}
                        phrases |= {f"{term}\t{phrase}" for term in hits for phrase in near}
                if own:
                    rows.append({"toxic": toxic, "terms": list(own), "phrases": list(phrases)})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema({"toxic": pa.int32(), "terms": pa.list_(pa.string()), "phrases": pa.list_(pa.string())})
    return sample.mapInArrow(match, "toxic int, terms array<string>, phrases array<string>")


def _cover(documents: list[set[str]], weights: dict[str, float], counts: dict[str, int], least: float) -> list[str]:
    """The terms that find the most toxic documents not found before, with their weight, and other very telling ones.

    A term that finds fewer than ``least`` new documents stays only if ten times as many hold it. Among equals, the
    longer beginning is taken, but none that only adds a word's end; no chosen term begins another.
    """
    held: dict[str, set[int]] = defaultdict(set)
    for number, terms in enumerate(documents):
        for term in terms:
            held[term].add(number)
    chosen = []
    while held:
        best = max(held, key=lambda t: (len(held[t]) * weights[t], counts[t] * weights[t], t[-1] != " ", len(t), t))
        new = held.pop(best)
        if len(new) < least and counts[best] < 10 * least:
            if not new:
                held = {t: docs for t, docs in held.items() if counts[t] >= 10 * least}
            continue
        chosen.append(best)
        held = {t: docs - new for t, docs in held.items() if not (t.startswith(best) or best.startswith(t.rstrip()))}
    return chosen


def _harmless_phrases(found: list, terms: set[str], least: int = 5) -> tuple[str, ...]:
    """Two-word phrases around a chosen term that ``least`` clean documents hold and no toxic one."""
    clean: Counter[str] = Counter()
    toxic: set[str] = set()
    for row in found:
        phrases = {p.partition("\t")[2] for p in row["phrases"] if p.partition("\t")[0] in terms}
        toxic.update(phrases) if row["toxic"] else clean.update(phrases)
    return tuple(sorted(f" {p.replace(' ', '  ')} " for p, n in clean.items() if n >= least and p not in toxic))


def _fit_scale(sample: DataFrame, model: ToxicityModel) -> tuple[float, float, float]:
    """Logistic regression of the label on the two features, by Newton's method with a small penalty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            rows = np.array([_features(automaton, t.as_py()) for t in batch.column(1)], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["toxic", "total", "rate"])

    rows = np.array(sample.mapInArrow(measure, "toxic int, total double, rate double").collect(), float)
    label, given, fit = rows[:, 0], np.column_stack([np.ones(len(rows)), rows[:, 1:]]), np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(given @ fit, -30, 30)))
        slope = given.T @ (label - chance) - 0.1 * fit
        fit += np.linalg.solve((given * (chance * (1 - chance))[:, None]).T @ given + 0.1 * np.eye(3), slope)
    return tuple(fit.tolist())
