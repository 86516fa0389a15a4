"""Benchmark decontamination with a positional inverted index of the corpus, as DataFrame operations alone.

Every benchmark item is cut into windows of consecutive words. The index lists, for the terms that some window is looked up
by, each document position (a posting), and is made anew in each run. A window is looked up by its rarest term: each posting, less the term's
offset in the window, is a place where the window would start. The window's other terms are then intersected at their
own offsets there, in the document's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from gapwise.llm.shared import broadcast_if_small

#: A word is a run of ASCII letters and digits and any other characters beyond ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """A text's words with A-Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())
    return F.filter(F.split(lowered, NO_WORD), lambda word: word != "")


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """Rows (item_id, terms): every run of ``window`` words of an item, or all its words if it has fewer; each run once."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    cut = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    return cut.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("words", at, window))).alias("terms")).distinct()


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows (term, n): how often each of ``terms`` occurs in the corpus, counted before the shuffle."""
    every = docs.select(F.explode(words(F.col("text"))).alias("term"))
    return every.join(broadcast_if_small(terms), "term").groupBy("term").agg(F.count("*").alias("n"))


def lookup_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (term, lookups): the windows that are looked up by a term, each with the term's offset in it.

    A window's term is the one that is rarest in the corpus; among equals, the first.
    """
    placed = windows.select("item_id", "terms", F.posexplode("terms").alias("at", "term"))
    counted = placed.join(term_counts(docs, placed.select("term").distinct()), "term", "left")
    rarest = counted.groupBy("item_id", "terms").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term")).alias("rarest")
    )
    # A window with a term that the corpus lacks can't occur.
    found = rarest.where("rarest.n > 0").select("rarest.term", "item_id", "rarest.at", "terms")
    return found.groupBy("term").agg(F.collect_list(F.struct("item_id", "at", "terms")).alias("lookups"))


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10, reach: int = 0) -> DataFrame:
    """Every occurrence of an item's window in a document: doc_id, item_id, first word (from 0), number of words.

    With ``reach`` over 0, proximity matches are listed instead: places where all terms of the window lie, in any order, at most
    ``reach`` words outside the window's own place around its rarest term.

    ``docs`` has doc_id and text, ``items`` item_id and text; null texts have no words, and other columns are ignored. Items
    that share a window each match. Rows that repeat an id list their matches together.
    """
    lookups = lookup_terms(docs, item_windows(items, window))
    postings = docs.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", "words", F.posexplode("words").alias("at", "term"))
    found = postings.join(broadcast_if_small(lookups), "term")
    starts = found.select("doc_id", "words", F.col("at").alias("posting"), F.explode("lookups").alias("w")).select(
        "doc_id", "words", (F.col("posting") - F.col("w.at")).alias("start"), "w.item_id", "w.terms"
    )
    size = F.size("terms")
    if reach:
        low = F.greatest(F.lit(0), F.col("start") - reach)
        near = F.slice("words", low + 1, F.col("start") + size + reach - low)
        matched = starts.where(F.size(F.array_except("terms", near)) == 0)
        return matched.select("doc_id", "item_id", low.alias("start"), F.size(near).alias("length"))
    matched = starts.where((F.col("start") >= 0) & (F.slice("words", F.greatest(F.lit(1), F.col("start") + 1), size) == F.col("terms")))
    return matched.select("doc_id", "item_id", "start", size.alias("length"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """One row per document id: n_words, n_hit (words inside a match) and item_ids (the items matched, sorted as strings).

    A null or empty text has no words and no match. Rows that repeat an id each get their row, with the matches of all.
    """
    matches = phrase_matches(docs, items, window)
    by_document = matches.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"),
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"),
    )
    ends = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("hit")),
        lambda z, s: F.struct(
            F.greatest(z["end"], s["start"] + s["length"]).alias("end"),
            (z["hit"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(z["end"], s["start"]))).alias("hit"),
        ),
    )
    counted = docs.select("doc_id", F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    return counted.join(by_document.select("doc_id", "item_ids", ends["hit"].alias("n_hit")), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )
