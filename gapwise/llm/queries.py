"""Each operator over a whole table folder, with its production parameters and the digests of its result."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gapwise.llm import (
    byte_pairs, chat, decontaminate, html_text, line_dedup, packing, quality, secret_scan, simhash, suffix_dedup, toxicity, whitening,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary that documents are packed with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formatted conversations as digests of what can be read back from them: all turns, and the text under the loss."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                formatted = row["formatted"]
                turns = list(chat.read_turns(formatted))
                learnt = "".join(
                    chat.unescape(formatted[t["text_start"] : t["text_end"]]) for t in row["turns"] if t["in_loss"]
                )
                every = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((row["conv_id"], len(turns), _sha256(every), len(learnt), _sha256(learnt), len(formatted)))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
        "formatted_chars bigint"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    return chat.format_conversations(conversations).mapInArrow(digest, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint of four-word shingles, and its group within four differing bits."""
    groups = simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality measures, whether it fails the base rules, and whether the current policy keeps it."""
    ledger = quality.quality_ledger(_table(spark, sf_dir, "documents"))
    base = quality.passes("base")
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), (base & quality.passes("v1")).alias("kept"), "failures",
    )


def _held_out() -> Column:
    """Whether a document's labels are kept back for testing: one in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def learnt_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """The model that the labels of the documents not held out give."""
    labels = _table(spark, sf_dir, "labels").where(~_held_out())
    return toxicity.fit_toxicity(_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity score and the label it predicts."""
    model = learnt_toxicity(spark, sf_dir)
    docs = _table(spark, sf_dir, "documents")
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the known forms, and all spans as kind:start:end."""
    found = secret_scan.scan_secrets(_table(spark, sf_dir, "documents"))
    written = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id",
        *(
            F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ),
        F.sha2(F.expr(written.format("filter(spans, s -> s.kind != 'random')")), 256).alias("base_sha256"),
        F.expr(written.format("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words, those inside a run of ten words that a benchmark item shares, and a digest of those items."""
    found = decontaminate.contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page's main text and its length."""
    pages = _table(spark, sf_dir, "pages")
    found = html_text.extract_text(pages, html_text.fit_content_model(pages))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or within a tenth of its length."""
    return line_dedup.remove_repeated_lines(_table(spark, sf_dir, "documents").select("doc_id", "text"), chars_per_edit=10)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's bytes in strings of 50 that an earlier document holds, and a digest of the rest."""
    found = suffix_dedup.repeated_passages(_table(spark, sf_dir, "documents"), depth=50)
    removed = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's first 16 whitened components, a row each, with its distance from the mean and how good the fit is."""
    embeddings = _table(spark, sf_dir, "embeddings").select(
        "vec_id", whitening.on_grid(F.col("embedding"), steps=64, offset=1_000_000).alias("vector")
    ).where("vector is not null")
    distinct = whitening.distinct_vectors(embeddings)
    model = whitening.fit_whitening(distinct, components=16)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    sums = F.array(*(F.lit(total).cast("decimal(38,0)") for total in model.sums))
    squares = F.zip_with("vector", sums, lambda x, total: (x * F.lit(model.rows) - total).cast("decimal(19,0)"))
    deviation = F.aggregate(squares, F.lit(0).cast("decimal(38,0)"), lambda t, d: (t + d * d).cast("decimal(38,0)"))
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances))
    rows = whitening.whiten(embeddings, model).select(
        "vec_id", deviation.try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")
    )
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(whitening.identity_error(distinct, model)).alias("identity_error"),
    )


WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def ranks_file() -> str:
    """The byte-level vocabulary for many languages that documents are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of their ids and of the text read back from them."""
    encoded = byte_pairs.encode_texts(_table(spark, sf_dir, "documents"), ranks_file())
    return byte_pairs.decode_ids(encoded, ranks_file()).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
