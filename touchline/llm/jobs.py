"""The corpus operators applied to whole tables.

Every function takes the session and a tables folder that holds
``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet. Tokenizer
files come from the folder named by the ``TOKENIZER_DIR`` setting of the
environment.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    decontamination,
    importance,
    language_model,
    line_dedup,
    packing,
    quality_rules,
    secret_scan,
    simhash,
    substring_dedup,
    target_sampling,
    token_counts,
    url_filter,
)
from touchline.llm.url_filter import ALLOW, BLOCK, Entry
from touchline.sources.store import stable
from touchline.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096

URL_ENTRIES = [
    Entry(ALLOW, "com", "/"),
    Entry(BLOCK, "example.com", "/en/"),
    Entry(ALLOW, "www.example.com", "/en/"),
    Entry(BLOCK, "net", "/es/"),
    Entry(BLOCK, "net", "/fr/"),
]


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer_json() -> str:
    with open(tokenizer_file(WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, whether it fails the rules itself, and whether it is kept."""
    rows = stable(quality_rules.measured(_documents(spark, tables_dir), ["doc_id"]))
    return quality_rules.judged(rows, quality_rules.host_verdicts(rows)).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence."""
    ranks = token_counts.load_ranks(tokenizer_file(PIECE_MODEL))
    counts = token_counts.token_counts(_documents(spark, tables_dir), ranks, SEQUENCE_TOKENS)
    return counts.select("document.doc_id", "n_bytes", "n_tokens", "over_limit")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that repeat earlier text."""
    cleaned = line_dedup.without_repeats(_documents(spark, tables_dir))
    return cleaned.select("document.doc_id", "document.text", "n_removed_lines")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials per document: counts of the three main kinds and all spans."""
    found = secret_scan.secrets(_documents(spark, tables_dir))
    base = ["assign", "access", "hex"]

    def joined(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def count(kind):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "document.doc_id",
        *map(count, base),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under the neural model and under word counts."""
    return language_model.scored(_documents(spark, tables_dir))


def quality_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to resemble those labelled good, as many as the labels' share of good ones."""
    labels = read_table(spark, tables_dir, "labels")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    share = labels.agg(F.avg(F.when(good, 1.0).otherwise(0.0))).first()[0] or 0.0
    return importance.resampled(
        _documents(spark, tables_dir), labels.where(good).select("doc_id"), share
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold benchmark passages, changed words included."""
    return decontamination.leaks(
        _documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    marked = stable(simhash.fingerprints(_documents(spark, tables_dir)))
    return simhash.groups(marked).select(
        "document.doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and the entry that decides."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), URL_ENTRIES)


def repeated_runs_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document, and a checksum of it without runs of 13 words seen earlier."""
    kept = substring_dedup.without_repeats(_documents(spark, tables_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn in favour of those that read like the benchmark."""
    return target_sampling.target_sample(
        _documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in the training sequences, with a checksum of its ids."""
    return packed(_documents(spark, tables_dir))


def packed(docs: DataFrame) -> DataFrame:
    pieces = packing.pack(docs, word_tokenizer_json(), SEQUENCE_TOKENS)
    pieces = stable(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.repack_open(pieces, SEQUENCE_TOKENS).select(
        "document.doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
