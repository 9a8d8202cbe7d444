"""From raw documents to packed training sequences.

``STAGES`` run in order; each works on what the one before it kept, and all
but the last return documents with the columns they were given. ``run``
applies them to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, jobs, line_dedup, quality_rules, simhash
from touchline.llm.texts import WORD_PATTERN
from touchline.sources.store import new_store
from touchline.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough, don't mostly repeat themselves and whose host passes.

    Symbols and repeated lines count towards the host only, as tables and code have many.
    """
    return quality_rules.kept_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that repeat earlier text; those left too short by it go."""
    cleaned = line_dedup.without_repeats(docs)
    rows = cleaned.select(*[F.col("document")[name].alias(name) for name in docs.columns])
    return rows.where(F.regexp_count("text", F.lit(WORD_PATTERN)) >= quality_rules.Limits().min_words)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_store(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
