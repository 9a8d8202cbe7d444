"""Choosing documents that read like a target set, by importance resampling.

Two bags of hashed words and word pairs are learned: one from the target
documents, one from all. A document's weight is the sum of the log-ratios of
its words' and pairs' probabilities under the two. Adding Gumbel noise to
each log-weight and taking the ``k`` largest sums draws ``k`` documents
without replacement in proportion to their weights. The noise comes from a
hash of id and text, so a repeated run draws the same documents.

The target's word statistics come from about ``TARGET_DOCUMENTS`` labelled
documents at most, chosen by a hash; the others cover every text.

Odd input: a null or wordless text has weight zero; rows equal in id and text
get the same noise, and rows tied at the limit are all drawn; without target
documents every weight is zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.ranking import kth_largest
from touchline.llm.texts import encoded_texts, slices
from touchline.sources.store import stable

BUCKETS = 20_000
TARGET_DOCUMENTS = 50_000


def features(text: bytes, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of every word and of every pair of neighbouring words, in lower case."""
    words = np.array([*map(crc32, text.lower().split())], np.uint64)
    pairs = words[:-1] * np.uint64(0x9E3779B1) + words[1:] * np.uint64(0x85EBCA77)
    mixed = np.concatenate((words, pairs ^ (pairs >> np.uint64(29))))
    return (mixed % np.uint64(buckets)).astype(np.int64)


def _bucket_counts(rows: DataFrame) -> DataFrame:
    """``bucket``, ``target`` and ``all`` counts of the column ``text``; ``chosen`` marks the target."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in chain.from_iterable(map(slices, batches)):
            chosen = batch.column("chosen").to_pylist()
            for text, is_target in zip(encoded_texts(batch.column("text")), chosen):
                found = np.bincount(features(text), minlength=BUCKETS)
                counts[1] += found
                if is_target:
                    counts[0] += found
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [np.arange(BUCKETS), counts[0], counts[1]], ["bucket", "target", "all"]
            )

    partial = rows.select("text", "chosen").mapInArrow(run, "bucket long, target long, all long")
    return partial.groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("all").alias("all"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log-ratio of target to overall probability per bucket.

    The target's model starts from the overall one and moves by the counts seen
    against those expected, so a bucket too rare to tell stays near zero.
    """
    table = np.zeros((2, BUCKETS))
    for row in counts.collect():  # at most BUCKETS rows
        table[:, row["bucket"]] = row["target"], row["all"]
    target, overall = table
    if not target.any():
        return np.zeros(BUCKETS)
    overall = (overall + 1) / (overall.sum() + BUCKETS)
    moved = (target + 1) / (target.sum() * overall + 1)
    return np.log(moved) - np.log((overall * moved).sum())


def _weighted(docs: DataFrame, ratios: np.ndarray, id: str, text: str) -> DataFrame:
    """``id``, ``log_weight`` and the noisy ``draw`` of every document."""
    uniform = (F.pmod(F.xxhash64(docs[id], docs[text], F.lit("draw")), F.lit(1 << 52)) + 0.5) / float(
        1 << 52
    )
    rows = docs.select(
        docs[id].alias("id"),
        docs[text].cast("string").alias("text"),
        (-F.log(-F.log(uniform))).alias("noise"),
    )
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            texts = encoded_texts(batch.column("text"))
            weights = pa.array([float(ratios[features(text)].sum()) for text in texts], pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), weights, batch.column("noise")], ["id", "log_weight", "noise"]
            )

    weighted = rows.mapInArrow(run, f"id {kind}, log_weight double, noise double")
    return weighted.withColumn("draw", F.col("log_weight") + F.col("noise"))


def resampled(
    docs: DataFrame,
    target_ids: DataFrame,
    share: float,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``id``, ``log_weight`` and ``kept`` for every document; ``share`` of them are drawn.

    ``target_ids`` has the ids of target documents in a column of the same name.
    """
    targets = target_ids.select(target_ids[id].alias("target")).distinct()
    parts = max(1, -(-targets.count() // TARGET_DOCUMENTS))
    chosen = targets.where(F.pmod(F.xxhash64("target"), F.lit(parts)) == 0)
    chosen = chosen.withColumn("chosen", F.lit(True))
    rows = docs.select(docs[id].alias("id"), docs[text].cast("string").alias("text"))
    # The target list has a fixed bound, so it may be sent to every task.
    marked = rows.join(F.broadcast(chosen), F.col("id") == F.col("target"), "left")
    ratios = log_ratios(_bucket_counts(marked.withColumn("chosen", F.coalesce("chosen", F.lit(False)))))
    weighted = stable(_weighted(docs, ratios, id, text))
    k = round(share * weighted.count())
    drawn: Column = F.lit(False) if not k else F.col("draw") >= kth_largest(weighted, "draw", k)
    return weighted.select(F.col("id").alias(id), "log_weight", drawn.alias("kept"))
