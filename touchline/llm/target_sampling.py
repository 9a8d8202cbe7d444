"""Drawing the documents that read most like a target set, with an exact number drawn.

Every text is broken into words and pairs of neighbouring words, hashed into a
fixed number of buckets. A bucket's gain says how much more often its words
stand in the target texts than in the documents. A document's weight is the
mean gain of its words and pairs, looked up in one array, and its score adds
Gumbel noise from a hash of its id, so taking the highest scores draws without
replacement, in favour of documents that read like the target.

The lowest score drawn is found by quickselect over the stored scores: a few
random keys (score, then id) split the rows still in question, exact counts
below, at and above each tell which part holds the wanted one, and the search
goes on there. Only the drawn rows are then sorted and ranked.

Odd input: a null text has no words, weight zero, and is never drawn; texts of
any length are handled whole; rows equal in id and score are interchangeable,
and as many of them are drawn as are wanted; among equal scores a null id comes
first; an empty table gives an empty result; an empty target makes common words
weigh less than rare ones. Columns other than id and text are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import encoded_texts, slices
from touchline.sources.store import stable

BUCKETS = 10_000
PIVOTS = 32

# Bytes of a word as they are, A-Z in lower case, any other ASCII as a space.
_LETTERS = bytes(
    c if c >= 0x80 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 0x20
    for c in range(256)
)


@dataclass(frozen=True)
class Draw:
    """Which share of the documents with at least ``min_words`` words is drawn, and the noise's seed."""

    percent: int = 25
    min_words: int = 20
    seed: int = 7


def words(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


def buckets(found: list[bytes]) -> np.ndarray:
    """Bucket of every word, then of every pair of neighbours joined by a space."""
    sums = [*map(crc32, found)]
    # A checksum can be carried on from that of the pair's first word.
    pairs = map(crc32, map(b" ".__add__, found[1:]), sums)
    return np.fromiter(chain(sums, pairs), np.int64, max(2 * len(found) - 1, 0)) % BUCKETS


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many words and pairs of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in chain.from_iterable(map(slices, batches)):
            for content in encoded_texts(batch.column("text")):
                counts += np.bincount(buckets(words(content)), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([np.arange(BUCKETS), counts], ["bucket", "n"])

    rows = texts.select(texts[text].cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    total = np.zeros(BUCKETS, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        total[row["bucket"]] = row["n"]
    return total


def gains(target: np.ndarray, overall: np.ndarray) -> np.ndarray:
    """Thousandfold log-ratio of each bucket's smoothed share in the target to that in all texts."""
    ratio = (target + 1.0) * (overall.sum() + float(BUCKETS)) / ((overall + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gain: np.ndarray, draw: Draw, id: str, text: str) -> DataFrame:
    """``id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    rows = docs.select(docs[id].alias("id"), docs[text].cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            n_words, sums = [], []
            for content in encoded_texts(batch.column("text")):
                found = words(content)
                n_words.append(len(found))
                sums.append(int(gain[buckets(found)].sum()))
            n = np.array(n_words, np.int64)
            features = np.maximum(2 * n - 1, 0)
            weight = np.array(sums, np.int64) // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), n, features, weight], ["id", "n_words", "n_features", "weight"]
            )

    found = rows.mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long")
    label = F.concat(F.lit(f"{draw.seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(label, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / float(1 << 32))))
    return found.withColumn("score", F.col("weight") + noise)


def _key(score: Column, id: Column) -> Column:
    """Sorts by score, highest first, then by id."""
    return F.struct((-score).alias("score"), id.alias("id"))


def kth_key(rows: DataFrame, k: int) -> Column:
    """The ``k``-th smallest ``key`` (a struct of score and id) of ``rows``, as a literal.

    ``rows`` is read twice a turn; give it stored. ``k`` is at least 1 and at
    most the number of rows.
    """
    kind = rows.schema["key"].dataType["id"].dataType
    left, n, turn = rows, rows.count(), 0
    while True:
        turn += 1
        share = min(1.0, PIVOTS / n)
        sample = left.where(F.rand(turn) < share) if share < 1 else left
        chosen = sorted(
            {tuple(row["key"]) for row in sample.select("key").limit(4 * PIVOTS).collect()},
            key=lambda key: (key[0], key[1] is not None, key[1]),
        )
        if not chosen:
            continue
        pivots = [
            F.struct(F.lit(score).cast("long").alias("score"), F.lit(id).cast(kind).alias("id"))
            for score, id in chosen
        ]
        # Even numbers are the parts between the pivots, odd ones the pivots themselves.
        below = F.size(F.filter(F.array(*pivots), lambda pivot: pivot < F.col("key")))
        is_pivot = F.exists(F.array(*pivots), lambda pivot: pivot == F.col("key"))
        part = 2 * below + is_pivot.cast("int")
        for number, count in sorted(left.groupBy(part.alias("part")).count().collect()):
            if k <= count:
                break
            k -= count
        if number % 2:
            return pivots[number // 2]
        if number:
            left = left.where(F.col("key") > pivots[number // 2 - 1])
        if number // 2 < len(pivots):
            left = left.where(F.col("key") < pivots[number // 2])
        n = count


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, 1 for the smallest ``key``; sorted across tasks, not in one."""
    placed = stable(rows.orderBy("key").withColumn("place", F.monotonically_increasing_id()))
    task = F.shiftright("place", 33)  # the upper bits number the tasks in order
    before, offsets = 0, []
    for number, count in sorted(placed.groupBy(task.alias("task")).count().collect()):  # a row a task
        offsets.append((number, before))
        before += count
    starts = rows.sparkSession.createDataFrame(offsets, "task long, before long")
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        placed.withColumn("task", task)
        .join(F.broadcast(starts), "task")
        .withColumn("rank", F.col("before") + within + 1)
        .drop("task", "before", "place")
    )


def target_sample(
    docs: DataFrame,
    target: DataFrame,
    draw: Draw = Draw(),
    id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """``id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; null if not drawn."""
    gain = gains(bucket_counts(target, target_text), bucket_counts(docs, text))
    rows = weighted(docs, gain, draw, id, text).withColumn("key", _key(F.col("score"), F.col("id")))
    rows = stable(rows)
    long_enough = F.col("n_words") >= draw.min_words
    k = draw.percent * rows.where(long_enough).count() // 100
    unranked = F.lit(None).cast("long")
    if k:
        last = kth_key(rows.where(long_enough).select("key"), k)
        is_drawn = long_enough & (F.col("key") <= last)
        winners = ranked(rows.where(is_drawn))
        # More rows than one may stand at the last place.
        winners = winners.withColumn("rank", F.when(F.col("rank") <= k, F.col("rank")))
        rows = winners.unionByName(rows.where(~is_drawn).withColumn("rank", unranked))
    else:
        rows = rows.withColumn("rank", unranked)
    return rows.select(F.col("id").alias(id), "n_features", "weight", "score", "rank")
