"""Near duplicates by SimHash fingerprints within a few differing bits.

A document's fingerprint has a bit set where more than half of its shingles'
hashes have it set. Documents whose fingerprints differ in at most ``radius``
bits are linked, and linked documents form groups.

Finding the links: equal fingerprints are first brought down to one row. The
64 bits are then cut into ``radius + 2`` blocks; two fingerprints within the
radius agree in at least two of them, so it is enough to compare fingerprints
that share a pair of blocks. A bucket of such fingerprints that is larger
than ``MOST_IN_BUCKET`` is dealt out as pairs of its parts, so no task holds
a whole bucket and no link is lost.

Comparing: fingerprints are stored as bit planes (one word holds the same bit
of 64 fingerprints). All distances at one offset within the sorted buckets
are counted at once with carry-save bitwise counters, plane after plane, and
64-fingerprint blocks in which every distance exceeds the radius are dropped.
Of the links found, only those that connect something new leave the task.

Odd input: a null or wordless text has fingerprint zero, and all such
documents are linked; repeated rows share their group; documents with a null
id take part, and a group's id is its smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import component_roots
from touchline.llm.texts import encoded_texts, map_documents
from touchline.sources.store import stable

MOST_IN_BUCKET = 4096
SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the lower-cased text's word shingles, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``document`` (the ``keep`` columns) and ``fingerprint`` as a signed long."""

    def hash_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        values = [fingerprint(text, shingle) for text in encoded_texts(texts)]
        return {"fingerprint": np.array(values, np.uint64).view(np.int64)}

    return map_documents(docs, hash_batch, "fingerprint long", list(keep))


def _block_keys(value: Column, radius: int) -> list[Column]:
    """For each pair of blocks: its number, and the fingerprint's bits there."""
    blocks = radius + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return [
        F.struct(F.lit(n).alias("table"), value.bitwiseAND(F.lit(signed(a | b))).alias("bits"))
        for n, (a, b) in enumerate(combinations(masks, 2))
    ]


def _buckets(distinct: DataFrame, radius: int) -> DataFrame:
    """Each fingerprint once per bucket, or per pair of parts of a large bucket."""
    rows = distinct.select(
        "fingerprint", F.inline(F.array(*_block_keys(F.col("fingerprint"), radius)))
    )
    sizes = rows.groupBy("table", "bits").count().where(F.col("count") > 1)
    parts = F.ceil(F.col("count") / MOST_IN_BUCKET).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    return (
        rows.join(sizes, ["table", "bits"])
        .select("fingerprint", "table", "bits", own.alias("own"), other.alias("other"))
        .select(
            "fingerprint",
            "table",
            "bits",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
        )
    )


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row b holds bit b of every value, 64 values to a word."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, -(-len(values) // 64) * 64), np.uint8)
    padded[:, : len(values)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def _moved(planes: np.ndarray, by: int) -> np.ndarray:
    """Every row of bits moved down, so that value i stands where i - ``by`` was."""
    words, bits = divmod(by, 64)
    moved = planes[..., words:]
    if bits:
        above = np.zeros_like(moved)
        above[..., :-1] = moved[..., 1:] << np.uint64(64 - bits)
        moved = (moved >> np.uint64(bits)) | above
    return moved


def within_radius(planes: np.ndarray, by: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the values i that differ from value i + ``by`` in at most ``radius`` bits.

    ``wanted`` has a bit for each i to compare. Counters are bit planes too:
    adding a plane of differences ripples a carry through them, and they start
    so that the last carry falls out just past the radius.
    """
    other = _moved(planes, by)
    live = np.flatnonzero(wanted[: other.shape[1]])
    here, there, near = planes[:, live], other[:, live], wanted[live]
    size = max(1, radius.bit_length())
    offset = (1 << size) - 1 - radius
    full, none = np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0)
    counters = [np.full(len(live), full if offset >> k & 1 else none) for k in range(size)]
    for bit in range(64):
        carry = here[bit] ^ there[bit]
        for counter in counters:
            counter ^= carry
            carry &= ~counter
        near &= ~carry
        if bit % 8 == 7:
            alive = near != 0
            if not alive.all():
                live, near = live[alive], near[alive]
                here, there = here[:, alive], there[:, alive]
                counters = [counter[alive] for counter in counters]
            if not len(live):
                break
    result = np.zeros(planes.shape[1], np.uint64)
    result[live] = near
    return result


def _set_bits(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))


def bucket_links(values: np.ndarray, bucket: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Pairs of places that connect all values of a bucket within the radius of each other.

    ``bucket`` numbers the buckets in order. A pair that joins two places
    already connected is left out, so there are fewer pairs than values.
    """
    parent = np.arange(len(values))

    def root(at: int) -> int:
        while parent[at] != at:
            parent[at] = parent[parent[at]]
            at = parent[at]
        return at

    links = []
    planes = _planes(values)
    sizes = np.bincount(bucket)
    for by in range(1, int(sizes.max(initial=0))):
        same = np.zeros(planes.shape[1] * 64, np.uint8)
        same[: len(values) - by] = bucket[:-by] == bucket[by:]
        wanted = np.packbits(same, bitorder="little").view(np.uint64)
        near = _set_bits(within_radius(planes, by, wanted, radius))
        near = near[parent[near] != parent[near + by]]
        for at in near.tolist():
            a, b = root(at), root(at + by)
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((at, at + by))
        if len(near):
            while not np.array_equal(parent, up := parent[parent]):
                parent = up
    return links


def _compare(radius: int):
    """Links of sorted buckets; a bucket that runs on into the next batch waits for it."""
    key = ["table", "bits", "low", "high"]

    def linked(rows: pa.Table) -> pa.RecordBatch:
        values = rows.column("fingerprint").to_numpy().astype(np.int64).view(np.uint64)
        changed = reduce(
            np.logical_or, (np.diff(rows.column(k).to_numpy()) != 0 for k in key)
        )
        bucket = np.concatenate(([0], np.cumsum(changed)))
        pairs = np.array(bucket_links(values, bucket, radius), np.int64).reshape(-1, 2)
        signed = values.view(np.int64)
        return pa.RecordBatch.from_arrays([signed[pairs[:, 0]], signed[pairs[:, 1]]], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            last = [batch.column(k)[-1].as_py() for k in key]
            same = reduce(
                np.logical_and, (batch.column(k).to_numpy() == v for k, v in zip(key, last))
            )
            start = int(np.argmax(same))
            if start:
                waiting.append(batch.slice(0, start))
            elif waiting and [waiting[-1].column(k)[-1].as_py() for k in key] == last:
                waiting.append(batch)
                continue
            if waiting:
                yield linked(pa.Table.from_batches(waiting))
            waiting = [batch.slice(start)]
        if waiting:
            yield linked(pa.Table.from_batches(waiting))

    return run


def links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of fingerprints that connect all those within the radius."""
    key = ["table", "bits", "low", "high"]
    sorted_buckets = _buckets(distinct, radius).repartition(*key).sortWithinPartitions(*key)
    return sorted_buckets.mapInArrow(_compare(radius), "a long, b long")


def groups(marked: DataFrame, radius: int = 3, id: str = "doc_id") -> DataFrame:
    """``marked`` (from ``fingerprints``) with its group's ``root`` and ``component_id``.

    The root is one fingerprint of the group, ``component_id`` its smallest id.

    ``marked`` is read several times; give it stored.
    """
    distinct = marked.groupBy("fingerprint").agg(F.min(F.col("document")[id]).alias("least"))
    roots = component_roots(links(distinct, radius), "a", "b")
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(
        rooted.join(least, "root").select("fingerprint", "root", "component_id"), "fingerprint"
    )


def one_per_group(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The document with the smallest id of each group, with the columns of ``docs``.

    A null id counts as the smallest. Of documents that share this id one
    stays, and of rows equal in id and text one row.
    """
    key = ["key", "check"]  # two hashes of id and text that tell documents apart
    hashes = [
        F.xxhash64(docs[id], docs[text]).alias("key"),
        F.xxhash64(docs[text], docs[id], F.lit(1)).alias("check"),
    ]
    hashed = docs.select(docs[id].alias("id"), docs[text].alias("text"), *hashes)
    marked = stable(fingerprints(hashed, shingle, ("id", *key)))
    first = groups(marked, radius, "id").groupBy("root").agg(F.min("document").alias("first"))
    rows = docs.select(*hashes, F.struct(*[docs[name] for name in docs.columns]).alias("document"))
    kept = rows.join(first.select("first.key", "first.check"), key, "left_semi").dropDuplicates(key)
    return kept.select(*[F.col("document")[name].alias(name) for name in docs.columns])
