"""Removing word-for-word repeats that stand anywhere in earlier documents.

A repeat is a run of ``min_words`` words or more that also stands in a document
with a smaller id. Every document is cut into blocks of half that length, which
don't overlap; however a repeat lies, it holds a whole block of the other
document. All blocks are the index, and every window of a block's length, at
any word, is looked up in it. A hit is extended both ways: the runs of
``min_words`` words around it are compared with those around other hits, and
neighbouring runs that repeat join up to the whole repeat.

Documents travel in slices, some megabytes of text in one compressed row. A
slice looks up its windows by sending their hashes, each once, to the task that
holds this range of hashes, and gets back those found. So what is common takes
one entry a slice, not one a document, and tasks stay about equally large.

Blocks are compared by 31 bits within a range, which only decides what is
looked at more closely; runs are compared by 96 bits besides the range, which
makes a false repeat unlikely even among 10^13 words.

Odd input: a null or empty text has no words; documents with equal ids never
take words from each other, whatever their texts; a null id counts as smaller
than any other; a text longer than a slice has a slice of its own; repeats
within one document stay; an empty table gives an empty result; columns other
than id and text are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from touchline.llm.texts import encoded_texts, slices
from touchline.sources.store import written

SLICE_BYTES = 4_000_000
RANGE_WORDS = 1_500_000  # words whose hashes one range holds, about
NO_ID = np.iinfo(np.int64).min
_COMPRESSED = pa.ipc.IpcWriteOptions(compression="zstd")
_RUN = np.dtype([("key", "<u8"), ("more", "<u4"), ("at", "<u4"), ("id", "<i8")])


def _sliced(batches: Iterator[pa.RecordBatch], slice_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rows of about ``slice_bytes`` of text each."""
    number = TaskContext.get().partitionId() << 32
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        table = pa.Table.from_batches(held).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=_COMPRESSED) as out:
            out.write_table(table)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
            ["slice", "bytes", "docs"],
        )

    for batch in chain.from_iterable(map(slices, batches)):
        lengths = np.array([len(text) for text in encoded_texts(batch.column("text"))])
        start = 0
        for end in range(1, len(lengths) + 1):
            size += int(lengths[end - 1])
            if size >= slice_bytes:
                held.append(batch.slice(start, end - start))
                yield packed()
                held, size, start, number = [], 0, end, number + 1
        if start < batch.num_rows:
            held.append(batch.slice(start))
    if held:
        yield packed()


class Slice:
    """The words of a slice's documents in one row, hashed on demand."""

    def __init__(self, row: pa.RecordBatch | pa.Table, at: int = 0):
        self.number = row.column("slice")[at].as_py()
        docs = pa.ipc.open_stream(row.column("docs")[at].as_buffer()).read_all().combine_chunks()
        self.given_ids = docs.column("id")
        self.ids = self.given_ids.fill_null(int(NO_ID)).to_numpy()
        self.words = [text.split() for text in encoded_texts(docs.column("text").combine_chunks())]
        self.lengths = np.array([len(words) for words in self.words], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def hashed(self) -> None:
        """Adds the hash of every word, and the document and the place in it where it stands."""
        total = int(self.lengths.sum())
        self.hashes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(self.words)), np.uint64, total)
        self.document = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.place = np.arange(total) - self.starts[self.document]

    def windows(self, length: int) -> np.ndarray:
        """First words of all runs of ``length`` words in one document."""
        return np.flatnonzero(self.place + length <= self.lengths[self.document])

    def keys(self, first: np.ndarray, length: int, factor: int) -> np.ndarray:
        """Hash of the run of ``length`` words from each first word on."""
        value = np.full(len(first), length, np.uint64)
        for offset in range(length):
            value = (value ^ self.hashes[first + offset]) * np.uint64(factor)
            value ^= value >> np.uint64(31)
        return value


def _by_range(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The ranges that sorted ``keys`` fall into, by their upper ``bits``, and their places."""
    edges = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else []
    edges = [0, *map(int, edges), len(keys)]
    return ((n, slice(a, b)) for n, (a, b) in enumerate(zip(edges, edges[1:])) if a < b)


def _block_keys(part: Slice, block: int, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all windows, their keys, and which of them are blocks of the index.

    Of a key its range and 31 further bits are kept.
    """
    first = part.windows(block)
    keys = part.keys(first, block, 0x9E3779B97F4A7C15)
    low = np.uint64(33 - bits)
    return first, keys >> low << low, part.place[first] % block == 0


def _look_up_blocks(block: int, bits: int):
    """Per slice and range: the hashes of its windows, odd where it is a block of the index."""
    shift = np.uint64(32 - bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                part = Slice(batch, at)
                part.hashed()
                _, keys, in_index = _block_keys(part, block, bits)
                keys = np.unique(keys | in_index.astype(np.uint64) << shift)
                ranges, rows = zip(*_by_range(keys, bits)) if len(keys) else ((), ())
                short = (keys >> shift).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ranges, pa.int32()),
                        pa.array([part.number] * len(ranges), pa.int64()),
                        pa.array([short[r].tobytes() for r in rows], pa.binary()),
                    ],
                    ["range", "slice", "keys"],
                )

    return run


def _found_blocks(asked: pa.Table) -> pa.Table:
    """Per slice, its hashes that stand in the index and somewhere else as well."""
    lists = [np.frombuffer(keys, "<u4") for keys in asked.column("keys").to_pylist()]
    every = np.sort(np.concatenate(lists))
    plain = every >> 1
    starts = np.flatnonzero(np.concatenate(([True], plain[1:] != plain[:-1])))
    ends = np.append(starts[1:], len(every)) - 1
    # The last of equal ones is odd if any is.
    shared = plain[starts[(ends > starts) & (every[ends] & 1 == 1)]]
    hits = [_in_sorted(keys >> 1, shared) for keys in lists]
    return pa.table(
        {
            "slice": asked.column("slice"),
            "range": asked.column("range"),
            "keys": pa.array([np.unique(k[h] >> 1).astype("<u4").tobytes() for k, h in zip(lists, hits)], pa.binary()),
        }
    )


def _in_sorted(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def _look_up_runs(min_words: int, block: int, bits: int):
    """Per slice and range: the runs around hits. What repeats within the slice needs no look-up."""
    shift = np.uint64(33 - bits)

    def run(slices: pa.Table, found: pa.Table) -> pa.Table:
        if not slices.num_rows:
            return _runs_table([], [], [], [])
        part = Slice(slices)
        part.hashed()
        first, keys, in_index = _block_keys(part, block, bits)
        shared = [
            (np.uint64(n) << np.uint64(31)) | np.frombuffer(own, "<u4").astype(np.uint64)
            for n, own in zip(found.column("range").to_pylist(), found.column("keys").to_pylist())
        ]
        blocks = np.sort(keys[in_index])
        within = blocks[1:][blocks[1:] == blocks[:-1]] >> shift
        hit = first[_in_sorted(keys >> shift, np.unique(np.concatenate([*shared, within])))]
        near = np.zeros(len(part.hashes) + 1, np.int64)
        np.add.at(near, np.maximum(hit - (min_words - block), 0), 1)
        np.add.at(near, hit + 1, -1)
        runs = part.windows(min_words)
        runs = runs[np.cumsum(near)[runs] > 0]

        rows = np.empty(len(runs), _RUN)
        rows["key"] = part.keys(runs, min_words, 0xD6E8FEB86659FD93)
        rows["more"] = (part.keys(runs, min_words, 0xA0761D6478BD642F) >> np.uint64(32)).astype(np.uint32)
        rows["at"], rows["id"] = runs, part.ids[part.document[runs]]
        rows = rows[np.lexsort((rows["id"], rows["more"], rows["key"]))]
        later = _later(rows)
        removed, rows = rows["at"][later], rows[~later]
        ranges, places = zip(*_by_range(rows["key"], bits)) if len(rows) else ((), ())
        lists = [rows[p].tobytes() for p in places]
        # What is known already goes the same way, with an empty list.
        return _runs_table(
            [*ranges, part.number % (1 << bits)],
            [part.number] * (len(ranges) + 1),
            [*lists, b""],
            [*[b""] * len(ranges), removed.astype("<u4").tobytes()],
        )

    return run


def _runs_table(ranges: list, slices: list, runs: list, removed: list) -> pa.Table:
    columns = {"range": pa.int32(), "slice": pa.int64(), "runs": pa.binary(), "removed": pa.binary()}
    values = (ranges, slices, runs, removed)
    return pa.table({name: pa.array(v, kind) for v, (name, kind) in zip(values, columns.items())})


def _later(rows: np.ndarray) -> np.ndarray:
    """Which of the sorted runs also stand in a document with a smaller id."""
    new = np.ones(len(rows), bool)
    new[1:] = (rows["key"][1:] != rows["key"][:-1]) | (rows["more"][1:] != rows["more"][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    return rows["id"] > rows["id"][first]


def _found_runs(asked: pa.Table) -> pa.Table:
    """Per slice, where its runs begin that stand in an earlier document."""
    lists = [np.frombuffer(runs, _RUN) for runs in asked.column("runs").to_pylist()]
    rows = np.concatenate(lists)
    source = np.repeat(np.arange(len(lists)), [len(runs) for runs in lists])
    order = np.lexsort((rows["id"], rows["more"], rows["key"]))
    again = order[_later(rows[order])]
    again = again[np.argsort(source[again], kind="stable")]
    edges = np.searchsorted(source[again], np.arange(len(lists) + 1))
    places = rows["at"][again].astype("<u4")
    return pa.table(
        {
            "slice": asked.column("slice"),
            "removed": pa.array(
                [
                    known + places[a:b].tobytes()
                    for known, a, b in zip(asked.column("removed").to_pylist(), edges, edges[1:])
                ],
                pa.binary(),
            ),
        }
    )


def _kept(min_words: int):
    """The documents of a slice without the words of the runs found."""

    def run(slices: pa.Table, found: pa.Table) -> pa.Table:
        if not slices.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "n_words": [], "n_removed": [], "kept": []})
        part = Slice(slices)
        first = np.frombuffer(b"".join(found.column("removed").to_pylist()), "<u4").astype(np.int64)
        edges = np.zeros(int(part.lengths.sum()) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + min_words, -1)
        stays = np.cumsum(edges)[:-1] == 0
        n_kept, texts = [], []
        for words, start in zip(part.words, part.starts.tolist()):
            own = stays[start : start + len(words)]
            if not own.all():
                words = [words[at] for at in np.flatnonzero(own).tolist()]
            n_kept.append(len(words))
            texts.append(b" ".join(words))
        return pa.table(
            {
                "id": part.given_ids,
                "n_words": part.lengths,
                "n_removed": part.lengths - np.array(n_kept, np.int64),
                "kept": pa.array(texts, pa.binary()).cast(pa.string()),
            }
        )

    return run


def without_repeats(
    docs: DataFrame,
    min_words: int = 13,
    id: str = "doc_id",
    text: str = "text",
    slice_bytes: int = SLICE_BYTES,
    range_words: int = RANGE_WORDS,
) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and ``kept``: the words that stay, joined by single spaces."""
    rows = docs.select(docs[id].cast("long").alias("id"), docs[text].cast("string").alias("text"))
    sliced = partial(_sliced, slice_bytes=slice_bytes)
    parts = written(rows.mapInArrow(sliced, "slice long, bytes long, docs binary"), "slices")
    size = parts.agg(F.sum("bytes")).first()[0] or 0
    bits = ceil(log2(max(1.0, size / 6.5 / range_words)))
    block = (min_words + 1) // 2

    asked = parts.mapInArrow(_look_up_blocks(block, bits), "range int, slice long, keys binary")
    blocks = asked.groupBy("range").applyInArrow(_found_blocks, "slice long, range int, keys binary")
    blocks = written(blocks, "blocks")

    by_slice = parts.groupBy("slice")
    asked = by_slice.cogroup(blocks.groupBy("slice")).applyInArrow(
        _look_up_runs(min_words, block, bits), "range int, slice long, runs binary, removed binary"
    )
    runs = written(asked.groupBy("range").applyInArrow(_found_runs, "slice long, removed binary"), "runs")
    kept = by_slice.cogroup(runs.groupBy("slice")).applyInArrow(
        _kept(min_words), "id long, n_words long, n_removed long, kept string"
    )
    return kept.withColumnRenamed("id", id)
