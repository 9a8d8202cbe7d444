"""Finding benchmark passages in training documents, also with some words changed.

Spaced seeds: each mask looks at a few positions of a stretch of words and
ignores the others, so a changed word at an ignored position leaves the hash
alone. Hashes of all stretches of the benchmark are matched with those of the
documents; around each hit the two texts are laid side by side, and the longest
stretches are taken that begin and end on equal words and in which at least
``similarity`` of the words agree. Such a stretch is a leak from ``min_words``
words on, or when it covers a shorter item. Items of three or four words are
found where they stand word for word; one or two words tell nothing.

With the masks given, every stretch of ten words with two changed, and longer
ones in proportion, has a hit.

The benchmark is taken in parts of at most ``PART_CHARS`` characters, each
sent to the tasks whole; a larger benchmark means more passes over the
documents, not more memory.

Odd input: null or wordless texts and items match nothing; repeated documents
are searched one by one; an item with a null id takes part; words are compared
in lower case; texts of any length are searched whole; an empty table of
documents or items gives no leaks; other columns are kept whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import encoded_texts, map_documents

MASKS = ((0, 1, 2, 4), (0, 1, 4, 5))
SHORT_ITEMS = (3, 4)  # words
PART_CHARS = 20_000_000
_GAP = 1 + max(mask[-1] for mask in MASKS)  # keeps stretches inside one text
LEAKS = "leaks array<struct<item: long, start: int, end: int, matched: int>>"


@dataclass(frozen=True)
class Overlap:
    min_words: int = 10
    similarity: float = 0.8


def longest_agreement(agree: np.ndarray, similarity: float, equal_ends: bool = False) -> tuple[int, int]:
    """Longest stretch [start, end) with at least ``similarity`` of its values true.

    With ``equal_ends`` its first and last values are true as well.
    """
    score = np.concatenate(([0.0], np.cumsum(np.where(agree, 1 - similarity, -similarity)))) + 1e-9
    may_start, may_end = np.append(agree, False) | (not equal_ends), np.append(False, agree) | (not equal_ends)
    lowest = np.minimum.accumulate(np.where(may_start, score, np.inf))
    highest = np.maximum.accumulate(np.where(may_end, score, -np.inf)[::-1])[::-1]
    best = (0, 0)
    end = 0
    for start in range(len(score)):
        if not may_start[start] or (start and lowest[start] == lowest[start - 1]):
            continue  # an earlier start is at least as good
        end = max(end, start)
        while end + 1 < len(score) and highest[end + 1] >= score[start] - 1e-7:
            end += 1
        if end - start > best[1] - best[0]:
            best = (start, end)
    return best


def agreements(agree: np.ndarray, similarity: float, min_words: int) -> Iterator[tuple[int, int]]:
    """All stretches of ``min_words`` or more, the longest first, then those left and right of it."""
    parts = [(0, len(agree))]
    while parts:
        low, high = parts.pop()
        if high - low < min_words:
            continue
        start, end = longest_agreement(agree[low:high], similarity, equal_ends=True)
        if end - start >= min_words:
            yield low + start, low + end
            parts += [(low, low + start), (low + end, high)]


class SeedIndex:
    """Hashes of a benchmark part's stretches, by mask."""

    def __init__(self, items: list[bytes]):
        split = [item.lower().split() for item in items]
        self.numbers = {w: n for n, w in enumerate({w for words in split for w in words}, 1)}
        self.words, self.starts = self._laid_out(split)
        self.lengths = np.array([len(words) for words in split])
        rng = np.random.default_rng(7)
        self.factors = rng.integers(1, 1 << 63, len(MASKS[0]), dtype=np.uint64) | np.uint64(1)
        self.tables = []
        # Items too short for a mask are looked up whole.
        short = [tuple(range(n)) for n in SHORT_ITEMS if (self.lengths == n).any()]
        for mask in (*MASKS, *short):
            place, value = self._hashes(self.words, mask)
            if mask in short:
                whole = np.isin(place, self.starts[self.lengths == len(mask)])
                place, value = place[whole], value[whole]
            order = np.argsort(value, kind="stable")
            self.tables.append((mask, value[order], place[order]))

    def _laid_out(self, split: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """All texts in one array of word numbers (0: not in the benchmark), and their starts."""
        lengths = np.array([len(words) + _GAP for words in split], np.int64)
        starts = np.cumsum(lengths) - lengths
        laid = np.zeros(int(lengths.sum()), np.int64)
        number = self.numbers.get
        for start, words in zip(starts.tolist(), split):
            laid[start : start + len(words)] = [number(word, 0) for word in words]
        return laid, starts

    def _hashes(self, words: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Places whose looked-at words are all known, and the hashes there."""
        size = max(len(words) - mask[-1], 0)
        known = words > 0
        place = np.flatnonzero(np.logical_and.reduce([known[o : o + size] for o in mask]))
        value = np.zeros(len(place), np.uint64)
        for offset, factor in zip(mask, self.factors):
            value = (value ^ words[place + offset].astype(np.uint64)) * factor
        return place, value

    def leaks(self, texts: list[bytes], rule: Overlap) -> Iterator[tuple[int, int, int, int, int]]:
        """(text, item, start, end, words matched), start and end in words of the text."""
        split = [text.lower().split() for text in texts]
        words, starts = self._laid_out(split)
        pairs = []
        for mask, values, places in self.tables:
            place, value = self._hashes(words, mask)
            low = np.searchsorted(values, value, "left")
            many = np.searchsorted(values, value, "right") - low
            hit = np.flatnonzero(many)
            many = many[hit]
            within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            pairs.append((np.repeat(place[hit], many), places[np.repeat(low[hit], many) + within]))
        here = np.concatenate([a for a, _ in pairs])
        there = np.concatenate([b for _, b in pairs])
        text = np.searchsorted(starts, here, "right") - 1
        item = np.searchsorted(self.starts, there, "right") - 1
        shift = (here - starts[text]) - (there - self.starts[item])
        for t, i, by in sorted(set(zip(text.tolist(), item.tolist(), shift.tolist()))):
            first, last = max(0, -by), min(int(self.lengths[i]), len(split[t]) - by)
            in_text = words[starts[t] + first + by : starts[t] + last + by]
            in_item = self.words[self.starts[i] + first : self.starts[i] + last]
            agree = in_text == in_item
            begin = first + by
            for start, end in agreements(agree, rule.similarity, min(rule.min_words, int(self.lengths[i]))):
                yield t, i, begin + start, begin + end, int(agree[start:end].sum())


def benchmark_parts(benchmark: DataFrame, id: str, text: str) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items in lists of about ``PART_CHARS`` characters."""
    items = benchmark.select(benchmark[id].cast("long").alias("id"), benchmark[text].alias("text"))
    items = items.where(F.length("text") > 0)
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // PART_CHARS)
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part)
        yield [(row.id, row.text.encode("utf-8")) for row in chosen.collect()]


def _with_leaks(
    docs: DataFrame, items: list[tuple[int, bytes]], keep: list[str], text: str, rule: Overlap
) -> DataFrame:
    built: list[SeedIndex] = []  # once per task

    def search(texts: pa.Array) -> dict[str, list]:
        if not built:
            built.append(SeedIndex([content for _, content in items]))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for t, i, start, end, matched in built[0].leaks(encoded_texts(texts), rule):
            found[t].append({"item": items[i][0], "start": start, "end": end, "matched": matched})
        return {"leaks": found}

    return map_documents(docs, search, LEAKS, keep, text)


def leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: Overlap = Overlap(),
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """One row per leaked stretch: document, item, words ``start`` to ``end`` and how many agree."""
    found = docs.sparkSession.createDataFrame(
        [], f"{id} {docs.schema[id].dataType.simpleString()}, item_id long, start int, end int, matched int"
    )
    for items in benchmark_parts(benchmark, item_id, item_text):
        rows = _with_leaks(docs, items, [id], text, rule)
        rows = rows.select(F.col("document")[id].alias(id), F.inline("leaks"))
        found = found.union(rows)
    return found


def without_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: Overlap = Overlap(),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The documents that hold no benchmark passage, with the columns of ``docs``."""
    for items in benchmark_parts(benchmark, item_id, item_text):
        rows = _with_leaks(docs, items, docs.columns, text, rule).where(F.size("leaks") == 0)
        docs = rows.select(*[F.col("document")[name].alias(name) for name in docs.columns])
    return docs
