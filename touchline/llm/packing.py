"""Packing documents into training sequences of a fixed length by sum of squares.

A document's tokens, with an end token, go into a sequence whole; only a
document longer than a sequence is cut. Of the open sequences with room, the
piece goes to the one after which the squared numbers of open sequences per
remaining gap have the smallest sum. That keeps many different gaps open, so
later pieces find one that fits; a new sequence is opened only when none does.

Each task packs its own rows, longest pieces of a batch first, and holds at
most ``MOST_OPEN`` sequences. What a task leaves unfilled is marked ``open``;
``repack_open`` packs the pieces of all these sequences again, across tasks.

Odd input: a null text is empty and gives one piece with the end token alone;
repeated rows are packed one by one; an empty table gives no sequences.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.texts import encoded_texts, slices

MOST_OPEN = 4000
MOST_REPACKED = 20_000  # pieces that one task packs again
REMEMBERED_WORDS = 300_000  # and as many that were in use before
FIELDS = (
    "piece int, start long, length long, ids binary, sequence_id long, offset long, open boolean"
)


class SumOfSquares:
    """Open sequences by gap. ``place`` returns the sequence a piece went to."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.counts = np.zeros(capacity + 1, np.int64)
        self.by_gap: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        gaps = np.flatnonzero(self.counts[length:]) + length
        if len(gaps):
            left = gaps - length
            # Change of the sum when one sequence moves from a gap to a smaller one.
            change = np.where(left > 0, 2 * self.counts[left] + 1, 0) - 2 * self.counts[gaps] + 1
            gap = int(gaps[np.argmin(change)])
            sequence = self.by_gap[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, sequence = self.capacity, self.next_id
            self.next_id += 1
        if gap > length:
            self.by_gap[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.capacity - gap

    def close_fullest(self, most: int) -> None:
        """Closes the sequences with the smallest gaps until ``most`` are open."""
        spare = int(self.counts.sum()) - most
        for gap in np.flatnonzero(self.counts).tolist():
            while spare > 0 and self.by_gap[gap]:
                self.by_gap[gap].pop()
                self.counts[gap] -= 1
                spare -= 1

    def is_open(self) -> set[int]:
        return {sequence for sequences in self.by_gap.values() for sequence in sequences}


# Letters, then signs: two tokens' worth of text to the tokenizer, so each can be remembered alone.
_PLAIN = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]+)")


def _is_letters(text: str) -> bool:
    """Whether the tokenizer sees letters alone, which it never splits into several words."""
    return text.isalpha() and (text.isascii() or normalize("NFC", text.lower()).isalpha())


class WordIds(dict):
    """Token ids (packed, little-endian) of text between white space, as the tokenizer gives them.

    The tokenizer drops white space and never merges across it, so words can
    be encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.before: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.separator = "<|endoftext|>"
        self.separator_id = self.tokenizer.token_to_id(self.separator)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[id for token, id in vocabulary.items() if token.endswith("</w>")]] = True
        if self.separator_id is None or len(self._encoded(["a b", "c"])) != 2:
            raise ValueError("the tokenizer must know <|endoftext|> and keep words apart")

    def _cut(self, text: str, is_end: Callable[[np.ndarray], np.ndarray], kept: int) -> list[bytes]:
        """Ids of ``text``, cut after those marked as ends, of which ``kept`` (0 or 1) stay."""
        encoding = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.array(encoding.ids, "<u4")
        ends = 4 * np.flatnonzero(is_end(ids))
        packed = ids.tobytes()
        starts = [0, *(ends + 4).tolist()]
        return [packed[a:b] for a, b in zip(starts, [*(ends + 4 * kept).tolist(), len(packed)])]

    def _encoded(self, words: list[str]) -> list[bytes]:
        return self._cut(self.separator.join(words), lambda ids: ids == self.separator_id, 0)

    def _encoded_letters(self, words: list[str]) -> list[bytes]:
        """The same for words of letters alone, each of which ends in a token that ends words."""
        found = self._cut(" ".join(words), lambda ids: self.ends_word[ids], 1)[:-1]
        return found if len(found) == len(words) else self._encoded(words)

    def learn(self, words: set[bytes]) -> None:
        """Remembers ``words`` as well."""
        split: dict[bytes, tuple[bytes, bytes]] = {}
        letters: set[bytes] = set()
        others: set[bytes] = set()
        for word in words:
            text = word.decode("utf-8")
            if _is_letters(text):
                letters.add(word)
            elif self.separator in text:
                ids = self.tokenizer.encode(text, add_special_tokens=False).ids
                self[word] = np.array(ids, "<u4").tobytes()
            elif (plain := _PLAIN.fullmatch(text)) and _is_letters(plain[1]):
                split[word] = first, signs = plain[1].encode(), plain[2].encode()
                letters.add(first)
                others.add(signs)
            else:
                others.add(word)
        for found, encoded in ((letters, self._encoded_letters), (others, self._encoded)):
            if ordered := [word for word in found if word not in self]:
                self.update(zip(ordered, encoded([word.decode("utf-8") for word in ordered])))
        for word, (first, signs) in split.items():
            self[word] = self[first] + self[signs]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text.

        Beyond ``REMEMBERED_WORDS`` a new memory begins. Words come back from the
        one before when they are needed, and the rest is forgotten at the next turn.
        """
        # The tokenizer lower-cases words itself, but for the names of special tokens.
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self) > REMEMBERED_WORDS:
            self.before = dict(self)
            self.clear()
        words = set().union(*split).difference(self)
        known = words.intersection(self.before)
        self.update(zip(known, map(self.before.__getitem__, known)))
        self.learn(words - known)
        return [b"".join(map(self.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 4096,
    end_id: int = 1,
    keep: tuple[str, ...] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """One row per piece: ``document`` (the ``keep`` columns) and ``FIELDS``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``start`` its place in the document and ``offset`` its place in
    the sequence.
    """
    rows = docs.select(
        F.struct(*[docs[name] for name in keep]).alias("document"),
        docs[text].cast("string").alias("text"),
    )
    schema = StructType([*rows.select("document").schema.fields, *StructType.fromDDL(FIELDS).fields])
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = to_arrow_schema(schema)
        packer = SumOfSquares(capacity, TaskContext.get().partitionId() << 32)
        held: dict[int, list[tuple]] = defaultdict(list)

        def released(sequences: set[int], open_: bool) -> Iterator[pa.RecordBatch]:
            pieces = [(*piece, open_) for sequence in sequences for piece in held.pop(sequence)]
            for at in range(0, len(pieces), 4000):
                columns = zip(*pieces[at : at + 4000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, types)], schema=types
                )

        for whole in batches:
            for batch in slices(whole):
                documents = batch.column("document").to_pylist()
                encoded = _word_ids(tokenizer_json).encode(encoded_texts(batch.column("text")))
                pieces = []
                for document, ids in zip(documents, encoded):
                    ids += end
                    for n, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        pieces.append((document, n, start // 4, len(part) // 4, part))
                pieces.sort(key=lambda piece: -piece[3])
                for piece in pieces:
                    sequence, offset = packer.place(piece[3])
                    held[sequence].append((*piece, sequence, offset))
                packer.close_fullest(MOST_OPEN)
                yield from released(held.keys() - packer.is_open(), False)
        yield from released(set(held), True)

    return rows.mapInArrow(run, schema)


def repack_open(packed: DataFrame, capacity: int = 4096) -> DataFrame:
    """``packed``, with the pieces of its open sequences packed again across tasks.

    ``packed`` is read three times; give it stored. Columns other than the
    place of a piece pass through, so ``ids`` may be left out or replaced.
    """
    left = packed.where("open")
    tasks = -(-left.count() // MOST_REPACKED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids of the first pass are not negative.
        packer = SumOfSquares(capacity, -((TaskContext.get().partitionId() + 1) << 32))
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(-lengths, kind="stable")
            placed = np.array([packer.place(n) for n in lengths[order].tolist()], np.int64)
            batch = batch.take(pa.array(order))
            for column, values in (("sequence_id", placed[:, 0]), ("offset", placed[:, 1])):
                at = batch.schema.get_field_index(column)
                batch = batch.set_column(at, batch.schema.field(at), pa.array(values))
            yield batch

    if not tasks:
        return packed.drop("open")
    again = left.repartition(tasks).mapInArrow(run, packed.schema)
    return packed.where("not open").unionByName(again).drop("open")
