"""Token counts by byte-pair merging, without producing token ids.

A text's symbols start as single characters. The adjacent pair whose merged
form ranks best in the vocabulary is merged, again and again, until no
adjacent pair is in the vocabulary. A heap holds the mergeable pairs and a
linked list the remaining symbols, so a text of n symbols takes O(n log n).
The count is the initial symbols less the merges; a character outside the
vocabulary stands for its UTF-8 bytes and never merges.

Pairs never merge across the start of a word (no vocabulary piece has a word
mark after another character), so words are merged on their own and each
worker remembers the counts of words it has seen, up to a fixed number.

Odd input: a null text is empty and has no tokens; repeated rows are counted
one by one.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.texts import map_documents, strings

WORD_MARK = "▁"  # stands for a space
REMEMBERED_WORDS = 700_000
_CHUNK = re.compile(f"{WORD_MARK}*[^{WORD_MARK}\n]+|{WORD_MARK}+|\n")


def load_ranks(model_path: str) -> dict[str, float]:
    """Vocabulary piece to rank, lowest merged first, of a sentencepiece BPE model."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ranks = {
        model.id_to_piece(i): -model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in ranks):
        raise ValueError("the vocabulary merges across words; texts can't be cut at spaces")
    return ranks


def merged_length(chunk: str, ranks: dict[str, float]) -> int:
    """Tokens left of ``chunk`` after all merges."""
    count = sum(1 if c in ranks else len(c.encode("utf-8", "replace")) for c in chunk)
    end = len(chunk)
    symbols: list[str] = list(chunk)
    following = list(range(1, end + 1))
    previous = list(range(-1, end - 1))
    heap = [
        (ranks[pair], at, pair)
        for at in range(end - 1)
        if (pair := chunk[at : at + 2]) in ranks
    ]
    heapify(heap)
    while heap:
        _, left, pair = heappop(heap)
        right = following[left]
        if right >= end or not symbols[left] or symbols[left] + symbols[right] != pair:
            continue  # one of the two has merged with another since
        symbols[left], symbols[right] = pair, ""
        count -= 1
        after = following[left] = following[right]
        if after < end:
            previous[after] = left
            if (wider := pair + symbols[after]) in ranks:
                heappush(heap, (ranks[wider], left, wider))
        before = previous[left]
        if before >= 0 and (wider := symbols[before] + pair) in ranks:
            heappush(heap, (ranks[wider], before, wider))
    return count


class _Lengths(dict):
    """Remembered lengths of chunks."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__({"": 0})
        self.ranks = ranks

    def __missing__(self, chunk: str) -> int:
        length = merged_length(chunk, self.ranks)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
            self[""] = 0
        self[chunk] = length
        return length


def count_tokens(text: str, lengths: dict[str, int]) -> int:
    if not text:
        return 0
    if "  " in text or text[0] == " " or WORD_MARK in text:
        chunks = _CHUNK.findall(WORD_MARK + text.replace(" ", WORD_MARK))
    else:
        spaced = text.replace(" ", " " + WORD_MARK).replace("\n", " \n ")
        chunks = (WORD_MARK + spaced).split(" ")
    return sum(map(lengths.__getitem__, chunks))


@lru_cache(maxsize=2)
def _lengths(vocabulary: tuple[tuple[str, float], ...]) -> _Lengths:
    return _Lengths(dict(vocabulary))


def token_counts(
    docs: DataFrame, ranks: dict[str, float], limit: int = 4096, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``document`` (the ``keep`` columns), ``n_bytes``, ``n_tokens`` and ``over_limit``.

    ``ranks`` travels with the tasks; its size is that of the vocabulary.
    """
    vocabulary = tuple(ranks.items())

    def count_batch(texts: pa.Array) -> dict[str, list]:
        lengths = _lengths(vocabulary)
        contents = strings(texts)
        counts = [count_tokens(text, lengths) for text in contents]
        return {
            "n_bytes": [len(text.encode("utf-8")) for text in contents],
            "n_tokens": counts,
            "over_limit": [count > limit for count in counts],
        }

    return map_documents(
        docs, count_batch, "n_bytes long, n_tokens long, over_limit boolean", list(keep)
    )
