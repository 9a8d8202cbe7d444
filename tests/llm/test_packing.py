import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from touchline.llm import packing
from touchline.llm.packing import SumOfSquares, WordIds, pack, repack_open


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_equal_the_library(tokenizer_json, monkeypatch):
    library = Tokenizer.from_str(tokenizer_json)
    pick = random.Random(9)
    texts = ["", "İstanbul ΑΣ. ΟΔΟΣ", "don't WE'LL 's", "a<|endoftext|>b <|startoftext|>", "क़ क़. é", "a b\x1cc\x85e"]
    texts += ["".join(pick.choices("ab .'ts_<|>İΣ́éé1 \n,", k=pick.randint(1, 20))) for _ in range(2000)]
    words = WordIds(tokenizer_json)
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)  # forgetting changes nothing
    for start in range(0, len(texts), 300):
        part = texts[start : start + 300]
        found = [np.frombuffer(ids, "<u4").tolist() for ids in words.encode([t.encode() for t in part])]
        assert found == [library.encode(t, add_special_tokens=False).ids for t in part]


def test_a_piece_goes_where_the_squares_become_smallest():
    pick = random.Random(2)
    packer = SumOfSquares(20, 0)
    gaps = {}
    for _ in range(400):
        length = pick.randint(1, 12)
        def squares(sequence):
            after = gaps | {sequence: gaps[sequence] - length}
            counts = defaultdict(int)
            for gap in after.values():
                counts[gap] += gap > 0
            return sum(n * n for n in counts.values())
        best = min((squares(s) for s, gap in gaps.items() if gap >= length), default=None)
        sequence, offset = None, None
        sequence, offset = packer.place(length)
        if best is None:
            assert sequence not in gaps and offset == 0
            gaps[sequence] = 20
        else:
            assert squares(sequence) == best
        assert offset == 20 - gaps[sequence]
        gaps[sequence] -= length


def test_every_token_is_packed_once(spark, tokenizer_json, monkeypatch):
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choices(["the", "of", "zebra", "x1"], k=pick.randint(0, 90)))) for i in range(300)]
    rows += [(None, None), (7, "again"), (7, "again"), (1000, "long text " * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    monkeypatch.setattr(packing, "MOST_REPACKED", 150)
    packed = pack(docs, tokenizer_json, capacity=64).checkpoint()
    pieces = repack_open(packed, capacity=64).collect()
    library = Tokenizer.from_str(tokenizer_json)
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.start == 64 * p.piece
        whole[p.document.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows:
        if doc_id != 7:
            ids = [t for _, part in sorted(whole[doc_id]) for t in part]
            assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert len(whole[7]) >= 3
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(p.length for p in pieces)
    assert len(sequences) <= 1.05 * total / 64 + 3
    assert repack_open(pack(docs.limit(0), tokenizer_json).checkpoint()).count() == 0
