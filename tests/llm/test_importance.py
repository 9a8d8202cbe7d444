import math
import random
from collections import Counter
from zlib import crc32

import pytest

from touchline.llm.importance import BUCKETS, resampled


def test_documents_like_the_target_are_drawn(spark):
    pick = random.Random(3)
    def text(words, n):
        return " ".join(pick.choices(words, k=n))
    good, bad = [f"good{i}" for i in range(50)], [f"bad{i}" for i in range(50)]
    rows = [(i, text(good if i % 4 else bad, pick.randint(20, 80))) for i in range(800)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    target = spark.createDataFrame([(i,) for i in range(100) if i % 4], "doc_id long")
    found = resampled(docs, target, 0.75).collect()
    kept = [r.doc_id for r in found if r.kept]
    assert len(found) == 800 and len(kept) == 600
    assert all(i % 4 for i in kept)
    assert sorted(kept) == sorted(r.doc_id for r in resampled(docs.repartition(7), target, 0.75).collect() if r.kept)


def test_weights_equal_brute_force(spark):
    """Weights follow from the counts of hashed words and word pairs, taken one by one."""
    buckets = BUCKETS
    pick = random.Random(8)

    def found_in(text):
        hashes = [crc32(word.lower().encode()) for word in text.split()]
        mixed = [(a * 0x9E3779B1 + b * 0x85EBCA77) % 2**64 for a, b in zip(hashes, hashes[1:])]
        return [h % buckets for h in [*hashes, *(m ^ (m >> 29) for m in mixed)]]

    texts = {i: " ".join(pick.choices(["Ab", "cd", "é", "x1", "y", "z"], k=pick.randint(0, 30))) for i in range(60)}
    texts[60] = "long " * 30_000
    everything = Counter(b for text in texts.values() for b in found_in(text))
    target = Counter(b for i in range(0, 60, 3) for b in found_in(texts[i]))
    overall = {b: (everything[b] + 1) / (everything.total() + buckets) for b in range(buckets)}
    moved = {b: (target[b] + 1) / (target.total() * overall[b] + 1) for b in range(buckets)}
    whole = sum(overall[b] * moved[b] for b in range(buckets))
    expected = {i: sum(math.log(moved[b] / whole) for b in found_in(text)) for i, text in texts.items()}

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    chosen = spark.createDataFrame([(i,) for i in range(0, 60, 3)], "doc_id long")
    rows = resampled(docs, chosen, 0.5).collect()
    assert {r.doc_id: r.log_weight for r in rows} == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (2, "a b"), (2, "a b")], "doc_id long, text string")
    nobody = spark.createDataFrame([], "doc_id long")
    assert {r.log_weight for r in resampled(docs, nobody, 0.5).collect()} == {0.0}
    assert resampled(docs.limit(0), nobody, 0.5).count() == 0
    assert not any(r.kept for r in resampled(docs, nobody, 0.0).collect())
