import math
import random
import zlib
from collections import Counter

import numpy as np

from touchline.llm import language_model
from touchline.llm.language_model import LogBilinear, scored


def corpus(n):
    """Made-up sentences in which each word mostly decides the next."""
    pick = random.Random(1)
    for i in range(n):
        words = ["w0"]
        for _ in range(60):
            words.append(f"w{(int(words[-1][1:]) * 7 + pick.choice([1, 1, 1, 2])) % 40}")
        yield i, " ".join([*words, f"Rare{i}"])


def test_probabilities_add_up_to_one():
    model = LogBilinear(50, np.arange(50.0, 0, -1), growth=3)
    rng = np.random.default_rng(1)
    model.weights = model.weights + rng.normal(0, 0.5, len(model.weights))
    words, contexts = np.tile(np.arange(50), 50), np.repeat(np.arange(50), 50)
    logs = model.log_probabilities(words, contexts, contexts[::-1].copy())
    assert np.allclose(np.exp(logs).reshape(50, 50).sum(axis=1), 1, atol=1e-4)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 30)
    monkeypatch.setattr(language_model, "SYMBOLS", 25)
    monkeypatch.setattr(language_model, "MINIBATCH", 256)
    rows = [*corpus(600), (None, None), (9999, " "), (4, "w1 w1")]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, score double")
    found = scored(docs, rounds=2).collect()
    assert len(found) == len(rows)

    def split(text):
        return [*(text or "").encode().lower().split(), b""]

    def is_held_out(i):
        return zlib.crc32(str("" if i is None else i).encode()) % 5 == 1

    counts = Counter(w for i, t in rows if not is_held_out(i) for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter(
        (
            i,
            is_held_out(i),
            len(split(t)),
            sum(counts[w] > 0 for w in split(t)),
            round(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in split(t)), 6),
        )
        for i, t in rows
    )
    assert expected == Counter(
        (r.doc_id, r.held_out, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found
    )
    assert {r.train_tokens for r in found} == {total}
    unseen = [r for r in found if r.held_out]
    # The context tells much about the next word, which counts alone can't use.
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)
    assert scored(docs.limit(0)).count() == 0
