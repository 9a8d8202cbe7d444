import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from touchline.llm.target_sampling import BUCKETS, Draw, kth_key, target_sample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % BUCKETS for f in words + pairs]


def brute_force(docs, target, draw):
    """(id, features, weight, score, rank) of every row, from plain loops."""
    found = [(id, *features(text)) for id, text in docs]
    overall = Counter(b for _, _, own in found for b in own)
    wanted = Counter(b for text in target for b in features(text)[1])
    s, t = overall.total() + BUCKETS, wanted.total() + BUCKETS
    rows = []
    for id, n_words, own in found:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((overall[b] + 1) * t))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        drawn = int(hashlib.sha256(f"{draw.seed}:{id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows.append((n_words, (id, len(own), weight, weight + noise)))
    long_enough = sorted((r for n, r in rows if n >= draw.min_words), key=lambda r: (-r[3], r[0]))
    k = draw.percent * len(long_enough) // 100
    return Counter(
        [(*r, n + 1 if n < k else None) for n, r in enumerate(long_enough)]
        + [(*r, None) for n, r in rows if n < draw.min_words]
    )


def test_equals_a_brute_force_draw(spark):
    pick = random.Random(3)
    words = ["the", "The", "cell", "Zürich", "x1", "don't", "a-b", "naïve", "42", "東京"]
    docs = [(i, " ".join(pick.choices(words, k=pick.randint(0, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "cell the " * 40_000), (7, "the cell " * 15), (7, "the cell " * 15)]
    target = ["the cell the cell x1", "cell x1", None]
    frame = spark.createDataFrame([(*d, 0, "clash") for d in docs], "doc_id long, text string, score int, key string")
    found = target_sample(frame.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"))
    assert Counter(map(tuple, found.collect())) == brute_force(docs, target, Draw())


def test_kth_key_with_many_ties(spark):
    pick = random.Random(5)
    keys = [(pick.choice([-3, 0, 0, 0, 9]), pick.choice([None, *range(40)])) for _ in range(3000)]
    rows = spark.createDataFrame([(k,) for k in keys], "key struct<score: long, id: long>").repartition(4).cache()
    in_order = sorted(keys, key=lambda k: (k[0], k[1] is not None, k[1] or 0))
    for k in (1, 2, 700, 1500, 2999, 3000):
        assert tuple(spark.range(1).select(kth_key(rows, k).alias("key")).first().key) == in_order[k - 1]
    rows.unpersist()


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c " * 9), (1, "a b c " * 9), (2, None)], "doc_id long, text string")
    none = docs.select("text").limit(0)
    half = Draw(percent=50)
    assert {(r.doc_id, r.rank) for r in target_sample(docs, none, half).collect()} >= {(2, None)}
    assert target_sample(docs, none, half).where(F.col("rank") == 1).count() == 1
    assert target_sample(docs.limit(0), none).count() == 0
