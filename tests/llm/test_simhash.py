import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from touchline.llm import simhash
from touchline.llm.simhash import bucket_links, fingerprint, fingerprints, groups, one_per_group


def near_values(pick, centres=30):
    values = set()
    for _ in range(centres):
        centre = pick.getrandbits(64)
        for _ in range(pick.randint(1, 40)):
            value = centre
            for _ in range(pick.randint(0, 5)):
                value ^= 1 << pick.randrange(64)
            values.add(value)
    return sorted(values)


def groups_by_brute_force(values, radius):
    parent = list(range(len(values)))
    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius:
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return [root(i) for i in range(len(values))]


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_of_whole_text():
    def slow(text):
        words = text.lower().split()
        if not words:
            return 0
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    for text in ("", " ", "one", "Two words", "a b c", "a  b\nc d a b c é", "x " * 70):
        assert fingerprint(text.encode()) == slow(text)


def test_links_connect_all_within_the_radius():
    for radius in (0, 1, 3, 4, 7):
        values = near_values(random.Random(radius), 12)
        links = bucket_links(np.array(values, np.uint64), np.zeros(len(values), int), radius)
        parent = groups_by_brute_force(values, radius)
        assert all((values[a] ^ values[b]).bit_count() <= radius for a, b in links)
        assert len(links) == len(values) - len(set(parent))


def test_groups_equal_brute_force(spark, monkeypatch):
    values = near_values(random.Random(1))
    expected = groups_by_brute_force(values, 3)
    marked = spark.createDataFrame([(i, signed(v)) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    marked = marked.select(F.struct("doc_id").alias("document"), "fingerprint").checkpoint()
    for most in (4096, 5):  # whole buckets, and large ones in parts
        monkeypatch.setattr(simhash, "MOST_IN_BUCKET", most)
        found = {r.doc_id: r.component_id for r in groups(marked).select("document.doc_id", "component_id").collect()}
        assert [found[i] for i in range(len(values))] == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text + " end", "b"), (9, "other words here", "c"), (9, "other words here", "c")]
    rows += [(None, None, "d"), (8, "", "e"), (9, "nothing like it", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.fingerprint for r in kept.collect()) == ["b", "c", "d", "f"]
    assert one_per_group(docs.limit(0)).count() == 0
    assert fingerprints(docs.limit(0)).count() == 0
