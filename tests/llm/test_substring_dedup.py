import random
import re
from collections import Counter

from touchline.llm.substring_dedup import without_repeats

SCHEMA = "doc_id long, text string, id long, kept string"


def brute_force(docs, min_words):
    """(id, words, removed, kept text) of every document, comparing runs word by word."""
    split = [(id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for id, text in docs]
    first = {}
    for id, words in split:
        for at in range(len(words) - min_words + 1):
            run = tuple(words[at : at + min_words])
            first[run] = min(first.get(run, id), id)
    rows = Counter()
    for id, words in split:
        gone = set()
        for at in range(len(words) - min_words + 1):
            if first[tuple(words[at : at + min_words])] < id:
                gone.update(range(at, at + min_words))
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        rows[id, len(words), len(gone), kept] += 1
    return rows


def test_equals_comparing_all_runs(spark):
    pick = random.Random(11)
    docs = []
    for id in range(300):
        words = [pick.choice("abcdefgh") + str(pick.randint(0, 9)) for _ in range(pick.randint(0, 60))]
        for _ in range(pick.randint(0, 3)):  # pieces of earlier documents, at any place
            earlier = (docs and pick.choice(docs)[1] or "").split()
            start, at = pick.randint(0, 30), pick.randint(0, len(words))
            words[at:at] = earlier[start : start + pick.randint(3, 25)]
        docs.append((id, pick.choice([" ", "\n", "\t "]).join(words)))
    shared = "this line stands in very many of the documents and has fourteen words é"
    docs += [(id, f"{id} {shared} {id + 1}") for id in range(300, 500)]
    docs += [(500, None), (501, ""), (502, docs[3][1]), (502, docs[3][1]), (502, shared), (503, "a b " * 5000)]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], SCHEMA).repartition(3)
    for min_words, slice_bytes, range_words in ((13, 2000, 500), (13, 10**7, 10**7), (6, 3000, 2000)):
        found = without_repeats(frame, min_words, slice_bytes=slice_bytes, range_words=range_words)
        assert Counter(map(tuple, found.collect())) == brute_force(docs, min_words)


def test_odd_tables(spark):
    run = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(None, run, 1, "x"), (-5, run, 1, "x")], SCHEMA)
    assert {(r.doc_id, r.n_removed) for r in without_repeats(docs).collect()} == {(None, 0), (-5, 20)}
    assert without_repeats(docs.limit(0)).count() == 0
