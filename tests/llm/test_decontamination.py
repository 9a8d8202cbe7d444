import random
from itertools import combinations

import numpy as np

from touchline.llm import decontamination
from touchline.llm.decontamination import MASKS, leaks, longest_agreement, without_leaks


def test_masks_meet_every_tenword_stretch_with_two_changes():
    for changed in combinations(range(10), 2):
        assert any(
            not any(at + o in changed for o in mask) for mask in MASKS for at in range(10 - mask[-1])
        ), changed


def test_longest_agreement_equals_brute_force():
    pick = random.Random(8)
    for _ in range(1500):
        agree = np.array([pick.random() < 0.8 for _ in range(pick.randint(0, 25))], bool)
        start, end = longest_agreement(agree, 0.8)
        longest = max(
            (b - a for a in range(len(agree) + 1) for b in range(a, len(agree) + 1)
             if agree[a:b].sum() >= 0.8 * (b - a) - 1e-9)
        )
        assert end - start == longest and agree[start:end].sum() >= 0.8 * longest - 1e-9


def test_passages_with_changed_words_are_found(spark, monkeypatch):
    pick = random.Random(6)
    def text(n, tag):
        return [f"{tag}{pick.randrange(500)}" for _ in range(n)]
    items = {i: text(pick.randint(12, 40), "b") for i in range(20)} | {20: ["just", "four", "words", "here", "and", "two"]}
    rows = [(1000, " ".join(text(300, "b"))), (1001, None), (1002, ""), (1003, "just four")]
    for i, words in items.items():
        changed = list(words)
        for at in range(3, len(changed), 6):
            changed[at] = "changed"
        rows.append((i, " ".join([*text(30, "o"), *changed, *text(20, "o")]).upper()))
    rows.append(rows[-1])
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, leaks int")
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in items.items()] + [(None, None), (99, "")], "item_id long, text string"
    )
    for part in (20_000_000, 900):  # in one pass, and in several
        monkeypatch.setattr(decontamination, "PART_CHARS", part)
        found = {(r.doc_id, r.item_id) for r in leaks(docs, benchmark).collect()}
        assert found == {(i, i) for i in items}
        clean = without_leaks(docs, benchmark)
        assert clean.columns == docs.columns
        assert sorted(r.doc_id for r in clean.collect()) == [1000, 1001, 1002, 1003]
    assert leaks(docs, benchmark.limit(0)).count() == 0
    assert leaks(docs.limit(0), benchmark).count() == 0


def test_stretches_equal_a_brute_force_search():
    pick = random.Random(4)
    for _ in range(600):
        agree = np.array([pick.random() < 0.75 for _ in range(pick.randint(0, 24))], bool)
        found = list(decontamination.agreements(agree, 0.8, 5))
        good = [
            (a, b) for a in range(len(agree)) for b in range(a + 5, len(agree) + 1)
            if agree[a] and agree[b - 1] and agree[a:b].sum() >= 0.8 * (b - a) - 1e-9
        ]
        assert set(found) <= set(good) and bool(found) == bool(good)
        if good:
            assert found[0][1] - found[0][0] == max(b - a for a, b in good)
        assert all(any(a < d and c < b for c, d in found) for a, b in good)  # none is left out


def test_all_passages_short_items_and_shared_openings(spark):
    item = [f"w{i}" for i in range(60)]
    opening = "which of the following statements is true about"
    docs = [
        (1, " ".join([*item[:20], *(f"x{i}" for i in range(20)), *item[40:]])),
        (2, f"{opening} tax law and other things"),
        (3, "say three little words to me"),
        (4, "three little birds, little words"),
        (5, "long text " * 50_000 + " ".join(item[5:30])),
    ]
    items = [(1, " ".join(item)), (2, f"{opening} cells in plants"), (3, "three little words"), (4, "me")]
    found = leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, 0, 20, 20), (1, 1, 40, 60, 20), (3, 3, 1, 4, 3), (5, 1, 100_000, 100_025, 25)
    ]
