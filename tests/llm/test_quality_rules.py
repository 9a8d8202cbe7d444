import random
from statistics import fmean, pvariance

import pytest
from pyspark.sql import functions as F

from touchline.llm.quality_rules import (
    Limits,
    beta_prior,
    host_verdicts,
    judged,
    kept_documents,
    measure,
    measured,
)


def plain(n, tag="w"):
    return " ".join(f"{tag}{i}" for i in range(n))


def repeated_by_brute_force(words):
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    return len(inside)


def test_measures_of_odd_texts():
    for text in ("", " \n ", "a b", "a b c a b c", "x x x x x", "é# ü*\n\n é# ü*\nq\nq\n q", "a b c d a b c"):
        words = text.encode().split()
        found = measure(text.encode())
        lines = [line for line in text.split("\n") if line.strip()]
        assert found[:5] == (
            len(words),
            sum(len(w.decode()) for w in words),
            sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)),
            repeated_by_brute_force(words),
        ), text


def test_only_hosts_that_nearly_always_fail_are_rejected(spark):
    rows = [(i, plain(60, f"a{i}x"), "good", True) for i in range(60)]
    rows += [(100 + i, "too short", "good", True) for i in range(10)]
    rows += [(200 + i, "too short", "bad", True) for i in range(200)]
    rows += [(500, plain(60), "bad", True), (501, plain(60), "new", False), (502, None, None, None)]
    rows += [(503, plain(80, "n"), None, None), (503, plain(80, "n"), None, None)]
    # "kept" and "host" clash with the operator's own names.
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean")
    docs = docs.withColumn("host", F.lit("x"))
    limits = Limits()
    stats = measured(docs, ["doc_id"], limits=limits)
    result = judged(stats, host_verdicts(stats)).select("document.doc_id", "kept", "host_rejected")
    kept = {r.doc_id for r in result.collect() if r.kept}
    assert kept == {*range(60), 501, 503}
    documents = kept_documents(docs)
    assert documents.columns == docs.columns
    assert sorted(r.doc_id for r in documents.collect()) == sorted([*range(60), 501, 503, 503])


def test_prior_leaves_out_chance():
    """Hosts drawn from a known prior give its strength back, however few documents they have."""
    pick = random.Random(4)
    for strength in (5, 40):
        sizes = [pick.choice([2, 5, 20]) for _ in range(20_000)]
        chances = [pick.betavariate(0.3 * strength, 0.7 * strength) for _ in sizes]
        rates = [sum(pick.random() < p for _ in range(n)) / n for n, p in zip(sizes, chances)]
        found = beta_prior(fmean(rates), pvariance(rates), fmean(1 / n for n in sizes))
        assert found == (pytest.approx(0.3, rel=0.05), pytest.approx(strength, rel=0.25))
    assert beta_prior(0.5, 0.25, 1.0) == (0.5, 1000)  # one document per host says nothing about hosts


def test_host_rates_equal_brute_force(spark):
    pick = random.Random(5)
    hosts = {f"h{n}": [pick.random() < n / 12 for _ in range(pick.randint(1, 30))] for n in range(12)}
    rows = spark.createDataFrame([(h, f) for h, fails in hosts.items() for f in fails], "host string, failed boolean")
    rates = {h: fmean(fails) for h, fails in hosts.items()}
    mean, variance = fmean(rates.values()), pvariance(rates.values())
    chance = fmean(1 / len(fails) for fails in hosts.values())
    strength = (1 - chance) / (variance / (mean * (1 - mean)) - chance) - 1
    assert 2 < strength < 1000
    expected = {h: (sum(f) + mean * strength) / (len(f) + strength) for h, f in hosts.items()}
    assert {r.host: r.host_failure_rate for r in host_verdicts(rows).collect()} == pytest.approx(expected)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert kept_documents(docs).count() == 0
