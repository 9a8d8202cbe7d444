"""All credentials here are made up for the tests."""

import re

import pyarrow as pa

from touchline.llm.secret_scan import RULES, scan, secrets, spans_of, trigram_query

TEXTS = [
    None,
    "",
    "no credentials at all, only a token of thanks",
    "pass" + "word=abc123 PassWD : 'q1w2e3r4' api_key=\"zz9\" é APIKEY=\"zz99zz\"",
    "AKIA" + "B" * 16 + " AKIA" + "C" * 15,
    "0123456789abcdef01234567 0123456789abcdef0123456",
    "token = 00112233445566778899aabbccddeeff",
    "gh" + "p_" + "a1" * 18 + " xo" + "xb-12345678901",
    "ends with pas",
    "sword=123456",
]


def test_index_loses_no_match():
    column = pa.array(TEXTS * 30)
    plain = [
        sorted((s, n, e) for n, r in enumerate(RULES) for s, e in spans_of(r, re.compile(r.pattern), t or ""))
        for t in TEXTS
    ]
    assert scan(column, RULES) == plain * 30
    assert scan(column[7:15], RULES) == (plain * 2)[7:15]
    assert sum(map(len, plain)) >= 9


def test_queries_follow_from_the_patterns():
    assert trigram_query("[0-9]+") == []
    assert trigram_query("abcd[0-9]") == [[frozenset({"abc", "bcd"})]]
    assert {frozenset(c) for c in trigram_query("x?(abc|bcde)")[0]} >= {frozenset({"abc"}), frozenset({"bcd", "cde"})}
    assert trigram_query("(abc)?[0-9]") == []


def test_table(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = {r.document.doc_id: [tuple(s) for s in r.found] for r in secrets(docs).collect()}
    assert found[0] == found[1] == found[2] == []
    assert found[6] == [("assign", 0, 40), ("hex", 8, 40)]
    assert secrets(docs.limit(0)).count() == 0
