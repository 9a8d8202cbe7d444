"""Event operators over the given clickstream: parsing, typing, extraction."""

from __future__ import annotations

import json

import pytest

from touchline.operators.events import dedupe_events
from touchline.plans import jobs
from touchline.schemas import MissingColumnError
from touchline.sources import tables


class _Reader:
    """A small reader for JSON objects whose strings may use either quote."""

    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in " \t\r\n":
            self.i += 1

    def string(self) -> str:
        quote = self.s[self.i]
        self.i += 1
        out = []
        while True:
            ch = self.s[self.i]
            if ch == "\\":
                nxt = self.s[self.i + 1]
                out.append({"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(nxt, nxt))
                self.i += 2
            elif ch == quote:
                self.i += 1
                return "".join(out)
            else:
                out.append(ch)
                self.i += 1

    def value(self):
        self.ws()
        ch = self.s[self.i]
        if ch in "'\"":
            return self.string()
        if ch in "{[":
            raise ValueError("nested values are not expected in these tables")
        start = self.i
        while self.i < len(self.s) and self.s[self.i] not in ",} \t\r\n":
            self.i += 1
        token = self.s[start:self.i]
        if token == "null":
            return None
        if token in ("true", "false"):
            return token
        return json.dumps(json.loads(token))

    def obj(self):
        self.ws()
        if self.s[self.i] != "{":
            raise ValueError
        self.i += 1
        out = {}
        self.ws()
        if self.s[self.i] == "}":
            self.i += 1
            return out
        while True:
            self.ws()
            key = self.string()
            self.ws()
            if self.s[self.i] != ":":
                raise ValueError
            self.i += 1
            out[key] = self.value()
            self.ws()
            if self.s[self.i] == ",":
                self.i += 1
                continue
            if self.s[self.i] == "}":
                self.i += 1
                return out
            raise ValueError


def brute_parse(text):
    if text is None:
        return None
    try:
        reader = _Reader(text)
        parsed = reader.obj()
        reader.ws()
        return parsed if reader.i == len(text) else None
    except (ValueError, IndexError):
        return None


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_parse_attributes_matches_a_plain_reader(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = [(r.eventId, r.attributes) for r in jobs.parse_attributes(spark, tables_dir).collect()]
    source = tables.clickstream(spark, tables_dir).select("eventId", "attributes").collect()
    expected = [(r.eventId, brute_parse(r.attributes)) for r in source]

    def key(pair):
        return (pair[0], json.dumps(pair[1], sort_keys=True))

    assert sorted(got, key=key) == sorted(expected, key=key)


def test_typed_events_shape_and_missing_column(spark, tiny):
    typed = jobs.typed_events(spark, tiny)
    assert typed.columns == ["userId", "eventId", "eventType", "eventTime", "attributes"]
    assert typed.schema["attributes"].dataType.simpleString() == "map<string,string>"
    assert typed.count() == tables.clickstream(spark, tiny).count()
    from touchline.operators.events import typed_events

    with pytest.raises(MissingColumnError, match="eventTime"):
        typed_events(tables.clickstream(spark, tiny).drop("eventTime"))


def test_typed_purchases_names_missing_column(spark, tiny):
    from touchline.sources.ledger import typed_purchases

    with pytest.raises(MissingColumnError, match="isConfirmed"):
        typed_purchases(tables.ledger(spark, tiny).drop("isConfirmed"))


def test_dedupe_sorts_no_rows_before_they_are_divided_by_event_id(spark):
    text = [f"string(id) as {name}" for name in ("eventId", "userId", "eventType", "attributes", "sourceFile")]
    times = ["timestamp_seconds(id) as eventTime", "timestamp_seconds(id) as receivedAt"]
    kept = dedupe_events(spark.range(0, 20, numPartitions=4).selectExpr(*text, *times))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.rindex("SortAggregate") < plan.index("Exchange")
    assert kept.count() == 20
