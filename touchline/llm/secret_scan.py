"""Finding credentials in texts with regular expressions behind a trigram index.

Each rule's expression is parsed into a Boolean query over trigrams that any
match must contain. Every batch of texts gets an inverted index of the
trigrams those queries name; intersecting and joining its postings leaves a
few candidate texts per rule, and only those are searched with the
expression. A rule whose expression promises no trigram searches every text.

Odd input: a null text is empty and has no spans; repeated rows are searched
one by one; texts are searched whole, however long.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.texts import map_documents, strings


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds spans; those whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule(
        "assign",
        r"((?ai:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

# A query is a list of alternatives for each stretch of fixed text; every
# stretch must occur: [{"password", "token"}, {"key"}].
_MOST_STRINGS = 64


def _fixed_texts(parsed) -> list[set[str]]:
    """Stretches of text that every match contains, each as its possible spellings."""
    stretches: list[set[str]] = []
    open_: set[str] = {""}

    def close() -> None:
        nonlocal open_
        stretches.append(open_)
        open_ = {""}

    def extend(spellings: set[str]) -> None:
        nonlocal open_
        if len(open_) * len(spellings) > _MOST_STRINGS:
            close()
        open_ = {a + b for a, b in product(open_, spellings)}

    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            extend({chr(value).lower()})
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            extend({chr(v).lower() for _, v in value})
        elif name == "SUBPATTERN":
            inner = _fixed_texts(value[-1])
            extend(inner[0]) if len(inner) == 1 else (close(), stretches.extend(inner))
        elif name == "BRANCH":
            branches = [_fixed_texts(branch) for branch in value[1]]
            if all(len(branch) == 1 for branch in branches):
                extend(set().union(*(branch[0] for branch in branches)))
            else:
                close()
        elif name == "MAX_REPEAT" and value[:2] == (0, 1) and len(_fixed_texts(value[2])) == 1:
            extend({""} | _fixed_texts(value[2])[0])
        else:
            close()
            if name == "MAX_REPEAT" and value[0] > 0:
                stretches.extend(_fixed_texts(value[2]))
                close()
    stretches.append(open_)
    return stretches if len(stretches) == 1 else [s for s in stretches if s != {""}] + [{""}]


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """What a text must contain to match: all of (any of (all of trigrams)).

    Empty if the pattern promises no trigram. Trigrams are in lower case.
    """
    query = []
    for spellings in _fixed_texts(re._parser.parse(pattern)):
        choices = [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in spellings]
        if all(choices):
            query.append(choices)
    return query


class TrigramIndex:
    """Postings of the wanted trigrams over the texts of one Arrow column."""

    _BLOCK = 1 << 22  # bytes looked at at once

    def __init__(self, texts: pa.Array, wanted: list[str], table: np.ndarray):
        self.size = len(texts)
        data = pa.array(texts.fill_null("").cast(pa.large_binary()))
        _, ends, content = data.buffers()
        if content is None:
            self.postings = {trigram: np.empty(0, np.int64) for trigram in wanted}
            return
        ends = np.frombuffer(ends, np.int64)[data.offset : data.offset + self.size + 1]
        raw = np.frombuffer(content, np.uint8)[: ends[-1]]
        places, numbers = [], []
        for start in range(int(ends[0]), max(int(ends[-1]) - 2, 0), self._BLOCK):
            part = raw[start : start + self._BLOCK + 2].astype(np.uint32)
            found = table[(part[:-2] << 16) | (part[1:-1] << 8) | part[2:]]
            at = np.flatnonzero(found)
            places.append(at + start)
            numbers.append(found[at])
        place = np.concatenate(places) if places else np.empty(0, np.int64)
        number = np.concatenate(numbers) if numbers else np.empty(0, np.uint8)
        text = np.searchsorted(ends, place, "right") - 1
        inside = place + 3 <= ends[np.minimum(text + 1, self.size)]
        self.postings = {
            trigram: np.unique(text[inside & (number == n)]) for n, trigram in enumerate(wanted, 1)
        }

    def matching(self, query: list[list[frozenset[str]]]) -> np.ndarray:
        """Texts that satisfy ``query``."""
        found = np.arange(self.size)
        for choices in query:
            any_of = [self._containing(trigrams) for trigrams in choices]
            found = np.intersect1d(found, np.unique(np.concatenate(any_of)), assume_unique=True)
        return found

    def _containing(self, trigrams: frozenset[str]) -> np.ndarray:
        lists = sorted((self.postings[t] for t in trigrams), key=len)
        found = lists[0]
        for other in lists[1:]:
            found = np.intersect1d(found, other, assume_unique=True)
        return found


@lru_cache(maxsize=4)
def _prepared(rules: tuple[Rule, ...]):
    """Compiled rules with their queries, the trigrams these name, and a table of them."""
    compiled = [(rule, re.compile(rule.pattern), trigram_query(rule.pattern)) for rule in rules]
    wanted = sorted({t for _, _, query in compiled for any_of in query for s in any_of for t in s})
    wanted = [t for t in wanted if t.isascii()]
    if len(wanted) > 255:
        raise ValueError("the rules name more than 255 trigrams; search with fewer rules at once")
    table = np.zeros(1 << 24, np.uint8)
    for number, trigram in enumerate(wanted, 1):
        for a, b, c in product(*({x, x.upper()} for x in trigram)):
            table[(ord(a) << 16) | (ord(b) << 8) | ord(c)] = number
    return compiled, wanted, table


def spans_of(rule: Rule, pattern: re.Pattern, text: str) -> list[tuple[int, int]]:
    """Leftmost, non-overlapping matches of the rule, in code points."""
    return [
        match.span()
        for match in pattern.finditer(text)
        if match.end(rule.group) - match.start(rule.group) >= rule.least
    ]


def scan(texts: pa.Array, rules: tuple[Rule, ...]) -> list[list[tuple[int, int, int]]]:
    """Per text: (start, number of the rule, end) in this order."""
    compiled, wanted, table = _prepared(rules)
    index = TrigramIndex(texts, wanted, table)
    content = strings(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in content]
    for number, (rule, pattern, query) in enumerate(compiled):
        for at in index.matching(query).tolist():
            found[at] += [(s, number, e) for s, e in spans_of(rule, pattern, content[at])]
    return [sorted(spans) for spans in found]


def secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """``document`` (the ``keep`` columns) and ``found``: the spans with kind, start and end."""

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        return {
            "found": [
                [{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in spans]
                for spans in scan(texts, rules)
            ]
        }

    return map_documents(
        docs, scan_batch, "found array<struct<kind: string, start: int, end: int>>", list(keep)
    )
