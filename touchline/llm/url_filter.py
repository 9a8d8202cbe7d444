"""Allowing and blocking urls by host and path, the longest fitting entry deciding.

Entries sit in a trie over host labels from the right (``com``, ``example``,
``www``) and then path segments from the left, so one walk along a url meets
every entry that fits it. An entry fits its host and all subdomains, where the
url's path starts with the entry's path. Urls without an entry get the default
verdict.

A trie holds at most ``MOST_ENTRIES`` entries and travels with the tasks; a
longer list is applied in several passes that keep the longest entry so far.

Odd input: a null url, or one without ``://``, has an empty host and path and
gets the default verdict; repeated rows are judged one by one.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.texts import lower_ascii

ALLOW, BLOCK = "allow", "block"
MOST_ENTRIES = 200_000


@dataclass(frozen=True)
class Entry:
    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    below: dict[str, _Node] = field(default_factory=dict)
    # Entries that end inside the next path segment, by that segment's beginning.
    ends: dict[str, Entry] = field(default_factory=dict)
    lengths: list[int] = field(default_factory=list)  # of these beginnings, longest first
    whole: Entry | None = None  # an entry without a path
    paths: _Node | None = None  # where the host ends and the path begins


class UrlTrie:
    def __init__(self, entries: list[Entry]):
        self.root = _Node()
        for entry in entries:
            node = self.root
            for label in reversed(entry.host.lower().split(".")):
                node = node.below.setdefault(label, _Node())
            if not entry.path:
                node.whole = entry
                continue
            node.paths = node.paths or _Node()
            node = node.paths
            *segments, last = entry.path.split("/")
            for segment in segments:
                node = node.below.setdefault(segment, _Node())
            node.ends[last] = entry
            if len(last) not in node.lengths:
                node.lengths = sorted([*node.lengths, len(last)], reverse=True)

    def longest(self, host: str, path: str) -> Entry | None:
        """The fitting entry with the longest host and path together."""
        found: list[Entry] = []
        segments = path.split("/") if path else []
        node = self.root
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            if node.whole:
                found.append(node.whole)
            under = node.paths
            for segment in segments:
                if under is None:
                    break
                begins = (segment[:n] for n in under.lengths if n <= len(segment))
                fitting = next((begin for begin in begins if begin in under.ends), None)
                if fitting is not None:
                    found.append(under.ends[fitting])
                under = under.below.get(segment)
        return max(found, key=lambda e: (len(e.name), len(e.host)), default=None)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host, and path without query and fragment; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (
        lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
        F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
    )


def judge_urls(
    pages: DataFrame, entries: list[Entry], default: str = ALLOW, id: str = "page_id", url: str = "url"
) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` (the deciding entry or null) and ``verdict``."""
    host, path = host_and_path(pages[url])
    rows = pages.select(
        pages[id].alias("id"),
        host.alias("host"),
        path.alias("path"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(default).alias("verdict"),
        F.lit(-1).alias("host_length"),
    )
    for start in range(0, len(entries), MOST_ENTRIES):
        rows = rows.mapInArrow(_applied(entries[start : start + MOST_ENTRIES]), rows.schema)
    return rows.select(F.col("id").alias(id), "host", "path", "rule", "verdict")


def _applied(entries: list[Entry]):
    def run(batches):
        trie = UrlTrie(entries)
        for batch in batches:
            rows = batch.to_pydict()
            for at, (host, path) in enumerate(zip(rows["host"], rows["path"])):
                entry = trie.longest(host, path)
                before = (len(rows["rule"][at] or ""), rows["host_length"][at])
                if entry and (len(entry.name), len(entry.host)) > before:
                    rows["rule"][at], rows["verdict"][at] = entry.name, entry.verdict
                    rows["host_length"][at] = len(entry.host)
            yield pa.RecordBatch.from_pydict(rows, schema=batch.schema)

    return run
