import random

from touchline.llm import url_filter
from touchline.llm.url_filter import Entry, UrlTrie, judge_urls

ENTRIES = [
    Entry("allow", "com", "/"),
    Entry("block", "example.com", "/en/"),
    Entry("allow", "www.example.com", "/en/"),
    Entry("block", "net"),
    Entry("allow", "a.net", "/x/y"),
]


def by_brute_force(host, path, entries):
    fits = [
        e for e in entries if (host == e.host or host.endswith("." + e.host)) and path.startswith(e.path)
    ]
    return max(fits, key=lambda e: (len(e.name), len(e.host)), default=None)


def test_trie_equals_trying_every_entry():
    pick = random.Random(5)
    labels, segments = ["a", "b", "com", "net"], ["", "x", "xy", "en"]
    def host():
        return ".".join(pick.choices(labels, k=pick.randint(1, 3)))
    def path():
        return "".join("/" + s for s in pick.choices(segments, k=pick.randint(0, 3)))
    entries = list({e.name: e for e in (Entry("block", host(), path()) for _ in range(60))}.values())
    trie = UrlTrie(entries)
    for _ in range(3000):
        h, p = host(), path()
        assert trie.longest(h, p) == by_brute_force(h, p, entries), (h, p)


def test_urls(spark, monkeypatch):
    urls = [
        (1, "http://Blog.Example.COM/en/1?x=/en/"),
        (2, "https://www.example.com/en/2#top"),
        (3, "https://example.com"),
        (4, "https://b.net?q=1"),
        (5, "https://a.net/x/yz/"),
        (6, "example.com/en/"),
        (None, None),
        (7, "x://h#a://b/c"),
    ]
    pages = spark.createDataFrame([(*u, "v") for u in urls], "page_id long, url string, verdict string")
    expected = {
        1: ("blog.example.com", "/en/1", "example.com/en/", "block"),
        2: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        3: ("example.com", "", None, "allow"),
        4: ("b.net", "", "net", "block"),
        5: ("a.net", "/x/yz/", "a.net/x/y", "allow"),
        6: ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        7: ("h", "", None, "allow"),
    }
    for most in (200_000, 2):  # one pass, and several
        monkeypatch.setattr(url_filter, "MOST_ENTRIES", most)
        assert {r[0]: tuple(r)[1:] for r in judge_urls(pages, ENTRIES).collect()} == expected
    assert judge_urls(pages.limit(0), ENTRIES).count() == 0
