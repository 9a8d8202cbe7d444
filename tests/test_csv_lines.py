"""Reading shard lines: header binding, quarantine reasons, gzip shards."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from touchline.sources import tables
from touchline.sources.gzip_shards import read_clickstream_shards, read_shard_lines

# Two made-up shard files; the second lists eventTime before eventType and
# starts with a byte-order mark. Lines cover quoting, CRs, blanks and dirt.
FILE_A = [
    "userId,eventId,eventType,eventTime,attributes",
    "u1,e1,app_open,2026-04-24 10:00:00,\"{'campaign_id': 'c1', 'channel_id': 'push'}\"",
    "u1,e2,purchase,2026-04-24T10:05:00Z,{'purchase_id': 'p1'}\r",
    "",
    "u2,e3,search_product,,{'query': 'x'}",
    "u2,e4,app_open,2026-04-24 11:00:00,",
    "u2,e5,purchase,2026-04-24 11:01:00,{'purchase_id': 'p",
    "u3,e6,app_close,2026-04-24 11:02:00",
    ",e7,app_open,2026-04-24 11:03:00,\"{\"\"campaign_id\"\": \"\"c2\"\"}\"",
    " u4 ,e8, app_open,2026-04-24 11:04:00,{'campaign_id': 'c3'}",
]
FILE_B = [
    "\ufeffuserId,eventId,eventTime,eventType,attributes",
    "u5,e9,2026-04-25 08:00:00,app_open,\"{'campaign_id': 'c4', 'channel_id': 'sms'}\"",
    "u5,e10,2026-13-01 08:00:00,purchase,{'purchase_id': 'p2'}",
]
FILE_EMPTY = ["userId,eventId,eventType,eventTime,attributes"]


def _lines(spark):
    rows = []
    for name, lines in (("a.csv.gz", FILE_A), ("b.csv.gz", FILE_B), ("c.csv.gz", FILE_EMPTY)):
        rows += [(f"shards/{name}", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "sourceFile string, lineNo long, line string")


def test_gzip_shards_round_trip(spark, scratch_dir):
    for name, lines in (("2026-04-24/a.csv.gz", FILE_A), ("2026-04-25/b.csv.gz", FILE_B)):
        path = os.path.join(scratch_dir, "mobile", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
    with open(os.path.join(scratch_dir, "mobile", "notes.txt"), "w") as f:
        f.write("not a shard\n")
    lines = read_shard_lines(spark, scratch_dir)
    got = sorted((r.sourceFile, r.lineNo, r.line) for r in lines.collect())
    expected = sorted(
        [("mobile/2026-04-24/a.csv.gz", i + 1, x) for i, x in enumerate(FILE_A)]
        + [("mobile/2026-04-25/b.csv.gz", i + 1, x.lstrip("\ufeff")) for i, x in enumerate(FILE_B)]
    )
    assert got == expected
    typed = read_clickstream_shards(spark, scratch_dir)
    assert typed.count() == 10


def test_shard_folder_given_as_uri(spark, scratch_dir):
    path = os.path.join(scratch_dir, "x", "a.csv.gz")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in FILE_A))
    for folder in (scratch_dir, "file://" + scratch_dir, "file:" + scratch_dir + "/"):
        files = {r.sourceFile for r in read_shard_lines(spark, folder).collect()}
        assert files == {"x/a.csv.gz"}
