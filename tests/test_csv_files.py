"""Exported CSV files read back as they were written."""

from __future__ import annotations

import gzip
import os

import pytest

from touchline.schemas import MissingColumnError
from touchline.sources.csv_files import read_headed_csv, read_ledger_export

# Made up for the test: text that needs care in a CSV file.
VALUES = [
    ("1", "a,b"),
    ("2", 'say "hi"'),
    ("3", "back\\slash\\"),
    ("4", "two\nlines"),
    ("5", "  spaced\t"),
    ("6", ""),
    ("7", None),
    ("007", '"'),
    ("8", "carriage\r\nreturn"),
    ("9", '\\"'),
    (None, "ü"),
]


def test_values_survive_a_plain_csv_file(spark, scratch_dir):
    folder = scratch_dir + "/export"
    frame = spark.createDataFrame(VALUES * 2, "id string, value string").repartition(3)
    frame.write.csv(
        folder,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    rows = read_headed_csv(spark, folder, ("value", "id")).select("id", "value").collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, VALUES * 2))


def test_ledger_shards_bind_by_name(spark, scratch_dir):
    os.makedirs(scratch_dir + "/a/b")
    for name in ("one.csv.gz", "a/b/two.csv.gz"):
        with gzip.open(f"{scratch_dir}/{name}", "wt") as file:
            file.write("isConfirmed,extra,purchaseId,billingCost,purchaseTime\n")
            file.write('true,x,0042," 12.345 ",2026-01-02T03:04:05.123456Z\n')
    rows = read_ledger_export(spark, scratch_dir, "*.gz").collect()
    assert {row["sourceFile"] for row in rows} == {"one.csv.gz", "a/b/two.csv.gz"}
    assert {(row["purchaseId"], str(row["billingCost"]), row["isConfirmed"]) for row in rows} == {
        ("0042", "12.35", True)
    }
    assert rows[0]["purchaseTime"].microsecond == 123456


def test_a_missing_or_moved_column_fails(spark, scratch_dir):
    for name, header in (("one", "id,value"), ("two", "value,id")):
        with open(f"{scratch_dir}/{name}.csv", "w") as file:
            file.write(header + "\n1,2\n")
    with pytest.raises(MissingColumnError, match="amount"):
        read_headed_csv(spark, scratch_dir, ("id", "amount"))
    with pytest.raises(Exception, match="(?i)header"):
        read_headed_csv(spark, scratch_dir, ("id", "value")).collect()
