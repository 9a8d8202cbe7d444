"""Reading a folder of gzipped CSV shards as one table of lines.

All shards are read through one path pattern with Spark's text source.
A gzip file cannot be split, so each file is read whole, in order, by one
task; the line number of a row is therefore its position among its file's
rows as that task produces them. It is recovered from
``monotonically_increasing_id`` (consecutive within a task) minus the
smallest id of the file, using a per-file aggregate that is joined back.
Retries reread the same file into the same partition, so the numbers are
stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.clickstream_csv import read_clickstream

SHARD_PATTERN = "*.csv.gz"


def read_shard_lines(
    spark: SparkSession, folder: str, pattern: str = SHARD_PATTERN
) -> DataFrame:
    """``sourceFile, lineNo, line`` for every line of every matching shard.

    ``sourceFile`` is the shard's path relative to ``folder``; files whose
    names do not match ``pattern`` are ignored. Lines are split on ``\\n``
    only, so a carriage return stays part of the line text.
    """
    base = folder.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .option("lineSep", "\n")
        .text(base)
    )
    return number_shard_lines(raw, base)


def number_shard_lines(raw: DataFrame, base: str) -> DataFrame:
    """Give rows of a text read of whole gzip files their file and line number.

    ``raw`` is the output of Spark's text source over shard files under
    ``base``, or one micro-batch of a stream of it that already carries the
    file path as ``_path``.
    """
    path = F.col("_path") if "_path" in raw.columns else F.col("_metadata.file_path")
    located = raw.select(
        path.alias("_path"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    starts = located.groupBy("_path").agg(F.min("_row").alias("_first"))
    return located.join(starts, on="_path").select(
        relative_path(F.col("_path"), base).alias("sourceFile"),
        (F.col("_row") - F.col("_first") + F.lit(1)).alias("lineNo"),
        "line",
    )


def relative_path(path: Column, base: str) -> Column:
    """The part of a file's ``path`` below the folder ``base``.

    The path is a full URI (scheme and authority included) whether or not
    ``base`` spells them, so the folder is found, not anchored.
    """
    return F.regexp_extract(path, "/" + _path_regex(base) + "/(.*)$", 1)


def _path_regex(base: str) -> str:
    """Regex for the path of ``base`` without its scheme and leading slashes."""
    body = base.split(":", 1)[1] if ":" in base.split("/", 1)[0] else base
    body = body.lstrip("/").rstrip("/")
    special = set(r".^$*+?()[]{}|\\")
    return "".join("\\" + ch if ch in special else ch for ch in body)


def read_clickstream_shards(
    spark: SparkSession, folder: str, pattern: str = SHARD_PATTERN
) -> DataFrame:
    """Typed event rows of every shard in ``folder``, bound by header name."""
    return read_clickstream(read_shard_lines(spark, folder, pattern))
