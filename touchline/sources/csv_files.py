"""Reading exported CSV files, plain or compressed, by the names in their header.

Fields may hold commas, quotes, backslashes and line breaks. A quoted empty
field is empty text; an unquoted one is null. Since a field can hold a line
break, each file is read by one task from its start; exports of many files
are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import CLICKSTREAM_COLUMNS, require_columns
from touchline.sources.gzip_shards import relative_path
from touchline.sources.ledger import LEDGER_COLUMNS, read_purchases

# Stands for a quoted empty field while Spark takes unquoted ones as null.
_EMPTY = "\u0000"


def read_headed_csv(
    spark: SparkSession, folder: str, columns: tuple[str, ...], pattern: str = "*.csv"
) -> DataFrame:
    """``sourceFile`` (relative to ``folder``) and ``columns`` as text, from all files under it.

    Fails if the header lacks one of the columns, or if a file's header
    differs from the others', rather than reading a field under a wrong name.
    """
    reader = spark.read.options(
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        emptyValue=_EMPTY,
        enforceSchema=False,
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    header = reader.csv(folder)
    require_columns(header, columns)
    rows = reader.schema(header.schema).csv(folder)
    text = [F.when(rows[c] == _EMPTY, "").otherwise(rows[c]).alias(c) for c in columns]
    return rows.select(
        relative_path(F.col("_metadata.file_path"), folder).alias("sourceFile"), *text
    )


def read_clickstream_export(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Exported events; an unreadable time is null."""
    rows = read_headed_csv(spark, folder, CLICKSTREAM_COLUMNS, pattern)
    time = F.col("eventTime").try_cast("timestamp")
    return rows.select(*CLICKSTREAM_COLUMNS).withColumn("eventTime", time)


def read_ledger_export(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Exported ledger rows, typed as purchases, with the file each came from."""
    rows = read_headed_csv(spark, folder, LEDGER_COLUMNS, pattern)
    return read_purchases(rows, keep=("sourceFile",))
