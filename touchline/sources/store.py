"""Where stored tables live, and how they are replaced.

Stored tables (sessions, purchases, the projection, loaded shards) go under a
store root on shared storage. The root is the session setting
``touchline.store.dir`` when given, else a ``touchline`` folder under the
cluster's checkpoint folder (``spark.checkpoint.dir``). Only when neither is
set, as in a local session, is a private temporary folder made and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_SETTING = "touchline.store.dir"
CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local one only if unset."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get(CHECKPOINT_SETTING, None)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="touchline-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def store_root(spark: SparkSession) -> str:
    configured = spark.conf.get(STORE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/touchline"


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder under the store root for one run of a job."""
    return f"{store_root(spark)}/{name}-{uuid.uuid4().hex}"


def _grouped_for(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows grouped by output partition before a partitioned write.

    The rebalance hint lets adaptive execution send each partition's rows to
    few tasks (few files per partition) while still splitting a partition
    that is too large for one task, such as a busy device's bucket.
    """
    return df.hint("rebalance", *partition_by)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` completely with ``df``."""
    if partition_by:
        _grouped_for(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(
            path
        )
    else:
        df.write.mode("overwrite").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Dynamic partition overwrite stages the new files and swaps whole
    partitions at commit, so rerunning the same write gives the same table.
    """
    (
        _grouped_for(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# Hash buckets of the keyed stores. A bucket is the unit of rewrite: more
# buckets make each incremental rewrite smaller.
DEFAULT_BUCKETS = 64

BUCKET = "bucket"

def purchase_bucket(buckets: int, purchase_id: Column | None = None) -> Column:
    pid = F.col("purchaseId") if purchase_id is None else purchase_id
    return F.pmod(F.xxhash64(pid), F.lit(buckets)).cast("int")


def user_bucket(buckets: int, user_id: Column | None = None) -> Column:
    uid = F.col("userId") if user_id is None else user_id
    return F.pmod(F.xxhash64(F.coalesce(uid, F.lit("")), uid.isNull()), F.lit(buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def bucket_values(df: DataFrame) -> list[int]:
    """Distinct buckets of ``df``; at most the bucket count, so safe to collect."""
    return sorted(r[0] for r in df.select(BUCKET).distinct().collect())


def stable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Spark otherwise keeps a job's shuffle files until the driver happens to collect its garbage.
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the store root and read back.

    Like ``stable`` it cuts the lineage; the files are compressed, and the
    shuffle files behind ``df`` are deleted once it is written.
    """
    return _written_to(new_store(df.sparkSession, name), df)


@contextmanager
def written_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as ``written`` gives it, but its files are deleted when the block ends.

    What is made from it must be stored inside the block.
    """
    spark = df.sparkSession
    path = new_store(spark, name)
    try:
        yield _written_to(path, df)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def _written_to(path: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_DELETE_SHUFFLES)
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DELETE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
