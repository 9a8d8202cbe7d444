"""Continuous loading of clickstream shard files as they land.

A Structured Streaming file source watches the landing folder; its
checkpoint records which files each micro-batch took, so a restarted query
resumes after the last committed batch. Each micro-batch is handled by
``foreachBatch``: the files' lines are numbered, bound to their headers and
checked, and the good and bad lines are written to the loaded and quarantine
tables with one partition per shard file. The write is a dynamic partition
overwrite, so a batch that is replayed after a failure (Spark replays the
last uncommitted batch with the same files) replaces its own output instead
of adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.sources.clickstream_csv import TYPED_COLUMNS, classify_lines, loadable, quarantine
from touchline.sources.gzip_shards import SHARD_PATTERN, number_shard_lines
from touchline.sources.store import overwrite_partitions


class ShardStreamLoader:
    """Loads shard files from ``landing`` into ``root/loaded`` and ``root/quarantine``."""

    def __init__(self, spark: SparkSession, landing: str, root: str, pattern: str = SHARD_PATTERN):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.root = root.rstrip("/")
        self.pattern = pattern
        self.loaded_path = f"{self.root}/loaded"
        self.quarantine_path = f"{self.root}/quarantine"
        self.checkpoint_path = f"{self.root}/_checkpoint"

    def _stream(self, files_per_batch: int | None) -> DataFrame:
        reader = (
            self.spark.readStream.format("text")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", self.pattern)
            .option("lineSep", "\n")
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(self.landing).select(
            F.col("_metadata.file_path").alias("_path"), "value"
        )

    def _load_batch(self, batch: DataFrame, epoch_id: int) -> None:
        lines = number_shard_lines(batch, self.landing)
        classified = classify_lines(lines).persist()
        try:
            overwrite_partitions(loadable(classified), self.loaded_path, ["sourceFile"])
            overwrite_partitions(quarantine(classified), self.quarantine_path, ["sourceFile"])
        finally:
            classified.unpersist()

    def start(
        self, available_now: bool = True, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query; with ``available_now`` it stops once all files are in."""
        writer = (
            self._stream(files_per_batch)
            .writeStream.foreachBatch(self._load_batch)
            .option("checkpointLocation", self.checkpoint_path)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute"
        )
        return writer.start()

    def loaded(self) -> DataFrame:
        return self.spark.read.parquet(self.loaded_path).select(*TYPED_COLUMNS)

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine_path).select(
            "sourceFile", "lineNo", "reason", "line"
        )
