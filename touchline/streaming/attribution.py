"""Keeping sessions, the projection and the reports current from two streams.

App events and ledger records arrive as two file streams that interleave in
any way; a purchase can be billed long before or after its event lands, and
a late event can renumber a user's sessions. No watermark can bound that, so
nothing is ever dropped as late. Instead the query keeps its state in
bucketed tables on shared storage and, per micro-batch, recomputes only the
user buckets the batch touches:

1. the batch's events and ledger records are appended to their state tables,
   partitioned by user or purchase bucket and batch id (a replayed batch
   overwrites its own partitions, so nothing doubles);
2. the sessions of users with new events are brought up to date from the
   first time slice the new events touch (``session_state``), with the
   same skew-safe two-level scan as the batch job;
3. buckets whose sessions carry a purchase id with new ledger records are
   added, and the projection of every touched bucket is rebuilt from its
   sessions and the ledger in one join, which reads either side once;
4. per-bucket partial aggregates by campaign and channel, which serve both
   reports, are rebuilt for the same buckets.

The reports read the partials, which are summed across buckets: a campaign's
revenue row is updated in place by replacing the partials of the buckets
that changed. Progress lives in the query checkpoint; all writes are
idempotent per batch, so a restart reaches the same final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from touchline.operators.events import is_attribution_event
from touchline.operators.reports import _leading_channel
from touchline.sources.store import BUCKET, DEFAULT_BUCKETS, path_exists, purchase_bucket
from touchline.schemas import CLICKSTREAM_COLUMNS, PROJECTION_COLUMNS, REVENUE_TYPE, SESSION_COLUMNS
from touchline.sources.ledger import read_purchases
from touchline.sources.store import overwrite_partitions
from touchline.streaming.session_state import IncrementalSessions

EVENT_SCHEMA = StructType(
    [
        StructField("userId", StringType()),
        StructField("eventId", StringType()),
        StructField("eventType", StringType()),
        StructField("eventTime", TimestampType()),
        StructField("attributes", StringType()),
        StructField("receivedAt", TimestampType()),
    ]
)

LEDGER_SCHEMA = StructType(
    [
        StructField("purchaseId", StringType()),
        StructField("purchaseTime", TimestampType()),
        StructField("billingCost", StringType()),
        StructField("isConfirmed", BooleanType()),
        StructField("recordedAt", TimestampType()),
    ]
)

_KIND = "_kind"
_EPOCH = "epoch"
_PURCHASE_BUCKET = "purchaseBucket"


class StreamingAttribution:
    """Sessions, projection and report partials kept current from event and ledger streams."""

    def __init__(
        self,
        spark: SparkSession,
        events_landing: str,
        root: str,
        ledger_landing: str | None = None,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.events_landing = events_landing
        self.ledger_landing = ledger_landing
        self.buckets = buckets
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/state/ledger"
        self.sessionizer = IncrementalSessions(spark, f"{self.root}/state/sessions", buckets)
        self.sessions_path = self.sessionizer.sessions_path
        self.projection_path = f"{self.root}/projection"
        self.partials_path = f"{self.root}/partials/campaign_channels"
        self.checkpoint_path = f"{self.root}/_checkpoint"

    # Input ---------------------------------------------------------------

    def _stream(self, files_per_batch: int | None) -> DataFrame:
        def source(schema: StructType, path: str) -> DataFrame:
            reader = self.spark.readStream.schema(schema)
            if files_per_batch:
                reader = reader.option("maxFilesPerTrigger", files_per_batch)
            return reader.parquet(path)

        # A micro-batch takes no filters or columns into its scan, so events are narrowed here.
        # Those without a time stay, as sessionizing fails on them.
        events = (
            source(EVENT_SCHEMA, self.events_landing)
            .where(is_attribution_event() | F.col("eventTime").isNull())
            .select(F.lit("event").alias(_KIND), *CLICKSTREAM_COLUMNS)
        )
        if self.ledger_landing is None:
            return events
        ledger = source(LEDGER_SCHEMA, self.ledger_landing).select(
            F.lit("ledger").alias(_KIND), *[f.name for f in LEDGER_SCHEMA.fields]
        )
        return events.unionByName(ledger, allowMissingColumns=True)

    # State ---------------------------------------------------------------

    def _process(self, batch: DataFrame, epoch_id: int) -> None:
        if self.ledger_landing is None:  # read once
            self._apply(batch, epoch_id)
            return
        batch = batch.persist()
        try:
            self._apply(batch, epoch_id)
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame, epoch_id: int) -> None:
        events = batch.where(F.col(_KIND) == "event").select(*CLICKSTREAM_COLUMNS)
        event_buckets = self.sessionizer.apply(events, str(epoch_id))

        touched = set(event_buckets)
        if self.ledger_landing is not None:
            records = batch.where(F.col(_KIND) == "ledger").select(
                *[f.name for f in LEDGER_SCHEMA.fields],
                purchase_bucket(self.buckets).alias(_PURCHASE_BUCKET),
                F.lit(epoch_id).alias(_EPOCH),
            )
            new_ids = records.where(F.col("purchaseId").isNotNull()).select("purchaseId")
            if not new_ids.isEmpty():
                overwrite_partitions(records, self.ledger_path, [_PURCHASE_BUCKET, _EPOCH])
                touched |= set(self.sessionizer.owner_buckets(new_ids, event_buckets))
        if not touched or not path_exists(self.spark, self.sessions_path):
            return
        self._rebuild(sorted(touched))

    def _rebuild(self, touched: list[int]) -> None:
        if not path_exists(self.spark, self.ledger_path):
            return
        sessions = self.spark.read.parquet(self.sessions_path).where(F.col(BUCKET).isin(touched))
        records = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)
        projection = sessions.join(read_purchases(records), "purchaseId", "inner").select(
            *PROJECTION_COLUMNS, BUCKET
        )
        # Stores kept by earlier versions have projection buckets, but not the table of partials.
        fill = path_exists(self.spark, self.projection_path) and not path_exists(
            self.spark, self.partials_path
        )
        projection = projection.persist()
        try:
            overwrite_partitions(projection, self.projection_path, [BUCKET])
            changed = projection
            if fill:
                changed = self.spark.read.schema(projection.schema).parquet(self.projection_path)
            confirmed = F.col("isConfirmed")
            partials = changed.groupBy(BUCKET, "campaignId", "channelId").agg(
                F.count("sessionId").alias("sessions"),
                F.count_if(confirmed).alias("confirmed"),
                F.sum(F.when(confirmed, F.col("billingCost"))).alias("revenue"),
            )
            overwrite_partitions(partials, self.partials_path, [BUCKET])
        finally:
            projection.unpersist()

    # Control ---------------------------------------------------------------

    def start(
        self, available_now: bool = True, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query; with ``available_now`` it stops once all input is in."""
        writer = (
            self._stream(files_per_batch)
            .writeStream.foreachBatch(self._process)
            .option("checkpointLocation", self.checkpoint_path)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime="1 minute"
        )
        return writer.start()

    # Results ---------------------------------------------------------------

    def sessions(self) -> DataFrame:
        return self.spark.read.parquet(self.sessions_path).select(*SESSION_COLUMNS)

    def projection(self) -> DataFrame:
        return self.spark.read.parquet(self.projection_path).select(*PROJECTION_COLUMNS)

    def campaign_revenue(self) -> DataFrame:
        """Confirmed revenue per campaign, summed from the per-bucket partials."""
        return (
            self.spark.read.parquet(self.partials_path)
            .where(F.col("confirmed") > 0)
            .groupBy("campaignId")
            .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("confirmedRevenue"))
        )

    def top_channels(self) -> DataFrame:
        """Leading channel per campaign, from the per-bucket session counts."""
        counts = (
            self.spark.read.parquet(self.partials_path)
            .groupBy("campaignId", "channelId")
            .agg(F.sum("sessions").alias("uniqueSessions"))
        )
        return _leading_channel(counts, "uniqueSessions").select("campaignId", "channelId")
