"""Sessions kept current as events arrive, recomputing only what changed.

A late event can renumber a user's sessions, but only from the point in
time where it lands: everything before it keeps its order, its purchase
count and its last touch. The state therefore holds, besides the sessions,
one summary row per (user, time slice) with the slice's purchases and last
touch. For a batch of new events, each affected user gets a *cut*, the
first slice its new events touch, and:

* the user's events from the cut on (the suffix) are read back (events are
  stored by user bucket and week, so older weeks are pruned) and ranked
  within their slices;
* the summaries before the cut stay and are added up to one row per user;
  with the suffix's new summaries it gives, per slice, the purchases and last
  touch carried in from earlier slices (one row per active slice of the
  suffix, small even for the busiest device);
* the suffix's session rows replace the user's old rows from the cut on,
  and the user's other rows and all other users' rows stay.

So a batch ranks the suffixes it touches, not the history of the users it
touches. Its events are first stored under its batch id, so a replayed batch
reproduces the same tables, and everything after that reads them back by
column. Summaries and sessions are rewritten per bucket by dynamic partition
overwrite, which replaces the old files once all new ones are written, so a
rewrite can read the table that it replaces.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.sessions import (
    _KEY,
    _SLICE,
    DEFAULT_SLICE_SECONDS,
    carry_across_slices,
    counted_events,
    join_levels,
    key_events,
    rank_within_slices,
    session_rows,
    slice_summaries,
)
from touchline.schemas import SESSION_COLUMNS
from touchline.sources.store import (
    BUCKET,
    DEFAULT_BUCKETS,
    bucket_values,
    overwrite_partitions,
    path_exists,
    stable,
    user_bucket,
)

DAY = "day"
BATCH = "batch"
_CUT = "_cut"

_EVENT_COLUMNS = [
    "userId",
    "eventId",
    "eventType",
    "eventTime",
    "isPurchase",
    "campaignId",
    "channelId",
    "purchaseId",
]


class IncrementalSessions:
    """Sessions, slice summaries and narrowed events kept under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = DEFAULT_BUCKETS,
        slice_seconds: int = DEFAULT_SLICE_SECONDS,
        days_per_partition: int = 7,
    ):
        if 86_400 % slice_seconds:
            raise ValueError("slice_seconds must divide a day")
        self.spark = spark
        self.buckets = buckets
        self.slice_seconds = slice_seconds
        self.slices_per_partition = days_per_partition * 86_400 // slice_seconds
        self.root = root.rstrip("/")
        self.events_path = f"{self.root}/events"
        self.summaries_path = f"{self.root}/summaries"
        self.sessions_path = f"{self.root}/sessions"

    def _day(self, slice_col) -> F.Column:
        """Time partition of a slice: ``days_per_partition`` days per partition."""
        return F.floor(slice_col / F.lit(self.slices_per_partition)).cast("long")

    def _stored(self, path: str, like: DataFrame) -> DataFrame:
        """The table at ``path`` with the columns of ``like``; empty before it is first written."""
        if not path_exists(self.spark, path):
            return like.limit(0)
        return self.spark.read.schema(like.schema).parquet(path)

    def apply(self, events: DataFrame, batch_id: str) -> list[int]:
        """Fold new raw events into the state; returns the user buckets touched.

        Fails, like ``sessionize``, on a null event time or unreadable
        attributes of an open or purchase.
        """
        keyed = key_events(counted_events(events), self.slice_seconds).select(
            *_EVENT_COLUMNS,
            *_KEY,
            _SLICE,
            user_bucket(self.buckets).alias(BUCKET),
            self._day(F.col(_SLICE)).alias(DAY),
            F.lit(batch_id).alias(BATCH),
        )
        # The raw events are read and parsed only here; all else reads the stored columns it needs.
        overwrite_partitions(keyed, self.events_path, [BUCKET, DAY, BATCH])
        stored = self._stored(self.events_path, keyed)
        new = stored.where(F.col(BATCH) == batch_id)

        cuts = stable(new.groupBy(*_KEY, BUCKET).agg(F.min(_SLICE).alias(_CUT)))
        touched, first_slice = cuts.agg(
            F.sort_array(F.collect_set(BUCKET)), F.min(_CUT)
        ).first()
        if not touched:
            return []
        cuts = cuts.drop(BUCKET)

        first_day = first_slice // self.slices_per_partition
        # New events are never before their user's cut, so only older ones are joined with it.
        older = (
            stored.where(F.col(BUCKET).isin(touched) & (F.col(DAY) >= first_day))
            .where(F.col(BATCH) != batch_id)
            .join(cuts, on=_KEY, how="inner")
            .where(F.col(_SLICE) >= F.col(_CUT))
        )
        suffix = new.select(*_EVENT_COLUMNS).unionByName(older.select(*_EVENT_COLUMNS))
        level1 = rank_within_slices(key_events(suffix, self.slice_seconds))
        level1 = level1.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._fold(level1, cuts, touched)
        finally:
            level1.unpersist()
        return touched

    def _fold(self, level1: DataFrame, cuts: DataFrame, touched: list[int]) -> None:
        fresh_summaries = slice_summaries(level1)
        summaries = fresh_summaries.select(
            "*", user_bucket(self.buckets, F.when(~F.col(_KEY[1]), F.col(_KEY[0]))).alias(BUCKET)
        )
        old_summaries = self._stored(self.summaries_path, summaries).where(
            F.col(BUCKET).isin(touched)
        )
        # All that a suffix needs of its user's earlier slices, as if they were one.
        earlier = (
            old_summaries.join(cuts, on=_KEY, how="inner")
            .where(F.col(_SLICE) < F.col(_CUT))
            .groupBy(*_KEY)
            .agg(
                F.max(_SLICE).alias(_SLICE),
                F.sum("_slicePurchases").alias("_slicePurchases"),
                F.max_by("_sliceLastTouch", _SLICE).alias("_sliceLastTouch"),
            )
        )
        affected = stable(cuts.join(earlier, on=_KEY, how="left"))
        kept_summaries = old_summaries.join(cuts, on=_KEY, how="left").where(
            F.col(_CUT).isNull() | (F.col(_SLICE) < F.col(_CUT))
        )
        overwrite_partitions(
            kept_summaries.drop(_CUT).unionByName(summaries), self.summaries_path, [BUCKET]
        )

        earlier = affected.where(F.col(_SLICE).isNotNull()).drop(_CUT)
        level2 = carry_across_slices(fresh_summaries.unionByName(earlier))
        sessions = session_rows(join_levels(level1, level2)).select(
            "*",
            F.coalesce(F.col("userId"), F.lit("")).alias(_KEY[0]),
            F.col("userId").isNull().alias(_KEY[1]),
            user_bucket(self.buckets).alias(BUCKET),
        )
        # Other users keep all their rows, affected ones the sessions closed before their cut.
        closed_before = F.coalesce(F.col("_slicePurchases"), F.lit(0))
        kept_sessions = (
            self._stored(self.sessions_path, sessions)
            .where(F.col(BUCKET).isin(touched))
            .join(affected.select(*_KEY, _CUT, "_slicePurchases"), on=_KEY, how="left")
            .where(F.col(_CUT).isNull() | (~F.col("isTail") & (F.col("seq") <= closed_before)))
            .select(*sessions.columns)
        )
        overwrite_partitions(kept_sessions.unionByName(sessions), self.sessions_path, [BUCKET])

    def owner_buckets(self, purchase_ids: DataFrame, known: list[int]) -> list[int]:
        """User buckets, besides the ``known`` ones, with sessions of the given purchase ids."""
        if len(known) == self.buckets or not path_exists(self.spark, self.sessions_path):
            return []
        others = self.spark.read.parquet(self.sessions_path).where(~F.col(BUCKET).isin(known))
        return bucket_values(others.join(purchase_ids, on="purchaseId", how="left_semi"))

    def sessions(self) -> DataFrame:
        return self.spark.read.parquet(self.sessions_path).select(*SESSION_COLUMNS)
