"""Sessionization: cut each user's app opens and purchases into sessions.

Rules:

* only events typed exactly ``app_open`` or ``purchase`` count;
* events group by ``userId``; all events without a user form one group;
* within a user, events are ordered by ``eventTime``, then opens before
  purchases, then ``eventId`` (then the extracted ids, so repeated event ids
  still have a fixed order);
* every purchase closes a session; nothing else (closes, new opens, time
  gaps) ends one;
* a purchase is credited to the last event before it if that event is an
  open, with that open's campaign and channel even when a key is missing;
  with no open since the previous purchase both are null;
* opens after a user's last purchase form one open tail row, with null ids.

Scale. A per-user window would send each user's whole history to one task,
and one shared device can hold a large share of all events. Instead the
ordered scan runs in two levels:

1. Events are shuffled once on ``(user, time slice)``. A window over that
   key gives each event its rank among purchases and its predecessor
   *within the slice*. A hot user spreads over as many tasks as it has
   slices.
2. The last row of each slice gives one summary row per (user, slice):
   its purchases and its last event. A window per user over these summaries
   (one row per active slice, not per event) gives the purchases in earlier
   slices and the last event of the previous slice, which are joined back on
   the key the events are already partitioned by, so the large side is not
   shuffled again.

The result is the same as one window per user whatever the slice width;
the width only trades summary size against slice size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.attributes import keys_of, parse_attribution_keys
from touchline.functions.ids import session_id
from touchline.functions.times import epoch_slice
from touchline.operators.events import extract_keys, is_attribution_event
from touchline.schemas import APP_OPEN, PURCHASE, SESSION_COLUMNS

# Default width of the time slices of the ordered scan: one hour.
DEFAULT_SLICE_SECONDS = 3600

# Non-null partition key for a user: the null user is its own group.
_USER = "_user"
_USER_IS_NULL = "_userIsNull"
_SLICE = "_slice"
_KEY = [_USER, _USER_IS_NULL]
_NO_TIME = -(1 << 62)  # before every slice

# Order of events within a user.
EVENT_ORDER = ["eventTime", "isPurchase", "eventId", "campaignId", "channelId", "purchaseId"]


def counted_events(events: DataFrame, fail_on_bad_rows: bool = True) -> DataFrame:
    """Opens and purchases, narrowed to what sessionizing needs.

    With ``fail_on_bad_rows``, evaluating the result fails on any event with
    a null ``eventTime`` (whatever its type) and on an open or purchase whose
    attributes are null or not exactly one JSON object. The check sits in the
    same projection as the key extraction, so the JSON is parsed once.
    Without it, an event with a null time comes first of its user's events.
    """
    counted = is_attribution_event()
    time_missing = F.col("eventTime").isNull()
    rows = events.where(counted | time_missing if fail_on_bad_rows else counted)
    # The parsed keys are their own column so the JSON is parsed once per row.
    staged = rows.select(
        "userId",
        "eventId",
        "eventType",
        "eventTime",
        parse_attribution_keys("attributes").alias("_parsed"),
    ).select("userId", "eventId", "eventType", "eventTime", keys_of(F.col("_parsed")).alias("_attrs"))
    parsed = F.col("_attrs")
    keys = extract_keys(parsed, F.col("eventType"))
    if fail_on_bad_rows:
        event_ref = F.coalesce(F.col("eventId"), F.lit("<null>"))
        event_time = (
            F.when(
                time_missing,
                F.raise_error(F.concat(F.lit("sessionize: null eventTime in event "), event_ref)),
            )
            .when(
                parsed.isNull(),
                F.raise_error(
                    F.concat(
                        F.lit("sessionize: attributes are not one JSON object in event "),
                        event_ref,
                    )
                ),
            )
            .otherwise(F.col("eventTime"))
        )
    else:
        event_time = F.col("eventTime")
    return staged.select(
        "userId",
        "eventId",
        "eventType",
        event_time.alias("eventTime"),
        (F.col("eventType") == F.lit(PURCHASE)).alias("isPurchase"),
        keys["campaignId"].alias("campaignId"),
        keys["channelId"].alias("channelId"),
        keys["purchaseId"].alias("purchaseId"),
    )


def _touch() -> Column:
    """What a following purchase inherits from an event."""
    return F.struct(
        (F.col("eventType") == F.lit(APP_OPEN)).alias("isOpen"),
        F.col("campaignId").alias("campaignId"),
        F.col("channelId").alias("channelId"),
    )


_kept: ContextVar[list[DataFrame] | None] = ContextVar("kept events", default=None)


@contextmanager
def events_released() -> Iterator[None]:
    """Releases, at the end of the block, the ranked events that session queries made in it keep.

    For jobs that store their result: nothing reads the events again.
    """
    kept: list[DataFrame] = []
    token = _kept.set(kept)
    try:
        yield
    finally:
        _kept.reset(token)
        for events in kept:
            events.unpersist()


def sequence_events(
    counted: DataFrame,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK,
) -> DataFrame:
    """Number every counted event's session and find its predecessor.

    Returns each counted event with ``seq`` (1 plus the purchases before it
    in its user's order), ``prevTouch`` (the touch struct of the event just
    before it, null for a user's first event) and ``isUserLast`` (it is its
    user's last event).

    The ranked events of level 1 are persisted (``storage_level``, on disk
    by default) because two plans read them: the join back and the slice
    summary. They hold ids and flags only, no attribute text, so keeping
    them costs a fraction of scanning and parsing the clickstream again; a
    lost partition is recomputed from its lineage. Inside ``events_released``
    they go when the block ends, else with the session.
    """
    keyed = key_events(counted, slice_seconds)
    level1 = rank_within_slices(keyed).persist(storage_level)
    kept = _kept.get()
    if kept is not None:
        kept.append(level1)
    level2 = carry_across_slices(slice_summaries(level1))
    return join_levels(level1, level2)


def key_events(counted: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Counted events with their user key, time slice and touch."""
    return counted.select(
        "*",
        F.coalesce(F.col("userId"), F.lit("")).alias(_USER),
        F.col("userId").isNull().alias(_USER_IS_NULL),
        # Events without a time come first. With a key that is never null,
        # Catalyst infers no is-not-null filter that would push the parse
        # below the shuffle a second time.
        F.coalesce(epoch_slice(F.col("eventTime"), slice_seconds), F.lit(_NO_TIME)).alias(_SLICE),
        F.col("isPurchase").cast("long").alias("_purchase"),
        _touch().alias("_touch"),
    )


def rank_within_slices(keyed: DataFrame) -> DataFrame:
    """Level 1: purchases before each event and its predecessor, within its slice."""
    in_slice = Window.partitionBy(*_KEY, _SLICE).orderBy(*EVENT_ORDER)
    return keyed.select(
        "*",
        F.coalesce(
            F.sum("_purchase").over(in_slice.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_purchasesBefore"),
        F.lag("_touch").over(in_slice).alias("_prev"),
        F.lead(F.lit(True)).over(in_slice).isNull().alias("_lastInSlice"),
    )


def slice_summaries(level1: DataFrame) -> DataFrame:
    """One row per (user, slice): its purchases and its last touch."""
    return level1.where("_lastInSlice").select(
        *_KEY,
        _SLICE,
        (F.col("_purchasesBefore") + F.col("_purchase")).alias("_slicePurchases"),
        F.col("_touch").alias("_sliceLastTouch"),
    )


def carry_across_slices(summary: DataFrame) -> DataFrame:
    """Level 2: purchases in earlier slices and the previous slice's last touch.

    A window per user over slice summaries: one row per active slice, not
    per event, so even the busiest user is a small partition.
    """
    per_user = Window.partitionBy(*_KEY).orderBy(_SLICE)
    return summary.select(
        *_KEY,
        _SLICE,
        F.coalesce(
            F.sum("_slicePurchases").over(per_user.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_purchasesInEarlierSlices"),
        F.lag("_sliceLastTouch").over(per_user).alias("_prevSliceTouch"),
        F.lead(_SLICE).over(per_user).isNull().alias("_lastSlice"),
    )


def join_levels(level1: DataFrame, level2: DataFrame) -> DataFrame:
    """Events with ``seq``, ``prevTouch`` and ``isUserLast`` from both levels.

    The join is on the key level 1 is already partitioned by, so only the
    small level-2 side moves.
    """
    return level1.join(
        level2.select(*_KEY, _SLICE, "_purchasesInEarlierSlices", "_prevSliceTouch", "_lastSlice"),
        on=[*_KEY, _SLICE],
        how="inner",
    ).select(
        "userId",
        "eventId",
        "eventType",
        "eventTime",
        "isPurchase",
        "campaignId",
        "channelId",
        "purchaseId",
        (F.col("_purchasesInEarlierSlices") + F.col("_purchasesBefore") + F.lit(1)).alias("seq"),
        F.coalesce(F.col("_prev"), F.col("_prevSliceTouch")).alias("prevTouch"),
        (F.col("_lastInSlice") & F.col("_lastSlice")).alias("isUserLast"),
    )


def session_rows(sequenced: DataFrame) -> DataFrame:
    """Closed sessions (the purchases) and open tails (a user's last event, an open)."""
    rows = sequenced.where(F.col("isPurchase") | F.col("isUserLast"))
    is_tail = ~F.col("isPurchase")
    return rows.select(
        "userId",
        F.when(~is_tail, F.col("seq").cast("long")).alias("seq"),
        is_tail.alias("isTail"),
        F.when(~is_tail, session_id(F.col("seq"), F.col("userId"))).alias("sessionId"),
        "purchaseId",
        F.when(is_tail, F.col("campaignId"))
        .otherwise(_inherited(F.col("prevTouch"), "campaignId"))
        .alias("campaignId"),
        F.when(is_tail, F.col("channelId"))
        .otherwise(_inherited(F.col("prevTouch"), "channelId"))
        .alias("channelId"),
    )


def _inherited(touch: Column, field: str) -> Column:
    return F.when(touch["isOpen"], touch[field])


def session_boundaries(
    events: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Every open and purchase tagged with its user's session number ``seq``."""
    seq = sequence_events(counted_events(events, fail_on_bad_rows=False), slice_seconds)
    return seq.select("userId", "eventId", "eventType", "eventTime", "seq")


def last_touch(events: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """Each purchase event with the campaign and channel of its session's last open."""
    seq = sequence_events(counted_events(events, fail_on_bad_rows=False), slice_seconds)
    return seq.where("isPurchase").select(
        "userId",
        "eventId",
        "purchaseId",
        _inherited(F.col("prevTouch"), "campaignId").alias("campaignId"),
        _inherited(F.col("prevTouch"), "channelId").alias("channelId"),
    )


def assign_session_ids(
    events: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """One row per user and closed session number, with its deterministic id."""
    seq = sequence_events(counted_events(events, fail_on_bad_rows=False), slice_seconds)
    return seq.where("isPurchase").select(
        "userId",
        F.col("seq").cast("long").alias("seq"),
        session_id(F.col("seq"), F.col("userId")).alias("sessionId"),
    )


def sessionize_with_users(
    events: DataFrame,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    fail_on_bad_rows: bool = True,
) -> DataFrame:
    """Session rows with the owning ``userId``, ``seq`` and an ``isTail`` flag."""
    seq = sequence_events(counted_events(events, fail_on_bad_rows), slice_seconds)
    return session_rows(seq)


def sessionize(
    events: DataFrame,
    slice_seconds: int = DEFAULT_SLICE_SECONDS,
    fail_on_bad_rows: bool = True,
) -> DataFrame:
    """One row per purchase-closed session plus one per open tail.

    Columns ``sessionId, purchaseId, campaignId, channelId``. Fails on a null
    event time or unreadable attributes of a counted event unless
    ``fail_on_bad_rows`` is false; then an event without a time comes first
    and unreadable attributes count as no ids.
    """
    return sessionize_with_users(events, slice_seconds, fail_on_bad_rows).select(
        "sessionId", "purchaseId", "campaignId", "channelId"
    )


def _session_map(*values: Column) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(k) for k in SESSION_COLUMNS]), F.array(*values))


def session_maps(events: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS) -> DataFrame:
    """One row per session: its user and its values as a map, without grouping by user."""
    columns = [F.col(k) for k in SESSION_COLUMNS]
    return sessionize_with_users(events, slice_seconds).select(
        "userId", _session_map(*columns).alias("session")
    )


def user_sessions_nested(
    events: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """One row per user: the user's sessions as an ordered array of maps.

    Closed sessions come in ``seq`` order, then the open tail. Users with no
    open or purchase get an empty array. This output holds each user's
    sessions in one row by definition; the flat ``sessionize`` table is the
    form to use at scale.
    """
    sessions = sessionize_with_users(events, slice_seconds)
    ordered = F.struct("isTail", "seq", *SESSION_COLUMNS)
    nested = sessions.groupBy(
        F.coalesce(F.col("userId"), F.lit("")).alias(_USER),
        F.col("userId").isNull().alias(_USER_IS_NULL),
    ).agg(F.sort_array(F.collect_list(ordered)).alias("_s"))

    users = events.select(
        F.coalesce(F.col("userId"), F.lit("")).alias(_USER),
        F.col("userId").isNull().alias(_USER_IS_NULL),
    ).distinct()
    return users.join(nested, on=_KEY, how="left").select(
        F.when(~F.col(_USER_IS_NULL), F.col(_USER)).alias("userId"),
        F.coalesce(
            F.transform("_s", lambda s: _session_map(*[s[k] for k in SESSION_COLUMNS])),
            F.array().cast("array<map<string,string>>"),
        ).alias("sessionParams"),
    )


def explode_sessions(nested: DataFrame) -> DataFrame:
    """One row per element of each user's session array; empty arrays give none."""
    return nested.select("userId", F.explode("sessionParams").alias("session"))


def session_columns(exploded: DataFrame) -> DataFrame:
    """The four session columns read from exploded session maps."""
    m = F.col("session")
    return exploded.select(
        *[m.getItem(k).alias(k) for k in SESSION_COLUMNS]
    )


def session_count_audit(
    events: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Check ``sessions = purchase events + open-tail users`` in one row.

    The tail users are counted independently of ``sessionize``, from each
    user's last counted event (a plain aggregate with a map-side combine).
    """
    counted = counted_events(events, fail_on_bad_rows=False)
    last_event = counted.groupBy(
        F.coalesce(F.col("userId"), F.lit("")).alias(_USER),
        F.col("userId").isNull().alias(_USER_IS_NULL),
    ).agg(F.max(F.struct(*EVENT_ORDER, F.col("eventType"))).alias("_last"))
    tagged = (
        events.where(F.col("eventType") == F.lit(PURCHASE)).select(F.lit("purchase").alias("t"))
        .unionByName(
            last_event.where(F.col("_last.eventType") == F.lit(APP_OPEN)).select(
                F.lit("tail").alias("t")
            )
        )
        .unionByName(sessionize(events, slice_seconds).select(F.lit("session").alias("t")))
    )
    counts = tagged.agg(
        F.count_if(F.col("t") == "purchase").alias("purchaseEvents"),
        F.count_if(F.col("t") == "tail").alias("tailUsers"),
        F.count_if(F.col("t") == "session").alias("sessionRows"),
    )
    return counts.select(
        "purchaseEvents",
        "tailUsers",
        "sessionRows",
        (F.col("sessionRows") == F.col("purchaseEvents") + F.col("tailUsers")).alias("consistent"),
    )
