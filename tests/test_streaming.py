"""Streaming jobs: final tables equal the batch results, across restarts and replays."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F

from builders import EDGE_EVENTS, EDGE_LEDGER, clickstream, ledger
from frames import as_multiset
from test_csv_lines import FILE_A, FILE_B
from touchline.operators.attribution import attribute_purchases
from touchline.operators.reports import campaign_revenue, top_channels
from touchline.operators.sessions import sessionize
from touchline.sources.ledger import read_purchases
from touchline.sources.store import overwrite_partitions, stable
from touchline.streaming.attribution import StreamingAttribution
from touchline.streaming.ingest import ShardStreamLoader


def _write_shard(folder, name, lines):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))


def test_shard_stream_resumes_without_loss_or_repeats(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    loader = ShardStreamLoader(spark, landing, os.path.join(scratch_dir, "out"))
    _write_shard(landing, "d1/a.csv.gz", FILE_A)
    loader.start(files_per_batch=1).awaitTermination()
    first = loader.loaded().count()
    _write_shard(landing, "d2/b.csv.gz", FILE_B)
    loader.start(files_per_batch=1).awaitTermination()
    loader.start(files_per_batch=1).awaitTermination()
    rows = loader.loaded().collect()
    assert first == 4 and len(rows) == 5
    assert len({(r.sourceFile, r.lineNo) for r in rows}) == 5
    reasons = sorted(r.reason for r in loader.quarantined().collect())
    assert reasons == ["bad_attributes", "bad_event_time", "bad_event_time", "bad_line", "missing_attributes"]


def test_streaming_attribution_matches_batch_after_restart(spark, scratch_dir):
    events = clickstream(spark, EDGE_EVENTS).withColumn("receivedAt", F.col("eventTime"))
    records = (
        ledger(spark, EDGE_LEDGER)
        .withColumn("recordedAt", F.coalesce("purchaseTime", F.lit("2024-01-01").cast("timestamp")))
    )
    ev_land = os.path.join(scratch_dir, "events")
    lg_land = os.path.join(scratch_dir, "ledger")
    job = StreamingAttribution(spark, ev_land, os.path.join(scratch_dir, "state"), lg_land, buckets=4)

    # The ledger lands first, then half the events; the stream stops.
    records.coalesce(1).write.parquet(f"{lg_land}/part=1")
    events.where(F.col("eventTime") < F.lit("2024-03-01 09:02:00").cast("timestamp")).coalesce(1).write.parquet(f"{ev_land}/part=1")
    job.start(files_per_batch=1).awaitTermination()
    # The rest arrives, including events days late; the stream restarts.
    events.where(F.col("eventTime") >= F.lit("2024-03-01 09:02:00").cast("timestamp")).coalesce(1).write.parquet(f"{ev_land}/part=2")
    job.start(files_per_batch=1).awaitTermination()

    batch_sessions = sessionize(clickstream(spark, EDGE_EVENTS))
    batch_projection = attribute_purchases(batch_sessions, read_purchases(ledger(spark, EDGE_LEDGER)))
    assert as_multiset(job.sessions().collect()) == as_multiset(batch_sessions.collect())
    assert as_multiset(job.projection().collect()) == as_multiset(batch_projection.collect())
    assert as_multiset(job.campaign_revenue().collect()) == as_multiset(campaign_revenue(batch_projection).collect())
    assert as_multiset(job.top_channels().collect()) == as_multiset(top_channels(batch_projection).collect())


def _batch(spark, events, records):
    """A micro-batch of both streams."""
    billed = ledger(spark, records).withColumn("recordedAt", F.lit("2024-05-01").cast("timestamp"))
    return clickstream(spark, events).select(F.lit("event").alias("_kind"), "*").unionByName(
        billed.select(F.lit("ledger").alias("_kind"), "*"), allowMissingColumns=True
    )


def test_a_projection_is_rebuilt_from_one_read_of_each_side(spark, scratch_dir, monkeypatch):
    from touchline.streaming import attribution

    reads = []

    def write(df, path, partition_by):
        if path.endswith("/projection"):
            reads.append(df._jdf.queryExecution().analyzed().collectLeaves().size())
        overwrite_partitions(df, path, partition_by)

    monkeypatch.setattr(attribution, "overwrite_partitions", write)
    job = StreamingAttribution(spark, "", scratch_dir, "ledger", buckets=4)
    no_id = (None, "2024-03-01 09:00:00", "1.00", True)
    job._process(_batch(spark, EDGE_EVENTS, EDGE_LEDGER[:3]), 0)
    job._process(_batch(spark, [], [*EDGE_LEDGER[3:], no_id]), 1)
    job._process(_batch(spark, [], [no_id]), 2)
    assert reads == [2, 2]
    billed = read_purchases(ledger(spark, EDGE_LEDGER))
    expected = attribute_purchases(sessionize(clickstream(spark, EDGE_EVENTS)), billed)
    assert as_multiset(job.projection().collect()) == as_multiset(expected.collect())


def test_both_reports_come_from_one_table_that_older_stores_get_whole(spark, scratch_dir, monkeypatch):
    from touchline.streaming import attribution

    written = []

    def write(df, path, partition_by):
        written.append(path)
        overwrite_partitions(df, path, partition_by)

    monkeypatch.setattr(attribution, "overwrite_partitions", write)
    job = StreamingAttribution(spark, "", scratch_dir, "ledger", buckets=4)
    job._process(_batch(spark, EDGE_EVENTS, EDGE_LEDGER), 0)
    assert len(written) == 3  # the ledger, the projection and the reports' table
    # A store without the table gets it for all buckets, though one new record changes one.
    job.partials_path = f"{scratch_dir}/partials/new"
    job._process(_batch(spark, [], EDGE_LEDGER[:1]), 1)
    billed = read_purchases(ledger(spark, [*EDGE_LEDGER, EDGE_LEDGER[0]]))
    whole = attribute_purchases(sessionize(clickstream(spark, EDGE_EVENTS)), billed)
    assert as_multiset(job.campaign_revenue().collect()) == as_multiset(campaign_revenue(whole).collect())
    assert as_multiset(job.top_channels().collect()) == as_multiset(top_channels(whole).collect())


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    events = clickstream(spark, EDGE_EVENTS).withColumn("receivedAt", F.col("eventTime"))
    job = StreamingAttribution(spark, os.path.join(scratch_dir, "none"), os.path.join(scratch_dir, "state"), buckets=4)
    batch = events.select(F.lit("event").alias("_kind"), "*")
    job._process(batch, 0)
    once = as_multiset(job.sessions().collect())
    job._process(batch, 0)
    assert as_multiset(job.sessions().collect()) == once
    assert len(once) == 8


def test_incremental_sessions_follow_late_events(spark, scratch_dir):
    from touchline.streaming.session_state import IncrementalSessions

    events = clickstream(spark, EDGE_EVENTS)
    expected = as_multiset(sessionize(events).collect())
    # Waves arrive latest first, so every wave lands before earlier ones.
    cuts = ["2024-03-01 09:04:00", "2024-03-01 09:01:00", "2000-01-01 00:00:00"]
    state = IncrementalSessions(spark, scratch_dir, buckets=4)
    upper = None
    for n, cut in enumerate(cuts):
        wave = events.where(F.col("eventTime") >= F.lit(cut).cast("timestamp"))
        if upper is not None:
            wave = wave.where(F.col("eventTime") < F.lit(upper).cast("timestamp"))
        state.apply(wave, f"b{n}")
        upper = cut
    assert as_multiset(state.sessions().collect()) == expected
    # Replaying the last batch changes nothing.
    state.apply(events.where(F.col("eventTime") < F.lit(cuts[1]).cast("timestamp")), "b2")
    assert as_multiset(state.sessions().collect()) == expected


def test_a_batch_is_parsed_once_and_only_users_are_checkpointed(spark, scratch_dir, monkeypatch):
    from touchline.streaming import session_state

    kept = []

    def checkpointed(df):
        kept.append(stable(df))
        return kept[-1]

    monkeypatch.setattr(session_state, "stable", checkpointed)
    scans = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            scans.add(1)
            yield row

    events = clickstream(spark, EDGE_EVENTS)
    state = session_state.IncrementalSessions(spark, scratch_dir, buckets=4)
    for n in range(2):
        state.apply(spark.createDataFrame(events.rdd.mapPartitions(counted), events.schema), f"b{n}")
    assert scans.value == 2 * len(EDGE_EVENTS)
    users = {e[0] for e in EDGE_EVENTS if e[2] in ("app_open", "purchase")}
    assert kept and all(df.count() == len(users) for df in kept)


def test_incremental_sessions_with_equal_events_and_no_users(spark, scratch_dir):
    from touchline.streaming.session_state import IncrementalSessions

    # Made up: events without a user, an event that comes twice, a purchase without an id.
    opened = "{'campaign_id': 'spring', 'channel_id': 'ads'}"
    waves = [
        [(None, "n2", "purchase", "2024-03-02 09:00:00", "{'purchase_id': 'p1'}"),
         ("", "n3", "purchase", "2024-03-02 09:00:00", "{}")],
        [("", "n4", "search_product", "2024-03-02 09:00:00", None)],
        [(None, "n1", "app_open", "2024-03-01 09:00:00", opened),
         (None, "n1", "app_open", "2024-03-01 09:00:00", opened),
         (None, "n2", "purchase", "2024-03-02 09:00:00", "{'purchase_id': 'p1'}")],
        [(None, "n0", "purchase", "2000-01-01 00:00:00", "{'purchase_id': 'p0'}"),
         ("", "n5", "app_open", "2024-03-09 09:00:00", opened)],
    ]
    state = IncrementalSessions(spark, scratch_dir, buckets=4)
    assert [bool(state.apply(clickstream(spark, wave), f"b{n}")) for n, wave in enumerate(waves)] == [
        True, False, True, True
    ]
    whole = clickstream(spark, [event for wave in waves for event in wave])
    assert as_multiset(state.sessions().collect()) == as_multiset(sessionize(whole).collect())


def test_incremental_sessions_on_the_given_clickstream(spark, tiny, scratch_dir):
    from touchline.sources import tables
    from touchline.streaming.session_state import IncrementalSessions

    events = tables.clickstream(spark, tiny)
    state = IncrementalSessions(spark, scratch_dir, buckets=8)
    week = F.floor(F.unix_seconds("receivedAt") / F.lit(7 * 86400))
    weeks = sorted(r[0] for r in events.select(week.alias("w")).distinct().collect())
    for w in weeks:
        state.apply(events.where(week == F.lit(w)), f"w{w}")
    assert as_multiset(state.sessions().collect()) == as_multiset(sessionize(events).collect())
