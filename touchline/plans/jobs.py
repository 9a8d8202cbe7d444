"""Every query of the engine as a job over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``app_clickstream``, ``clickstream_shard_lines``,
``purchase_ledger``, ``campaign_catalog``, ``channel_catalog`` as Parquet)
and returns a DataFrame. Jobs that store a table write it to a fresh folder
under the store root (see ``touchline.sources.store``) and return what they
read back from it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import approx as approx_ops
from touchline.operators import attribution as attribution_ops
from touchline.operators import audiences
from touchline.operators import catalog as catalog_ops
from touchline.operators import channel_chain
from touchline.operators import events as event_ops
from touchline.operators import reports
from touchline.operators import sessions as session_ops
from touchline.operators import touches
from touchline.plans import maintenance, refresh
from touchline.sources import clickstream_csv
from touchline.sources import ledger as ledger_source
from touchline.sources import tables
from touchline.sources.store import new_store, overwrite_parquet


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.clickstream(spark, tables_dir)


def _purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_source.read_purchases(tables.ledger(spark, tables_dir))


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_ops.sessionize(_events(spark, tables_dir))


def _projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attribution_ops.attribute_purchases(
        _sessions(spark, tables_dir), _purchases(spark, tables_dir)
    )


def _keyed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_ops.extract_attribution_keys(_events(spark, tables_dir))


# Events ------------------------------------------------------------------


def attribution_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App opens and purchases (exact spellings), other events dropped."""
    return event_ops.attribution_events(_events(spark, tables_dir))


def parse_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event with its attribute JSON parsed into a string map."""
    return event_ops.with_parsed_attributes(_events(spark, tables_dir))


def extract_attribution_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opens with campaign and channel ids, purchases with their purchase id."""
    return _keyed_events(spark, tables_dir)


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events held to the event record, attributes as a map; fails on a missing column."""
    return event_ops.typed_events(_events(spark, tables_dir))


def clickstream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id: the earliest delivered copy."""
    return event_ops.dedupe_events(_events(spark, tables_dir))


# Raw shard lines ---------------------------------------------------------


def read_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw shard lines read into typed events, bound by each file's header."""
    return clickstream_csv.read_clickstream(tables.shard_lines(spark, tables_dir))


def clickstream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the shard lines, setting bad ones aside; return the quarantine table."""
    store = maintenance.ClickstreamStore(
        spark, _events(spark, tables_dir), new_store(spark, "clickstream")
    )
    store.ingest(tables.shard_lines(spark, tables_dir))
    return store.quarantined()


def shard_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard file: data lines, lines that load and lines set aside."""
    return clickstream_csv.shard_load_audit(tables.shard_lines(spark, tables_dir))


# Sessions ----------------------------------------------------------------


def session_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every open and purchase with its user's session number."""
    return session_ops.session_boundaries(_events(spark, tables_dir))


def last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchase event with the campaign and channel of its session's last open."""
    return session_ops.last_touch(_events(spark, tables_dir))


def assign_session_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic ids of every purchase-closed session, per user and number."""
    return session_ops.assign_session_ids(_events(spark, tables_dir))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase-closed sessions and open tails with their last-touch campaign and channel."""
    return _sessions(spark, tables_dir)


def user_sessions_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's sessions as an ordered array of maps."""
    return session_ops.user_sessions_nested(_events(spark, tables_dir))


def explode_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session, as a map, with its user."""
    return session_ops.session_maps(_events(spark, tables_dir))


def session_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four session columns read back from the session maps."""
    return session_ops.session_columns(explode_sessions(spark, tables_dir))


def session_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks sessions = purchase events + users ending on an open."""
    return session_ops.session_count_audit(_events(spark, tables_dir))


# Ledger ------------------------------------------------------------------


def read_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows with declared types and the cost normalized to cents."""
    return _purchases(spark, tables_dir)


def typed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows held to the purchase record; fails on a missing column."""
    return ledger_source.typed_purchases(tables.ledger(spark, tables_dir))


# Attribution -------------------------------------------------------------


def attribute_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions joined with ledger purchases: the attribution projection."""
    return _projection(spark, tables_dir)


def attribute_purchases_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribution join written as SQL over registered views."""
    return attribution_ops.attribute_purchases_sql(
        spark, _sessions(spark, tables_dir), _purchases(spark, tables_dir)
    )


def confirmed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projection rows whose payment is confirmed."""
    return attribution_ops.confirmed_purchases(_projection(spark, tables_dir))


def unattributed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger purchases that no session claims."""
    return attribution_ops.unattributed_purchases(
        _purchases(spark, tables_dir), _sessions(spark, tables_dir)
    )


def orphan_purchase_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase events with no ledger record."""
    return attribution_ops.orphan_purchase_events(
        _keyed_events(spark, tables_dir), tables.ledger(spark, tables_dir)
    )


# Reports -----------------------------------------------------------------


def campaign_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue per campaign, unordered."""
    return reports.campaign_revenue(_projection(spark, tables_dir))


def top_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every campaign ranked by confirmed revenue."""
    return reports.top_campaigns(_projection(spark, tables_dir))


def top_campaigns_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue ranking written as SQL over the projection view."""
    return reports.top_campaigns_sql(spark, _projection(spark, tables_dir))


def top_campaigns_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue ranking computed in one plan from the raw inputs."""
    return reports.top_campaigns(_projection(spark, tables_dir))


def channel_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projection rows with a session per campaign and channel."""
    return reports.channel_session_counts(_projection(spark, tables_dir))


def rank_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channels numbered within each campaign by session count."""
    return reports.rank_channels(_projection(spark, tables_dir))


def top_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading channel of every campaign."""
    return reports.top_channels(_projection(spark, tables_dir))


def top_channels_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading-channel report written as SQL over the projection view."""
    return reports.top_channels_sql(spark, _projection(spark, tables_dir))


def top_channels_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading-channel report computed in one plan from the raw inputs."""
    return reports.top_channels(_projection(spark, tables_dir))


def top_channels_distinct_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading channel per campaign by distinct sessions."""
    return reports.top_channels_distinct_sessions(_projection(spark, tables_dir))


def campaign_channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed purchases and revenue per campaign and channel."""
    return reports.campaign_channel_revenue(_projection(spark, tables_dir))


def channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue per channel with the channel's kind."""
    return reports.channel_revenue(
        _projection(spark, tables_dir), tables.channel_catalog(spark, tables_dir)
    )


def daily_campaign_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue per campaign and UTC billing day."""
    return reports.daily_campaign_revenue(_projection(spark, tables_dir))


def campaign_report_with_top_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, matched purchases and leading channel per campaign."""
    return reports.campaign_report_with_top_channel(_projection(spark, tables_dir))


def campaign_report_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue ranking with current catalog names and objectives."""
    current = catalog_ops.current_campaigns(tables.campaign_catalog(spark, tables_dir))
    return reports.campaign_report_enriched(_projection(spark, tables_dir), current)


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed revenue in the ledger, the projection, unattributed rows and the report."""
    purchases = _purchases(spark, tables_dir)
    sessions = _sessions(spark, tables_dir)
    projection = attribution_ops.attribute_purchases(sessions, purchases)
    unattributed = attribution_ops.unattributed_purchases(purchases, sessions)
    return reports.revenue_reconciliation(purchases, projection, unattributed)


# Catalog -----------------------------------------------------------------


def campaign_catalog_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of each catalogued campaign."""
    return catalog_ops.current_campaigns(tables.campaign_catalog(spark, tables_dir))


def unknown_campaign_touches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign ids on app opens that the catalog does not know."""
    return catalog_ops.unknown_campaign_touches(
        _keyed_events(spark, tables_dir), tables.campaign_catalog(spark, tables_dir)
    )


# Approximate aggregates -------------------------------------------------


def approx_campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opens and estimated distinct users per campaign."""
    return approx_ops.approx_campaign_reach(_keyed_events(spark, tables_dir))


def approx_unique_sessions_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct sessions per campaign and channel."""
    return approx_ops.approx_unique_sessions_by_channel(_projection(spark, tables_dir))


def approx_billing_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of confirmed cost per campaign."""
    return approx_ops.approx_billing_quantiles(_projection(spark, tables_dir))


# Stored tables -----------------------------------------------------------


def write_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize and store the sessions table, replacing any earlier copy."""
    path = new_store(spark, "sessions")
    refresh.write_sessions(_events(spark, tables_dir), path)
    return spark.read.parquet(path)


def write_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the typed ledger as the purchases table, replacing any earlier copy."""
    path = new_store(spark, "purchases")
    refresh.write_purchases(tables.ledger(spark, tables_dir), path)
    return spark.read.parquet(path)


def _refreshed(spark: SparkSession, tables_dir: str) -> str:
    path = new_store(spark, "projection")
    refresh.refresh_projection(
        _events(spark, tables_dir), tables.ledger(spark, tables_dir), path
    )
    return path


def refresh_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and store the projection; return the stored rows."""
    return refresh.read_projection(spark, _refreshed(spark, tables_dir))


def read_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored projection, then read it back."""
    return refresh.read_projection(spark, _refreshed(spark, tables_dir))


def typed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored projection held to the projection record."""
    return refresh.typed_projection(spark, _refreshed(spark, tables_dir))


def top10_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-revenue campaigns of the stored projection."""
    return refresh.top10_campaigns(spark, _refreshed(spark, tables_dir))


def first25_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 25 leading-channel rows, by campaign id, of the stored projection."""
    return refresh.first25_channels(spark, _refreshed(spark, tables_dir))


def refresh_and_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the stored projection, then both limited reports from it."""
    return refresh.refresh_and_report(
        spark,
        _events(spark, tables_dir),
        tables.ledger(spark, tables_dir),
        new_store(spark, "projection"),
    )


# Maintained stores -------------------------------------------------------


def ledger_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the ledger into a current-purchases store; return the store."""
    store = new_store(spark, "purchases-current")
    maintenance.merge_ledger(spark, tables.ledger(spark, tables_dir), store)
    return maintenance.read_current_purchases(spark, store)


def projection_ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the projection, then merge the ledger's current records into it."""
    root = new_store(spark, "projection-upsert")
    events = _events(spark, tables_dir)
    ledger = tables.ledger(spark, tables_dir)
    refresh.write_sessions(events, f"{root}/sessions")
    stored_sessions = spark.read.parquet(f"{root}/sessions")
    with session_ops.events_released():
        initial = maintenance.build_projection_by_purchase(events, ledger)
        overwrite_parquet(initial, f"{root}/projection", [maintenance.BUCKET])
    touched = maintenance.merge_ledger(spark, ledger, f"{root}/purchases")
    maintenance.upsert_projection(
        spark, stored_sessions, f"{root}/purchases", f"{root}/projection", touched
    )
    return maintenance.read_projection_store(spark, f"{root}/projection")


def top_campaigns_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue ranking after ledger corrections are merged."""
    return reports.top_campaigns(projection_ledger_upsert(spark, tables_dir))


def ingest_new_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the newest shard files into the loaded clickstream; return it."""
    store = maintenance.ClickstreamStore(
        spark, _events(spark, tables_dir), new_store(spark, "clickstream")
    )
    store.ingest(tables.shard_lines(spark, tables_dir))
    return store.events()


def incremental_projection_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the projection, load new shards, then refresh only what they touch."""
    root = new_store(spark, "incremental")
    store = maintenance.ClickstreamStore(spark, _events(spark, tables_dir), f"{root}/clickstream")
    projection = maintenance.IncrementalProjection(
        spark, store, tables.ledger(spark, tables_dir), f"{root}/attribution"
    )
    projection.refresh()
    store.ingest(tables.shard_lines(spark, tables_dir))
    projection.refresh()
    return projection.read()


# Campaign planning ---------------------------------------------------------


def planned_channel_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each catalogued campaign's purchases through a booked channel."""
    current = catalog_ops.current_campaigns(tables.campaign_catalog(spark, tables_dir))
    return reports.planned_channel_compliance(_projection(spark, tables_dir), current)


def campaign_daily_roas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily confirmed revenue per catalogued campaign against its budget."""
    current = catalog_ops.current_campaigns(tables.campaign_catalog(spark, tables_dir))
    return reports.campaign_daily_roas(_projection(spark, tables_dir), current)


# Touches and audiences -------------------------------------------------------


def first_touch_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribution projection credited to each session's first open."""
    return touches.first_touch_attribution(_events(spark, tables_dir), _purchases(spark, tables_dir))


def session_touch_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many opens the purchases of each campaign took."""
    return touches.session_touch_depth(_events(spark, tables_dir))


def attribution_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per campaign by last, first and all opens before a purchase."""
    return touches.attribution_model_comparison(
        _events(spark, tables_dir), _purchases(spark, tables_dir)
    )


def attribution_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days old the credited open is at the purchase, per campaign."""
    return touches.attribution_lag(_events(spark, tables_dir), _purchases(spark, tables_dir))


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and revenue per sequence of channels before them."""
    return touches.conversion_paths(_events(spark, tables_dir), _purchases(spark, tables_dir))


def search_keyword_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, purchases and revenue per term searched for in the app."""
    return audiences.search_keyword_value(_events(spark, tables_dir), tables.ledger(spark, tables_dir))


def markov_channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases credited to channels by how many would be lost without each."""
    return channel_chain.markov_channel_attribution(_events(spark, tables_dir))


def campaign_open_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opens per campaign and channel that lead to a search, a view and a purchase."""
    return audiences.campaign_open_funnel(_events(spark, tables_dir))


def campaign_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that each pair of campaigns has in common."""
    return audiences.campaign_audience_overlap(_events(spark, tables_dir))


def acquisition_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity and spend of the users each campaign brought in, month by month."""
    return audiences.acquisition_cohorts(_events(spark, tables_dir), _purchases(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers scored by how recently, how often and for how much they bought."""
    return audiences.customer_rfm_scores(_events(spark, tables_dir), tables.ledger(spark, tables_dir))


# The books of March 2026 were closed at this moment.
MARCH_CLOSE = datetime(2026, 4, 1, tzinfo=timezone.utc)


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per campaign as known at the March 2026 close and as known now."""
    events, ledger = _events(spark, tables_dir), tables.ledger(spark, tables_dir)

    def projection(known_events: DataFrame, known_ledger: DataFrame) -> DataFrame:
        return attribution_ops.attribute_purchases(
            session_ops.sessionize(known_events), ledger_source.latest_ledger_versions(known_ledger)
        )

    reported = projection(
        events.where(F.col("receivedAt") < F.lit(MARCH_CLOSE)),
        ledger.where(F.col("recordedAt") < F.lit(MARCH_CLOSE)),
    )
    return reports.revenue_restatement(reported, projection(events, ledger), MARCH_CLOSE)
