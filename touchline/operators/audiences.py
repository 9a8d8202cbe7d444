"""Reports on users: what follows an app open, who stays, and who buys most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.attributes import (
    CAMPAIGN_KEY,
    CHANNEL_KEY,
    PURCHASE_KEY,
    keys_of,
    parse_attributes,
    parse_attribution_keys,
)
from touchline.functions.times import epoch_slice, utc_date
from touchline.operators.attribution import confirmed_purchases
from touchline.operators.events import dedupe_events, extract_attribution_keys
from touchline.operators.sessions import DEFAULT_SLICE_SECONDS, counted_events
from touchline.schemas import APP_OPEN, PURCHASE, REVENUE_TYPE
from touchline.sources.ledger import latest_ledger_versions
from touchline.sources.store import stable

SEARCH = "search_product"
PRODUCT_VIEW = "view_product_details"
QUERY_KEY = "query"  # the attribute that holds what was searched for


# What follows an open ------------------------------------------------------


def _with_visit(events: DataFrame, slice_seconds: int) -> DataFrame:
    """Events with ``visit``: their user's opens so far, the event itself included.

    Counted within time slices first and carried over from earlier slices
    after that, so a user with very many events is spread over many tasks.
    """
    user = [F.coalesce("userId", F.lit("")).alias("user"), F.col("userId").isNull().alias("noUser")]
    rows = events.select(
        "*",
        *user,
        epoch_slice(F.col("eventTime"), slice_seconds).alias("slice"),
        (F.col("eventType") == APP_OPEN).cast("long").alias("isOpen"),
    )
    in_slice = Window.partitionBy("user", "noUser", "slice").orderBy(
        "eventTime", F.desc("isOpen"), "eventId"
    )
    counted = rows.withColumn(
        "opensInSlice", F.sum("isOpen").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    )
    earlier = Window.partitionBy("user", "noUser").orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = (
        rows.groupBy("user", "noUser", "slice")
        .agg(F.sum("isOpen").alias("opens"))
        .select("user", "noUser", "slice", F.coalesce(F.sum("opens").over(earlier), F.lit(0)).alias("before"))
    )
    return counted.join(before, ["user", "noUser", "slice"]).withColumn(
        "visit", F.col("before") + F.col("opensInSlice")
    )


def campaign_open_funnel(
    events: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Per campaign and channel: opens, and those followed by a search, a view and a purchase.

    An open's visit lasts until the user's next open or first purchase.
    Events delivered twice count once; unreadable attributes count as no
    campaign and no channel.
    """
    wanted = F.col("eventType").isin(APP_OPEN, SEARCH, PRODUCT_VIEW, PURCHASE)
    opened = F.when(F.col("eventType") == APP_OPEN, F.col("attributes"))
    kept = (
        dedupe_events(events)
        .where(wanted)
        .select("userId", "eventId", "eventType", "eventTime", opened.alias("attributes"))
    )

    def first(kind: str) -> Column:
        return F.min(F.when(F.col("eventType") == kind, F.col("eventTime")))

    visits = (
        _with_visit(kept, slice_seconds)
        .where("visit > 0")
        .groupBy("user", "noUser", "visit")
        .agg(
            F.max("attributes").alias("attributes"),
            first(SEARCH).alias("search"),
            first(PRODUCT_VIEW).alias("view"),
            first(PURCHASE).alias("purchase"),
        )
        .withColumn("keys", keys_of(parse_attribution_keys("attributes")))
    )

    def reached(step: str) -> Column:
        # At the same time as the purchase still counts: purchases come last.
        ended = F.col("purchase").isNotNull() & (F.col(step) > F.col("purchase"))
        return F.count_if(F.col(step).isNotNull() & ~ended)

    return visits.groupBy(
        F.col("keys")[CAMPAIGN_KEY].alias("campaignId"), F.col("keys")[CHANNEL_KEY].alias("channelId")
    ).agg(
        F.count(F.lit(1)).alias("opens"),
        reached("search").alias("searched"),
        reached("view").alias("viewed"),
        F.count("purchase").alias("purchased"),
    )


def search_keyword_value(
    events: DataFrame, ledger: DataFrame, slice_seconds: int = DEFAULT_SLICE_SECONDS
) -> DataFrame:
    """Per search term: visits with it, those that end in a purchase, and what these earned.

    Visits are those of ``campaign_open_funnel``. A term counts once per visit,
    in lower case and with single spaces; a visit counts in full for each of
    its terms. Searches are brought down to one row per visit and term before
    the visit's purchase is looked up, so a visit of many searches stays small.
    """
    is_search, is_purchase = (F.col("eventType") == kind for kind in (SEARCH, PURCHASE))
    kept = (
        dedupe_events(events)
        .where(F.col("eventType").isin(APP_OPEN, SEARCH, PURCHASE))
        .select(
            "userId",
            "eventId",
            "eventType",
            "eventTime",
            F.when(is_search | is_purchase, F.col("attributes")).alias("attributes"),
        )
    )
    words = F.regexp_replace(F.lower(parse_attributes("attributes")[QUERY_KEY]), r"(?U)\s+", " ")
    keyword = F.when(is_search, F.nullif(F.trim(words), F.lit("")))
    visit = ["user", "noUser", "visit"]
    terms = (
        _with_visit(kept, slice_seconds)
        .where("visit > 0")
        .withColumn("keyword", keyword)
        .groupBy(*visit, "keyword")
        .agg(
            F.min("eventTime").alias("searched"),
            F.min(F.when(is_purchase, F.struct("eventTime", "eventId", "attributes"))).alias("bought"),
        )
        .withColumn("bought", F.min("bought").over(Window.partitionBy(*visit)))
        # At the same time as the purchase still counts: purchases come last.
        .where("keyword is not null and (bought is null or searched <= bought.eventTime)")
        .select("keyword", "bought", keys_of(parse_attribution_keys("bought.attributes"))[PURCHASE_KEY].alias("purchaseId"))
    )
    costs = confirmed_purchases(latest_ledger_versions(ledger)).select("purchaseId", "billingCost")
    return (
        terms.join(costs, "purchaseId", "left")
        .groupBy("keyword")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count("bought").alias("purchases"),
            F.coalesce(F.sum("billingCost"), F.lit(0)).cast(REVENUE_TYPE).alias("confirmedRevenue"),
        )
    )


# Who stays -----------------------------------------------------------------


def acquisition_cohorts(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Users by the month and campaign of their first open, followed month by month.

    Events are brought down to one row per user, month and purchase before
    the first open is joined to them. Fails where ``sessionize`` fails.
    """
    counted = counted_events(events)
    opening = F.struct("eventTime", "eventId", "campaignId", "channelId")
    # The user is an aggregate here, so that the join below can't keep rows
    # without a user from being checked.
    first_opens = (
        counted.groupBy("userId")
        .agg(
            F.max("userId").alias("user"),
            F.min(F.when(~F.col("isPurchase"), opening)).alias("first"),
            F.min("eventTime").alias("earliest"),
        )
        .where("first is not null and earliest is not null")
        .select(F.col("user").alias("userId"), "first")
    )
    month = F.trunc(utc_date("eventTime"), "month")
    costs = (
        confirmed_purchases(purchases)
        .groupBy("purchaseId")
        .agg(F.coalesce(F.sum("billingCost"), F.lit(0)).alias("cost"))
    )
    # Opens need their month only; purchases also their time, as some come before the first open.
    activity = (
        counted.groupBy(
            "userId",
            month.alias("month"),
            F.when(F.col("isPurchase"), F.col("eventTime")).alias("bought"),
            "purchaseId",
        )
        .agg(F.count(F.lit(1)).alias("times"))
        .join(costs, "purchaseId", "left")
        .join(first_opens, "userId")
        .where(F.col("bought").isNull() | (F.col("bought") >= F.col("first.eventTime")))
    )
    per_user = activity.groupBy("userId", "month").agg(
        F.first("first").alias("first"),
        F.count("cost").alias("paid"),
        F.sum(F.col("cost") * F.col("times")).alias("revenue"),
    )
    cohort = F.trunc(utc_date("first.eventTime"), "month")
    months_after = F.months_between("month", "cohortMonth").cast("int")
    return (
        per_user.select(
            cohort.alias("cohortMonth"), "first.campaignId", "month", "paid", "revenue"
        )
        .groupBy("cohortMonth", "campaignId", months_after.alias("monthNumber"))
        .agg(
            F.count(F.lit(1)).alias("activeUsers"),
            F.count_if(F.col("paid") > 0).alias("buyers"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("confirmedRevenue"),
        )
    )


# Who is reached twice ------------------------------------------------------


def campaign_audience_overlap(events: DataFrame) -> DataFrame:
    """Users that each pair of campaigns has in common, and their share of the smaller audience.

    Users who opened the app through the same campaigns are counted together
    first, so pairs are made once per combination of campaigns, not per user.
    """
    reached = (
        extract_attribution_keys(events)
        .where("userId is not null and campaignId is not null")
        .groupBy("userId")
        .agg(F.array_sort(F.collect_set("campaignId")).alias("campaigns"))
    )
    combinations = stable(reached.groupBy("campaigns").agg(F.count(F.lit(1)).alias("users")))
    sizes = (
        combinations.select(F.explode("campaigns").alias("campaign"), "users")
        .groupBy("campaign")
        .agg(F.sum("users").alias("audience"))
    )
    shared = (
        combinations.select("campaigns", "users", F.posexplode("campaigns").alias("place", "campaignA"))
        .select("campaignA", "users", F.explode(F.expr("slice(campaigns, place + 2, size(campaigns))")).alias("campaignB"))
        .groupBy("campaignA", "campaignB")
        .agg(F.sum("users").alias("sharedUsers"))
    )
    return (
        shared.join(sizes.select(F.col("campaign").alias("campaignA"), F.col("audience").alias("usersA")), "campaignA")
        .join(sizes.select(F.col("campaign").alias("campaignB"), F.col("audience").alias("usersB")), "campaignB")
        .select(
            "campaignA",
            "campaignB",
            "usersA",
            "usersB",
            "sharedUsers",
            (F.col("sharedUsers") / F.least("usersA", "usersB")).alias("overlapShare"),
        )
    )


# Who buys most -------------------------------------------------------------


def fifth_of(rows: DataFrame, value: Column, parts: int = 5) -> Column:
    """Score of ``value`` from 1 to ``parts`` by the share of ``rows`` with a smaller one.

    Equal values score the same. The distinct values are sorted by range
    across tasks and counted there; only the smallest value of each score,
    at most ``parts`` numbers, comes back to build the expression.
    """
    counts = stable(
        rows.groupBy(value.alias("value"))
        .count()
        .repartitionByRange("value")
        .select("*", F.spark_partition_id().alias("range"))
    )
    totals = counts.groupBy("range").agg(F.sum("count").alias("inRange"))
    # One row per task of the sort above.
    ranges = totals.select(
        "range",
        (F.sum("inRange").over(Window.orderBy("range")) - F.col("inRange")).alias("before"),
        F.sum("inRange").over(Window.partitionBy()).alias("all"),
    )
    so_far = F.sum("count").over(Window.partitionBy("range").orderBy("value"))
    smaller = F.col("before") + so_far - F.col("count")
    starts = (
        counts.join(ranges, "range")
        .select("value", F.floor(parts * smaller / F.col("all")).alias("step"))
        .groupBy("step")
        .agg(F.min("value").alias("start"))
        .where("step > 0")
    )
    scores = [F.when(value >= F.lit(row["start"]), row["step"] + 1) for row in starts.collect()]
    return F.greatest(F.lit(1), F.lit(1), *scores).cast("int")


def customer_rfm_scores(events: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every buyer scored from 1 to 5 by last purchase, number of purchases and spend.

    Counts the distinct purchases of a user whose current ledger record is
    confirmed.
    """
    bought = (
        extract_attribution_keys(events)
        .where((F.col("eventType") == PURCHASE) & F.col("userId").isNotNull())
        .select("userId", "purchaseId")
        .distinct()
    )
    buyers = stable(
        bought.join(confirmed_purchases(latest_ledger_versions(ledger)), "purchaseId")
        .groupBy("userId")
        .agg(
            F.max("purchaseTime").alias("lastPurchaseTime"),
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("billingCost"), F.lit(0)).cast(REVENUE_TYPE).alias("spend"),
        )
    )
    return buyers.select(
        "*",
        fifth_of(buyers, F.unix_micros("lastPurchaseTime")).alias("recencyScore"),
        fifth_of(buyers, F.col("purchases")).alias("frequencyScore"),
        fifth_of(buyers, F.col("spend")).alias("monetaryScore"),
    )
