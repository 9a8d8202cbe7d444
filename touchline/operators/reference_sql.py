"""Reference SQL for DuckDB that restates what each batch query returns.

These texts run over views named after the input tables and serve as an
independent check of the Spark operators: they read the attribute keys with
regular expressions rather than a JSON parser, and number sessions with one
window per user rather than the two-level scan, so the two formulations
check each other. They assume the promises of the input tables (every open
and purchase has a readable attribute object, no null event time).
"""

from __future__ import annotations


def _attribute_token(key: str) -> str:
    """Last raw value token of ``key`` in the attribute text (quotes included)."""
    pattern = "[''\"]" + key + "[''\"]\\s*:\\s*(''[^'']*''|\"[^\"]*\"|null)"
    return f"list_extract(regexp_extract_all(attributes, '{pattern}', 1), -1)"


def _attribute_value(key: str) -> str:
    tok = _attribute_token(key)
    return (
        f"CASE WHEN {tok} IS NULL OR {tok} = 'null' THEN NULL "
        f"ELSE substr({tok}, 2, length({tok}) - 2) END"
    )


# Event order within a user: time, opens before purchases, event id, then ids.
_ORDER = (
    "eventTime, isPurchase, eventId NULLS FIRST, campaignId NULLS FIRST, "
    "channelId NULLS FIRST, purchaseId NULLS FIRST"
)

def keyed_events_cte(source: str = "app_clickstream") -> str:
    """Attribution events of ``source`` with their extracted ids."""
    return f"""
keyed AS (
  SELECT userId, eventId, eventType, eventTime,
         eventType = 'purchase' AS isPurchase,
         CASE WHEN eventType = 'app_open' THEN {_attribute_value('campaign_id')} END AS campaignId,
         CASE WHEN eventType = 'app_open' THEN {_attribute_value('channel_id')} END AS channelId,
         CASE WHEN eventType = 'purchase' THEN {_attribute_value('purchase_id')} END AS purchaseId
  FROM {source}
  WHERE eventType IN ('app_open', 'purchase')
)"""


KEYED_EVENTS_CTE = keyed_events_cte()

NUMBERED_CTE = f"""
numbered AS (
  SELECT *,
         1 + coalesce(sum(CAST(isPurchase AS INTEGER)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING
             AND 1 PRECEDING), 0) AS seq,
         lag(eventType) OVER w AS prevType,
         lag(campaignId) OVER w AS prevCampaign,
         lag(channelId) OVER w AS prevChannel,
         lead(eventType) OVER w AS nextType
  FROM keyed
  WINDOW w AS (PARTITION BY userId ORDER BY {_ORDER})
)"""

SESSIONS_CTE = """
sessions AS (
  SELECT md5(CAST(seq AS VARCHAR) || coalesce(':' || userId, '')) AS sessionId,
         purchaseId,
         CASE WHEN prevType = 'app_open' THEN prevCampaign END AS campaignId,
         CASE WHEN prevType = 'app_open' THEN prevChannel END AS channelId
  FROM numbered WHERE isPurchase
  UNION ALL
  SELECT NULL, NULL, campaignId, channelId
  FROM numbered WHERE NOT isPurchase AND nextType IS NULL
)"""

PURCHASES_CTE = """
purchases AS (
  SELECT purchaseId, purchaseTime,
         CASE WHEN regexp_full_match(trim(billingCost), '[+-]?[0-9]+([.][0-9]+)?')
              THEN try_cast(trim(billingCost) AS DECIMAL(10, 2)) END AS billingCost,
         isConfirmed
  FROM purchase_ledger
)"""

PROJECTION_CTE = """
projection AS (
  SELECT s.purchaseId, s.sessionId, s.campaignId, s.channelId,
         p.purchaseTime, p.billingCost, p.isConfirmed
  FROM sessions s JOIN purchases p ON s.purchaseId = p.purchaseId
)"""

CAMPAIGN_REVENUE_CTE = """
campaign_revenue AS (
  SELECT campaignId, CAST(sum(billingCost) AS DECIMAL(20, 2)) AS confirmedRevenue
  FROM projection WHERE isConfirmed GROUP BY campaignId
)"""

TOP_CHANNELS_CTE = """
top_channels AS (
  SELECT campaignId, channelId FROM (
    SELECT campaignId, channelId,
           row_number() OVER (PARTITION BY campaignId
                              ORDER BY count(sessionId) DESC, channelId ASC NULLS LAST) AS r
    FROM projection GROUP BY campaignId, channelId)
  WHERE r = 1
)"""

CURRENT_CATALOG_CTE = """
current_catalog AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY campaignId ORDER BY updatedAt DESC) AS r
    FROM campaign_catalog)
  WHERE r = 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


_SESSION_BASE = (KEYED_EVENTS_CTE, NUMBERED_CTE, SESSIONS_CTE)
_PROJECTION_BASE = (*_SESSION_BASE, PURCHASES_CTE, PROJECTION_CTE)

ATTRIBUTION_EVENTS_SQL = """
SELECT userId, eventId, eventType, eventTime, attributes
FROM app_clickstream WHERE eventType IN ('app_open', 'purchase')
"""

EXTRACT_ATTRIBUTION_KEYS_SQL = _with(KEYED_EVENTS_CTE) + """
SELECT userId, eventId, eventType, eventTime, campaignId, channelId, purchaseId FROM keyed
"""

SESSION_BOUNDARIES_SQL = _with(KEYED_EVENTS_CTE, NUMBERED_CTE) + """
SELECT userId, eventId, eventType, eventTime, CAST(seq AS BIGINT) AS seq FROM numbered
"""

LAST_TOUCH_SQL = _with(KEYED_EVENTS_CTE, NUMBERED_CTE) + """
SELECT userId, eventId, purchaseId,
       CASE WHEN prevType = 'app_open' THEN prevCampaign END AS campaignId,
       CASE WHEN prevType = 'app_open' THEN prevChannel END AS channelId
FROM numbered WHERE isPurchase
"""

ASSIGN_SESSION_IDS_SQL = _with(KEYED_EVENTS_CTE, NUMBERED_CTE) + """
SELECT userId, CAST(seq AS BIGINT) AS seq,
       md5(CAST(seq AS VARCHAR) || coalesce(':' || userId, '')) AS sessionId
FROM numbered WHERE isPurchase
"""

SESSIONIZE_SQL = _with(*_SESSION_BASE) + "SELECT * FROM sessions\n"

SESSION_COUNT_AUDIT_SQL = _with(*_SESSION_BASE) + """
SELECT (SELECT count(*) FROM app_clickstream WHERE eventType = 'purchase') AS purchaseEvents,
       (SELECT count(*) FROM numbered WHERE nextType IS NULL AND NOT isPurchase) AS tailUsers,
       (SELECT count(*) FROM sessions) AS sessionRows,
       (SELECT count(*) FROM sessions) =
         (SELECT count(*) FROM app_clickstream WHERE eventType = 'purchase')
         + (SELECT count(*) FROM numbered WHERE nextType IS NULL AND NOT isPurchase) AS consistent
"""

READ_PURCHASES_SQL = _with(PURCHASES_CTE) + "SELECT * FROM purchases\n"

ATTRIBUTE_PURCHASES_SQL = _with(*_PROJECTION_BASE) + "SELECT * FROM projection\n"

ATTRIBUTE_PURCHASES_RECORD_ORDER_SQL = _with(*_PROJECTION_BASE) + """
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, sessionId, campaignId, channelId
FROM projection
"""

CONFIRMED_PURCHASES_SQL = _with(*_PROJECTION_BASE) + "SELECT * FROM projection WHERE isConfirmed\n"

CAMPAIGN_REVENUE_SQL = _with(*_PROJECTION_BASE, CAMPAIGN_REVENUE_CTE) + "SELECT * FROM campaign_revenue\n"

TOP_CAMPAIGNS_SQL = _with(*_PROJECTION_BASE, CAMPAIGN_REVENUE_CTE) + """
SELECT * FROM campaign_revenue
ORDER BY confirmedRevenue DESC NULLS LAST, campaignId ASC NULLS FIRST
"""

TOP10_CAMPAIGNS_SQL = TOP_CAMPAIGNS_SQL + "LIMIT 10\n"

CHANNEL_SESSION_COUNTS_SQL = _with(*_PROJECTION_BASE) + """
SELECT campaignId, channelId, count(sessionId) AS uniqueSessions
FROM projection GROUP BY campaignId, channelId
"""

RANK_CHANNELS_SQL = _with(*_PROJECTION_BASE) + """
SELECT campaignId, channelId, count(sessionId) AS uniqueSessions,
       CAST(row_number() OVER (PARTITION BY campaignId
                               ORDER BY count(sessionId) DESC, channelId ASC NULLS LAST) AS INTEGER)
         AS rank
FROM projection GROUP BY campaignId, channelId
"""

TOP_CHANNELS_SQL = _with(*_PROJECTION_BASE, TOP_CHANNELS_CTE) + """
SELECT * FROM top_channels ORDER BY campaignId ASC NULLS FIRST
"""

FIRST25_CHANNELS_SQL = TOP_CHANNELS_SQL + "LIMIT 25\n"

TOP_CHANNELS_DISTINCT_SESSIONS_SQL = _with(*_PROJECTION_BASE) + """
SELECT campaignId, channelId, distinctSessions FROM (
  SELECT campaignId, channelId, count(DISTINCT sessionId) AS distinctSessions,
         row_number() OVER (PARTITION BY campaignId
                            ORDER BY count(DISTINCT sessionId) DESC, channelId ASC NULLS LAST) AS r
  FROM projection GROUP BY campaignId, channelId)
WHERE r = 1
ORDER BY campaignId ASC NULLS FIRST
"""

CAMPAIGN_CHANNEL_REVENUE_SQL = _with(*_PROJECTION_BASE) + """
SELECT campaignId, channelId, count(*) AS purchases,
       CAST(sum(billingCost) AS DECIMAL(20, 2)) AS confirmedRevenue
FROM projection WHERE isConfirmed GROUP BY campaignId, channelId
"""

CHANNEL_REVENUE_SQL = _with(*_PROJECTION_BASE) + """
SELECT r.channelId, c.channelKind, r.purchases, r.confirmedRevenue FROM (
  SELECT channelId, count(*) AS purchases,
         CAST(sum(billingCost) AS DECIMAL(20, 2)) AS confirmedRevenue
  FROM projection WHERE isConfirmed GROUP BY channelId) r
LEFT JOIN channel_catalog c ON r.channelId = c.channelId
ORDER BY r.confirmedRevenue DESC NULLS LAST, r.channelId ASC NULLS FIRST
"""

DAILY_CAMPAIGN_REVENUE_SQL = _with(*_PROJECTION_BASE) + """
SELECT campaignId, CAST(timezone('UTC', purchaseTime) AS DATE) AS purchaseDate,
       count(*) AS purchases, CAST(sum(billingCost) AS DECIMAL(20, 2)) AS confirmedRevenue
FROM projection WHERE isConfirmed GROUP BY ALL
"""

CAMPAIGN_REPORT_WITH_TOP_CHANNEL_SQL = _with(
    *_PROJECTION_BASE, CAMPAIGN_REVENUE_CTE, TOP_CHANNELS_CTE
) + """
SELECT m.campaignId, r.confirmedRevenue, m.matchedPurchases, t.channelId AS topChannel
FROM (SELECT campaignId, count(*) AS matchedPurchases FROM projection GROUP BY campaignId) m
LEFT JOIN campaign_revenue r ON r.campaignId IS NOT DISTINCT FROM m.campaignId
LEFT JOIN top_channels t ON t.campaignId IS NOT DISTINCT FROM m.campaignId
ORDER BY r.confirmedRevenue DESC NULLS LAST, m.campaignId ASC NULLS FIRST
"""

CAMPAIGN_REPORT_ENRICHED_SQL = _with(
    *_PROJECTION_BASE, CAMPAIGN_REVENUE_CTE, CURRENT_CATALOG_CTE
) + """
SELECT r.campaignId, c.campaignName, c.objective, r.confirmedRevenue,
       c.campaignId IS NOT NULL AS inCatalog
FROM campaign_revenue r LEFT JOIN current_catalog c ON r.campaignId = c.campaignId
ORDER BY r.confirmedRevenue DESC NULLS LAST, r.campaignId ASC NULLS FIRST
"""

UNATTRIBUTED_PURCHASES_SQL = _with(*_SESSION_BASE, PURCHASES_CTE) + """
SELECT * FROM purchases p
WHERE p.purchaseId IS NULL
   OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.purchaseId = p.purchaseId)
"""

REVENUE_RECONCILIATION_SQL = _with(
    *_PROJECTION_BASE, CAMPAIGN_REVENUE_CTE
) + """,
unattributed AS (
  SELECT * FROM purchases p
  WHERE p.purchaseId IS NULL
     OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.purchaseId = p.purchaseId)
)
SELECT CAST(coalesce((SELECT sum(billingCost) FROM purchases WHERE isConfirmed), 0)
            AS DECIMAL(38, 2)) AS ledgerRevenue,
       CAST(coalesce((SELECT sum(billingCost) FROM projection WHERE isConfirmed), 0)
            AS DECIMAL(38, 2)) AS attributedRevenue,
       CAST(coalesce((SELECT sum(billingCost) FROM unattributed WHERE isConfirmed), 0)
            AS DECIMAL(38, 2)) AS unattributedRevenue,
       CAST(coalesce((SELECT sum(confirmedRevenue) FROM campaign_revenue), 0)
            AS DECIMAL(38, 2)) AS reportRevenue
"""

ORPHAN_PURCHASE_EVENTS_SQL = _with(KEYED_EVENTS_CTE) + """
SELECT userId, eventId, eventTime, purchaseId FROM keyed k
WHERE eventType = 'purchase'
  AND (purchaseId IS NULL
       OR NOT EXISTS (SELECT 1 FROM purchase_ledger l WHERE l.purchaseId = k.purchaseId))
"""

UNKNOWN_CAMPAIGN_TOUCHES_SQL = _with(KEYED_EVENTS_CTE) + """
SELECT campaignId, count(*) AS opens, count(DISTINCT userId) AS users
FROM keyed k
WHERE eventType = 'app_open' AND campaignId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM campaign_catalog c WHERE c.campaignId = k.campaignId)
GROUP BY campaignId
"""

CAMPAIGN_CATALOG_CURRENT_SQL = _with(CURRENT_CATALOG_CTE) + "SELECT * FROM current_catalog\n"

CLICKSTREAM_DEDUP_SQL = """
SELECT eventId, userId, eventType, eventTime, attributes, receivedAt, sourceFile FROM (
  SELECT *, row_number() OVER (
           PARTITION BY eventId
           ORDER BY receivedAt, sourceFile, userId NULLS FIRST, eventType NULLS FIRST,
                    eventTime NULLS FIRST, attributes NULLS FIRST) AS r
  FROM app_clickstream)
WHERE r = 1
"""

LEDGER_LATEST_VERSION_SQL = """
WITH typed AS (
  SELECT purchaseId, purchaseTime, recordedAt, sourceFile, isConfirmed,
         CASE WHEN regexp_full_match(trim(billingCost), '[+-]?[0-9]+([.][0-9]+)?')
              THEN try_cast(trim(billingCost) AS DECIMAL(10, 2)) END AS billingCost
  FROM purchase_ledger WHERE purchaseId IS NOT NULL
)
SELECT purchaseId, purchaseTime, billingCost, isConfirmed, recordedAt FROM (
  SELECT *, row_number() OVER (
           PARTITION BY purchaseId
           ORDER BY recordedAt DESC,
                    CASE WHEN isConfirmed THEN 2 WHEN NOT isConfirmed THEN 1 ELSE 0 END DESC,
                    billingCost DESC NULLS LAST, sourceFile DESC,
                    purchaseTime DESC NULLS LAST) AS r
  FROM typed)
WHERE r = 1
"""

REFRESH_AND_REPORT_SQL = _with(
    *_PROJECTION_BASE, CAMPAIGN_REVENUE_CTE, TOP_CHANNELS_CTE
) + """
SELECT 'campaigns' AS report,
       CAST(row_number() OVER (ORDER BY confirmedRevenue DESC NULLS LAST,
                                        campaignId ASC NULLS FIRST) AS INTEGER) AS position,
       campaignId, CAST(NULL AS VARCHAR) AS channelId, confirmedRevenue
FROM campaign_revenue
QUALIFY position <= 10
UNION ALL
SELECT 'channels', CAST(row_number() OVER (ORDER BY campaignId ASC NULLS FIRST) AS INTEGER),
       campaignId, channelId, CAST(NULL AS DECIMAL(20, 2))
FROM top_channels
QUALIFY row_number() OVER (ORDER BY campaignId ASC NULLS FIRST) <= 25
"""

# Raw shard lines: each file's first line is its header; data lines are
# tokenized with a CSV regex and bound to the header by column name.
_JSON_STRING = "(''[^'']*''|\"([^\"\\\\]|\\\\.)*\")"
_JSON_SCALAR = "(" + _JSON_STRING + "|-?[0-9]+([.][0-9]+)?|true|false|null)"
_FLAT_OBJECT = (
    "\\s*\\{\\s*(" + _JSON_STRING + "\\s*:\\s*" + _JSON_SCALAR
    + "(\\s*,\\s*" + _JSON_STRING + "\\s*:\\s*" + _JSON_SCALAR + ")*)?\\s*\\}\\s*"
)

CLASSIFIED_LINES_CTE = f"""
l AS (
  SELECT sourceFile, lineNo, regexp_replace(min(line), '\\r$', '') AS text
  FROM clickstream_shard_lines
  GROUP BY sourceFile, lineNo
), h AS (
  SELECT sourceFile, min(lineNo) AS hno,
         string_split(regexp_replace(arg_min(text, lineNo), '^' || chr(65279), ''), ',') AS names
  FROM l GROUP BY sourceFile
), tok AS (
  SELECT l.sourceFile, l.lineNo, l.text, h.names,
         regexp_extract_all(',' || l.text, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
  FROM l JOIN h USING (sourceFile)
  WHERE l.lineNo <> h.hno AND l.text <> ''
), vals AS (
  SELECT *, list_transform(raw, lambda x: CASE WHEN x = '' THEN NULL
                                          WHEN x LIKE '"%"' THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                          ELSE x END) AS v
  FROM tok
), bound AS (
  SELECT sourceFile, lineNo, text, len(raw) <> len(names) AS badLine,
         v[list_position(names, 'userId')] AS userId,
         v[list_position(names, 'eventId')] AS eventId,
         v[list_position(names, 'eventType')] AS eventType,
         v[list_position(names, 'eventTime')] AS eventTimeText,
         v[list_position(names, 'attributes')] AS attributes
  FROM vals
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(eventTimeText, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                THEN try_strptime(eventTimeText, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(eventTimeText, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z')
                THEN try_strptime(eventTimeText, '%Y-%m-%dT%H:%M:%SZ') END AS eventTime
  FROM bound
), classified AS (
  SELECT *,
         CASE WHEN badLine THEN 'bad_line'
              WHEN eventTime IS NULL THEN 'bad_event_time'
              WHEN eventType IN ('app_open', 'purchase') AND attributes IS NULL THEN 'missing_attributes'
              WHEN eventType IN ('app_open', 'purchase')
                   AND NOT regexp_full_match(attributes, '{_FLAT_OBJECT}') THEN 'bad_attributes'
         END AS reason
  FROM typed
)"""

READ_CLICKSTREAM_SQL = _with(CLASSIFIED_LINES_CTE) + """
SELECT sourceFile, lineNo, userId, eventId, eventType, eventTime, attributes FROM classified
"""

LOADED_SHARD_LINES_SQL = _with(CLASSIFIED_LINES_CTE) + """
SELECT sourceFile, lineNo, userId, eventId, eventType, eventTime, attributes
FROM classified WHERE reason IS NULL
"""

CLICKSTREAM_QUARANTINE_SQL = _with(CLASSIFIED_LINES_CTE) + """
SELECT sourceFile, lineNo, reason, text AS line FROM classified WHERE reason IS NOT NULL
"""

SHARD_LOAD_AUDIT_SQL = _with(CLASSIFIED_LINES_CTE) + """
SELECT f.sourceFile, coalesce(c.dataLines, 0) AS dataLines,
       coalesce(c.dataLines, 0) - coalesce(c.quarantinedRows, 0) AS loadedRows,
       coalesce(c.quarantinedRows, 0) AS quarantinedRows
FROM (SELECT DISTINCT sourceFile FROM clickstream_shard_lines) f
LEFT JOIN (SELECT sourceFile, count(*) AS dataLines,
                  count(*) FILTER (WHERE reason IS NOT NULL) AS quarantinedRows
           FROM classified GROUP BY sourceFile) c USING (sourceFile)
"""

LEDGER_LATEST_CTE = """
latest AS (
  SELECT purchaseId, purchaseTime, billingCost, isConfirmed, recordedAt FROM (
    SELECT *, row_number() OVER (
             PARTITION BY purchaseId
             ORDER BY recordedAt DESC,
                      CASE WHEN isConfirmed THEN 2 WHEN NOT isConfirmed THEN 1 ELSE 0 END DESC,
                      billingCost DESC NULLS LAST, sourceFile DESC,
                      purchaseTime DESC NULLS LAST) AS r
    FROM (SELECT purchaseId, purchaseTime, recordedAt, sourceFile, isConfirmed,
                 CASE WHEN regexp_full_match(trim(billingCost), '[+-]?[0-9]+([.][0-9]+)?')
                      THEN try_cast(trim(billingCost) AS DECIMAL(10, 2)) END AS billingCost
          FROM purchase_ledger WHERE purchaseId IS NOT NULL))
  WHERE r = 1
)"""

PROJECTION_LEDGER_UPSERT_SQL = _with(*_SESSION_BASE, LEDGER_LATEST_CTE) + """
SELECT s.purchaseId, s.sessionId, s.campaignId, s.channelId,
       l.purchaseTime, l.billingCost, l.isConfirmed
FROM sessions s JOIN latest l ON s.purchaseId = l.purchaseId
"""

TOP_CAMPAIGNS_CURRENT_STATUS_SQL = _with(*_SESSION_BASE, LEDGER_LATEST_CTE) + """
SELECT s.campaignId, CAST(sum(l.billingCost) AS DECIMAL(20, 2)) AS confirmedRevenue
FROM sessions s JOIN latest l ON s.purchaseId = l.purchaseId
WHERE l.isConfirmed
GROUP BY s.campaignId
ORDER BY confirmedRevenue DESC NULLS LAST, s.campaignId ASC NULLS FIRST
"""

LOADED_CLICKSTREAM_CTE = """
loaded AS (
  SELECT sourceFile, userId, eventId, eventType, eventTime, attributes FROM app_clickstream
  UNION ALL
  SELECT sourceFile, userId, eventId, eventType, eventTime, attributes
  FROM classified WHERE reason IS NULL
)"""

INGEST_NEW_SHARDS_SQL = _with(CLASSIFIED_LINES_CTE, LOADED_CLICKSTREAM_CTE) + "SELECT * FROM loaded\n"

INCREMENTAL_PROJECTION_REFRESH_SQL = _with(
    CLASSIFIED_LINES_CTE,
    LOADED_CLICKSTREAM_CTE,
    keyed_events_cte("loaded"),
    NUMBERED_CTE,
    SESSIONS_CTE,
    PURCHASES_CTE,
    PROJECTION_CTE,
) + "SELECT * FROM projection\n"

PLANNED_CHANNEL_COMPLIANCE_SQL = _with(*_PROJECTION_BASE, CURRENT_CATALOG_CTE) + """
SELECT p.campaignId, count(*) AS purchases,
       count(*) FILTER (WHERE list_contains(c.plannedChannels, p.channelId)) AS plannedPurchases,
       count(*) FILTER (WHERE list_contains(c.plannedChannels, p.channelId)) / count(*) AS plannedShare
FROM projection p JOIN current_catalog c ON p.campaignId = c.campaignId
GROUP BY p.campaignId
"""

CAMPAIGN_DAILY_ROAS_SQL = _with(*_PROJECTION_BASE, CURRENT_CATALOG_CTE) + """,
daily AS (
  SELECT campaignId, CAST(timezone('UTC', purchaseTime) AS DATE) AS purchaseDate,
         CAST(sum(billingCost) AS DECIMAL(20, 2)) AS confirmedRevenue
  FROM projection WHERE isConfirmed GROUP BY ALL
)
SELECT d.campaignId, d.purchaseDate, d.confirmedRevenue, c.dailyBudget,
       CASE WHEN c.dailyBudget <> 0
            THEN CAST(d.confirmedRevenue AS DOUBLE) / CAST(c.dailyBudget AS DOUBLE) END AS roas,
       coalesce(d.purchaseDate >= c.startDate
                AND (c.endDate IS NULL OR d.purchaseDate <= c.endDate), false) AS inFlight
FROM daily d JOIN current_catalog c ON d.campaignId = c.campaignId
"""

# Opens of a session -------------------------------------------------------

# Each purchase with the number of opens in its session and the first and last of them.
PURCHASE_SESSIONS_CTE = f"""
placed AS (
  SELECT *, row_number() OVER s AS place,
         count(*) FILTER (WHERE NOT isPurchase) OVER (PARTITION BY userId, seq) AS touches
  FROM numbered WINDOW s AS (PARTITION BY userId, seq ORDER BY {_ORDER})
),
purchase_sessions AS (
  SELECT p.userId, p.seq, p.purchaseId, p.touches,
         f.campaignId AS firstCampaign, f.channelId AS firstChannel,
         CASE WHEN p.prevType = 'app_open' THEN p.prevCampaign END AS lastCampaign
  FROM placed p LEFT JOIN placed f
    ON f.userId IS NOT DISTINCT FROM p.userId AND f.seq = p.seq AND f.place = 1 AND NOT f.isPurchase
  WHERE p.isPurchase
)"""

_PURCHASE_SESSIONS_BASE = (KEYED_EVENTS_CTE, NUMBERED_CTE, PURCHASE_SESSIONS_CTE)

FIRST_TOUCH_ATTRIBUTION_SQL = _with(*_PURCHASE_SESSIONS_BASE, PURCHASES_CTE) + """
SELECT s.purchaseId, md5(CAST(s.seq AS VARCHAR) || coalesce(':' || s.userId, '')) AS sessionId,
       s.firstCampaign AS campaignId, s.firstChannel AS channelId,
       p.purchaseTime, p.billingCost, p.isConfirmed
FROM purchase_sessions s JOIN purchases p ON s.purchaseId = p.purchaseId
"""

SESSION_TOUCH_DEPTH_SQL = _with(*_PURCHASE_SESSIONS_BASE) + """
SELECT lastCampaign AS campaignId, touches, count(*) AS sessions,
       CAST(sum(count(*)) OVER (PARTITION BY lastCampaign ORDER BY touches) AS DOUBLE)
         / CAST(sum(count(*)) OVER (PARTITION BY lastCampaign) AS DOUBLE) AS cumulativeShare
FROM purchase_sessions GROUP BY lastCampaign, touches
"""

CONFIRMED_COSTS_CTE = """
costs AS (
  SELECT purchaseId, sum(billingCost) AS cost FROM purchases WHERE isConfirmed GROUP BY purchaseId
)"""

ATTRIBUTION_LAG_SQL = _with(KEYED_EVENTS_CTE, NUMBERED_CTE, PURCHASES_CTE, CONFIRMED_COSTS_CTE) + """,
credited AS (
  SELECT b.purchaseId, max_by(o.campaignId, o.eventTime) AS campaignId,
         (epoch_us(any_value(b.eventTime)) - epoch_us(max(o.eventTime))) // 86400000000 AS daysSinceOpen
  FROM numbered b LEFT JOIN numbered o
    ON o.userId IS NOT DISTINCT FROM b.userId AND o.seq = b.seq AND o.nextType = 'purchase' AND NOT o.isPurchase
  WHERE b.isPurchase GROUP BY b.userId, b.seq, b.purchaseId
)
SELECT campaignId, daysSinceOpen, count(*) AS purchases,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(20, 2)) AS confirmedRevenue
FROM credited LEFT JOIN costs USING (purchaseId) GROUP BY campaignId, daysSinceOpen
"""

CONVERSION_PATHS_SQL = _with(KEYED_EVENTS_CTE, NUMBERED_CTE, PURCHASES_CTE, CONFIRMED_COSTS_CTE) + """,
paths AS (
  SELECT max(purchaseId) AS purchaseId,
         coalesce(list(channelId ORDER BY eventTime, eventId) FILTER (WHERE NOT isPurchase), []) AS channelPath
  FROM numbered GROUP BY userId, seq HAVING bool_or(isPurchase)
)
SELECT channelPath, count(*) AS purchases,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(20, 2)) AS confirmedRevenue
FROM paths LEFT JOIN costs USING (purchaseId) GROUP BY channelPath
"""

ATTRIBUTION_MODEL_COMPARISON_SQL = _with(*_PURCHASE_SESSIONS_BASE, PURCHASES_CTE) + """,
paid AS (
  SELECT s.*, p.billingCost AS cost
  FROM purchase_sessions s JOIN purchases p ON s.purchaseId = p.purchaseId
  WHERE p.isConfirmed AND p.billingCost IS NOT NULL
),
credits AS (
  SELECT lastCampaign AS campaignId, cost AS l, 0 AS f, CAST(0 AS DOUBLE) AS e FROM paid
  UNION ALL SELECT firstCampaign, 0, cost, 0 FROM paid
  UNION ALL SELECT NULL, 0, 0, cost FROM paid WHERE touches = 0
  UNION ALL SELECT o.campaignId, 0, 0, CAST(p.cost AS DOUBLE) / p.touches
  FROM paid p JOIN numbered o
    ON o.userId IS NOT DISTINCT FROM p.userId AND o.seq = p.seq AND NOT o.isPurchase
)
SELECT campaignId, CAST(sum(l) AS DECIMAL(20, 2)) AS lastTouchRevenue,
       CAST(sum(f) AS DECIMAL(20, 2)) AS firstTouchRevenue, sum(e) AS linearRevenue
FROM credits GROUP BY campaignId
"""

# Users --------------------------------------------------------------------

# Events of a visit; ``ended`` counts the purchases before each of them.
VISIT_STEPS_SQL = f"""
WITH kept AS ({CLICKSTREAM_DEDUP_SQL}),
visits AS (
  SELECT *, count(*) FILTER (WHERE eventType = 'app_open') OVER w AS visit
  FROM (SELECT *, CASE eventType WHEN 'app_open' THEN 0 WHEN 'purchase' THEN 2 ELSE 1 END AS rank
        FROM kept)
  WINDOW w AS (PARTITION BY userId ORDER BY eventTime, rank, eventId ROWS UNBOUNDED PRECEDING)
),
steps AS (
  SELECT *, coalesce(count(*) FILTER (WHERE eventType = 'purchase') OVER w, 0) AS ended
  FROM visits WHERE visit > 0
  WINDOW w AS (PARTITION BY userId, visit ORDER BY eventTime, rank, eventId
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

CAMPAIGN_OPEN_FUNNEL_SQL = f"""{VISIT_STEPS_SQL},
opened AS (
  SELECT userId, visit,
         max({_attribute_value('campaign_id')}) FILTER (WHERE eventType = 'app_open') AS campaignId,
         max({_attribute_value('channel_id')}) FILTER (WHERE eventType = 'app_open') AS channelId,
         bool_or(eventType = 'search_product') AS searched,
         bool_or(eventType = 'view_product_details') AS viewed,
         bool_or(eventType = 'purchase') AS purchased
  FROM steps WHERE ended = 0 GROUP BY userId, visit
)
SELECT campaignId, channelId, count(*) AS opens, count(*) FILTER (WHERE searched) AS searched,
       count(*) FILTER (WHERE viewed) AS viewed, count(*) FILTER (WHERE purchased) AS purchased
FROM opened GROUP BY campaignId, channelId
"""

SEARCH_KEYWORD_VALUE_SQL = f"""{VISIT_STEPS_SQL},
{LEDGER_LATEST_CTE},
during AS (
  SELECT userId, visit, eventType,
         CASE WHEN eventType = 'search_product'
              THEN nullif(trim(regexp_replace(lower({_attribute_value('query')}), '\\s+', ' ', 'g')), '') END AS keyword,
         CASE WHEN eventType = 'purchase' THEN {_attribute_value('purchase_id')} END AS purchaseId
  FROM steps WHERE ended = 0
),
results AS (
  SELECT userId, visit, bool_or(eventType = 'purchase') AS bought, max(purchaseId) AS purchaseId
  FROM during GROUP BY userId, visit
),
searched AS (SELECT DISTINCT userId, visit, keyword FROM during WHERE keyword IS NOT NULL)
SELECT s.keyword, count(*) AS visits, count(*) FILTER (WHERE r.bought) AS purchases,
       CAST(coalesce(sum(l.billingCost) FILTER (WHERE l.isConfirmed), 0) AS DECIMAL(20, 2)) AS confirmedRevenue
FROM searched s
JOIN results r ON s.userId IS NOT DISTINCT FROM r.userId AND s.visit = r.visit
LEFT JOIN latest l ON r.purchaseId = l.purchaseId
GROUP BY s.keyword
"""

CAMPAIGN_AUDIENCE_OVERLAP_SQL = _with(KEYED_EVENTS_CTE) + """,
reached AS (
  SELECT DISTINCT campaignId, userId FROM keyed
  WHERE NOT isPurchase AND userId IS NOT NULL AND campaignId IS NOT NULL
),
sizes AS (SELECT campaignId, count(*) AS users FROM reached GROUP BY campaignId),
shared AS (
  SELECT a.campaignId AS campaignA, b.campaignId AS campaignB, count(*) AS sharedUsers
  FROM reached a JOIN reached b ON a.userId = b.userId AND a.campaignId < b.campaignId
  GROUP BY a.campaignId, b.campaignId
)
SELECT campaignA, campaignB, a.users AS usersA, b.users AS usersB, sharedUsers,
       sharedUsers / least(a.users, b.users) AS overlapShare
FROM shared JOIN sizes a ON campaignA = a.campaignId JOIN sizes b ON campaignB = b.campaignId
"""

ACQUISITION_COHORTS_SQL = _with(KEYED_EVENTS_CTE, PURCHASES_CTE) + f""",
first_open AS (
  SELECT userId, eventTime AS since, campaignId,
         CAST(date_trunc('month', eventTime) AS DATE) AS cohortMonth
  FROM (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY {_ORDER}) AS r
        FROM keyed WHERE userId IS NOT NULL AND NOT isPurchase)
  WHERE r = 1
),
active AS (
  SELECT f.cohortMonth, f.campaignId, k.userId, k.purchaseId,
         CAST(date_diff('month', f.cohortMonth, CAST(k.eventTime AS DATE)) AS INTEGER) AS monthNumber
  FROM keyed k JOIN first_open f ON k.userId = f.userId AND k.eventTime >= f.since
)
SELECT a.cohortMonth, a.campaignId, a.monthNumber, count(DISTINCT a.userId) AS activeUsers,
       count(DISTINCT CASE WHEN p.purchaseId IS NOT NULL THEN a.userId END) AS buyers,
       CAST(coalesce(sum(p.billingCost), 0) AS DECIMAL(20, 2)) AS confirmedRevenue
FROM active a LEFT JOIN purchases p ON a.purchaseId = p.purchaseId AND p.isConfirmed
GROUP BY a.cohortMonth, a.campaignId, a.monthNumber
"""

CUSTOMER_RFM_SCORES_SQL = _with(KEYED_EVENTS_CTE, LEDGER_LATEST_CTE) + """,
buyers AS (
  SELECT userId, max(purchaseTime) AS lastPurchaseTime, count(*) AS purchases,
         CAST(coalesce(sum(billingCost), 0) AS DECIMAL(20, 2)) AS spend
  FROM (SELECT DISTINCT userId, purchaseId FROM keyed WHERE isPurchase AND userId IS NOT NULL) b
  JOIN latest l ON b.purchaseId = l.purchaseId
  WHERE l.isConfirmed GROUP BY userId
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY lastPurchaseTime NULLS FIRST) - 1) // count(*) OVER ()
            AS INTEGER) AS recencyScore,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER)
         AS frequencyScore,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER)
         AS monetaryScore
FROM buyers
"""


def _revenue_known(column: str, known: str) -> str:
    """Revenue before the close, from the rows of both inputs that ``known`` keeps."""
    sessions = _with(
        keyed_events_cte(f"(FROM app_clickstream WHERE {known.format('receivedAt')})"),
        NUMBERED_CTE,
        SESSIONS_CTE,
        LEDGER_LATEST_CTE.replace(
            "purchaseId IS NOT NULL", f"purchaseId IS NOT NULL AND {known.format('recordedAt')}"
        ),
    )
    return f"""{sessions}
SELECT s.campaignId, coalesce(sum(l.billingCost), 0) AS {column}
FROM sessions s JOIN latest l ON s.purchaseId = l.purchaseId
WHERE l.isConfirmed AND l.purchaseTime < TIMESTAMPTZ '2026-04-01 00:00:00+00'
GROUP BY s.campaignId"""


REVENUE_RESTATEMENT_SQL = f"""
WITH reported AS ({_revenue_known('was', "{} < TIMESTAMPTZ '2026-04-01 00:00:00+00'")}),
current_state AS ({_revenue_known('now', 'true')})
SELECT coalesce(c.campaignId, r.campaignId) AS campaignId,
       CAST(coalesce(was, 0) AS DECIMAL(20, 2)) AS reportedRevenue,
       CAST(coalesce(now, 0) AS DECIMAL(20, 2)) AS currentRevenue,
       CAST(coalesce(now, 0) - coalesce(was, 0) AS DECIMAL(20, 2)) AS restatement
FROM reported r FULL JOIN current_state c ON r.campaignId IS NOT DISTINCT FROM c.campaignId
"""
