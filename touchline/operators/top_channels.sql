WITH credited AS (
  SELECT campaignId, channelId, count(sessionId) AS credits
  FROM projections
  GROUP BY ALL
)
-- The smallest struct has the most credits, then a known channel, then the first by name.
SELECT campaignId, min(struct(-credits, channelId IS NULL, channelId)).channelId AS channelId
FROM credited
GROUP BY campaignId
ORDER BY campaignId NULLS FIRST
