SELECT campaignId, CAST(sum(billingCost) AS DECIMAL(20, 2)) AS confirmedRevenue
FROM projections
WHERE isConfirmed
GROUP BY campaignId
ORDER BY confirmedRevenue DESC NULLS LAST, campaignId NULLS FIRST
