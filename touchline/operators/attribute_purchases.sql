SELECT purchases.purchaseId,
       purchases.purchaseTime,
       purchases.billingCost,
       purchases.isConfirmed,
       sessions.sessionId,
       sessions.campaignId,
       sessions.channelId
FROM sessions
JOIN purchases ON sessions.purchaseId = purchases.purchaseId
