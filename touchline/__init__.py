"""touchline: marketing attribution on Spark.

Reads an app clickstream and a purchase ledger, cuts each user's activity
into purchase-closed sessions, credits each purchase to the last app open of
its session, stores the result, and reports campaigns by confirmed revenue
and the leading channel of each campaign.
"""

__version__ = "0.1.0"
