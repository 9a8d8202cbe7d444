"""Readers and writers: input tables, CSV shard text, the ledger and stored tables."""
