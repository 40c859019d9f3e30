"""Continuous and incremental ingestion with Structured Streaming.

Landing files stream into bronze through the exactly-once file sink.  Silver
is kept as an append-only store of distinct typed rows: every batch is
de-duplicated against the rows already stored (only the steps the batch
touches are read, thanks to partition pruning), and written to its own batch
folder, so a replayed batch overwrites exactly what it wrote before.
Reports and per-account tables stream from that store with Spark's state
store, so each distinct transaction counts once however late it arrives.
"""
