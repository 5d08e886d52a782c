"""Readers and writers: delimited dumps, Parquet snapshots and file digests."""
