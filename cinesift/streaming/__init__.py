"""Structured Streaming forms of the incremental jobs.

Every stream writes through ``foreachBatch`` into one folder per micro-batch id. A batch that is replayed
after a restart keeps what was committed, so each micro-batch lands exactly once. Progress is
kept in a checkpoint location, and ``availableNow`` triggers drain what is there and stop.
"""
