"""Structured Streaming versions of the ingest, the counts and the change merge.

Every job takes a streaming DataFrame (files landing in a folder, a message
bus, ...) plus a checkpoint folder and an output folder, and survives stops
and restarts: running counts live in Spark's checkpointed state store, and
writes made per micro-batch are keyed by batch id, so a replayed batch
replaces its own output instead of adding to it.
"""
