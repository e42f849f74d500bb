"""Structured Streaming jobs over the transaction export.

Every job keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off.  Sinks are exactly-once: file sinks commit
through their metadata log, and ``foreachBatch`` sinks record the batch id
inside the same write as the data, so a replayed batch is skipped.
"""
