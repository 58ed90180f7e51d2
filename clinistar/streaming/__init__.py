"""Structured Streaming jobs: continuous ingestion and encounter upserts.

Both write through ``foreachBatch`` into folders keyed by the micro-batch id,
so a batch replayed after a failure overwrites its own output instead of
adding to it; progress is recorded in the query's checkpoint.
"""
