"""Structured Streaming jobs that keep catalogue tables current as files arrive.

Every job follows one pattern.  Spark's state store holds the per-key state
(best row per video, distinct pairs, open hour windows) inside the query's
checkpoint, so progress and state survive restarts and lost executors.
Each micro-batch's changed rows are written by `foreachBatch` to a folder
named after the batch id; a replayed batch overwrites its own folder with
the same rows, which makes the sink exactly-once.  Readers fold the change
log into the current table (latest row per key).
"""
