"""Structured Streaming jobs.

Each job reads a table as a file stream, keeps its state in Spark's state store under a
checkpoint folder, and writes idempotent per-micro-batch outputs through ``foreachBatch``
(a batch re-run after a failure overwrites its own output), so a restart neither loses nor double
counts rows. ``run_available`` drives a stream over everything available and returns; the job
functions then return the final result table.
"""
