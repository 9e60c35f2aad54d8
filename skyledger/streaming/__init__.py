"""Structured Streaming jobs.

Each job is a `foreachBatch` sink that keeps its state in a regular table. There is no watermark, so late rows
are never dropped. The sinks are idempotent, so Spark can safely retry a micro-batch after a failure.
"""
