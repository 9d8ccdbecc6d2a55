"""Structured Streaming jobs: continuous replication and sensor archiving.

Each job reads its table as a file stream, writes idempotently per
micro-batch (or through Spark's exactly-once file sink) and records progress
in a checkpoint folder, so a stop and restart neither loses nor repeats rows.
"""
