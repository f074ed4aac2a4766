"""Structured Streaming jobs: order totals and hourly value, landed student files,
student upserts.

Each job reads a folder as a file stream, keeps progress and state in a
checkpoint folder, and publishes to a sink that a restart cannot double-apply:
either a :class:`~microlake.sinks.snapshots.SnapshotTable` tagged with the
micro-batch id, or Parquet folders keyed by batch id that a replay overwrites.
"""
