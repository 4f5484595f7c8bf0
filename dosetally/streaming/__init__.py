"""Structured Streaming jobs that incrementally update stored tables.

Records can arrive up to two months late and must all be counted, so no job uses a watermark to drop rows.
State size is limited in other ways:

* Region-level jobs keep running totals in Spark's state store, with at most one row per region
  and day regardless of input volume.
* Area-level jobs would need state as large as their output, so they use the output table itself,
  partitioned by day. Each micro-batch rewrites only affected days and shuffles only rows for its keys.

A job's directory contains its tables and checkpoint. Restart with the same directory to resume.
"""
