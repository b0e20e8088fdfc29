"""Structured Streaming jobs that incrementally update result tables from the input directories.

Files may arrive out of order, as in a backfill, and a watermark would silently drop late data.
These jobs therefore keep their state in tables. Each micro-batch looks up the stored rows it can
affect and writes only those that change. Batches are idempotent, which together with Spark's
checkpoint gives exactly-once results across restarts.
"""
