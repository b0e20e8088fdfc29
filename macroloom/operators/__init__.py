"""Reusable DataFrame-to-DataFrame transformations.

All operators handle data skew the same way. A single series, or even a single date, can have an
unbounded number of raw rows, so raw rows are only ever aggregated, which combines them map-side
before the shuffle. Windows and arrays are used afterwards, when a series has one row per date and
its size is bounded by the date range rather than by data volume.
"""
