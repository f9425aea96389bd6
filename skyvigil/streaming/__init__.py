"""Structured Streaming jobs. Each can be stopped and restarted without data loss or duplicates.

`feed` defines the input stream and validates and deduplicates reports. `windows` contains the jobs built
on Spark's native window state. `jobs` contains those that maintain tables or write to several outputs
at once: `batches` commits each micro-batch to the store, and `steps` defines how it is processed.
"""
