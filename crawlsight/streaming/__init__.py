"""Structured Streaming jobs that incrementally update tables from the log.

Relays can deliver lines days late, so no job sets a watermark, which would drop late data. Spark's
state store holds only counts. Record-level state is kept in stored tables instead, partitioned so
that each micro-batch reads and rewrites only the affected partitions.

Each ``start_*`` function takes a streaming DataFrame and an output folder. When restarted with the
same folder, it resumes where it stopped, without data loss or duplicates.
"""
