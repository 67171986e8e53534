"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Each job is a :class:`~coverledger.streaming.runner.StreamJob` that watches a directory of Parquet
files. CSV files are ingested into such a directory by :mod:`~coverledger.streaming.landing`. The
``stream_*`` functions backfill the same tables by replaying a stored input table through the job.

No job sets a watermark, because rows can arrive a year or more late and must still be processed.
"""
