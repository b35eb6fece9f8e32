"""Streaming jobs that update tables incrementally as Parquet files arrive in an inbox directory.

Archive data can arrive months late, so these jobs use no watermarks and never drop late records.
Every table converges to the output of the equivalent batch job, regardless of micro-batch
boundaries, arrival order or restarts.
"""
