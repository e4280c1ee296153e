"""Structured Streaming jobs: ingest, live scores and the live respondent table.

Every job reads a folder (or one file) of Parquet as a stream with a declared
schema, keeps its progress and state in a checkpoint, and writes to an
exactly-once sink, so it can stop and resume without losing or repeating
rows.  ``run_available`` processes what is there now and returns, which is
how a scheduled job or a test drives a stream to completion.
"""
