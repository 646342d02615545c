"""Structured Streaming versions of the ingest and aggregation jobs.

All stream jobs read the rating log as a file stream (each new Parquet file
in the source folder is new input, in arrival order) and write through
``foreachBatch`` into per-batch folders named by the micro-batch id. A batch
that is re-run after a stop finds its folder already committed and skips
it, so together with the query checkpoint every batch lands exactly once.
"""
