"""Structured Streaming jobs over topics and line feeds.

Every job checkpoints its progress, so a restart resumes where it stopped. Outputs are
exactly-once for readers: append-only results use Spark's file sink (its metadata log
records finished batches), and ``foreachBatch`` sinks write through ledgered tables.
"""
