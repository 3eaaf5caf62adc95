"""Structured Streaming jobs: ingest, answers, hourly monitor, online k-means.

Every job reads a folder of Parquet files as a stream with a declared
schema and a checkpoint, so it can be stopped after any micro-batch and
restarted without losing or repeating work.  Stateless steps run in the
stream; steps that aggregate per document (featurizing) run inside
``foreachBatch`` on the micro-batch, whose output is written to a folder
named by the batch id - of a replayed batch only the newest output counts.
"""
