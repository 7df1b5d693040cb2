"""Incremental versions of the ingest and merge jobs on Structured Streaming.

Every job reads a landing folder of Parquet files as a stream with a declared schema,
keeps its progress in a checkpoint folder (so a stop and restart resumes exactly where
it left off), and writes each micro-batch into a merge-on-read table
(:mod:`sparkwell.operators.merge`) under its batch id. A replayed batch overwrites its
own folder, so output is exactly-once; readers resolve the current rows.
"""
