"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output directory and returns a configured `DataStreamWriter`;
the caller sets the trigger and starts the query. Small per-key state, such as deduplication IDs and
price counts, lives in Spark's state store. Jobs that must re-rank all of a contract's values in every
batch store them in Parquet tables and use the batch operators, which split skewed contracts across tasks.
Every micro-batch can be replayed after a restart without losing or duplicating rows.
"""
