"""Structured Streaming versions of the event jobs.

Every stream reads Parquet files with a declared schema, keeps its progress
and operator state in a checkpoint folder (restart-safe), and writes through
an exactly-once sink: Spark's file sink, or ``foreachBatch`` writes that
replace only the batch's own partitions so a replayed batch never appends twice.
"""
