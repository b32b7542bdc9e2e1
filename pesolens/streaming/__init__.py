"""Structured Streaming versions of the staging, alert and report jobs.

Transactions arrive as files in a landing folder; customers, accounts and the
rate series are static tables joined to every micro-batch.  Every query keeps
its progress in a checkpoint folder, and every sink is exactly-once: the
Parquet file sink commits through its own log, and ``foreachBatch`` sinks write
one immutable table version per batch id, so a replayed batch rewrites the
same version instead of adding rows.
"""
