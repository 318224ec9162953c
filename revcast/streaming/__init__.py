"""Structured Streaming versions of the load jobs.

Every stream keeps its results in Parquet tables partitioned by day and
merges each micro-batch into the days it touches inside ``foreachBatch``.
Merges take a maximum under a fixed order, so a replayed micro-batch
(after a restart, or a retried batch) changes nothing, and rows arriving
late or out of order still land where a batch run over all input puts them.
No watermark is used: no row is ever too late.
"""
