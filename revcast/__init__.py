"""revcast: Spark jobs for hourly time series that are revised by later loads.

The first use is weather forecasts.  Forecast responses are fetched per
station and data interval, flattened into hourly rows, landed as committed
CSV batches, upserted into a staging table where the last write of every
(time, city) wins, and summarised into deduplicated and daily tables that a
viewer slices.

Layout:

* ``functions``  – Column expressions (time text, batch keys, number text, JSON).
* ``sources``    – table readers and writers, the landing object store, CSV
  parsing, the HTTP fetcher and the raw archive.
* ``operators``  – DataFrame -> DataFrame transforms (last write wins, dedup,
  daily summary, upsert planning, batch discovery, serving).
* ``plans``      – end-to-end jobs, each a function of ``(spark, tables_dir)``.
* ``streaming``  – Structured Streaming versions of the load jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
