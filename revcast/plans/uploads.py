"""Jobs over the upload log of landing stores (``landing_uploads``: one row per
upload, so an object that was uploaded again has several)."""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.functions.batch_keys import marker_key
from revcast.functions.timetext import first_load_from, iso_date, load_start
from revcast.operators import batches, hourly_loads
from revcast.operators.revisions import last_writes
from revcast.plans.landing import _COMMITTED, _CSV_OBJECTS, _H_OK, _H_VALUE, _LATEST, _PARSED_BATCHES, _T_OK, _T_VALUE, _csv_rows_sql
from revcast.plans.staging import rebuild_models_from
from revcast.plans.staging_store import staging_table, upsert_into
from revcast.schemas import MEASURES, STAGING
from revcast.sources.stored import StoredTable
from revcast.sources.tables import cut_lineage, new_workspace, read_table, read_table_stream
from revcast.streaming.landing import COMMIT_ORDER, LandingStream, committed_rows, newest_uploads

BATCH = ["bucket", "prefix"]


def _as_objects(uploads: DataFrame) -> DataFrame:
    return uploads.withColumnRenamed("uploaded_at", "last_modified")


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _as_objects(read_table(spark, tables_dir, "landing_uploads"))


# The newest upload of each object, under the name the other statements read objects from.
_CURRENT = """landing_files AS (
  SELECT bucket, key, uploaded_at AS last_modified, content FROM landing_uploads
  QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY uploaded_at DESC, upload_id DESC) = 1)"""
_BAD_ROW = f"(city IS NULL OR time IS NULL OR NOT {_T_OK} OR NOT {_H_OK})"
_CURRENT_WINNERS = f"""{_CURRENT},
r AS ({_csv_rows_sql(_CSV_OBJECTS)}),
c AS ({_COMMITTED}),
bad AS (SELECT DISTINCT bucket, prefix FROM r WHERE {_BAD_ROW}),
winners AS (
  SELECT r.time, r.city, {_T_VALUE} AS temperature_2m, {_H_VALUE} AS relativehumidity_2m, r.bucket, r.prefix,
    f.last_modified > c.committed_at AS late
  FROM r JOIN c ON c.bucket = r.bucket AND c.prefix = r.prefix JOIN landing_files f ON f.bucket = r.bucket AND f.key = r.key
  WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.bucket = r.bucket AND b.prefix = r.prefix)
  QUALIFY row_number() OVER (PARTITION BY r.time, r.city
    ORDER BY c.committed_at DESC, r.bucket DESC, r.prefix DESC, r.key DESC, r.line_no DESC) = 1)"""

LANDING_STREAM_LATE_FILES_SQL = f"WITH {_CURRENT_WINNERS} SELECT time, temperature_2m, relativehumidity_2m, city, late FROM winners"


def landing_stream_late_files(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staging kept by a stream of uploads: a file that comes or is replaced after its batch's marker reloads the batch."""
    stream = LandingStream(spark, new_workspace(spark, "landing_stream_late_files"))
    stream.run(_as_objects(read_table_stream(spark, tables_dir, "landing_uploads", max_files_per_trigger)))
    return stream.staging.rows()


# All hourly loads, and the batch each picks per bucket.
_LOADS = f"""{_CURRENT},
p AS ({_PARSED_BATCHES}),
m AS (SELECT p.bucket, p.prefix, p.batch_start, min(u.uploaded_at) AS committed_at
      FROM p JOIN landing_uploads u ON u.bucket = p.bucket AND u.key = p.prefix || '/.success' GROUP BY ALL),
loads AS (
  SELECT unnest(generate_series(date_trunc('hour', min(uploaded_at)) - INTERVAL 30 MINUTE, max(uploaded_at) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND,
                                INTERVAL 1 HOUR)) AS load FROM landing_uploads),
picked AS (
  SELECT l.load, m.bucket, m.prefix FROM loads l JOIN m ON m.committed_at <= l.load
  QUALIFY row_number() OVER (PARTITION BY l.load, m.bucket ORDER BY m.batch_start DESC, m.prefix) = 1)"""

HOURLY_LOAD_COVERAGE_SQL = f"""
WITH {_LOADS}
SELECT m.bucket, m.prefix, m.committed_at, count(k.load)::BIGINT AS runs, min(k.load) AS first_run, max(k.load) AS last_run
FROM m LEFT JOIN picked k ON k.bucket = m.bucket AND k.prefix = m.prefix GROUP BY ALL
"""


def last_load(uploads: DataFrame) -> int | None:
    """The first hourly load that sees all ``uploads``; None without any."""
    return uploads.agg(first_load_from(F.max("last_modified"))).first()[0]


def hourly_load_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every committed batch with the number of hourly loads that pick it, and the first and last of them."""
    uploads = read_uploads(spark, tables_dir)
    spans = hourly_loads.batch_spans(uploads, last_load(uploads) or 0)
    runs = F.coalesce(F.col("last") - F.col("first") + 1, F.lit(0))
    return spans.select(*BATCH, "committed_at", runs.alias("runs"), load_start("first").alias("first_run"), load_start("last").alias("last_run"))


HOURLY_STAGING = T.StructType([*STAGING.fields, T.StructField("last_run", T.TimestampNTZType(), False)])
LOAD_REPORT = T.StructType(
    [
        T.StructField("run", T.TimestampNTZType(), False),
        *[T.StructField(name, T.StringType(), False) for name in BATCH],
        T.StructField("files", T.LongType()),
        T.StructField("rows", T.LongType()),
        T.StructField("loaded", T.BooleanType()),
    ]
)


class HourlyLoads:
    """The hourly load job over one landing store, with its staging table, load report and models under ``root``.

    Each call of ``catch_up`` does all loads that are due since the one before: usually one, or any
    number after a pause, with the same result.  Staging remembers the last load done in the same
    step in which it takes the rows; the report follows, and fills in what a stop left out."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.staging = staging_table(spark, f"{root}/staging", HOURLY_STAGING)
        self.report = StoredTable(spark, f"{root}/load_report", LOAD_REPORT, lambda rows: iso_date(rows["run"]), ("run", "bucket"))
        self.staging.create_if_absent()
        self.report.create_if_absent()

    def catch_up(self, uploads: DataFrame) -> None:
        now = last_load(uploads)
        done, reported = (table.marks().get("last_load", -1) for table in (self.staging, self.report))
        if now is None or now <= min(done, reported):
            return
        spans = hourly_loads.batch_spans(uploads, now)
        spans = spans.withColumn("first", F.greatest("first", F.when(F.col("first").isNotNull(), F.lit(min(done, reported) + 1)))).where("first <= last")
        read = hourly_loads.upload_spans(uploads, spans).persist(StorageLevel.MEMORY_AND_DISK)
        rows = hourly_loads.upload_rows(uploads, read).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            stretches = hourly_loads.load_stretches(spans, read, rows)
            loaded = hourly_loads.last_loaded(rows, stretches).where(F.col("load") > done).withColumn("last_run", load_start("load"))
            winners = last_writes(loaded, (*MEASURES, "last_run"), order=("load", "bucket", "key", "line_no"))
            upsert_into(self.staging, winners, {"last_load": now})
            each = stretches.withColumn("load", F.explode(F.sequence("first", "last"))).where(F.col("load") > reported)
            self.report.append(each.select(load_start("load").alias("run"), *BATCH, "files", "rows", F.col("valid").alias("loaded")), {"last_load": now})
        finally:
            rows.unpersist()
            read.unpersist()
        names = f"hourly_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}_"
        rebuild_models_from(self.spark, self.staging.rows(), f"{self.root}/models", prefix=names)


HOURLY_LOAD_REPLAY_SQL = f"""
WITH {_LOADS},
u AS (SELECT upload_id::VARCHAR AS bucket, key, split_part(key, '/', 1) AS prefix, content FROM landing_uploads
      WHERE contains(split_part(key, '/', 1), '@') AND contains(key, '/') AND ends_with(lower(key), '.csv')),
r AS (SELECT *, {_T_VALUE} AS t, {_H_VALUE} AS h, {_BAD_ROW} AS bad FROM ({_csv_rows_sql("SELECT * FROM u")})),
seen AS (
  SELECT k.load, k.bucket, f.key, f.upload_id::VARCHAR AS upload_id
  FROM picked k JOIN landing_uploads f ON f.bucket = k.bucket AND starts_with(f.key, k.prefix || '/') AND f.uploaded_at <= k.load
  QUALIFY row_number() OVER (PARTITION BY k.load, k.bucket, f.key ORDER BY f.uploaded_at DESC, f.upload_id DESC) = 1),
submitted AS (SELECT s.load, s.bucket, r.* EXCLUDE (bucket) FROM seen s JOIN r ON r.bucket = s.upload_id),
void AS (SELECT DISTINCT load, bucket FROM submitted WHERE bad)
SELECT time, t AS temperature_2m, h AS relativehumidity_2m, city, load AS last_run
FROM submitted s WHERE NOT EXISTS (SELECT 1 FROM void v WHERE v.load = s.load AND v.bucket = s.bucket)
QUALIFY row_number() OVER (PARTITION BY time, city ORDER BY load DESC, bucket DESC, key DESC, line_no DESC) = 1
"""


def hourly_load_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after all hourly loads over the upload log."""
    loads = HourlyLoads(spark, new_workspace(spark, "hourly_load_replay"))
    loads.catch_up(read_uploads(spark, tables_dir))
    return loads.staging.rows()


LANDING_CLEANUP_SQL = f"""
WITH {_CURRENT_WINNERS},
o AS (SELECT c.bucket, c.prefix, count(*) AS objects, sum(strlen(coalesce(f.content, ''))) AS bytes
      FROM c JOIN landing_files f ON f.bucket = c.bucket AND starts_with(f.key, c.prefix || '/') GROUP BY ALL),
w AS (SELECT bucket, prefix, count(*) AS n FROM winners GROUP BY ALL),
l AS ({_LATEST})
SELECT o.bucket, o.prefix, o.objects::BIGINT AS objects, o.bytes::BIGINT AS bytes, coalesce(w.n, 0)::BIGINT AS live_hours,
  w.n IS NULL AND l.prefix IS NULL AND b.prefix IS NULL AS removable
FROM o LEFT JOIN w ON w.bucket = o.bucket AND w.prefix = o.prefix LEFT JOIN l ON l.bucket = o.bucket AND l.prefix = o.prefix
LEFT JOIN bad b ON b.bucket = o.bucket AND b.prefix = o.prefix
"""


def batch_usage(objects: DataFrame) -> DataFrame:
    """Every committed batch with its size, the station hours it supplies, and whether it may go.

    A batch stays while it is its bucket's newest, or while bad rows keep it from loading, which a later upload may mend."""
    rows = cut_lineage(committed_rows(objects))
    bad = rows.where("violation").select(*BATCH).distinct()
    winners = last_writes(rows.join(bad, BATCH, "left_anti"), tuple(BATCH), order=(*COMMIT_ORDER, "key", "line_no"))
    live = winners.groupBy(*BATCH).agg(F.count("*").alias("live_hours"))
    kept = bad.union(batches.latest_committed(objects, fail_without_commit=False).select(*BATCH)).distinct().withColumn("kept", F.lit(True))
    inside = batches.batch_objects(objects).where(F.contains("key", F.lit("/")))
    sizes = inside.groupBy(*BATCH).agg(F.count("*").alias("objects"), F.sum(F.octet_length(F.coalesce("content", F.lit("")))).alias("bytes"))
    used = batches.committed_batches(objects).join(sizes, BATCH).join(live, BATCH, "left").join(kept, BATCH, "left").fillna(0, ["live_hours"])
    return used.select(*BATCH, "objects", "bytes", "live_hours", (F.col("kept").isNull() & (F.col("live_hours") == 0)).alias("removable"))


def removal_list(objects: DataFrame, usage: DataFrame) -> DataFrame:
    """The objects of removable batches.  ``step`` 1 holds the markers, which must go before the files
    (``step`` 2): without its marker a batch that is half removed is never loaded."""
    listed = batches.batch_objects(objects).join(usage.where("removable"), BATCH, "left_semi")
    is_marker = F.col("key") == marker_key(F.col("prefix"))
    return listed.select(*BATCH, F.when(is_marker, 1).otherwise(2).alias("step"), "key")


def landing_cleanup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which committed batches no longer supply any staging row; what may be removed is stored as a list, nothing is deleted."""
    objects = newest_uploads(read_uploads(spark, tables_dir))
    root = new_workspace(spark, "landing_cleanup")
    batch_usage(objects).write.parquet(f"{root}/usage")
    usage = spark.read.parquet(f"{root}/usage")
    removal_list(objects, usage).sort("step", *BATCH, "key").write.parquet(f"{root}/removable_objects")
    return usage
