"""Streaming jobs.  Each reads its input table as a stream, runs it to the
end of the available input with progress in a checkpoint under a fresh
folder of the shared folder, and returns the table the stream maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.plans.extract import EXTRACT_BATCH_SQL
from revcast.plans.ingest import BACKFILL_COMMITTED_BATCHES_SQL
from revcast.plans.load_log import LAST_WRITE_WINS_SQL, LATEST_REVISION_DAILY_SQL
from revcast.sources.tables import new_workspace, read_table, read_table_stream
from revcast.streaming.landing import LandingStream
from revcast.streaming.responses import flatten_stream
from revcast.streaming.revisions import keep_last_writes

STREAM_LAST_WRITE_SQL = LAST_WRITE_WINS_SQL


def stream_last_write(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Winners per station hour, kept from the load log read as a stream."""
    readings = read_table_stream(spark, tables_dir, "readings", max_files_per_trigger)
    winners, _ = keep_last_writes(readings, new_workspace(spark, "stream_last_write"))
    return winners.rows().select("time", "city", "temperature_2m", "relativehumidity_2m", "weathercode", "load_id")


STREAM_LATEST_DAILY_SQL = LATEST_REVISION_DAILY_SQL


def stream_latest_daily(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily summary of latest revisions, kept while the load log streams in."""
    readings = read_table_stream(spark, tables_dir, "readings", max_files_per_trigger)
    _, daily = keep_last_writes(readings, new_workspace(spark, "stream_latest_daily"), daily=True)
    return daily.rows()


def landing_files_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing store's objects as a stream; a store keeps one upload of each."""
    objects = read_table_stream(spark, tables_dir, "landing_files", max_files_per_trigger)
    return objects.withColumn("upload_id", F.lit(0).cast("long"))


STREAM_INGEST_SQL = BACKFILL_COMMITTED_BATCHES_SQL


def stream_ingest(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staging after loading every committed batch of the landing stream, in commit order."""
    stored = read_table(spark, tables_dir, "staging_snapshot")
    stream = LandingStream(spark, new_workspace(spark, "stream_ingest"), stored, stop_on_bad=True)
    stream.run(landing_files_stream(spark, tables_dir, max_files_per_trigger))
    return stream.staging.rows().drop("late")


STREAM_REFRESH_SQL = f"""
SELECT CAST(substr(time, 1, 10) AS DATE) AS date, city,
  avg(temperature_2m) AS avg_temperature, min(temperature_2m) AS min_temperature,
  max(temperature_2m) AS max_temperature, avg(relativehumidity_2m) AS avg_humidity
FROM ({BACKFILL_COMMITTED_BATCHES_SQL}) GROUP BY 1, 2
"""


def stream_refresh(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily summary, refreshed for the touched days after every streamed load."""
    stored = read_table(spark, tables_dir, "staging_snapshot")
    stream = LandingStream(spark, new_workspace(spark, "stream_refresh"), stored, refresh=True, stop_on_bad=True)
    stream.run(landing_files_stream(spark, tables_dir, max_files_per_trigger))
    return stream.summary.rows()


STREAM_FLATTEN_RESPONSES_SQL = f"""
SELECT interval_start, location_id, city, line_no, time, temperature_2m, relativehumidity_2m, weathercode
FROM ({EXTRACT_BATCH_SQL})
"""


def stream_flatten_responses(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows per work item from the newest successful response streamed so far."""
    responses = read_table_stream(spark, tables_dir, "forecast_responses", max_files_per_trigger)
    rows = flatten_stream(responses, new_workspace(spark, "stream_flatten_responses"))
    return rows.rows().select(
        "interval_start", "location_id", "city", "line_no", "time", "temperature_2m", "relativehumidity_2m", "weathercode"
    )
