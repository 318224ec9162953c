"""Extraction jobs: stations and intervals to requests, the response archive
(``forecast_responses``) to landed CSV batches and commit decisions."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.batch_keys import data_key, marker_key
from revcast.functions.timetext import compact_stamp, iso_date, schedule_window, schedule_window_end
from revcast.operators import batches, extraction, quality, responses as resp
from revcast.operators.loading import typed_rows
from revcast.operators.revisions import last_writes
from revcast.plans.staging import rebuild_models_from
from revcast.plans.staging_store import staging_table, upsert_into
from revcast.schemas import MEASURES
from revcast.sources.archive import append_to_archive, read_archive
from revcast.sources.landing_store import LandingStore, utc_now
from revcast.sources.tables import cut_lineage, new_workspace, read_table

# Bucket that extraction lands its batches in, under the landing root.
LANDING_BUCKET = "forecasts"


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_responses")


LOCATION_DIM_SQL = "SELECT location_id, city, latitude, longitude FROM locations"


def location_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stations that drive extraction, values unchanged."""
    return read_table(spark, tables_dir, "locations").select(*extraction.STATION_COLUMNS)


LOCATION_INTERVAL_FANOUT_SQL = """
SELECT l.location_id, l.city, l.latitude, l.longitude, i.interval_start, i.interval_end
FROM locations l, (SELECT DISTINCT interval_start, interval_end FROM forecast_responses) i
"""


def location_interval_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station paired with every data interval."""
    stations = read_table(spark, tables_dir, "locations")
    return extraction.fanout(stations, extraction.intervals(_responses(spark, tables_dir)))


REQUEST_PARAMS_SQL = """
SELECT l.location_id, i.interval_start, l.latitude, l.longitude,
  'temperature_2m,relativehumidity_2m,weathercode' AS hourly,
  strftime(i.interval_start, '%Y-%m-%d') AS start_date, strftime(i.interval_end, '%Y-%m-%d') AS end_date,
  'GMT' AS timezone
FROM locations l, (SELECT DISTINCT interval_start, interval_end FROM forecast_responses) i
"""


def request_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast request of every station and interval."""
    return extraction.request_params(location_interval_fanout(spark, tables_dir))


INTERVAL_DATES_SQL = """
SELECT interval_start, interval_end,
  strftime(interval_start, '%Y-%m-%d') AS start_date, strftime(interval_end, '%Y-%m-%d') AS end_date
FROM (SELECT DISTINCT interval_start, interval_end FROM forecast_responses)
"""


def interval_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ends of each data interval as ISO dates."""
    return extraction.intervals(_responses(spark, tables_dir)).select(
        "interval_start", "interval_end",
        iso_date(F.col("interval_start")).alias("start_date"), iso_date(F.col("interval_end")).alias("end_date"),
    )


FETCH_STAMP_SQL = "SELECT response_id, strftime(fetched_at, '%Y%m%dT%H%M%SZ') AS stamp FROM forecast_responses"


def fetch_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The compact UTC stamp of every response's fetch time."""
    return _responses(spark, tables_dir).select("response_id", compact_stamp(F.col("fetched_at")).alias("stamp"))


BATCH_KEY_FORMAT_SQL = """
SELECT interval_start, location_id, p AS prefix, p || '/' || city || '.csv' AS data_key, p || '/.success' AS marker_key
FROM (
  SELECT interval_start, location_id, min(city) AS city,
    strftime(interval_start, '%Y-%m-%dT%H:%M:%S+00:00') || '@' || strftime(min(interval_end), '%Y-%m-%dT%H:%M:%S+00:00') AS p
  FROM forecast_responses GROUP BY interval_start, location_id)
"""


def batch_key_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch prefix, station data key and marker key of every work item."""
    return extraction.batch_keys(_responses(spark, tables_dir))


INTERVAL_WINDOWS_SQL = """
SELECT response_id, w AS window_start, w + INTERVAL 3 HOUR AS window_end FROM (
  SELECT response_id,
    make_timestamp(((floor((epoch_us(fetched_at) - 900000000) / 10800000000) * 10800 + 900) * 1000000)::BIGINT) AS w
  FROM forecast_responses)
"""


def interval_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3-hour scheduling interval (starting 00:15 UTC) holding each fetch time."""
    fetched = F.col("fetched_at")
    return _responses(spark, tables_dir).select(
        "response_id", schedule_window(fetched).alias("window_start"), schedule_window_end(fetched).alias("window_end")
    )


_VALID = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"
_ARRAYS = """
  CASE WHEN valid THEN coalesce(try_cast(json_extract(body, '$.hourly.time') AS VARCHAR[]), []) END AS time,
  CASE WHEN valid THEN coalesce(try_cast(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]), []) END AS temperature_2m,
  CASE WHEN valid THEN coalesce(try_cast(json_extract(body, '$.hourly.relativehumidity_2m') AS DOUBLE[]), [])
    END AS relativehumidity_2m,
  CASE WHEN valid THEN coalesce(try_cast(json_extract(body, '$.hourly.weathercode') AS INTEGER[]), []) END AS weathercode
"""

JSON_EXTRACT_DEFAULTS_SQL = f"""
SELECT response_id, valid, {_ARRAYS}
FROM (SELECT *, {_VALID} AS valid FROM forecast_responses WHERE http_status = 200)
"""


def json_extract_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four hourly arrays of every 200 response; empty where a member is missing."""
    ok = _responses(spark, tables_dir).where(F.col("http_status") == 200)
    return resp.extracted_arrays(ok, ("response_id",))


_FLATTENED = f"""
  SELECT *, unnest(generate_series(0, least(len(time), len(temperature_2m), len(relativehumidity_2m), len(weathercode)) - 1))
    AS position
  FROM (SELECT *, {_ARRAYS} FROM ({{src}}))
"""


def _flattened_sql(src: str) -> str:
    return _FLATTENED.replace("{src}", src)


FLATTEN_HOURLY_SQL = f"""
SELECT response_id, position::INT AS position, city, time[position + 1] AS time,
  temperature_2m[position + 1] AS temperature_2m, relativehumidity_2m[position + 1] AS relativehumidity_2m,
  weathercode[position + 1] AS weathercode
FROM ({_flattened_sql(f"SELECT *, {_VALID} AS valid FROM forecast_responses WHERE http_status = 200 AND {_VALID}")})
"""


def flatten_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every successful response, cut to its shortest hourly array."""
    ok = _responses(spark, tables_dir).where(resp.succeeded())
    rows = resp.flatten(ok, ("response_id", "city"))
    return rows.select("response_id", "position", "city", *resp.ARRAYS)


_LATEST = """
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY location_id, interval_start
                                              ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM ({src})) WHERE rn = 1
"""
_OK = f"(CASE WHEN http_status = 200 THEN {_VALID} ELSE false END)"

INTERVAL_COMMIT_STATUS_SQL = f"""
WITH l AS ({_LATEST.replace("{src}", "SELECT * FROM forecast_responses")})
SELECT l.interval_start, count(*)::BIGINT AS stations, count(*) FILTER (WHERE {_OK})::BIGINT AS succeeded,
  count(*) FILTER (WHERE NOT {_OK})::BIGINT AS failed, count(*) FILTER (WHERE NOT {_OK}) = 0 AS committed,
  (SELECT max(fetched_at) FROM forecast_responses f WHERE f.interval_start = l.interval_start) AS last_fetched_at
FROM l GROUP BY l.interval_start
"""


def interval_commit_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per interval: stations, succeeded, failed, whether the batch may commit."""
    return resp.interval_status(_responses(spark, tables_dir))


RESPONSE_FETCH_HISTORY_SQL = """
SELECT location_id, interval_start, count(*)::BIGINT AS fetches, min(fetched_at) AS first_fetched_at,
  max(fetched_at) AS last_fetched_at,
  max(CASE WHEN rn = 1 THEN response_id END) AS current_response_id,
  max(CASE WHEN rn = 1 THEN http_status END) AS current_status
FROM (SELECT *, row_number() OVER (PARTITION BY location_id, interval_start
                                   ORDER BY fetched_at DESC, response_id DESC) AS rn FROM forecast_responses)
GROUP BY location_id, interval_start
"""


def response_fetch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated fetches per station and interval, and the current response."""
    return resp.fetch_history(_responses(spark, tables_dir))


LOCATION_QUALITY_SQL = """
WITH f AS (SELECT *, lower(upper(trim(city))) AS folded FROM locations),
s AS (SELECT latitude, longitude FROM locations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      GROUP BY ALL HAVING count(*) > 1),
c AS (SELECT folded FROM f GROUP BY folded HAVING count(*) > 1)
SELECT * FROM (
  SELECT f.location_id, f.city, f.latitude IS NULL OR f.longitude IS NULL AS null_coordinates,
    EXISTS (SELECT 1 FROM s WHERE s.latitude = f.latitude AND s.longitude = f.longitude) AS shared_coordinates,
    EXISTS (SELECT 1 FROM c WHERE c.folded = f.folded) AS name_clash
  FROM f)
WHERE null_coordinates OR shared_coordinates OR name_clash
"""


def location_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with missing or shared coordinates or names clashing apart from case."""
    return quality.location_flags(read_table(spark, tables_dir, "locations"))


RESPONSE_QUARANTINE_SQL = f"""
SELECT response_id, location_id, interval_start, reason,
  (CASE WHEN reason IN ('ok', 'ragged') THEN n ELSE 0 END)::INT AS rows
FROM (
  SELECT *,
    CASE WHEN http_status IS NULL THEN 'timeout'
         WHEN http_status <> 200 THEN 'http_error'
         WHEN NOT {_VALID} THEN 'invalid_json'
         WHEN coalesce(th, '') <> 'OBJECT' THEN 'no_hourly'
         WHEN a IS NULL OR b IS NULL OR c IS NULL OR d IS NULL THEN 'missing_member'
         WHEN greatest(a, b, c, d) <> least(a, b, c, d) THEN 'ragged'
         ELSE 'ok' END AS reason,
    least(a, b, c, d) AS n
  FROM (
    SELECT *,
      CASE WHEN {_VALID} THEN json_type(body, '$.hourly') END AS th,
      CASE WHEN {_VALID} AND json_type(body, '$.hourly.time') = 'ARRAY' THEN json_array_length(body, '$.hourly.time') END AS a,
      CASE WHEN {_VALID} AND json_type(body, '$.hourly.temperature_2m') = 'ARRAY'
        THEN json_array_length(body, '$.hourly.temperature_2m') END AS b,
      CASE WHEN {_VALID} AND json_type(body, '$.hourly.relativehumidity_2m') = 'ARRAY'
        THEN json_array_length(body, '$.hourly.relativehumidity_2m') END AS c,
      CASE WHEN {_VALID} AND json_type(body, '$.hourly.weathercode') = 'ARRAY'
        THEN json_array_length(body, '$.hourly.weathercode') END AS d
    FROM forecast_responses))
"""


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every response; store good ones whole in a clean set and the rest in a
    quarantine with their reason; return both sets' verdicts read back."""
    judged = resp.quarantine_reasons(_responses(spark, tables_dir), keep=("city", "interval_end", "fetched_at", "http_status", "body"))
    sets = f"{new_workspace(spark, 'response_quarantine')}/sets"
    judged.withColumn("set", F.when(F.col("reason") == "ok", "clean").otherwise("quarantine")).write.partitionBy("set").parquet(sets)
    return spark.read.schema(judged.schema).parquet(sets).select("response_id", "location_id", "interval_start", "reason", "rows")


@dataclass
class ExtractionRun:
    """Where one extraction run stored its outputs: ``landing_root`` holds this run's files
    alone, ``store`` lists the present objects of all runs."""

    archive: str
    landing_root: str
    store: LandingStore
    files: DataFrame
    manifest: str


def land(spark: SparkSession, responses: DataFrame, root: str, bucket: str, archive: str) -> ExtractionRun:
    """Land the rows of archived ``responses``, one CSV per station under ``<prefix>/<city>.csv``,
    and commit the batches whose stations all succeeded: their marker and a manifest row
    ``(prefix, committed_at)`` come after all files.  Batches landed before are written anew."""
    prefixes = extraction.interval_prefixes(responses)
    rows = resp.landed_rows(responses).join(prefixes, "interval_start")
    rows = rows.withColumn("key", data_key(F.col("prefix"), F.col("city")))
    intervals = cut_lineage(resp.interval_status(responses).select("interval_start", "committed").join(prefixes, "interval_start"))
    store = LandingStore(spark, f"{root}/landing", bucket)
    folder, files = store.rewrite(rows, intervals)
    manifest = f"{root}/manifest"
    intervals.where("committed").select(F.lit(bucket).alias("bucket"), "prefix", "interval_start", utc_now().alias("committed_at")).write.mode("append").json(manifest)
    return ExtractionRun(archive, f"{store.root}/{folder}", store, files, manifest)


def extract(spark: SparkSession, responses: DataFrame, root: str, bucket: str = LANDING_BUCKET) -> ExtractionRun:
    """Append every response to the archive under ``root``, then land from the archive.

    A later run into the same ``root`` lands all archived intervals anew."""
    archive = f"{root}/archive"
    append_to_archive(responses, archive)
    return land(spark, read_archive(spark, archive), root, bucket, archive)


EXTRACT_BATCH_SQL = f"""
WITH ok AS (SELECT * FROM forecast_responses WHERE {_OK}),
cur AS ({_LATEST.replace("{src}", "SELECT * FROM ok")}),
latest AS ({_LATEST.replace("{src}", "SELECT * FROM forecast_responses")}),
st AS (SELECT interval_start, bool_and({_OK}) AS committed FROM latest GROUP BY interval_start),
r AS ({_flattened_sql(f"SELECT *, {_VALID} AS valid FROM cur")})
SELECT r.interval_start, r.location_id, r.city, (r.position + 1)::INT AS line_no, r.time[r.position + 1] AS time,
  r.temperature_2m[r.position + 1] AS temperature_2m, r.relativehumidity_2m[r.position + 1] AS relativehumidity_2m,
  r.weathercode[r.position + 1] AS weathercode, st.committed
FROM r JOIN st ON r.interval_start = st.interval_start
"""


def extract_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run extraction over the archived responses; return every landed row
    with its batch's commit decision, computed from the archive read back."""
    run = extract(spark, _responses(spark, tables_dir), new_workspace(spark, "extract_batch"))
    archive = read_archive(spark, run.archive)
    status = resp.interval_status(archive).select("interval_start", "committed")
    return resp.landed_rows(archive).join(status, "interval_start").select(
        "interval_start", "location_id", "city", "line_no", "time", "temperature_2m", "relativehumidity_2m",
        "weathercode", "committed",
    )


CSV_LANDING_SINK_SQL = f"""
WITH ok AS (SELECT * FROM forecast_responses WHERE {_OK}),
cur AS ({_LATEST.replace("{src}", "SELECT * FROM ok")}),
r AS ({_flattened_sql(f"SELECT *, {_VALID} AS valid FROM cur")})
SELECT interval_start, location_id,
  strftime(interval_start, '%Y-%m-%dT%H:%M:%S+00:00') || '@' || strftime(interval_end, '%Y-%m-%dT%H:%M:%S+00:00')
    || '/' || city || '.csv' AS key,
  count(*)::BIGINT AS rows
FROM r GROUP BY ALL
"""


def csv_landing_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every station's rows as one CSV per interval; one row per file written."""
    run = extract(spark, _responses(spark, tables_dir), new_workspace(spark, "csv_landing_sink"))
    return run.files.select("interval_start", "location_id", "key", "rows")


BATCH_COMMIT_SQL = f"""
WITH latest AS ({_LATEST.replace("{src}", "SELECT * FROM forecast_responses")})
SELECT interval_start, bool_and({_OK}) AS committed,
  CASE WHEN bool_and({_OK}) THEN strftime(interval_start, '%Y-%m-%dT%H:%M:%S+00:00') || '@'
       || strftime(min(interval_end), '%Y-%m-%dT%H:%M:%S+00:00') || '/.success' END AS marker_key
FROM latest GROUP BY interval_start
"""


def batch_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land and commit every interval; per interval the commit decision and the
    marker written, read back from the commit manifest."""
    responses = _responses(spark, tables_dir)
    run = extract(spark, responses, new_workspace(spark, "batch_commit"))
    manifest = spark.read.schema("bucket string, prefix string, interval_start timestamp_ntz, committed_at timestamp_ntz").json(
        run.manifest
    )
    intervals = responses.select("interval_start").distinct()
    return intervals.join(manifest, "interval_start", "left").select(
        "interval_start", F.col("prefix").isNotNull().alias("committed"), marker_key(F.col("prefix")).alias("marker_key")
    )


RAW_JSON_ARCHIVE_SQL = """
SELECT response_id, city, fetched_at, strftime(fetched_at, '%Y%m%dT%H%M%SZ') AS stamp, body FROM forecast_responses
"""


def raw_json_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every response to a new archive and read it back."""
    root = new_workspace(spark, "raw_json_archive")
    append_to_archive(_responses(spark, tables_dir), f"{root}/archive")
    return read_archive(spark, f"{root}/archive").select("response_id", "city", "fetched_at", "stamp", "body")


def fetch_interval(spark: SparkSession, stations: DataFrame, interval_start: str, interval_end: str, url: str,
                   transport=None, concurrency: int = 8, strict: bool = True) -> DataFrame:
    """Fetch one forecast per station for the data interval
    ``[interval_start, interval_end)`` (zone-less UTC text) from ``url``.

    Each response is returned with its station, interval, fetch time and
    HTTP status; with ``strict`` an HTTP error or a body that is not JSON
    fails the job."""
    from revcast.sources.http import fetch_forecasts

    interval = spark.createDataFrame([(interval_start, interval_end)], "s string, e string").select(
        F.col("s").cast("timestamp_ntz").alias("interval_start"), F.col("e").cast("timestamp_ntz").alias("interval_end")
    )
    items = extraction.fanout(stations, interval)
    requests = extraction.request_params(items).join(items.select("location_id", "interval_start", "city", "interval_end"),
                                                     ["location_id", "interval_start"])
    return fetch_forecasts(requests, url, transport=transport, concurrency=concurrency, strict=strict)


def fetch_and_land(spark: SparkSession, requests: DataFrame, ask: Callable[[DataFrame, int], DataFrame], root: str,
                   bucket: str = LANDING_BUCKET, most_requests: int | None = None) -> DataFrame:
    """Fetch forecasts, archive every answer, and land and commit the batches, in one flow.

    ``requests`` has a row for each station and interval (location_id, interval_start and what
    ``ask`` needs).  ``ask(pending, n)`` sends the nth request of every pending row and returns the
    answers (the columns of the archive but ``stamp``).  Failed ones are asked for again, until they
    succeed, no answer comes, or ``most_requests`` have been sent.  All later steps read the archive.

    Returns for every request its number of answered ``requests``, the successful ``response_id``
    (or null), that answer's ``rows``, and whether the interval's batch was ``committed``."""
    archive, run = f"{root}/archive", f"run-{uuid.uuid4().hex}"
    pending, n = requests, 1
    while True:
        archived = f"{archive}/run={run}/request={n}"
        append_to_archive(ask(pending, n), archived)
        failed = read_archive(spark, archived).where(~resp.succeeded()).select(*resp.WORK_ITEM).distinct()
        if n == most_requests or failed.isEmpty():
            break
        pending, n = requests.join(failed, list(resp.WORK_ITEM), "left_semi"), n + 1
    answers = read_archive(spark, f"{archive}/run={run}")
    landed = land(spark, answers, root, bucket, archive)
    success = F.when(resp.succeeded(), F.col("response_id"))
    asked = answers.select(*resp.WORK_ITEM, success.alias("response_id")).groupBy(*resp.WORK_ITEM)
    asked = asked.agg(F.count("*").alias("requests"), F.max("response_id").alias("response_id"))
    found = requests.select(*resp.WORK_ITEM).join(asked, list(resp.WORK_ITEM), "left")
    found = found.join(landed.files.select(*resp.WORK_ITEM, "rows"), list(resp.WORK_ITEM), "left").fillna(0, ["requests", "rows"])
    whole = found.groupBy("interval_start").agg(F.every(F.col("response_id").isNotNull()).alias("committed"))
    return found.join(whole, "interval_start").select("interval_start", "location_id", "requests", "response_id", "rows", "committed")


FORECASTS_TO_DAILY_SUMMARY_SQL = f"""
WITH e AS (SELECT * FROM ({EXTRACT_BATCH_SQL}) WHERE committed),
landed AS (SELECT * FROM e WHERE NOT EXISTS (
  SELECT 1 FROM e o WHERE o.interval_start = e.interval_start AND o.city = e.city AND o.location_id > e.location_id)),
bad AS (SELECT DISTINCT interval_start FROM landed WHERE coalesce(time, '') = '' OR coalesce(city, '') = ''),
staging AS (
  SELECT time, city, temperature_2m::FLOAT AS t, relativehumidity_2m::FLOAT AS h FROM landed
  WHERE interval_start NOT IN (SELECT interval_start FROM bad)
  QUALIFY row_number() OVER (PARTITION BY time, city ORDER BY interval_start DESC, line_no DESC) = 1)
SELECT CAST(substr(time, 1, 10) AS DATE) AS date, city, avg(t) AS avg_temperature, min(t) AS min_temperature, max(t) AS max_temperature,
  avg(h) AS avg_humidity
FROM staging GROUP BY 1, 2
"""


def summarise_forecasts(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """The whole way from fetched responses to the daily summary, over the stores under ``root``.

    Lands and commits the batches, loads the committed ones from their files into staging in the order
    of their start, and rebuilds the models.  A batch with a row without time or city isn't loaded.  The
    same responses given again change nothing."""
    objects = extract(spark, responses, root).store.objects()
    chosen = batches.committed_batches(objects)
    rows = batches.batch_csv_rows(objects, chosen).join(chosen, ["bucket", "prefix"])
    typed = cut_lineage(typed_rows(rows, ("prefix", "batch_start", "line_no")))
    bad = typed.where("time is null or city is null").select("prefix").distinct()
    table = staging_table(spark, f"{root}/staging")
    table.create_if_absent()
    upsert_into(table, last_writes(typed.join(bad, "prefix", "left_anti"), MEASURES, order=("batch_start", "line_no")))
    names = f"forecasts_{hashlib.sha256(root.encode()).hexdigest()[:12]}_"
    return rebuild_models_from(spark, table.rows(), f"{root}/models", prefix=names)[1]


def forecasts_to_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary of all archived forecasts, through the landing store and staging."""
    return summarise_forecasts(spark, _responses(spark, tables_dir), new_workspace(spark, "forecasts_to_daily_summary"))
