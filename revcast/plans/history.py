"""Jobs on how staging and its summary came to hold what they hold, over the
load log (``readings``), and the repairs that follow from it."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.functions.timetext import epoch_seconds, from_epoch_seconds, hour_of, ts_text
from revcast.operators import quality, responses as resp, revisions
from revcast.plans.extract import FLATTEN_HOURLY_SQL
from revcast.plans.load_log import _WINNERS_SQL
from revcast.plans.staging import rebuild_models_from
from revcast.plans.staging_store import day_of_time, seeded_staging, upsert_into
from revcast.schemas import KEY, MEASURES
from revcast.sources.stored import StoredTable
from revcast.sources.tables import new_workspace, read_table

DAILY_SUMMARY_HISTORY_SQL = """
WITH r AS (
  SELECT *, CAST(substr(time, 1, 10) AS DATE) AS date FROM readings
  QUALIFY row_number() OVER (PARTITION BY load_id, time, city ORDER BY file_key DESC, line_no DESC) = 1),
l AS (SELECT DISTINCT load_id, date, city FROM r),
s AS (
  SELECT l.load_id, l.date, l.city, r.temperature_2m AS t, r.relativehumidity_2m AS h
  FROM l JOIN r ON r.date = l.date AND r.city = l.city AND r.load_id <= l.load_id
  QUALIFY row_number() OVER (PARTITION BY l.load_id, r.time, r.city ORDER BY r.load_id DESC) = 1)
SELECT load_id, date, city, avg(t) AS avg_temperature, min(t) AS min_temperature, max(t) AS max_temperature, avg(h) AS avg_humidity
FROM s GROUP BY ALL
"""


def daily_summary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's summary as of every load that touched it."""
    return revisions.summary_as_of_each_load(read_table(spark, tables_dir, "readings"))


FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH w AS ({_WINNERS_SQL}),
f AS (SELECT * FROM readings
      QUALIFY row_number() OVER (PARTITION BY time, city, batch_start ORDER BY load_id DESC, file_key DESC, line_no DESC) = 1),
e AS (
  SELECT floor((epoch_us(strptime(substr(f.time, 1, 10) || ' ' || substr(f.time, 12), '%Y-%m-%d %H:%M')) - epoch_us(f.batch_start)) / 3600000000)::INT
    AS lead_hours, f.temperature_2m::DOUBLE - w.temperature_2m::DOUBLE AS error
  FROM f JOIN w ON w.time = f.time AND w.city = f.city AND f.batch_start < w.batch_start
  WHERE f.temperature_2m IS NOT NULL AND w.temperature_2m IS NOT NULL)
SELECT lead_hours, count(*)::BIGINT AS forecasts, avg(error) AS mean_error, avg(abs(error)) AS mean_absolute_error,
  sqrt(avg(error * error)) AS root_mean_square_error
FROM e GROUP BY lead_hours
"""


def forecast_error_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of earlier temperature forecasts by lead time."""
    return revisions.errors_by_lead(read_table(spark, tables_dir, "readings"))


STAGING_VERSIONS_SQL = """
WITH r AS (SELECT * FROM readings QUALIFY row_number() OVER (PARTITION BY load_id, time, city ORDER BY file_key DESC, line_no DESC) = 1),
b AS (SELECT *, coalesce(
    lag(load_id) OVER w IS NULL OR temperature_2m IS DISTINCT FROM lag(temperature_2m) OVER w
    OR relativehumidity_2m IS DISTINCT FROM lag(relativehumidity_2m) OVER w, true) AS begins
  FROM r WINDOW w AS (PARTITION BY time, city ORDER BY load_id)),
v AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY time, city ORDER BY load_id) AS version FROM b)
SELECT time, city, min(load_id) AS from_load, lead(min(load_id)) OVER (PARTITION BY time, city ORDER BY min(load_id)) AS to_load,
  arg_min(struct_pack(v := temperature_2m), load_id).v AS temperature_2m, arg_min(struct_pack(v := relativehumidity_2m), load_id).v AS relativehumidity_2m,
  count(*)::BIGINT AS writes
FROM v GROUP BY time, city, version
"""
VERSIONS = T.StructType(
    [
        *[T.StructField(name, T.StringType(), False) for name in KEY],
        T.StructField("from_load", T.LongType(), False),
        T.StructField("to_load", T.LongType()),
        *[T.StructField(name, T.FloatType()) for name in MEASURES],
        T.StructField("writes", T.LongType()),
    ]
)


def staging_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every staging row, stored by day; ``revisions.as_of_load`` reads staging from it."""
    table = StoredTable(spark, new_workspace(spark, "staging_versions"), VERSIONS, day_of_time, (*KEY, "from_load"))
    table.create_if_absent(lambda: revisions.staging_versions(read_table(spark, tables_dir, "readings")))
    return table.rows()


RESTORE_NEWEST_FORECASTS_SQL = f"""
WITH held AS ({_WINNERS_SQL}),
newest AS (SELECT * FROM readings
           QUALIFY row_number() OVER (PARTITION BY time, city ORDER BY batch_start DESC, load_id DESC, file_key DESC, line_no DESC) = 1)
SELECT n.time, n.city, n.temperature_2m, n.relativehumidity_2m, n.batch_start, h.batch_start AS held_batch_start
FROM newest n JOIN held h ON h.time = n.time AND h.city = n.city
WHERE h.batch_start < n.batch_start AND (h.temperature_2m IS DISTINCT FROM n.temperature_2m
  OR h.relativehumidity_2m IS DISTINCT FROM n.relativehumidity_2m)
"""


def _rebuild_models(spark: SparkSession, table: StoredTable) -> None:
    names = f"repaired_{hashlib.sha256(table.path.encode()).hexdigest()[:12]}_"
    rebuild_models_from(spark, table.rows(), f"{table.path}-models", prefix=names)


def restore_newest_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put the newest batch's values back where a late load of an older one overwrote them.

    Returns the station hours restored; staging takes them in one step, then the models follow."""
    compared = new_workspace(spark, "held_and_newest")
    revisions.held_and_newest(read_table(spark, tables_dir, "readings")).write.parquet(compared)
    found = spark.read.parquet(compared)
    table = seeded_staging(spark, "restore_newest_forecasts", found.select(*KEY, *[f"held.{m}" for m in MEASURES]))
    displaced = f"{table.path}-restored"
    revisions.displaced_forecasts(found).write.parquet(displaced)
    restored = spark.read.parquet(displaced)
    upsert_into(table, restored)
    _rebuild_models(spark, table)
    return restored


FILL_STAGING_GAPS_SQL = rf"""
WITH held AS (
  SELECT DISTINCT city, try_strptime(substr(time, 1, 10) || ' ' || substr(time, 12), '%Y-%m-%d %H:%M') AS h FROM staging_snapshot
  WHERE regexp_full_match(time, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:00')),
span AS (SELECT city, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM held WHERE h IS NOT NULL GROUP BY city),
missing AS (SELECT * FROM span s WHERE NOT EXISTS (SELECT 1 FROM held WHERE held.city = s.city AND held.h = s.h)),
c AS (
  SELECT f.*, r.interval_start, r.fetched_at, try_strptime(substr(f.time, 1, 10) || ' ' || substr(f.time, 12), '%Y-%m-%d %H:%M') AS h
  FROM ({FLATTEN_HOURLY_SQL}) f JOIN (SELECT DISTINCT response_id, interval_start, fetched_at FROM forecast_responses) r USING (response_id)
  WHERE regexp_full_match(f.time, '\d{{4}}-\d{{2}}-\d{{2}}[T ]\d{{2}}:\d{{2}}'))
SELECT strftime(m.h, '%Y-%m-%dT%H:%M') AS time, m.city, c.temperature_2m::FLOAT AS temperature_2m,
  c.relativehumidity_2m::FLOAT AS relativehumidity_2m, c.response_id
FROM missing m LEFT JOIN c ON c.city = m.city AND c.h = m.h
QUALIFY row_number() OVER (PARTITION BY m.city, m.h ORDER BY c.interval_start DESC, c.fetched_at DESC, c.response_id DESC, c.position DESC) = 1
"""


def recovered_hours(staging: DataFrame, responses: DataFrame) -> DataFrame:
    """The hours missing within each city's span, with the newest archived forecast of each, if there is one."""
    order = ("interval_start", "fetched_at", "response_id")
    rows = resp.flatten(responses.where(resp.succeeded()), ("city", *order))
    rows = rows.withColumn("h", epoch_seconds(hour_of("time", strict=False))).where("h is not null")
    measures = [F.col(m).cast("float").alias(m) for m in MEASURES]
    newest = F.max_by(F.struct(*measures, "response_id"), F.struct(*order, "position")).alias("found")
    # Only the archive's rows for missing hours are compared.
    missing = quality.missing_hours(staging)
    found = rows.join(missing, ["city", "h"], "left_semi").groupBy("city", "h").agg(newest)
    hour = F.substring(F.replace(ts_text(from_epoch_seconds("h")), F.lit(" "), F.lit("T")), 1, 16)
    return missing.join(found, ["city", "h"], "left").select(hour.alias("time"), "city", *[f"found.{m}" for m in MEASURES], "found.response_id")


def requests_for(hours: DataFrame, stations: DataFrame) -> DataFrame:
    """The days to request again, per station with its coordinates; ``possible`` is false where these are missing."""
    days = hours.select("city", F.substring("time", 1, 10).alias("day")).distinct()
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return days.join(stations, "city", "left").select("location_id", "city", "latitude", "longitude", "day", known.alias("possible"))


def fill_staging_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill staging's missing hours from archived forecasts; the hours still missing give a stored list of requests."""
    table = seeded_staging(spark, "fill_staging_gaps", read_table(spark, tables_dir, "staging_snapshot"))
    recovered_hours(table.rows(), read_table(spark, tables_dir, "forecast_responses")).write.parquet(f"{table.path}-recovered")
    hours = spark.read.parquet(f"{table.path}-recovered")
    upsert_into(table, hours.where("response_id is not null"))
    left = hours.where("response_id is null")
    requests_for(left, read_table(spark, tables_dir, "locations")).write.parquet(f"{table.path}-requests")
    return hours
