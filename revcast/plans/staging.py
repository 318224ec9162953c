"""Jobs over the staging table (``staging_snapshot``: one row per (time, city))
and the models rebuilt from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.timetext import day_of, hour_of
from revcast.operators import models, quality
from revcast.operators.upsert import STAGING_COLUMNS
from revcast.plans.staging_store import seeded_staging
from revcast.sources.tables import new_workspace, read_table, replace_table

# ``percentile_approx`` accuracy: rank error at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.1, 0.5, 0.9)


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, approximate 10th, 50th and 90th temperature percentiles.

    ``percentile_approx`` keeps a mergeable sketch per city and combines
    partial sketches after the shuffle, so a busy city costs one sketch per
    task, not one task for all its rows."""
    staging = read_table(spark, tables_dir, "staging_snapshot")
    q = F.percentile_approx("temperature_2m", list(QUANTILES), QUANTILE_ACCURACY)
    return staging.groupBy("city").agg(q.alias("_q")).select(
        "city", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))]
    )


TIME_SPELLING_CONFLICTS_SQL = """
SELECT city,
  CASE WHEN substr(time, 11, 1) = ' ' THEN substr(time, 1, 10) || 'T' || substr(time, 12) ELSE time END AS hour,
  count(DISTINCT time)::BIGINT AS spellings, count(*)::BIGINT AS rows,
  count(DISTINCT coalesce(temperature_2m::VARCHAR, 'null') || '|' || coalesce(relativehumidity_2m::VARCHAR, 'null')) > 1
    AS differs
FROM staging_snapshot GROUP BY 1, 2 HAVING count(DISTINCT time) >= 2
"""


def time_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station hours stored under two spellings of the time text."""
    return quality.spelling_conflicts(read_table(spark, tables_dir, "staging_snapshot"))


COVERAGE_RUNS_SQL = r"""
WITH h AS (
  SELECT DISTINCT city, try_strptime(substr(time, 1, 10) || ' ' || substr(time, 12), '%Y-%m-%d %H:%M') AS h
  FROM staging_snapshot WHERE regexp_full_match(time, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}')),
g AS (SELECT city, h, h - to_hours(row_number() OVER (PARTITION BY city ORDER BY h)) AS grp FROM h WHERE h IS NOT NULL)
SELECT city, min(h) AS run_start, max(h) AS run_end, count(*)::BIGINT AS hours FROM g GROUP BY city, grp
"""


def coverage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of consecutive hours per city."""
    return quality.coverage_runs(read_table(spark, tables_dir, "staging_snapshot"))


DAILY_SUMMARY_SQL = """
SELECT CAST(substr(time, 1, 10) AS DATE) AS date, city,
  avg(temperature_2m) AS avg_temperature, min(temperature_2m) AS min_temperature,
  max(temperature_2m) AS max_temperature, avg(relativehumidity_2m) AS avg_humidity
FROM staging_snapshot GROUP BY 1, 2
"""


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per GMT day and city: temperature mean, min, max and humidity mean."""
    return models.daily_summary(models.deduplicated(read_table(spark, tables_dir, "staging_snapshot")))


def rebuild_models_from(spark: SparkSession, staging: DataFrame, root: str, prefix: str = "") -> tuple[DataFrame, DataFrame]:
    """Replace the deduplicated table in full, then the daily summary built from it.

    Each table is written to a new folder and its catalog entry switched in
    one step, so readers never see a half-written table."""
    dedup = replace_table(spark, models.deduplicated(staging), f"{prefix}stg_deduplicated_data", f"{root}/deduplicated")
    summary = replace_table(spark, models.daily_summary(dedup), f"{prefix}daily_weather_summary", f"{root}/daily_summary")
    return dedup, summary


REBUILD_MODELS_SQL = DAILY_SUMMARY_SQL


def rebuild_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled model run: rebuild both models from staging; return the summary."""
    root = new_workspace(spark, "rebuild_models")
    _, summary = rebuild_models_from(spark, read_table(spark, tables_dir, "staging_snapshot"), root, prefix="rebuild_")
    return summary


MATERIALIZE_TABLE_SQL = "SELECT time, temperature_2m, relativehumidity_2m, city FROM staging_snapshot"


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the deduplicated model of staging, replacing earlier builds; read it back.

    Built twice here: the second build replaces the first, and the catalog
    entry moves to it in one step."""
    staging = read_table(spark, tables_dir, "staging_snapshot")
    root = new_workspace(spark, "materialize_table")
    name = "materialized_" + root.rsplit("/", 1)[-1][:12]
    replace_table(spark, models.deduplicated(staging), name, root)
    return replace_table(spark, models.deduplicated(staging), name, root)


STAGING_CREATE_SQL = MATERIALIZE_TABLE_SQL


def staging_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the staging table only when absent; an existing table keeps its rows.

    The table declares its not-null columns and its key, and refuses rows that break them.
    Runs against a table already holding the stored snapshot, twice, and returns its rows afterwards."""
    table = seeded_staging(spark, "staging_create", read_table(spark, tables_dir, "staging_snapshot"))
    table.create_if_absent()
    table.create_if_absent()
    return table.rows()


TABLE_SCAN_SQL = MATERIALIZE_TABLE_SQL


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The named columns of staging, every row."""
    return read_table(spark, tables_dir, "staging_snapshot").select(*STAGING_COLUMNS)


TEXT_TO_DATE_SQL = "SELECT time, city, CAST(substr(time, 1, 10) AS DATE) AS date FROM staging_snapshot"


def text_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly row with the calendar day of its time text."""
    staging = read_table(spark, tables_dir, "staging_snapshot")
    return staging.select("time", "city", day_of(F.col("time")).alias("date"))


TEXT_TO_TIMESTAMP_SQL = """
SELECT time, city, strptime(substr(time, 1, 10) || ' ' || substr(time, 12), '%Y-%m-%d %H:%M') AS ts
FROM staging_snapshot
"""


def text_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly row with its time text parsed to a zone-less timestamp."""
    staging = read_table(spark, tables_dir, "staging_snapshot")
    return staging.select("time", "city", hour_of(F.col("time")).alias("ts"))
