"""The viewer's queries over the deduplicated table (``staging_snapshot``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.timetext import hour_of
from revcast.operators import serve
from revcast.operators.ordering import number_rows
from revcast.operators.upsert import STAGING_COLUMNS
from revcast.sources.tables import read_table

_PARSED = "strptime(substr(time, 1, 10) || ' ' || substr(time, 12), '%Y-%m-%d %H:%M')"
_SLICE = "SELECT * FROM staging_snapshot ORDER BY time, city LIMIT 2000"

VIEWER_QUERY_SQL = f"""
WITH s AS ({_SLICE})
SELECT {_PARSED} AS time, temperature_2m, relativehumidity_2m, city
FROM s WHERE city = (SELECT min(city) FROM s)
"""


def viewer_query(spark: SparkSession, tables_dir: str, limit: int | None = serve.DEFAULT_LIMIT,
                 cities: list[str] | None = None) -> DataFrame:
    """The viewer's table: oldest ``limit`` rows, chosen cities, parsed times, by city and time."""
    return serve.viewer_rows(read_table(spark, tables_dir, "staging_snapshot"), limit, cities)


VIEWER_SERIES_SQL = f"""
WITH v AS ({VIEWER_QUERY_SQL})
SELECT city, time, 'temperature_2m' AS metric, temperature_2m AS value FROM v
UNION ALL
SELECT city, time, 'relativehumidity_2m' AS metric, relativehumidity_2m AS value FROM v
"""


def viewer_series(spark: SparkSession, tables_dir: str, limit: int | None = serve.DEFAULT_LIMIT,
                  cities: list[str] | None = None) -> DataFrame:
    """The viewer's two charts: one series per measure, per city."""
    return serve.metric_series(viewer_query(spark, tables_dir, limit, cities))


EARLIEST_N_SQL = f"SELECT time, temperature_2m, relativehumidity_2m, city FROM ({_SLICE})"


def earliest_n(spark: SparkSession, tables_dir: str, limit: int | None = serve.DEFAULT_LIMIT) -> DataFrame:
    """The oldest ``limit`` rows by time text, ties by city; all rows for None."""
    return serve.earliest(read_table(spark, tables_dir, "staging_snapshot").select(*STAGING_COLUMNS), limit)


DISTINCT_CITIES_SQL = f"""
SELECT city, (row_number() OVER (ORDER BY city))::INT AS position
FROM (SELECT DISTINCT city FROM ({_SLICE}) WHERE city IS NOT NULL)
"""


def distinct_cities(spark: SparkSession, tables_dir: str, limit: int | None = serve.DEFAULT_LIMIT) -> DataFrame:
    """The city selector's choices: distinct cities of the loaded slice, numbered."""
    return serve.city_choices(earliest_n(spark, tables_dir, limit), bounded=limit is not None)


DEFAULT_CITY_SQL = f"SELECT min(city) AS city FROM ({_SLICE}) HAVING min(city) IS NOT NULL"


def default_city(spark: SparkSession, tables_dir: str, limit: int | None = serve.DEFAULT_LIMIT) -> DataFrame:
    """The alphabetically first city of the loaded slice."""
    return serve.default_city(earliest_n(spark, tables_dir, limit))


SORT_CITY_TIME_SQL = f"""
SELECT (row_number() OVER (ORDER BY city, {_PARSED}, time))::BIGINT AS row_no,
       time, temperature_2m, relativehumidity_2m, city
FROM staging_snapshot
"""


def sort_city_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows ordered by city, then parsed time, then time text, numbered from 1."""
    staging = read_table(spark, tables_dir, "staging_snapshot").select(*STAGING_COLUMNS)
    numbered = number_rows(staging, [F.col("city"), hour_of(F.col("time")), F.col("time")])
    return numbered.select("row_no", *STAGING_COLUMNS)


DEFAULT_CITIES = ("Sanvito-Marea",)

CITY_FILTER_SQL = """
SELECT time, temperature_2m, relativehumidity_2m, city FROM staging_snapshot WHERE city IN ('Sanvito-Marea')
"""


def city_filter(spark: SparkSession, tables_dir: str, cities: list[str] | tuple[str, ...] = DEFAULT_CITIES) -> DataFrame:
    """Rows of the listed cities, exact names; an empty list keeps every row."""
    staging = read_table(spark, tables_dir, "staging_snapshot").select(*STAGING_COLUMNS)
    return serve.choose_cities(staging, list(cities))


METRIC_SERIES_SQL = f"""
SELECT city, {_PARSED} AS time, 'temperature_2m' AS metric, temperature_2m AS value FROM staging_snapshot
UNION ALL
SELECT city, {_PARSED} AS time, 'relativehumidity_2m' AS metric, relativehumidity_2m AS value FROM staging_snapshot
"""


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per staging row, one per measure, times parsed."""
    staging = read_table(spark, tables_dir, "staging_snapshot")
    return serve.metric_series(staging.select("city", hour_of(F.col("time")).alias("time"), "temperature_2m", "relativehumidity_2m"))
