"""The viewer's data path: the oldest N rows, a city choice, parsed times, an order.

The limit is a top-k (``TakeOrderedAndProject``): every task keeps its N
smallest rows and one merge keeps N, so only N rows per task cross the
network whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.timetext import hour_of
from revcast.operators.ordering import number_rows
from revcast.schemas import MEASURES

DEFAULT_LIMIT = 2000


def earliest(rows: DataFrame, limit: int | None = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` rows smallest by time text, ties by city; all rows when None."""
    if limit is None:
        return rows
    return rows.orderBy(F.col("time").asc(), F.col("city").asc()).limit(int(limit))


def default_city(slice_: DataFrame) -> DataFrame:
    """One row with the smallest non-NULL city of the slice; none when it is empty."""
    return slice_.agg(F.min("city").alias("city")).where(F.col("city").isNotNull())


def city_choices(slice_: DataFrame, bounded: bool = True) -> DataFrame:
    """Distinct non-NULL cities of the slice, numbered from 1 in code point order.

    A slice ``bounded`` by the viewer's limit has at most that many cities, which one
    ordered window numbers.  All cities of a whole table are numbered in parallel."""
    cities = slice_.where(F.col("city").isNotNull()).select("city").distinct()
    if not bounded:
        return number_rows(cities, [F.col("city")], "position").withColumn("position", F.col("position").cast("int"))
    return cities.withColumn("position", F.row_number().over(Window.orderBy("city")).cast("int"))


def choose_cities(rows: DataFrame, cities: list[str] | None) -> DataFrame:
    """None keeps the default city only, [] keeps everything, a list keeps its names."""
    if cities is None:
        return rows.join(F.broadcast(default_city(rows)), "city", "left_semi")
    if len(cities) == 0:
        return rows
    return rows.where(F.col("city").isin(list(cities)))


def viewer_rows(deduplicated: DataFrame, limit: int | None = DEFAULT_LIMIT, cities: list[str] | None = None) -> DataFrame:
    """Limit first, then filter by city, then parse the time; ordered by city, time."""
    slice_ = earliest(deduplicated.select("time", *MEASURES, "city"), limit)
    chosen = choose_cities(slice_, cities)
    return chosen.select(hour_of(F.col("time")).alias("time"), *MEASURES, "city").orderBy("city", "time")


def metric_series(rows: DataFrame) -> DataFrame:
    """Two rows per input row: one per measure, city kept, NULL values kept."""
    return rows.unpivot(["city", "time"], list(MEASURES), "metric", "value").select(
        "city", "time", "metric", F.col("value").cast("float").alias("value")
    )
