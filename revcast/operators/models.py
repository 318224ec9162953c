"""The two derived models: the deduplicated table and the daily summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.timetext import day_of
from revcast.schemas import KEY

def default_tiebreak() -> tuple[Column, ...]:
    """Higher temperature first, then higher humidity, NULLs last."""
    return (F.col("temperature_2m").desc_nulls_last(), F.col("relativehumidity_2m").desc_nulls_last())


def keep_first(df: DataFrame, keys, order: tuple[Column, ...]) -> DataFrame:
    """One row per key: the first by ``order``.  Rows are dealt out by key before
    they are sorted, so that a task sorts its share of them, not its part of the input."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.repartition(*keys).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def deduplicated(hourly: DataFrame, tiebreak: tuple[Column, ...] | None = None) -> DataFrame:
    """One row per (time, city): the four stored columns of the first row by ``tiebreak``."""
    rows = hourly.select("time", "temperature_2m", "relativehumidity_2m", "city")
    return keep_first(rows, KEY, tiebreak or default_tiebreak())


def daily_summary(hourly: DataFrame) -> DataFrame:
    """Per (date, city): mean, min and max temperature and mean humidity.

    ``date`` is the calendar day of the first ten characters of ``time``, so
    both spellings of an hour meet in one day.  Means are taken in double over
    the float values; NULLs are skipped; an all-NULL group gives NULL."""
    return hourly.groupBy(day_of(F.col("time")).alias("date"), F.col("city")).agg(
        F.avg("temperature_2m").alias("avg_temperature"),
        F.min("temperature_2m").alias("min_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        F.avg("relativehumidity_2m").alias("avg_humidity"),
    )
