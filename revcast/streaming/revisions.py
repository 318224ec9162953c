"""The load log as a stream: last writes per station hour and the daily
summary over them, kept up to date micro-batch by micro-batch.

State is the winners table: one row per (time, city) with the values and
the apply order (load_id, file_key, line_no) of its current winner,
partitioned by the day text of ``time``.  A micro-batch is merged with the
stored winners of the days it touches; the larger apply order wins, so replays and late rows are handled
by the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from revcast.operators import models
from revcast.operators.revisions import APPLY_ORDER, last_writes
from revcast.plans.staging_store import day_of_time
from revcast.schemas import DAILY_SUMMARY, KEY
from revcast.sources.stored import StoredTable
from revcast.streaming.runner import run_available


WINNER_VALUES = ("temperature_2m", "relativehumidity_2m", "weathercode", *APPLY_ORDER)

WINNERS = T.StructType(
    [
        T.StructField("time", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("temperature_2m", T.FloatType()),
        T.StructField("relativehumidity_2m", T.FloatType()),
        T.StructField("weathercode", T.IntegerType()),
        T.StructField("load_id", T.LongType()),
        T.StructField("file_key", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
    ]
)


def winners_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, WINNERS, day_of_time, KEY)


def daily_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, DAILY_SUMMARY, lambda df: df["date"].cast("string"))


def merge_winners(table: StoredTable, batch: DataFrame) -> list[str]:
    """Merge a micro-batch of readings into the winners table; return the days touched."""
    days = table.parts_in(batch)
    if days:
        # Ranges of (time, city) are ranges of days too, so the rows are moved once for both the merge and the write.
        merged = last_writes(table.rows(days).unionByName(batch.select(*KEY, *WINNER_VALUES)), values=WINNER_VALUES, in_ranges=True)
        table.replace(merged, days, in_ranges=True)
    return days


def refresh_daily(daily: StoredTable, winners: StoredTable, days: list[str]) -> None:
    """Recompute the summary of ``days`` from their winners and replace those days."""
    if days:
        summary = models.daily_summary(winners.rows(days))
        daily.replace(summary, days)


def keep_last_writes(readings: DataFrame, root: str, daily: bool = False) -> tuple[StoredTable, StoredTable | None]:
    """Run the readings stream into the winners table under ``root`` (and
    the daily summary, when asked) until its input is consumed."""
    spark = readings.sparkSession
    winners = winners_table(spark, f"{root}/winners")
    winners.create_if_absent()
    summary = daily_table(spark, f"{root}/daily") if daily else None
    if summary is not None:
        summary.create_if_absent()

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = merge_winners(winners, batch.select(*KEY, *WINNER_VALUES))
        if summary is not None:
            refresh_daily(summary, winners, days)

    run_available(readings, handle, f"{root}/checkpoint")
    return winners, summary
