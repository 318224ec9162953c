"""Forecast responses as a stream: the landed rows of every work item,
taken from its newest successful response so far.

Two tables partitioned by the day of ``interval_start``: ``current`` holds
one row per (interval_start, location_id) naming the winning response
(greatest fetched_at, then response_id, among successes), and ``rows`` holds
the flattened rows of exactly those responses.  A later failure leaves both
as they were; a later success replaces the item's rows, even with none.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.functions.timetext import iso_date
from revcast.operators import responses as resp
from revcast.sources.stored import StoredTable
from revcast.streaming.runner import run_available

ITEM = ("interval_start", "location_id")

CURRENT = T.StructType(
    [
        T.StructField("interval_start", T.TimestampNTZType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("response_id", T.LongType()),
    ]
)

ROWS = T.StructType(
    [
        T.StructField("interval_start", T.TimestampNTZType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("relativehumidity_2m", T.DoubleType()),
        T.StructField("weathercode", T.IntegerType()),
        T.StructField("response_id", T.LongType()),
    ]
)


def _day(df: DataFrame):
    return iso_date(df["interval_start"])


def current_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, CURRENT, _day, ITEM)


def rows_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, ROWS, _day, (*ITEM, "line_no"))


def merge_responses(current: StoredTable, rows: StoredTable, batch: DataFrame) -> None:
    """Bring both tables up to date with the responses of a micro-batch.

    Items whose newest success is in ``batch`` get its rows, none if it has none, in place
    of what they had; so a repeated micro-batch changes nothing."""
    order = ("fetched_at", "response_id")
    newest = resp.current_response(batch.where(resp.succeeded()), (*order, "city", "body"), keys=ITEM)
    newest = newest.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = current.parts_in(newest)
        if not days:
            return
        winners = resp.current_response(current.rows(days).unionByName(newest.select(*ITEM, *order)), order, keys=ITEM)
        fresh = newest.join(winners.select(*ITEM, "response_id"), [*ITEM, "response_id"], "left_semi")
        fresh_rows = resp.flatten(fresh, (*ITEM, "city", "response_id"))
        fresh_rows = fresh_rows.withColumn("line_no", (F.col("position") + 1).cast("int")).select(*ROWS.fieldNames())
        kept = rows.rows(days).join(fresh.select(*ITEM), list(ITEM), "left_anti").select(*ROWS.fieldNames())
        rows.replace(kept.unionByName(fresh_rows), days)
        current.replace(winners, days)
    finally:
        newest.unpersist()


def flatten_stream(responses: DataFrame, root: str) -> StoredTable:
    spark = responses.sparkSession
    current = current_table(spark, f"{root}/current")
    rows = rows_table(spark, f"{root}/rows")
    current.create_if_absent()
    rows.create_if_absent()

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_responses(current, rows, batch)

    run_available(responses, handle, f"{root}/checkpoint")
    return rows
