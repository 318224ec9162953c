"""The raw response archive: every fetched response, whole, append-only.

Later steps read the archive, never the service, so a retried task or a
second action over the same plan never repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.timetext import compact_stamp

ARCHIVE_COLUMNS = (
    "response_id", "location_id", "city", "interval_start", "interval_end", "fetched_at", "stamp", "http_status", "body",
)


def archive_rows(responses: DataFrame) -> DataFrame:
    """Responses with the compact UTC fetch stamp that names them."""
    return responses.withColumn("stamp", compact_stamp(F.col("fetched_at"))).select(*ARCHIVE_COLUMNS)


def append_to_archive(responses: DataFrame, path: str) -> None:
    """Append every response, failures and repeats included; nothing is overwritten."""
    archive_rows(responses).write.mode("append").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
