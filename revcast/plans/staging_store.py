"""The staging table: declared rules, and upserts that take effect in one step."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from revcast.functions.timetext import day_text
from revcast.operators.upsert import upsert
from revcast.schemas import KEY, STAGING
from revcast.sources.stored import StoredTable
from revcast.sources.tables import new_workspace


def day_of_time(rows: DataFrame):
    return day_text(rows["time"])


def staging_table(spark: SparkSession, path: str, schema=STAGING) -> StoredTable:
    """Staging at ``path``: time and city are never null and together unique.  ``schema``
    may have further columns."""
    return StoredTable(spark, path, schema, day_of_time, KEY)


def seeded_staging(spark: SparkSession, job: str, stored: DataFrame) -> StoredTable:
    """A staging table in a fresh workspace holding ``stored`` (staging as it
    was before the loads this job applies)."""
    table = staging_table(spark, new_workspace(spark, job) + "/staging")
    table.create_if_absent(lambda: stored)
    return table


def upsert_into(table: StoredTable, winners: DataFrame, marks: dict | None = None) -> list[str]:
    """Upsert one row per key into ``table``, rewriting only the days that receive rows.

    Rows that break the table's rules reject the whole load.  ``marks`` are stored in the same
    step.  Returns the days touched.  The winners are kept while the day list and the write read them."""
    winners = winners.select(*table.schema.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = table.parts_in(winners)
        if days or marks:
            table.replace(upsert(table.rows(days), winners, winners.columns), days, marks)
    finally:
        winners.unpersist()
    return days
