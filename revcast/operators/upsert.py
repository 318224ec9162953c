"""Upsert planning for the staging table, keyed on (time, city) as exact text.

A winner replaces the whole stored row, NULLs included; new keys are
inserted; nothing is deleted.  The merge is an anti join plus a union, so it
needs no index and no full outer join over the whole table; callers restrict
the stored side to the days that receive rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.schemas import KEY, MEASURES

STAGING_COLUMNS = ("time", "temperature_2m", "relativehumidity_2m", "city")


def upsert(stored: DataFrame, incoming: DataFrame, columns=STAGING_COLUMNS) -> DataFrame:
    """Stored rows whose key is not incoming, plus every incoming row."""
    incoming = incoming.select(*columns)
    kept = stored.select(*columns).join(incoming.select(*KEY), list(KEY), "left_anti").select(*columns)
    return kept.unionByName(incoming)


def key_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """'inserted', 'updated' or 'kept' for every key in either side."""
    s = stored.select(*KEY).distinct().withColumn("_s", F.lit(True))
    i = incoming.select(*KEY).distinct().withColumn("_i", F.lit(True))
    both = s.join(i, list(KEY), "full")
    action = (
        F.when(F.col("_s").isNull(), F.lit("inserted"))
        .when(F.col("_i").isNull(), F.lit("kept"))
        .otherwise(F.lit("updated"))
    )
    return both.select(*KEY, action.alias("action"))


def merge_preview(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """'insert', 'update', 'same' or 'keep' for every key in either side.

    Values compare exactly: NULL equals only NULL and NaN equals NaN."""
    s = stored.select(*KEY, *[F.col(m).alias(f"_s_{m}") for m in MEASURES], F.lit(True).alias("_s"))
    w = winners.select(*KEY, *[F.col(m).alias(f"_w_{m}") for m in MEASURES], F.lit(True).alias("_w"))
    both = s.join(w, list(KEY), "full")
    same = F.lit(True)
    for m in MEASURES:
        same = same & F.col(f"_s_{m}").eqNullSafe(F.col(f"_w_{m}"))
    action = (
        F.when(F.col("_s").isNull(), F.lit("insert"))
        .when(F.col("_w").isNull(), F.lit("keep"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("update"))
    )
    return both.select(*KEY, action.alias("action"))


def key_violations(rows: DataFrame) -> DataFrame:
    """Rows whose key would break staging's NOT NULL constraint."""
    return rows.where(F.col("time").isNull() | F.col("city").isNull())
