"""Batches of the landing store: discovery, commit state and choice.

A batch is the first key segment that contains ``@`` (``<start>@<end>``) and
parses as a start instant.  It is committed when ``<prefix>/.success`` exists
in the same bucket.  Everything works per ``(bucket, prefix)``; the object
rows are reduced to one row per batch before any per-bucket step, so a busy
bucket only ever contributes its (time-bounded) number of batches there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.functions.batch_keys import (
    MARKER_NAME,
    with_batch_start,
    first_segment,
    is_batch_key,
    is_csv_under_prefix,
)
from revcast.sources.landing import parse_csv_objects


def batch_objects(objects: DataFrame) -> DataFrame:
    """Objects whose key's first segment names a batch, with that ``prefix``."""
    return objects.where(is_batch_key(F.col("key"))).withColumn("prefix", first_segment(F.col("key")))


def csv_objects(objects: DataFrame) -> DataFrame:
    """CSV files of every batch: keys under ``<prefix>/`` ending in .csv in any case."""
    return batch_objects(objects).where(is_csv_under_prefix(F.col("key"), F.col("prefix")))


def distinct_batches(objects: DataFrame) -> DataFrame:
    return batch_objects(objects).select("bucket", "prefix").distinct()


def parsed_batches(objects: DataFrame) -> DataFrame:
    """Distinct batches whose start parses, with ``batch_start`` in UTC."""
    return with_batch_start(distinct_batches(objects)).where(F.col("batch_start").isNotNull())


def commit_markers(objects: DataFrame) -> DataFrame:
    """``bucket, prefix, committed_at`` for every exact ``<prefix>/.success`` key."""
    key = F.col("key")
    marker_prefix = F.substring_index(key, "/", 1)
    return objects.where(
        key.endswith("/" + MARKER_NAME)
        & (F.length(key) == F.length(marker_prefix) + len(MARKER_NAME) + 1)
        & marker_prefix.contains("@")
    ).select("bucket", marker_prefix.alias("prefix"), F.col("last_modified").alias("committed_at"))


def committed_batches(objects: DataFrame, with_commit_time: bool = False) -> DataFrame:
    markers = commit_markers(objects)
    batches = parsed_batches(objects)
    if with_commit_time:
        return batches.join(markers, ["bucket", "prefix"], "inner")
    return batches.join(markers.select("bucket", "prefix"), ["bucket", "prefix"], "left_semi")


def uncommitted_batches(objects: DataFrame) -> DataFrame:
    return parsed_batches(objects).join(commit_markers(objects).select("bucket", "prefix"), ["bucket", "prefix"], "left_anti")


def latest_committed(objects: DataFrame, fail_without_commit: bool = True) -> DataFrame:
    """Per bucket the committed batch with the greatest start instant; ties go
    to the smaller prefix text.  A bucket that holds batches but none
    committed fails the job when the result is computed."""
    committed = committed_batches(objects)
    newest = committed.groupBy("bucket").agg(F.max("batch_start").alias("batch_start"))
    chosen = (
        committed.join(newest, ["bucket", "batch_start"], "left_semi")
        .groupBy("bucket")
        .agg(F.min("prefix").alias("prefix"), F.max("batch_start").alias("batch_start"))
    )
    if not fail_without_commit:
        return chosen
    buckets = parsed_batches(objects).select("bucket").distinct()
    checked = buckets.join(chosen, "bucket", "left")
    return checked.select(
        "bucket",
        F.when(F.col("prefix").isNull(), F.raise_error(F.concat(F.lit("no committed batch in bucket "), F.col("bucket"))))
        .otherwise(F.col("prefix"))
        .alias("prefix"),
        "batch_start",
    )


def batch_csv_rows(objects: DataFrame, batches: DataFrame | None = None) -> DataFrame:
    """Parsed rows of the CSV files of ``batches`` (all batches when None),
    with ``bucket, key, prefix, line_no`` and the five landed columns as text."""
    files = csv_objects(objects)
    if batches is not None:
        files = files.join(batches.select("bucket", "prefix"), ["bucket", "prefix"], "left_semi")
    return parse_csv_objects(files, keep=("bucket", "key", "prefix"))
