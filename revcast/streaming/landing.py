"""The landing store as a stream: staging follows the store's present objects.

Objects arrive in any order, and may be uploaded again.  Four stored tables keep what
has been seen: the uploads, what each committed batch gives for each station hour
(``contributions``), which days each batch reaches (``loaded``), and staging.  A micro-batch
recomputes the batches it has objects of, replaces their contributions, and takes the
winners of the days touched anew.  So a late file reloads its batch, a replaced file leaves
nothing behind, and a commit that arrives late never displaces a newer one.

All steps give the same result when a micro-batch is repeated after a stop, and ``loaded``
comes last, so that a repeat still knows the days a batch used to reach.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.functions.batch_keys import with_batch_start
from revcast.functions.timetext import day_text
from revcast.operators import batches, models
from revcast.operators.loading import typed_rows
from revcast.operators.revisions import last_writes
from revcast.plans.staging_store import day_of_time, staging_table
from revcast.schemas import DAILY_SUMMARY, KEY, MEASURES, STAGING
from revcast.sources.landing import parse_csv_objects
from revcast.sources.stored import LoadRejected, StoredTable
from revcast.streaming.runner import run_available

BATCH = ["bucket", "prefix"]
#: Later commits win; rows stored before the stream began have no commit and lose to all.
COMMIT_ORDER = ("committed_at", *BATCH)

UPLOADS = T.StructType(
    [
        T.StructField("bucket", T.StringType(), False),
        T.StructField("key", T.StringType(), False),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("upload_id", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)
CONTRIBUTIONS = T.StructType(
    [
        *STAGING.fields,
        *[T.StructField(name, T.StringType()) for name in BATCH],
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("late", T.BooleanType()),
    ]
)
LOADED = T.StructType([*[T.StructField(name, T.StringType(), False) for name in BATCH], T.StructField("days", T.ArrayType(T.StringType()))])
STREAMED_STAGING = T.StructType([*STAGING.fields, T.StructField("late", T.BooleanType())])


def newest_uploads(uploads: DataFrame) -> DataFrame:
    """The newest upload of each object."""
    rest = ["last_modified", "upload_id", "content"]
    newest = F.max_by(F.struct(*rest), F.struct("last_modified", "upload_id")).alias("newest")
    return uploads.groupBy("bucket", "key").agg(newest).select("bucket", "key", *[f"newest.{name}" for name in rest])


def committed_rows(objects: DataFrame) -> DataFrame:
    """The rows of all committed batches, with the commit time, whether their file is
    ``late`` (newer than the marker), and whether they break the rules of staging."""
    committed = with_batch_start(batches.commit_markers(objects)).where("batch_start is not null").drop("batch_start")
    rows = parse_csv_objects(batches.csv_objects(objects), keep=("bucket", "prefix", "key", "last_modified"))
    rows = rows.join(committed, BATCH).withColumn("late", F.col("last_modified") > F.col("committed_at"))
    return typed_rows(rows, (*BATCH, "key", "line_no", "committed_at", "late"))


def of_other_batches(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows that don't come from the batches ``touched``.

    Rows stored before the stream began have no batch.  They aren't joined, as a join would bring them all to one task."""
    return rows.where("prefix is null").unionByName(rows.where("prefix is not null").join(touched, BATCH, "left_anti"))


class LandingStream:
    """The tables of one landing stream under ``root``.

    With ``stop_on_bad`` a batch with a missing city or time or a bad number stops the stream
    after the batches committed before it; otherwise it gives no rows until an upload mends it."""

    def __init__(self, spark: SparkSession, root: str, stored: DataFrame | None = None, refresh: bool = False, stop_on_bad: bool = False):
        def batch_day(rows: DataFrame):
            return day_text(F.coalesce(rows["prefix"], F.lit("")) if "prefix" in rows.columns else rows["key"])

        self.root, self.refresh, self.stop_on_bad = root, refresh, stop_on_bad
        self.uploads = StoredTable(spark, f"{root}/uploads", UPLOADS, batch_day)
        self.contributions = StoredTable(spark, f"{root}/contributions", CONTRIBUTIONS, day_of_time)
        self.loaded = StoredTable(spark, f"{root}/loaded", LOADED, batch_day)
        self.staging = staging_table(spark, f"{root}/staging", STREAMED_STAGING)
        self.deduplicated = StoredTable(spark, f"{root}/deduplicated", STAGING, day_of_time, KEY)
        self.summary = StoredTable(spark, f"{root}/daily_summary", DAILY_SUMMARY, lambda rows: rows["date"].cast("string"))
        self.uploads.create_if_absent()
        self.loaded.create_if_absent()
        if stored is None:
            self.contributions.create_if_absent()
            self.staging.create_if_absent()
        else:
            late = stored.withColumn("late", F.lit(False))
            others = {name: F.lit(None) for name in (*BATCH, "committed_at")}
            self.contributions.create_if_absent(lambda: late.withColumns(others))
            self.staging.create_if_absent(lambda: late)
        if refresh:
            self.deduplicated.create_if_absent(lambda: models.deduplicated(self.staging.rows()))
            self.summary.create_if_absent(lambda: models.daily_summary(self.deduplicated.rows()))

    def apply(self, arrived: DataFrame) -> None:
        """Bring all tables up to date with the objects that ``arrived``."""
        new, parts = self.uploads.append(batches.batch_objects(arrived))
        touched = batches.distinct_batches(new)
        objects = batches.batch_objects(self.uploads.rows(parts)).join(touched, BATCH, "left_semi")
        rows = committed_rows(newest_uploads(objects)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = rows.where("violation").select(*COMMIT_ORDER).distinct()
            good, stopped_at = rows.join(bad, BATCH, "left_anti"), None
            if self.stop_on_bad and (stopped_at := bad.orderBy(*COMMIT_ORDER).first()):
                earlier = F.struct(*COMMIT_ORDER) < F.struct(*[F.lit(value).alias(name) for name, value in stopped_at.asDict().items()])
                good = good.where(earlier)
            winners = last_writes(good, (*MEASURES, "committed_at", "late"), (*BATCH, *KEY), ("key", "line_no"))
            self._store(winners, touched, parts)
        finally:
            rows.unpersist()
        if stopped_at:
            raise LoadRejected(f"batch {stopped_at.prefix} of bucket {stopped_at.bucket} has a row without city or time or a bad number")

    def _store(self, winners: DataFrame, touched: DataFrame, parts: list[str]) -> None:
        reached = winners.groupBy(*BATCH).agg(F.collect_set(day_text("time")).alias("days"))
        before = self.loaded.rows(parts)
        days = before.join(touched, BATCH, "left_semi").union(reached).select(F.explode("days")).distinct()
        days = [f"p{row[0]}" for row in days.collect()]
        if days:
            others = of_other_batches(self.contributions.rows(days), touched)
            self.contributions.replace(others.unionByName(winners), days)
            self.staging.replace(last_writes(self.contributions.rows(days), (*MEASURES, "late"), order=COMMIT_ORDER), days)
            if self.refresh:
                self.deduplicated.replace(models.deduplicated(self.staging.rows(days)), days)
                self.summary.replace(models.daily_summary(self.deduplicated.rows(days)), days)
        self.loaded.replace(before.join(touched, BATCH, "left_anti").unionByName(reached), parts)

    def run(self, objects: DataFrame) -> None:
        """Apply all objects that the stream ``objects`` holds now; a later call goes on from there."""
        run_available(objects, lambda batch, batch_id: self.apply(batch), f"{self.root}/checkpoint")
