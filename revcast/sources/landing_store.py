"""A landing store whose batches can be written again.

Every run writes its CSV files and markers to a folder of its own, and a listing (a stored
table) says which file each object key stands for.  Before a run writes a batch anew, it
withdraws the batch's marker from the listing; when all files are written, they take the
place of the old ones in one step, stale ones included; the marker comes last.  So no reader
sees a marker over files that it doesn't stand for, and nothing is deleted."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.functions.batch_keys import first_segment, marker_key
from revcast.functions.timetext import day_text
from revcast.sources.landing import with_contents
from revcast.sources.objects import write_csv_objects, write_empty_objects
from revcast.sources.stored import StoredTable

LISTING = T.StructType(
    [
        T.StructField("bucket", T.StringType(), False),
        T.StructField("key", T.StringType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("last_modified", T.TimestampNTZType()),
        T.StructField("size", T.LongType()),
    ]
)


def utc_now() -> F.Column:
    return F.expr("convert_timezone(current_timezone(), 'UTC', localtimestamp())")


class LandingStore:
    def __init__(self, spark: SparkSession, root: str, bucket: str):
        self.spark, self.root, self.bucket = spark, root, bucket
        self.listing = StoredTable(spark, f"{root}/listing", LISTING, lambda rows: day_text(rows["key"]), ("bucket", "key"))
        self.listing.create_if_absent()

    def objects(self) -> DataFrame:
        """The store's present objects with their text."""
        return with_contents(self.listing.rows(), self.root)

    def _listed(self, keys: DataFrame, folder: str) -> DataFrame:
        path = F.concat(F.lit(f"{folder}/{self.bucket}/"), F.col("key"))
        return keys.select(F.lit(self.bucket).alias("bucket"), "key", path.alias("path"), utc_now().alias("last_modified"), "size")

    def rewrite(self, rows: DataFrame, batches: DataFrame) -> tuple[str, DataFrame]:
        """Land ``rows`` (with their object ``key``) as the whole content of ``batches`` (prefix, committed).

        Returns the folder written to, and a row for each station's file (see ``write_csv_objects``)."""
        folder = uuid.uuid4().hex
        days = self.listing.parts_in(batches.select(F.col("prefix").alias("key")))
        listed = self.listing.rows(days).withColumn("prefix", first_segment(F.col("key")))
        mine = listed.join(batches.select("prefix"), "prefix", "left_semi").where(F.col("bucket") == self.bucket)
        others = listed.join(mine.select("bucket", "key"), ["bucket", "key"], "left_anti")
        if not mine.isEmpty():
            self.listing.replace(others.unionByName(mine.where(F.col("key") != marker_key(F.col("prefix")))), days)
        report = f"{self.root}/files/{folder}"
        write_csv_objects(rows, f"{self.root}/{folder}/{self.bucket}", ("interval_start", "location_id")).write.parquet(report)
        files = self.spark.read.parquet(report)
        self.listing.replace(others.drop("prefix").unionByName(self._listed(files.where("written"), folder)), days)
        markers = batches.where("committed").select(marker_key(F.col("prefix")).alias("key"))
        written = write_empty_objects(markers, f"{self.root}/{folder}/{self.bucket}").withColumn("size", F.lit(0).cast("long"))
        self.listing.append(self._listed(written, folder))
        return folder, files
