"""What a series of hourly loads over a growing landing store picks and writes.

Each load takes, per bucket, the newest committed batch among the objects uploaded so far.
Instead of one pass for each load, every batch gets the span of loads in which it is the newest,
and every upload the span in which it is its object's newest; spans are compared by their limits.
Loads are numbered (see ``first_load_from``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.batch_keys import with_batch_start
from revcast.functions.timetext import first_load_from
from revcast.operators import batches
from revcast.operators.loading import typed_rows
from revcast.sources.landing import parse_csv_objects

BATCH = ["bucket", "prefix"]


def batch_spans(uploads: DataFrame, last_load: int) -> DataFrame:
    """Every committed batch with the ``first`` and ``last`` load that pick it, null if none does.

    A bucket's batches are ordered by their start instant, then against their prefix.  One is picked
    from the first load after its marker on, if it ranks above all batches committed by
    then, until a batch of a higher rank is committed."""
    markers = batches.commit_markers(uploads).groupBy(*BATCH).agg(F.min("committed_at").alias("committed_at"))
    markers = with_batch_start(markers).where("batch_start is not null")
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("batch_start", F.desc("prefix")))
    ranked = markers.withColumn("rank", rank).withColumn("seen", first_load_from("committed_at"))
    up_to_now = Window.partitionBy("bucket").orderBy("seen").rangeBetween(Window.unboundedPreceding, 0)
    leads = ranked.withColumn("leads", F.col("rank") == F.max("rank").over(up_to_now))
    next_leader = F.lead("seen").over(Window.partitionBy("bucket", "leads").orderBy("seen"))
    until = F.coalesce(next_leader - 1, F.lit(last_load).cast("long"))
    return leads.select(*BATCH, "committed_at", F.when(F.col("leads"), F.col("seen")).alias("first"), F.when(F.col("leads"), until).alias("last"))


def upload_spans(uploads: DataFrame, spans: DataFrame) -> DataFrame:
    """The CSV uploads that loads read, with the first and last load that read each."""
    files = batches.csv_objects(uploads).select(*BATCH, "key", "upload_id", "last_modified", first_load_from("last_modified").alias("seen"))
    newest = Window.partitionBy("bucket", "key", "seen").orderBy(F.desc("last_modified"), F.desc("upload_id"))
    files = files.withColumn("n", F.row_number().over(newest)).where("n = 1")
    replaced = F.lead("seen").over(Window.partitionBy("bucket", "key").orderBy("seen"))
    files = files.withColumn("replaced", replaced).join(spans.where("first is not null"), BATCH)
    first, last = F.greatest("seen", "first"), F.least(F.col("replaced") - 1, "last")
    return files.select(*BATCH, "upload_id", first.alias("first"), last.alias("last")).where("first <= last")


def upload_rows(uploads: DataFrame, read: DataFrame) -> DataFrame:
    """The typed CSV rows of the uploads in ``read``, with their spans."""
    files = batches.csv_objects(uploads).join(read.select("upload_id", "first", "last"), "upload_id")
    rows = parse_csv_objects(files, keep=(*BATCH, "key", "upload_id", "first", "last"))
    return typed_rows(rows, (*BATCH, "key", "line_no", "upload_id", "first", "last"))


def load_stretches(spans: DataFrame, read: DataFrame, rows: DataFrame) -> DataFrame:
    """The loads of each batch in stretches (``first`` to ``last``) over which it doesn't change:
    the ``files`` and ``rows`` read, whether the load is ``valid``, and ``last_valid``, the last valid load so far."""
    counts = rows.groupBy("upload_id").agg(F.count("*").alias("rows"), F.count_if("violation").alias("bad"))
    counted = read.join(counts, "upload_id", "left").fillna(0, ["rows", "bad"])
    one = F.lit(1).cast("long")
    begins = counted.select(*BATCH, F.col("first").alias("at"), one.alias("files"), "rows", "bad")
    ends = counted.select(*BATCH, (F.col("last") + 1).alias("at"), (-one).alias("files"), -F.col("rows"), -F.col("bad"))
    zero = F.lit(0).cast("long")
    limits = spans.where("first <= last").select(*BATCH, F.explode(F.array(F.col("first"), F.col("last") + 1)).alias("at"), zero, zero, zero)
    changes = begins.union(ends).union(limits).groupBy(*BATCH, "at").agg(*[F.sum(c).alias(c) for c in ("files", "rows", "bad")])
    order = Window.partitionBy(*BATCH).orderBy("at")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    stretches = changes.select(
        *BATCH, F.col("at").alias("first"), (F.lead("at").over(order) - 1).alias("last"),
        F.sum("files").over(so_far).alias("files"), F.sum("rows").over(so_far).alias("rows"), (F.sum("bad").over(so_far) == 0).alias("valid"),
    ).where("last is not null")
    so_far = Window.partitionBy(*BATCH).orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    return stretches.withColumn("last_valid", F.max(F.when(F.col("valid"), F.col("last"))).over(so_far))


def last_loaded(rows: DataFrame, stretches: DataFrame) -> DataFrame:
    """The valid ``rows`` with the last load that writes each; a stretch ends where an upload's span does."""
    ends = stretches.select(*BATCH, "last", F.col("last_valid").alias("load"))
    return rows.join(ends, [*BATCH, "last"]).where("load >= first")
