"""The load log: every row hourly loads read, in load order.

A ``(time, city)`` recurs across loads with revised values.  The row staging
holds after all loads is the last one applied: greatest ``load_id``, then
``file_key`` (code point order), then ``line_no``.  Reductions that compare
texts deal the rows out by key first: they have to sort, and a task's share after
that is small enough to sort in memory, unlike its part of the input files.  The
busy station's rows spread over its many hours, so no single key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.functions.timetext import day_of, epoch_seconds, epoch_seconds_up, hour_of
from revcast.schemas import KEY, MEASURES

APPLY_ORDER = ("load_id", "file_key", "line_no")


def apply_order() -> F.Column:
    return F.struct(*[F.col(c) for c in APPLY_ORDER])


def dealt(rows: DataFrame, columns, by=KEY, in_ranges: bool = False) -> DataFrame:
    """The ``columns`` that a reduction needs, with the rows of each key in one task."""
    rows = rows.select(*dict.fromkeys([*by, *columns]))
    return rows.repartitionByRange(*by) if in_ranges else rows.repartition(*by)


def last_writes(rows: DataFrame, values=("temperature_2m", "relativehumidity_2m", "weathercode", "load_id"),
                keys=KEY, order=APPLY_ORDER, by=None, in_ranges: bool = False) -> DataFrame:
    """One row per key: the values of the last row applied, NULLs kept.

    Rows are dealt out by the keys, or by those in ``by``, where later steps need them so.  With
    ``in_ranges`` each task gets a range of the keys, as a stored table wants them."""
    picked = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(c) for c in order]))
    rows = dealt(rows, (*keys, *values, *order), by or keys, in_ranges)
    return rows.groupBy(*keys).agg(picked.alias("_w")).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def same_values(*cols: str) -> F.Column:
    """True when every row of the group agrees on ``cols``, NULL counting as a value."""
    s = F.struct(*[F.col(c) for c in cols])
    return F.min(s).eqNullSafe(F.max(s))


def revision_history(rows: DataFrame) -> DataFrame:
    """Per (time, city): loads and readings, first and last temperature, spread, changed."""
    order = apply_order()
    return dealt(rows, (*MEASURES, *APPLY_ORDER)).groupBy(*KEY).agg(
        F.count_distinct("load_id").alias("loads"),
        F.count(F.lit(1)).alias("readings"),
        F.min_by("temperature_2m", order).alias("first_temperature"),
        F.max_by("temperature_2m", order).alias("last_temperature"),
        F.min("temperature_2m").alias("min_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        (~same_values("temperature_2m", "relativehumidity_2m")).alias("changed"),
    )


def keys_per_load(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per load: exact row count and a HyperLogLog++ estimate of distinct keys."""
    return rows.groupBy("load_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct(*KEY), rsd=relative_error).alias("keys"),
    )


def repeated_deliveries(rows: DataFrame) -> DataFrame:
    """(load_id, file_key) groups holding exactly repeated rows.

    Rows equal in (load_id, file_key, line_no) are whole copies of each other,
    so distinct rows are distinct line numbers.  They are counted in line order, so
    that no task has to remember the lines it has met."""
    file = ("load_id", "file_key")
    before = F.lag("line_no").over(Window.partitionBy(*file).orderBy("line_no"))
    first = F.row_number().over(Window.partitionBy(*file).orderBy("line_no")) == 1
    lines = dealt(rows, ("line_no",), file).withColumn("_new", first | ~F.col("line_no").eqNullSafe(before))
    per_file = lines.groupBy(*file).agg(F.count("*").alias("rows"), F.count_if("_new").alias("distinct_rows"))
    return per_file.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")).where("repeated_rows > 0")


def out_of_order_loads(rows: DataFrame) -> DataFrame:
    """Flag (load, city, batch) reads of a batch older than one an earlier load read.

    The running maximum is taken over one row per (city, load), so its window
    holds a station's load count, which grows with time, not with data."""
    per_batch = rows.groupBy("load_id", "city", "batch_prefix").agg(
        F.max("batch_start").alias("batch_start"), F.count_distinct("time").alias("hours")
    )
    per_load = per_batch.groupBy("city", "load_id").agg(F.max("batch_start").alias("_load_newest"))
    before = Window.partitionBy("city").orderBy("load_id").rowsBetween(Window.unboundedPreceding, -1)
    running = per_load.select("city", "load_id", F.max("_load_newest").over(before).alias("newest_before"))
    return per_batch.join(running, ["city", "load_id"], "left").select(
        "load_id", "city", "batch_prefix", "batch_start", "newest_before",
        F.coalesce(F.col("batch_start") < F.col("newest_before"), F.lit(False)).alias("stale"),
        "hours",
    )


def write_of_each_load(rows: DataFrame, keys=KEY, by=KEY) -> DataFrame:
    """What each load wrote: its last reading of every (time, city)."""
    return last_writes(rows, MEASURES, ("load_id", *keys), ("file_key", "line_no"), by)


def summary_as_of_each_load(rows: DataFrame) -> DataFrame:
    """The daily summary of a day and city as it stood after every load that touched it.

    The loads of a day and city are numbered.  A written value stands for those from its own up to that which
    replaces it, so it is copied to each; a day has few hours, so the copies stay in proportion to the readings.
    All steps work on the rows of a day and city, which are dealt out once."""
    day = ("date", "city")
    dated = rows.withColumn("date", day_of("time")).dropna(subset=["load_id", *day])
    writes = write_of_each_load(dated, (*day, "time"), day)
    writes = writes.withColumn("number", F.dense_rank().over(Window.partitionBy(*day).orderBy("load_id")))
    replaced = F.lead("number").over(Window.partitionBy(*day, "time").orderBy("load_id"))
    last = F.max("number").over(Window.partitionBy(*day))
    writes = writes.withColumn("until", F.coalesce(replaced - 1, last))
    held = writes.select(*day, *MEASURES, "load_id", "number", F.explode(F.sequence("number", "until")).alias("load"))
    own = F.max(F.when(F.col("load") == F.col("number"), F.col("load_id"))).alias("load_id")
    summaries = held.groupBy(*day, "load").agg(
        own, F.avg("temperature_2m").alias("avg_temperature"), F.min("temperature_2m").alias("min_temperature"),
        F.max("temperature_2m").alias("max_temperature"), F.avg("relativehumidity_2m").alias("avg_humidity"),
    )
    return summaries.select("load_id", *day, "avg_temperature", "min_temperature", "max_temperature", "avg_humidity")


def errors_by_lead(rows: DataFrame) -> DataFrame:
    """How far the temperatures of earlier batches were from the value finally held, by lead time in hours.

    Rows are dealt out by station hour once, which serves both the last reading of each batch and the final one."""
    order = F.struct(*APPLY_ORDER)
    forecasts = dealt(rows, ("batch_start", "temperature_2m", *APPLY_ORDER)).groupBy(*KEY, "batch_start")
    forecasts = forecasts.agg(F.max_by("temperature_2m", order).alias("forecast"), F.max(order).alias("read"))
    final = F.max_by(F.struct("forecast", "batch_start"), "read").over(Window.partitionBy(*KEY))
    pairs = forecasts.withColumn("final", final).where("batch_start < final.batch_start and forecast is not null and final.forecast is not null")
    lead = F.floor((epoch_seconds(hour_of("time")) - epoch_seconds_up("batch_start")) / 3600).cast("int")
    error = F.col("forecast").cast("double") - F.col("final.forecast").cast("double")
    return pairs.select(lead.alias("lead_hours"), error.alias("error")).groupBy("lead_hours").agg(
        F.count("*").alias("forecasts"), F.avg("error").alias("mean_error"), F.avg(F.abs("error")).alias("mean_absolute_error"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("root_mean_square_error"),
    )


def staging_versions(rows: DataFrame) -> DataFrame:
    """Every version of every staging row: an unbroken run of writes with the same measures."""
    order = Window.partitionBy(*KEY).orderBy("load_id")
    writes = write_of_each_load(rows).withColumn("_before", F.lag(F.struct(*MEASURES)).over(order))
    begins = F.col("_before").isNull()
    for m in MEASURES:
        begins = begins | ~F.col(m).eqNullSafe(F.col(f"_before.{m}"))
    numbered = writes.withColumn("_version", F.count_if(begins).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    first = [F.min_by(m, "load_id").alias(m) for m in MEASURES]
    versions = numbered.groupBy(*KEY, "_version").agg(F.min("load_id").alias("from_load"), *first, F.count("*").alias("writes"))
    to_load = F.lead("from_load").over(Window.partitionBy(*KEY).orderBy("from_load"))
    return versions.select(*KEY, "from_load", to_load.alias("to_load"), *MEASURES, "writes")


def as_of_load(versions: DataFrame, load_id: int) -> DataFrame:
    """Staging as it stood after this load."""
    standing = (F.col("from_load") <= load_id) & (F.col("to_load").isNull() | (F.col("to_load") > load_id))
    return versions.where(standing).select("time", *MEASURES, "city")


def held_and_newest(rows: DataFrame) -> DataFrame:
    """The measures and the batch of each station hour's last reading (``held``), and of its newest batch's (``newest``)."""
    values = F.struct(*MEASURES, "batch_start")
    return dealt(rows, (*MEASURES, "batch_start", *APPLY_ORDER)).groupBy(*KEY).agg(
        F.max_by(values, F.struct(*APPLY_ORDER)).alias("held"), F.max_by(values, F.struct("batch_start", *APPLY_ORDER)).alias("newest")
    )


def displaced_forecasts(found: DataFrame) -> DataFrame:
    """Station hours of ``held_and_newest`` that hold a reading of an older batch than their newest, with
    the newest one's measures, where these differ."""
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | ~F.col(f"held.{m}").eqNullSafe(F.col(f"newest.{m}"))
    found = found.where(differs & (F.col("held.batch_start") < F.col("newest.batch_start")))
    return found.select("time", "city", *[f"newest.{m}" for m in MEASURES], "newest.batch_start", F.col("held.batch_start").alias("held_batch_start"))
