"""Data-quality views over stations and staging."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from revcast.functions.timetext import canonical_hour_text, epoch_seconds, from_epoch_seconds, hour_of
from revcast.operators.revisions import same_values


@F.pandas_udf(StringType())
def case_folded(names: pd.Series) -> pd.Series:
    """Full Unicode case folding, which Spark's functions lack: ``ẞ`` equals ``ss``, but ``ı`` isn't ``i``."""
    return names.str.casefold()


def folded_name(city) -> F.Column:
    """Name trimmed of white space and case-folded."""
    return case_folded(F.regexp_replace(city, r"^\s+|\s+$", ""))


def location_flags(locations: DataFrame) -> DataFrame:
    """Stations with missing coordinates, coordinates shared with another
    station, or a name equal to another's apart from case and white space."""
    lat, lon = F.col("latitude"), F.col("longitude")
    shared = (
        locations.where(lat.isNotNull() & lon.isNotNull())
        .groupBy("latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where("_n > 1")
        .select("latitude", "longitude", F.lit(True).alias("_shared"))
    )
    named = locations.withColumn("_name", folded_name(F.col("city")))
    clashes = named.groupBy("_name").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_name", F.lit(True).alias("_clash"))
    flagged = named.join(shared, ["latitude", "longitude"], "left").join(clashes, "_name", "left")
    out = flagged.select(
        "location_id",
        "city",
        (lat.isNull() | lon.isNull()).alias("null_coordinates"),
        F.coalesce(F.col("_shared"), F.lit(False)).alias("shared_coordinates"),
        F.coalesce(F.col("_clash"), F.lit(False)).alias("name_clash"),
    )
    return out.where("null_coordinates OR shared_coordinates OR name_clash")


def spelling_conflicts(staging: DataFrame) -> DataFrame:
    """(city, hour) pairs held under two or more spellings of the time text."""
    return (
        staging.withColumn("hour", canonical_hour_text(F.col("time")))
        .groupBy("city", "hour")
        .agg(
            F.count_distinct("time").alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
            (~same_values("temperature_2m", "relativehumidity_2m")).alias("differs"),
        )
        .where("spellings >= 2")
    )


def held_hours(staging: DataFrame) -> DataFrame:
    """city and hour (as epoch seconds) of every station hour held, in either spelling."""
    hours = staging.select("city", hour_of(F.col("time"), strict=False).alias("_ts")).where("_ts is not null")
    return hours.select("city", epoch_seconds("_ts").alias("h")).distinct()


def coverage_runs(staging: DataFrame) -> DataFrame:
    """Maximal runs of consecutive hours per city.

    Within a run, an hour and its number among the city's hours grow alike.  A city has
    at most as many hours as the time span, however busy the station is."""
    number = F.row_number().over(Window.partitionBy("city").orderBy("h"))
    runs = held_hours(staging).withColumn("_run", F.col("h") - 3600 * number).groupBy("city", "_run")
    runs = runs.agg(F.min("h").alias("_start"), F.max("h").alias("_end"), F.count("*").alias("hours"))
    return runs.select("city", from_epoch_seconds("_start").alias("run_start"), from_epoch_seconds("_end").alias("run_end"), "hours")


def missing_hours(staging: DataFrame) -> DataFrame:
    """city and hour (as epoch seconds) of the whole hours between a city's first and last that aren't held."""
    hours = held_hours(staging).where("h % 3600 = 0")
    following = F.lead("h").over(Window.partitionBy("city").orderBy("h"))
    gaps = hours.withColumn("_next", following).where("_next > h + 3600")
    return gaps.select("city", F.explode(F.sequence(F.col("h") + 3600, F.col("_next") - 3600, F.lit(3600).cast("long"))).alias("h"))
