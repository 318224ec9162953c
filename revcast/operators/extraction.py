"""Work items of extraction: stations paired with data intervals, and the
forecast request of each.

Intervals come from the schedule (one every three hours), so their number
grows with the time span, not with the station count.  The pairing is a
product by definition; the interval side is broadcast when a count shows it
is small, and otherwise both sides are dealt into shards so the product is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.functions.batch_keys import batch_prefix, data_key, marker_key
from revcast.functions.timetext import iso_date
from revcast.schemas import HOURLY_VARIABLES

INTERVAL_SHARDS = 64

STATION_COLUMNS = ("location_id", "city", "latitude", "longitude")


def intervals(responses: DataFrame) -> DataFrame:
    """Distinct (interval_start, interval_end) data intervals."""
    return responses.select("interval_start", "interval_end").distinct()


def fanout(stations: DataFrame, interval_rows: DataFrame, shards: int = INTERVAL_SHARDS) -> DataFrame:
    """Every station with every interval."""
    stations = stations.select(*STATION_COLUMNS)
    dealt = interval_rows.withColumn("_shard", F.pmod(F.xxhash64("interval_start"), F.lit(shards)))
    copies = stations.withColumn("_shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>")))
    return copies.join(dealt, "_shard").drop("_shard")


def request_params(work_items: DataFrame) -> DataFrame:
    """Coordinates, the three hourly variables, whole-day date range and GMT."""
    return work_items.select(
        "location_id", "interval_start", "latitude", "longitude",
        F.lit(",".join(HOURLY_VARIABLES)).alias("hourly"),
        iso_date(F.col("interval_start")).alias("start_date"),
        iso_date(F.col("interval_end")).alias("end_date"),
        F.lit("GMT").alias("timezone"),
    )


def batch_keys(responses: DataFrame) -> DataFrame:
    """Per (interval_start, location_id): batch prefix, station data key, marker key."""
    items = responses.groupBy("interval_start", "location_id").agg(
        F.min("interval_end").alias("interval_end"), F.min("city").alias("city")
    )
    prefix = batch_prefix(F.col("interval_start"), F.col("interval_end"))
    return items.select(
        "interval_start", "location_id", prefix.alias("prefix"),
        data_key(prefix, F.col("city")).alias("data_key"), marker_key(prefix).alias("marker_key"),
    )


def interval_prefixes(responses: DataFrame) -> DataFrame:
    """Per interval_start its batch prefix."""
    ends = responses.groupBy("interval_start").agg(F.min("interval_end").alias("interval_end"))
    return ends.select("interval_start", batch_prefix(F.col("interval_start"), F.col("interval_end")).alias("prefix"))
