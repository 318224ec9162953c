"""Distributed row numbering of a total order.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by ``order``; each row gets
``monotonically_increasing_id`` (partition index in the high bits, position
in the partition in the low bits); per-partition counts (one row per
partition) give each partition's offset, which is broadcast back.  The
broadcast side has one row per partition, so its size is bounded by the
partition count, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.sources.tables import cut_lineage

_LOW_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "row_no") -> DataFrame:
    # Sorting again may draw the ranges' limits elsewhere, so both uses below read one stored result.
    ids = cut_lineage(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    ids = ids.withColumn("_part", F.shiftright("_id", _LOW_BITS)).withColumn(
        "_local", F.col("_id") - F.shiftleft(F.col("_part"), _LOW_BITS)
    )
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    numbered = ids.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_off") + F.col("_local") + 1)
    return numbered.drop("_id", "_part", "_local", "_off")
