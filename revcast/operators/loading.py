"""Loading landed batches: typed rows, validation and the apply order.

A load reads the CSV rows of its batches, converts the measure text to
floats and checks every row before anything is written: a NULL city or
time, or measure text that is not a number, rejects the whole load.  Within
the load the last row applied wins per (time, city); the apply order is
given as columns (for one batch per bucket: bucket, key, line number).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.functions.numbers import measure_value
from revcast.operators.revisions import last_writes
from revcast.schemas import MEASURES
from revcast.sources.stored import LoadRejected


def typed_rows(rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, the key text, the measures as floats and a ``violation`` flag.

    Each measure text is converted once; the flag compares text and value."""
    texts = [F.col(m).alias(f"_{m}_text") for m in MEASURES]
    values = [measure_value(F.col(m)).alias(m) for m in MEASURES]
    staged = rows.select(*keep, "time", "city", *texts, *values)
    violation = F.col("city").isNull() | F.col("time").isNull()
    for m in MEASURES:
        text = F.col(f"_{m}_text")
        violation = violation | (text.isNotNull() & (text != "") & F.col(m).isNull())
    return staged.select(*keep, "time", "city", *MEASURES, violation.alias("violation"))


def validate(typed: DataFrame) -> dict:
    """Count rows and violations in one pass; raise when any row violates."""
    stats = typed.agg(F.count(F.lit(1)).alias("rows"), F.count_if("violation").alias("violations")).first()
    if stats["violations"]:
        raise LoadRejected(f"{stats['violations']} of {stats['rows']} rows have a NULL key or a bad number")
    return stats.asDict()


@contextmanager
def prepared_load(rows: DataFrame, order: tuple[str, ...], keep: tuple[str, ...] = ()) -> Iterator[tuple[DataFrame, DataFrame]]:
    """The load's typed rows, validated, and one winner per (time, city).

    The typed rows (with the columns ``keep``) are persisted until the load is done, so that the
    CSV text is parsed once; a lost block is recomputed from the landing store."""
    typed = typed_rows(rows, tuple(dict.fromkeys((*order, *keep)))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        validate(typed)
        yield typed, last_writes(typed, values=MEASURES, order=order)
    finally:
        typed.unpersist()
