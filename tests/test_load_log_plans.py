"""How the reductions of the load log move their rows, and what they give for a few."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revcast.operators import models, revisions

# Made up for the test: load 2 revises one hour, load 3 only adds one, and a line of load 1 comes twice.
READINGS = [
    (1, "a", 1, "2024-01-01T00:00", 1.0),
    (1, "a", 1, "2024-01-01T00:00", 1.0),
    (1, "a", 2, "2024-01-01T01:00", 3.0),
    (2, "b", 1, "2024-01-01T00:00", 5.0),
    (3, "c", 1, "2024-01-01T02:00", 10.0),
]


@pytest.fixture
def readings(spark):
    rows = spark.createDataFrame([(*row, "Oslo") for row in READINGS], "load_id long, file_key string, line_no int, time string, temperature_2m float, city string")
    others = {"batch_start": F.lit("2024-01-01").cast("timestamp_ntz"), "relativehumidity_2m": F.lit(None).cast("float"), "weathercode": F.lit(0)}
    return rows.withColumns(others)


def plan(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "reduce",
    [revisions.last_writes, revisions.revision_history, revisions.held_and_newest, revisions.repeated_deliveries,
     revisions.summary_as_of_each_load, models.deduplicated],
)
def test_rows_are_dealt_out_once_and_sorted_after_that(readings, reduce):
    above, *below = plan(reduce(readings)).split("Exchange")
    assert len(below) == 1 and "Sort" in above and "Sort" not in below[0] and "Aggregate" not in below[0]


def test_versions_need_one_deal(readings):
    assert plan(revisions.staging_versions(readings)).count("Exchange") == 1


def test_summary_after_each_load(readings):
    found = revisions.summary_as_of_each_load(readings).select("load_id", "avg_temperature", "min_temperature", "max_temperature")
    assert sorted(map(tuple, found.collect())) == [(1, 2.0, 1.0, 3.0), (2, 4.0, 3.0, 5.0), (3, 6.0, 3.0, 10.0)]


def test_repeated_lines_are_counted(readings):
    assert [tuple(row) for row in revisions.repeated_deliveries(readings).collect()] == [(1, "a", 3, 2, 1)]
