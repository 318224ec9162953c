"""Streams equal their batch jobs across micro-batches, restarts and
out-of-order arrival; loads are all-or-nothing; extraction output loads."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revcast.functions.timetext import hour_of
from revcast.operators import batches, revisions
from revcast.operators.loading import LoadRejected
from revcast.plans.extract import extract
from revcast.plans.ingest import load_chosen_batches
from revcast.plans.staging_store import seeded_staging, upsert_into
from revcast.sources.landing import read_object_folders
from revcast.sources.tables import read_table, read_table_stream
from revcast.streaming.landing import of_other_batches
from revcast.streaming.revisions import WINNERS, keep_last_writes, merge_winners, winners_table
from tests.conftest import tables_dir
from tests.oracle import normalized


def _split_table(df, folder: str, name: str, parts: list):
    """Write ``df`` as a folder table whose files hold the given row subsets, newest first."""
    path = os.path.join(folder, f"{name}.parquet")
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.mode("append").parquet(path)
    return path


def test_last_write_stream_survives_restart_and_disorder(spark):
    readings = read_table(spark, tables_dir("sf0.001"), "readings")
    folder = tempfile.mkdtemp(prefix="stream-in-")
    root = tempfile.mkdtemp(prefix="stream-state-")
    hi, lo = readings.agg(F.max("load_id"), F.min("load_id")).first()
    mid = (hi + lo) // 2
    # newer loads arrive first, older ones after a restart
    _split_table(readings, folder, "readings", [F.col("load_id") > mid])
    keep_last_writes(read_table_stream(spark, folder, "readings", 1), root, daily=True)
    _split_table(readings, folder, "readings", [F.col("load_id") <= mid])
    winners, daily = keep_last_writes(read_table_stream(spark, folder, "readings", 1), root, daily=True)
    # a replay of everything changes nothing
    _split_table(readings, folder, "readings", [F.lit(True)])
    winners, daily = keep_last_writes(read_table_stream(spark, folder, "readings", 1), root, daily=True)
    cols = ["time", "city", "temperature_2m", "relativehumidity_2m", "weathercode", "load_id"]
    want = revisions.last_writes(readings).select(*cols)
    assert normalized(winners.rows().select(*cols).collect()) == normalized(want.collect())
    from revcast.operators.models import daily_summary
    want_daily = daily_summary(revisions.last_writes(readings, values=("temperature_2m", "relativehumidity_2m")))
    assert normalized(daily.rows().collect()) == normalized(want_daily.collect())


def test_rejected_load_leaves_staging_unchanged(spark):
    stored = read_table(spark, tables_dir("sf0.001"), "staging_snapshot")
    table = seeded_staging(spark, "test_reject", stored)
    before = normalized(table.rows().collect())
    # made-up incoming rows: one has no city
    bad = spark.createDataFrame([("2026-05-01T00:00", 1.0, 2.0, None), ("2026-05-01T01:00", 1.0, 2.0, "X")],
                                "time string, temperature_2m float, relativehumidity_2m float, city string")
    with pytest.raises(LoadRejected):
        upsert_into(table, bad)
    assert normalized(table.rows().collect()) == before


def _made_up_body(times, temps, hums, codes, drop=None):
    hourly = {"time": times, "temperature_2m": temps, "relativehumidity_2m": hums, "weathercode": codes}
    if drop:
        hourly.pop(drop)
    return json.dumps({"latitude": 1.0, "longitude": 2.0, "timezone": "GMT", "hourly": hourly})


def test_extract_lands_batches_that_load(spark):
    # made-up archived responses for two intervals and three stations
    i1, e1 = dt.datetime(2026, 3, 1, 21, 15), dt.datetime(2026, 3, 2, 0, 15)
    i2, e2 = dt.datetime(2026, 3, 2, 0, 15), dt.datetime(2026, 3, 2, 3, 15)
    t = ["2026-03-01T00:00", "2026-03-01T01:00", "2026-03-01T02:00"]
    rows = [
        (1, 10, "Alpha Città", i1, e1, dt.datetime(2026, 3, 1, 21, 20), 200, _made_up_body(t, [1.0, None, 3.0], [50.0, 51.0, 52.0], [1, 2, 3])),
        # a later repeat with ragged arrays wins: two rows
        (2, 10, "Alpha Città", i1, e1, dt.datetime(2026, 3, 1, 21, 40), 200, _made_up_body(t, [4.0, 5.0], [60.0, 61.0, 62.0], [1, 2, 3])),
        (3, 11, "Beta", i1, e1, dt.datetime(2026, 3, 1, 21, 20), 200, _made_up_body(t, [7.0, 8.0, 9.0], [1.0, 2.0, 3.0], [0, 0, 0])),
        # interval 2: one station fails, so the batch must not commit
        (4, 10, "Alpha Città", i2, e2, dt.datetime(2026, 3, 2, 0, 20), 200, _made_up_body(t, [1.0], [1.0], [1], drop="weathercode")),
        (5, 11, "Beta", i2, e2, dt.datetime(2026, 3, 2, 0, 20), 503, "<html>unavailable</html>"),
    ]
    responses = spark.createDataFrame(rows, "response_id bigint, location_id bigint, city string, interval_start timestamp_ntz, "
                                            "interval_end timestamp_ntz, fetched_at timestamp_ntz, http_status int, body string")
    root = tempfile.mkdtemp(prefix="extract-")
    run = extract(spark, responses, root)
    objects = read_object_folders(spark, run.landing_root)
    keys = {r.key for r in objects.collect()}
    p1 = "2026-03-01T21:15:00+00:00@2026-03-02T00:15:00+00:00"
    assert f"{p1}/Alpha Città.csv" in keys and f"{p1}/.success" in keys
    assert not any(k.endswith(".success") and k.startswith("2026-03-02T00:15") for k in keys)
    committed = batches.committed_batches(objects).collect()
    assert [r.prefix for r in committed] == [p1]
    stored = spark.createDataFrame([("2026-03-01T00:00", 9.0, 9.0, "Beta")], "time string, temperature_2m float, relativehumidity_2m float, city string")
    staging = load_chosen_batches(spark, tempfile.mkdtemp(prefix="load-"), objects, batches.latest_committed(objects), stored,
                                  ("bucket", "key", "line_no"))
    got = {(r.time, r.city): (r.temperature_2m, r.relativehumidity_2m) for r in staging.collect()}
    assert got == {
        ("2026-03-01T00:00", "Alpha Città"): (4.0, 60.0),
        ("2026-03-01T01:00", "Alpha Città"): (5.0, 61.0),
        ("2026-03-01T00:00", "Beta"): (7.0, 1.0),
        ("2026-03-01T01:00", "Beta"): (8.0, 2.0),
        ("2026-03-01T02:00", "Beta"): (9.0, 3.0),
    }


def test_rows_without_a_batch_are_not_brought_to_one_task(spark):
    batch = "bucket string, prefix string"
    stored = spark.range(0, 4000, 1, 4).selectExpr("CAST(NULL AS STRING) bucket", "CAST(NULL AS STRING) prefix", "id")
    rows = stored.union(spark.createDataFrame([("b", "1@2", -1), ("b", "2@3", -2)], f"{batch}, id long"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = of_other_batches(rows, spark.createDataFrame([("b", "1@2")], batch)).select("id", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(row.id for row in kept) == [-2, *range(4000)]
    tasks = [row.task for row in kept]
    assert max(map(tasks.count, set(tasks))) <= 1001


def test_merged_winners_are_moved_once(spark, monkeypatch):
    # Made-up readings of two days.
    rows = [(f"2024-01-0{1 + n % 2}T00:00", "Rome", float(n), None, None, n, "f", 1) for n in range(6)]
    readings = spark.createDataFrame(rows, WINNERS)
    moves = []
    for name in ("repartition", "repartitionByRange"):
        def noted(self, *by, method=getattr(type(readings), name)):
            moves.append(by)
            return method(self, *by)

        monkeypatch.setattr(type(readings), name, noted)
    table = winners_table(spark, tempfile.mkdtemp(prefix="revcast-winners-"))
    table.create_if_absent()
    assert merge_winners(table, readings) == ["p2024-01-01", "p2024-01-02"]
    assert moves == [("time", "city"), ("hash",)]
    assert sorted((row.time, row.load_id) for row in table.rows().collect()) == [("2024-01-01T00:00", 4), ("2024-01-02T00:00", 5)]


def test_hours_are_read_with_one_pattern_match(spark):
    good = {"2024-02-29T23:59": dt.datetime(2024, 2, 29, 23, 59), "2024-03-31 02:30": dt.datetime(2024, 3, 31, 2, 30)}
    bad = ["2023-02-29T00:00", "2024-01-01T24:00", "2024-01-01T10:60", "2024-01-01", "2024-1-01T00:00", "2024-01-01T00:00:00", "2024-01-01T00:00Z", " 2024-01-01T00:00", "", None]
    texts = spark.createDataFrame([(text,) for text in [*good, *bad]], "time string")
    read = texts.select("time", hour_of("time", strict=False).alias("hour"))
    assert {row.time: row.hour for row in read.collect()} == good | dict.fromkeys(bad)
    plan = read._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike") + plan.count("regexp") == 1
