"""Stored tables keep their rules and change in one step; jobs on them can stop and go on.
All rows, uploads and responses are made up for the tests."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from revcast.functions.timetext import day_text
from revcast.operators import revisions
from revcast.plans import extract, uploads
from revcast.plans.staging_store import staging_table, upsert_into
from revcast.sources.stored import LoadRejected
from revcast.sources.tables import new_workspace, read_table
from revcast.streaming.landing import LandingStream
from revcast.streaming.responses import current_table, merge_responses, rows_table
from tests.conftest import tables_dir
from tests.oracle import assert_same, duckdb_rows, normalized

STAGING = "time string, temperature_2m float, relativehumidity_2m float, city string"


def staging_rows(spark, *rows):
    return spark.createDataFrame(list(rows), STAGING)


def test_an_empty_table_declares_its_rules(spark):
    table = staging_table(spark, new_workspace(spark, "rules"))
    assert table.create_if_absent() and not table.create_if_absent()
    assert table.rows().count() == 0
    assert {tuple(row) for row in table.declared().collect()} == {
        ("time", "string", False, True), ("temperature_2m", "float", True, False), ("relativehumidity_2m", "float", True, False), ("city", "string", False, True),
    }


@pytest.mark.parametrize("bad", [("2026-05-01T01:00", 1.0, 2.0, None), (None, 1.0, 2.0, "A"), ("2026-05-01T00:00", 1.0, 2.0, "A")])
def test_rows_that_break_the_rules_change_nothing(spark, bad):
    table = staging_table(spark, new_workspace(spark, "rules"))
    first = ("2026-05-01T00:00", 5.0, None, "A")
    table.create_if_absent(lambda: staging_rows(spark, first))
    with pytest.raises(LoadRejected):
        table.replace(staging_rows(spark, first, bad))
    assert [tuple(row) for row in table.rows().collect()] == [first]


def test_a_stop_before_the_switch_leaves_the_old_rows(spark, monkeypatch):
    table = staging_table(spark, new_workspace(spark, "stop"))
    old, new = ("2026-05-01T00:00", 1.0, 1.0, "A"), ("2026-05-01T00:00", 2.0, None, "A")
    other = ("n/a % =", 3.0, 3.0, "odd day")
    table.create_if_absent(lambda: staging_rows(spark, old, other))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(table.manifests, "add", stop)
        upsert_into(table, staging_rows(spark, new))
    before = table.rows()
    assert {tuple(row) for row in before.collect()} == {old, other}
    upsert_into(table, staging_rows(spark, new))
    assert {tuple(row) for row in table.rows().collect()} == {new, other}
    assert {tuple(row) for row in before.collect()} == {old, other}
    table.replace(staging_rows(spark), table.parts_in(staging_rows(spark, new)))
    assert {tuple(row) for row in table.rows().collect()} == {other}


@pytest.mark.parametrize("seed", [1, 2])
def test_landing_stream_gives_one_table_for_any_arrival_order(spark, seed):
    """Uploads arrive in random micro-batches, one of them twice, through a stream that is opened anew each time."""
    tables = tables_dir("sf0.001")
    log = uploads.read_uploads(spark, tables)
    ids = [row.upload_id for row in log.select("upload_id").collect()]
    random.Random(seed).shuffle(ids)
    root, size = new_workspace(spark, "any-order"), len(ids) // 4 + 1
    for at in [0, size, size, 2 * size, 3 * size]:
        stream = LandingStream(spark, root, refresh=True)
        stream.apply(log.where(F.col("upload_id").isin(ids[at : at + size])))
    assert_same(stream.staging.rows(), uploads.LANDING_STREAM_LATE_FILES_SQL, tables)
    want = revisions.last_writes(stream.staging.rows(), ("temperature_2m",), order=("late",)).groupBy(day_text("time").alias("d"), "city").agg(F.min("temperature_2m"))
    found = stream.summary.rows().select(F.col("date").cast("string"), "city", "min_temperature")
    assert normalized(found.collect()) == normalized(want.collect())


def test_hourly_loads_in_steps_equal_one_long_catch_up(spark):
    tables = tables_dir("sf0.001")
    log = uploads.read_uploads(spark, tables)
    first, last = log.agg(F.min("last_modified"), F.max("last_modified")).first()
    loads = uploads.HourlyLoads(spark, new_workspace(spark, "hourly"))
    for share in (0.3, 0.31, 0.8, 0.8, 1):
        loads.catch_up(log.where(F.col("last_modified") <= first + (last - first) * share))
    assert_same(loads.staging.rows(), uploads.HOURLY_LOAD_REPLAY_SQL, tables)
    _, coverage = duckdb_rows(uploads.HOURLY_LOAD_COVERAGE_SQL, tables)
    report = {tuple(row) for row in loads.report.rows().groupBy("bucket", "prefix").agg(F.count("*"), F.min("run"), F.max("run")).collect()}
    assert report == {(bucket, prefix, *runs) for bucket, prefix, _, *runs in coverage if runs[0]}


def test_cleanup_changes_nothing_that_a_reload_gives(spark):
    objects = uploads.newest_uploads(uploads.read_uploads(spark, tables_dir("sf0.01")))
    usage = uploads.batch_usage(objects)
    removed = uploads.removal_list(objects, usage)
    steps = {row.key.endswith("/.success"): row.step for row in removed.collect()}
    assert steps == {True: 1, False: 2}
    left = uploads.batch_usage(objects.join(removed, ["bucket", "key"], "left_anti"))
    assert normalized(left.collect()) == normalized(usage.where("not removable").collect())


def test_repairs_leave_nothing_to_repair(spark):
    from revcast.plans.history import recovered_hours

    readings = read_table(spark, tables_dir("sf0.001"), "readings")
    versions = revisions.staging_versions(readings)
    loads = sorted(row[0] for row in readings.select("load_id").distinct().collect())
    for load in (loads[0], loads[len(loads) // 2], loads[-1]):
        want = revisions.last_writes(readings.where(F.col("load_id") <= load), ("temperature_2m", "relativehumidity_2m"))
        assert normalized(revisions.as_of_load(versions, load).select(*want.columns).collect()) == normalized(want.collect())
    staging, responses = read_table(spark, tables_dir("sf0.01"), "staging_snapshot"), read_table(spark, tables_dir("sf0.01"), "forecast_responses")
    hours = recovered_hours(staging, responses)
    filled = staging.unionByName(hours.where("response_id is not null").select(staging.columns))
    assert normalized(recovered_hours(filled, responses).collect()) == normalized(hours.where("response_id is null").collect())


def response(n, station, interval, minute, status, hours, city=None):
    start = dt.datetime(2026, 3, 1, 0, 15) + dt.timedelta(hours=3 * interval)
    body = None if hours is None else json.dumps({"hourly": {
        "time": [f"2026-03-01T{h:02}:00" for h in range(hours)], "temperature_2m": [n] * hours, "relativehumidity_2m": [None] * hours, "weathercode": [1] * hours}})
    return n, station, city or f"City {station}", start, start + dt.timedelta(hours=3), start + dt.timedelta(minutes=minute), status, body


RESPONSES = ("response_id long, location_id long, city string, interval_start timestamp_ntz, interval_end timestamp_ntz, "
             "fetched_at timestamp_ntz, http_status int, body string")


def test_repeated_and_empty_responses_replace_their_rows(spark):
    root = new_workspace(spark, "responses")
    current, rows = current_table(spark, f"{root}/current"), rows_table(spark, f"{root}/rows")
    current.create_if_absent()
    rows.create_if_absent()

    def after(*batch):
        merge_responses(current, rows, spark.createDataFrame(list(batch), RESPONSES))
        return sorted((row.response_id, row.line_no) for row in rows.rows().collect())

    two, other = response(1, 7, 0, 5, 200, 2), response(2, 8, 0, 5, 200, 1)
    assert after(two, other) == after(two, other, other) == [(1, 1), (1, 2), (2, 1)]
    assert after(response(3, 7, 0, 1, 200, 3), response(4, 7, 0, 9, 500, None)) == [(1, 1), (1, 2), (2, 1)]
    assert after(response(5, 7, 0, 9, 200, 0)) == [(2, 1)]
    assert after(response(6, 8, 0, 9, 200, 0)) == []


def test_fetching_asks_again_for_failures_only(spark):
    answers = {
        1: [response(1, 1, 0, 1, 200, 2), response(2, 2, 0, 1, None, None), response(3, 1, 1, 1, 200, 1), response(4, 2, 1, 1, 500, None)],
        2: [response(5, 2, 0, 2, 200, 3, city="City 1")],
    }
    asked = []

    def ask(pending, n):
        asked.append(sorted((row.location_id, row.interval_start.hour) for row in pending.collect()))
        return spark.createDataFrame(answers.get(n, []), RESPONSES)

    root = new_workspace(spark, "fetching")
    requests = spark.createDataFrame(answers[1], RESPONSES).select("location_id", "interval_start")
    found = extract.fetch_and_land(spark, requests, ask, root)
    assert sorted((row.interval_start.hour, *row[1:]) for row in found.collect()) == [(0, 1, 1, 1, 2, True), (0, 2, 2, 5, 3, True), (3, 1, 1, 3, 1, False), (3, 2, 1, None, 0, False)]
    assert asked == [[(1, 0), (1, 3), (2, 0), (2, 3)], [(2, 0), (2, 3)]]
    # A later run finds less: the batch is written anew, without its marker and without the stale file.
    answers = {1: [response(7, 1, 0, 1, 200, 1, city="New name"), response(8, 2, 0, 1, 503, None)]}
    extract.fetch_and_land(spark, requests, ask, root, most_requests=1)
    keys = [row.key.partition("/")[::2] for row in extract.LandingStore(spark, f"{root}/landing", extract.LANDING_BUCKET).listing.rows().collect()]
    assert sorted((prefix[11:13], name) for prefix, name in keys) == [("00", "New name.csv"), ("03", "City 1.csv")]


def test_the_whole_chain_run_again_changes_nothing(spark):
    responses, root = read_table(spark, tables_dir("sf0.001"), "forecast_responses"), new_workspace(spark, "chain")
    once, twice = (normalized(extract.summarise_forecasts(spark, responses, root).collect()) for _ in range(2))
    assert once == twice and once
