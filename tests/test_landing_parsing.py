"""CSV objects bind by header name; batch keys and starts parse as stated."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from revcast.functions.batch_keys import with_batch_start
from revcast.functions.numbers import measure_ok, measure_value
from revcast.schemas import OBJECTS
from revcast.sources.landing import parse_csv_objects


def _objects(spark, rows):
    return spark.createDataFrame([("b", k, dt.datetime(2026, 3, 1), len(c), c) for k, c in rows], OBJECTS)


def test_columns_bind_by_header_name(spark):
    objs = _objects(spark, [
        # reordered columns, a missing humidity column and an extra column
        ("p@q/a.csv", "time,model,city,temperature_2m,weathercode\r\n2026-03-01T00:00,x,A,1.5,3\r\n"),
        # a quoted city holding a comma and a doubled quote, a short last row, a blank line
        ("p@q/b.csv", 'city,time,temperature_2m,relativehumidity_2m,weathercode\n"B, ""x""",2026-03-01T01:00,,70,1\n\nC,2026-03-01T02:00\n'),
        ("p@q/c.csv", "city,time,temperature_2m,relativehumidity_2m,weathercode\r\n"),
    ])
    got = {(r.key, r.line_no): r for r in parse_csv_objects(objs).collect()}
    assert len(got) == 3
    a = got[("p@q/a.csv", 1)]
    assert (a.city, a.time, a.temperature_2m, a.relativehumidity_2m, a.weathercode) == ("A", "2026-03-01T00:00", "1.5", None, "3")
    b = got[("p@q/b.csv", 1)]
    assert (b.city, b.temperature_2m, b.relativehumidity_2m) == ('B, "x"', None, "70")
    c = got[("p@q/b.csv", 2)]
    assert (c.city, c.time, c.temperature_2m) == ("C", "2026-03-01T02:00", None)


def test_measure_text(spark):
    texts = ["12.5", " 7 ", "-3e2", "nan", "-Infinity", "", None, "abc", "n/a", "--", " ", "1.5f", "1d", "1e50", "1_0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.v, r.ok) for r in df.select("t", measure_value(F.col("t")).alias("v"), measure_ok(F.col("t")).alias("ok")).collect()}
    assert got["12.5"] == (12.5, True) and got[" 7 "] == (7.0, True) and got["-3e2"] == (-300.0, True)
    assert got["nan"][1] and got["-Infinity"] == (float("-inf"), True)
    assert got[""] == (None, True) and got[None] == (None, True)
    for bad in ("abc", "n/a", "--", " ", "1.5f", "1d", "1e50", "1_0"):
        assert got[bad] == (None, False), bad


def test_batch_start_parses_offsets_and_skips_junk(spark):
    prefixes = [
        "2026-03-01T00:15:00+00:00@2026-03-01T03:15:00+00:00",
        "2026-03-01 02:15:00+02:00@2026-03-01 05:15:00+02:00",
        "2026-03-29T02:30:00@x",
        "tmp@scratch",
        "2026@x",
        "2026-13-01T00:00:00+00:00@y",
    ]
    df = with_batch_start(spark.createDataFrame([(p,) for p in prefixes], "prefix string"))
    got = {r.prefix: r.batch_start for r in df.collect()}
    assert got[prefixes[0]] == dt.datetime(2026, 3, 1, 0, 15)
    assert got[prefixes[1]] == dt.datetime(2026, 3, 1, 0, 15)
    assert got[prefixes[2]] == dt.datetime(2026, 3, 29, 2, 30)
    assert got["tmp@scratch"] is None and got["2026@x"] is None and got[prefixes[5]] is None
