"""Cases that the input tables lack.  All bodies and names are made up for the tests."""

import json

from pyspark.sql import functions as F
from revcast.operators.ordering import number_rows
from revcast.operators.quality import location_flags
from revcast.operators.serve import city_choices


def test_positions_are_gapless_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(0, 50_000, 1, 16).select(F.pmod(F.xxhash64("id"), F.lit(9_973)).alias("a"), "id")
        found = number_rows(rows, [F.col("a"), F.col("id")]).orderBy("row_no").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [r.row_no for r in found] == list(range(1, 50_001))
    assert [(r.a, r.id) for r in found] == sorted((r.a, r.id) for r in found)


def test_names_clash_after_full_case_folding(spark):
    names = ["GROẞ", "gross", "ılgaz", "ilgaz", " Porto ", "PORTO"]
    rows = [(i, name, float(i), 1.0) for i, name in enumerate(names)]
    flags = location_flags(spark.createDataFrame(rows, "location_id long, city string, latitude double, longitude double"))
    assert {r.location_id for r in flags.collect() if r.name_clash} == {0, 1, 4, 5}


def test_cities_of_a_whole_table_are_numbered_alike(spark):
    rows = spark.createDataFrame([(c,) for c in ["Rome", "oslo", None, "Århus", "Rome", "", "Bonn"]], "city string")
    found = [city_choices(rows, bounded).orderBy("position").collect() for bounded in (True, False)]
    assert found[0] == found[1] and [r.city for r in found[1]] == ["", "Bonn", "Rome", "oslo", "Århus"]
