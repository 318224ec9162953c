"""Jobs over the landing object store (``landing_files``: one row per object)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.functions.numbers import measure_ok, measure_value
from revcast.functions.timetext import SCHEDULE_SECONDS, epoch_seconds, from_epoch_seconds, next_schedule_seconds
from revcast.operators import batches
from revcast.schemas import MEASURES
from revcast.sources.landing import inventory, parse_csv_objects
from revcast.sources.tables import read_table

# Shared SQL building blocks over the ``landing_files`` view.
_BATCH_OBJECTS = """
  SELECT *, split_part(key, '/', 1) AS prefix FROM landing_files
  WHERE key <> '' AND contains(split_part(key, '/', 1), '@')
"""
_CSV_OBJECTS = f"""
  SELECT * FROM ({_BATCH_OBJECTS}) WHERE starts_with(key, prefix || '/') AND ends_with(lower(key), '.csv')
"""
_START_PATTERN = (
    r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,6}))?)?)?(Z|([+-])(\d{2}):(\d{2}))?"
)
_PARSED_BATCHES = rf"""
  SELECT bucket, prefix, batch_start FROM (
    SELECT bucket, prefix, g,
      try_strptime(g.y || '-' || g.mo || '-' || g.d || ' ' || coalesce(nullif(g.h, ''), '00') || ':'
                   || coalesce(nullif(g.mi, ''), '00') || ':' || coalesce(nullif(g.s, ''), '00') || '.'
                   || rpad(g.f, 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
        - to_minutes(CASE WHEN g.sg = '-' THEN -1 ELSE 1 END
                     * (coalesce(nullif(g.oh, ''), '0')::INT * 60 + coalesce(nullif(g.om, ''), '0')::INT))
        AS batch_start
    FROM (
      SELECT bucket, prefix,
        regexp_extract(regexp_replace(split_part(prefix, '@', 1), '^\s+|\s+$', '', 'g'), '^{_START_PATTERN}$',
                       ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z', 'sg', 'oh', 'om']) AS g,
        regexp_full_match(regexp_replace(split_part(prefix, '@', 1), '^\s+|\s+$', '', 'g'), '{_START_PATTERN}') AS ok
      FROM (SELECT DISTINCT bucket, prefix FROM ({_BATCH_OBJECTS})))
    WHERE ok AND coalesce(nullif(g.s, ''), '00')::INT <= 59
      AND coalesce(nullif(g.oh, ''), '0')::INT <= 23 AND coalesce(nullif(g.om, ''), '0')::INT <= 59)
  WHERE batch_start IS NOT NULL
"""
_COMMITTED = f"""
  SELECT p.bucket, p.prefix, p.batch_start, m.last_modified AS committed_at
  FROM ({_PARSED_BATCHES}) p JOIN landing_files m ON m.bucket = p.bucket AND m.key = p.prefix || '/.success'
"""
_LATEST = f"""
  SELECT bucket, prefix, batch_start FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY batch_start DESC, prefix ASC) AS rn FROM ({_COMMITTED}))
  WHERE rn = 1
"""
# Plain comma splitting: the reference SQL covers files without quoted fields.
_CSV_ROWS = r"""
  SELECT bucket, key, prefix, line_no::INT AS line_no,
    nullif(fields[list_position(hdr, 'city')], '') AS city,
    nullif(fields[list_position(hdr, 'time')], '') AS time,
    nullif(fields[list_position(hdr, 'temperature_2m')], '') AS temperature_2m,
    nullif(fields[list_position(hdr, 'relativehumidity_2m')], '') AS relativehumidity_2m,
    nullif(fields[list_position(hdr, 'weathercode')], '') AS weathercode
  FROM (
    SELECT bucket, key, prefix, hdr, string_split(line, ',') AS fields, line_no FROM (
      SELECT bucket, key, prefix, hdr, unnest(data) AS line, generate_subscripts(data, 1) AS line_no FROM (
        SELECT bucket, key, prefix, string_split(lines[1], ',') AS hdr, list_filter(lines[2:], lambda x: x <> '') AS data
        FROM (SELECT bucket, key, prefix, regexp_split_to_array(content, '\r?\n') AS lines FROM ({csv})))))
"""


def _csv_rows_sql(csv_objects_sql: str) -> str:
    return _CSV_ROWS.replace("{csv}", csv_objects_sql)


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


LANDING_INVENTORY_SQL = "SELECT bucket, key, size, last_modified FROM landing_files"


def landing_inventory(spark: SparkSession, tables_dir: str, prefix: str = "") -> DataFrame:
    """Objects of every bucket whose key starts with ``prefix``, markers included."""
    return inventory(_objects(spark, tables_dir), prefix)


BATCH_KEY_FILTER_SQL = f"SELECT bucket, key, prefix FROM ({_BATCH_OBJECTS})"


def batch_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose first path segment names a batch."""
    return batches.batch_objects(_objects(spark, tables_dir)).select("bucket", "key", "prefix")


CSV_KEY_FILTER_SQL = f"SELECT bucket, key, prefix FROM ({_CSV_OBJECTS})"


def csv_key_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files under each batch prefix, any depth, .csv in any case."""
    return batches.csv_objects(_objects(spark, tables_dir)).select("bucket", "key", "prefix")


DISTINCT_BATCHES_SQL = f"SELECT DISTINCT bucket, prefix FROM ({_BATCH_OBJECTS})"


def distinct_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (bucket, batch prefix)."""
    return batches.distinct_batches(_objects(spark, tables_dir))


BATCH_PREFIX_PARSE_SQL = _PARSED_BATCHES


def batch_prefix_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch prefixes whose start parses, with the start as a UTC instant."""
    return batches.parsed_batches(_objects(spark, tables_dir))


COMMITTED_BATCHES_SQL = f"SELECT bucket, prefix, batch_start FROM ({_COMMITTED})"


def committed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches with an exact ``<prefix>/.success`` marker in the same bucket."""
    return batches.committed_batches(_objects(spark, tables_dir))


LATEST_COMMITTED_BATCH_SQL = _LATEST


def latest_committed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket the newest committed batch; a bucket without one fails the job."""
    return batches.latest_committed(_objects(spark, tables_dir))


UNCOMMITTED_BATCHES_SQL = f"""
SELECT p.bucket, p.prefix, p.batch_start,
  count(*) FILTER (WHERE starts_with(o.key, o.prefix || '/') AND ends_with(lower(o.key), '.csv'))::BIGINT AS files,
  count(*)::BIGINT AS objects, max(o.last_modified) AS last_modified
FROM ({_PARSED_BATCHES}) p JOIN ({_BATCH_OBJECTS}) o ON o.bucket = p.bucket AND o.prefix = p.prefix
WHERE NOT EXISTS (SELECT 1 FROM landing_files m WHERE m.bucket = p.bucket AND m.key = p.prefix || '/.success')
GROUP BY p.bucket, p.prefix, p.batch_start
"""


def uncommitted_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches that landed objects but never committed."""
    objects = _objects(spark, tables_dir)
    open_batches = batches.uncommitted_batches(objects)
    objs = batches.batch_objects(objects).join(open_batches.select("bucket", "prefix"), ["bucket", "prefix"], "left_semi")
    is_csv = F.col("key").startswith(F.concat(F.col("prefix"), F.lit("/"))) & F.lower("key").endswith(".csv")
    counts = objs.groupBy("bucket", "prefix").agg(
        F.count_if(is_csv).alias("files"), F.count(F.lit(1)).alias("objects"), F.max("last_modified").alias("last_modified")
    )
    return open_batches.join(counts, ["bucket", "prefix"]).select(
        "bucket", "prefix", "batch_start", "files", "objects", "last_modified"
    )


MISSED_INTERVALS_SQL = f"""
WITH p AS ({_PARSED_BATCHES}),
r AS (SELECT bucket, min(batch_start) AS lo, max(batch_start) AS hi FROM p GROUP BY bucket),
s AS (SELECT bucket, unnest(generate_series(
        make_timestamp(((ceil((epoch(lo) - 900) / 10800) * 10800 + 900) * 1000000)::BIGINT), hi, INTERVAL 3 HOUR))
        AS interval_start FROM r)
SELECT bucket, interval_start FROM s
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.bucket = s.bucket AND p.batch_start = s.interval_start)
"""


def missed_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled 3-hour intervals, between a bucket's first and last batch, with no batch.

    The schedule is generated per bucket from its start range, so the rows
    made grow with the time span, not with the number of objects."""
    starts = batches.parsed_batches(_objects(spark, tables_dir)).select("bucket", "batch_start")
    span = starts.groupBy("bucket").agg(F.min("batch_start").alias("lo"), F.max("batch_start").alias("hi"))
    first, last = next_schedule_seconds(F.col("lo")), epoch_seconds(F.col("hi"))
    schedule = span.where(first <= last).select(
        "bucket", F.explode(F.sequence(first, last, F.lit(SCHEDULE_SECONDS).cast("bigint"))).alias("_s")
    ).select("bucket", from_epoch_seconds(F.col("_s")).alias("interval_start"))
    taken = starts.select("bucket", F.col("batch_start").alias("interval_start"))
    return schedule.join(taken, ["bucket", "interval_start"], "left_anti")


REWRITTEN_AFTER_COMMIT_SQL = f"""
SELECT f.bucket, f.key, f.prefix, c.committed_at, f.last_modified
FROM ({_CSV_OBJECTS}) f JOIN ({_COMMITTED}) c ON f.bucket = c.bucket AND f.prefix = c.prefix
WHERE f.last_modified > c.committed_at
"""


def rewritten_after_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV files of committed batches modified after the batch's marker."""
    objects = _objects(spark, tables_dir)
    committed = batches.committed_batches(objects, with_commit_time=True).select("bucket", "prefix", "committed_at")
    files = batches.csv_objects(objects).select("bucket", "key", "prefix", "last_modified")
    return files.join(committed, ["bucket", "prefix"]).where(F.col("last_modified") > F.col("committed_at")).select(
        "bucket", "key", "prefix", "committed_at", "last_modified"
    )


CSV_SCAN_BY_HEADER_SQL = f"""
SELECT bucket, key, line_no, city, time, temperature_2m, relativehumidity_2m, weathercode
FROM ({_csv_rows_sql(_CSV_OBJECTS)})
"""


def csv_scan_by_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch CSV file's data rows, bound by the file's own header, as text."""
    files = batches.csv_objects(_objects(spark, tables_dir))
    return parse_csv_objects(files)


KEY_CONSTRAINTS_SQL = f"""
SELECT bucket, key, line_no, city IS NULL AS null_city, time IS NULL AS null_time
FROM ({_csv_rows_sql(_CSV_OBJECTS)}) WHERE city IS NULL OR time IS NULL
"""


def key_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows with a NULL city or time, which would fail their batch's load."""
    rows = csv_scan_by_header(spark, tables_dir)
    return rows.where(F.col("city").isNull() | F.col("time").isNull()).select(
        "bucket", "key", "line_no", F.col("city").isNull().alias("null_city"), F.col("time").isNull().alias("null_time")
    )


def _measure_parts(c: str) -> tuple[str, str]:
    """DuckDB value and ok expressions for one measure column of the CSV rows."""
    s = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    special = rf"regexp_full_match(lower({s}), '[+-]?(nan|inf|infinity)')"
    shape = rf"(regexp_full_match({s}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OR {special})"
    v = f"(CASE WHEN {shape} THEN try_cast({s} AS FLOAT) END)"
    good = f"({v} IS NOT NULL AND ({special} OR isfinite({v})))"
    return f"(CASE WHEN {good} THEN {v} END)", f"({c} IS NULL OR {good})"


_T_VALUE, _T_OK = _measure_parts("temperature_2m")
_H_VALUE, _H_OK = _measure_parts("relativehumidity_2m")

EMPTY_TO_NULL_FLOAT_SQL = f"""
SELECT bucket, key, line_no,
  {_T_VALUE} AS temperature_2m, {_T_OK} AS temperature_ok,
  {_H_VALUE} AS relativehumidity_2m, {_H_OK} AS humidity_ok
FROM ({_csv_rows_sql(_CSV_OBJECTS)})
"""


def converted_measures(rows: DataFrame, keep=("bucket", "key", "line_no")) -> DataFrame:
    out = list(keep)
    for m, ok in zip(MEASURES, ("temperature_ok", "humidity_ok")):
        out += [measure_value(F.col(m)).alias(m), measure_ok(F.col(m)).alias(ok)]
    return rows.select(*out)


def empty_to_null_float(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure text of every landed row as nullable floats, with load-failing text flagged."""
    return converted_measures(csv_scan_by_header(spark, tables_dir))


UNION_BATCH_FILES_SQL = f"""
SELECT bucket, key, line_no, city, time, temperature_2m, relativehumidity_2m, weathercode
FROM ({_csv_rows_sql(f"SELECT f.* FROM ({_CSV_OBJECTS}) f JOIN ({_LATEST}) l ON f.bucket = l.bucket AND f.prefix = l.prefix")})
"""


def union_batch_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All CSV rows of each bucket's newest committed batch, aligned by header name."""
    objects = _objects(spark, tables_dir)
    rows = batches.batch_csv_rows(objects, batches.latest_committed(objects))
    return rows.drop("prefix")


LOAD_AUDIT_SQL = f"""
WITH l AS ({_LATEST}),
f AS (SELECT f.* FROM ({_CSV_OBJECTS}) f JOIN l ON f.bucket = l.bucket AND f.prefix = l.prefix),
r AS ({_csv_rows_sql("SELECT * FROM f")})
SELECT l.bucket, l.prefix,
  (SELECT count(*) FROM r WHERE r.bucket = l.bucket)::BIGINT AS rows,
  (SELECT count(*) FROM f WHERE f.bucket = l.bucket)::BIGINT AS files
FROM l
"""


def load_counts(chosen: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """The number of ``rows`` and ``files`` that each chosen batch submits; header-only files count."""
    batch = ["bucket", "prefix"]
    counted = chosen.select(*batch)
    for name, submitted in (("rows", rows), ("files", files)):
        counted = counted.join(submitted.groupBy(*batch).agg(F.count(F.lit(1)).alias(name)), batch, "left")
    return counted.fillna(0, ["rows", "files"])


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket, rows and files the load of its newest committed batch submits."""
    objects = _objects(spark, tables_dir)
    chosen = batches.latest_committed(objects, fail_without_commit=False)
    files = batches.csv_objects(objects).join(chosen.select("bucket", "prefix"), ["bucket", "prefix"], "left_semi")
    return load_counts(chosen, files, parse_csv_objects(files, keep=("bucket", "prefix")))


BATCH_VALIDATION_REPORT_SQL = f"""
WITH p AS ({_PARSED_BATCHES}),
f AS (SELECT bucket, prefix, count(*) AS files FROM ({_CSV_OBJECTS}) GROUP BY ALL),
r AS ({_csv_rows_sql(_CSV_OBJECTS)}),
v AS (
  SELECT bucket, prefix, count(*) AS rows,
    count(*) FILTER (WHERE city IS NULL OR time IS NULL) AS key_violations,
    count(*) FILTER (WHERE NOT {_T_OK} OR NOT {_H_OK}) AS number_violations
  FROM r GROUP BY ALL)
SELECT p.bucket, p.prefix,
  EXISTS (SELECT 1 FROM landing_files m WHERE m.bucket = p.bucket AND m.key = p.prefix || '/.success') AS committed,
  coalesce(f.files, 0)::BIGINT AS files, coalesce(v.rows, 0)::BIGINT AS rows,
  coalesce(v.key_violations, 0)::BIGINT AS key_violations, coalesce(v.number_violations, 0)::BIGINT AS number_violations,
  coalesce(v.key_violations, 0) = 0 AND coalesce(v.number_violations, 0) = 0 AS loadable
FROM p LEFT JOIN f ON f.bucket = p.bucket AND f.prefix = p.prefix
LEFT JOIN v ON v.bucket = p.bucket AND v.prefix = p.prefix
"""


def batch_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed batch: commit state, files, rows and the violations that would fail its load."""
    objects = _objects(spark, tables_dir)
    parsed = batches.parsed_batches(objects)
    markers = batches.commit_markers(objects).select("bucket", "prefix", F.lit(True).alias("_committed"))
    files = batches.csv_objects(objects)
    file_counts = files.groupBy("bucket", "prefix").agg(F.count(F.lit(1)).alias("files"))
    rows = parse_csv_objects(files, keep=("bucket", "prefix"))
    bad_number = ~(measure_ok(F.col("temperature_2m")) & measure_ok(F.col("relativehumidity_2m")))
    row_counts = rows.groupBy("bucket", "prefix").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("city").isNull() | F.col("time").isNull()).alias("key_violations"),
        F.count_if(bad_number).alias("number_violations"),
    )
    report = parsed.join(markers, ["bucket", "prefix"], "left").join(file_counts, ["bucket", "prefix"], "left").join(
        row_counts, ["bucket", "prefix"], "left"
    )
    zero = F.lit(0).cast("bigint")
    return report.select(
        "bucket", "prefix",
        F.coalesce("_committed", F.lit(False)).alias("committed"),
        F.coalesce("files", zero).alias("files"),
        F.coalesce("rows", zero).alias("rows"),
        F.coalesce("key_violations", zero).alias("key_violations"),
        F.coalesce("number_violations", zero).alias("number_violations"),
        ((F.coalesce("key_violations", zero) == 0) & (F.coalesce("number_violations", zero) == 0)).alias("loadable"),
    )
