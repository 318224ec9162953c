"""Load jobs: landed batches into the staging table, then the models.

Each job starts from a staging table seeded with ``staging_snapshot`` in a
fresh folder under the shared folder, and returns the stored table read
back.  Only the days that receive rows are rewritten."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from revcast.operators import batches
from revcast.operators.loading import prepared_load
from revcast.plans.landing import _COMMITTED, _CSV_OBJECTS, _H_VALUE, _LATEST, _T_VALUE, _csv_rows_sql, load_counts
from revcast.plans.staging import rebuild_models_from
from revcast.plans.staging_store import staging_table, upsert_into
from revcast.sources.landing import parse_csv_objects
from revcast.sources.tables import cut_lineage, new_workspace, read_table


def load_chosen_batches(spark: SparkSession, root: str, objects: DataFrame, chosen: DataFrame, stored: DataFrame,
                        order: tuple[str, ...]) -> DataFrame:
    """Create staging under ``root`` if absent, with the rows of ``stored`` in it, load the CSV
    rows of the ``chosen`` batches in ``order``, and rebuild both models, whose names stay the
    same for one ``root``.  The load report gets a row for each batch once its rows are stored.
    Returns staging read back."""
    table = staging_table(spark, f"{root}/staging")
    table.create_if_absent(lambda: stored)
    chosen = cut_lineage(chosen)
    files = batches.csv_objects(objects).join(chosen.select("bucket", "prefix"), ["bucket", "prefix"], "left_semi")
    rows = parse_csv_objects(files, keep=("bucket", "key", "prefix"))
    extra = [c for c in order if c not in rows.columns]
    if extra:
        rows = rows.join(chosen.select("bucket", "prefix", *extra), ["bucket", "prefix"])
    with prepared_load(rows, order, keep=("bucket", "prefix")) as (typed, winners):
        upsert_into(table, winners)
        counts = load_counts(chosen, files, typed)
        counts.write.mode("append").parquet(f"{root}/load_report")
    rebuild_models_from(spark, table.rows(), f"{root}/models", prefix=f"store_{hashlib.sha256(root.encode()).hexdigest()[:12]}_")
    return table.rows()


_LOADED = """
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY time, city ORDER BY {order}) AS rn FROM ({rows})) WHERE rn = 1)
SELECT time, temperature_2m, relativehumidity_2m, city FROM staging_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.time = s.time AND w.city = s.city)
UNION ALL
SELECT time, temperature_2m, relativehumidity_2m, city FROM w
"""


def _typed_sql(files_sql: str, extra: str = "") -> str:
    return f"""
  SELECT r.bucket, r.prefix, r.key, r.line_no, r.time, r.city{extra},
    {_T_VALUE} AS temperature_2m, {_H_VALUE} AS relativehumidity_2m
  FROM ({_csv_rows_sql(files_sql)}) r"""


INGEST_LATEST_BATCH_SQL = _LOADED.replace("{order}", "bucket DESC, key DESC, line_no DESC").replace(
    "{rows}",
    _typed_sql(f"SELECT f.* FROM ({_CSV_OBJECTS}) f JOIN ({_LATEST}) l ON f.bucket = l.bucket AND f.prefix = l.prefix"),
)


def ingest_latest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each bucket's newest committed batch into staging, then rebuild the models."""
    objects = read_table(spark, tables_dir, "landing_files")
    chosen = batches.latest_committed(objects)
    root = new_workspace(spark, "ingest_latest_batch")
    stored = read_table(spark, tables_dir, "staging_snapshot")
    return load_chosen_batches(spark, root, objects, chosen, stored, ("bucket", "key", "line_no"))


COMMIT_ORDER = ("committed_at", "bucket", "prefix", "key", "line_no")

BACKFILL_COMMITTED_BATCHES_SQL = _LOADED.replace(
    "{order}", "committed_at DESC, bucket DESC, prefix DESC, key DESC, line_no DESC"
).replace(
    "{rows}",
    f"""SELECT t.*, c.committed_at FROM ({_typed_sql(f"SELECT f.* FROM ({_CSV_OBJECTS}) f")}) t
        JOIN ({_COMMITTED}) c ON t.bucket = c.bucket AND t.prefix = c.prefix""",
)


def backfill_committed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every committed batch of every bucket, in commit order, in one run."""
    objects = read_table(spark, tables_dir, "landing_files")
    chosen = batches.committed_batches(objects, with_commit_time=True)
    root = new_workspace(spark, "backfill_committed_batches")
    stored = read_table(spark, tables_dir, "staging_snapshot")
    return load_chosen_batches(spark, root, objects, chosen, stored, COMMIT_ORDER)
