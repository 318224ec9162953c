"""Input tables, stored tables and the shared work folder.

Input tables are Parquet, one per name, under a folder the caller passes.
Tables that jobs write live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never on a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revcast.sources.files import SharedFiles


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's Parquet files read as a stream: every file of the folder
    named ``<name>.parquet`` or ``<name>.parquet/*``."""
    base = tables_dir.rstrip("/")
    schema = read_table(spark, tables_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{base}/{name}.parquet"
    if SharedFiles(spark, path).is_folder():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/revcast/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_folder(spark)}/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: the rows are written to the shared folder so a lost
    executor never forces the whole upstream plan to run again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Rebuild a table in full.

    The rows go to a new folder under ``root``; then the catalog entry ``name``
    is pointed at it in one metadata step, so readers of ``spark.table(name)``
    see the old or the new rows, never a half-written table.
    """
    path = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    return spark.table(name)
