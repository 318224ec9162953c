"""Writing objects to a landing store laid out as folders: ``<root>/<key>``.

Batch CSV files and commit markers have fixed keys (``<prefix>/<city>.csv``,
``<prefix>/.success``), which Spark's partitioned writers cannot produce.
The text of each object is built JVM-side; then the task holding it writes
it through ``pyarrow.fs``.  A task retry rewrites the same key with the same bytes, so
writes are idempotent.  Nothing here deletes a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.schemas import CSV_COLUMNS
from revcast.sources.files import SharedFiles, open_address


def _write_bytes(fs, path: str, data: bytes) -> None:
    parent = path.rsplit("/", 1)[0]
    fs.create_dir(parent, recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(data)


def csv_field(value) -> Column:
    """One CSV field: NULL is empty; text holding a comma, quote or line
    break is quoted with its quotes doubled; numbers use Spark's text form."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    needs_quotes = text.rlike('[",\r\n]')
    return F.when(needs_quotes, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def csv_objects_text(rows: DataFrame, group_keys: tuple[str, ...], order: str = "line_no", columns=CSV_COLUMNS) -> DataFrame:
    """One row per object: the group keys, ``key``, the row count and the
    object's text (header, then one CRLF-ended line per row in ``order``).

    The text is built JVM-side; a group is one station's rows of one
    interval, a bounded handful, so collecting its lines is safe."""
    line = F.concat_ws(",", *[csv_field(F.col(c)) for c in columns])
    lines = rows.select(*group_keys, "key", F.struct(F.col(order).alias("o"), line.alias("l")).alias("_line"))
    grouped = lines.groupBy(*group_keys, "key").agg(F.array_sort(F.collect_list("_line")).alias("_lines"))
    body = F.concat_ws("\r\n", F.transform(F.col("_lines"), lambda x: x["l"]))
    header = ",".join(columns)
    return grouped.select(
        *group_keys, "key", F.size("_lines").cast("bigint").alias("rows"),
        F.concat(F.lit(header + "\r\n"), body, F.lit("\r\n")).alias("content"),
    ).withColumn("size", F.octet_length("content").cast("long"))


def write_csv_objects(rows: DataFrame, root: str, group_keys: tuple[str, ...], order: str = "line_no", station: str = "location_id") -> DataFrame:
    """Write one CSV object per group of ``rows`` at ``<root>/<key>``.

    ``rows`` carries a ``key`` column (equal within a group) and the landed
    columns.  Where several groups share a key, that of the greatest ``station``
    is written.  Returns one row per group: the group keys, ``key``, the
    number of data rows, the size in bytes and whether it was ``written``."""
    shared = rows.groupBy("key").agg(F.min(station).alias("_first"), F.max(station).alias("_kept")).where("_first != _kept")
    texts = csv_objects_text(rows, group_keys, order).join(shared.select("key", "_kept"), "key", "left")
    texts = texts.withColumn("written", F.coalesce(F.col("_kept") == F.col(station), F.lit(True))).drop("_kept")
    out_schema = T.StructType([f for f in texts.schema.fields if f.name != "content"])
    address = SharedFiles(rows.sparkSession, root).uri()

    def write_part(batches):
        fs, base = open_address(address)
        for pdf in batches:
            for key, content, written in zip(pdf["key"], pdf["content"], pdf["written"]):
                if written:
                    _write_bytes(fs, f"{base}/{key}", content.encode("utf-8"))
            yield pdf.drop(columns=["content"])

    return texts.mapInPandas(write_part, out_schema)


def write_empty_objects(keys: DataFrame, root: str) -> DataFrame:
    """Create an empty object at ``<root>/<key>`` for every row's ``key``; returns the keys."""
    address = SharedFiles(keys.sparkSession, root).uri()

    def write_part(batches):
        fs, base = open_address(address)
        for pdf in batches:
            for key in pdf["key"]:
                _write_bytes(fs, f"{base}/{key}", b"")
            yield pdf[["key"]]

    return keys.select("key").mapInPandas(write_part, "key string")
