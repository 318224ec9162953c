"""The landing object store and the CSV objects in it.

An object store is a DataFrame ``bucket, key, last_modified, size, content``
(one row per object, ``content`` its text).  It can come from a table that
mirrors the store, or from a folder tree read by ``read_object_folders``.

CSV objects are parsed on the executors with ``from_csv``: the header line is
parsed once per object, each data line once, and values are bound to columns
by the object's own header names, so reordered, missing and extra columns are
all handled without a per-layout scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.schemas import CSV_COLUMNS, OBJECTS
from revcast.sources.files import SharedFiles, open_address
from revcast.sources.tables import cut_lineage

# A comma outside double quotes: followed by an even number of quotes.
_FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _unquoted(field: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array of text.

    Built from ``split`` and ``transform``, a small expression: Catalyst may
    copy it into every filter pushed below it without growing the generated
    code much."""
    return F.transform(F.split(line, _FIELD_SEPARATOR), _unquoted)


def object_lines(content: Column) -> Column:
    """Lines of an object's text; CRLF and LF both end a line."""
    return F.split(content, r"\r?\n")


def parse_csv_objects(objects: DataFrame, columns=CSV_COLUMNS, keep=("bucket", "key")) -> DataFrame:
    """One row per data line of every object in ``objects``.

    The first line is the header; later non-empty lines are data rows numbered
    ``line_no`` from 1.  Each value binds to the column its header names; a
    column absent from the header, or missing from a short row, is NULL; extra
    columns are ignored; empty fields are NULL; other text is kept as is.

    """
    keep = list(keep)
    lines = object_lines(F.col("content"))
    data_lines = F.filter(F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0))), lambda x: x != "")
    # Lines are split before the explode, so each row's fields arrive as the
    # generator's output: an attribute later projections and filters share.
    staged = objects.select(
        *keep, csv_fields(F.element_at(lines, 1)).alias("_hdr"), F.transform(data_lines, csv_fields).alias("_rows")
    )
    staged = staged.select(*keep, F.array(*[F.array_position("_hdr", c) for c in columns]).alias("_pos"), "_rows")
    fields = staged.select(*keep, "_pos", F.posexplode("_rows").alias("_i", "_f"))
    values = []
    for n, c in enumerate(columns):
        pos = F.col("_pos")[n]
        v = F.when(pos > 0, F.try_element_at(F.col("_f"), pos.cast("int")))
        values.append(F.nullif(v, F.lit("")).alias(c))
    return fields.select(*keep, (F.col("_i") + 1).cast("int").alias("line_no"), *values)


#: Characters of object text that a task holds at once while it reads objects.
READ_CHARACTERS = 1 << 23


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """bucket, key, path (below ``root``), last_modified and size of every file under ``root``.

    Each top-level folder is a bucket.  Its folders are listed in parallel, through
    ``pyarrow.fs``, which sees the empty markers that Spark's file sources skip."""
    files = SharedFiles(spark, root)
    address = files.uri()
    listed = "bucket string, key string, path string, last_modified timestamp_ntz, size long, is_folder boolean"

    def listing(recursive: bool):
        def list_below(batches):
            import pandas as pd
            import pyarrow.fs as pafs

            fs, base = open_address(address)
            for batch in batches:
                for bucket, path in zip(batch["bucket"], batch["path"], strict=True):
                    found = fs.get_file_info(pafs.FileSelector(f"{base}/{path}", recursive=recursive))
                    rows = [(bucket, i.path[len(base) + 1 :], i.mtime, i.size or 0, i.type == pafs.FileType.Directory) for i in found]
                    frame = pd.DataFrame(rows, columns=["bucket", "path", "last_modified", "size", "is_folder"])
                    frame["last_modified"] = pd.to_datetime(frame["last_modified"], utc=True).dt.tz_localize(None)
                    frame["key"] = frame["path"].str.slice(len(bucket) + 1).astype(object)
                    yield frame

        return list_below

    buckets = [(name, name) for name in files.names(folders_only=True)]
    top = cut_lineage(spark.createDataFrame(buckets, "bucket string, path string").mapInPandas(listing(recursive=False), listed))
    below = top.where("is_folder").select("bucket", "path").repartition("path").mapInPandas(listing(recursive=True), listed)
    return top.unionByName(below).where("not is_folder").drop("is_folder")


def with_contents(listed: DataFrame, root: str) -> DataFrame:
    """The listed objects (with their ``path`` below ``root``) and their text."""
    address = SharedFiles(listed.sparkSession, root).uri()

    def read(batches):
        fs, base = open_address(address)
        for batch in batches:
            start, texts, held = 0, [], 0
            for path in batch["path"]:
                with fs.open_input_stream(f"{base}/{path}") as file:
                    texts.append(file.read().decode("utf-8"))
                held += len(texts[-1])
                if held > READ_CHARACTERS:
                    yield batch.iloc[start : start + len(texts)].drop(columns="path").assign(content=texts)
                    start, texts, held = start + len(texts), [], 0
            yield batch.iloc[start:].drop(columns="path").assign(content=texts)

    columns = ["bucket", "key", "path", "last_modified", "size"]
    return listed.select(*columns).repartition("path").mapInPandas(read, OBJECTS)


def read_object_folders(spark: SparkSession, root: str) -> DataFrame:
    """A folder tree as an object store: each top-level folder is a bucket, and
    each file below it an object whose key is its path there."""
    return with_contents(list_objects(spark, root), root)


def inventory(objects: DataFrame, prefix: str = "") -> DataFrame:
    """Objects whose key starts with ``prefix`` (everything when empty), markers included."""
    listed = objects.select("bucket", "key", "size", "last_modified")
    return listed.where(F.col("key").startswith(prefix)) if prefix else listed
