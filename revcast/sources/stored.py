"""Stored tables that change in one step.

A table is a folder: ``data`` holds the Parquet files of every write, and
``manifests`` one small numbered file for each state of the table, which names
the writes that each partition consists of.  A writer adds its files first, checks
them against the table's rules, and then adds the next manifest.  A job that stops
earlier leaves the table as it was; readers see the old state or the new one,
and a DataFrame taken from a table keeps showing the state it was taken from.

The manifest declares the columns, which of them may not be null, and the key.
It can also carry progress marks, which move together with the rows.
One job writes to a table at a time; files are never deleted.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revcast.sources.files import SharedFiles

PART, WRITE = "_part", "_write"


class LoadRejected(ValueError):
    """Rows that break a table's rules; the table stays as it was."""


class StoredTable:
    """A table with declared rules, partitioned by a text that depends on each row's key.

    ``part_of`` gives the partition of every row of a DataFrame.  ``schema`` says which
    columns may be null; rows are unique by ``key`` if one is given."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part_of: Callable[[DataFrame], Column], key: tuple[str, ...] = ()):
        self.spark, self.path, self.schema, self.part_of, self.key = spark, path.rstrip("/"), schema, part_of, key
        self.manifests = SharedFiles(spark, f"{self.path}/manifests")

    def _state(self) -> dict | None:
        numbers = [int(name.removesuffix(".json")) for name in self.manifests.names() if name[0].isdigit()]
        return json.loads(self.manifests.read(f"{max(numbers):012}.json")) if numbers else None

    def _switch(self, before: dict | None, parts: dict[str, list[str]], marks: dict | None) -> None:
        number = before["number"] + 1 if before else 0
        state = {
            "number": number,
            "schema": self.schema.jsonValue(),
            "key": list(self.key),
            "marks": (before["marks"] if before else {}) | (marks or {}),
            "parts": parts,
        }
        self.manifests.add(f"{number:012}.json", json.dumps(state))

    def exists(self) -> bool:
        return self._state() is not None

    def create_if_absent(self, rows: Callable[[], DataFrame] | None = None) -> bool:
        """Create the table, with ``rows()`` in it if given, in one step.  An existing
        table stays untouched, but must have been declared alike."""
        state = self._state()
        if state:
            if (state["schema"], state["key"]) != (self.schema.jsonValue(), list(self.key)):
                raise ValueError(f"the table at {self.path} has other columns or another key")
            return False
        self._switch(None, self._written(rows()) if rows else {}, None)
        return True

    def marks(self) -> dict:
        return self._state()["marks"]

    def declared(self) -> DataFrame:
        """The columns with their types and rules, as the stored table declares them."""
        state = self._state()
        fields = T.StructType.fromJson(state["schema"]).fields
        rows = [(f.name, f.dataType.simpleString(), f.nullable, f.name in state["key"]) for f in fields]
        return self.spark.createDataFrame(rows, "column string, type string, nullable boolean, in_key boolean")

    def parts_in(self, rows: DataFrame) -> list[str]:
        """The partitions that ``rows`` belong to."""
        return sorted(row[0] for row in rows.select(self._part(rows)).distinct().collect())

    def _part(self, rows: DataFrame) -> Column:
        return F.concat(F.lit("p"), F.coalesce(self.part_of(rows), F.lit(""))).alias(PART)

    def rows(self, parts: list[str] | None = None) -> DataFrame:
        """The table's rows, or those of the partitions ``parts`` only."""
        return self._read(self._state()["parts"], parts)

    def _read(self, current: dict[str, list[str]], parts: list[str] | None = None) -> DataFrame:
        by_write = defaultdict(list)
        for part in current if parts is None else set(parts) & set(current):
            for write in current[part]:
                by_write[write].append(part)
        if not by_write:
            return self.spark.createDataFrame([], T.StructType([T.StructField(f.name, f.dataType) for f in self.schema]))
        stored = T.StructType([*self.schema.fields, T.StructField(WRITE, T.StringType()), T.StructField(PART, T.StringType())])
        found = self.spark.read.schema(stored).option("basePath", f"{self.path}/data")
        found = found.parquet(*[f"{self.path}/data/{WRITE}={write}" for write in sorted(by_write)])
        wanted = F.lit(False)
        for write, of_write in sorted(by_write.items()):
            wanted = wanted | ((F.col(WRITE) == write) & F.col(PART).isin(sorted(of_write)))
        return found.where(wanted).select(*self.schema.fieldNames())

    def _written(self, rows: DataFrame, in_ranges: bool = False) -> dict[str, list[str]]:
        """Write ``rows``, check them, and return the partitions they form.

        A task takes a range of rows, so that large partitions are split and small ones share a task.
        Rows that come ``in_ranges`` stay in the tasks they are in."""
        write = uuid.uuid4().hex
        folder = f"{self.path}/data/{WRITE}={write}"
        order = self.key or self.schema.fieldNames()[:2]
        rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema], self._part(rows))
        (rows if in_ranges else rows.repartitionByRange(PART, *order)).write.partitionBy(PART).parquet(folder)
        names = SharedFiles(self.spark, folder).names()
        parts = {unquote(name.removeprefix(f"{PART}=")): [write] for name in names if name.startswith(f"{PART}=")}
        self._check(self._read(parts))
        return parts

    def _check(self, rows: DataFrame) -> None:
        required = [f.name for f in self.schema if not f.nullable]
        missing = F.lit(False)
        for name in required:
            missing = missing | F.col(name).isNull()
        if required and not rows.where(missing).isEmpty():
            raise LoadRejected(f"rows for {self.path} without {' or '.join(required)}")
        # Hashes are quicker to compare than keys; these need a look only if two hashes agree.
        hashes = rows.select(F.xxhash64(*self.key).alias("hash")).repartition("hash").groupBy("hash") if self.key else None
        if self.key and not hashes.count().where("count > 1").isEmpty() and not rows.groupBy(*self.key).count().where("count > 1").isEmpty():
            raise LoadRejected(f"rows for {self.path} with a repeated {', '.join(self.key)}")

    def replace(self, rows: DataFrame, parts: list[str] | None = None, marks: dict | None = None, in_ranges: bool = False) -> None:
        """Put ``rows`` in place of the partitions ``parts`` (all, if None); those without
        rows become empty.  ``marks`` are remembered in the same step.  ``in_ranges`` says that each
        task already holds a range of the rows, in the order of the partitions."""
        state = self._state()
        written = self._written(rows, in_ranges)
        kept = {} if parts is None else {part: writes for part, writes in state["parts"].items() if part not in set(parts)}
        if both := set(kept) & set(written):
            raise ValueError(f"rows for partitions that aren't replaced: {sorted(both)[:3]}")
        self._switch(state, kept | written, marks)

    def append(self, rows: DataFrame, marks: dict | None = None) -> tuple[DataFrame, list[str]]:
        """Add ``rows``; returns them as stored, and their partitions.  A key is checked among them only."""
        state = self._state()
        written = self._written(rows)
        self._switch(state, state["parts"] | {part: state["parts"].get(part, []) + writes for part, writes in written.items()}, marks)
        return self._read(written), sorted(written)
