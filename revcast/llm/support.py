"""What several operators share: written intermediate tables, size-checked
joins and bounded memos of per-word results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.sources.tables import new_workspace

#: A side of a join is broadcast only below this many (short) rows.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: later steps
    start from the files, also when an executor is lost."""
    path = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_small(large: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join with a table of short rows that is usually small: broadcast when a
    count shows that it is, else an ordinary shuffled join."""
    if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        small = F.broadcast(small)
    return large.join(small, on, how)


#: Stands for a null id while rows are in pandas, where a null would turn ids into floats.
NO_ID = -(1 << 63)


def with_plain_ids(rows: DataFrame, key: str = "doc_id", text: str = "text", *others: str) -> DataFrame:
    """The key and the text without nulls: NO_ID and the empty text stand for them."""
    return rows.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_ID)).alias(key), F.coalesce(text, F.lit("")).alias(text), *others)


def with_null_ids(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    return rows.withColumn(key, F.when(F.col(key) != NO_ID, F.col(key)))


def in_chunks(batches, longest: int = 1 << 21):
    """(ids, texts) of about ``longest`` characters, from batches of doc_id and text."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"].tolist(), strict=True):
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= longest:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


class Memo(dict):
    """Remembers ``compute(key)`` for the first ``limit`` short keys; others are
    computed each time.  Frequent words come early, so most lookups hit, and a
    worker's memory stays bounded however many distinct words it meets."""

    def __init__(self, compute, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(self) < self.limit and len(key) <= self.longest:
            self[key] = value
        return value
