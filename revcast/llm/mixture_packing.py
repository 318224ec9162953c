"""Packing documents into full sequences with a fixed mixture of sources.

Each source is a queue of tokens.  Its target is its share of all tokens, so all
queues end together and every document is used.  A source earns its share of
each window and gives it in one run; what it has earned but not yet given (its
deficit) is carried into the next window, until it makes up the shortest run allowed.

The output is made in segments of many windows, one task each.  How far every queue
has been used at a segment's start follows from the totals alone, so deficits carry
over between tasks without any task waiting for another.  Sequences are numbered by their
place in the whole output, and may begin in one segment and end in the next.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.support import join_small, stored, with_null_ids, with_plain_ids
from revcast.llm.vocabulary import PACKED, byte_bpe, pack

#: Tokens in one stored stretch of a queue, about.
STRETCH = 65_536


class Mixture:
    """How far each queue is used after so many tokens of output."""

    def __init__(self, totals: dict[str, int], length: int, windows: int):
        self.totals, self.total = totals, sum(totals.values())
        self.length, self.segment = length, length * windows

    def used(self, source: str, segment: int) -> int:
        """Tokens of ``source`` in all segments before this one."""
        return self.totals[source] * min(segment * self.segment, self.total) // self.total

    def begins(self, segment: int) -> int:
        """Tokens of all sources in all segments before this one."""
        return sum(self.used(source, segment) for source in self.totals)

    def cuts(self, source: str, start: int, end: int) -> list[tuple[int, int, int]]:
        """(segment, from, to) for the queue positions from ``start`` to ``end``."""
        segment = max(0, start * self.total // (self.totals[source] * self.segment) - 1)
        while self.used(source, segment + 1) <= start:
            segment += 1
        found = []
        while start < end:
            to = min(end, self.used(source, segment + 1))
            if to > start:
                found.append((segment, start, to))
                start = to
            segment += 1
        return found


def scheduled(counts: np.ndarray, length: int, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of one segment in order: source number, start in its queue, length.

    A source's run is its share of a window, and due when the source has earned all of it."""
    quanta = np.maximum(shortest, -(-counts * length // max(1, counts.sum())))
    runs = -(-counts // quanta)
    source = np.repeat(np.arange(len(counts)), runs)
    first = (np.arange(len(source)) - np.repeat(np.cumsum(runs) - runs, runs)) * quanta[source]
    end = np.minimum(first + quanta[source], counts[source])
    order = np.lexsort((source, end / counts[source]))
    return source[order], first[order], (end - first)[order]


def sequences_within(begin: int, end: int, total: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Number and start of every sequence with tokens between two places of the output.  What is left
    after the last full sequence is cut into powers of two, which need no padding."""
    full = total // length
    starts = [n * length for n in range(begin // length, min(full, -(-end // length)))]
    numbers = [start // length for start in starts]
    at, number = full * length, full
    while at < total:
        size = 1 << ((total - at).bit_length() - 1)
        if at < end and at + size > begin:
            starts.append(at)
            numbers.append(number)
        at, number = at + size, number + 1
    return np.array(numbers, np.int64), np.array(starts, np.int64)


def pack_documents(documents: DataFrame, vocabulary: str, length: int = 1024, shortest: int = 32, windows: int = 512, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``vocabulary``: path of a byte-level BPE file that every worker can read.
    ``end_id`` follows each document.  Every sequence holds each source's share of all tokens, but
    for single runs carried over; sources with less than ``shortest`` tokens a sequence give that many
    at a time.  All sequences are full but the last few, whose lengths are powers of two: nothing is padded.

    Returns one row for each piece: doc_id, source, start (the document's tokens
    before it), length, doc_tokens, sequence_id, offset (tokens before it in its
    sequence) and ids (little-endian unsigned 32-bit integers).  A null text
    counts as empty and gives its end id alone; null sources form one queue;
    repeated rows are packed as often as they occur, and rows without doc_id like others;
    other columns are ignored.  An empty table gives no rows.
    """

    def queue_up(batches):
        """Encode documents into stretches of each source's queue."""
        bpe, part, last = byte_bpe(vocabulary), TaskContext.get().partitionId(), pack([end_id])
        placed: dict[str, int] = defaultdict(int)
        waiting: dict[str, list] = defaultdict(list)
        sizes: dict[str, int] = defaultdict(int)

        def stretch(source):
            rows, n = waiting.pop(source), sizes.pop(source)
            placed[source] += n
            return {
                "source": source, "part": part, "first": placed[source] - n, "n": n,
                "doc_ids": [r[0] for r in rows], "lengths": [len(r[1]) // PACKED.itemsize for r in rows], "ids": b"".join(r[1] for r in rows),
            }

        for batch in batches:
            ready = []
            for doc_id, source, text in zip(batch["doc_id"], batch["source"], batch["text"], strict=True):
                ids = bpe.encode(text) + last
                waiting[source].append((doc_id, ids))
                sizes[source] += len(ids) // PACKED.itemsize
                if sizes[source] >= STRETCH:
                    ready.append(stretch(source))
            if len(waiting) > 1000:  # many small sources: don't hold them all
                ready += [stretch(source) for source in list(waiting)]
            if ready:
                yield pd.DataFrame(ready)
        if waiting:
            yield pd.DataFrame([stretch(source) for source in list(waiting)])

    # A source name may be any text, so null becomes a name that starts unlike the others.
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    queues = stored(
        with_plain_ids(documents, "doc_id", "text", source.alias("source")).mapInPandas(
            queue_up, "source string, part int, first long, n long, doc_ids array<long>, lengths array<long>, ids binary"
        ),
        "packing-queues",
    )
    in_part = queues.groupBy("source", "part").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = in_part.select("source", "part", F.coalesce(before, F.lit(0)).alias("before"))
    # The mixture itself: one row for each source.
    mixture = Mixture({r["source"]: r["n"] for r in in_part.groupBy("source").agg(F.sum("n").alias("n")).collect()}, length, windows)

    def deal(batches):
        """Cut the queues at the segments' boundaries."""
        for batch in batches:
            rows = []
            for source, first, before, n, doc_ids, lengths, ids in batch[["source", "first", "before", "n", "doc_ids", "lengths", "ids"]].itertuples(index=False):
                at = first + before
                ends = np.cumsum(lengths)
                for segment, start, end in mixture.cuts(source, at, at + n):
                    a, b = start - at, end - at
                    i, j = np.searchsorted(ends, a, "right"), np.searchsorted(ends, b, "left") + 1
                    rows.append({
                        "segment": segment, "source": source, "position": start,
                        "doc_ids": doc_ids[i:j], "lengths": lengths[i:j], "skipped": a - (ends[i] - lengths[i]),
                        "ids": ids[a * PACKED.itemsize : b * PACKED.itemsize],
                    })
            if rows:
                yield pd.DataFrame(rows)

    def fill(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """Make one segment's sequences."""
        rows = rows.sort_values(["source", "position"])
        names = rows["source"].unique()
        ids = np.frombuffer(b"".join(rows["ids"]), PACKED)
        # Documents in queue order: where each begins among this segment's ids (the first of a row may have begun earlier).
        row_ids = rows["ids"].map(len).to_numpy() // PACKED.itemsize
        row_starts = np.cumsum(row_ids) - row_ids
        n_docs = rows["lengths"].map(len).to_numpy()
        doc_tokens = np.concatenate(rows["lengths"].tolist())
        doc_ids = np.concatenate(rows["doc_ids"].tolist())
        before = np.cumsum(doc_tokens) - doc_tokens
        row_of = np.repeat(np.arange(len(rows)), n_docs)
        first_doc = np.cumsum(n_docs) - n_docs
        doc_starts = before - before[first_doc][row_of] + (row_starts - rows["skipped"].to_numpy())[row_of]
        visible = np.maximum(doc_starts, row_starts[row_of])

        counts = pd.Series(row_ids).groupby(rows["source"].to_numpy()).sum().reindex(names).to_numpy()
        queue = np.cumsum(counts) - counts
        run_source, run_first, run_length = scheduled(counts, length, shortest)
        run_from = queue[run_source] + run_first
        run_at = np.cumsum(run_length) - run_length

        # Pieces end where a run, a document or a sequence does.  Runs that continue one another stay whole.
        total, begin = len(ids), mixture.begins(key[0])
        numbers, sequences = sequences_within(begin, begin + total, mixture.total, length)
        sequences -= begin
        by_queue = np.argsort(run_from)
        at_doc = by_queue[np.searchsorted(run_from[by_queue], visible, "right") - 1]
        new_run = np.ones(len(run_at), bool)
        new_run[1:] = run_from[1:] != run_from[:-1] + run_length[:-1]
        starts = np.unique(np.concatenate([run_at[new_run], run_at[at_doc] + visible - run_from[at_doc], np.maximum(sequences, 0)]))
        lengths = np.diff(np.append(starts, total))
        run = np.searchsorted(run_at, starts, "right") - 1
        taken = run_from[run] + starts - run_at[run]
        doc = np.searchsorted(visible, taken, "right") - 1
        sequence = np.searchsorted(sequences, starts, "right") - 1
        wide = ids.astype("<u4")
        return pd.DataFrame({
            "doc_id": doc_ids[doc],
            "source": names[run_source[run]],
            "start": taken - doc_starts[doc],
            "length": lengths,
            "doc_tokens": doc_tokens[doc],
            "sequence_id": numbers[sequence],
            "offset": starts - sequences[sequence],
            "ids": [wide[a : a + n].tobytes() for a, n in zip(taken.tolist(), lengths.tolist(), strict=True)],
        })

    name = F.when(F.col("source").startswith("="), F.expr("substring(source, 2)"))
    return with_null_ids(
        join_small(queues, offsets, ["source", "part"])
        .mapInPandas(deal, "segment long, source string, position long, doc_ids array<long>, lengths array<long>, skipped long, ids binary")
        .groupBy("segment")
        .applyInPandas(fill, "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
        .withColumn("source", name)
    )
