"""Token ids in compressed files: canonical Huffman codes of limited length.

The codes come from the ids' counts over the whole corpus.  Being canonical, they
follow from their lengths, which is all that the code book stores.  Documents lie
in ascending order of their id, in blocks that decode on their own.  A block notes
the bit at which every so many ids begin, so that all these stretches are decoded
side by side, each step one look-up in a table.

The files are Parquet: ``blocks`` has a row for each block, ``code`` a row for each id.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revcast.llm.support import NO_ID, in_chunks, stored, with_null_ids, with_plain_ids
from revcast.llm.vocabulary import PACKED, pack, word_bpe

#: Bits of the longest code; enough for 262,144 ids.
LONGEST_CODE = 18
#: Ids in a block, about, and between two noted bit offsets.
BLOCK_IDS = 1 << 17
STRETCH = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code, with the least total for codes of at most
    ``longest`` bits (package-merge).  Symbols that don't occur get 0."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of over {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    singles, packages, levels = counts[used].astype(float), np.zeros(0), []
    for _ in range(longest):
        merged = np.concatenate([singles, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(singles))
        merged = merged[order][: len(merged) // 2 * 2]
        packages = merged[::2] + merged[1::2]
    taken = 2 * len(used) - 2
    for is_single in reversed(levels):
        n = np.count_nonzero(is_single[:taken])
        lengths[used[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


class Huffman:
    """Encoder and decoder for given code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        spans = np.uint64(1) << (np.uint64(LONGEST_CODE) - self.lengths[symbols])
        first = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = first >> (np.uint64(LONGEST_CODE) - self.lengths[symbols])
        #: For the next LONGEST_CODE bits: the symbol, and the bits that it takes in the low byte.
        self.table = np.repeat((symbols.astype(np.uint64) << np.uint64(8)) | self.lengths[symbols], spans.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The ids' bits, and the bit offset (unsigned 32-bit integers) of every STRETCH-th id."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word = (starts >> np.uint64(5)).astype(np.int64)
        # Each code lies in two neighbouring words of 32 bits at most, and only the last code of a word reaches the next.
        shifted = self.codes[ids] << (np.uint64(64) - (starts & np.uint64(31)) - lengths)
        words = np.zeros(int(ends[-1] // np.uint64(32)) + 2 if len(ids) else 0, np.uint64)
        if len(ids):
            here, first = np.unique(word, return_index=True)
            words[here] = np.bitwise_or.reduceat(shifted >> np.uint64(32), first)
            last = np.append(first[1:], len(ids)) - 1
            words[here + 1] |= shifted[last] & np.uint64(0xFFFFFFFF)
        return words.astype(">u4").tobytes(), starts[::STRETCH].astype("<u4").tobytes()

    def decode(self, bits: bytes, offsets: bytes, n: int) -> np.ndarray:
        words = np.append(np.frombuffer(bits, ">u4").astype(np.uint64), np.zeros(2, np.uint64))
        at = np.frombuffer(offsets, "<u4").astype(np.uint64)
        pairs = (words[:-1] << np.uint64(32)) | words[1:]
        found = np.zeros((min(STRETCH, n), len(at)), PACKED)
        last = np.uint64(len(pairs) - 1)
        for step in found:
            seen = (pairs[np.minimum(at >> np.uint64(5), last)] << (at & np.uint64(31))) >> np.uint64(64 - LONGEST_CODE)
            entry = self.table[np.minimum(seen, np.uint64(len(self.table) - 1))]
            step[:] = entry >> np.uint64(8)
            at = at + (entry & np.uint64(255))
        return found.T.reshape(-1)[:n]


def encode_words(documents: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """doc_id and packed ids, ``end_id`` last.  A last row from each task has the
    ``counts`` of all its ids instead."""
    end = pack([end_id])

    def encode(batches):
        bpe, counts = word_bpe(vocabulary), np.zeros(1 << 16, np.int64)
        for doc_ids, texts in in_chunks(batches):
            ids = [bpe.encode(text) + end for text in texts]
            counts += np.bincount(np.frombuffer(b"".join(ids), PACKED), minlength=len(counts))
            yield pd.DataFrame({"doc_id": doc_ids, "ids": ids, "counts": None})
        yield pd.DataFrame({"doc_id": [NO_ID], "ids": [b""], "counts": [counts.tobytes()]})

    return with_plain_ids(documents).mapInPandas(encode, "doc_id long, ids binary, counts binary")


def write_token_files(documents: DataFrame, vocabulary: str, path: str, end_id: int = 2) -> None:
    """Encode whole texts and write their ids to a new folder, ``path``.

    ``vocabulary``: path of a BPE file with word ends that every worker can read.
    ``end_id`` follows each document.  A null text counts as empty and gives its
    end id alone; documents without doc_id come first; repeated rows are written
    as often as they occur; other columns are ignored.
    """
    encoded = stored(encode_words(documents, vocabulary, end_id), "encoded-documents")

    def add_up(batches):
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts, np.int64)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    # One row for each entry of the vocabulary at most.
    counts = encoded.where("counts is not null").select("counts").mapInPandas(add_up, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(1 << 16, np.int64)
    totals[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    lengths = code_lengths(totals)

    def write(batches):
        code, part, block = Huffman(lengths), TaskContext.get().partitionId(), 0
        held, size = [], 0

        def finished():
            ids = np.frombuffer(b"".join(r[1] for r in held), PACKED)
            bits, offsets = code.encode(ids)
            sizes = [len(r[1]) // PACKED.itemsize for r in held]
            return pd.DataFrame([{
                "part": part, "block": block, "n_ids": len(ids), "doc_ids": [r[0] for r in held], "n_tokens": sizes,
                "bits": bits, "offsets": offsets, "crc": zlib.crc32(bits),
            }])

        for batch in batches:
            for row in zip(batch["doc_id"].tolist(), batch["ids"].tolist(), strict=True):
                held.append(row)
                size += len(row[1]) // PACKED.itemsize
                if size >= BLOCK_IDS:
                    yield finished()
                    held, size, block = [], 0, block + 1
        if held:
            yield finished()

    ordered = encoded.where("counts is null").select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("ids"))
    schema = "part int, block long, n_ids long, doc_ids array<long>, n_tokens array<long>, bits binary, offsets binary, crc long"
    ordered.mapInPandas(write, schema).write.option("compression", "uncompressed").parquet(path + "/blocks")
    symbols = np.flatnonzero(lengths)
    book = pd.DataFrame({"id": symbols, "bits": lengths[symbols]}, dtype="int64")
    documents.sparkSession.createDataFrame(book, "id long, bits long").coalesce(1).write.parquet(path + "/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents in the files at ``path``: doc_id, start (ids of all documents
    before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    book = spark.read.parquet(path + "/code").toPandas()
    lengths = np.zeros(1 << 16, np.int64)
    lengths[book["id"].to_numpy(np.int64)] = book["bits"].to_numpy(np.int64)
    blocks = spark.read.parquet(path + "/blocks")
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_ids").over(earlier.partitionBy("part").orderBy("block")), F.lit(0))
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))  # one row for each file
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier.orderBy("part")), F.lit(0)).alias("before_part"))
    starts = sizes.withColumn("before", before).join(F.broadcast(parts), "part").select("part", "block", (F.col("before") + F.col("before_part")).alias("start"))

    def decode(batches):
        code = Huffman(lengths)
        for batch in batches:
            for start, n_ids, doc_ids, sizes, bits, offsets, crc in batch[["start", "n_ids", "doc_ids", "n_tokens", "bits", "offsets", "crc"]].itertuples(index=False):
                if zlib.crc32(bits) != crc:
                    raise ValueError("a block of token ids is damaged")
                ids = code.decode(bits, offsets, n_ids).astype("<u4")
                ends = np.cumsum(sizes)
                firsts = ends - sizes
                yield pd.DataFrame({"doc_id": doc_ids, "start": start + firsts, "n_tokens": sizes, "ids": [ids[a:b].tobytes() for a, b in zip(firsts, ends, strict=True)]})

    return with_null_ids(blocks.join(starts, ["part", "block"]).mapInPandas(decode, "doc_id long, start long, n_tokens long, ids binary"))
