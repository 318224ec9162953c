"""Byte-pair encoding and decoding of whole texts, however long.

Ordinary texts are encoded in one go.  A long text is cut into parts that
different tasks encode.  Parts usually end between pre-tokens, where nothing
needs mending.  A run without any split point (a key, a data dump, a line of
dashes) is halved until its parts are short; then neighbouring parts are joined
in a tree, re-encoding a window around each join that grows until it agrees with
both sides.  Byte-pair encodings are valid exactly if all neighbouring tokens
are, so the agreement makes the joined ids the ids of the whole run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.support import with_null_ids, with_plain_ids
from revcast.llm.vocabulary import PACKED, ByteBpe, byte_bpe, pack, widen


def joined(left: list[int], right: list[int], encode: Callable[[bytes], list[int]], token_bytes: dict[int, bytes]) -> list[int]:
    """Ids of two neighbouring parts' text, given the ids of each part."""
    width = 4
    while True:
        start, end = max(0, len(left) - width), min(len(right), width)
        window = encode(b"".join([token_bytes[i] for i in left[start:] + right[:end]]))
        agrees_left = start == 0 or (window and window[0] == left[start])
        agrees_right = end == len(right) or (window and window[-1] == right[end - 1])
        if agrees_left and agrees_right:
            return left[:start] + window + right[end:]
        width *= 2


def join_tree(parts: list[list[int]], encode: Callable[[bytes], list[int]], token_bytes: dict[int, bytes]) -> list[int]:
    """Join neighbours pairwise until one list is left."""
    while len(parts) > 1:
        pairs = [joined(parts[i], parts[i + 1], encode, token_bytes) for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(pairs) * 2 :]
    return parts[0] if parts else []


def halves(run: bytes, longest: int) -> list[bytes]:
    if len(run) <= longest:
        return [run]
    middle = len(run) // 2
    return halves(run[:middle], longest) + halves(run[middle:], longest)


def parts_of(text: str, bpe: ByteBpe, longest: int) -> Iterator[tuple[bool, list[bytes]]]:
    """Parts of about ``longest`` bytes: whether one continues the run that the
    last one ended in, and its pre-tokens."""
    held, size = [], 0
    for i, stretch in enumerate(bpe.special_split.split(text)):
        for pre_token in [stretch] if i % 2 else bpe.splitter.findall(stretch):
            run = pre_token.encode()
            if len(run) > longest:
                if held:
                    yield False, held
                yield from ((k > 0, [half]) for k, half in enumerate(halves(run, longest)))
                held, size = [], 0
                continue
            held.append(run)
            size += len(run)
            if size >= longest:
                yield False, held
                held, size = [], 0
    if held:
        yield False, held


def encode_and_decode(documents: DataFrame, vocabulary: str, long_text: int = 50_000, part_bytes: int = 16_384) -> DataFrame:
    """Encode every text and decode its ids again.

    ``vocabulary``: path of a byte-level BPE file that every worker can read.
    Texts of over ``long_text`` characters are encoded in parts of about
    ``part_bytes``.  Returns doc_id, ids (little-endian unsigned 32-bit integers)
    and decoded, one row for each input row: repeated rows are kept, and a null
    text counts as empty (no ids, empty text).  Other columns are ignored.
    """
    texts = with_plain_ids(documents)
    schema = "doc_id long, ids binary, decoded string"

    def whole(batches):
        bpe = byte_bpe(vocabulary)
        for batch in batches:
            ids = [bpe.encode(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [widen(x) for x in ids], "decoded": [bpe.decode(x) for x in ids]})

    def cut(batches):
        bpe = byte_bpe(vocabulary)
        for batch in batches:
            for doc_id, text, text_key, copies in batch[["doc_id", "text", "text_key", "copies"]].itertuples(index=False):
                rows = [(doc_id, text_key, copies, k, *part) for k, part in enumerate(parts_of(text, bpe, part_bytes))]
                yield pd.DataFrame(rows, columns=["doc_id", "text_key", "copies", "part", "continues", "pre_tokens"])

    def encode_parts(batches):
        bpe = byte_bpe(vocabulary)
        for batch in batches:
            ids = []
            for pre_tokens in batch["pre_tokens"]:
                found = []
                for run in map(bytes, pre_tokens):
                    special = bpe.special.get(run.decode("utf-8", "replace")) if run.startswith(b"<|") else None
                    found += bpe.encode_run(run) if special is None else [special]
                ids.append(pack(found))
            yield batch.drop(columns="pre_tokens").assign(ids=ids)

    def join_parts(parts: pd.DataFrame) -> pd.DataFrame:
        bpe = byte_bpe(vocabulary)
        runs: list[list[list[int]]] = []
        for continues, ids in parts.sort_values("part")[["continues", "ids"]].itertuples(index=False):
            ids = np.frombuffer(ids, PACKED).tolist()
            if continues:
                runs[-1].append(ids)
            else:
                runs.append([ids])
        packed = b"".join(pack(join_tree(run, bpe.encode_run, bpe.token_bytes)) for run in runs)
        return pd.DataFrame({"doc_id": parts["doc_id"].iloc[:1], "copies": parts["copies"].iloc[:1], "ids": [widen(packed)], "decoded": [bpe.decode(packed)]})

    short = texts.where(F.length("text") <= long_text).mapInPandas(whole, schema)
    parts = (
        texts.where(F.length("text") > long_text)
        .groupBy("doc_id", F.sha2("text", 256).alias("text_key"))
        .agg(F.first("text").alias("text"), F.count("*").alias("copies"))
        .mapInPandas(cut, "doc_id long, text_key string, copies long, part int, continues boolean, pre_tokens array<binary>")
        .repartition("doc_id", "text_key", "part")
        .mapInPandas(encode_parts, "doc_id long, text_key string, copies long, part int, continues boolean, ids binary")
    )
    long = (
        parts.groupBy("doc_id", "text_key")
        .applyInPandas(join_parts, "doc_id long, copies long, ids binary, decoded string")
        .select("doc_id", "ids", "decoded", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .drop("copy")
    )
    return with_null_ids(short.unionByName(long))
