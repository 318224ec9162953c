"""Near-duplicate texts found by 64-bit fingerprints and the binary Golay code.

A fingerprint takes each bit from the majority of the text's shingle hashes, so similar
texts differ in few bits.  Fingerprints are cut into three segments of at most 23 bits.
Every 23-bit word lies within three errors of one codeword of the Golay code, and the
codewords nearest to a segment and to its neighbours one bit away (one or six in all) are
such that two segments with up to two differing bits always share one.

Where fingerprints differ in four bits or fewer, either no segment differs in more than two,
so all three share a codeword, or one segment takes three or four of the errors, so that of
the others one is equal and one shares a codeword.  Both cases give keys to meet at.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.near_duplicates import components
from revcast.llm.support import join_small, stored, with_null_ids, with_plain_ids

HASH_SEED = 42
MOST_ERRORS = 4
#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
CODE_BITS, CHECK_BITS = 23, 11
CHUNK = 1 << 16


def fingerprint(text: str, size: int) -> int:
    """Each bit is set if it is set in over half of the hashes of the text's word shingles,
    repeats included; a text of fewer words is one shingle, one without words gives zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    size = min(size, len(words))
    starts = [0, *ends[: len(words) - size].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[at : at + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, size: int) -> DataFrame:
    """doc_id and fingerprint (as a signed number) of every document."""

    def take(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fingerprint": [fingerprint(text, size) for text in batch["text"]]}).astype("int64")

    return with_null_ids(with_plain_ids(documents).mapInPandas(take, "doc_id long, fingerprint long"))


def _remainders() -> np.ndarray:
    """What the upper 12 bits of a word leave when it is divided by the generator."""
    words = np.arange(1 << (CODE_BITS - CHECK_BITS), dtype=np.int64) << CHECK_BITS
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


def _errors(remainders: np.ndarray) -> np.ndarray:
    """The only error of up to three bits that leaves each remainder."""
    single = 1 << np.arange(CODE_BITS)
    pairs = (single[:, None] ^ single)[np.triu_indices(CODE_BITS, 1)]
    triples = np.unique([e for e in (pairs[:, None] ^ single).ravel().tolist() if e.bit_count() == 3])
    errors = np.concatenate([[0], single, pairs, triples])
    found = np.zeros(1 << CHECK_BITS, np.int64)
    found[remainders[errors >> CHECK_BITS] ^ (errors & ((1 << CHECK_BITS) - 1))] = errors
    return found


REMAINDERS = _remainders()
ERRORS = _errors(REMAINDERS)


def codewords(segments: np.ndarray) -> np.ndarray:
    """Numbers (12 bits) of the codewords nearest to each word."""
    upper = segments >> CHECK_BITS
    return upper ^ (ERRORS[REMAINDERS[upper] ^ (segments & ((1 << CHECK_BITS) - 1))] >> CHECK_BITS)


def near_codewords(segments: np.ndarray, width: int) -> np.ndarray:
    """The up to six codewords nearest to each segment or to a neighbour one bit away; -1 fills up."""
    near = codewords(segments[:, None] ^ np.concatenate([[0], 1 << np.arange(width)]))
    near.sort(axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near.sort(axis=1)
    return near[:, -6:]


def meeting_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of each fingerprint, and the row of the fingerprint that each belongs to."""
    segments = [(prints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
    near = [near_codewords(part, width) for part, (_, width) in zip(segments, SEGMENTS, strict=True)]
    a, b, c = near[0][:, :, None, None], near[1][:, None, :, None], near[2][:, None, None, :]
    kinds = [np.where((a < 0) | (b < 0) | (c < 0), -1, (a << 24) | (b << 12) | c)]
    for same in range(3):
        for other in {0, 1, 2} - {same}:
            kinds.append(np.where(near[other] < 0, -1, (segments[same][:, None] << 12) | near[other] | ((1 + 3 * same + other) << 40)))
    keys = np.concatenate([kind.reshape(len(prints), -1) for kind in kinds], axis=1)
    rows, columns = np.nonzero(keys >= 0)
    return keys[rows, columns], rows


def links_within(prints: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all links among ``prints`` do, one for each fingerprint at most."""
    left, links = prints, []
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            at, reached = reached[0], reached[1:]
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= MOST_ERRORS
            links += [(int(at), other) for other in left[near].tolist()]
            reached, left = np.concatenate([reached, left[near]]), left[~near]
    return links


def linked(batches, crowd: int):
    """Links among the fingerprints of each key, from rows sorted by key.  The
    fingerprints of keys with more than ``crowd`` of them are linked with null."""
    open_key, waiting = None, np.zeros(0, np.int64)
    crowded, seen = False, set()

    def close(prints):
        group = prints.tobytes()
        if len(prints) < 2 or group in seen:
            return []
        if len(seen) < 100_000 and len(prints) < 50:
            seen.add(group)  # similar fingerprints meet at many keys
        return links_within(prints)

    for batch in batches:
        keys, prints = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        ends = np.append(starts[1:], len(keys))
        links, alone = [], []
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            if end - start == 1 and start and end < len(keys):
                continue
            if keys[start] != open_key:
                links += [] if crowded else close(waiting)
                open_key, waiting, crowded = keys[start], np.zeros(0, np.int64), False
            waiting = np.concatenate([waiting, prints[start:end]])
            if crowded or len(waiting) > crowd:
                alone += waiting.tolist()
                waiting, crowded = waiting[:0], True
        yield pd.DataFrame({"a": [a for a, _ in links] + alone, "b": pd.array([b for _, b in links] + [None] * len(alone), "Int64")})
    links = [] if crowded else close(waiting)
    yield pd.DataFrame({"a": [a for a, _ in links], "b": pd.array([b for _, b in links], "Int64")})


def links_in_crowds(crowded: DataFrame) -> DataFrame:
    """Links for any number of fingerprints that lie close together.

    Two of them differ in four bits or fewer just where some word differs from each in two
    or fewer.  So each is sent to all such words, and those that meet at one are linked with the
    first there; no word has more than 2,081 of them."""
    single = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64)).view(np.int64)
    steps = np.concatenate([[0], single, (single[:, None] ^ single)[np.triu_indices(64, 1)]])

    def spread(batches):
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            for at in range(0, len(prints), 256):
                some = prints[at : at + 256]
                yield pd.DataFrame({"key": (some[:, None] ^ steps).ravel(), "fingerprint": np.repeat(some, len(steps))})

    words = crowded.mapInPandas(spread, "key long, fingerprint long")
    first = words.groupBy("key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("last")).where("a != last")
    return words.join(first, "key").where("a != fingerprint").select("a", F.col("fingerprint").alias("b")).distinct()


def link_fingerprints(documents: DataFrame, size: int = 5, crowd: int = 4096) -> DataFrame:
    """Group documents whose fingerprints differ in four bits or fewer.

    Up to ``crowd`` fingerprints that meet at a key are compared with each other there; for more,
    common neighbours are searched, which takes time in proportion to their number.
    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id (the smallest doc_id
    reachable over links, itself included), one row for each input row.  No link is missed.
    Null and blank texts have the fingerprint zero and are linked like any other.  A row without
    doc_id gets its group's component_id, null if nobody in the group has an id.  Other columns
    are ignored; an empty table gives no rows.
    """
    taken = stored(fingerprints(documents, size), "fingerprints")
    distinct = stored(taken.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "distinct-fingerprints")

    def keys(batches):
        for batch in batches:
            prints = batch["fingerprint"].to_numpy()
            for at in range(0, len(prints), 4096):
                found, rows = meeting_keys(prints[at : at + 4096])
                yield pd.DataFrame({"key": found, "fingerprint": prints[at : at + 4096][rows]})

    met = distinct.select("fingerprint").mapInPandas(keys, "key long, fingerprint long").repartition("key").sortWithinPartitions("key", "fingerprint")
    links = stored(met.mapInPandas(lambda batches: linked(batches, crowd), "a long, b long").distinct(), "fingerprint-links")
    crowded = links.where("b is null").select(F.col("a").alias("fingerprint"))
    if not crowded.isEmpty():
        links = stored(links.where("b is not null").union(links_in_crowds(crowded)).distinct(), "fingerprint-links")
    roots = components(links).select(F.col("id").alias("fingerprint"), "root")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"), F.sum("n").alias("members")).where("members > 1")
    groups = rooted.join(smallest, "root").select("fingerprint", "component_id")
    found = join_small(taken, groups, ["fingerprint"], "left")
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id"))
