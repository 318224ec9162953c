"""Near-duplicate texts found by min-max hashing.

Each permutation of the shingles gives two signature values, the smallest and
the largest hash, so half the hashing gives a signature of full length.  Texts
that agree on a band of values meet in a bucket.  In each bucket the most central
text is compared with all others, so copies of one text take one comparison each,
not one for each pair.  Where this leaves a bucket in several groups, its texts often share a
common passage and little else.  They meet again at their rarest shingles, of which similar
texts share at least one.  Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.support import Memo, join_small, stored, with_null_ids, with_plain_ids

#: Odd factors for the words of a shingle, and the seed of the permutations.
MIX = np.uint64(0x9E3779B97F4A7C15)
SEED = 20_240_229
CHUNK = 1 << 16
SLOTS = 1 << 20
#: Counts over this are equally common.
MOST = (1 << 31) - 1
#: Texts that a shingle may occur in and still count as rare.
RARE = 32


def shingle_hashes(text: str, size: int, words: Memo) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles (A-Z in lower
    case); a text of fewer words is one shingle, a text without words has none."""
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    size = min(size, len(codes))
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        total = (total ^ (total >> np.uint64(29))) * MIX + codes[k : len(codes) - size + 1 + k]
    total = (total ^ (total >> np.uint64(32))) * MIX
    return np.unique(total ^ (total >> np.uint64(29)))


def min_max(shingles: np.ndarray, permutations: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest and the largest hash under each permutation."""
    random = np.random.default_rng(SEED)
    flips = random.integers(0, 1 << 63, permutations, np.uint64)[:, None]
    factors = random.integers(0, 1 << 63, permutations, np.uint64)[:, None] | np.uint64(1)
    low, high = np.full(permutations, np.iinfo(np.uint64).max, np.uint64), np.zeros(permutations, np.uint64)
    for at in range(0, len(shingles), CHUNK):
        hashes = (shingles[None, at : at + CHUNK] ^ flips) * factors
        low, high = np.minimum(low, hashes.min(axis=1)), np.maximum(high, hashes.max(axis=1))
    return low, high


def word_hashes() -> Memo:
    return Memo(xxhash.xxh3_64_intdigest)


def signatures(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, set_key (equal for equal sets) and the key of each band."""

    def sign(batches):
        words = word_hashes()
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = shingle_hashes(text, size, words)
                if not len(shingles):
                    found.append((doc_id, 0, None, None))
                    continue
                low, high = min_max(shingles, bands * rows // 2)
                values = np.concatenate([low, np.roll(high, 1)]).reshape(rows, bands)  # a permutation's two values go to different bands
                keys = [xxhash.xxh3_64_intdigest(values[:, b].tobytes(), seed=b) - (1 << 63) for b in range(bands)]
                found.append((doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), keys))
            yield pd.DataFrame(found, columns=["doc_id", "n_shingles", "set_key", "bands"])

    return with_null_ids(with_plain_ids(documents).mapInPandas(sign, "doc_id long, n_shingles long, set_key binary, bands array<long>"))


def similar(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def sets(batches):
        words = word_hashes()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_hashes(text, size, words).tobytes() for text in batch["text"]]})

    def confirm(batches):
        for batch in batches:
            linked = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x)
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[linked, ["a", "b"]]

    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = join_small(documents.where("text is not null").select("doc_id", "text"), needed, ["doc_id"]).dropDuplicates(["doc_id"])
    shingled = texts.mapInPandas(sets, "doc_id long, shingles binary")
    right = pairs.join(shingled.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
    return right.join(shingled.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a").mapInPandas(confirm, "a long, b long")


def rare_shingles(documents: DataFrame, ids: DataFrame, size: int, percent: int) -> DataFrame:
    """id, bucket, is_rare, common and n_left: the rarest shingles of the texts in ``ids`` (id),
    with a key of all the common shingles in the text, and how many of its shingles are left
    from this one on, rarest first.

    Of two texts that are similar enough, each has a shingle of the other among any
    (100 - ``percent``) % and one of its own, so the rarest will do.  How rare shingles are
    is counted in SLOTS slots by hash; where two share a slot, both count as more common."""
    texts = join_small(documents.where("text is not null").select("doc_id", "text"), ids.select(F.col("id").alias("doc_id")), ["doc_id"])

    def count(batches):
        words, total = word_hashes(), np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount((shingle_hashes(text, size, words) % SLOTS).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"slot": used, "n": total[used]})

    counted = texts.select("text").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.least(F.sum("n"), F.lit(MOST)).cast("int").alias("n")).toArrow()
    seen = np.zeros(SLOTS, np.int32)
    seen[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def rarest(batches):
        words = word_hashes()
        for batch in batches:
            found = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                shingles = shingle_hashes(text, size, words)
                needed = len(shingles) - -(-percent * len(shingles) // 100) + 1
                often = seen[shingles % SLOTS]
                taken = np.lexsort((shingles, often))[:needed]
                common = xxhash.xxh3_64_intdigest(shingles[often > RARE].tobytes()) - (1 << 63)
                found.append(pd.DataFrame({"id": doc_id, "bucket": shingles[taken].view(np.int64), "is_rare": often[taken] <= RARE, "common": common, "n_left": len(shingles) - np.arange(len(taken))}))
            if found:
                yield pd.concat(found)

    return texts.mapInPandas(rarest, "id long, bucket long, is_rare boolean, common long, n_left long")


def pairs_at_rare_shingles(texts: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) that join the same ``texts`` (id, n_shingles, root) as all similar pairs do.

    Texts that share a rare shingle are compared, which are few each.  Others can be similar
    only by their common shingles.  Then each is at least as similar to the shortest text with the
    other's common shingles, so it is enough to compare texts with the shortest ones, where
    the number of common shingles allows it."""
    keys = stored(rare_shingles(documents, texts, size, percent), "rare-shingles")
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    keys = stored(keys.join(shared, "bucket").join(texts.select("id", "n_shingles", "root"), "id"), "rare-shingles")
    other = F.struct("n_shingles", "id", "root", "n_left").alias("other")
    rare, often = keys.where("is_rare").select("bucket", other), keys.where("not is_rare").groupBy("bucket", "common").agg(F.min(other).alias("other"))
    others = rare.withColumn("by_rare", F.lit(True)).union(often.select("bucket", "other", F.lit(False)))
    both = F.col("n_shingles") + F.col("other.n_shingles")
    most = F.least("n_left", "other.n_left")  # what they can have in common, if this is the rarest of it
    alike = 100 * most >= percent * (both - most)
    met = keys.join(others, "bucket").where((F.col("root") != F.col("other.root")) & alike)
    return met.select(F.least("id", "other.id").alias("a"), F.greatest("id", "other.id").alias("b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """id and root (the smallest id reachable) of every id in ``edges`` (a, b).

    Neighbours are hung on the smallest one in turns, which halves long chains."""
    edges = edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high != low").distinct()
    before = None
    while True:
        both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.min("low").alias("root")).select("high", F.least("high", "root").alias("root"))
        edges = both.where("low > high").join(lowest, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        lowest = edges.groupBy("high").agg(F.min("low").alias("root"))
        kept = edges.join(lowest, "high").select("low", "root").where("low != root").toDF("high", "low").union(lowest)
        edges = stored(kept.distinct(), "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("root"))
        before = now


def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    found = rows.drop("root").join(roots, "id", "left")
    return found.withColumn("root", F.coalesce("root", "id"))


def link_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80, bands: int = 36, rows: int = 6) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    A pair right at 80 % is missed with a chance of 2 in 100,000.  Returns doc_id, n_shingles,
    component_id (the smallest doc_id reachable over links, itself included) and
    kept (doc_id = component_id), one row for each input row.  Null and blank texts
    have no shingles and are linked with nothing.  Ids are taken to be unique.  A row
    without doc_id never stands for others: it is kept unless a document with an id
    has the same shingles.  Other columns are ignored; an empty table gives no rows.
    """
    signed = stored(signatures(documents, size, bands, rows), "signatures")
    # Equal sets first: from here on, one document stands for all its exact copies.
    exact = signed.where("set_key is not null and doc_id is not null").groupBy("set_key")
    exact = exact.agg(F.min("doc_id").alias("id"), F.max("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"))
    members = exact.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared, "bucket"), "bucket-members")
    # The text that shares most buckets with most others is the likeliest original of its copies.
    central = members.groupBy("id").agg(F.sum("size").alias("central"))
    members = stored(members.drop("size").join(central, "id").withColumn("root", F.col("id")), "bucket-members")
    # In each bucket, the most central text is compared with all others, unless their lengths differ too much.
    hubs = members.groupBy("bucket").agg(F.max(F.struct("central", "id", "n_shingles")).alias("hub"))
    alike = 100 * F.least("n_shingles", "hub.n_shingles") >= percent * F.greatest("n_shingles", "hub.n_shingles")
    met = members.join(hubs, "bucket").where((F.col("id") != F.col("hub.id")) & alike)
    pairs = stored(met.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct(), "candidate-pairs")
    links = stored(similar(pairs, documents, size, percent), "links")
    members = stored(with_roots(members, components(links)), "bucket-members")
    mixed = members.groupBy("bucket").agg(F.min("root").alias("first"), F.max("root").alias("last")).where("first != last").select("bucket")
    texts = stored(members.join(mixed, "bucket").select("id", "n_shingles", "root").distinct(), "mixed-texts")
    more = stored(pairs_at_rare_shingles(texts, documents, size, percent).join(pairs, ["a", "b"], "left_anti"), "candidate-pairs")
    links = stored(links.union(similar(more, documents, size, percent)), "links")
    roots = with_roots(exact.select("set_key", "id").withColumn("root", F.col("id")), components(links))
    grouped = signed.join(roots.withColumnRenamed("id", "exact"), "set_key", "left")
    component = F.coalesce("root", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
