"""Draws the documents that look most like a target collection.

A document's weight is the mean, over its word runs, of how much commoner their hash
buckets are in the target than in the corpus.  Random noise of the right shape
makes taking the highest scores a draw in proportion to the weights.

Scores are ranked by regular sampling: every partition's sorted scores give regularly
spaced samples, these give the limits of segments of nearly equal size, each segment is
sorted by itself, and the counts of those before it complete the ranks.
"""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from revcast.llm.support import NO_ID, Memo, stored, with_null_ids, with_plain_ids

#: Lower-cases A-Z; all other ASCII characters but letters and digits part words.
WORD_BYTES = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))
#: Samples that a partition gives, and segments, for sorting.
SAMPLES = 256


def feature_buckets(text: str, longest: int, bucket_of: Memo) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words."""
    words = text.encode().translate(WORD_BYTES).split()
    runs = [words]
    for n in range(2, longest + 1):
        runs.append([b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)])
    return len(words), np.concatenate([np.fromiter(map(bucket_of.__getitem__, run), np.int64, len(run)) for run in runs])


def buckets_by_checksum(buckets: int) -> Memo:
    return Memo(lambda run: zlib.crc32(run) % buckets)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket."""

    def count(batches):
        bucket_of, total = buckets_by_checksum(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text, longest, bucket_of)[1], minlength=buckets)
        yield pd.DataFrame({"bucket": np.arange(buckets), "n": total})

    counted = texts.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, np.int64)
    for row in counted.collect():  # one row for each bucket
        found[row.bucket] = row.n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much commoner each bucket is in the target, floored."""
    s_all, t_all, n = int(corpus.sum()), int(target.sum()), len(corpus)
    pairs = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + n) / ((s + 1) * (t_all + n)))) for s, t in pairs], np.int64)


def noise(seed: int, doc_id: int) -> int:
    """Gumbel noise drawn from the document's id."""
    draw = int(hashlib.sha256(f"{seed}:{'' if doc_id == NO_ID else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))


def scored(documents: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document."""

    def score(batches):
        bucket_of = buckets_by_checksum(len(gains))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                n_words, found = feature_buckets(text, longest, bucket_of)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((doc_id, n_words, len(found), weight, weight + noise(seed, doc_id)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_features", "weight", "score"], dtype="int64")

    rows = with_plain_ids(documents).mapInPandas(score, "doc_id long, n_words long, n_features long, weight long, score long")
    return with_null_ids(rows)


def segment_limits(scores: DataFrame) -> np.ndarray:
    """Ascending limits that part the scores into about SAMPLES segments of nearly equal size."""

    def sample(batches):
        run = np.sort(np.concatenate([np.zeros(0, np.int64), *(batch["score"].to_numpy() for batch in batches)]))
        taken = run[np.linspace(0, len(run) - 1, min(SAMPLES, len(run))).astype(int)] if len(run) else run
        yield pd.DataFrame({"score": taken, "stands_for": len(run) / max(1, len(taken))})

    samples = scores.select("score").mapInPandas(sample, "score long, stands_for double").toPandas().sort_values("score")
    if samples.empty:
        return np.zeros(0, np.int64)
    up_to = samples["stands_for"].cumsum().to_numpy()
    places = np.searchsorted(up_to, np.arange(1, SAMPLES) * up_to[-1] / SAMPLES)
    return np.unique(samples["score"].to_numpy()[np.minimum(places, len(up_to) - 1)])


def rank_highest(rows: DataFrame, percent: int) -> DataFrame:
    """``rows`` with rank 1, 2, 3... for the highest ``percent`` of the scores among those that are
    ``eligible``, ties to the smaller doc_id; all others get null."""
    limits = segment_limits(rows.where("eligible"))

    @F.pandas_udf(LongType())
    def segment_of(scores: pd.Series) -> pd.Series:
        return pd.Series(len(limits) - np.searchsorted(limits, scores.to_numpy(), side="right"))

    rows = stored(rows.withColumn("segment", F.when(F.col("eligible"), segment_of("score"))), "scored-segments")
    sizes = {row.segment: row.n for row in rows.where("eligible").groupBy("segment").agg(F.count("*").alias("n")).collect()}
    drawn, before, begins = percent * sum(sizes.values()) // 100, 0, []
    for segment in sorted(sizes):
        if before < drawn:
            begins.append((segment, before))
        before += sizes[segment]
    begins = F.broadcast(rows.sparkSession.createDataFrame(begins, "segment long, before long"))  # SAMPLES rows at most
    rows = rows.join(begins, "segment", "left")
    order = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = rows.where("before is not null").withColumn("rank", F.col("before") + F.row_number().over(order))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(rows.where("before is null").withColumn("rank", F.lit(None).cast("long"))).drop("segment", "before")


def draw_towards_target(documents: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to the texts of ``target``.

    Returns doc_id, n_features (runs of 1 to ``longest`` words, repeats counted), weight, score and rank
    (from 1; null if not drawn), one row for each input row.  The same seed gives the same draw.
    Null and blank texts have no features and weight 0.  Rows without doc_id share one draw of noise and
    rank last among equal scores; repeated rows rank one after the other.  Without target texts all
    buckets count as equally common there.  Other columns are ignored; an empty table gives no rows.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))
    rows = stored(scored(documents, gains, longest, seed).withColumn("eligible", F.col("n_words") >= least_words), "scored-documents")
    return rank_highest(rows, percent).select("doc_id", "n_features", "weight", "score", "rank")
