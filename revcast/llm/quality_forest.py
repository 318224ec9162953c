"""Quality rules whose limits come from an isolation forest.

Fixed rules reject texts that are too short or mostly repeat themselves.  For
the rest, statistics that are near zero in ordinary prose (symbols, capitals,
exclamation marks, repeated lines and words) go to an isolation forest: random
splits cut unusual texts off early, so short paths mark them.  Labelled rows say
from which score on a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcast.llm.support import stored, with_null_ids, with_plain_ids

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbols", "capitals", "exclamations", "dup_lines", "repeat_words", "commonest_word"]
BINS = 1000


def words_in_repeats(codes: np.ndarray, window: int = WINDOW) -> int:
    """Words inside windows (a power of two words long) that occur more than once."""
    width = 1
    while width < window:
        if len(codes) <= width:
            return 0
        pairs = codes[:-width] * (codes.max() + 1) + codes[width:]
        distinct, codes = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        width *= 2
    again = np.flatnonzero(np.bincount(codes)[codes] > 1)
    covered = np.zeros(len(codes) + window, np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + window, -1)
    return int(np.count_nonzero(np.cumsum(covered)))


def count_of(text: bytes, which: bytes) -> int:
    return len(text) - len(text.translate(None, which))


def statistics(text: str) -> tuple:
    """COUNTS and SHARES of one text.  Words are runs without ASCII white space."""
    raw = text.encode()
    words = raw.split()
    if not words:
        return (0,) * len(COUNTS) + (0.0,) * len(SHARES)
    seen: dict[bytes, int] = {}
    codes = np.array([seen.setdefault(word, len(seen)) for word in words], np.int64)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    chars, symbols = len(text) - count_of(raw, WHITE_SPACE), count_of(raw, SYMBOLS)
    repeated = words_in_repeats(codes) if len(seen) < len(words) else 0
    twice = len(lines) - len(set(lines))
    return (
        len(words), chars, symbols, twice, repeated,
        symbols / chars, count_of(raw, CAPITALS) / chars, raw.count(b"!") / chars,
        # A refrain or a repeated heading is ordinary.
        max(0, twice - 2) / len(lines), max(0, repeated - 5 * WINDOW) / len(words), max(0, int(np.bincount(codes).max()) - 5) / len(words),
    )


def rule_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, COUNTS and SHARES of every whole text."""

    def measure(batches):
        for batch in batches:
            rows = pd.DataFrame([statistics(text) for text in batch["text"]], columns=COUNTS + SHARES)
            yield rows.assign(doc_id=batch["doc_id"].to_numpy())

    schema = ", ".join(["doc_id long", *(f"{c} long" for c in COUNTS), *(f"{c} double" for c in SHARES)])
    return with_null_ids(with_plain_ids(documents).mapInPandas(measure, schema))


def expected_path(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random binary tree of ``n`` rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Full binary trees, stored level by level: node i has the children 2i+1 and 2i+2."""

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    depth: int
    sample: int

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int, sample: int, seed: int = 7) -> IsolationForest:
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(2, sample)))))
        inner, nodes = 2**depth - 1, 2 ** (depth + 1) - 1
        feature, split, path = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, nodes))
        for t in range(trees):
            inside = {0: rows[random.choice(len(rows), sample, replace=False)]}
            for node in range(nodes):
                here = inside.pop(node)
                level = (node + 1).bit_length() - 1
                path[t, node] = level + expected_path(len(here))
                if node >= inner:
                    continue
                low, high = (here.min(axis=0), here.max(axis=0)) if len(here) > 1 else (np.zeros(1), np.zeros(1))
                varied = np.flatnonzero(high > low)
                if len(varied):
                    f = random.choice(varied)
                    feature[t, node], split[t, node] = f, random.uniform(low[f], high[f])
                    goes_left = here[:, f] <= split[t, node]
                else:  # a leaf: everything goes left, with the path that ends here
                    goes_left = np.ones(len(here), bool)
                inside[2 * node + 1], inside[2 * node + 2] = here[goes_left], here[~goes_left]
            for node in range(inner):  # below a leaf the path doesn't grow
                if np.isinf(split[t, node]):
                    path[t, [2 * node + 1, 2 * node + 2]] = path[t, node]
        return cls(feature, split, path, depth, sample)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1; the higher, the more unusual."""
        total, at_row = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path, strict=True):
            node = np.zeros(len(rows), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[at_row, feature[node]] > split[node])
            total += path[node]
        return 2 ** (-total / len(self.path) / max(1.0, float(expected_path(self.sample))))


def rejection_score(histogram: list[tuple[int, int, int]], caution: float) -> float:
    """From which score on to reject: where the share of bad rows caught, less
    ``caution`` times the share of good rows lost, is highest.  (bin, good, bad)
    has the labelled rows' counts."""
    good, bad = sum(r[1] for r in histogram), sum(r[2] for r in histogram)
    found, best, lost, caught = 2.0, 0.0, 0, 0
    for at, g, b in sorted(histogram, reverse=True):
        lost, caught = lost + g, caught + b
        gain = caught / max(1, bad) - caution * lost / max(1, good)
        if gain > best:
            found, best = at / BINS, gain
    return found


@dataclass
class QualityRules:
    """The fixed rules, and the forest with its score from which on a text is rejected."""

    min_words: int = 20
    repeat_percent: int = 30
    forest: IsolationForest | None = None
    threshold: float = 0.0

    def base_failed(self, rows):
        """For a DataFrame of either kind with COUNTS."""
        return (rows["n_words"] < self.min_words) | (100 * rows["n_repeat_words"] > self.repeat_percent * rows["n_words"])

    def judge(self, rows: pd.DataFrame) -> pd.DataFrame:
        """base_failed, kept and unusual for rows with COUNTS and SHARES."""
        failed = self.base_failed(rows)
        unusual = self.forest.score(rows[SHARES].to_numpy(float)) if self.forest else np.zeros(len(rows))
        kept = ~failed & (np.floor(unusual * BINS) < round(self.threshold * BINS))
        return pd.DataFrame({"base_failed": failed, "kept": kept, "unusual": unusual})

    def verdict(self) -> F.Column:
        """``judge`` for a Spark DataFrame, as one column."""

        @F.pandas_udf("base_failed boolean, kept boolean, unusual double")
        def verdict(rows: pd.DataFrame) -> pd.DataFrame:
            return self.judge(rows)

        return verdict(F.struct(*COUNTS, *SHARES))


def learn_quality(measured: DataFrame, labels: DataFrame, rules: QualityRules, trees: int = 100, sample: int = 256, caution: float = 20.0) -> QualityRules:
    """``rules`` with a forest grown from the ``measured`` texts (see ``rule_statistics``), and its threshold."""
    passed = measured.where(~rules.base_failed(measured))
    # The sample is stored first, so that only what is in it goes to the driver.
    grown_from = stored(passed.orderBy(F.xxhash64("doc_id", *COUNTS)).limit(trees * sample).select(*SHARES), "forest-sample").toPandas().to_numpy(float)
    if not len(grown_from):
        return rules
    rules = replace(rules, forest=IsolationForest.fit(grown_from, trees, sample))
    marks = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    scores = passed.join(marks, "doc_id").select("label", F.floor(rules.verdict()["unusual"] * BINS).alias("bin"))
    histogram = scores.groupBy("bin").agg(F.sum("label").alias("good"), F.sum(1 - F.col("label")).alias("bad"))
    return replace(rules, threshold=rejection_score([tuple(r) for r in histogram.collect()], caution))


def judge_quality(
    documents: DataFrame, labels: DataFrame, trees: int = 100, sample: int = 256, caution: float = 20.0, min_words: int = 20, repeat_percent: int = 30
) -> DataFrame:
    """Judge every document by fixed rules and an isolation forest.

    ``labels``: doc_id and quality (1 good, 0 bad).  Each tree is grown from
    ``sample`` rows, which is how the forest works; statistics, scores and the
    threshold cover all rows.  ``caution``: how much worse it is to lose
    a share of the good documents than to keep as large a share of the bad ones.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and unusual (the forest's score), one row for each input
    row.  A null or empty text has no words, fails the fixed rules and isn't
    kept.  Without usable labels the forest rejects nothing.  Other columns are
    ignored; an empty table gives no rows.
    """
    measured = stored(rule_statistics(documents), "quality-statistics")
    rules = learn_quality(measured, labels, QualityRules(min_words, repeat_percent), trees, sample, caution)
    return measured.select("doc_id", *COUNTS, rules.verdict().alias("verdict")).select("doc_id", *COUNTS, "verdict.*")


def without_poor(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows, with all their columns, that ``judge_quality`` keeps."""
    rules = learn_quality(stored(rule_statistics(documents), "quality-statistics"), labels, QualityRules())

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return rules.judge(pd.DataFrame([statistics(text) for text in texts], columns=COUNTS + SHARES))["kept"]

    return documents.where(good(F.coalesce("text", F.lit(""))))
