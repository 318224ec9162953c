"""Toxic texts found by a support vector machine over a string kernel.

The kernel compares words by the short subsequences of letters that they share.
Letters may lie apart, at a discount, so ``idxiot``, ``i-d-i-o-t`` and inflected
forms stay close to the insult they hide.  Landmark words span the space in which
the machine is trained (the Nyström method).  It learns from sentences, which
carry their document's label: words that only toxic sentences use come out
positive.  A document's score follows from its worst words.

Sums of kernel values with fixed landmarks are linear in a word's subsequences,
so the trained machine is one table of weights, however many landmarks it has.
"""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcast.llm.support import NO_ID, in_chunks, join_small, stored, with_null_ids, with_plain_ids

#: Subsequences: number of letters, and how many places they may span.
SHAPES = ((3, 5), (4, 6), (5, 7))
DISCOUNT = 0.6
TABLE_BITS = 20
#: Strings with more letters and digits are scored in windows of so many, which overlap by half.
LONGEST = 40
WORST = 3
SPACED = re.compile(r"(?<!\S)\w(?:[ .*_-]\w){2,}(?!\w)")
SENTENCE_END = re.compile(r"[.!?\n]+(?:\s+|$)")
MEMO = 300_000


def words_of(text: str) -> list[str]:
    """Lower-case words.  Letters spaced out one by one make one word."""
    text = text.lower()
    found = SPACED.sub(lambda found: re.sub(r"[\W_]", "", found[0]), text).split()
    if max(map(len, found), default=0) <= LONGEST:
        return found
    return [part for word in found for part in ([word] if len(word) <= LONGEST else parts_of(word))]


def parts_of(word: str) -> list[str]:
    """A string with over LONGEST letters and digits, as in text written without
    spaces, as words: what stands between other characters, and overlapping
    windows over all its letters, which also see a word with a hyphen put in."""
    plain = letters(word)[1:]
    if len(plain) <= LONGEST:
        return [word]
    joined = "".join(c for c in word if unicodedata.category(c) not in ("Mn", "Mc", "Me", "Cf"))  # accents and vowel signs part no words
    between = [part for part in re.split(r"[\W_]+", joined) if 0 < len(part) <= LONGEST]
    return between + [plain[at : at + LONGEST] for at in range(0, len(plain) - LONGEST // 2, LONGEST // 2)]


def letters(word: str) -> str:
    """What the kernel sees of a word: a mark for its start, then letters and digits."""
    return "^" + (word if word.isalnum() else "".join(filter(str.isalnum, word)))


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word number, slot in the table, weight) of every subsequence, words in
    order; the squared weights of a word add up to 1."""
    plain = [letters(word) for word in words]
    sizes = np.fromiter(map(len, plain), np.int64, len(plain))
    codes = np.frombuffer("".join(plain).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    found = []
    for length, span in SHAPES:
        for rest in itertools.combinations(range(1, span), length - 1):
            at = np.flatnonzero(left > rest[-1])
            slots = codes[at] + np.uint64(length << 24)
            for step in rest:
                slots = slots * np.uint64(0x9E3779B97F4A7C15) + codes[at + step]
            slots = (slots ^ (slots >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            found.append((word[at], slots >> np.uint64(64 - TABLE_BITS), np.full(len(at), DISCOUNT ** (rest[-1] + 1 - length), np.float32)))
    word, slots, weights = (np.concatenate(part) for part in zip(*found, strict=True))
    norms = np.sqrt(np.bincount(word, weights.astype(float) ** 2, len(words)))
    return word, slots.astype(np.int64), weights / norms[word].astype(np.float32)


def kernel_with(landmarks: list[str]):
    """A function that gives words' kernel values with each landmark."""
    number, slots, weights = subsequences(landmarks)
    used, row = np.unique(slots, return_inverse=True)
    table = np.zeros((len(used), len(landmarks)), np.float32)
    np.add.at(table, (row, number), weights)
    row_of = np.full(1 << TABLE_BITS, -1, np.int32)
    row_of[used] = np.arange(len(used))

    def values(words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(landmarks)), np.float32)
        for start in range(0, len(words), 200):
            word, slots, weights = subsequences(words[start : start + 200])
            shared = np.flatnonzero(row_of[slots] >= 0)
            shared = shared[np.argsort(word[shared], kind="stable")]
            if len(shared):
                own, first = np.unique(word[shared], return_index=True)
                out[start + own] = np.add.reduceat(table[row_of[slots[shared]]] * weights[shared, None], first)
        return out

    return values, used, table


def squared_hinge(rows: np.ndarray, toxic: np.ndarray, clean: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a linear support vector machine (last column of ``rows``: 1), by
    Newton steps.  Each row stands on both sides, with the weights ``toxic`` and ``clean``."""
    at, ridge = np.zeros(rows.shape[1]), penalty * np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-6
    short = toxic, clean  # weights of what lies inside the margin
    for _ in range(20):
        curve, pull = ridge.copy(), np.zeros(len(at))
        for start in range(0, len(rows), 4096):
            part = slice(start, start + 4096)
            block = rows[part].astype(float)
            curve += (block * (short[0] + short[1])[part, None]).T @ block
            pull += block.T @ (short[0] - short[1])[part]
        at = np.linalg.solve(curve, pull)
        values = rows @ at.astype(np.float32)
        now = toxic * (values < 1), clean * (values > -1)
        if all(np.array_equal(a, b) for a, b in zip(now, short, strict=True)):
            break
        short = now
    return at


@dataclass
class WordScorer:
    """The trained machine: each subsequence's weight, and the words scored so far."""

    table: np.ndarray
    shift: float

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def score(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words))
        for start in range(0, len(words), 5000):
            word, slots, weights = subsequences(words[start : start + 5000])
            sums = np.bincount(word, self.table[slots] * weights)
            total[start : start + len(sums)] = sums
        return total + self.shift

    def worst(self, texts: list[str]) -> np.ndarray:
        """For each text, its WORST highest word scores and the logarithm of its
        number of words; missing words count as harmless."""
        found = np.full((len(texts), WORST + 1), -1.0)
        split = [words_of(text) for text in texts]
        new = list(set().union(*split) - self.known.keys())
        if len(self.known) + len(new) > MEMO:
            self.known = {}
            new = list(set().union(*split))
        self.known.update(zip(new, self.score(new).tolist(), strict=True))
        for row, words in zip(found, split, strict=True):
            scores = np.fromiter(map(self.known.__getitem__, words), float, len(words))
            top = np.sort(np.partition(scores, -WORST)[-WORST:] if len(scores) > WORST else scores)[::-1]
            row[: len(top)] = np.clip(top, -1, 1)  # the margin: beyond it, a word is no worse
            row[-1] = np.log1p(len(words))
        return found


def train_words(counts: pd.DataFrame, landmarks: int, penalty: float = 0.02, caution: float = 3.0) -> WordScorer:
    """Train on ``counts`` (word, toxic, clean: labelled sentences with the word).

    Most words of toxic sentences are harmless, so a clean sentence counts
    ``caution`` times as much as a toxic one."""
    counts = counts.sort_values(["toxic", "word"], ascending=[False, True])
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    toxic_share, clean_share = toxic / max(1, toxic.sum()), clean / max(1, clean.sum())
    evidence = toxic * np.log((toxic_share + 1e-9) / (clean_share + 0.5 / max(1, clean.sum())))
    words = counts["word"].tolist()
    suspects = np.argsort(-evidence, kind="stable")[: landmarks // 2]
    usual = np.argsort(evidence, kind="stable")[: landmarks - len(suspects)]
    chosen = list(dict.fromkeys(words[i] for i in [*suspects, *usual]))
    values, used, table = kernel_with(chosen)
    own = values(chosen).astype(float)
    size, axes = np.linalg.eigh((own + own.T) / 2)
    strong = size > 1e-4 * size[-1]
    root = axes[:, strong] / np.sqrt(size[strong])
    # Disguised forms of the worst words, with a letter put in, are rare in the sample: the machine sees some of each.
    hidden = [(i, words[i][:at] + extra + words[i][at:]) for i in suspects if not clean[i] for at, extra in ((len(words[i]) // 2, "x"), (len(words[i]) // 3, "e"))]
    words += [word for _, word in hidden]
    toxic_share = np.append(toxic_share, toxic_share[[i for i, _ in hidden]] if hidden else [])
    clean_share = np.append(clean_share, np.zeros(len(hidden)))
    rows = np.ones((len(words), root.shape[1] + 1), np.float32)
    for start in range(0, len(words), 2000):
        rows[start : start + 2000, :-1] = values(words[start : start + 2000]) @ root
    machine = squared_hinge(rows, 100 * toxic_share, 100 * caution * clean_share, penalty)
    full = np.zeros(1 << TABLE_BITS, np.float32)
    full[used] = table @ (root @ machine[:-1])
    return WordScorer(full, float(machine[-1]))


def logistic(rows: np.ndarray, toxic: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Weights of a logistic regression, the intercept last, by Newton steps."""
    rows = np.hstack([rows, np.ones((len(rows), 1))])
    at, ridge = np.zeros(rows.shape[1]), penalty * np.eye(rows.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + ridge, rows.T @ (toxic - chance) - ridge @ at)
        at += step
        if np.abs(step).max() < 1e-6:
            break
    return at


def is_held_out(doc_id: Column) -> Column:
    """One document in five, for measuring: no model learns from its label."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


@dataclass
class ToxicityModel:
    """Scores whole texts from 0 (clean) to 1 (toxic)."""

    table: np.ndarray
    shift: float
    weights: np.ndarray

    def scorer(self) -> Callable[[list[str]], np.ndarray]:
        """A function for one task, which remembers the words it has seen."""
        own = WordScorer(self.table, self.shift)
        return lambda texts: 1 / (1 + np.exp(-np.clip(own.worst(texts) @ self.weights[:-1] + self.weights[-1], -30, 30)))


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 24_000, landmarks: int = 300, words: int = 20_000) -> ToxicityModel | None:
    """The model behind ``score_toxicity``; None without labels of both kinds."""
    marks = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = marks.where(~is_held_out(F.col("doc_id"))).orderBy(order, "doc_id").limit(sample).select("doc_id", "toxic", (F.pmod(order, F.lit(3)) > 0).alias("trains"))
    labelled = stored(join_small(with_plain_ids(documents).where(F.col("doc_id") != NO_ID), chosen, ["doc_id"]), "labelled-texts")

    def table_of(seen):
        both = list(seen[0].keys() | seen[1].keys())
        return pd.DataFrame({"word": both, "toxic": [seen[1][w] for w in both], "clean": [seen[0][w] for w in both]})

    def count(batches):
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                for sentence in SENTENCE_END.split(text):
                    seen[toxic].update(set(words_of(sentence)))
                if len(seen[0]) + len(seen[1]) > MEMO:
                    yield table_of(seen)
                    seen = {0: Counter(), 1: Counter()}
            yield table_of(seen)

    counted = stored(
        labelled.where("trains").mapInPandas(count, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "sentence-words",
    )
    telling = counted.where("toxic > 1").orderBy(F.desc(F.expr("toxic * toxic / (toxic + 10 * clean)")), "word").limit(words)
    others = counted.orderBy(F.xxhash64("word"), "word").limit(words)
    evidence = telling.union(others).distinct().toPandas()
    if not ((evidence["toxic"] > 0).any() and (evidence["clean"] > 0).any()):
        return None
    scorer = train_words(evidence, landmarks)
    table, shift = scorer.table, scorer.shift

    def worst_words(batches):
        own = WordScorer(table, shift)
        for ids, texts in in_chunks(batches):
            yield pd.DataFrame({"doc_id": ids, "worst": list(own.worst(texts))})

    held = labelled.where("not trains")
    known = held.select("doc_id", "text").mapInPandas(worst_words, "doc_id long, worst array<double>").join(chosen.select("doc_id", "toxic"), "doc_id").toPandas()
    if known["toxic"].nunique() < 2:
        return None
    return ToxicityModel(table, shift, logistic(np.array(known["worst"].tolist()), known["toxic"].to_numpy(float)))


def score_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 24_000, landmarks: int = 300, words: int = 20_000) -> DataFrame:
    """Score every whole text from 0 (clean) to 1 (toxic).

    ``labels``: doc_id and toxic (1 or 0).  The model is trained on at most
    ``sample`` labelled documents that aren't held out, chosen by a hash of their
    id, and on ``words`` of their words with the strongest evidence and as many
    others.  Two thirds train the word scores, the rest what they mean for a document.

    Returns doc_id, held_out, score and predicted (1 from 0.5 on), one row for each
    input row.  Null and empty texts are scored as texts without a suspicious word.
    Without labels of both kinds nothing is known and all scores are 0.  Other
    columns are ignored; an empty table gives no rows.
    """
    model = learn_toxicity(documents, labels, sample, landmarks, words)

    def judge(batches):
        score = model.scorer() if model else lambda texts: np.zeros(len(texts))
        for ids, texts in in_chunks(batches):
            yield pd.DataFrame({"doc_id": ids, "score": score(texts)})

    scored = with_null_ids(with_plain_ids(documents).mapInPandas(judge, "doc_id long, score double"))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The rows, with all their columns, whose text scores below 0.5."""
    if model is None:
        return documents

    @F.pandas_udf("boolean")
    def clean(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for part in parts:
            chunks = in_chunks([pd.DataFrame({"doc_id": 0, "text": part})])
            yield pd.Series(np.concatenate([np.zeros(0, bool), *(score(texts) < 0.5 for _, texts in chunks)]))

    return documents.where(clean(F.coalesce("text", F.lit(""))))
