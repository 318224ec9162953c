"""How many tokens texts have under a unigram model.

The likeliest split of a word into pieces is found letter by letter: the best
score of each prefix follows from those of shorter ones.  Words that begin alike
share these scores.  Visiting the distinct words in sorted order walks their trie
depth first, so each shared prefix is scored once, and each word's count is read
off where it ends.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame

from revcast.llm.support import in_chunks, with_null_ids, with_plain_ids

PIECES_FILE = "piece_bpe_32k.model"
#: Marks a word's start in the vocabulary.
WORD_START = "▁"
#: A letter outside the vocabulary scores this much below the rarest piece.
UNKNOWN = 10.0
MEMO = 400_000


def pieces_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES_FILE)


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece.  The file ranks its pieces by frequency and
    has no probabilities, so they follow from the ranks by Zipf's law."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    ranks = 1 - np.array([model.get_score(i) for i in ids])
    scores = -np.log(ranks) - np.log(np.sum(1 / ranks))
    return {model.id_to_piece(i): float(score) for i, score in zip(ids, scores, strict=True)}


class PieceCounter:
    """Counts the pieces of words and remembers many of them."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores))
        self.unknown = min(scores.values()) - UNKNOWN
        self.known: dict[str, int] = {}

    def count_all(self, words: list[str]) -> dict[str, int]:
        """Pieces of each distinct word.  A letter outside the vocabulary takes a piece for each of its bytes."""
        scores, longest, found = self.scores, self.longest, {}
        path, best, pieces = "", [0.0], [0]  # from the root to the last word's end
        for word in sorted(words):
            spelt = WORD_START + word
            shared = len(os.path.commonprefix((path, spelt)))
            del best[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(spelt) + 1):
                top, n = best[end - 1] + self.unknown, pieces[end - 1] + len(spelt[end - 1].encode("utf-8", "replace"))
                for start in range(max(0, end - longest), end):
                    score = scores.get(spelt[start:end])
                    if score is not None and best[start] + score > top:
                        top, n = best[start] + score, pieces[start] + 1
                best.append(top)
                pieces.append(n)
            path, found[word] = spelt, pieces[-1]
        return found

    def count(self, texts: list[str]) -> list[int]:
        split = [text.split() for text in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > MEMO:
            self.known, new = {}, set().union(*split)
        self.known.update(self.count_all(list(new)))
        return [sum(map(self.known.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """One counter for each worker process and file."""
    return PieceCounter(piece_scores(path))


def count_tokens(documents: DataFrame, pieces: str) -> DataFrame:
    """Tokens of every whole text.

    ``pieces``: path of a sentencepiece file that every worker can read.  Words are
    runs without white space.  Returns doc_id and n_tokens, one row for each input
    row: null and empty texts have none.  Other columns are ignored; an empty table
    gives no rows.
    """

    def count(batches):
        counter = piece_counter(pieces)
        for ids, texts in in_chunks(batches):
            yield pd.DataFrame({"doc_id": ids, "n_tokens": counter.count(texts)})

    return with_null_ids(with_plain_ids(documents).mapInPandas(count, "doc_id long, n_tokens long"))
