"""The draw towards a target against plain Python.  All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from revcast.llm.queries import documents_near_benchmark
from revcast.llm.target_sampling import draw_towards_target
from tests.conftest import tables_dir


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(texts, target, longest, buckets=10_000, percent=10, seed=2024):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    corpus = Counter(bucket(f) for _, text in texts for f in features(text, longest)[1])
    wanted = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    s_all, t_all = corpus.total(), wanted.total()
    rows = []
    for doc_id, text in texts:
        n_words, found = features(text, longest)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets)))) for b in map(bucket, found)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([n_words, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
    order = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], r[1] is None, r[1]))
    for rank, row in enumerate(order[: percent * len(order) // 100], 1):
        row[5] = rank
    return sorted(map(str, (tuple(r[1:]) for r in rows)))


@pytest.mark.parametrize("longest, percent", [(1, 10), (2, 55), (3, 100)])
def test_draw_equals_plain_python(spark, longest, percent):
    choose = random.Random(2)
    words = ["The", "café", "漢字", "a1", "don't", "x-y", "end.", "rare"]
    texts = [(i, " ".join(choose.choices(words, k=choose.randint(0, 60)))) for i in range(300)]
    texts += [(400, None), (401, " .,; "), (None, "no id " * 30), (402, "long " * 50_000), (5, texts[5][1]), (5, texts[5][1])]
    documents = spark.createDataFrame([(*row, 1, "x") for row in texts], "doc_id long, text string, score long, segment string").repartition(5)
    target = spark.createDataFrame([("the café is rare",), (None,)], "text string")
    found = draw_towards_target(documents, target, longest=longest, percent=percent)
    assert sorted(str(tuple(row)) for row in found.collect()) == plain_draw(texts, ["the café is rare"], longest, percent=percent)


def test_empty_tables(spark):
    documents, nobody = spark.createDataFrame([(1, "word " * 20)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, text string")
    assert draw_towards_target(nobody, documents).count() == 0
    assert [row.doc_id for row in draw_towards_target(documents, nobody, percent=100).collect()] == [1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    texts = [tuple(r) for r in spark.read.parquet(f"{tables_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{tables_dir(folder)}/benchmark.parquet").collect()]
    found = documents_near_benchmark(spark, tables_dir(folder))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(str(tuple(row)) for row in found.collect()) == plain_draw(texts, target, 1)
