"""Fingerprints and their links against brute force.  All texts are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from revcast.llm import fingerprints
from revcast.llm.fingerprints import codewords, link_fingerprints, meeting_keys
from revcast.llm.queries import fingerprint_groups
from tests.conftest import tables_dir


def plain_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """``prints``: (doc_id, fingerprint) rows; the smallest doc_id reachable from each fingerprint."""
    members = defaultdict(list)
    for doc_id, value in prints:
        members[value].append(doc_id)
    left, found = set(members), {}
    while left:
        group, reached = [], [left.pop()]
        while reached:
            at = reached.pop()
            group.append(at)
            near = {other for other in left if (other ^ at).bit_count() <= 4}
            left -= near
            reached += near
        ids = [i for value in group for i in members[value] if i is not None]
        found |= dict.fromkeys(group, min(ids, default=None))
    return found


def check(found, texts, size):
    prints = [(doc_id, plain_fingerprint(text, size)) for doc_id, text in texts]
    smallest = plain_components(prints)
    want = [(doc_id, f"{value:016x}", smallest[value]) for doc_id, value in prints]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, want))


def test_every_word_is_near_one_codeword():
    words = np.random.default_rng(0).integers(0, 1 << 23, 2000)
    code = np.unique(codewords(np.arange(1 << 23)))
    assert len(code) == 4096
    remainder = fingerprints.REMAINDERS[codewords(words)]
    nearest = (codewords(words) << 11) | remainder
    assert np.bitwise_count(nearest ^ words).max() == 3


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    choose = random.Random(1)
    prints, pairs = [], 4000
    for n in range(pairs):
        one, bits = choose.getrandbits(64), choose.sample(range(64) if n % 2 else range(20, 30), 1 + n % 4)
        prints += [one, one ^ sum(1 << b for b in bits)]
    keys, rows = meeting_keys(np.array(prints, np.uint64).view(np.int64))
    found = [set() for _ in prints]
    for key, row in zip(keys.tolist(), rows.tolist(), strict=True):
        found[row].add(key)
    assert all(found[2 * n] & found[2 * n + 1] for n in range(pairs))
    assert sum(map(len, found)) == len(keys)


def made_up_texts():
    choose = random.Random(5)
    words = ["".join(choose.choices("abcdefgh", k=5)) for _ in range(300)]
    base = choose.choices(words, k=400)
    texts = [None, "", " \t ", "Too few", "too FEW", "x " * 30_000, "漢字 é", *[" ".join(choose.choices(words, k=choose.randint(1, 60))) for _ in range(60)]]
    for _ in range(150):
        copy = list(base)
        for _ in range(choose.randint(0, 6)):
            copy[choose.randrange(len(copy))] = choose.choice(words)
        texts.append(" ".join(copy))
    return [*enumerate(texts), (3, "too few"), (None, ""), (None, "nobody else has this text"), (7, texts[9])]


@pytest.mark.parametrize("crowd", [4096, 5])
def test_groups_equal_brute_force(spark, crowd):
    texts = made_up_texts()
    documents = spark.createDataFrame([(*row, "x", 1) for row in texts], "doc_id long, text string, fingerprint string, root long")
    check(link_fingerprints(documents, size=4, crowd=crowd), texts, 4)


def test_no_documents_give_no_rows(spark):
    assert link_fingerprints(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables(spark, folder):
    texts = [tuple(r) for r in spark.read.parquet(f"{tables_dir(folder)}/documents.parquet").select("doc_id", "text").collect()]
    found = fingerprint_groups(spark, tables_dir(folder))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    check(found, texts, 4)
