"""Operators on small tables that the tests build, against brute force, round
trips and held-out rows.  All texts, pages and insults are made up for the tests."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from revcast.llm.bpe_joining import encode_and_decode
from revcast.llm.host_reputation import judge_urls
from revcast.llm.main_text import INLINE, extract_main_text, pieces
from revcast.llm.mixture_packing import pack_documents
from revcast.llm.near_duplicates import link_near_duplicates, pairs_at_rare_shingles
from revcast.llm.nearest_vectors import find_nearest
from revcast.llm.quality_forest import judge_quality
from revcast.llm.queries import near_duplicate_groups
from revcast.llm.token_counts import PieceCounter, count_tokens, piece_scores, pieces_path
from revcast.llm.token_files import Huffman, code_lengths, read_token_files, write_token_files
from revcast.llm.toxicity import score_toxicity
from revcast.llm.vocabulary import BYTE_BPE_FILE, WORD_BPE_FILE, vocabulary_path
from revcast.sources.tables import new_workspace
from tests.conftest import tables_dir

DOCUMENTS = "doc_id long, text string, source string, ids string, score double, root long"
LONG = "".join(random.Random(1).choices("abcde", k=60_000))
TEXTS = [None, "", "  \n ", "Hello, World! it's 12 o'clock", "naïve café Ωμέγα 漢字 🙂", "<|endoftext|> inside", LONG, "word " * 12_000, "same text here", "same text here"]


def words(seed, n):
    return " ".join("".join(random.Random(f"{seed}-{i}").choices("aeiounrstlm", k=6)) for i in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts, repeated rows, a row without id, and extra columns named like the operators' own."""
    rows = [(i, text, "ab"[i % 2] if i % 3 else None, "x", 1.0, 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", "a", "x", 1.0, 7)], DOCUMENTS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def library_ids(name, text):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, tokenizer.encode(text or "", add_special_tokens=False).ids


def test_long_texts_encode_in_parts_as_in_one_go(documents, empty):
    found = encode_and_decode(documents, vocabulary_path(BYTE_BPE_FILE), long_text=1000, part_bytes=512).collect()
    assert len(found) == documents.count()
    for row in found:
        if row.doc_id is not None:
            tokenizer, ids = library_ids(BYTE_BPE_FILE, TEXTS[row.doc_id])
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_and_decode(empty, vocabulary_path(BYTE_BPE_FILE)).count() == 0


def test_packing_places_every_token_once(documents, empty):
    pieces = pack_documents(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary_path(BYTE_BPE_FILE), length=64, shortest=8, windows=16)
    by_document, by_sequence = {}, {}
    for row in pieces.collect():
        by_document.setdefault(row.doc_id, []).append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        by_sequence.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for doc_id, text in enumerate(TEXTS):
        assert list(itertools.chain(*(ids for _, ids in sorted(by_document[doc_id])))) == [*library_ids(BYTE_BPE_FILE, text)[1], 0]
    for parts in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(parts)))
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0
    assert pack_documents(empty, vocabulary_path(BYTE_BPE_FILE)).count() == 0


@pytest.mark.parametrize("sources, shortest", [(20, 8), (3000, 8), (1, 1)])
def test_sequences_are_full_and_hold_all_sources(spark, sources, shortest):
    texts = [(i, words(i, 30 + i % 50), f"s{i % sources}") for i in range(max(2000, sources))]
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string, source string"), vocabulary_path(BYTE_BPE_FILE), length=256, shortest=shortest, windows=8)
    found = rows.select("sequence_id", "offset", "length", "source", "doc_tokens", "start").toPandas().sort_values(["sequence_id", "offset"])
    lengths = found.groupby("sequence_id")["length"].sum()
    assert (found["offset"] == found.groupby("sequence_id")["length"].cumsum() - found["length"]).all()
    full = lengths.sum() // 256
    assert (lengths[:full] == 256).all() and lengths.index.tolist() == list(range(len(lengths))) and all(n & (n - 1) == 0 for n in lengths[full:])
    assert lengths.sum() == found.loc[found["start"] == 0, "doc_tokens"].sum()
    if sources == 20:
        in_each = found[found["sequence_id"] < full].groupby(["sequence_id", "source"])["length"].sum().unstack(fill_value=0)
        assert (in_each > 0).mean().mean() > 0.95 and in_each.to_numpy().max() < 3 * 256 / 20


def test_token_files_round_trip(spark, documents, empty):
    path = new_workspace(spark, "token-files")
    write_token_files(documents, vocabulary_path(WORD_BPE_FILE), path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == [0, *itertools.accumulate(row.n_tokens for row in rows)][:-1]
    assert [row.doc_id for row in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(TEXTS))]
    for row in rows[1:]:
        assert np.frombuffer(row.ids, "<u4").tolist() == [*library_ids(WORD_BPE_FILE, TEXTS[row.doc_id])[1], 2]
    path = new_workspace(spark, "token-files")
    write_token_files(empty, vocabulary_path(WORD_BPE_FILE), path)
    assert read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("counts", [[5], [1, 0, 1], [2**k for k in range(30)], [7] * 300])
def test_codes_are_complete_limited_and_decodable(counts):
    lengths = code_lengths(np.array(counts), 18)
    used = lengths[lengths > 0]
    assert used.max() <= 18 and (len(used) == 1 or sum(2.0**-n for n in used.tolist()) == 1)
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 5000).astype("<u2")
    code = Huffman(lengths)
    for n in (0, 1, 255, 257, 5000):
        assert (code.decode(*code.encode(ids[:n]), n) == ids[:n]).all()


def test_token_counts_equal_the_library_model(documents, empty):
    scores = piece_scores(pieces_path())
    model = Unigram([("<unk>", 0.0), *scores.items()], 0, False)
    counter = PieceCounter(scores)
    for word in set(" ".join(text or "" for text in TEXTS if text != LONG).split()) | {LONG[:500]}:
        if all(c in scores for c in word):
            assert counter.count([word]) == [len(model.tokenize("▁" + word))]
    rows = count_tokens(documents, pieces_path()).collect()
    assert len(rows) == documents.count() and {row.n_tokens for row in rows if row.doc_id in (0, 1, 2)} == {0}
    assert count_tokens(empty, pieces_path()).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    source = np.random.default_rng(3)
    vectors = {i: source.normal(size=8).round(2).tolist() for i in range(300)} | {i: [0.5] * 8 for i in range(300, 500)}
    odd = [(None, [1.0] * 8), (900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (7, vectors[7])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<float>").withColumn("score", F.lit("x"))
    found = {(row.query_id, row.rank): (row.vec_id, row.score) for row in find_nearest(table, F.col("vec_id") % 20 == 0, pivots=9).collect()}
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in vectors.items()}
    for query in range(0, 500, 20):
        ranked = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert [found[query, k + 1] for k in range(5)] == [(i, -score) for score, i in ranked]
    assert len(found) == 125
    assert find_nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_near_duplicates_equal_brute_force(spark, documents, empty):
    base = [words(k, 60) for k in range(6)]
    texts = {}
    for k, text in enumerate(base):  # copies that drift away step by step, so that links form chains
        for step in range(12):
            texts[len(texts)] = text
            text = " ".join(f"new{k}{step}" if i == step * 5 else w for i, w in enumerate(text.split()))
    sets = {i: {tuple(t.split()[a : a + 5]) for a in range(len(t.split()) - 4)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = link_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == root
    odd = link_near_duplicates(documents).collect()
    assert len(odd) == documents.count()
    assert {row.doc_id: row.component_id for row in odd if row.doc_id is not None} == {**{i: i for i in range(10)}, 9: 8}
    assert link_near_duplicates(empty).count() == 0


INSULTS = ["grumbledork", "snotweasel", "flapdoodler"]


def test_toxicity_finds_hidden_insults_and_spares_clean_texts(spark, documents, empty):
    rows = []
    for i in range(900):
        text = words(i % 300, 40).split()
        if i % 3 == 0:
            text[i % 40] = INSULTS[i // 3 % 3]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    disguised = ["you grumble-dork", "you s n o t w e a s e l", "you flapxdoodler", "you grumbledorks"]
    around = words(7000, 8).split(), words(7001, 8).split()  # an insult amid a long string without spaces
    disguised += [joint.join([*around[0], insult, *around[1]]) for joint, insult in zip(["", ".", "/", "_"], [*INSULTS, "grumble-dork"], strict=True)]
    table = spark.createDataFrame([*rows, *((1000 + i, words(5000 + i, 30) + " " + text, None) for i, text in enumerate(disguised))], "doc_id long, text string, toxic int")
    found = {row.doc_id: row for row in score_toxicity(table, table.select("doc_id", "toxic")).collect()}
    held_out = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i].held_out for i in held_out) and sum(row.held_out for row in found.values() if row.doc_id < 900) == len(held_out)
    assert np.mean([found[i].predicted == rows[i][2] for i in held_out]) > 0.97
    assert [found[1000 + i].predicted for i in range(len(disguised))] == [1] * len(disguised)
    unlabelled = score_toxicity(documents, table.select("doc_id", "toxic").limit(0)).collect()
    assert len(unlabelled) == documents.count() and {row.score for row in unlabelled} == {0.0}
    assert score_toxicity(empty, table.select("doc_id", "toxic")).count() == 0


def test_quality_keeps_prose_and_drops_junk(spark, documents, empty):
    prose = [(i, words(i, 80), 1) for i in range(300)]
    junk = [(300 + i, " ".join(w + "%$#" for w in words(300 + i, 80).split()), 0) for i in range(40)]
    refrain = [(400, "la la la la la la la la la " * 10, 0), (401, "short", 1), (402, None, None)]
    table = spark.createDataFrame([*prose, *junk, *refrain], "doc_id long, text string, quality int")
    kept = {row.doc_id: row.kept for row in judge_quality(table, table.select("doc_id", "quality")).collect()}
    assert sum(kept[i] for i in range(300)) >= 297 and not any(kept[i] for i in range(300, 340))
    assert not kept[400] and not kept[401] and not kept[402]
    assert judge_quality(documents, table.select("doc_id", "quality")).count() == documents.count()
    assert judge_quality(empty, table.select("doc_id", "quality")).count() == 0


def test_main_text_is_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy now</div>"
        "<article><h1>A &amp; B</h1><p>First  part<br>goes\non.</p><p>Second &lt;part&gt;.</p><div class=comments><p>Nice!</p></div></article><footer>&copy; us</footer></body></html>"
    )
    rows = [(i, "u", page) for i in range(20)] + [(90, None, None), (91, "u", ""), (92, "u", "<p"), (None, "u", page)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1))).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.text == ("" if row.page_id in (90, 91, 92) else "A & B\nFirst part goes on.\nSecond <part>.")


@pytest.mark.parametrize(
    "page",
    [
        "<body><div class='content has-sidebar'><article><p>One two.<p>Three.</article></div></body>",
        "<body><div class=sidebar><p>Links</p><article><p>One two.<p>Three.</article></div></body>",
        "<body><form><article><p>One two.</p><p>Three.</p></article></form></body>",
        "<body><article><p class=notice>Beware<p>One two.</p><p>Three.</p></article></body>",
        "<body><p class=notice>Beware<p>One two.</p><p>Three.</p></body>",
        "<body><article><ul><li class=share>Share<li>One two.<li>Three.</ul></article></body>",
        "<body><article><p>One <span class='search-term'>two</span>.</p><p>Three.</p><div class=comments><article>Nice!</article></div></article></body>",
    ],
)
def test_only_parts_beside_the_article_are_left_out(page):
    text = " ".join("".join(text or " " * (tag.lstrip("/") not in INLINE) for tag, text in pieces(page)).split())
    assert text.removeprefix("Links ") == "One two. Three."


@pytest.mark.parametrize(
    "part",
    [
        '<p>See <a title="The hidden valley">this guide</a> first.</p>', '<p title="a hidden gem">A hidden gem.</p>', '<h2 id="search">Search</h2>',
        '<section class="related-work"><p>Earlier work.</p></section>', '<table id="share-prices"><tr><td>Prices</td></tr></table>', "<p data-x='display: none'>Shown</p>",
    ],
)
def test_words_in_attributes_hide_nothing(part):
    shown = [text for tag, text in pieces(part) if not tag]
    assert "".join(shown) == re.sub("<[^>]*>", "", part)


@pytest.mark.parametrize("part", ["<p hidden>no</p>", '<div style="color: red; display:none">no</div>', '<div class="x site-footer">no</div>', '<ul class="related-links"><li>no</ul>', '<div class="ad">no</div>'])
def test_hidden_and_side_parts_are_left_out(part):
    assert not [text for tag, text in pieces(part) if not tag]


def test_hosts_with_many_bad_pages_are_blocked(spark):
    rows = [(i, f"http://{'bad' if i % 2 else 'good'}.example.org/{i}") for i in range(400)] + [(900, None), (901, "no host"), (902, "x://A.example.com?q"), (None, "http://new.example.org")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("rule", F.lit("x"))
    labels = spark.range(200).select(F.col("id").alias("page_id"), (F.col("id") % 2).cast("int").alias("bad"))
    found = {row.page_id: row for row in judge_urls(pages, labels, {"com/": "allow"}).collect()}
    assert all(found[i].verdict == ("block" if i % 2 else "allow") for i in range(400))
    assert [found[i].verdict for i in (900, 901, 902, None)] == ["allow"] * 4
    assert (found[902].host, found[902].path, found[902].rule) == ("a.example.com", "", None)
    assert judge_urls(pages.limit(0), labels, {}).count() == 0


@pytest.mark.parametrize("suffix", ["org", "co.uk"])
def test_hosts_without_labels_are_judged_by_their_domain(spark, suffix):
    sites = [f"{name}.{suffix}" for name in ("a.bad", "b.bad", "c.good", "d.good")]
    rows = [(i, f"http://{sites[i % 4]}/{i}") for i in range(400)] + [(900, f"http://new.bad.{suffix}/"), (901, f"http://new.good.{suffix}/"), (902, f"http://other.{suffix}/"), (903, "http://other.net/")]
    labels = spark.range(400).select(F.col("id").alias("page_id"), (F.col("id") % 4 < 2).cast("int").alias("bad"))
    found = {row.page_id: row for row in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), labels, {}).collect()}
    assert [found[i].verdict for i in range(900, 904)] == ["block", "allow", "allow", "allow"]
    assert found[901].bad_rate < 0.1 < found[902].bad_rate < 0.9 < found[900].bad_rate


def test_pipeline_keeps_one_clean_copy(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(folder + "/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, folder)
        assert docs.columns == columns, name
        assert 0.5 * before < docs.count() <= before, name
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_judges_rows_with_missing_or_repeated_ids(spark, tmp_path):
    import corpus_pipeline

    good, other, junk = words(1, 80), words(2, 80), "short"
    labels = spark.createDataFrame([(i, 1, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = [(None, good), (None, good), (None, junk), (5, other), (5, other), (5, junk), (6, good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = corpus_pipeline.drop_poor(spark, docs, str(tmp_path))
    assert sorted(row.text for row in docs.collect()) == sorted([good] * 3 + [other] * 2)
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(map(tuple, docs.collect())) == [(5, other), (6, good)]


@pytest.mark.parametrize("own, met", [(15, 0), (5, 1)])
def test_texts_meet_only_if_enough_is_left_in_common(spark, own, met):
    """Of 100 words, ``own`` are in one text only; they are the rarest, so the texts first meet after them."""
    common = " ".join(f"common{i}" for i in range(100 - own))
    texts = [(doc_id, f"{common} " + " ".join(f"own{doc_id}x{i}" for i in range(own))) for doc_id in (1, 2)]
    ids = spark.createDataFrame([(1, 100, 1), (2, 100, 2)], "id long, n_shingles long, root long")
    assert pairs_at_rare_shingles(ids, spark.createDataFrame(texts, "doc_id long, text string"), 1, 80).count() == met


def test_texts_around_a_common_passage_are_told_apart(spark):
    """Many texts hold one passage, some nearly nothing else; only some of them are near duplicates."""
    passage, texts = words("passage", 60).split(), {}
    for i in range(120):
        own = words(f"own{i // 2}", i % 40 // 2).split()
        texts[i] = " ".join(([f"odd{i}"] if i % 3 == 0 else []) + own + passage[: 60 - i % 7])
    sets = {i: {tuple(t.split()[a : a + 4]) for a in range(len(t.split()) - 3)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    found = link_near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=4).collect()
    assert {row.doc_id: row.component_id for row in found} == root and len(set(root.values())) > 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_of_whole_tables(spark, folder):
    texts = [(r.doc_id, (r.text or "").encode().lower().split()) for r in spark.read.parquet(f"{tables_dir(folder)}/documents.parquet").collect()]
    sets = {i: {b" ".join(t[a : a + 4]) for a in range(max(1, len(t) - 3))} for i, t in texts if t}
    holders, root = {}, {i: i for i, _ in texts}
    for i, shingles in sets.items():
        for shingle in shingles:
            holders.setdefault(shingle, set()).add(i)
    for a in sets:
        for b in set().union(*(holders[s] for s in sets[a])):
            if a < b and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicate_groups(spark, tables_dir(folder))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {row.doc_id: row.component_id for row in found.collect()} == root
