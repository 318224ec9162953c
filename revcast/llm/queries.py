"""The operators applied to whole tables, with the parameters for production.

Every function takes the session and the folder of the input tables.  Long
results (ids, decoded texts) are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.bpe_joining import encode_and_decode
from revcast.llm.conversation_trie import build_trie
from revcast.llm.fingerprints import link_fingerprints
from revcast.llm.host_reputation import host_and_path, judge_urls
from revcast.llm.main_text import extract_main_text
from revcast.llm.mixture_packing import pack_documents
from revcast.llm.near_duplicates import link_near_duplicates
from revcast.llm.nearest_vectors import find_nearest
from revcast.llm.quality_forest import judge_quality
from revcast.llm.target_sampling import draw_towards_target
from revcast.llm.token_counts import count_tokens, pieces_path
from revcast.llm.token_files import read_token_files, write_token_files
from revcast.llm.toxicity import score_toxicity
from revcast.llm.vocabulary import BYTE_BPE_FILE, WORD_BPE_FILE, vocabulary_path
from revcast.sources.tables import new_workspace, read_table

#: Sites and languages that are always or never taken.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens that each hold the corpus's mixture of sources."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_path(BYTE_BPE_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled ones."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels").select("doc_id", "toxic"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the byte-level vocabulary and decoded again."""
    encoded = encode_and_decode(read_table(spark, tables_dir, "documents"), vocabulary_path(BYTE_BPE_FILE))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens under a unigram model."""
    return count_tokens(read_table(spark, tables_dir, "documents"), pieces_path())


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' token ids written to compressed files and read back."""
    path = new_workspace(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), vocabulary_path(WORD_BPE_FILE), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return find_nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule statistics and whether it is kept."""
    return judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, by sets of four-word shingles."""
    return link_near_duplicates(read_table(spark, tables_dir, "documents"), size=4)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url judged by fixed rules, else by its host's labelled pages.

    The first number in a page's path is the id of the document made from it.  A
    document of low quality or a toxic one counts against its host."""
    pages = read_table(spark, tables_dir, "pages")
    document = F.regexp_extract(host_and_path(F.col("url"))[1], r"/(\d{1,18})(?!\d)", 1).try_cast("long")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.expr("int(quality = 0 or toxic = 1)").alias("bad"))
    outcomes = pages.select("page_id", document.alias("doc_id")).join(labels, "doc_id").select("page_id", "bad")
    return judge_urls(pages, outcomes, URL_RULES)


def conversation_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations."""
    return build_trie(read_table(spark, tables_dir, "conversations"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint over four-word shingles and its group of close ones."""
    return link_fingerprints(read_table(spark, tables_dir, "documents"), size=4)


def documents_near_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by the likeness of their words to the benchmark's."""
    return draw_towards_target(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), longest=1)
