"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written to the cluster's shared
folder: toxic documents go, then those that fail the quality rules, then all but
one of each group of near duplicates; what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcast.llm.mixture_packing import pack_documents
from revcast.llm.near_duplicates import link_near_duplicates
from revcast.llm.quality_forest import without_poor
from revcast.llm.support import join_small, stored
from revcast.llm.toxicity import learn_toxicity, without_toxic
from revcast.llm.vocabulary import BYTE_BPE_FILE, vocabulary_path
from revcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic, each row judged by its own text alone.

    Rows without text stay; repeated rows stay or go together; an empty table stays empty."""
    return without_toxic(docs, learn_toxicity(docs, read_table(spark, sf_dir, "labels").select("doc_id", "toxic")))


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged by its own text alone.

    Rows without text go; repeated rows stay or go together; an empty table stays empty."""
    return without_poor(docs, read_table(spark, sf_dir, "labels").select("doc_id", "quality"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id, and all others.

    Rows are told apart by a key of their own, so missing and repeated ids do no harm: of repeated
    rows one stays.  Rows without words are nobody's duplicates.  An empty table stays empty."""
    key = "row_key"
    while key in docs.columns:
        key += "_"
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = stored(link_near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id"), "duplicate-groups")
    shared = groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1").select("component_id")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)
    members = stored(groups.join(shared, "component_id").join(keyed.select("doc_id", key), key), "duplicate-rows")
    first = members.groupBy("component_id").agg(F.min(order)[key].alias(key)).select(key)
    return join_small(keyed, members.select(key).join(first, key, "left_anti"), [key], "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in full sequences that each hold the corpus's mixture of sources.

    Rows without text or id are packed like others; an empty table gives no sequences."""
    return pack_documents(docs, vocabulary_path(BYTE_BPE_FILE))


STAGES = [("toxicity", drop_toxic), ("quality rules", drop_poor), ("near duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, over all documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
