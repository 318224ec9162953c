"""The prefix trie of conversations, with totals over every subtree.

Conversations that begin with the same turns share a path from the root, and what
they share needs to be processed once.  A node is named by the exclusive or of its
turns' hashes, each taken with its depth, so the names on a path are running totals
that long conversations compute in parts.

Totals go up in bands of fixed height.  Each node adds its values to its ancestors
in the same band only; then the top nodes of all bands form a much smaller tree,
which is completed in the same way, and what it holds is added to the bands above.
A tree of depth d takes log(d) rounds, and no node is copied more than ``height`` times.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.support import join_small, stored

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["high", "low"]
TOTALS = ["n_leaves", "saved_tokens"]
#: Turns of one conversation that are put in order at once; longer ones are ordered in parts.
PART = 1000
MOST_BORROWED = 3


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, position (from 1), two hashes of role and text, and the text's words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")
    )
    rows = rows.withColumn("part", F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(1 << 62))))
    order = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = stored(
        rows.select(
            "conv_id", "part", F.row_number().over(order).cast("long").alias("position"),
            F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role").alias("b"), F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        ),
        "conversation-turns",
    )
    parts = rows.groupBy("conv_id", "part").agg(F.max("position").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("conv_id", "part", F.sum("n").over(earlier).alias("before")).where("before is not null")
    placed = join_small(rows, before, ["conv_id", "part"], "left")
    return placed.select("conv_id", (F.col("position") + F.coalesce("before", F.lit(0))).alias("position"), "a", "b", "words")


def with_shared_openings(turns: DataFrame, group: int) -> DataFrame:
    """Conversations rebuilt on the first turns of their group's first conversation:
    conv_id, depth (0 for the root), a, b, words.  How many turns are taken over (0 to 3)
    follows from a checksum of the id."""
    base = F.col("conv_id") - F.col("conv_id") % group
    taken = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_BORROWED + 1)
    openings = stored(turns.where((F.col("conv_id") == base) & (F.col("position") <= MOST_BORROWED)), "conversation-openings")
    lengths = openings.groupBy(F.col("conv_id").alias("base")).agg(F.count("*").alias("available"))
    own = join_small(turns.withColumn("base", base).withColumn("taken", taken).where("position > taken"), lengths, ["base"], "left")
    depth = F.col("position") - F.col("taken") + F.least("taken", F.coalesce("available", F.lit(0)))
    own = own.select("conv_id", depth.alias("depth"), "a", "b", "words")
    ids = turns.select("conv_id").distinct()
    borrowed = ids.withColumn("base", base).withColumn("taken", taken).join(openings.withColumnRenamed("conv_id", "base"), "base").where("position <= taken")
    zero = F.lit(0).cast("long")
    roots = ids.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("words"))
    return roots.union(borrowed.select("conv_id", F.col("position").alias("depth"), "a", "b", "words")).union(own)


def paths_of(turns: DataFrame, height: int) -> DataFrame:
    """Each conversation's node at every depth: conv_id, depth, the node, its parent, words."""
    deep = F.col("depth") > 0
    rows = turns.select(
        "conv_id", "depth", "words", F.floor(F.col("depth") / height).alias("band"),
        F.when(deep, F.xxhash64("depth", "a", "b")).otherwise(0).alias("x"), F.when(deep, F.xxhash64("b", "a", "depth")).otherwise(0).alias("y"),
    )
    rows = stored(rows, "conversation-hashes")
    bands = rows.groupBy("conv_id", "band").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    earlier = Window.partitionBy("conv_id").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    before = bands.select("conv_id", "band", F.bit_xor("x").over(earlier).alias("bx"), F.bit_xor("y").over(earlier).alias("by")).where("band > 0")
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("high", F.bit_xor("x").over(so_far)).withColumn("low", F.bit_xor("y").over(so_far))
    rows = join_small(rows, before, ["conv_id", "band"], "left").fillna(0, ["bx", "by"])
    rows = rows.withColumn("high", F.col("high").bitwiseXOR(F.col("bx"))).withColumn("low", F.col("low").bitwiseXOR(F.col("by")))
    parent = [F.col(k).bitwiseXOR(F.col(part)).alias(f"parent_{k}") for k, part in (("high", "x"), ("low", "y"))]
    return stored(rows.select("conv_id", "depth", *NODE, *parent, "words"), "conversation-paths")


def roll_up(paths: DataFrame, values: DataFrame, height: int) -> DataFrame:
    """``values`` (a node and TOTALS) summed over every node's subtree.

    A band holds ``height`` depths; the top nodes of the next band also stand at its foot."""
    depth = F.col("depth")
    band = F.floor(depth / height)
    at_top = (depth > 0) & (depth % height == 0)
    rows = paths.select("conv_id", "depth", *NODE, F.explode(F.when(at_top, F.array(band - 1, band)).otherwise(F.array(band))).alias("band"))
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select(*NODE, (depth == (F.col("band") + 1) * height).alias("foot"), F.collect_list(F.struct(*NODE)).over(so_far).alias("line"))
    lines = stored(rows.dropDuplicates([*NODE, "foot"]), "trie-lines")

    def added(lines: DataFrame, values: DataFrame) -> DataFrame:
        copies = lines.join(values, NODE).select(F.explode("line").alias("to"), *TOTALS)
        return copies.groupBy(*[F.col(f"to.{k}").alias(k) for k in NODE]).agg(*[F.sum(t).alias(t) for t in TOTALS])

    within = stored(added(lines.where("not foot"), values), "band-totals")
    if lines.where("foot").isEmpty():
        return within
    tops = paths.where(depth % height == 0).select("conv_id", (depth / height).cast("long").alias("depth"), *NODE)
    complete = roll_up(tops, within, height)
    below = added(lines.where("foot").withColumn("line", F.slice("line", 1, height)), complete)
    return stored(within.union(below).groupBy(*NODE).agg(*[F.sum(t).alias(t) for t in TOTALS]), "subtree-totals")


def digests_of_ends(paths: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there, in ascending
    order.  Ids are joined in blocks, which one task then reads one after the other."""
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", *NODE)).alias("last"))
    block = F.floor(F.col("conv_id") / PART).alias("block")
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = last.groupBy(*[F.col(f"last.{k}").alias(k) for k in NODE], block).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches):
        node, running = None, None
        for batch in batches:
            found = []
            for high, low, ids in zip(batch["high"], batch["low"], batch["ids"], strict=True):
                if (high, low) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    found.append((*node, running.hexdigest()))
                node, running = (high, low), hashlib.sha256(ids.encode())
            yield pd.DataFrame(found, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=[*NODE, "ends_sha256"])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids").mapInPandas(digest, "high long, low long, ends_sha256 string")


def build_trie(conversations: DataFrame, group: int = 20, height: int = 8) -> DataFrame:
    """The nodes of the trie of all conversations (conv_id, turn, role, text), after each took
    over the opening turns of its group of ``group`` ids.

    Returns one row per node: conv_id (the smallest of its members), depth, parent_conv_id (null
    for the root), n_convs, n_children, n_leaves and saved_tokens over its subtree (the words that
    needn't be processed again), and ends_sha256 of the ids that end there.

    Turns stand in the order of their number, null first, then of role and text; repeated
    rows count as turns of their own.  A null role or text is empty.  Rows without conv_id
    are left out, other columns are ignored, and an empty table has no nodes.
    """
    paths = paths_of(with_shared_openings(numbered_turns(conversations), group), height)
    parents = [f"parent_{k}" for k in NODE]
    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.max("words").alias("words"), *[F.max(p).alias(p) for p in parents],
    )
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(*[F.col(p).alias(k) for p, k in zip(parents, NODE, strict=True)]).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie-nodes")
    saved = (F.col("n_convs") - 1) * F.col("words")
    totals = roll_up(paths, nodes.select(*NODE, (F.col("n_children") == 0).cast("long").alias("n_leaves"), saved.alias("saved_tokens")), height)
    above = nodes.where("n_children > 0").select(*[F.col(k).alias(p) for p, k in zip(parents, NODE, strict=True)], F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, NODE).join(digests_of_ends(paths), NODE, "left").join(above, parents, "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", *TOTALS,
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
