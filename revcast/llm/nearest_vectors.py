"""Exact search for the vectors with the highest inner products.

Vectors are grouped by the nearest of some pivots (a Voronoi diagram), and each
cell is summarised by its radius and longest vector.  A query first meets a block
of its own cell, which bounds its k-th best score from below.  A cell whose summary
bounds all its scores from above by less is left out; the query goes to the blocks
of all other cells, where it is solved locally.  Nothing is approximated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcast.llm.support import stored

#: Vectors in a block, and queries that meet a block at once, about.
BLOCK_ROWS = 8192
QUERY_ROWS = 50_000


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of equal width; what a shorter vector lacks counts as 0."""
    if not len(vectors):
        return np.zeros((0, width), np.int64)
    lengths = vectors.map(len)
    if (lengths == width).all():
        return np.stack(vectors.tolist()).astype(np.int64)
    return np.array([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in vectors])


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products.  Floating point is faster, and exact up to 2**53."""
    largest = [float(np.abs(x).max(initial=0)) for x in (left, right)]
    if largest[0] * largest[1] * max(1, left.shape[1]) < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def best_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of one block; of equal scores, the smaller ids."""
    rows = rows.sort_values("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"], width)
    query_ids, wanted = queries["query_id"].to_numpy(), matrix(queries["vector"], width)
    found = []
    for start in range(0, len(query_ids) if len(ids) else 0, 256):
        own = query_ids[start : start + 256]
        scores = products(wanted[start : start + 256], vectors)
        is_own = own[:, None] == ids[None, :]
        lowest = np.iinfo(np.int64).min
        scores[is_own] = lowest
        limit = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(own), lowest)
        query, row = np.nonzero((scores >= limit[:, None]) & ~is_own)
        score = scores[query, row]
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        top = place < k
        found.append(pd.DataFrame({"query_id": own[query[top]], "vec_id": ids[row[top]], "score": score[top]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def whole_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """vec_id and vector (components times ``scale``, rounded down), without rows
    that lack an id or a vector or hold a null or non-finite component."""
    infinite = F.lit(float("inf"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == infinite))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")
    )


def find_nearest(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256, pivots: int = 128) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` other rows with the highest inner product.

    ``is_query``: a condition on vec_id.  Returns query_id, rank (from 1), vec_id
    and score; fewer ranks if there are fewer rows; of equal scores, the smaller
    vec_id comes first.  Components are scaled and rounded down to whole numbers, so scores
    are exact.  Rows without an id or vector, or with a null or non-finite
    component, take no part.  A shorter vector counts as filled up with zeros.
    Repeated rows count once, and rows with the query's id aren't found for it.
    Other columns are ignored; an empty table gives no rows.
    """
    schema = "query_id long, rank int, vec_id long, score long"
    whole = whole_vectors(embeddings, scale)
    chosen = whole.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(pivots).toPandas()
    if chosen.empty:
        return embeddings.sparkSession.createDataFrame([], schema)
    width = whole.agg(F.max(F.size("vector"))).first()[0]
    centres = matrix(chosen["vector"], width).astype(float)

    def assign(batches):
        """The nearest pivot, the distance to it, and the vector's length."""
        for batch in batches:
            vectors = matrix(batch["vector"], width).astype(float)
            distances = ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)
            yield batch.assign(cell=distances, distance=np.linalg.norm(vectors - centres[distances], axis=1), norm=np.linalg.norm(vectors, axis=1))

    cells = stored(whole.mapInPandas(assign, "vec_id long, vector array<long>, cell int, distance double, norm double"), "vector-cells")
    # One row for each pivot.
    summary = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius"), F.max("norm").alias("longest")).toPandas()
    blocks = dict(zip(summary["cell"].tolist(), (-(-summary["n"] // BLOCK_ROWS)).tolist(), strict=True))
    n_blocks = F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("cell"))
    asked = cells.where(is_query)
    chunks = -(-max(1, asked.count()) // QUERY_ROWS)

    dealt = cells.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), n_blocks).alias("block"))
    home = asked.select(F.col("vec_id").alias("query_id"), "vector", "cell", F.pmod(F.xxhash64("vec_id"), n_blocks).alias("block")).distinct()

    def solve(key: tuple, queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return best_in_block(queries, rows, k, width)

    found = "query_id long, vec_id long, score long"
    near = home.groupBy("cell", "block").cogroup(dealt.groupBy("cell", "block")).applyInPandas(solve, found).distinct()
    bounds = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("at_least"))

    number, radius, longest = (summary[c].to_numpy() for c in ("cell", "radius", "longest"))

    def send(batches):
        """The blocks of all cells that may hold one of the query's best."""
        for batch in batches:
            vectors = matrix(batch["vector"], width).astype(float)
            norms = np.linalg.norm(vectors, axis=1)[:, None]
            at_most = np.minimum(vectors @ centres[number].T + norms * radius, norms * longest)
            needed = at_most * (1 + 1e-9 * np.sign(at_most)) + 1 >= batch["at_least"].fillna(-np.inf).to_numpy(float)[:, None]
            query, cell = np.nonzero(needed)
            rows = batch[["query_id", "vector"]].iloc[query].assign(cell=number[cell])
            yield rows.assign(blocks=rows["cell"].map(blocks))

    sent = (
        home.select("query_id", "vector").join(bounds, "query_id", "left")
        .mapInPandas(send, "query_id long, vector array<long>, cell int, blocks long")
        .select("query_id", "vector", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("query_id"), F.lit(chunks)).alias("chunk"))
    )
    spread = dealt.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)).cast("array<long>")))
    keys = ["cell", "block", "chunk"]
    best = sent.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInPandas(solve, found).distinct()
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
