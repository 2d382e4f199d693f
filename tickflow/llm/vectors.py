"""Exact search for the vectors with the greatest inner product.

Queries and candidates meet in blocks. A block keeps its candidates by dimension:
one row holds a component of all of them. Scores grow over a few dimensions at a
time. What the remaining dimensions can still add or take away is at most the
product of the two vectors' remaining lengths, so candidates that can't reach the
best ones any more are dropped and the next dimensions are read for the others only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates or queries, and dimensions that are added between two checks.
BLOCK_VECTORS, BLOCK_DIMENSIONS = 4096, 16
FOUND = "query_id long, vec_id long, score long"
LONGEST = (1 << 63) - 1


def best_in_block(query: np.ndarray, columns: np.ndarray, lengths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all columns that can be among the ``k`` best, ties included.

    ``columns`` has a row for each dimension, ``lengths`` one for each block of them: how long each column is from there on.
    """
    alive, scores, least = np.arange(columns.shape[1]), np.zeros(columns.shape[1]), -np.inf
    for block, start in enumerate(range(0, len(query), BLOCK_DIMENSIONS)):
        end = start + BLOCK_DIMENSIONS
        part = columns[start:end] if len(alive) == columns.shape[1] else columns[start:end, alive]
        scores = scores + query[start:end] @ part
        if len(alive) <= k:
            continue
        if not block:  # the most promising ones, worked out to the end, give a first limit
            first = np.argpartition(scores, -k)[-k:]
            least = (query @ columns[:, first]).min()
        # One more than the bound, which is rounded while scores are whole numbers.
        rest = np.sqrt(np.square(query[end:]).sum()) * lengths[block + 1][alive] + (1 if end < len(query) else 0)
        least = max(least, np.partition(scores - rest, -k)[-k])
        kept = scores + rest >= least
        alive, scores = alive[kept], scores[kept]
    return alive, scores


def _components(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """The vectors as rows of whole numbers, each component times 256 and rounded down."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return np.floor(values.reshape(len(vectors), size) * 256)


def _best(ids: np.ndarray, scores, query_id: int, k: int) -> Iterator[tuple[int, int, int]]:
    other = [(-int(s), int(i)) for i, s in zip(ids, scores) if i != query_id]
    yield from ((query_id, i, max(-LONGEST - 1, min(LONGEST, -s))) for s, i in sorted(other)[:k])


def _search(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The best candidates of one block for each query of another."""
    found = []
    for size in pc.unique(queries["size"]).to_pylist():
        near, asked = (t.filter(pc.equal(t["size"], size)) for t in (candidates, queries))
        if not near.num_rows:
            continue
        ids, rows = near["id"].to_numpy(), _components(near["vector"], size)
        query_ids, query_rows = asked["id"].to_numpy(), _components(asked["vector"], size)
        # Up to this size, sums of products are exact in doubles; the few vectors beyond it are compared in Python's integers.
        limit = 2 ** 26 / max(size, 1) ** 0.5
        small, small_query = (np.abs(r).max(axis=1, initial=0) < limit for r in (rows, query_rows))
        columns = np.ascontiguousarray(rows[small].T)
        tails = [np.sqrt(np.square(columns[start:]).sum(axis=0)) for start in range(0, size + BLOCK_DIMENSIONS, BLOCK_DIMENSIONS)]
        large = [[int(x) for x in row] for row in rows[~small]]
        for query_id, query, exact in zip(query_ids.tolist(), query_rows, small_query):
            whole = [int(x) for x in query] if large or not exact else []
            if exact:
                # One more than asked for, as the query may meet itself.
                places, scores = best_in_block(query, columns, tails, k + 1)
                found += _best(ids[small][places], scores, query_id, k)
            else:
                found += _best(ids[small], [sum(a * int(b) for a, b in zip(whole, row)) for row in rows[small]], query_id, k)
            found += _best(ids[~small], [sum(a * b for a, b in zip(whole, row)) for row in large], query_id, k)
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], names=["query_id", "vec_id", "score"])


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best other vectors of each query: (query_id, rank, vec_id, score).

    ``vectors`` has the columns ``vec_id`` and ``embedding``, others may follow; rows
    for which ``is_query`` holds are the queries. Components count as whole numbers,
    256 times their value and rounded down, and the score is the inner product; ties
    go to the smaller id. Vectors without an id, null vectors and those with a null
    or non-finite component take no part, vectors only meet those of equal length,
    and rows with the query's own id don't count. A score beyond 64 bits becomes the
    nearest number within them. A query without any other vector gives no row.
    """
    value = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", value))
    usable = usable.select(F.col("vec_id").cast("long").alias("id"), F.size("embedding").alias("size"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked"))
    count, asked = usable.agg(F.count("*"), F.count_if("asked")).first()
    blocks, query_blocks = (max(1, -(-n // BLOCK_VECTORS)) for n in (count, asked))
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    # Each block of queries meets each block of candidates once.
    near = usable.select("id", "size", "vector", own(blocks).alias("block"), all_of(query_blocks).alias("query_block"))
    queries = usable.filter("asked").select("id", "size", "vector", all_of(blocks).alias("block"), own(query_blocks).alias("query_block"))
    keys = ["block", "query_block"]
    found = near.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(lambda a, b: _search(a, b, k), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
