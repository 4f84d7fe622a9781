"""Exact top-k search by inner product with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are sorted along every dimension. A query reads each list from the end that its own sign
favours, and scores the vectors that it meets. The values at the current depth bound the score of every
vector not yet met, and the query stops once that bound is below its k-th best.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch.llm.batches import map_tiles
from txwatch.llm.corpus import deduplicate_by_id
from txwatch.llm.ragged import Ragged, occurrence_numbers
from txwatch.workspace import materialize

_QUERY_BATCH_SIZE = 256
_NO_CANDIDATE = -1


def quantize(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """A stored table of ``vec_id`` and ``vector``, which has ``floor(scale * x)`` for each ``x`` of ``embedding``.

    Left out are rows without an id, vectors that are null or hold a null or non-finite component, and
    those so long that their product with themselves overflows 64 bits. Of rows with one id, one counts.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null for a null component, and NaN, which is above every number, for NaN.
    square = F.aggregate(
        scaled, F.lit(0.0), lambda total, x: total + (F.abs(x) + 1) ** 2
    )
    usable = vectors.where(square < float(2**63)).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x))
    )
    return deduplicate_by_id(materialize(usable.toDF("vec_id", "vector")), "vec_id")


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 16_384
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best candidates, or all if fewer.

    Both tables are as ``quantize`` returns them. A query never finds its own id, ties go to the smaller id,
    and a shorter vector counts as padded with zeros. A task searches one block of about ``block_rows``
    candidates for one such block of queries, so neither table has to fit in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_blocks = max(math.ceil(queries.count() / block_rows), 1)
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    shards = max(
        math.ceil(candidates.count() / block_rows), math.ceil(cores / query_blocks)
    )

    def spread(
        rows: DataFrame, own: str, own_count: int, other: str, other_count: int
    ) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_count))
        return rows.select(
            "vec_id", "vector", block.alias(own), everywhere.alias(other)
        )

    asking = spread(queries, "block", query_blocks, "shard", shards).withColumn(
        "asks", F.lit(True)
    )
    offered = spread(candidates, "shard", shards, "block", query_blocks).withColumn(
        "asks", F.lit(False)
    )
    schema = "query_id long, vec_id long, score long"
    found = map_tiles(
        asking.unionByName(offered),
        ["block", "shard"],
        partial(_search_tile, k),
        schema,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class SortedLists:
    """The rows of a matrix in ascending order of each column. ``n_scored`` counts the inner products taken."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.n_scored = 0

    def search(
        self, queries: np.ndarray, barred: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Each query's best rows but its ``barred`` one, and their scores. Places that stay empty hold row -1.

        The queries go down the lists together, twice as deep each time, so that new rows are scored by one
        matrix product. Each stops at its own depth: when no unseen row can even tie with its k-th.
        """
        rows = np.full((len(queries), k), _NO_CANDIDATE)
        scores = np.full((len(queries), k), -np.inf, queries.dtype)
        seen = np.zeros(len(self._vectors), bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            asking = queries[active]
            deeper = min(2 * depth + 1, len(seen))
            met = np.full(len(seen), deeper == len(seen))
            met[self._rows[depth:deeper, (asking < 0).any(axis=0)]] = True
            met[self._rows[::-1][depth:deeper, (asking > 0).any(axis=0)]] = True
            new = np.flatnonzero(met & ~seen)
            seen, depth = seen | met, deeper

            products = asking @ self._vectors[new].T
            products[barred[active, None] == new] = -np.inf
            self.n_scored += products.size
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], new, products
            )
            bound = (
                np.maximum(asking, 0) @ self._values[-depth]
                + np.minimum(asking, 0) @ self._values[depth - 1]
            )
            active = active[bound >= scores[active, -1]]
        return rows, scores


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new: np.ndarray, products: np.ndarray
) -> tuple:
    """The k best of each query's earlier and new results, by score and then by row."""
    k = rows.shape[1]
    rows = np.hstack([rows, np.broadcast_to(new, products.shape)])
    scores = np.hstack([scores, products])
    query, place = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, -k, None])
    rows = rows[query, place]
    scores = scores[query, place]
    order = np.lexsort((rows, -scores, query))
    best = order[occurrence_numbers(query) < k]
    return rows[best].reshape(-1, k), scores[best].reshape(-1, k)


def _search_tile(k: int, tile: pa.Table) -> tuple:
    tile = tile.sort_by("vec_id")
    ids = np.asarray(tile["vec_id"])
    asks = np.asarray(tile["asks"])
    vectors = _to_matrix(tile["vector"])
    if asks.all() or not asks.any():
        return [], [], []
    query_ids = ids[asks]
    queries = vectors[asks]
    vec_ids = ids[~asks]
    lists = SortedLists(vectors[~asks])
    barred = np.where(
        np.isin(query_ids, vec_ids), np.searchsorted(vec_ids, query_ids), _NO_CANDIDATE
    )
    groups = (
        slice(at, at + _QUERY_BATCH_SIZE)
        for at in range(0, len(queries), _QUERY_BATCH_SIZE)
    )
    rows, scores = map(
        np.vstack,
        zip(*(lists.search(queries[group], barred[group], k) for group in groups)),
    )
    found = np.nonzero(rows != _NO_CANDIDATE)
    return query_ids[found[0]], vec_ids[rows[found]], scores[found].astype(np.int64)


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """The vectors as rows: of doubles while those hold every sum exactly, and else of Python's integers."""
    vectors = Ragged.from_arrow(lists)
    matrix = np.zeros((len(vectors), vectors.lengths.max()), np.int64)
    matrix[vectors.owners, vectors.places] = vectors.values
    largest_sum = np.square(np.abs(matrix).max(axis=0), dtype=float).sum()
    return matrix.astype(float if largest_sum < 2**52 else object)
