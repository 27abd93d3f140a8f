"""Exact top-k search, pruned by segment means and standard deviations (Hwang, Han and Ahn, 2012).

When two vectors are split into the same segments, their squared distance is at least the sum, over
the segments, of the length times the squared differences of the means and of the standard
deviations. The bound tightens as segments get shorter. These statistics preserve a vector's norm,
so they also give an upper bound on the inner product.

A candidate is pruned at the coarsest level at which it cannot beat the query's current k-th best
score, and only the remaining candidates are scored exactly. Queries and candidates are cogrouped in
a grid of blocks, so neither side is broadcast and memory per task is bounded.
"""

from math import ceil, isqrt
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from airside.llm.arrays import segment_indices
from airside.llm.batches import arrow_schema, build_arrow_table
from airside.session import get_shuffle_partitions

BLOCK_VALUES = 2_000_000

Metric = Literal["inner_product", "euclidean"]

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_AT_ONCE, _CANDIDATES_AT_ONCE = 128, 512
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering them.
_DENSE_SHARE = 0.02


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Metric = "inner_product",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and the numeric array ``embedding``. A query never matches its own
    id. The score is the inner product or the negated squared distance, in double precision, which
    is exact for integers up to 2**53. Ties go to the smaller ``vec_id``.

    Rows are dropped if their id or vector is null, or a component is null or not finite. Short
    vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically greatest
    vector. Empty input returns no rows, and other columns are ignored.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(
            "k must be positive, and the metric inner_product or euclidean"
        )
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    sizes = [
        df.agg(count("*"), F.max(size("vector"))).first()
        for df in (queries, candidates)
    ]
    dim = max(1, *(max_length or 0 for _, max_length in sizes))
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    grid_rows, grid_cols = (
        max(isqrt(num_partitions), ceil(n * dim / block_values)) for n, _ in sizes
    )

    def replicate_to_grid(
        vectors: DataFrame, num_blocks: int, stride: int, num_copies: int, step: int
    ) -> GroupedData:
        first_cell = pmod(xxhash64("id"), lit(num_blocks)) * stride
        cells = sequence(first_cell, first_cell + (num_copies - 1) * step, lit(step))
        return (
            vectors.withColumn("cell", explode(cells))
            .withColumn("task", (col("cell") % num_partitions).cast("int"))
            .repartitionById(num_partitions, "task")
            .groupBy("task", "cell")
        )

    schema = arrow_schema(_MATCHES_SCHEMA)

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(candidate_table):
            return schema.empty_table()
        blocks = _VectorBlock(query_table, dim, metric, True), _VectorBlock(
            candidate_table, dim, metric, False
        )
        return build_arrow_table(_search_block_pair(*blocks, k), schema)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        replicate_to_grid(queries, grid_rows, grid_cols, grid_cols, 1)
        .cogroup(replicate_to_grid(candidates, grid_cols, 1, grid_rows, grid_cols))
        .applyInArrow(search_cell, _MATCHES_SCHEMA)
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return the mean and standard deviation of each segment, scaled by ``sqrt(length)``.

    The distance between two result rows is a lower bound on the distance between their vectors.
    """
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % length)])
    segments = padded.reshape(len(vectors), -1, length)
    return np.sqrt(length) * np.hstack([segments.mean(axis=2), segments.std(axis=2)])


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = rows.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(col("id").isNotNull() & is_finite)


class _VectorBlock:
    """Vectors deduplicated and sorted by id, represented at levels from coarsest to exact.

    At every level, the dot product of a query row and a candidate row is an upper bound on the
    pair's score.
    """

    def __init__(self, rows: pa.Table, dim: int, metric: Metric, is_query: bool):
        lists = rows["vector"].combine_chunks()
        ids = rows["id"].to_numpy()
        vectors = np.zeros((len(rows), dim))
        vectors[segment_indices(pc.list_value_length(lists).to_numpy())] = (
            lists.flatten().to_numpy()
        )
        self.ids, unique_indices = np.unique(ids, return_index=True)
        if len(self.ids) < len(ids):
            order = np.lexsort([*-vectors.T[::-1], ids])
            unique_indices = order[np.searchsorted(ids[order], self.ids)]
        vectors = vectors[unique_indices]

        lengths = [length for power in range(16) if (length := 2 * 4**power) < dim]
        self.levels = [
            segment_statistics(vectors, length) for length in lengths[::-1]
        ] + [vectors]
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        if metric == "euclidean":
            ones = np.ones(len(vectors))
            scale, norm_terms = (
                (2, [-self.squares, -ones]) if is_query else (1, [ones, self.squares])
            )
            self.levels = [
                np.column_stack([scale * level, *norm_terms]) for level in self.levels
            ]


def _search_block_pair(
    queries: _VectorBlock, candidates: _VectorBlock, k: int
) -> list[np.ndarray]:
    """Return the query id, candidate id and score columns of the top matches in one grid cell."""
    k = min(k, len(candidates.ids))
    scores = np.full((len(queries.ids), k), -np.inf)
    top_indices = np.zeros(scores.shape, np.int64)
    # Allow for rounding error, which could otherwise push an upper bound below the exact score.
    tolerance = 1e-9 * (queries.squares + candidates.squares.max())

    for batch_start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
        batch = slice(batch_start, batch_start + _QUERIES_AT_ONCE)
        # Start with small tiles, since nothing can be pruned until each query has k scores.
        tile = slice(0, k + 1)
        while tile.start < len(candidates.ids):
            thresholds = scores[batch, -1]
            alive = queries.ids[batch, None] != candidates.ids[tile]
            levels = [
                (q[batch], c[tile]) for q, c in zip(queries.levels, candidates.levels)
            ]
            for query_stats, candidate_stats in levels[:-1]:
                alive &= (
                    _products(query_stats, candidate_stats, alive)
                    >= (thresholds - tolerance[batch])[:, None]
                )
            exact_scores = _products(*levels[-1], alive)
            # Candidates are visited in id order, so a strict comparison gives ties to the smaller id.
            query_idx, tile_idx = np.nonzero(
                alive & (exact_scores > thresholds[:, None])
            )
            _merge_top_k(
                scores[batch],
                top_indices[batch],
                query_idx,
                tile.start + tile_idx,
                exact_scores[query_idx, tile_idx],
            )
            tile = slice(tile.stop, tile.stop + min(tile.stop, _CANDIDATES_AT_ONCE))

    query_idx, rank = np.nonzero(scores > -np.inf)
    return [
        queries.ids[query_idx],
        candidates.ids[top_indices[query_idx, rank]],
        scores[query_idx, rank],
    ]


def _products(left: np.ndarray, right: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Compute dot products of ``left`` and ``right`` rows for at least the pairs in ``alive``."""
    if np.count_nonzero(alive) > _DENSE_SHARE * alive.size:
        return left @ right.T
    rows, columns = np.nonzero(alive)
    products = np.zeros(alive.shape)
    products[rows, columns] = np.einsum("ij,ij->i", left[rows], right[columns])
    return products


def _merge_top_k(
    scores: np.ndarray,
    places: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    score: np.ndarray,
) -> None:
    """Merge new matches in place into the sorted ``scores`` and their candidate indices, ``places``."""
    k = scores.shape[1]
    updated_rows = np.unique(query_idx)
    query_idx = np.concatenate([np.repeat(updated_rows, k), query_idx])
    candidate_idx = np.concatenate([places[updated_rows].ravel(), candidate_idx])
    score = np.concatenate([scores[updated_rows].ravel(), score])
    order = np.lexsort([-score, query_idx])
    best = order[
        np.searchsorted(query_idx[order], updated_rows)[:, None] + np.arange(k)
    ]
    scores[updated_rows], places[updated_rows] = score[best], candidate_idx[best]
