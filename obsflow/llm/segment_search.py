"""Exact top-k vector search with pruning by segment means and standard deviations (Hwang, Han and Ahn, 2012).

When two vectors are split into the same segments, their squared distance is at least the sum over the
segments of ``length * ((mean - mean')**2 + (std - std')**2)``. Since ``2 q.x = |q|**2 + |x|**2 -
|q - x|**2``, this lower bound on the distance gives an upper bound on the inner product. Pairs are pruned
with progressively shorter segments, and only the remaining pairs are scored exactly.

Queries and candidates are hash-partitioned into blocks by id, so duplicate vectors do not cause skew. Each
task searches one candidate block for one query block, and the per-block top-k results are merged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from obsflow.functions.numeric import is_finite
from obsflow.llm.arrays import expand
from obsflow.llm.tables import deduplicate_by_id
from obsflow.operators.skew import get_top_k_per_group

METRICS = ("inner_product", "squared_distance")

_CANDIDATES_PER_STEP = 512
_COMPONENTS_PER_STEP = 2**16
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
_BOUND_TOLERANCE = 1e-9
_INT64_MAX = 2**63 - 1


def segment_statistics(vectors: np.ndarray, num_segments: int) -> np.ndarray:
    """Return each row's segment means and standard deviations, scaled so their distances lower-bound row distances."""
    segments = np.array_split(
        vectors.astype(np.float64), min(num_segments, vectors.shape[1]), axis=1
    )
    statistics = [
        stat(segment, axis=1) * segment.shape[1] ** 0.5
        for segment in segments
        for stat in (np.mean, np.std)
    ]
    return np.column_stack(statistics)


@dataclass(frozen=True)
class VectorBlock:
    """A block of vectors with their squared norms (``energies``) and coarse-to-fine ``segment_statistics``."""

    ids: np.ndarray
    vectors: np.ndarray
    energies: np.ndarray
    levels: list[np.ndarray]

    @classmethod
    def of(
        cls, ids: np.ndarray, vectors: np.ndarray, segment_lengths: Sequence[int]
    ) -> VectorBlock:
        """Build a block with one level of statistics for each approximate segment length."""
        levels = [
            segment_statistics(vectors, -(-vectors.shape[1] // length))
            for length in segment_lengths
        ]
        return cls(
            ids, vectors, np.square(vectors, dtype=np.float64).sum(axis=1), levels
        )


@dataclass
class BlockSearch:
    """Top-k search of one candidate block. Scores are inner products or negated squared distances; higher is better."""

    queries: VectorBlock
    candidates: VectorBlock
    by_distance: bool
    exclude_self: bool
    scored_pairs: int = 0

    def best(self, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, candidate ids and scores of the top ``k`` pairs for each query."""
        top_k = [
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, self.queries.vectors.dtype),
        ]
        thresholds = np.full(len(self.queries.ids), -np.inf)
        # Keep the first batch small, since nothing can be pruned until every query has k results.
        split_points = np.arange(
            2 * k + 1, len(self.candidates.ids), _CANDIDATES_PER_STEP
        )
        for columns in np.split(np.arange(len(self.candidates.ids)), split_points):
            query_idx, candidate_idx = self._survivors(columns, thresholds)
            scores = self._merits(query_idx, candidate_idx)
            qualifies = ~(scores < thresholds[query_idx])
            matches = (
                query_idx[qualifies],
                self.candidates.ids[candidate_idx[qualifies]],
                scores[qualifies],
            )
            query_idx, ids, scores = (
                np.concatenate(pair) for pair in zip(top_k, matches)
            )
            order = np.lexsort((ids, -scores, query_idx))
            rank = expand(np.bincount(query_idx))[1]
            thresholds[query_idx[order][rank == k - 1]] = scores[order][rank == k - 1]
            top_k = [column[order][rank < k] for column in (query_idx, ids, scores)]
        return self.queries.ids[top_k[0]], top_k[1], top_k[2]

    def _survivors(
        self, columns: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs that pass every level's bound. Each level skips fully pruned queries and candidates."""
        rows = np.arange(len(self.queries.ids))
        active = (self.queries.ids[:, None] != self.candidates.ids[columns]) | (
            not self.exclude_self
        )
        for query_stats, candidate_stats in zip(
            self.queries.levels, self.candidates.levels
        ):
            sq_norm_sum = (
                self.queries.energies[rows, None] + self.candidates.energies[columns]
            )
            min_distance = (
                sq_norm_sum * (1 - _BOUND_TOLERANCE)
                - 2 * query_stats[rows] @ candidate_stats[columns].T
            )
            max_score = (
                -min_distance if self.by_distance else (sq_norm_sum - min_distance) / 2
            )
            active &= ~(max_score < thresholds[rows, None])
            row_mask = active.any(axis=1)
            column_mask = active.any(axis=0)
            rows = rows[row_mask]
            columns = columns[column_mask]
            active = active[row_mask][:, column_mask]
        row, column = np.nonzero(active)
        return rows[row], columns[column]

    def _merits(self, query_idx: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
        scores = self._multiply_out(
            query_idx, candidate_idx, self.queries.vectors.dtype
        )
        if (
            scores.dtype.kind == "i"
            and self.queries.energies.max() + self.candidates.energies.max()
            > _INT64_MAX / 4
        ):
            estimates = self._multiply_out(query_idx, candidate_idx, np.float64)
            scores = np.where(
                np.abs(estimates - scores) > _INT64_MAX,
                np.where(estimates > 0, 1, -1) * _INT64_MAX,
                scores,
            )
        self.scored_pairs += len(scores)
        return scores

    def _multiply_out(
        self, query_idx: np.ndarray, candidate_idx: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        scores = np.empty(len(query_idx), dtype)
        batch_size = _COMPONENTS_PER_STEP // self.queries.vectors.shape[1] + 1
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            left = self.queries.vectors[query_idx[batch]].astype(dtype, copy=False)
            right = self.candidates.vectors[candidate_idx[batch]].astype(
                dtype, copy=False
            )
            scores[batch] = np.einsum(
                "ij,ij->i",
                *((left - right, right - left) if self.by_distance else (left, right)),
            )
        return scores


def _select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    all_finite = forall("vector", lambda value: is_finite(value.cast("double")))
    return (
        deduplicate_by_id(vectors, "id")
        .filter(all_finite)
        .withColumn("vector", col("vector").cast(f"ARRAY<{element_type}>"))
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[expand(vectors.value_lengths().to_numpy())] = values
    return matrix


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    segment_lengths: Sequence[int] = (64, 16, 4),
    block_rows: tuple[int, int] = (1024, 8192),
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Results are ranked by ``"inner_product"`` descending or ``"squared_distance"`` ascending, with ties
    broken by the smaller id. Integer vectors produce exact integer scores that saturate at the 64-bit
    limits. ``exclude_self`` skips the candidate with the same id as the query. ``block_rows`` sets the
    number of queries and candidates that a task holds at once.

    Null vectors and vectors with a null or non-finite element are ignored. Shorter or empty vectors are
    zero-padded. Rows with a null id are dropped, and the rest are deduplicated by id. The result is
    empty if there are no queries or no candidates.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be positive and metric one of {METRICS}")
    by_distance = metric == "squared_distance"
    input_types = [
        df.select(vector_col).schema[0].dataType.elementType
        for df in (queries, candidates)
    ]
    element_type = (
        "BIGINT"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "DOUBLE"
    )
    sides = [
        _select_valid_vectors(df, id_col, vector_col, element_type)
        for df in (queries, candidates)
    ]
    block_counts = [
        df.count() // block_size + 1 for df, block_size in zip(sides, block_rows)
    ]

    def assign_block_pairs(side: int) -> DataFrame:
        block_ids = [
            explode(sequence(lit(0), lit(count - 1).cast("long")))
            for count in block_counts
        ]
        block_ids[side] = pmod(xxhash64("id"), lit(block_counts[side]))
        return sides[side].select(
            block_ids[0].alias("query_block"),
            block_ids[1].alias("block"),
            "id",
            "vector",
        )

    def search_block(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        tables = (query_rows, candidate_rows)
        vectors = [table["vector"].combine_chunks() for table in tables]
        result_columns = [
            query_rows["id"][:0],
            query_rows["id"][:0],
            vectors[0][:0].flatten(),
        ]
        if len(query_rows) and len(candidate_rows):
            width = max(
                array.value_lengths().to_numpy().max(initial=1) for array in vectors
            )
            blocks = [
                VectorBlock.of(
                    t["id"].to_numpy(), _to_matrix(v, width), segment_lengths
                )
                for t, v in zip(tables, vectors)
            ]
            query_ids, candidate_ids, scores = BlockSearch(
                *blocks, by_distance, exclude_self
            ).best(k)
            result_columns = [
                query_ids,
                candidate_ids,
                0 - scores if by_distance else scores,
            ]
        return pa.table(result_columns, ["query_id", "vec_id", "score"])

    query_groups, candidate_groups = (
        assign_block_pairs(side).groupBy("query_block", "block") for side in (0, 1)
    )
    schema = f"query_id BIGINT, vec_id BIGINT, score {element_type}"
    block_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_block, schema
    )
    ranked = get_top_k_per_group(
        block_top_k,
        ["query_id"],
        [asc("score") if by_distance else desc("score"), "vec_id"],
        k,
    )
    return ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")
