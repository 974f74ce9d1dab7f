"""Near-duplicate detection for embeddings using an epsilon grid order join (Böhm et al., 2001).

Two unit vectors meet a cosine similarity threshold if and only if they are within a corresponding distance, epsilon.
Vectors are sorted by their cell in an epsilon-wide grid over the top principal components, then split into blocks.
The join recursively subdivides the sorted sequence and prunes interval pairs whose bounding boxes are more than
epsilon apart. Spark prunes down to block pairs, and a task continues the recursion within each pair. For the
remaining leaf pairs, the top components give a cheap upper bound on cosine similarity, and only the candidates that
pass this filter are compared in full.

The result is exact, but pruning depends on the data. If vectors are uniformly distributed across all dimensions,
no intervals can be pruned and runtime is quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import Ragged, lengths_to_offsets, union_edges
from wardlake.llm.tables import (
    with_surrogate_key,
    materialize_to_storage,
    with_component_ids,
    with_components,
)
from wardlake.llm.tasks import (
    ColumnBatch,
    map_groups,
    repartition_for_compute,
    tree_sum,
    with_batch_columns,
)
from wardlake.operators.joins import lookup
from wardlake.operators.ordered import with_global_row_number
from wardlake.session import create_local_dataframe

_GRID_AXES = 12
_FAN_OUT = 32
_LEAF_ROWS = 512
_MATCH_SCHEMA = "original long, n_links long, root long"

# Blocks are shuffled in pages of this many values, which keeps shuffle rows small even for large blocks.
_PAGE_VALUES = 2**16

# The similarity bound uses enough components for the RMS distance between projections to reach this many epsilons.
_BOUND_EPSILONS = 2.25
_MIN_BOUND_AXES = 15

# Safety margin added to epsilon squared, well above the floating-point error of a distance calculation.
_FLOAT_TOLERANCE = 1e-9


class _Grid(NamedTuple):
    """Grid parameters: the top principal components (`axes`, one per column) and the cosine similarity threshold."""

    axes: np.ndarray
    threshold: float

    @property
    def epsilon(self) -> float:
        return sqrt(2 - 2 * self.threshold + _FLOAT_TOLERANCE)

    @property
    def cell_axes(self) -> np.ndarray:
        return self.axes[:, :_GRID_AXES]

    @property
    def least_bound(self) -> float:
        """The threshold minus a margin for float32 error in dot products of `append_residual_norms` rows."""
        return self.threshold - 4 * (self.axes.shape[1] + 2) * float(
            np.finfo(np.float32).eps
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 2**22,
) -> DataFrame:
    """Return each row's id, `n_links`, `component_id` (the smallest id in its connected component) and `kept`.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`. Null, empty and zero
    vectors, and those with null or non-finite elements, have no links. Vectors of different dimensions are never
    linked to each other. Duplicate rows are linked like any other identical vectors. Exactly one row per component
    is marked `kept`, with null ids sorted last. Other columns are ignored, and empty input returns an empty result.

    Each block holds at most `block_values` vector elements and is shuffled once per candidate block pair it belongs
    to. A task needs about 50 bytes of memory for each of those elements.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1")
    keyed_df = with_surrogate_key(vectors, id_column, vector_column).select(
        "key", "id", F.col("content").alias("vector")
    )
    valid_df = keyed_df.where(_is_finite_nonzero(F.col("vector")))
    distinct_df = materialize_to_storage(
        valid_df.groupBy("vector").agg(
            F.min("key").alias("original"), F.count("*").alias("copies")
        )
    )

    match_dfs = [
        _similarity_self_join(
            distinct_df.where(F.size("vector") == dim),
            dim,
            n_vectors,
            threshold,
            block_values,
        )
        for dim, n_vectors in distinct_df.groupBy(F.size("vector"))
        .count()
        .where("count > 1")
        .collect()
    ]
    matches_df = reduce(
        DataFrame.union,
        match_dfs,
        create_local_dataframe(vectors.sparkSession, [], _MATCH_SCHEMA),
    )
    edges_df = matches_df.where("root != original").select(
        F.greatest("original", "root").alias("high"),
        F.least("original", "root").alias("low"),
    )
    counts_df = distinct_df.join(
        matches_df.groupBy("original").agg(F.sum("n_links").alias("others")),
        "original",
        "left",
    )
    n_links = F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("others")
    nodes_df = lookup(keyed_df, counts_df, "vector").select(
        "key", "id", "original", n_links.alias("n_links")
    )
    components_df = with_component_ids(with_components(nodes_df, edges_df), keyed_df)
    return components_df.select(
        F.col("id").alias(id_column), "n_links", "component_id", "kept"
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )


def _similarity_self_join(
    distinct_df: DataFrame,
    dim: int,
    n_vectors: int,
    threshold: float,
    block_values: int,
) -> DataFrame:
    """Return the link count and local component root of each matched vector, with one row per vector and block pair."""
    grid = _fit_grid(distinct_df, dim, threshold)
    projected_df = with_batch_columns(
        distinct_df,
        F.col("vector"),
        partial(_project_vectors, grid),
        "point array<double>",
    )
    cells_df = projected_df.withColumn(
        "cell", F.transform("point", lambda value: F.floor(value / grid.epsilon))
    )
    ranked_df = with_global_row_number(cells_df, ["cell", "point", "original"], "rank")

    # Reduce the block size if there would otherwise be fewer block pairs than shuffle partitions.
    n_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_block = max(
        1, min(block_values // dim, ceil(n_vectors / sqrt(2 * n_partitions)))
    )
    blocked_df = materialize_to_storage(
        ranked_df.withColumn("block", F.expr(f"(rank - 1) div {rows_per_block}")).drop(
            "cell"
        )
    )

    n_blocks = ceil(n_vectors / rows_per_block)
    tiles_df = _candidate_block_pairs(blocked_df, n_blocks, grid).select(
        (F.col("left") * n_blocks + F.col("right")).alias("tile"),
        F.explode(F.array_distinct(F.array("left", "right"))).alias("block"),
    )
    page = F.expr(f"rank div {ceil(_PAGE_VALUES / dim)}").alias("page")
    page_rows = F.collect_list(F.struct("rank", "original", "copies", "vector")).alias(
        "rows"
    )
    tile_pages_df = lookup(
        tiles_df,
        blocked_df.groupBy("block", page).agg(page_rows).drop("page"),
        "block",
        "inner",
    )
    return materialize_to_storage(
        map_groups(tile_pages_df, "tile", partial(_join_blocks, grid), _MATCH_SCHEMA)
    )


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dim)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _fit_grid(distinct_df: DataFrame, dim: int, threshold: float) -> _Grid:
    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(len(batch)), _normalize_vectors(batch["vector"], dim)]
        )
        return augmented.T @ augmented

    moments = tree_sum(
        distinct_df.select("vector"), compute_moments, (dim + 1, dim + 1)
    )
    scatter = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]) / moments[0, 0]
    variances, axes = np.linalg.eigh(scatter / moments[0, 0])
    grid = _Grid(axes[:, ::-1], threshold)
    cutoff_index = np.count_nonzero(
        2 * np.cumsum(variances[::-1]) < (_BOUND_EPSILONS * grid.epsilon) ** 2
    )
    return grid._replace(
        axes=grid.axes[:, : max(cutoff_index + 1, _MIN_BOUND_AXES)].copy()
    )


def _project_vectors(grid: _Grid, vectors: pa.Array) -> ColumnBatch:
    dim, n_axes = grid.cell_axes.shape
    points = _normalize_vectors(vectors, dim) @ grid.cell_axes
    return {
        "point": Ragged(
            points.ravel(), lengths_to_offsets(np.full(len(points), n_axes))
        ).to_lists()
    }


def _candidate_block_pairs(
    blocked_df: DataFrame, n_blocks: int, grid: _Grid
) -> DataFrame:
    """Return block pairs (`left <= right`) that may contain a link, subdividing only interval pairs within epsilon."""
    axes = range(grid.cell_axes.shape[1])

    def compute_bounding_boxes(
        df: DataFrame, interval: Column, low_column: str, high_column: str
    ) -> DataFrame:
        return df.groupBy(interval).agg(
            F.array(*(F.min(F.col(low_column)[axis]) for axis in axes)).alias("low"),
            F.array(*(F.max(F.col(high_column)[axis]) for axis in axes)).alias("high"),
        )

    def compute_axis_gap(axis: int) -> Column:
        gap_above, gap_below = (
            F.col(f"{a}_low")[axis] - F.col(f"{b}_high")[axis]
            for a, b in (sides, sides[::-1])
        )
        return F.greatest(gap_above, gap_below, F.lit(0.0))

    sides = ("left", "right")
    block_boxes_df = compute_bounding_boxes(
        blocked_df, F.col("block"), "point", "point"
    )
    pairs_df = create_local_dataframe(
        blocked_df.sparkSession, [(0, 0)], "left long, right long"
    )
    for span in reversed(
        [
            _FAN_OUT**level
            for level in range(n_blocks.bit_length())
            if _FAN_OUT**level < n_blocks
        ]
    ):
        interval_boxes_df = compute_bounding_boxes(
            block_boxes_df, F.expr(f"block div {span}"), "low", "high"
        )
        for side in sides:
            children = F.explode(
                F.sequence(F.col(side) * _FAN_OUT, (F.col(side) + 1) * _FAN_OUT - 1)
            )
            side_boxes_df = interval_boxes_df.toDF(side, f"{side}_low", f"{side}_high")
            pairs_df = lookup(
                pairs_df.withColumn(side, children), side_boxes_df, side, "inner"
            )
        within_epsilon = (
            sum(compute_axis_gap(axis) ** 2 for axis in axes) <= grid.epsilon**2
        )
        pairs_df = pairs_df.where(
            (F.col("left") <= F.col("right")) & within_epsilon
        ).select(*sides)
        pairs_df = repartition_for_compute(pairs_df, *sides) if span > 1 else pairs_df
    return pairs_df


def candidate_interval_pairs(
    points: np.ndarray, left: slice, right: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two equal or disjoint intervals, yielding leaf pairs with bounding boxes within `epsilon`."""
    left_points = points[left]
    right_points = points[right]
    gaps = np.maximum(
        left_points.min(axis=0) - right_points.max(axis=0),
        right_points.min(axis=0) - left_points.max(axis=0),
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    if max(len(left_points), len(right_points)) <= _LEAF_ROWS:
        yield left, right
        return
    longer, shorter = (
        (left, right) if len(left_points) >= len(right_points) else (right, left)
    )
    midpoint = (longer.start + longer.stop) // 2
    lower = slice(longer.start, midpoint)
    upper = slice(midpoint, longer.stop)
    child_pairs = (
        [(lower, lower), (lower, upper), (upper, upper)]
        if left == right
        else [(lower, shorter), (upper, shorter)]
    )
    for pair in child_pairs:
        yield from candidate_interval_pairs(points, *pair, epsilon)


def append_residual_norms(points: np.ndarray) -> np.ndarray:
    """Append the residual norm to each projected unit vector in `points` and return the result as float32.

    By the Cauchy-Schwarz inequality, the dot product of two output rows is an upper bound on the cosine similarity
    of the original vectors.
    """
    residual_norms = np.sqrt(
        np.maximum(1 - np.square(points).sum(axis=1), 0) + _FLOAT_TOLERANCE
    )
    return np.column_stack([points, residual_norms]).astype(np.float32)


def _join_blocks(grid: _Grid, tile: pa.RecordBatch) -> ColumnBatch:
    batch = pa.RecordBatch.from_struct_array(tile["rows"].flatten()).sort_by("rank")
    unit_vectors = _normalize_vectors(batch["vector"], len(grid.axes))
    copy_counts = batch["copies"].to_numpy()
    _, block_sizes = np.unique(
        np.repeat(tile["block"].to_numpy(), tile["rows"].value_lengths()),
        return_counts=True,
    )
    left_block = slice(0, block_sizes[0])
    right_block = slice(len(batch) - block_sizes[-1], len(batch))
    points = np.asfortranarray(unit_vectors @ grid.cell_axes)
    augmented = append_residual_norms(unit_vectors @ grid.axes)

    n_links = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for left, right in candidate_interval_pairs(
        points, left_block, right_block, grid.epsilon
    ):
        candidates = left.start + np.flatnonzero(
            (augmented[right] @ augmented[left].T).max(axis=0) >= grid.least_bound
        )
        is_match = unit_vectors[candidates] @ unit_vectors[right].T >= grid.threshold
        if left == right:
            is_match &= candidates[:, None] < np.arange(right.start, right.stop)
        if is_match.any():
            n_links[candidates] += is_match @ copy_counts[right]
            n_links[right] += copy_counts[candidates] @ is_match
            left_indices, right_indices = np.nonzero(
                is_match & (roots[candidates, None] != roots[right])
            )
            union_edges(roots, candidates[left_indices], right.start + right_indices)
    vector_keys = batch["original"].to_numpy()
    has_links = n_links > 0
    return {
        "original": vector_keys[has_links],
        "n_links": n_links[has_links],
        "root": vector_keys[roots[has_links]],
    }
