"""Near-duplicate detection using circulant MinHash (Li and Li, 2021), LSH banding and exact Jaccard similarity.

1. An initial permutation shuffles a document's shingles. Circular shifts of a second permutation produce the full
   signature, so each shingle costs one contiguous read instead of hundreds of hashes.
2. Documents with identical shingle sets are deduplicated, keeping the smallest key.
3. The smallest key in an LSH bucket is its pivot. Buckets with the same pivot form a candidate neighbourhood.
4. Each neighbourhood is split into blocks of bounded size. A task compares the full shingle sets of one panel (a block
   plus the pivot) by matrix multiplication, and returns a spanning forest instead of all matching pairs.
5. If a multi-block neighbourhood still spans several connected components, its remaining candidates are compared
   across block pairs. This ensures that no candidate is skipped, regardless of bucket size.
"""

from dataclasses import dataclass
from functools import lru_cache, partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import Ragged, changes, mix64, lengths_to_offsets, union_edges
from wardlake.llm.tables import (
    with_surrogate_key,
    materialize_to_storage,
    restore_columns,
    with_component_ids,
    with_components,
)
from wardlake.llm.tasks import (
    ColumnBatch,
    map_groups,
    to_valid_utf8,
    with_batch_columns,
)
from wardlake.llm.words import find_words, lower_ascii, hash_ngrams
from wardlake.operators.graphs import find_component_roots
from wardlake.operators.joins import lookup

_UNIVERSE = 2**21
_SHINGLES_PER_READ = 1024
_MATRIX_CELLS = 2**22

# Minimum weight of a document, in shingles. This bounds the number of documents per block.
_LEAST_WEIGHT = 1024

# Most edges are found through the pivot, so the first pass can use blocks that are smaller by this factor.
_FIRST_PASS_DIVISOR = 4

# Pairwise comparison replicates each text once per non-core block. Above this many blocks, pruning first is cheaper.
_MAX_UNSIFTED_BLOCKS = 8


@dataclass(frozen=True)
class MinHashConfig:
    """Configuration for MinHash near-duplicate detection.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    The number of bands, each of `band_rows` hashes, is chosen so that a pair at the threshold is missed with
    probability at most `miss_rate`. `block_shingles` is the target number of shingles per block; it controls task
    size and does not affect recall.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6
    block_shingles: int = 2**19
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to meet `miss_rate`."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return ceil(log(self.miss_rate) / log(band_miss_prob)) if band_miss_prob else 1


def near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    Words are ASCII-lowercased, and shingles are compared by 64-bit hash. A text shorter than one shingle is treated
    as a single shingle. Null and empty texts have no shingles and never match; long texts are not truncated. Exactly
    one row per component is kept, even with duplicate rows or null ids, which sort last. Other columns are ignored,
    and empty input returns an empty result.
    """
    keyed_docs = with_surrogate_key(docs, id_column, text_column)
    components = with_component_ids(
        _find_components(keyed_docs, similarity), keyed_docs
    )
    return components.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows kept by `near_duplicates`, with all columns unchanged."""
    keyed_docs = with_surrogate_key(docs, id_column, text_column)
    duplicate_keys = (
        _find_components(keyed_docs, similarity).where("NOT kept").select("key")
    )
    return restore_columns(
        keyed_docs.join(duplicate_keys, "key", "left_anti"), text_column
    )


def shingle_sets(strings: pa.Array, shingle_words: int) -> Ragged:
    """Return the sorted, distinct shingle hashes of each text."""
    texts = lower_ascii(Ragged.of_bytes(strings))
    shingles = hash_ngrams(
        find_words(texts).hashes(texts), shingle_words, short_as_one=True
    )
    for row in shingles:
        row.sort()
    return shingles.where(changes(shingles.values) | changes(shingles.owners))


def compute_signatures(sets: Ragged, size: int, seed: int = 0) -> np.ndarray:
    """Compute a circulant MinHash signature of length `size` for each set."""
    permutation, shifts = _permutations(size, seed)
    signatures = np.full((len(sets), size), _UNIVERSE, np.uint32)
    for signature, indices in zip(
        signatures, Ragged(permutation[sets.values % _UNIVERSE], sets.offsets)
    ):
        for start in range(0, len(indices), _SHINGLES_PER_READ):
            np.minimum(
                signature,
                shifts[indices[start : start + _SHINGLES_PER_READ]].min(axis=0),
                out=signature,
            )
    return signatures


@lru_cache(maxsize=1)
def _permutations(size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and `size` circular shifts of the second, indexed by position."""
    rng = np.random.default_rng(seed)
    first, second = (
        rng.permutation(np.arange(_UNIVERSE, dtype=np.uint32)) for _ in range(2)
    )
    return first, sliding_window_view(np.append(second, second[: size - 1]), size)


def _find_components(keyed_docs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    texts = keyed_docs.select("key", "id", to_valid_utf8("content").alias("text"))
    schema = "n_shingles long, digest binary, buckets array<long>"
    sketches = materialize_to_storage(
        with_batch_columns(
            texts, F.col("text"), partial(_sketch_batch, similarity), schema
        ).drop("text")
    )
    originals = materialize_to_storage(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("original"))
    )

    distinct_sketches = sketches.join(
        originals.select(F.col("original").alias("key")), "key", "left_semi"
    )
    edges = _find_similarity_edges(
        _candidate_neighbourhoods(distinct_sketches), texts, similarity
    )
    return with_components(
        lookup(sketches.drop("buckets"), originals, "digest").drop("digest"), edges
    )


def _sketch_batch(similarity: MinHashConfig, strings: pa.Array) -> ColumnBatch:
    sets = shingle_sets(strings, similarity.shingle_words)
    bands = similarity.bands
    banded = compute_signatures(
        sets, bands * similarity.band_rows, similarity.seed
    ).reshape(len(sets), bands, -1)
    buckets = mix64(np.arange(bands, dtype=np.uint64))
    for row in range(similarity.band_rows):
        buckets = mix64(buckets + banded[:, :, row])
    return {
        "n_shingles": sets.lengths,
        "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        "buckets": Ragged(
            buckets.view(np.int64).ravel(),
            lengths_to_offsets(np.full(len(sets), bands)),
        ).to_lists(),
    }


def _candidate_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Pair each `pivot` with every `key` in its non-singleton buckets, including its own key."""
    weight = F.greatest("n_shingles", F.lit(_LEAST_WEIGHT)).alias("weight")
    entries = sketches.select("key", weight, F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("key").alias("pivot"), F.count("*").alias("size")
    )
    members = lookup(entries, buckets.where("size > 1").drop("size"), "bucket", "inner")
    return materialize_to_storage(members.drop("bucket").distinct())


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return enough verified edges to connect every similar pair within each neighbourhood."""
    block_counts = members.groupBy("pivot").agg(
        _block_count(F.col("weight") * _FIRST_PASS_DIVISOR, similarity).alias("blocks")
    )
    panel = F.xxhash64("pivot", _block(F.col("blocks"))).alias("panel")
    panels = lookup(members, block_counts, "pivot").select(
        panel, F.explode(F.array("key", "pivot")).alias("key")
    )
    edges = _verify_candidates(panels.distinct(), texts, similarity)

    multi_block_pivots = block_counts.where("blocks > 1").select("pivot")
    if multi_block_pivots.isEmpty():
        return edges
    roots = find_component_roots(edges).toDF("key", "root")
    unresolved = materialize_to_storage(
        _unresolved_members(
            lookup(members, multi_block_pivots, "pivot", "inner"), roots, similarity
        )
    )
    if unresolved.isEmpty():
        return roots.toDF("high", "low")
    oversized = unresolved.where("is_crowded")
    if not oversized.isEmpty():
        unresolved = materialize_to_storage(
            unresolved.where("NOT is_crowded").unionByName(
                _prune_candidates(oversized, texts, similarity)
            )
        )
    return _verify_candidates(
        materialize_to_storage(_tiles(unresolved, similarity)), texts, similarity
    ).union(roots)


def _block_count(weight: Column, similarity: MinHashConfig) -> Column:
    return F.ceil(F.zeroifnull(F.sum(weight)) / similarity.block_shingles)


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("key", "pivot"), n_blocks)


def _unresolved_members(
    members: DataFrame, roots: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the members of neighbourhoods that span multiple connected components.

    `in_core` flags members of the largest component (the core). `is_crowded` flags neighbourhoods with too many
    non-core blocks.
    """
    with_roots = lookup(members, roots, "key").withColumn(
        "root", F.coalesce("root", "key")
    )
    components = with_roots.groupBy("pivot", "root").agg(
        F.sum("weight").alias("weight")
    )
    outer_blocks = (F.sum("weight") - F.max("weight")) / similarity.block_shingles
    cores = components.groupBy("pivot").agg(
        F.max(F.struct("weight", "root"))["root"].alias("core"),
        outer_blocks.alias("blocks"),
    )
    flags = {
        "in_core": F.col("root") == F.col("core"),
        "is_crowded": F.col("blocks") > _MAX_UNSIFTED_BLOCKS,
    }
    return (
        lookup(with_roots, cores.where("blocks > 0"), "pivot", "inner")
        .withColumns(flags)
        .drop("core", "blocks")
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Drop non-core members that cannot reach the similarity threshold with any other component.

    Only shingles shared across components can contribute to a new edge. Counting them takes linear time and
    eliminates huge buckets of documents, or of small duplicate clusters, that share only boilerplate.
    """

    def shingle_batch(strings: pa.Array) -> ColumnBatch:
        sets = shingle_sets(strings, similarity.shingle_words)
        return {"shingles": Ragged(sets.values.view(np.int64), sets.offsets).to_lists()}

    core_flags = members.groupBy("key", "root").agg(
        F.bool_and("in_core").alias("in_core")
    )
    sets = with_batch_columns(
        materialize_to_storage(texts.join(core_flags, "key")),
        F.col("text"),
        shingle_batch,
        "shingles array<long>",
    )
    with_sizes = sets.withColumn("size", F.size("shingles").cast("long"))
    postings = with_sizes.select(
        "key", "root", "in_core", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("is_bridge"))
        .where("is_bridge")
    )
    shared_counts = (
        lookup(postings.where("NOT in_core"), shared_shingles, "shingle", "inner")
        .groupBy("key", "size")
        .count()
    )
    candidates = shared_counts.where(
        100 * F.col("count") >= similarity.percent * F.col("size")
    )
    return materialize_to_storage(
        members.where("NOT in_core")
        .join(candidates, "key", "left_semi")
        .unionByName(members.where("in_core"))
    )


def _tiles(members: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Build block-pair panels so that each non-core member is compared with the rest of its neighbourhood."""
    in_core = F.col("in_core")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    block_counts = members.groupBy("pivot").agg(
        _block_count(F.when(~in_core, F.col("weight")), similarity).alias(
            "outer_blocks"
        ),
        _block_count(F.when(in_core, F.col("weight")), similarity).alias("core_blocks"),
    )
    block_id = F.when(in_core, outer_blocks + _block(core_blocks)).otherwise(
        _block(outer_blocks)
    )
    other_ids = F.sequence(
        F.lit(0),
        F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks) - 1,
    )
    paired = lookup(
        members, block_counts.where(outer_blocks > 0), "pivot", "inner"
    ).withColumn("other", F.explode(other_ids))
    return paired.select(
        F.xxhash64(
            "pivot", F.least(block_id, "other"), F.greatest(block_id, "other")
        ).alias("panel"),
        "key",
    )


def _verify_candidates(
    panels: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    find_edges = partial(_find_panel_edges, similarity)
    return materialize_to_storage(
        map_groups(
            panels.join(texts.select("key", "text"), "key"),
            "panel",
            find_edges,
            "high long, low long",
        )
    )


def _find_panel_edges(similarity: MinHashConfig, panel: pa.RecordBatch) -> ColumnBatch:
    sets = shingle_sets(panel["text"], similarity.shingle_words)
    overlaps = _intersection_sizes(sets)
    sizes = sets.lengths
    roots = np.arange(len(sets))
    union_edges(
        roots,
        *np.nonzero(
            100 * overlaps >= similarity.percent * (sizes[:, None] + sizes - overlaps)
        )
    )
    keys = panel["key"].to_numpy()
    endpoints = np.array([keys, keys[roots]])[:, keys != keys[roots]]
    return {"high": endpoints.max(axis=0), "low": endpoints.min(axis=0)}


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix. Only off-diagonal entries are valid."""
    order = np.argsort(sets.values)
    is_first = changes(sets.values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = sets.owners[order[is_shared]]
    shingle_ids = np.cumsum(is_first[is_shared]) - 1

    overlaps = np.zeros((len(sets), len(sets)))
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, shingle_ids.max(initial=-1) + 1, chunk_size):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(sets), shingle_ids[chunk][-1] - start + 1), np.float32
        )
        incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps
