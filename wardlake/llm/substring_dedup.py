"""Exact substring deduplication of a corpus using suffix arrays (Lee et al., 2022).

A window is a substring of `min_bytes` bytes. The corpus does not fit on one machine, so windows are partitioned such
that identical ones always land in the same shard:

1. A window's anchor (minimizer) is its smallest n-gram hash. Consecutive windows with the same anchor form a segment.
2. A segment with a unique anchor cannot contain duplicates, which filters out most of the text before any is shuffled.
3. Identical segments are deduplicated to their first occurrence, regardless of the number of copies.
4. The remaining segments are sharded by anchor. Each shard's suffix array is built by external induced sorting, and
   adjacent suffixes with a longest common prefix (LCP) of at least `min_bytes` are duplicates.
5. A skewed anchor with too many distinct segments, e.g. at the ends of a very common passage, is not sent to a single
   shard. Its segments are processed recursively with longer n-grams, up to using the whole window as its own anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    Ragged,
    changes,
    uint64_windows,
    concat_ranges,
    run_offsets,
)
from wardlake.llm.induced_sort import MAX_LCP, sort_suffixes
from wardlake.llm.spill import SpooledArray, SpillWorkspace
from wardlake.llm.tables import (
    with_surrogate_key,
    materialize_to_storage,
    restore_columns,
)
from wardlake.llm.tasks import (
    ColumnBatch,
    map_partitions,
    slice_by_size,
    with_batch_columns,
)
from wardlake.operators.joins import lookup

_SEGMENT_SCHEMA = "key long, origin int, start int, windows int, anchor long, digest long, is_periodic boolean"
_REPEAT_SCHEMA = "key long, start int, windows int"
_EXCERPT_SCHEMA = f"{_REPEAT_SCHEMA}, anchor long, is_crowded boolean, bytes binary"

_WINDOWS_PER_STEP = 2**16
_REACH_DIVISOR = 18
_SEPARATOR = 0xFF


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Configuration for substring deduplication.

    A substring of `min_bytes` is a duplicate if it also starts at any other position or, with `keep_first`, at an
    earlier one.

    The other settings only tune performance and never change the result: the target shard size, the sort memory per
    task, and the number of distinct segments above which an anchor is split. A shuffle cannot have millions of
    partitions, so beyond `max_shards` (or Spark's shuffle partitions, if more) the shards grow and are sorted on disk.
    """

    min_bytes: int = 400
    keep_first: bool = False
    shard_bytes: int = 2**22
    memory_bytes: int = 2**27
    max_variants: int = 256
    max_shards: int = 2**16

    def __post_init__(self) -> None:
        if not 1 <= self.min_bytes <= MAX_LCP:
            raise ValueError(f"min_bytes must be from 1 to {MAX_LCP}")

    def shards(self, total_bytes: int, partitions: int) -> int:
        """Return the shard count for `total_bytes` of segments, given the session's shuffle partition count."""
        return max(
            partitions, min(self.max_shards, ceil(total_bytes / self.shard_bytes))
        )


def dedup_substrings(
    docs: DataFrame,
    repeats: SubstringDedupConfig = SubstringDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_bytes`, removed duplicate `spans` (`start`, exclusive `end`) and `kept_bytes`.

    Texts are treated as UTF-8 bytes, so a span may split a character. Duplicates may overlap or occur within one text,
    but never cross a document boundary. Null text counts as empty, and long texts are not truncated. Duplicate rows
    are compared like any other pair; "earlier" means a smaller id, with nulls last. Other columns are ignored, and
    empty input produces an empty result.
    """
    deduped_df = _with_remaining_bytes(
        _with_duplicate_spans(
            with_surrogate_key(docs, id_column, text_column), repeats
        ),
        whole_characters=False,
    )
    n_bytes = F.octet_length("bytes").cast("long").alias("n_bytes")
    return deduped_df.select(
        F.col("id").alias(id_column),
        n_bytes,
        "spans",
        F.col("rest").alias("kept_bytes"),
    )


def drop_repeated_substrings(
    docs: DataFrame,
    repeats: SubstringDedupConfig = SubstringDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by `dedup_substrings` from each text, dropping rows that become blank as a result.

    Modified texts keep only complete, valid UTF-8 characters.
    """
    deduped_df = _with_remaining_bytes(
        _with_duplicate_spans(
            with_surrogate_key(docs, id_column, text_column), repeats
        ),
        whole_characters=True,
    )
    decoded_df = deduped_df.withColumn(
        "rest", F.when(F.col("content").isNotNull(), F.col("rest").cast("string"))
    )
    return restore_columns(
        decoded_df.where((F.size("spans") == 0) | F.col("rest").rlike(r"\S")),
        text_column,
        "rest",
    )


def _with_duplicate_spans(df: DataFrame, repeats: SubstringDedupConfig) -> DataFrame:
    """Add each text's `bytes` and its sorted, merged duplicate `spans`."""
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    texts = df.select("key", F.lit(0).alias("origin"), content.alias("bytes"))
    duplicates = _find_repeats(texts, ceil(repeats.min_bytes * 3 / 4), repeats)

    intervals = duplicates.withColumn(
        "end", F.col("start") + F.col("windows") + (repeats.min_bytes - 1)
    )
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    labeled_intervals = intervals.withColumn(
        "span", F.count_if(F.col("start") > prev_max_end).over(window_spec)
    )
    spans = labeled_intervals.groupBy("key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    spans_by_doc = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )
    return df.join(spans_by_doc, "key", "left").withColumns(
        {"bytes": content, "spans": F.coalesce("spans", F.array())}
    )


def _with_remaining_bytes(df: DataFrame, whole_characters: bool) -> DataFrame:
    """Add `rest`, the bytes outside the spans. Only texts with at least one span are sent to Python.

    Spark's built-in `substring` copies the entire binary value on each call, which is quadratic for long texts.
    """
    has_spans = F.size("spans") > 0
    marked = F.struct(
        F.when(has_spans, F.col("bytes")).otherwise(b"").alias("text"), "spans"
    )
    deduped_df = with_batch_columns(
        df, marked, partial(_remove_spans, whole_characters), "rest binary"
    )
    return deduped_df.withColumn(
        "rest", F.when(has_spans, F.col("rest")).otherwise(F.col("bytes"))
    )


def _remove_spans(whole_characters: bool, marked: pa.StructArray) -> ColumnBatch:
    def get_remaining_bytes(text: bytes, spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        parts = (text[start:end] for start, end in zip(starts, ends))
        return b"".join(
            part.decode(errors="ignore").encode() if whole_characters else part
            for part in parts
        )

    return {"rest": [get_remaining_bytes(**row) for row in marked.to_pylist()]}


def _find_repeats(
    texts: DataFrame, reach: int, repeats: SubstringDedupConfig
) -> DataFrame:
    """Return runs of duplicate windows as the document `key`, the first window's `start` and the number of `windows`.

    Each row of `texts` holds a document's `bytes` from offset `origin`. `reach` is the number of n-grams per window
    from which the anchor is chosen.
    """
    segments = materialize_to_storage(
        map_partitions(
            texts, partial(_segment_batches, repeats.min_bytes, reach), _SEGMENT_SCHEMA
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + F.col("is_periodic").cast("int")).alias("uses")
    )
    candidates = materialize_to_storage(
        lookup(
            segments, anchor_counts.where("uses > 1").drop("uses"), "anchor", "inner"
        )
    )

    location = F.struct("key", "start", "origin", "windows", "is_periodic")
    variants = materialize_to_storage(
        candidates.groupBy("anchor", "digest").agg(
            F.min(location).alias("first"), F.count("*").alias("copies")
        )
    )
    exact_copies = lookup(
        candidates, variants.where("copies > 1"), ["anchor", "digest"], "inner"
    )
    duplicates = (
        exact_copies.where(location != F.col("first"))
        if repeats.keep_first
        else exact_copies
    ).select("key", "start", "windows")

    variant_counts = variants.groupBy("anchor").agg(F.count("*").alias("variants"))
    candidate_variants = lookup(
        variants.select("anchor", "first.*"), variant_counts, "anchor"
    ).where("variants > 1 OR is_periodic")
    is_skewed = ((F.col("variants") > repeats.max_variants) & F.lit(reach > 1)).alias(
        "is_crowded"
    )
    segments_to_extract = F.collect_list(
        F.struct("key", "start", "windows", "anchor", is_skewed)
    ).alias("wanted")
    source_texts = (
        candidate_variants.groupBy("key", "origin")
        .agg(segments_to_extract)
        .join(texts, ["key", "origin"])
    )
    excerpts = materialize_to_storage(
        map_partitions(
            source_texts, partial(_extract_excerpts, repeats.min_bytes), _EXCERPT_SCHEMA
        )
    )
    bytes_by_skew = dict(
        excerpts.groupBy("is_crowded")
        .agg(F.sum(F.col("windows") + (repeats.min_bytes - 1)))
        .collect()
    )

    if False in bytes_by_skew:
        partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_shards = repeats.shards(bytes_by_skew[False], partitions)
        shards = (
            excerpts.where("NOT is_crowded")
            .repartition(num_shards, "anchor")
            .sortWithinPartitions("key", "start")
        )
        duplicates = duplicates.union(
            materialize_to_storage(
                map_partitions(
                    shards, partial(_find_shard_repeats, repeats), _REPEAT_SCHEMA
                )
            )
        )
    if True in bytes_by_skew:
        skewed_excerpts = excerpts.where("is_crowded").select(
            "key", F.col("start").alias("origin"), "bytes"
        )
        duplicates = duplicates.union(
            _find_repeats(skewed_excerpts, max(1, reach // _REACH_DIVISOR), repeats)
        )
    return duplicates


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["bytes"])
    )


def _extract_excerpts(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield the segments listed in `wanted` with their bytes. Each text is read once for all of its segments."""
    for batch in _slice_batches(batches):
        texts = Ragged.of_bytes(batch["bytes"])
        segments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        base_offsets = np.repeat(
            texts.offsets[:-1] - batch["origin"].to_numpy(),
            batch["wanted"].value_lengths(),
        )
        starts = base_offsets + segments["start"].to_numpy()
        sizes = segments["windows"].to_numpy() + (min_bytes - 1)
        raw, bounds = texts.values.tobytes(), zip(
            starts.tolist(), (starts + sizes).tolist()
        )
        yield dict(
            zip(segments.column_names, segments.columns),
            bytes=[raw[start:end] for start, end in bounds],
        )


def _segment_batches(
    min_bytes: int, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in _slice_batches(batches):
        texts = Ragged.of_bytes(batch["bytes"])
        keys = batch["key"].to_numpy()
        origins = batch["origin"].to_numpy()
        boundaries = np.concatenate([texts.offsets, texts.offsets - min_bytes + 1])
        for chunk_start in range(
            0, len(texts.values) - min_bytes + 1, _WINDOWS_PER_STEP
        ):
            data = texts.values[
                chunk_start : chunk_start + _WINDOWS_PER_STEP + min_bytes - 1
            ]
            segments = _segment_windows(
                data, boundaries - chunk_start, min_bytes, reach
            )
            row_indices = (
                np.searchsorted(texts.offsets, chunk_start + segments["start"], "right")
                - 1
            )
            in_bounds = (
                chunk_start + segments["start"] + min_bytes
                <= texts.offsets[row_indices + 1]
            )
            start = (
                chunk_start
                + segments["start"]
                - texts.offsets[row_indices]
                + origins[row_indices]
            )
            segments |= {
                "key": keys[row_indices],
                "origin": origins[row_indices],
                "start": start,
            }
            yield {name: values[in_bounds] for name, values in segments.items()}


def _segment_windows(
    data: np.ndarray, boundaries: np.ndarray, min_bytes: int, reach: int
) -> dict[str, np.ndarray]:
    """Group the windows of `data` into segments of at most `reach` windows, starting a new one at each boundary.

    A segment can contain two identical windows only if its anchor n-gram recurs within it, which marks it as periodic.
    """
    ngram_hashes = anchors = _byte_ngram_hashes(data, min_bytes - reach + 1)
    for step in _doubling_steps(1, reach):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    is_run_start = changes(anchors)
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]] = (
        True
    )
    run_bounds = run_offsets(is_run_start)
    segments_per_run = -(-np.diff(run_bounds) // reach)
    starts = np.repeat(run_bounds[:-1], segments_per_run) + reach * concat_ranges(
        0, segments_per_run
    )
    window_counts = np.diff(starts, append=len(anchors))

    anchor_recurs = ngram_hashes[reach - 1 :] == anchors
    anchor_recurs[starts] = False
    raw = data.tobytes()
    bounds = zip(starts.tolist(), (starts + window_counts + min_bytes - 1).tolist())
    digests = np.array(
        [xxhash.xxh3_64_intdigest(raw[start:end]) for start, end in bounds], np.uint64
    )
    return {
        "start": starts,
        "windows": window_counts,
        "anchor": anchors[starts].view(np.int64),
        "digest": digests.view(np.int64),
        "is_periodic": np.logical_or.reduceat(anchor_recurs, starts),
    }


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a range from `width` to `target_width` by combining it with a shifted copy."""
    while width < target_width:
        step = min(width, target_width - width)
        width += step
        yield step


def _byte_ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of `size` bytes. Hash collisions only send extra segments to a shard."""
    width = min(size, 8)
    hashes = (
        uint64_windows(data)[: len(data) - width + 1] & LOW_BYTE_MASKS[width]
    ) * GOLDEN_GAMMA
    hashes ^= hashes >> 32
    for step in _doubling_steps(width, size):
        hashes = hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * step)) + hashes[step:]
    return hashes


def _find_shard_repeats(
    repeats: SubstringDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Concatenate a shard's segments in corpus order and yield its runs of duplicate windows."""
    workspace = SpillWorkspace(repeats.memory_bytes)
    total_bytes = 0
    spools = [
        SpooledArray(workspace, dtype)
        for dtype in (np.uint8, np.bool_, np.int64, np.int64, np.int64)
    ]
    for batch in _slice_batches(batches):
        segments = Ragged.of_bytes(batch["bytes"])
        data = np.insert(segments.values, segments.offsets[1:], _SEPARATOR)
        segment_offsets = segments.offsets[:-1] + np.arange(len(segments))
        is_window_start = np.zeros(len(data), bool)
        is_window_start[concat_ranges(segment_offsets, batch["windows"].to_numpy())] = (
            True
        )
        chunks = (
            data,
            is_window_start,
            total_bytes + segment_offsets,
            batch["key"].to_numpy(),
            batch["start"].to_numpy(),
        )
        for spool, chunk in zip(spools, chunks):
            spool.append(chunk)
        total_bytes += len(data)
    text, is_window_start, segment_offsets, keys, starts = (
        spool.finish() for spool in spools
    )

    is_duplicate = _mark_repeated_windows(text, is_window_start, repeats, workspace)
    for chunk in workspace.blocks(total_bytes):
        run_bounds = chunk.start + np.flatnonzero(
            np.diff(is_duplicate[chunk], prepend=False, append=False)
        )
        run_starts = run_bounds[::2]
        run_ends = run_bounds[1::2]
        segment_indices = np.searchsorted(segment_offsets, run_starts, "right") - 1
        yield {
            "key": keys[segment_indices],
            "start": starts[segment_indices]
            + run_starts
            - segment_offsets[segment_indices],
            "windows": run_ends - run_starts,
        }


def _mark_repeated_windows(
    text: np.ndarray,
    is_window_start: np.ndarray,
    repeats: SubstringDedupConfig,
    workspace: SpillWorkspace,
) -> np.ndarray:
    """Return a mask of the positions where a duplicate window starts.

    Identical windows are adjacent in the suffix array. A group can span blocks, so the last group's first occurrence
    is carried over to the next block.
    """
    is_duplicate = workspace.zeros(len(text), np.bool_)
    last_group_id = 0
    carry_first = np.empty(0, np.int64)
    carry_group_id = np.empty(0, np.int64)
    for positions, lcp in sort_suffixes(text, 256, repeats.min_bytes, workspace):
        group_ids = last_group_id + np.cumsum(lcp < repeats.min_bytes)
        last_group_id = group_ids[-1]
        is_window = is_window_start[positions]
        window_starts = np.append(carry_first, positions[is_window])
        group_ids = np.append(carry_group_id, group_ids[is_window])
        offsets = run_offsets(changes(group_ids))
        first_occurrences = np.minimum.reduceat(window_starts, offsets[:-1])
        group_sizes = np.diff(offsets)
        is_duplicate[
            window_starts[window_starts != np.repeat(first_occurrences, group_sizes)]
        ] = True
        if not repeats.keep_first:
            is_duplicate[first_occurrences[group_sizes > 1]] = True
        carry_first = first_occurrences[-1:]
        carry_group_id = group_ids[-1:]
    return is_duplicate
