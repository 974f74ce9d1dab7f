"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split. The resulting chunks (`piece` in column names) are assigned to
sequences in supersteps:

1. Pending chunks and gaps (the free space in open sequences) are range-sorted together and processed largest first.
2. New sequences are opened according to a lower bound on the number needed to fit the longer chunks.
3. A sweep in that order pushes gaps onto a stack, and each chunk pops the top one: the smallest free gap that fits it.
   Ties between chunks are broken by rank. No task holds the whole stack. An entry's stack level is computed from its
   rank and prefix sums, and gaps and chunks alternate on each level, so a chunk matches the preceding entry there.
4. Gaps shrink by the lengths assigned to them, and unmatched chunks carry over to the next superstep.

A gap that fits the longest pending chunk several times is split into that many slots plus, unless the sequence is
empty, one slot for the remainder. This limits the run to about a dozen supersteps, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from wardlake.llm.tables import materialize_to_storage
from wardlake.llm.tasks import ColumnBatch, to_valid_utf8, with_batch_columns
from wardlake.llm.vocabularies import VocabularyFile, open_vocabulary
from wardlake.operators.columns import column

_SORT_COLUMNS = ("size", "is_piece", "number")


class _SweepPlan(NamedTuple):
    """The plan for one superstep, derived from its entry counts.

    `runs` has one row per run of equal entries in a range partition, with the run's starting stack levels.
    """

    runs: pa.Table
    opened: int
    longest: int
    shortest: int
    unmatched: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into chunks of at most `capacity` tokens.

    Each chunk has the source row's id, its index `piece`, `start`, `length`, and `ids` as little-endian 32-bit
    integers. A null or empty text produces only `end_id`. Rows are chunked independently, even with null or duplicate
    ids. Other columns are ignored.
    """
    chunk_fn = partial(
        _chunk_batch, VocabularyFile.read(tokenizer_file), capacity, end_id
    )
    texts = docs.select(
        column(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    encoded = with_batch_columns(texts, F.col("text"), chunk_fn, "pieces array<binary>")
    return encoded.select("id", F.posexplode("pieces").alias("piece", "ids")).select(
        F.col("id").alias(id_column),
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr("length(ids) div 4").alias("length"),
        "ids",
    )


def pack_sequences(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Bin-pack rows by `length` into sequences of at most `capacity` tokens, adding `sequence_id` and `offset`.

    Sequences are filled contiguously from offset 0. Every row, including duplicates, is assigned once, and ties in
    length are broken by input order. Rows whose length is null or outside 1 to `capacity` get nulls. Existing
    `sequence_id` and `offset` columns are overwritten; others pass through. Empty input returns an empty result.
    """
    row = F.struct(*map(column, chunks.drop("sequence_id", "offset").columns))
    numbered = materialize_to_storage(
        chunks.select(row.alias("row"), F.monotonically_increasing_id().alias("number"))
    )
    pending = numbered.select(
        F.col("row.length").cast("long").alias("size"),
        F.lit(True).alias("is_piece"),
        "number",
    )

    empty = pending.select(
        "number", "size", F.col("number").alias("sequence_id")
    ).limit(0)
    assignments = reduce(
        DataFrame.union,
        _run_supersteps(pending.where(F.col("size").between(1, capacity)), capacity),
        empty,
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "number"
    )
    offsets = assignments.withColumn(
        "offset", F.sum("size").over(sequence_window) - F.col("size")
    )
    return numbered.join(offsets, "number", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated `ids` and the chunk `lengths` for an attention mask."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _chunk_batch(
    file: VocabularyFile, capacity: int, end_id: int, strings: pa.Array
) -> ColumnBatch:
    vocabulary, cache = open_vocabulary(file)
    encoded = cache.encode(vocabulary.pre_tokens(strings))
    ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype("<u4")
    n_chunks = encoded.lengths // capacity + 1
    starts = np.repeat(
        encoded.offsets[:-1] + np.arange(len(encoded)), n_chunks
    ) + capacity * concat_ranges(0, n_chunks)
    chunks = Ragged(ids, np.append(starts, len(ids))).to_binary()
    return {
        "pieces": pa.LargeListArray.from_arrays(lengths_to_offsets(n_chunks), chunks)
    }


def _run_supersteps(entries: DataFrame, capacity: int) -> Iterator[DataFrame]:
    """Yield the chunk assignments of each superstep.

    An entry is a chunk or an open sequence. `number` is its id, and `size` is its length or free space.
    """
    is_chunk = F.col("is_piece")
    sequence_id = F.col("sequence_id")
    n_sequences = 0
    while True:
        position_columns = {
            "range": F.spark_partition_id(),
            "place": F.monotonically_increasing_id(),
        }
        sorted_entries = materialize_to_storage(
            entries.repartitionByRange(*_SORT_COLUMNS)
            .sortWithinPartitions(*_SORT_COLUMNS)
            .withColumns(position_columns)
        )
        # Small enough to collect: at most two runs per size, plus one per range partition.
        runs = sorted_entries.groupBy("range", "size", "is_piece").agg(
            F.count("*").alias("n"), F.min("place").alias("first")
        )
        plan = _plan_sweep(runs.toArrow(), capacity, n_sequences)
        if plan is None:
            return
        matched = materialize_to_storage(
            _assign_sequences(sorted_entries, plan, capacity, n_sequences)
        )
        yield matched.where(is_chunk & sequence_id.isNotNull()).select(
            "number", "size", sequence_id
        )
        if not plan.unmatched:
            return

        n_sequences += plan.opened
        free_space = F.sum(
            F.when(is_chunk, -F.col("size")).otherwise(F.col("size"))
        ).alias("size")
        gaps = (
            matched.where(sequence_id.isNotNull())
            .groupBy(sequence_id)
            .agg(free_space)
            .where(F.col("size") >= plan.shortest)
        )
        entries = (
            matched.where(sequence_id.isNull())
            .select(*_SORT_COLUMNS)
            .union(gaps.select("size", F.lit(False), sequence_id))
        )


def _min_new_sequences(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences, given histograms of chunk and gap sizes.

    For each length, all chunks at least that long need a slot. Chunks much shorter than the longest do not open
    sequences yet, because they are better used to fill the gaps left by longer chunks.
    """
    sizes = np.arange(len(gap_counts))
    n_at_least = np.cumsum(chunk_counts[::-1])[::-1]
    lengths = np.flatnonzero(chunk_counts)
    chunks_per_sequence = sizes[-1] // lengths
    long_lengths = lengths[2 * chunks_per_sequence < 3 * chunks_per_sequence[-1]]
    surpluses = (
        ((gap_counts @ (sizes // n) - n_at_least[n]) // (sizes[-1] // n))
        for n in long_lengths
    )
    return max(0, -int(min(surpluses)))


def _plan_sweep(
    runs: pa.Table, capacity: int, next_sequence_id: int
) -> _SweepPlan | None:
    """Plan the sweep from prefix sums over the runs, or return None if no chunks are pending."""
    size, is_chunk, count = (
        runs[name].to_numpy() for name in ("size", "is_piece", "n")
    )
    if not is_chunk.any():
        return None
    longest = int(size[is_chunk].max())
    shortest = int(size[is_chunk].min())
    histograms = (
        np.bincount(size, count * mask, capacity + 1).astype(np.int64)
        for mask in (is_chunk, ~is_chunk)
    )
    n_opened = _min_new_sequences(*histograms)

    new_run = {
        "range": [-1],
        "size": [capacity],
        "is_piece": [False],
        "n": [n_opened],
        "first": [next_sequence_id],
    }
    runs = pa.concat_tables([runs, pa.table(new_run, runs.schema)]).sort_by(
        [("range", "ascending"), ("size", "ascending")]
    )
    size, is_chunk, count = (
        runs[name].to_numpy() for name in ("size", "is_piece", "n")
    )

    # Each run appears twice: once for its chunks or full slots, and once for its remainder slots.
    sizes = np.append(size, size % longest)
    deltas = np.append(
        count * np.where(is_chunk, -1, size // longest),
        count * (~is_chunk & (size < capacity)),
    )
    order = np.lexsort((deltas < 0, -sizes))
    depths = lengths_to_offsets(deltas[order])
    sweep_ranks = np.argsort(order)
    for prefix, bounds in zip(("", "spare_"), pairwise((0, len(size), len(sizes)))):
        run_ranks = sweep_ranks[slice(*bounds)]
        runs = runs.append_column(f"{prefix}turn", [run_ranks]).append_column(
            f"{prefix}level", [depths[run_ranks]]
        )
    return _SweepPlan(runs, n_opened, longest, shortest, -int(depths.min()))


def _assign_sequences(
    sorted_entries: DataFrame, plan: _SweepPlan, capacity: int, next_sequence_id: int
) -> DataFrame:
    """Return all entries, including new sequences, with their `sequence_id` (null for unmatched chunks)."""
    spark = sorted_entries.sparkSession
    is_chunk = F.col("is_piece")
    new_sequences = spark.range(
        next_sequence_id, next_sequence_id + plan.opened
    ).select(F.lit(capacity), F.lit(False), "id", F.lit(-1), "id")
    runs = F.broadcast(spark.createDataFrame(plan.runs))
    ranked = sorted_entries.union(new_sequences).join(
        runs, ["range", "size", "is_piece"]
    )

    rank = F.col("place") - F.col("first")
    slot = F.col("slot")
    n_full_slots = F.expr(f"size div {plan.longest}")
    last_slot = (
        F.when(is_chunk, 0)
        .when(F.col("size") == capacity, n_full_slots - 1)
        .otherwise(n_full_slots)
    )
    slots = ranked.withColumn("slot", F.explode(F.sequence(F.lit(0), last_slot)))
    is_remainder = ~is_chunk & (slot == n_full_slots)
    level = (
        F.when(is_chunk, F.col("level") - 1 - rank)
        .when(is_remainder, F.col("spare_level") + rank)
        .otherwise(F.col("level") + rank * n_full_slots + slot)
    )
    sweep_rank = F.when(is_remainder, F.col("spare_turn")).otherwise(F.col("turn"))
    stack_entries = slots.select(
        *_SORT_COLUMNS,
        (slot == 0).alias("is_entry"),
        level.alias("level"),
        sweep_rank.alias("turn"),
    )
    previous_gap = F.lag("number").over(Window.partitionBy("level").orderBy("turn"))
    matched = stack_entries.withColumn(
        "sequence_id", F.when(is_chunk, previous_gap).otherwise(F.col("number"))
    )
    return matched.where("is_entry").select(*_SORT_COLUMNS, "sequence_id")
