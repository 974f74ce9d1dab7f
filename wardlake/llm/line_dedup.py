"""Deduplication of runs of lines by winnowing over line hashes (Schleimer et al., 2003).

The smallest line hash in each sliding window of `min_run` lines is a fingerprint. Identical windows select the same
line, so a duplicate run always shares a fingerprint with its first occurrence. Each repeated fingerprint is expanded
to the windows that selected it. Each window is joined only to its first occurrence rather than to every match, so
the cost stays linear however frequent a line is. Overlapping duplicate windows are then merged into runs and removed.

Winnowing cannot detect matches shorter than its window, so every shorter run, down to a single line, is also hashed
and joined to its first occurrence. The implementation uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.llm.tables import (
    with_surrogate_key,
    materialize_to_storage,
    restore_columns,
)
from wardlake.operators.columns import select_with_pushdown_barrier
from wardlake.operators.joins import lookup

_WHITESPACE = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class ShortRunThresholds:
    """Thresholds for treating a repeated run of fewer than `min_run` lines as a duplicate.

    The run must have at least `min_bytes` bytes or occur at least `min_copies` times. Otherwise the match is treated
    as coincidental, such as a lone "Yes." in two texts. Byte counts exclude each line's leading and trailing
    whitespace. Occurrences are counted across the whole table and include the first.
    """

    min_bytes: int = 20
    min_copies: int = 5


def dedup_lines(
    docs: DataFrame,
    min_run: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    short_runs: ShortRunThresholds = ShortRunThresholds(),
) -> DataFrame:
    """Return each row's id, deduplicated text, original line count `n_lines` and `n_removed_lines`.

    A line is removed if it belongs to a run of one or more lines that occurs earlier in the same text or in a row
    with a smaller id. Runs of fewer than `min_run` lines are kept if they are below both `short_runs` thresholds.
    Lines are trimmed and compared by 64-bit hash. Blank lines neither count towards nor interrupt a run, and are
    removed only from inside a duplicate run.

    Null and empty texts are returned unchanged with zero lines, and long texts are not truncated. Among duplicate
    rows, one keeps its lines; null ids sort last. Other columns are ignored, and empty input gives an empty result.
    """
    deduped = _with_deduplicated_text(
        with_surrogate_key(docs, id_column, text_column), min_run, short_runs
    )
    return deduped.select(
        F.col("id").alias(id_column),
        F.col("rest").alias(text_column),
        "n_lines",
        "n_removed_lines",
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_run: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    short_runs: ShortRunThresholds = ShortRunThresholds(),
) -> DataFrame:
    """Deduplicate lines as in `dedup_lines`, preserving the input columns and dropping rows that become blank."""
    deduped = _with_deduplicated_text(
        with_surrogate_key(docs, id_column, text_column), min_run, short_runs
    )
    df = select_with_pushdown_barrier(deduped, "row", "rest", "n_removed_lines")
    return restore_columns(
        df.where((F.col("n_removed_lines") == 0) | _has_word(F.col("rest"))),
        text_column,
        "rest",
    )


def _has_word(text: Column) -> Column:
    return text.rlike(r"\S")


def _inclusive_range(first: Column, last: Column) -> Column:
    """Return the integers from `first` to `last` inclusive, or an empty array if `last` is less than `first`."""
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array())


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each `key` with its non-blank `lines` as structs of `hash`, line `number` and length in `bytes`."""

    def hash_line(line: Column, number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            number.alias("number"),
            F.octet_length(line).alias("bytes"),
        )

    trimmed = F.transform(
        F.split("content", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    nonblank_lines = F.filter(
        F.transform(trimmed, hash_line), lambda line: line["bytes"] > 0
    )
    return docs.select("key", nonblank_lines.alias("lines"))


def _compute_fingerprints(hashed_lines: DataFrame, min_run: int) -> DataFrame:
    """Return one row per fingerprint line, with its hash, its context lines and its offset (`place`) among them."""
    lines = F.col("lines")

    def find_min_position(start: Column) -> Column:
        window = F.slice(lines, start + 1, min_run)
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    def build_fingerprint(position: Column) -> Column:
        offset = F.least(position, F.lit(min_run - 1))
        context = F.slice(lines, position - offset + 1, offset + min_run)
        return F.struct(
            lines[position]["hash"].alias("fingerprint"),
            offset.alias("place"),
            context["hash"].alias("hashes"),
            context["number"].alias("numbers"),
        )

    positions = F.array_distinct(
        F.transform(
            _inclusive_range(F.lit(0), F.size(lines) - min_run), find_min_position
        )
    )
    return hashed_lines.select(
        "key", F.inline(F.transform(positions, build_fingerprint))
    )


def _find_duplicate_windows(hashed_lines: DataFrame, min_run: int) -> DataFrame:
    """Return the `key` and the `first` and `last` line numbers of every window that has an earlier occurrence."""
    fingerprints = materialize_to_storage(_compute_fingerprints(hashed_lines, min_run))
    repeated_fingerprints = (
        fingerprints.groupBy("fingerprint").count().where("count > 1").drop("count")
    )
    candidates = lookup(fingerprints, repeated_fingerprints, "fingerprint", "inner")

    start = F.col("start")
    window = F.col("window")
    line_numbers = F.col("numbers")
    exploded = candidates.withColumn(
        "start", F.explode(_inclusive_range(F.lit(0), F.size("hashes") - min_run))
    )
    windows = (
        exploded.withColumn("window", F.slice("hashes", start + 1, min_run))
        .where(
            start + F.array_position(window, F.array_min(window)) - 1 == F.col("place")
        )
        .select(
            "window",
            "key",
            line_numbers[start].alias("first"),
            line_numbers[start + min_run - 1].alias("last"),
        )
    )
    return _exclude_first_occurrences(windows).select("key", "first", "last")


def _find_duplicate_short_runs(
    hashed_lines: DataFrame, min_run: int, short_runs: ShortRunThresholds
) -> DataFrame:
    """Like `_find_duplicate_windows`, but for runs of fewer than `min_run` lines that meet a `short_runs` threshold."""
    lines = F.col("lines")

    def build_run(start: Column, size: Column) -> Column:
        run_lines = F.slice(lines, start + 1, size)
        return F.struct(
            F.xxhash64(run_lines["hash"]).alias("window"),
            F.aggregate(
                run_lines["bytes"], F.lit(0), lambda acc, num_bytes: acc + num_bytes
            ).alias("bytes"),
            lines[start]["number"].alias("first"),
            lines[start + size - 1]["number"].alias("last"),
        )

    def build_runs_of_size(size: Column) -> Column:
        return F.transform(
            _inclusive_range(F.lit(0), F.size(lines) - size),
            lambda start: build_run(start, size),
        )

    sizes = _inclusive_range(F.lit(1), F.lit(min_run - 1))
    runs = hashed_lines.select(
        "key", F.inline(F.flatten(F.transform(sizes, build_runs_of_size)))
    )
    meets_threshold = (F.col("bytes") >= short_runs.min_bytes) | (
        F.col("copies") >= short_runs.min_copies
    )
    return (
        _exclude_first_occurrences(runs)
        .where(meets_threshold)
        .select("key", "first", "last")
    )


def _exclude_first_occurrences(windows: DataFrame) -> DataFrame:
    """Drop the first occurrence of each `window` and add its total occurrence count as `copies`."""
    position = F.struct("key", "first")
    earliest = windows.groupBy("window").agg(
        F.min(position).alias("earliest"), F.count("*").alias("copies")
    )
    return lookup(windows, earliest.where("copies > 1"), "window", "inner").where(
        position > F.col("earliest")
    )


def _with_deduplicated_text(
    docs: DataFrame, min_run: int, short_runs: ShortRunThresholds
) -> DataFrame:
    """Add the deduplicated text as `rest`, along with `n_lines` and `n_removed_lines`."""
    if min_run < 1:
        raise ValueError("A run needs at least one line")
    hashed_lines = materialize_to_storage(_hash_lines(docs))
    duplicates = _find_duplicate_windows(hashed_lines, min_run).union(
        _find_duplicate_short_runs(hashed_lines, min_run, short_runs)
    )
    removed_indices = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("first", "last")))
    )
    removed_lines = duplicates.groupBy("key").agg(removed_indices.alias("removed"))

    lines = F.when(F.col("content") != "", F.split("content", "\n")).otherwise(
        F.array()
    )
    joined = docs.join(removed_lines, "key", "left").withColumn(
        "lines", F.explode(F.array(lines))
    )
    retained_indices = F.array_except(
        _inclusive_range(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return joined.withColumns(
        {
            "rest": F.when(F.col("removed").isNull(), F.col("content")).otherwise(
                deduped_text
            ),
            "n_lines": F.size("lines").cast("long"),
            "n_removed_lines": F.zeroifnull(F.array_size("removed")).cast("long"),
        }
    )
