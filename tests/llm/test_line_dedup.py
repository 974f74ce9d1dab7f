"""Test line deduplication against a brute-force reference that tracks every window of lines."""

import random

import pytest

from tests.llm.brute_force import remove_repeated_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import collect_sorted_rows, sample_dir
from wardlake.llm import jobs
from wardlake.llm.line_dedup import ShortRunThresholds, dedup_lines, drop_repeated_lines


def test_job_matches_brute_force_on_sample(spark):
    result = jobs.line_dedup(spark, sample_dir("sf0.001"))
    assert collect_sorted_rows(result) == remove_repeated_lines(
        read_sample_column("documents", "text"), 3
    )


@pytest.mark.parametrize("min_run", [1, 2, 3, 6])
def test_handles_few_distinct_lines_with_tied_minimum_hashes(spark, min_run):
    rng = random.Random(min_run)
    lines = ["menu"] * 6 + ["home", " home\r", "Home", "", " \t", "é", "\xa0"]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)
    ]
    result = dedup_lines(documents(spark, texts), min_run)
    assert collect_sorted_rows(result) == remove_repeated_lines(
        dict(enumerate(texts)), min_run
    )

    # Disable short-run removal: all these lines are frequent, so it would mask any window that winnowing missed.
    winnowed = dedup_lines(
        documents(spark, texts), min_run, short_runs=ShortRunThresholds(10**6, 10**6)
    )
    assert collect_sorted_rows(winnowed) == remove_repeated_lines(
        dict(enumerate(texts)), min_run, 10**6, 10**6
    )


@pytest.mark.parametrize(
    ("min_run", "min_bytes", "min_copies"), [(3, 20, 5), (3, 1, 5), (5, 45, 9)]
)
def test_applies_length_and_frequency_thresholds_to_short_runs(
    spark, min_run, min_bytes, min_copies
):
    rng = random.Random(min_bytes)
    lines = [
        rng.choice(["", *["é" * rng.randrange(12) + str(line_no)] * 4])
        for line_no in range(150)
    ]
    starts = rng.choices(range(len(lines)), k=150)
    texts = ["\n".join(lines[start : start + rng.randint(1, 6)]) for start in starts]
    result = dedup_lines(
        documents(spark, texts),
        min_run,
        short_runs=ShortRunThresholds(min_bytes, min_copies),
    )
    assert collect_sorted_rows(result) == remove_repeated_lines(
        dict(enumerate(texts)), min_run, min_bytes, min_copies
    )


def test_removes_long_line_or_pair_after_first_occurrence(spark):
    long_line = "é" * 10
    short_line = "e" * 19
    pair = "left column\n\nright column"
    texts = [
        f"{long_line}\na\n{short_line}\nb\n{pair}",
        f"c\n {long_line}\r\nd\n {short_line} \ne\n{pair}\nf",
        long_line,
        pair,
    ]
    deduped = drop_repeated_lines(documents(spark, texts))
    assert collect_sorted_rows(deduped) == [
        (0, texts[0]),
        (1, f"c\nd\n {short_line} \ne\nf"),
    ]


@pytest.mark.parametrize(("copies", "left"), [(4, "\nmenu"), (5, "")])
def test_removes_short_line_only_if_frequent(spark, copies, left):
    deduped = drop_repeated_lines(
        documents(spark, [f"{key}\nmenu" for key in range(copies)])
    )
    assert collect_sorted_rows(deduped) == [
        (0, "0\nmenu"),
        *((key, f"{key}{left}") for key in range(1, copies)),
    ]


def test_keeps_first_occurrence_and_short_runs_but_drops_emptied_documents(spark):
    texts = ["a\nb\nc\nd", "x\nb\n\nc\nd\ny", "a\nb\nz", "a\nb\nc\n", None]
    deduped = drop_repeated_lines(documents(spark, texts))
    assert collect_sorted_rows(deduped) == [
        (0, texts[0]),
        (1, "x\ny"),
        (2, texts[2]),
        (4, None),
    ]


def test_removes_duplicates_within_long_document(spark):
    half = generate_text(random.Random(1), 20_000)
    assert collect_sorted_rows(dedup_lines(documents(spark, [f"{half}\n{half}"]))) == [
        (0, half, 40_000, 20_000)
    ]
