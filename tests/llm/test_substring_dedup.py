"""Test suffix sorting against a naive sort and substring deduplication against brute-force window counts."""

import random
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import collect_sorted_rows, sample_dir
from wardlake.llm import jobs, spill
from wardlake.llm.induced_sort import sort_suffixes
from wardlake.llm.spill import SpillWorkspace
from wardlake.llm.substring_dedup import (
    SubstringDedupConfig,
    dedup_substrings,
    drop_repeated_substrings,
)

REPEATED_PATTERNS = st.lists(
    st.tuples(st.text("abc\0", max_size=6), st.integers(1, 12)), min_size=1, max_size=12
)


def assert_suffixes_sorted(text: bytes, max_lcp: int, memory_bytes: int) -> None:
    chunks = list(
        sort_suffixes(
            np.frombuffer(text, np.uint8), 256, max_lcp, SpillWorkspace(memory_bytes)
        )
    )
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + max_lcp] for start in expected_order]
    assert [start for chunk in chunks for start in chunk.positions] == expected_order
    assert [lcp for chunk in chunks for lcp in chunk.common][1:] == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@settings(deadline=None, max_examples=150, derandomize=True)
@given(
    REPEATED_PATTERNS,
    st.sampled_from([1, 5, 400]),
    st.sampled_from([2**11, 2**14, 2**27]),
)
def test_induced_sort_builds_suffix_and_lcp_arrays(runs, max_lcp, memory_bytes):
    assert_suffixes_sorted(
        "".join(pattern * count for pattern, count in runs).encode(),
        max_lcp,
        memory_bytes,
    )


def test_suffix_sort_spills_to_disk_when_text_exceeds_memory(monkeypatch):
    spill_files = []
    open_spill_file = spill._spill_file
    monkeypatch.setattr(
        spill,
        "_spill_file",
        lambda: spill_files.append(open_spill_file()) or spill_files[-1],
    )
    assert_suffixes_sorted(
        (generate_text(random.Random(1), 100) * 3).encode(), 400, memory_bytes=2**14
    )
    assert spill_files and all(file.closed for file in spill_files)


def test_dedup_job_matches_brute_force_on_sample(spark):
    texts = read_sample_column("documents", "text")
    expected = [
        (
            doc_id,
            n_bytes := len(texts[doc_id].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in remove_repeated_substrings(
            texts, 400
        ).items()
    ]
    result_df = jobs.suffix_array_dedup(spark, sample_dir("sf0.001"))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(1),
        SubstringDedupConfig(9, keep_first=True),
        *(
            SubstringDedupConfig(60, keep_first, max_variants=3)
            for keep_first in (False, True)
        ),
    ],
)
def test_overlapping_periodic_and_frequent_repeats_match_brute_force(spark, repeats):
    rng = random.Random(2)
    passage = generate_text(rng, 4)
    snippet = generate_text(rng, 3)[:60]
    passage_texts = [
        generate_text(rng, 1) + passage[rng.randrange(30) :] + generate_text(rng, 1)
        for _ in range(40)
    ]
    boundary_cases = [
        f"<{snippet}>",
        f"[{snippet}]",
        snippet[:59],
        snippet[:30],
        snippet[30:],
        "é" * 31,
        "xyz" * 20 + "xy",
    ]
    texts = (
        EDGE_CASE_TEXTS
        + passage_texts
        + boundary_cases
        + passage_texts[:5]
        + ["".join(rng.choices("01", k=400)), generate_text(rng, 2) * 3]
    )
    rows = dedup_substrings(documents(spark, texts), repeats).collect()
    expected = remove_repeated_substrings(
        dict(enumerate(texts)), repeats.min_bytes, repeats.keep_first
    )
    assert {
        row.doc_id: ([tuple(span) for span in row.spans], bytes(row.kept_bytes))
        for row in rows
    } == expected


def test_removes_duplicate_passage_at_end_of_long_text(spark):
    rng = random.Random(3)
    long_text = generate_text(rng, 9000) + "|"
    passage = generate_text(rng, 12)
    deduped_df = drop_repeated_substrings(
        documents(spark, [passage, long_text + passage]),
        SubstringDedupConfig(keep_first=True),
    )
    assert collect_sorted_rows(deduped_df) == [(0, passage), (1, long_text)]


def test_long_near_duplicate_retains_only_its_edits(spark):
    rng = random.Random(5)
    sections = [generate_text(rng, 12) for _ in range(3000)]
    texts = ["|".join(sections), "é".join(sections)]
    deduped_df = drop_repeated_substrings(
        documents(spark, texts), SubstringDedupConfig(keep_first=True)
    )
    assert collect_sorted_rows(deduped_df) == [(0, texts[0]), (1, "é" * 2999)]


def test_dedup_respects_character_boundaries_and_drops_emptied_rows(spark):
    texts = ["1 é shared part è", "2 © shared part é", "1 é shared part è", None, " "]
    deduped_df = drop_repeated_substrings(
        documents(spark, texts), SubstringDedupConfig(8, keep_first=True)
    )
    assert collect_sorted_rows(deduped_df) == [
        (0, texts[0]),
        (1, "2 "),
        (3, None),
        (4, " "),
    ]


def test_shard_count_scales_with_input_size_up_to_limit():
    assert [
        SubstringDedupConfig().shards(n_bytes, partitions=8)
        for n_bytes in (1, 2**30, 2**44)
    ] == [8, 256, 2**16]


def test_spans_match_brute_force_when_shards_exceed_memory(spark):
    rng = random.Random(4)
    passages = [generate_text(rng, 2) for _ in range(150)]
    texts = [" ".join(rng.choices(passages, k=4)) for _ in range(200)]
    config = SubstringDedupConfig(
        60, keep_first=True, shard_bytes=1, memory_bytes=2**15, max_shards=1
    )
    rows = dedup_substrings(documents(spark, texts), config).collect()
    expected = remove_repeated_substrings(dict(enumerate(texts)), 60, True)
    assert {
        row.doc_id: ([tuple(span) for span in row.spans], bytes(row.kept_bytes))
        for row in rows
    } == expected
