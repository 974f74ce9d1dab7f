"""Test language identification: phrase parsing against brute-force search, and accuracy on held-out texts."""

import random
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import count_phrases
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_column,
)
from tests.support import collect_sorted_rows, sample_dir
from wardlake.llm import jobs
from wardlake.llm.language_id import (
    PhraseParser,
    fit_language_references,
    identify_languages,
    filter_by_language_score,
)
from wardlake.session import create_local_dataframe

# Syllables for two synthetic test languages.
SYLLABLES = {"north": "sk ør hv ut ej ng br", "south": "la mi ño que ra sa do"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 8, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    return create_local_dataframe(
        spark,
        [*rows, (None, "no label"), ("mute", None), ("mute", "12")],
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_references(labelled)


@settings(deadline=None, derandomize=True)
@given(
    st.text("abcd", min_size=1, max_size=60), st.text("abc", min_size=1, max_size=60)
)
def test_phrase_parser_finds_longest_matches(text, reference):
    byte_column = np.frombuffer(text.encode(), np.uint8)[:, None]
    assert PhraseParser(reference.encode()).count_phrases(byte_column) == [
        count_phrases(text.encode(), reference.encode())
    ]


def test_job_is_accurate_on_held_out_sample(spark):
    labels = read_sample_column("documents", "lang", "sf0.01")
    rows = jobs.language_id(spark, sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: crc32(str(key).encode()) % 4 == 2 for key in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_model_ignores_invalid_rows_row_order_and_duplicates(labelled, model):
    assert [lang for lang, _ in model] == list(SYLLABLES)
    assert fit_language_references(labelled.union(labelled).repartition(5)) == model


def test_language_is_undetermined_iff_text_has_no_letters(spark, model):
    for row in identify_languages(documents(spark, EDGE_CASE_TEXTS), model).collect():
        assert (row.lang_pred in SYLLABLES) == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and (row.lang_pred != "und" or row.score == 0)


def test_long_text_is_scored_in_full(spark, model):
    rng = random.Random(2)
    text = generate_text(rng, 3000, SYLLABLES["north"]) + generate_text(
        rng, 20_000, SYLLABLES["south"]
    )
    assert collect_sorted_rows(
        identify_languages(documents(spark, [text]), model), "lang_pred"
    ) == [("south",)]


def test_tie_resolves_to_first_language(spark):
    identical_references = (
        ("one", b"the same text " * 9),
        ("two", b"the same text " * 9),
    )
    row = identify_languages(
        documents(spark, ["the same text the same"]), identical_references
    ).first()
    assert (row.lang_pred, row.score) == ("one", pytest.approx(0.5, abs=0.01))


def test_drops_texts_in_unknown_languages(spark, model):
    rng = random.Random(3)
    texts = [
        generate_text(rng, 2, SYLLABLES["north"]),
        generate_text(rng, 1, SYLLABLES["south"]),
        generate_text(rng, 5, "жу ща ю"),
        "12",
        None,
    ]
    assert collect_sorted_rows(
        filter_by_language_score(documents(spark, texts), model)
    ) == list(enumerate(texts[:2]))
    assert collect_sorted_rows(
        filter_by_language_score(documents(spark, texts), ())
    ) == list(enumerate(texts[:3]))
