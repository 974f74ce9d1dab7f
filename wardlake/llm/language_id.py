"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a reference text, indexed by a suffix automaton. A document is parsed greedily into the longest
phrases that occur in that reference. The phrase count multiplied by the bits needed to encode one phrase estimates
the document's cross-entropy, and the language with the lowest cross-entropy is predicted.
"""

from collections import defaultdict
from functools import lru_cache, partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, row_sums
from wardlake.llm.tables import materialize_to_storage
from wardlake.llm.tasks import ColumnBatch, to_valid_utf8, with_batch_columns
from wardlake.llm.words import between
from wardlake.operators.columns import column, all_not_null
from wardlake.session import create_local_dataframe

# (language, reference text) pairs.
LanguageReferences = tuple[tuple[str, bytes], ...]

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 2**20

_LETTER_PATTERN = r"\p{L}"
_SAMPLE_CHARACTERS = 128
_LANE_BYTES = 256
_SLICE_BYTES = 2**20

# Bits per byte for a text that matches no reference, and the margin in bits that doubles a language's odds.
_FOREIGN_BITS = 12
_BITS_PER_DOUBLING = 12


def fit_language_references(
    labelled_docs: DataFrame,
    sample_docs: int = 500,
    reference_bytes: int = 32_000,
    lang_column: str = "lang",
    text_column: str = "text",
) -> LanguageReferences:
    """Sample a reference text for each language from the labelled rows that contain a letter.

    The sample is capped at `reference_bytes` per language and `MAX_MODEL_BYTES` in total, and consists of chunks from
    about `sample_docs` distinct texts per language. Sampling is hash-based, so row order and duplicates do not affect
    it. Raises `ValueError` if there are more than `MAX_LANGUAGES` labels.
    """
    docs = labelled_docs.select(
        *(column(name).cast("string") for name in (lang_column, text_column))
    ).toDF("lang", "text")
    chunk = F.explode(
        F.regexp_extract_all(
            to_valid_utf8("text"), F.lit(f"(?s).{{1,{_SAMPLE_CHARACTERS}}}"), 0
        )
    )
    chunks = _sample_per_language(
        docs.where(all_not_null("lang", "text")), sample_docs
    ).select("lang", chunk.alias("text"))
    # Oversample by a factor of two, since many chunks are short or shrink during normalization.
    num_chunks = 2 * ceil(reference_bytes / _SAMPLE_CHARACTERS)
    sampled = _sample_per_language(
        materialize_to_storage(chunks.where(F.col("text").rlike(_LETTER_PATTERN))),
        num_chunks,
    )

    chunks_by_language = defaultdict(list)
    for row in sorted(sampled.collect()):
        chunks_by_language[row.lang].append(row.text)
    max_bytes = min(reference_bytes, MAX_MODEL_BYTES // max(len(chunks_by_language), 1))
    normalized = fold(pa.array(map(" ".join, chunks_by_language.values()), pa.string()))
    return tuple(
        (language, text[:max_bytes].tobytes())
        for language, text in zip(chunks_by_language, normalized)
    )


def identify_languages(
    docs: DataFrame, references: LanguageReferences, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred`, its cross-entropy `bits_per_byte` and a confidence `score` from 0 to 1.

    The score compares the predicted language with the other languages and an unknown-language baseline. Null texts
    and texts without letters get `und` with score 0, as do all texts if `references` is empty. Ties are broken by
    language name. Long texts are not truncated, and each input row, including duplicates, yields one output row.
    Existing columns with the output names are overwritten and all others are preserved. No shuffle is required.
    """
    schema = "lang_pred string, score double, bits_per_byte double"
    return with_batch_columns(
        docs,
        to_valid_utf8(text_column),
        partial(_identify_batch, references),
        schema,
        _SLICE_BYTES,
    )


def filter_by_language_score(
    docs: DataFrame,
    references: LanguageReferences,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose language is identified with a score of at least `min_score`, unchanged.

    If `references` is empty, return every row whose text contains a letter.
    """
    if not references:
        return docs.where(to_valid_utf8(text_column).rlike(_LETTER_PATTERN))
    nested_docs = docs.select(
        F.struct("*").alias("row"), column(text_column).alias("text")
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return (
        identify_languages(nested_docs, references).where(is_confident).select("row.*")
    )


def fold(strings: pa.Array) -> Ragged:
    """Normalize texts to lowercase bytes, dropping leading ASCII non-letters and collapsing later runs to one space."""
    texts = Ragged.of_bytes(pc.utf8_lower(strings))
    in_word = between(texts.values, "a", "z") | (texts.values > 0x7F)
    after_word = np.append(False, in_word)
    after_word[texts.offsets] = False
    return Ragged(
        np.where(in_word, texts.values, np.uint8(ord(" "))), texts.offsets
    ).where(in_word | after_word[:-1])


class PhraseParser:
    """A suffix automaton stored as a dense transition table, where a mismatch starts the next phrase.

    Symbol 0 represents all bytes absent from the reference. The first rows, one per symbol, are the states entered
    when a phrase starts with that symbol, so the phrase count equals the number of visits to those states.
    """

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        self._width = width = len(alphabet) + 1
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(1, width)
        # A phrase is encoded as its offset in the reference plus one byte for its length.
        self.bits_per_phrase = log2(256 * max(len(reference), 1))

        transitions = _build_suffix_automaton(
            self._symbols[np.frombuffer(reference, np.uint8)].tolist()
        )
        num_states = width + len(transitions)
        self._moves = np.tile(
            np.arange(width, dtype=np.min_scalar_type(num_states)), (num_states, 1)
        )
        for state, targets in enumerate(transitions, width):
            for symbol, target in targets.items():
                self._moves[state, symbol] = width + target
        self._moves[1:width] = self._moves[self._moves[width, 1:]]

    def count_phrases(self, lanes: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix, vectorized across columns."""
        states = np.zeros(lanes.shape[1], self._moves.dtype)
        phrase_counts = np.zeros(lanes.shape[1], np.int32)
        for row in lanes:
            states = self._moves.take(
                states.astype(np.intp) * self._width + self._symbols.take(row)
            )
            phrase_counts += states < self._width
        return phrase_counts


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Build the suffix automaton of `symbols` and return each state's transitions. State 0 is the initial state."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(targets: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(targets)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            suffix_links[target] = suffix_links[last] = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = suffix_links[last]
                state = suffix_links[state]
    return transitions


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` distinct texts per language: those whose `draw` hash is below the sampling fraction.

    Distinct counts are approximate, which avoids shuffling all of a language's rows to a single task.
    """
    hashed = df.select(
        "lang", (F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53).alias("draw"), "text"
    )
    counts = (
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels")
    fractions = create_local_dataframe(
        df.sparkSession,
        [(lang, sample_size / count) for lang, count in counts],
        "lang string, share double",
    )
    return (
        hashed.join(F.broadcast(fractions), "lang")
        .where("draw < share")
        .drop("share")
        .distinct()
    )


@lru_cache(maxsize=1)
def _build_parsers(references: LanguageReferences) -> list[PhraseParser]:
    return [PhraseParser(reference) for _, reference in references]


def _code_lengths(parsers: list[PhraseParser], texts: Ragged) -> np.ndarray:
    """Compute the code length in bits of each text under each language.

    Texts are split into fixed-length lanes. Each split adds at most one phrase per language. Each padding byte adds
    exactly one, which is subtracted from the count.
    """
    lane_counts = -(-texts.lengths // _LANE_BYTES)
    lane_offsets = lengths_to_offsets(lane_counts)
    padded = np.zeros(lane_offsets[-1] * _LANE_BYTES, np.uint8)
    padded[concat_ranges(lane_offsets[:-1] * _LANE_BYTES, texts.lengths)] = texts.values
    lanes = padded.reshape(-1, _LANE_BYTES).T.copy()
    padding = lane_counts * _LANE_BYTES - texts.lengths
    return np.array(
        [
            (row_sums(p.count_phrases(lanes), lane_offsets) - padding)
            * p.bits_per_phrase
            for p in parsers
        ]
    )


def _identify_batch(references: LanguageReferences, strings: pa.Array) -> ColumnBatch:
    if not references:
        count = len(strings)
        return {
            "lang_pred": [UNDETERMINED] * count,
            "score": np.zeros(count),
            "bits_per_byte": [None] * count,
        }
    texts = fold(strings)
    bits = _code_lengths(_build_parsers(references), texts)
    min_bits = bits.min(axis=0)
    candidate_bits = np.vstack([bits, _FOREIGN_BITS * texts.lengths])
    scores = np.exp2(
        -np.logaddexp2.reduce((min_bits - candidate_bits) / _BITS_PER_DOUBLING)
    )

    languages = np.array([language for language, _ in references], object)
    has_letter = pc.match_substring_regex(strings, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    return {
        "lang_pred": np.where(has_letter, languages[bits.argmin(axis=0)], UNDETERMINED),
        "score": scores * has_letter,
        "bits_per_byte": pa.array(
            min_bits / np.maximum(texts.lengths, 1), mask=~has_letter
        ),
    }
