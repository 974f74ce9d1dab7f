"""Exact token counts with a fast path for whole tokens.

A vocabulary string does not necessarily encode to one token, because the merge rules may never produce it. Every
vocabulary string is therefore encoded once before the job runs. A pre-token that matches a verified single-token
string counts as 1 without being encoded, and only the rest go through merging.
"""

from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlake.llm.arrays import row_sums
from wardlake.llm.tasks import ColumnBatch, to_valid_utf8, with_batch_columns
from wardlake.llm.vocabularies import (
    TOKENIZER_SLICE_BYTES,
    VocabularyFile,
    open_vocabulary,
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, matching the tokenizer library's count without adding special tokens, and `n_whole_tokens`.

    `n_whole_tokens` is the number of tokens counted by the fast path. Null and empty texts have no tokens, and long
    texts are not truncated. Every input row, including duplicates, produces one output row. Other columns pass
    through, but existing columns with the output names are replaced. No shuffle is required.
    """
    file = VocabularyFile.read(tokenizer_file)
    count_batch = partial(_count_batch_tokens, file, whole_tokens(file))
    return with_batch_columns(
        docs,
        to_valid_utf8(text_column),
        count_batch,
        "n_tokens long, n_whole_tokens long",
        TOKENIZER_SLICE_BYTES,
    )


@lru_cache(maxsize=4)
def whole_tokens(file: VocabularyFile) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token in isolation."""
    vocabulary = file.load()
    strings = sorted({string.encode() for string in vocabulary.strings()})
    return pa.array(strings, pa.large_binary()).filter(
        vocabulary.merge(strings).lengths == 1
    )


def _count_batch_tokens(
    file: VocabularyFile, proven: pa.Array, texts: pa.Array
) -> ColumnBatch:
    vocabulary, cache = open_vocabulary(file)
    distinct_words, word_indices = vocabulary.pre_tokens(texts)
    is_whole_token = pc.is_in(distinct_words, proven).to_numpy(zero_copy_only=False)
    token_counts = np.ones(len(distinct_words), np.int64)
    token_counts[~is_whole_token] = cache.ids(
        distinct_words.filter(~is_whole_token)
    ).lengths
    return {
        "n_tokens": row_sums(token_counts[word_indices.values], word_indices.offsets),
        "n_whole_tokens": row_sums(
            is_whole_token[word_indices.values], word_indices.offsets
        ),
    }
