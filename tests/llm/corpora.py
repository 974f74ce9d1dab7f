"""Small test corpora. All texts here, including the corrupted ones, are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import sample_dir
from wardlake.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "a",
    "A b",
    "  two  spaces ",
    "1234 5.6",
    "nul\x00byte \x00",
    "\xa0\u2003",
    "It's Café\u0301's\tİSTANBUL, ß!?",
    "岚山 の 桜",
    "🙂👩\u200d🔬\U000e0041",
    "<s> </s> <unk> <0x41>",
    "a▁b ▁▁",
    "x<|endoftext|>y <|startoftext|>.",
    "line\r\nline\r\n\r\nline",
    "\ufffd\ufeff\x1c\x85",
    "=" * 700,
    "ab" * 900,
]


def words(
    rng: random.Random, count: int, syllables: str = "ka to mi ra su ne lo vi da pe"
) -> list[str]:
    """Generate random words of two to four syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int, *syllables: str) -> str:
    """Generate random sentences, one per line."""
    return "\n".join(
        " ".join(words(rng, rng.randint(6, 14), *syllables)).capitalize() + "."
        for _ in range(num_sentences)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition documents DataFrame, using each text's index as its `doc_id`."""
    return create_local_dataframe(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def read_sample_column(table: str, column: str, scale: str = "sf0.001") -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{sample_dir(scale)}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))
