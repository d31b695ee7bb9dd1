"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "hash slice key line lines dropped digest content n_chars shard kept keep_id words place fingerprint node "
    "stream ids label count found payload size header vector block message level part position row"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "12 34 56 78",
    "nul \x00 inside and \x1f\x85\xa0   odd spaces",
    "ÉCOLE école İstanbul ΟΔΥΣΣΕΥΣ Straße é ́",
    "日本語のテキスト 😀👩‍👩‍👧 it's they'll 'd  'S",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> <unk> ▁piece",
    "trailing spaces   \n   leading\r\n\tend  ",
]


def words(count: int, seed: int, alphabet: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def generate_text(
    word_count: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(words(word_count, seed, alphabet))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Build a cached DataFrame coalesced to three partitions, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(3)
    ).cache()
