"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "42 -- 7", "one", "É é\x00 📦", "x" * 5000]


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefgh"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def make_long_text() -> str:
    """Return a text that spans more than one byte chunk."""
    return " ".join(random_words(random.Random(0), 160_000))


def substitute_words(rng: random.Random, words: list[str], count: int) -> list[str]:
    result = list(words)
    for index in rng.sample(range(len(words)), count):
        result[index] = "".join(rng.choices("uvwxyz", k=9))
    return result


def make_documents_df(
    spark: SparkSession, texts: list[str | None], *extra_columns: str
) -> DataFrame:
    """Build a 3-partition DataFrame with positional IDs and dummy columns to test name collisions."""
    docs = make_df(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).repartition(3)
    return docs.selectExpr("*", *(f"'clash' AS `{name}`" for name in extra_columns))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns ordered by `doc_id`, as scalars for one column and tuples otherwise."""
    sorted_rows = sorted(
        df.select("doc_id", *columns).collect(), key=lambda row: row[0]
    )
    return [row[1] if len(columns) == 1 else row[1:] for row in sorted_rows]
