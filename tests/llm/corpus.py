"""Helpers for building small test corpora. All text, including corrupted text, is synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two\tWORDS\n",
    "no\xa0break\u2003space \x1c\x85 É İ ß",
    "😀 中文字 \0 é\u0301",
    "a b a b a b\n\na b a b a b\n \n \na b a b a b\r\n#*$%&|<>",
]


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate lines of random words, deterministically for a given seed."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).strip()


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Create a documents DataFrame, with sequential IDs from 0 unless ``doc_id`` is given."""
    values = {"doc_id": range(len(texts)), "text": texts, **columns}
    return make_dataframe(
        spark,
        [dict(zip(values, row)) for row in zip(*values.values())],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add constant string columns with the given names, plus one whose name requires quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "odd.name")))
