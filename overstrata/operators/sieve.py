"""Bloom filter splits that let rows with no matching or duplicate key skip the shuffle.

Each key sets three bits in a broadcast table of 64-bit words, which has at most ``_WORDS`` rows
regardless of the number of keys. A key with any of its bits unset is definitely not in the filter.
False positives are possible: the theoretical rate is about 2% at six million keys and over 50%
beyond forty million. The second DataFrame of each split therefore still needs an exact join or
deduplication by key. All rows with the same key end up in the same DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from overstrata.functions.sql import column_list, quoted
from overstrata.operators.aggregation import aggregate

_WORDS = 2**20
_BLOOM_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (20, 26, 32)
)


def split_possible_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key is definitely not in ``other_df`` and possible matches.

    The key columns must have the same types in both DataFrames.
    """
    return _split_by_bloom_filter(df, keys, _with_key_hash(other_df, keys))


def split_possible_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key is definitely unique and possible duplicates.

    Only the key hashes are shuffled.
    """
    counts_df = aggregate(_with_key_hash(df, keys), ["_hash"], {"_rows": "count(*)"})
    return _split_by_bloom_filter(df, keys, counts_df.where("_rows > 1"))


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr("*", f"xxhash64({column_list(keys)}) AS _hash")


def _split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    word_expr = f"pmod(shiftright(_hash, 38), {_WORDS}) AS _word"
    bloom_df = aggregate(
        hashes_df.selectExpr("_hash", word_expr),
        ["_word"],
        {"_bits": f"bit_or({_BLOOM_MASK})"},
    )
    joined_df = (
        _with_key_hash(df, keys)
        .selectExpr("*", word_expr)
        .join(broadcast(bloom_df), "_word", "left")
    )
    might_contain = f"(({_BLOOM_MASK}) & ~coalesce(_bits, 0)) = 0"
    columns = [*map(quoted, df.columns)]
    return (
        joined_df.where(f"NOT ({might_contain})").selectExpr(*columns),
        joined_df.where(might_contain).selectExpr(*columns),
    )
