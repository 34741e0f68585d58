"""Join a large table with potentially skewed join keys to a lookup table."""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from overstrata.functions.sql import array_literal, quoted

BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64
_MAX_HOT_KEYS = 1000
_ROWS_PER_SALT = 200
_MAX_SALTS = 4096


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join to a lookup table without sending all rows of a hot key to one task.

    Estimates the lookup's size first. If it fits in ``broadcast_bytes``, it is broadcast to avoid
    shuffling ``df``. Otherwise ``join_salted`` is used. Both strategies give the same result.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup join is inner or left, not {how!r}")
    if _estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return df.join(broadcast(lookup_df), list(on), how)
    return join_salted(df, lookup_df, on, how, spread_by=expr("xxhash64(*)"))


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Column | str,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys with a hash of ``spread_by``.

    Finding the hot keys costs an extra scan of ``df``. Lookup rows are replicated only for the
    1,000 most frequent keys; any other key accounts for less than 0.1% of the rows.
    """
    key_hash = xxhash64(*map(quoted, on))
    counts_df = (
        df.groupBy(key_hash.alias("key")).count().where(col("count") > _ROWS_PER_SALT)
    )
    hot_keys = dict(counts_df.orderBy(desc("count")).take(_MAX_HOT_KEYS))
    if not hot_keys:
        return df.join(lookup_df, list(on), how)

    # Align the join key types, since equal values of different types can hash differently.
    for name, dtype in set(df.select(*map(quoted, on)).dtypes) - set(lookup_df.dtypes):
        lookup_df = lookup_df.withColumn(name, col(quoted(name)).try_cast(dtype))
    n_salts = [
        min(math.ceil(count / _ROWS_PER_SALT), _MAX_SALTS)
        for count in hot_keys.values()
    ]
    n_salts_by_key = expr(
        f"map_from_arrays(CAST({array_literal(hot_keys)} AS array<long>), {array_literal(n_salts)})"
    )
    # isin uses a hash set but map lookup is a linear scan, so only look up hot keys in the map.
    salt_count = when(key_hash.isin(*hot_keys), n_salts_by_key[key_hash]).otherwise(1)
    # The salt is deterministic per row, so a retried task sends each row to the same partition.
    salt_col = f"_salt_{uuid.uuid4().hex}"
    salted_df = df.withColumn(salt_col, pmod(F.hash(spread_by), salt_count))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Conservatively estimate the uncompressed size from the rows' JSON length."""
    size_expr = f"sum(octet_length(to_json(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    return df.selectExpr(size_expr).first()[0] or 0
