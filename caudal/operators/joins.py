"""Many-to-one joins that tolerate skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from caudal.operators.frames import run_with_observation
from caudal.operators.skew import HotKeys, find_hot_keys
from caudal.session import get_broadcast_limit
from caudal.storage.workspace import checkpoint, materialize

# Per-field memory overhead (slot and padding), excluding variable-length data.
FIELD_OVERHEAD_BYTES = 16

# Size of a broadcast hash table entry with a 64-bit key, and the number of Bloom filter bits set per key.
BYTES_PER_HASH_ENTRY = 64
BLOOM_BITS_PER_KEY = 4
# This many keys per 64-bit word keeps the false positive rate below 1%.
BLOOM_KEYS_PER_WORD = 4


class Lookup:
    """A lookup table with one row per key, checkpointed and sized once for reuse across joins.

    If it fits within the broadcast limit, it is broadcast to avoid shuffling the other side.
    Otherwise both sides are shuffled, with hot keys salted.
    """

    def __init__(self, lookup_df: DataFrame, key: Sequence[str]):
        self._table, size_bytes = run_with_observation(
            checkpoint, lookup_df, _size_in_bytes_sql(lookup_df)
        )
        self._key = list(key)
        self._fits_in_memory = size_bytes <= get_broadcast_limit(lookup_df.sparkSession)
        self.is_empty = size_bytes == 0

    def attach_to(self, df: DataFrame) -> DataFrame:
        """Left join the lookup columns to ``df``, with nulls for unmatched keys."""
        if self._fits_in_memory:
            return self.join(df, "left")
        materialized_df, row_count = run_with_observation(materialize, df)
        return salted_join(materialized_df, self._table, self._key, at_most=row_count)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner or any left join. ``df`` should be materialized, or cheaper to recompute than to materialize."""
        if self._fits_in_memory:
            return df.join(broadcast(self._table), self._key, how)
        return salted_join(df, self._table, self._key, how)


class KeyFilter:
    """Splits materialized rows by key membership without shuffling them. Rows with the same key stay together.

    ``hashes_df`` holds the ``key_hash`` of about ``count`` keys to match. The Bloom filter built from them is capped
    at the broadcast limit, so additional keys only raise the false positive rate.
    """

    def __init__(self, hashes_df: DataFrame, key: Sequence[str], count: int):
        self._hashes = hashes_df
        self._key = key
        self.count = count
        self._words = min(
            count // BLOOM_KEYS_PER_WORD,
            get_broadcast_limit(hashes_df.sparkSession) // BYTES_PER_HASH_ENTRY,
        )

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str], count: int) -> "KeyFilter":
        """Build a filter from the keys in ``df``, which has about ``count`` rows."""
        return cls(df.select(key_hash(key)), key, count)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match the filter. False positives are possible, so follow with an exact match."""
        return _bloom_join(df, self._key, self._hashes, self._words, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the non-matching rows, whose keys are definitely not in the filter."""
        return _bloom_join(df, self._key, self._hashes, self._words, "left_anti")


def key_hash(key: Sequence[str]) -> Column:
    """Return the hash column that ``KeyFilter`` uses to identify a key."""
    return xxhash64(*key).alias("key_hash")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Join a materialized DataFrame to a lookup with one row per key. ``how`` is ``inner`` or any left join type.

    Rows with a hot key are salted by a hash of their content, and the matching lookup row is replicated for
    each salt value. All other keys are joined as usual. ``at_most`` is an upper bound on the row count of ``df``.
    """
    return join_with_hot_keys(df, lookup_df, key, how, find_hot_keys(df, key, at_most))


def join_with_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Run a salted join with precomputed hot keys. See ``salted_join``."""
    if hot_keys is None:
        return df.join(lookup_df, list(key), how)
    num_salts = when(hot_keys.is_hot, hot_keys.pieces).otherwise(1)
    salt_column = "salt"
    while salt_column in map(str.lower, df.columns):
        salt_column += "_"
    salted_df = df.withColumn(
        salt_column, pmod(F.hash(*map(_to_hashable_column, df.schema)), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*key, salt_column], how).drop(salt_column)


def bloom_prefilter(
    df: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    at_most: int,
    how: str = "left_semi",
) -> DataFrame:
    """Keep the rows whose key may be in ``keys_df`` (up to ``at_most`` keys), without shuffling ``df``.

    False positives are possible, so follow with an exact match. ``left_anti`` returns the remaining rows, whose keys
    are definitely absent. The key hashes are broadcast if they fit within the broadcast limit; otherwise a Bloom
    filter of that size is broadcast, stored as one word per row.
    """
    hash_expr = f"xxhash64({', '.join(key)})"
    max_entries = get_broadcast_limit(df.sparkSession) // BYTES_PER_HASH_ENTRY
    if at_most <= max_entries:
        return df.join(
            broadcast(keys_df.selectExpr(f"{hash_expr} AS wanted")),
            expr(f"{hash_expr} = wanted"),
            how,
        )
    return _bloom_join(df, key, keys_df.select(key_hash(key)), max_entries, how)


def _bloom_join(
    df: DataFrame, key: Sequence[str], hashes_df: DataFrame, num_words: int, how: str
) -> DataFrame:
    def word_and_mask_sql(hash_expr: str) -> tuple[str, str]:
        bit_exprs = (
            f"shiftleft(1L, int(shiftright({hash_expr}, {6 * i}) & 63))"
            for i in range(BLOOM_BITS_PER_KEY)
        )
        return (
            f"shiftrightunsigned({hash_expr}, {6 * BLOOM_BITS_PER_KEY}) % {max(num_words, 1)}",
            " | ".join(bit_exprs),
        )

    word_index, bitmask = word_and_mask_sql("key_hash")
    bloom_df = hashes_df.groupBy(expr(f"{word_index} AS bloom_word")).agg(
        expr(f"bit_or({bitmask}) AS bloom_bits")
    )
    word_index, bitmask = word_and_mask_sql(f"xxhash64({', '.join(key)})")
    return df.join(
        broadcast(bloom_df),
        expr(f"{word_index} = bloom_word AND ({bitmask}) & ~bloom_bits = 0"),
        how,
    )


def _to_hashable_column(field: StructField) -> Column:
    """Return a column that Spark can hash, escaping its name and casting types containing maps or variants to string."""
    column = col("`{}`".format(field.name.replace("`", "``")))
    return (
        column.cast("string")
        if re.search(r"\b(map|variant)\b", field.dataType.simpleString())
        else column
    )


def _size_in_bytes_sql(df: DataFrame) -> str:
    """Build a SQL aggregate for the in-memory size in bytes. Spark's estimate for a derived table can be far off."""
    length_exprs = [
        f"ifnull(octet_length(string({field.name})), 0)"
        for field in df.schema
        if isinstance(field.dataType, StringType)
        or not isinstance(field.dataType, AtomicType)
    ]
    row_bytes = " + ".join(
        [f"{FIELD_OVERHEAD_BYTES * len(df.columns)}L", *length_exprs]
    )
    return f"ifnull(sum({row_bytes}), 0)"
