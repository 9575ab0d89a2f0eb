"""Bloom filter pre-filtering, to look up keys in a wide table without shuffling all of it.

When the key set is too large to broadcast, a Bloom filter of bounded size is broadcast instead.
It only selects the rows passed to the exact join, so false positives never affect the result.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tillhouse.operators.frames import null_safe_semi_join
from tillhouse.session import is_auto_broadcastable

KEYS_PER_WORD = 6
BITS_PER_KEY = 4
MAX_WORDS = 1 << 20


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches against ``lookup``.

    Key matching is null-safe. Both DataFrames are read more than once, so they should be materialized.
    """
    if is_auto_broadcastable(rows):
        return rows, rows.filter("false")
    # Align the key types: equal numbers of different widths have different hashes.
    lookup_keys = lookup.select(
        *[col(key).try_cast(rows.schema[key].dataType).alias(key) for key in keys]
    )
    word_index = pmod(
        F.hash(*keys), lit(min(lookup_keys.count() // KEYS_PER_WORD + 1, MAX_WORDS))
    )
    bit_offsets = [
        shiftright(xxhash64(*keys), 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    ]
    bit_masks = [
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    bloom_filter = lookup_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def bloom_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run ``null_safe_semi_join``, pre-filtering where needed so that few non-matching rows are shuffled."""
    if not is_auto_broadcastable(lookup.select(*keys)):
        rows, _ = split_by_bloom_filter(rows, lookup, keys)
    return null_safe_semi_join(rows, lookup, keys)
