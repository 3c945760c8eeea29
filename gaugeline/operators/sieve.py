"""Map-side Bloom filtering to drop most non-matching rows before a join.

The Bloom filter sets one bit per key and is stored as a table of 64-bit words. It has at most
:data:`BITMAP_WORDS` rows regardless of the number of keys, so it can always be broadcast. It has no
false negatives; with many millions of keys, only the false positive rate increases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 21


def word_index(*key_cols: str) -> Column:
    """Return the index of the bitmap word that a key hashes to."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(BITMAP_WORDS))


def bit_mask(*key_cols: str) -> Column:
    """Return the mask for a key's bit within its bitmap word."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash(*key_cols))


def has_bit(word_col: str, *key_cols: str) -> Column:
    """Check whether a key's bit is set in ``word_col``, which must hold the key's bitmap word."""
    return F.col(word_col).bitwiseAND(bit_mask(*key_cols)) != 0


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, *key_cols: str, spare: Column | None = None
) -> DataFrame:
    """Keep rows whose key occurs in ``keys_df``, plus some false positives.

    Rows matching the ``spare`` predicate are always kept.
    """
    bloom_filter = keys_df.groupBy(word_index(*key_cols).alias("_word")).agg(
        F.bit_or(bit_mask(*key_cols)).alias("_bits")
    )
    might_contain = (word_index(*key_cols) == F.col("_word")) & has_bit(
        "_bits", *key_cols
    )
    if spare is None:
        return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")
    joined = df.join(F.broadcast(bloom_filter), might_contain, "left")
    return joined.filter(spare | F.col("_word").isNotNull()).drop("_word", "_bits")
