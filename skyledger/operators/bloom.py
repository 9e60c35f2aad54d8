"""A Bloom filter stored as a small broadcast table, for key sets that are too large to broadcast directly.

It only identifies rows that can skip a shuffle. False positives are possible, so the remaining rows still need an
exact join or aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import materialize

KEY_HASH_COLUMN = "_key_hash"

# Each key sets one bit per word of its block. The false positive rate is about 0.1% at 32 keys per block and 50% at 160.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_MAX_KEYS_PER_BLOCK = 160
_BYTES_PER_BLOCK = 112


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns as strings, so equal int and bigint values produce the same hash."""
    return F.xxhash64(*[F.col(key).cast("string") for key in keys]).alias(
        KEY_HASH_COLUMN
    )


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], hashes: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key_hash` may be in `hashes` and rows whose hash definitely is not.

    `df` is not shuffled, and at most `max_bytes` are broadcast. The false positive rate rises as more hashes share
    that space. Both inputs are read twice, so they should be stored tables or checkpoints.
    """
    hash_count = hashes.count()
    max_blocks = max_bytes // _BYTES_PER_BLOCK
    if not hash_count:
        return df.limit(0), df
    if hash_count > max_blocks * _MAX_KEYS_PER_BLOCK:
        return df, df.limit(0)
    block_id = F.pmod(
        F.xxhash64(KEY_HASH_COLUMN),
        F.lit(min(hash_count // _KEYS_PER_BLOCK + 1, max_blocks)),
    )
    bit_masks = {
        f"_word_{n}": F.expr(
            f"shiftleft(1L, int(shiftright({KEY_HASH_COLUMN}, {6 * n}) & 63))"
        )
        for n in range(_WORDS_PER_BLOCK)
    }
    # Each task sees only a few keys per block, so shuffling their hashes is cheaper than shuffling partial blocks.
    block_hashes = hashes.groupBy(block_id.alias("_block")).agg(
        F.collect_set(KEY_HASH_COLUMN).alias(KEY_HASH_COLUMN)
    )
    block_hashes = block_hashes.select(
        "_block", F.explode(KEY_HASH_COLUMN).alias(KEY_HASH_COLUMN)
    )
    bloom_filter = materialize(
        block_hashes.groupBy("_block").agg(
            *[F.bit_or(mask).alias(word) for word, mask in bit_masks.items()]
        )
    )

    probed = df.select("*", key_hash(keys)).join(
        F.broadcast(bloom_filter), block_id == F.col("_block"), "left"
    )
    might_contain = reduce(
        and_,
        [F.zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()],
    )
    return probed.filter(might_contain).select(df.columns), probed.filter(
        ~might_contain
    ).select(df.columns)
