"""Join wide rows to a narrow lookup table, using a broadcast or Bloom filter to avoid shuffling unmatched rows."""

import math
import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.skew import get_broadcast_limits, is_broadcastable, skew_join

_WORD_COLUMNS = [f"_word_{number}" for number in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
_BLOCK_BYTES = 80
_BITS_PER_KEY = 12


def sparse_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df`` on ``key``. Both inputs are read more than once.

    The lookup table is broadcast if its measured size is small enough. Otherwise ``df`` is prefiltered with a
    split-block Bloom filter (Putze, Sanders and Singler, 2007): rejected rows stay in their scan task, and only
    possible matches are shuffled and joined exactly. The filter fits the broadcast limits at any table size. With
    the default limits it rejects 99% of unmatched rows for up to 70 million keys, and progressively fewer beyond that.
    """
    if is_broadcastable(lookup_df):
        return skew_join(df, F.broadcast(lookup_df), [key])
    max_rows, max_bytes = get_broadcast_limits(df.sparkSession)
    required_blocks = math.ceil(lookup_df.count() * _BITS_PER_KEY / _BLOCK_BITS)
    block_id = F.pmod(
        F.xxhash64(key),
        max(1, min(required_blocks, max_rows, max_bytes // _BLOCK_BYTES)),
    ).alias("_block")
    masks = {
        word: F.expr(f"shiftleft(1L, int(xxhash64({key}, '{word}') & 63))")
        for word in _WORD_COLUMNS
    }
    bloom_filter = lookup_df.groupBy(block_id).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )

    probed = df.select("*", block_id).join(F.broadcast(bloom_filter), "_block", "left")
    might_match = reduce(
        operator.and_,
        (F.zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in masks.items()),
    )
    candidates, unmatched = (
        probed.where(condition).select(*df.columns)
        for condition in (might_match, ~might_match)
    )
    return skew_join(candidates, lookup_df, [key]).unionByName(
        unmatched, allowMissingColumns=True
    )
