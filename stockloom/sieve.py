"""A Bloom filter for pre-filtering a large table against a large key set without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.execution import BROADCAST_ROWS, materialize
from stockloom.functions.arithmetic import is_true

# 16 bits per key gives a false positive rate of about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


class KeyBloomFilter:
    """A blocked Bloom filter over the ``keys`` of a stored table. Key matching is null-safe.

    Each key sets one bit in every word of one block. The blocks are broadcast, so their count is capped:
    beyond 13 million keys the false positive rate rises. There are no false negatives.
    """

    def __init__(self, listed: DataFrame, keys: Sequence[str]):
        self._keys = [F.col(key).cast(listed.schema[key].dataType) for key in keys]
        self._blocks = min(listed.count() // _KEYS_PER_BLOCK + 1, BROADCAST_ROWS)
        word_aggs = (
            F.bit_or(mask).alias(word) for word, mask in _build_bit_masks().items()
        )
        self._words = materialize(
            self._hashed(listed).groupBy("_block").agg(*word_aggs)
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Each result scans ``df`` separately."""
        probed_df = self._hashed(df).join(F.broadcast(self._words), "_block", "left")
        might_match = is_true(
            reduce(
                and_,
                (
                    F.col(word).bitwiseAND(mask) != 0
                    for word, mask in _build_bit_masks().items()
                ),
            )
        )
        return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
            ~might_match
        ).select(*df.columns)

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_places", F.xxhash64(*self._keys))
        return hashed_df.withColumn(
            "_block", F.pmod(F.xxhash64("_places"), F.lit(self._blocks))
        )


def _build_bit_masks() -> dict[str, Column]:
    return {
        f"_word_{n}": F.expr(f"shiftleft(1L, int((_places >> {6 * n}) & 63))")
        for n in range(_WORDS_PER_BLOCK)
    }
