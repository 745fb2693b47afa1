"""Bloom filtering to isolate the few rows that may match a large key set, without shuffling the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from hearthline.sources.scratch import stage

# A key's hash selects a filter row, one of that row's 64-bit words, and three of its bits. The full bit array is 8 MB.
_ROWS, _WORDS = 1 << 16, 16
_ROW_INDEX_EXPR = f"pmod(_hash, {_ROWS})"
_WORD_INDEX_EXPR = f"int(pmod(shiftright(_hash, 16), {_WORDS}))"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (32, 40, 48)
)


class BloomFilter:
    """A Bloom filter of integer keys, small enough to broadcast regardless of the number of keys.

    It has no false negatives. Above roughly ten million keys, false positives increase, which affects only performance.
    """

    def __init__(self, keys_df: DataFrame):
        self._key = keys_df.columns
        bit_masks_df = _with_key_hash(keys_df, self._key).selectExpr(
            "_row", f"{_WORD_INDEX_EXPR} AS word", f"{_BIT_MASK_EXPR} AS bits"
        )
        words_sql = ", ".join(
            f"bit_or(IF(word = {word}, bits, 0L))" for word in range(_WORDS)
        )
        self._filter = stage(
            bit_masks_df.groupBy("_row").agg(expr(f"array({words_sql}) AS _words"))
        )

    def split(
        self, df: DataFrame, key: Sequence[str] | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may match or contains a null, and the rest. Rows sharing a key stay together.

        ``key`` supplies the key expressions when ``df`` does not have the filter's key columns.
        """
        key = key or self._key
        might_contain = (
            f"(_words[{_WORD_INDEX_EXPR}] & ({_BIT_MASK_EXPR})) <=> ({_BIT_MASK_EXPR})"
        )
        is_candidate = expr(
            " OR ".join([might_contain, *(f"{key_expr} IS NULL" for key_expr in key)])
        )
        probed_df = _with_key_hash(df, key).join(
            broadcast(self._filter), "_row", "left"
        )
        return probed_df.filter(is_candidate).select(*df.columns), probed_df.filter(
            ~is_candidate
        ).select(*df.columns)


def _with_key_hash(df: DataFrame, key: Sequence[str]) -> DataFrame:
    hash_args = ", ".join(f"bigint({key_expr})" for key_expr in key)
    return df.selectExpr("*", f"xxhash64({hash_args}) AS _hash").selectExpr(
        "*", f"{_ROW_INDEX_EXPR} AS _row"
    )
