"""Filter wide rows by a set of keys without shuffling rows that cannot match.

A plain semi-join against a set that is too large to broadcast shuffles every row and its payload.
Instead, large sets are first reduced to a split-block Bloom filter: a table of 512-bit blocks in
which each key sets one bit in each of the eight words of one block. The filter has a bounded size
and can be broadcast. Only true matches and a few false positives reach the exact join.
"""

import math
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    count,
    lit,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType

_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
# 16 bits per key gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


class KeySet:
    """A set of keys, matched against other DataFrames by column name with null-safe equality.

    Statistics are computed eagerly, and ``keys`` is read again on each use. The keys are broadcast
    if they fit within the session's ``spark.sql.autoBroadcastJoinThreshold``. The Bloom filter is
    capped at ``max_blocks`` 64-byte blocks; overfilling it shuffles more false positives, but
    results stay exact.
    """

    def __init__(self, keys: DataFrame, max_blocks: int = 1 << 20):
        self._schema = keys.schema
        first_col = keys.columns[0]
        self._keys = keys.toDF(*(f"_key_{i}" for i in range(len(keys.columns))))
        string_sizes = [
            octet_length(f.name) for f in keys.schema if f.dataType == StringType()
        ]
        size = F.sum(
            sum(map(zeroifnull, string_sizes), lit(8 * (len(keys.columns) + 1)))
        )
        stats = keys.agg(
            count("*"), size, count(first_col), F.min(first_col), F.max(first_col)
        )
        self.count, size, non_null_count, low, high = stats.collect()[0]
        self._is_small = (
            size or 0
        ) <= keys.sparkSession._jconf.autoBroadcastJoinThreshold()
        self._in_range = (
            F.col(first_col).between(low, high)
            if non_null_count == self.count
            else lit(True)
        )
        self._blocks = min(math.ceil(self.count / _KEYS_PER_BLOCK), max_blocks)

    def select(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is in the set, pushing down the first key column's range."""
        if not self.count:
            return df.limit(0)
        df = df.where(self._in_range)
        return self._join(
            df if self._is_small else self._probe(df, "left_semi"), "left_semi"
        )

    def reject(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not in the set."""
        if not self.count:
            return df
        if self._is_small:
            return self._join(df, "left_anti")
        candidates = self._probe(df, "left_semi")
        return self._probe(df, "left_anti").union(self._join(candidates, "left_anti"))

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        keys = broadcast(self._keys) if self._is_small else self._keys.distinct()
        conditions = [
            col.eqNullSafe(F.col(key))
            for col, key in zip(self._own_key(), keys.columns)
        ]
        return df.join(keys, conditions, how)

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        block, bits = self._hashed(self._own_key())
        unset = [
            bit.bitwiseAND(bitwise_not(word)) for bit, word in zip(bits, _WORD_COLUMNS)
        ]
        conditions = [
            block == F.col("_block"),
            reduce(lambda a, b: a.bitwiseOR(b), unset) == 0,
        ]
        return df.join(broadcast(self._filter), conditions, how)

    @cached_property
    def _filter(self) -> DataFrame:
        block, bits = self._hashed(self._keys.columns)
        words = [bit_or(bit).alias(word) for bit, word in zip(bits, _WORD_COLUMNS)]
        return self._keys.groupBy(block.alias("_block")).agg(*words)

    def _own_key(self) -> list[Column]:
        return [F.col(field.name).cast(field.dataType) for field in self._schema]

    def _hashed(self, key_cols: list) -> tuple[Column, list[Column]]:
        bit_hash = xxhash64(lit("bits"), *key_cols)
        positions = [
            shiftright(bit_hash, 6 * i).bitwiseAND(63)
            for i in range(len(_WORD_COLUMNS))
        ]
        one = lit(1).cast("long")
        bits = [
            call_function("shiftleft", one, position.cast("int"))
            for position in positions
        ]
        return pmod(xxhash64(*key_cols), lit(self._blocks)), bits
