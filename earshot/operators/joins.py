"""Join and partitioning helpers that keep large inputs and skewed keys from overloading a node."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from earshot.workspace import eager_checkpoint

BROADCAST_LIMIT_SETTING = "spark.earshot.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

_BYTES_PER_FIELD = 8
_MIN_BYTES_PER_TASK = 64 * 1024

# Each key sets one bit in each word of its block. The false positive rate is about 0.1%.
_BLOCK_WORD_COLUMNS = [f"filter_word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32
_BYTES_PER_BLOCK = 96


class KeyBloomFilter:
    """A Bloom filter over the join `keys` of a table that is too large to broadcast.

    It drops unmatched rows before a join shuffles them. The filter uses three bytes per key, capped
    at the broadcast limit. Beyond that cap, `is_crowded` is true and the false positive rate
    increases.
    """

    def __init__(self, keys: DataFrame):
        self._hash = xxhash64(*keys.columns).alias("filter_hash")
        max_blocks = _broadcast_limit(keys) // _BYTES_PER_BLOCK
        required_blocks = keys.count() // _KEYS_PER_BLOCK + 1
        self.is_crowded = required_blocks > max_blocks
        num_blocks = max(1, min(required_blocks, max_blocks))
        self._block = pmod(xxhash64("filter_hash"), lit(num_blocks))
        one = lit(1).cast("bigint")
        words = [
            bit_or(call_function("shiftleft", one, bit)).alias(word)
            for word, bit in _key_bit_positions().items()
        ]
        by_block = keys.select(self._hash).groupBy(self._block.alias("filter_block"))
        self._blocks = eager_checkpoint(by_block.agg(*words))

    def sift(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the filter, plus any false positives.

        The key columns must have the same names and types as those used to build the filter.
        """
        bit_checks = (
            bit_get(word, bit) == 1 for word, bit in _key_bit_positions().items()
        )
        # A semi-join would be pushed below the hash projection and recompute the key for every word.
        return (
            df.select("*", self._hash)
            .join(broadcast(self._blocks), self._block == col("filter_block"))
            .filter(reduce(operator.and_, bit_checks))
            .select(*df.columns)
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure `df` and return whether it is within the session's broadcast limit."""
    row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
        df.columns
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_limit(df)


def is_estimated_small(df: DataFrame) -> bool:
    """Check the planner's size estimate against the broadcast limit. Cheap, but may be wrong."""
    return _estimated_bytes(df) <= _broadcast_limit(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of `df` fits; otherwise the join shuffles it."""
    return broadcast(df) if fits_broadcast(df) else df


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, and broadcast it if it fits."""
    return broadcast_if_small(eager_checkpoint(df))


def join_sparse(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join `df` to a `lookup` that matches few rows, without shuffling the unmatched ones.

    The join `keys` must have the same types on both sides.
    """
    lookup = eager_checkpoint(lookup)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys)
    return KeyBloomFilter(lookup.select(*keys)).sift(df).join(lookup, keys)


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a `summary` that was just aggregated by `key`, tolerating key skew.

    Adaptive query execution (AQE) splits a skewed partition only when both sides are shuffled for
    the join, so the summary must not keep the partitioning from its aggregation.
    """
    return df.join(summary.hint("rebalance"), key, how)


def fan_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores before an operation that multiplies rows.

    AQE sizes tasks by their input and would otherwise coalesce these rows into a single task.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan of a few files so that expensive per-row work does not leave cores idle.

    Large and very small inputs are returned without a shuffle.
    """
    size_bytes = _estimated_bytes(scan)
    num_partitions = min(
        scan.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        scan.repartition(num_partitions)
        if scan.rdd.getNumPartitions() * 2 < num_partitions
        else scan
    )


def _key_bit_positions() -> dict[str, Column]:
    return {
        word: shiftright("filter_hash", 6 * index).bitwiseAND(63).cast("int")
        for index, word in enumerate(_BLOCK_WORD_COLUMNS)
    }


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
