"""Skew-resistant window operations that never process a key's entire history in one task.

A standard window sorts all rows for a key in one partition. These functions split each key's rows
into blocks by sort order, process the blocks in parallel, and share only per-block aggregates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    unix_micros,
)

from earshot.functions.clock import MICROS_PER_SECOND
from earshot.workspace import eager_checkpoint

# Block sizes for integer steps, such as buckets or minutes, and for distinct timestamps.
STEPS_PER_BLOCK = 20_000
MICROS_PER_BLOCK = 10 * MICROS_PER_SECOND

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_block_seed_rows(
    rows: DataFrame,
    agg_func: Callable[[str], Column],
    value_column: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add a seed row per key and `block` with `value_column` aggregated over all preceding blocks.

    Its other columns are null, so it sorts first and seeds a running aggregate within the block.
    """
    preceding_window = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*_PRECEDING_FRAME)
    )
    seed_rows = (
        rows.groupBy(*keys, "block")
        .agg(agg_func(value_column).alias(value_column))
        .withColumn(value_column, agg_func(value_column).over(preceding_window))
    )
    return rows.unionByName(seed_rows, allowMissingColumns=True)


def accumulate(
    rows: DataFrame,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    into: str,
    keys: Sequence[str],
    order: str,
    block: Column,
) -> DataFrame:
    """Add column `into` with `value` aggregated over the key's preceding rows, or null if none.

    `agg_func` is `F.sum`, `F.min` or `F.max`. `order` must be non-null and unique within a key.
    `block` must be non-decreasing in `order` and is kept as a column. `rows` is read twice.
    """
    rows_with_blocks = rows.withColumns({"block": block, into: value})
    preceding_window = (
        Window.partitionBy(*keys, "block").orderBy(order).rowsBetween(*_PRECEDING_FRAME)
    )
    return (
        with_block_seed_rows(rows_with_blocks, agg_func, into, keys)
        .withColumn(into, agg_func(into).over(preceding_window))
        .filter(col(order).isNotNull())
    )


def trailing_sums(
    rows: DataFrame,
    value_column: str,
    window_sizes: Mapping[str, int],
    *,
    keys: Sequence[str],
    step: str,
) -> DataFrame:
    """Add a rolling sum of `value_column` over preceding steps for each entry in `window_sizes`.

    `step` is an integer column, and missing steps count as 0.
    """
    source_block = floor(col(step) / STEPS_PER_BLOCK)
    last_affected_block = floor(
        (col(step) + max(window_sizes.values())) / STEPS_PER_BLOCK
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(step)
    sums = {
        name: coalesce(
            F.sum(value_column).over(block_window.rangeBetween(-size, -1)), lit(0)
        )
        for name, size in window_sizes.items()
    }
    replicated = rows.withColumn(
        "block", explode(sequence(source_block, last_affected_block))
    )
    return (
        replicated.withColumns(sums).filter(col("block") == source_block).drop("block")
    )


def with_streak(rows: DataFrame, *, keys: Sequence[str], step: str) -> DataFrame:
    """Add a `streak` ID shared by a key's rows with consecutive steps (gaps and islands)."""
    block = floor(col(step) / STEPS_PER_BLOCK)
    numbered = accumulate(
        rows, F.sum, lit(1), into="earlier", keys=keys, order=step, block=block
    )
    streak_id = col(step) - coalesce("earlier", lit(0))
    return numbered.select(*rows.columns, streak_id.alias("streak"))


def peak_counts(events: DataFrame, *, key: str, time: str, seconds: int) -> DataFrame:
    """Return each key's `peak` event count over a sliding window of `seconds` (end exclusive)."""
    event_micros = unix_micros(time)
    increment = struct(event_micros.alias("instant"), lit(1).alias("change"))
    decrement = struct(
        (event_micros + seconds * MICROS_PER_SECOND).alias("instant"),
        lit(-1).alias("change"),
    )
    deltas = (
        events.select(key, inline(array(increment, decrement)))
        .groupBy(key, "instant")
        .agg(F.sum("change").alias("change"))
    )
    running_counts = accumulate(
        deltas,
        F.sum,
        col("change"),
        into="level_before",
        keys=[key],
        order="instant",
        block=floor(col("instant") / MICROS_PER_BLOCK),
    )
    event_count = coalesce("level_before", lit(0)) + col("change")
    return running_counts.groupBy(key).agg(F.max(event_count).alias("peak"))


def as_of_join(
    probes: DataFrame, events: DataFrame, *, key: str, time: str, forward: bool = False
) -> DataFrame:
    """Match each distinct key and time in `probes` to the nearest row of `events` for that key.

    Picks the latest event at or before the time or, with `forward`, the earliest at or after it.
    The match is returned as the struct `event`, which is null if there is none. Timestamp ties
    are broken by the remaining event columns.
    """
    agg_func = F.min if forward else F.max
    payload_columns = [name for name in events.columns if name not in (key, time)]
    timeline = eager_checkpoint(
        probes.select(key, time, lit(True).alias("probed"))
        .unionByName(
            events.select(key, time, struct(time, *payload_columns).alias("event")),
            allowMissingColumns=True,
        )
        .groupBy(key, time)
        .agg(F.max("probed").alias("probed"), agg_func("event").alias("event"))
        .withColumn("instant", unix_micros(time) * (-1 if forward else 1))
    )
    filled_timeline = accumulate(
        timeline,
        agg_func,
        col("event"),
        into="next_nearest",
        keys=[key],
        order="instant",
        block=floor(col("instant") / MICROS_PER_BLOCK),
    )
    event = coalesce("event", "next_nearest")
    return filled_timeline.filter("probed").select(key, time, event.alias("event"))


def top_per_group(
    rows: DataFrame, n: int, *, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the top `n` rows per group, with their 1-based rank in `place`.

    Spark limits each group to `n` rows within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= n)
