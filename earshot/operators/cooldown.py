"""Throttle alerts by suppressing a rule's firings for a cooldown period after each one sent."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    lit,
    struct,
    unix_seconds,
    when,
)

from earshot.operators.windows import STEPS_PER_BLOCK
from earshot.workspace import eager_checkpoint

COOLDOWN_STATE_SCHEMA = "rule_id STRING, last_sent TIMESTAMP, held_back BIGINT"
SENT_SCHEMA = (
    "rule_id STRING, moment TIMESTAMP, product_id BIGINT, percentage_exceeded DOUBLE, "
    "held_back BIGINT"
)

_SENT_ARRAY_TYPE = (
    "ARRAY<STRUCT<moment: TIMESTAMP, product_id: BIGINT, percentage_exceeded: DOUBLE, "
    "held_back: BIGINT>>"
)


def throttle_firings(
    firings: DataFrame, state: DataFrame, seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the firings to send and the updated per-rule `state`; see `apply_cooldown`.

    The firings are materialised once, then processed sequentially in blocks of time buckets.
    """
    block = floor(col("bucket") / STEPS_PER_BLOCK).alias("block")
    firings = eager_checkpoint(
        firings.select("rule_id", "moment", "product_id", "rate", block)
    )
    blocks = (
        firings.groupBy("block")
        .agg(F.min("moment").alias("start"))
        .orderBy("start")
        .collect()
    )
    sent_batches = []
    for block_id in [row.block for row in blocks] or [0]:
        state = eager_checkpoint(
            apply_cooldown(firings.filter(col("block") == block_id), state, seconds)
        )
        sent_batches.append(state.select("rule_id", inline("sent")))
    return reduce(DataFrame.union, sent_batches), state


def apply_cooldown(firings: DataFrame, state: DataFrame, seconds: int) -> DataFrame:
    """Process each rule's firings in time order, keeping those sent at least `seconds` apart.

    `state` holds each rule's previous cooldown state. The result holds the updated state and a
    `sent` array of firings, each with the number suppressed before it. Each decision depends on the
    previous one, so a rule's firings are collected into one row: pass a bounded time range per call.
    """
    firing = struct("moment", "product_id", col("rate").alias("percentage_exceeded"))
    per_rule = (
        firings.select("rule_id", firing.alias("firing"))
        .unionByName(
            state.select("rule_id", "last_sent", "held_back"), allowMissingColumns=True
        )
        .groupBy("rule_id")
        .agg(
            array_sort(collect_list("firing")).alias("firings"),
            F.max("last_sent").alias("last_sent"),
            coalesce(F.max("held_back"), lit(0)).alias("held_back"),
        )
    )

    def update_state(acc: Column, firing: Column) -> Column:
        elapsed = unix_seconds(firing["moment"]) - unix_seconds(acc["last_sent"])
        sent = array_append(
            acc["sent"], firing.withField("held_back", acc["held_back"])
        )
        return when(
            elapsed < seconds,
            _cooldown_state(acc["last_sent"], acc["held_back"] + 1, acc["sent"]),
        ).otherwise(_cooldown_state(firing["moment"], lit(0), sent))

    initial_state = _cooldown_state(
        col("last_sent"), col("held_back"), array().cast(_SENT_ARRAY_TYPE)
    )
    final_state = aggregate("firings", initial_state, update_state)
    return per_rule.select("rule_id", final_state.alias("after")).select(
        "rule_id", "after.*"
    )


def _cooldown_state(
    last_sent: Column, suppressed_count: Column, sent: Column
) -> Column:
    return struct(
        last_sent.alias("last_sent"),
        suppressed_count.cast("bigint").alias("held_back"),
        sent.alias("sent"),
    )
