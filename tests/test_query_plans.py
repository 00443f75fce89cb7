"""Tests for the query plan properties that jobs need in order to scale on a large cluster."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from earshot import plans
from earshot.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    broadcast_if_small,
    join_summary,
    repartition_small_scan,
)
from earshot.operators.names import NameMatcher
from earshot.sources.tables import Tables
from tests.support import get_executed_plan, make_post, rows, settings, write_tables

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_SKEW_LIMITS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_name_matching_avoids_shuffling_posts_and_marks_word_boundaries_once(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    matches_df = NameMatcher(tables.read("products")).matches(tables.read("posts"))
    plan = get_executed_plan(matches_df.select("post_id", "product_id"))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["anchor"]
    assert sum("regexp_replace(" in operator for operator in plan.splitlines()) == 1
    assert "ReadSchema: struct<post_id:bigint,text:string,lang:string>" in plan
    assert "In(lang, [en,es])" in plan
    assert not re.search("Python|NestedLoop|Cartesian", plan)


def test_alerts_use_equi_joins_and_avoid_single_partition_exchanges(spark, awkward_dir):
    plan = get_executed_plan(plans.rule_firing_report(spark, awkward_dir))
    assert not re.search("Python|NestedLoop|Cartesian|SinglePartition", plan)


def test_broadcast_depends_on_the_measured_size(spark):
    def get_join_plan(width: int) -> str:
        lookup_df = spark.range(100).withColumn("filler", lit("x" * width))
        return get_executed_plan(
            spark.range(100).join(broadcast_if_small(lookup_df), "id")
        )

    with settings(spark, NO_AUTOMATIC_BROADCAST | {BROADCAST_LIMIT_SETTING: "50000"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "BroadcastHashJoin" not in get_join_plan(1_000)


def test_join_summary_splits_skewed_partitions(spark):
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id"))
    facts_df = spark.range(200_000, numPartitions=8).withColumn("key", skewed_key)
    with settings(spark, NO_AUTOMATIC_BROADCAST | TINY_SKEW_LIMITS):
        joined_df = join_summary(facts_df, facts_df.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.sum(col("id") * col("count")))
        )


def test_reports_avoid_join_explosion_on_duplicate_product_names(spark, tmp_path):
    count = 50_000
    data_dir = write_tables(
        tmp_path,
        posts=[make_post(i, "milk") for i in range(count)],
        products=[(i, "Milk", "dairy") for i in range(count)],
    )
    share_rows = rows(plans.share_of_voice(spark, data_dir), "mentions", "post_count")
    assert share_rows == {(count * count, count): 4}
    assert rows(plans.product_mention_summary(spark, data_dir), "mentions") == {
        (count,): count
    }


def test_already_parallel_and_tiny_scans_are_not_repartitioned(spark):
    parallel_df = spark.range(
        10**12, numPartitions=spark.sparkContext.defaultParallelism
    )
    tiny_df = spark.range(100, numPartitions=1)
    assert repartition_small_scan(parallel_df) is parallel_df
    assert repartition_small_scan(tiny_df) is tiny_df
