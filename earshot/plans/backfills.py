"""Backfill and correction jobs for the monitor's tables.

If `output_dir` is a monitor's output directory, these jobs modify its tables in place, so stop the
monitor while they run. Correction jobs build any missing table first. Purged posts are never
written again.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.operators.joins import repartition_small_scan
from earshot.operators.posts import filter_by_arrival_day
from earshot.operators.rules import as_notifications
from earshot.plans.archive import Archive
from earshot.sinks.audit import union_mentions
from earshot.sinks.monitor_tables import MentionTable, MonitorTables

REVISED_BRAND_TERMS = ("Zenda!", "Zenda-Go")


def brand_mentions_backfill(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = REVISED_BRAND_TERMS,
    days: Sequence[date] | None = None,
    output_dir: str | None = None,
    config: MonitorConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Backfill brand mentions for some or all arrival days after the brand terms change."""
    archive = Archive(spark, data_dir, replace(config, brand_terms=terms))
    table = MonitorTables(spark, output_dir).brand_mentions
    _overwrite_day_partitions(
        table, archive.brand_mentions(), *_plan_backfill_batches(archive, days)
    )
    return table.read_by_day().drop("received_at")


def product_mentions_backfill(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    days: Sequence[date] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill product mentions for some or all arrival days using the whole catalogue."""
    archive = Archive(spark, data_dir, config)
    table = MonitorTables(spark, output_dir).product_mentions
    _overwrite_day_partitions(
        table, archive.product_mentions(), *_plan_backfill_batches(archive, days)
    )
    return table.read_by_day().drop("product_name", "received_at")


def notifications_backfill(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    days: Sequence[date] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill brand and product notifications for some or all days in a single batch."""
    archive = Archive(spark, data_dir, config)
    table = MonitorTables(spark, output_dir).notifications
    table.replace_days(
        archive.days if days is None else days, as_notifications(archive.firings())
    )
    return table.read()


def mention_rematch_after_edits(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Update stored product mentions after catalogue edits; return the added and removed pairs."""
    archive = Archive(spark, data_dir, config)
    tables = MonitorTables(spark, output_dir)
    if not tables.product_mentions.exists():
        tables.product_mentions.replace_days(archive.days, archive.product_mentions())
    return rematch(tables, archive)


def mention_deletion_purge(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Purge posts deleted by their authors from both mention tables; return the remaining rows."""
    archive = Archive(spark, data_dir, config)
    tables = MonitorTables(spark, output_dir)
    mention_builders = archive.brand_mentions, archive.product_mentions
    for table, build_mentions in zip(tables.mention_tables, mention_builders):
        if not table.exists():
            table.replace_days(archive.days, build_mentions())
    tables.purge(archive.read("post_deletions"))
    remaining_mentions = union_mentions(
        *(table.read() for table in tables.mention_tables)
    )
    return remaining_mentions.select(
        "record_type", "post_id", "product_id", "date", "description"
    )


def rematch(tables: MonitorTables, archive: Archive) -> DataFrame:
    """Rematch the archive's edited products and return the added and removed post-product pairs."""
    return tables.product_mentions.rematch(
        repartition_small_scan(archive.posts),
        archive.read("product_edits"),
        multiline=archive.config.multiline_names,
        folded=archive.config.folded_names,
    )


def backfill(tables: MonitorTables, archive: Archive, days: Sequence[date]) -> None:
    """Overwrite `days` in all three tables with the rows a full-archive monitor run would write."""
    _overwrite_day_partitions(tables.brand_mentions, archive.brand_mentions(), days)
    _overwrite_day_partitions(tables.product_mentions, archive.product_mentions(), days)
    tables.notifications.replace_days(days, as_notifications(archive.firings()))


def _plan_backfill_batches(
    archive: Archive, days: Sequence[date] | None
) -> list[Sequence[date]]:
    """Return the batches of days to backfill.

    Explicit `days` form a single batch. Otherwise load all days, then reload the latest day to
    pick up posts that arrived during the backfill.
    """
    return [archive.days, archive.days[-1:]] if days is None else [days]


def _overwrite_day_partitions(
    table: MentionTable, matches: DataFrame, *batches: Sequence[date]
) -> None:
    for days in filter(None, batches):
        table.replace_days(days, filter_by_arrival_day(matches, days))
