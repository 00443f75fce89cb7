"""Maintenance jobs for a monitor's tables: repair, retention and export.

Each job operates on a stopped monitor's tables in `output_dir`; the monitor can resume from them
afterwards. If no tables exist, a new monitor first processes the posts in `data_dir`.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import HOUR, floor_time, utc_date
from earshot.plans.archive import Archive, EditedArchive
from earshot.plans.backfills import REVISED_BRAND_TERMS, backfill, rematch
from earshot.sinks.audit import union_mentions, record_time
from earshot.sinks.documents import COLLECTIONS, build_collection
from earshot.sinks.monitor_tables import MonitorTables
from earshot.sinks.tables import Table
from earshot.streaming.monitor import run_monitor_on_archive


def monitor_tables_repair(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    terms: Sequence[str] = REVISED_BRAND_TERMS,
    days: Sequence[date] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Purge, rematch and backfill the monitor's tables in place, then return all their rows.

    The backfill covers `days` (default: the latest day), using the edited catalogue and the brand
    `terms`. Purged posts are excluded from the mentions but still count towards the rates.
    """
    archive = Archive(spark, data_dir, config)
    tables = _populate_monitor_tables(archive, output_dir)
    tables.purge(archive.read("post_deletions"))
    rematch(tables, archive)
    edited_archive = EditedArchive(spark, data_dir, replace(config, brand_terms=terms))
    backfill(tables, edited_archive, edited_archive.days[-1:] if days is None else days)
    arrival_day = utc_date(record_time()).alias("arrival_day")
    return tables.records().select(arrival_day, "*").drop("received_at")


def monitor_tables_retention(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    keep_days: int = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll up expired mentions by hour, compact the rest, and count retained and expired rows.

    Mentions are retained for `keep_days` UTC days, ending on the day of the latest post.
    Notifications never expire.
    """
    if keep_days < 1:
        raise ValueError(
            "keep_days must be at least 1, as the latest day is still being written"
        )
    archive = Archive(spark, data_dir, config)
    tables = _populate_monitor_tables(archive, output_dir)
    if archive.days:
        tables.clean_up(archive.days[-1] - timedelta(days=keep_days - 1))

    retained = tables.records().withColumn(
        "hour_start", floor_time(record_time(), HOUR)
    )
    expired = union_mentions(
        *(table.expired_counts() for table in tables.mention_tables)
    )
    return (
        retained.unionByName(expired, allowMissingColumns=True)
        .groupBy("record_type", "hour_start", "product_id")
        .agg(
            count_if(col("expired_rows").isNull()).alias("kept_rows"),
            coalesce(F.sum("expired_rows"), lit(0)).alias("expired_rows"),
        )
    )


def monitor_document_export(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Export all stored mentions and notifications as JSON for the shop's document store.

    Each collection is written to a folder of text files under `export`, overwriting any
    previous export.
    """
    tables = _populate_monitor_tables(Archive(spark, data_dir, config), output_dir)
    records = tables.records()
    collections = {name: build_collection(records, name) for name in COLLECTIONS}
    for name, df in collections.items():
        Table(
            spark, f"{tables.folder}/export/{name}", "document STRING", "text"
        ).overwrite(df)
    exported = reduce(DataFrame.union, collections.values())
    return exported.select(
        "collection", "moment", "post_id", "product_id", "rule_id", "document"
    )


def _populate_monitor_tables(archive: Archive, folder: str | None) -> MonitorTables:
    tables = MonitorTables(archive.spark, folder)
    if any(table.exists() for table in tables.outputs):
        return tables
    return run_monitor_on_archive(archive, archive.config, tables.folder)
