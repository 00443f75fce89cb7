"""Jobs that ingest and merge external data into stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.operators.joins import repartition_small_scan
from earshot.sinks.post_archive import PostArchive
from earshot.sinks.stores import open_catalogue_store
from earshot.sinks.tables import Table
from earshot.sources.documents import (
    ACCEPTED,
    judge_product_documents,
    judge_rule_documents,
)
from earshot.sources.feed import parse_lines, select_post_lines
from earshot.sources.schemas import ALERT_RULES
from earshot.sources.tables import Tables
from earshot.workspace import eager_checkpoint, output_path

_QUARANTINE_SCHEMA = "doc_no BIGINT, payload STRING, verdict STRING"


def catalogue_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exported product documents into a typed table and return their validation results."""
    documents = judge_product_documents(
        repartition_small_scan(Tables(spark, data_dir).read("store_documents"))
    )
    base_dir = output_path(spark, output_dir, "imported_products")
    return _write_or_quarantine(
        documents, base_dir, "products.parquet", "product_id BIGINT, name STRING"
    )


def rule_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exported rule documents into a typed table and return their validation results."""
    documents = judge_rule_documents(
        repartition_small_scan(Tables(spark, data_dir).read("store_documents"))
    )
    base_dir = output_path(spark, output_dir, "imported_rules")
    return _write_or_quarantine(documents, base_dir, "alert_rules.parquet", ALERT_RULES)


def catalogue_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compact_before: datetime | None = None,
) -> DataFrame:
    """Merge the change log into the stored catalogue and return the current products.

    Set `compact_before` periodically to compact older edits. Use a timestamp that all monitors
    have already processed.
    """
    tables = Tables(spark, data_dir)
    store = open_catalogue_store(spark, output_path(spark, output_dir, "catalogue"))
    store.start_from(tables.read("products"))
    store.apply(tables.read("product_edits"))
    if compact_before is not None:
        store.compact(compact_before)
    return store.current().select("product_id", "name", "category", "edited_at")


def post_archive_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the standby connection's posts into the archive, keeping each post's first delivery."""
    tables = Tables(spark, data_dir)
    archive = PostArchive(spark, output_path(spark, output_dir, "post_archive"))
    archive.start_from(tables.read("posts"))
    parsed = eager_checkpoint(
        parse_lines(repartition_small_scan(tables.read("feed_lines"))).drop("payload")
    )
    archive.merge(select_post_lines(parsed))
    return archive.posts()


def _write_or_quarantine(
    df: DataFrame, base_dir: str, table_name: str, schema: str
) -> DataFrame:
    """Write accepted documents as a table that `Tables` can read, and quarantine the rest."""
    spark = df.sparkSession
    is_accepted = col("verdict") == ACCEPTED
    Table(spark, f"{base_dir}/{table_name}", schema).overwrite(df.filter(is_accepted))
    Table(spark, f"{base_dir}/quarantine", _QUARANTINE_SCHEMA).overwrite(
        df.filter(~is_accepted)
    )
    return df.drop("payload")
