"""The monitor's output tables, shared by streaming, backfill, correction and cleanup jobs."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from earshot.functions.clock import HOUR, floor_time, last_second_before, utc_date
from earshot.operators.changelog import latest_versions, null_if_deleted
from earshot.operators.joins import broadcast_if_small
from earshot.operators.names import NameMatcher
from earshot.operators.posts import as_mentions
from earshot.sinks import schemas
from earshot.sinks.audit import union_records
from earshot.sinks.daily import DAY_COLUMN, DailyTable
from earshot.sinks.tables import PartitionedTable, Table
from earshot.workspace import eager_checkpoint, new_folder_path

_MENTION_KEY_COLUMNS = ["post_id", "product_id"]
_MIN_DATE = "1900-01-01"


class MonitorTables:
    """The output tables under `folder`, which defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.folder = folder = folder or new_folder_path(spark, "monitor")
        self.deletions = Table(spark, f"{folder}/deleted_posts", "post_id BIGINT")
        self.brand_mentions = MentionTable(
            spark, f"{folder}/brand_mentions", schemas.BRAND_MENTIONS, self.deletions
        )
        self.product_mentions = MentionTable(
            spark,
            f"{folder}/product_mentions",
            schemas.PRODUCT_MENTIONS,
            self.deletions,
        )
        self.notifications = DailyTable(
            spark,
            f"{folder}/notifications",
            schemas.NOTIFICATIONS,
            last_second_before("moment"),
        )
        self.audit_log = DailyTable(
            spark, f"{folder}/logs", "line STRING", "logged_at", "text"
        )
        self.untimely_posts = DailyTable(
            spark, f"{folder}/untimely_posts", schemas.UNTIMELY_POSTS
        )
        self.mention_tables = (self.brand_mentions, self.product_mentions)
        self.outputs = (*self.mention_tables, self.notifications)

    def records(self) -> DataFrame:
        """Return the union of both mention tables and the notification table."""
        return union_records(*(table.read() for table in self.outputs))

    def purge(self, deletion_notices: DataFrame) -> None:
        """Delete the given posts from all tables and write tombstones to block future mentions."""
        deleted_ids = deletion_notices.select("post_id").distinct()
        self.deletions.append(
            deleted_ids.join(self.deletions.read(), "post_id", "left_anti")
        )
        tombstones = broadcast_if_small(self.deletions.read())
        for table in filter(
            DailyTable.exists, (*self.mention_tables, self.untimely_posts)
        ):
            table.erase(tombstones)

    def clean_up(self, cutoff_date: date) -> None:
        """Roll up mentions before `cutoff_date` into hourly counts and compact remaining data."""
        for table in self.mention_tables:
            table.expire(cutoff_date)
        for table in (*self.outputs, self.audit_log, self.untimely_posts):
            table.compact()


class MentionTable(DailyTable):
    """A table that stores matched posts as mentions, excluding posts listed in `deletions`.

    Expired partitions are never reloaded or rematched. Late-arriving streaming rows for an
    expired date are written to the first unexpired partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, deletions: Table):
        super().__init__(spark, path, schema)
        self._deletions = deletions
        self._expired = PartitionedTable(
            spark,
            f"{path}_expired",
            f"{DAY_COLUMN} DATE, {schemas.EXPIRED_COUNTS}",
            DAY_COLUMN,
        )

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        if self._deletions.exists():
            # IDs increase over time, so filtering on the batch's range skips most deletion files.
            df = eager_checkpoint(df)
            min_id, max_id = df.agg(F.min("post_id"), F.max("post_id")).first()
            deleted_ids = self._deletions.read().filter(
                col("post_id").between(min_id, max_id)
            )
            df = df.join(deleted_ids, "post_id", "left_anti")
        super().append_batch(df, batch_id)

    def replace_days(self, days: Collection[date], df: DataFrame) -> None:
        cutoff_date = self._first_live_day()
        super().replace_days(
            [day for day in days if day >= cutoff_date], self._live(df)
        )

    def rematch(
        self, posts: DataFrame, edits: DataFrame, **matcher_options: bool
    ) -> DataFrame:
        """Update product mentions to reflect the changelog `edits`. See also `NameMatcher`.

        Only edited products are rematched. Returns the changed (post_id, product_id) pairs, with
        `change_kind` set to 'added' or 'removed'.
        """
        self._finish_last_batch()
        edited_products = eager_checkpoint(
            latest_versions(edits, "product_id").select(
                "product_id", null_if_deleted("name")
            )
        )
        edited_ids = broadcast_if_small(edited_products.select("product_id"))
        stored_pairs = self.read_by_day().select(DAY_COLUMN, *_MENTION_KEY_COLUMNS)
        old_mentions = eager_checkpoint(
            stored_pairs.join(edited_ids, "product_id", "left_semi")
        )
        # Anti-join the deletions after matching to avoid shuffling every post.
        matches = self._live(
            NameMatcher(edited_products, **matcher_options).matches(posts)
        )
        new_mentions = eager_checkpoint(self._as_stored(matches))
        changes = eager_checkpoint(
            old_mentions.select(*_MENTION_KEY_COLUMNS, lit("removed").alias("side"))
            .union(new_mentions.select(*_MENTION_KEY_COLUMNS, lit("added")))
            .groupBy(*_MENTION_KEY_COLUMNS)
            .agg(F.min("side").alias("change_kind"), F.max("side").alias("other_side"))
            .filter(col("change_kind") == col("other_side"))
            .drop("other_side")
        )
        self._table.merge(edited_ids, new_mentions, losing=old_mentions)
        return changes

    def expire(self, cutoff_date: date) -> None:
        """Replace mentions before `cutoff_date` with hourly counts.

        Each partition is aggregated once, before its rows are deleted, so retries are safe.
        """
        self._finish_last_batch()
        aggregated_days = [
            date.fromisoformat(value) for value in self._expired.partitions()
        ]
        expiring = self.read_by_day().filter(col(DAY_COLUMN) < cutoff_date)
        if days := [row[0] for row in expiring.select(DAY_COLUMN).distinct().collect()]:
            product_id = (
                col("product_id") if "product_id" in expiring.columns else lit(None)
            )
            hour_start = floor_time("received_at", HOUR).alias("hour_start")
            self._expired.replace_partitions(
                set(days) - set(aggregated_days),
                expiring.filter(~col(DAY_COLUMN).isin(aggregated_days))
                .groupBy(
                    DAY_COLUMN,
                    hour_start,
                    product_id.cast("bigint").alias("product_id"),
                )
                .agg(count("*").alias("expired_rows")),
            )
            self._table.replace_partitions(days, self._table.empty())

    def expired_counts(self) -> DataFrame:
        """Return `expired_rows` by `hour_start` and `product_id`; a pair may have multiple rows."""
        return self._expired.read().drop(DAY_COLUMN)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        partition_date = greatest(utc_date("received_at"), lit(self._first_live_day()))
        return as_mentions(df).withColumn(DAY_COLUMN, partition_date)

    def _live(self, posts: DataFrame) -> DataFrame:
        """Filter out expired and deleted posts."""
        unexpired = posts.filter(utc_date("received_at") >= self._first_live_day())
        return unexpired.join(self._deletions.read(), "post_id", "left_anti")

    def _first_live_day(self) -> date:
        last_expired = max(self._expired.partitions(), default=_MIN_DATE)
        return date.fromisoformat(last_expired) + timedelta(days=1)
