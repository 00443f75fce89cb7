"""Deduplicated post archive that keeps each post's earliest delivery across connections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from earshot.functions.clock import utc_date
from earshot.operators.joins import materialize_lookup
from earshot.sinks.tables import PartitionedTable, Table
from earshot.workspace import eager_checkpoint

_DELIVERY_COLUMNS = ("text", "created_at", "lang", "received_at", "line_id")
_ARCHIVE_SCHEMA = (
    "post_id BIGINT, text STRING, created_at TIMESTAMP, lang STRING, received_at TIMESTAMP, "
    "line_id BIGINT, main_deliveries BIGINT, standby_deliveries BIGINT, arrival_day DATE"
)


class PostArchive:
    """Posts partitioned by arrival date, with a ledger of the standby lines already merged.

    Standby delivery counts are recomputed from the ledger rather than incremented, so merges are
    idempotent and give the same result however the input is batched or ordered.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._posts = PartitionedTable(
            spark, f"{folder}/posts", _ARCHIVE_SCHEMA, "arrival_day"
        )
        self._ledger = Table(
            spark, f"{folder}/merged_lines", "line_id BIGINT, post_id BIGINT"
        )

    def start_from(self, posts: DataFrame) -> None:
        """Initialize the archive from the main connection's deliveries if it does not exist."""
        if self._posts.exists():
            return
        deliveries = posts.withColumns(
            {"line_id": lit(None).cast("bigint"), "main_deliveries": lit(1)}
        )
        zero = lit(0).cast("bigint")
        self._posts.append(
            _get_earliest_deliveries(deliveries).withColumn("standby_deliveries", zero)
        )

    def merge(self, standby_posts: DataFrame) -> None:
        """Upsert posts from the standby connection, rewriting only the affected partitions."""
        lines = eager_checkpoint(standby_posts.select("post_id", *_DELIVERY_COLUMNS))
        self._ledger.append(lines.join(self._ledger.read(), "line_id", "left_anti"))

        affected_ids = materialize_lookup(lines.select("post_id").distinct())
        standby_counts = (
            self._ledger.read()
            .join(affected_ids, "post_id", "left_semi")
            .groupBy("post_id")
            .agg(count("*").alias("standby_deliveries"))
        )
        existing = self._posts.read().join(affected_ids, "post_id", "left_semi")
        earliest = _get_earliest_deliveries(
            existing.unionByName(lines, allowMissingColumns=True)
        )
        self._posts.merge(
            affected_ids, eager_checkpoint(earliest.join(standby_counts, "post_id"))
        )

    def posts(self) -> DataFrame:
        """Return each post's earliest delivery, with its `origin` and total `deliveries` count."""
        return self._posts.read().select(
            "post_id",
            "text",
            "created_at",
            "lang",
            "received_at",
            when(col("line_id").isNull(), "main").otherwise("standby").alias("origin"),
            (col("main_deliveries") + col("standby_deliveries")).alias("deliveries"),
        )


def _get_earliest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Keep each post's earliest delivery. On ties, main deliveries (null `line_id`) sort first."""
    earliest = min_by(struct(*_DELIVERY_COLUMNS), struct("received_at", "line_id"))
    main_deliveries = coalesce(F.sum("main_deliveries"), lit(0))
    return (
        deliveries.groupBy("post_id")
        .agg(earliest.alias("winner"), main_deliveries.alias("main_deliveries"))
        .select("post_id", "winner.*", "main_deliveries")
        .withColumn("arrival_day", utc_date("received_at"))
    )
