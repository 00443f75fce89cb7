"""Streaming jobs that parse the raw feed and deduplicate posts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, min_by, struct

from earshot.functions.clock import MINUTE, bucket_number, seconds_between
from earshot.operators.joins import repartition_small_scan
from earshot.operators.posts import filter_monitored
from earshot.sinks.daily import DailyTable
from earshot.sinks.tables import BatchTable, StateTable
from earshot.sources import schemas
from earshot.sources.feed import select_non_post_lines, parse_lines, select_post_lines
from earshot.sources.tables import Tables
from earshot.streaming.job import StreamJob, latest_arrival, run_together
from earshot.streaming.replay import replay
from earshot.workspace import eager_checkpoint

_DEDUPLICATED_POSTS_SCHEMA = "post_id BIGINT, received_at TIMESTAMP, text STRING, created_at TIMESTAMP, lang STRING"


class FeedIngestJob(StreamJob):
    """Parses raw feed lines into typed `posts` and routes all other lines to `quarantine`."""

    columns = ("line_id", "received_at", "payload")

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.posts = BatchTable(
            spark, f"{self.folder}/posts", f"line_id BIGINT, {schemas.POSTS}"
        )
        self.quarantine = DailyTable(
            spark, f"{self.folder}/quarantine", f"{schemas.FEED_LINES}, reason STRING"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = eager_checkpoint(parse_lines(repartition_small_scan(batch)))
        run_together(
            self.spark,
            lambda: self.posts.append_batch(select_post_lines(parsed), batch_id),
            lambda: self.quarantine.append_batch(
                select_non_post_lines(parsed), batch_id
            ),
        )


class RedeliveryFilterJob(StreamJob):
    """Appends monitored posts to `passed`, dropping any also received up to `seconds` earlier.

    Unlike Spark's `dropDuplicatesWithinWatermark`, a dropped duplicate extends the post's
    deduplication window. `recent` holds only the posts whose window has not yet expired.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, seconds: int = 10 * MINUTE
    ):
        super().__init__(spark, folder)
        self.passed = DailyTable(
            spark, f"{self.folder}/passed", _DEDUPLICATED_POSTS_SCHEMA
        )
        self.recent = StateTable(
            spark, f"{self.folder}/recent", "post_id BIGINT, received_at TIMESTAMP"
        )
        self._seconds = seconds

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deliveries = (
            filter_monitored(batch)
            .withColumn("is_new", lit(True))
            .unionByName(self.recent.before(batch_id), allowMissingColumns=True)
        )
        next_state = (
            deliveries.filter(
                seconds_between("received_at", latest_arrival(batch)) <= self._seconds
            )
            .groupBy("post_id")
            .agg(F.max("received_at").alias("received_at"))
        )
        run_together(
            self.spark,
            lambda: self.passed.append_batch(self._passing(deliveries), batch_id),
            lambda: self.recent.save(next_state, batch_id),
        )

    def _passing(self, deliveries: DataFrame) -> DataFrame:
        """Return the new deliveries that are not duplicates.

        Only a post's first delivery in each bucket of `seconds` can qualify, so deliveries are
        pre-aggregated by bucket.
        """
        delivery = struct("received_at", "text", "created_at", "lang", "is_new")
        bucket = bucket_number("received_at", self._seconds).alias("cell")
        per_bucket = deliveries.groupBy("post_id", bucket).agg(
            min_by(delivery, struct("received_at", "is_new")).alias("first"),
            F.max("received_at").alias("last_at"),
        )
        previous_arrival = lag("last_at").over(
            Window.partitionBy("post_id").orderBy("cell")
        )
        is_duplicate = (
            seconds_between(previous_arrival, "first.received_at") <= self._seconds
        )
        first_deliveries = per_bucket.select(
            "post_id", "first.*", is_duplicate.alias("is_repeat")
        )
        return first_deliveries.filter(
            col("is_new") & ~col("is_repeat").eqNullSafe(True)
        )


def feed_ingest_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream raw feed lines into a typed post table, quarantining lines that are not posts."""
    job = FeedIngestJob(spark, output_dir)
    job.catch_up(Tables(spark, data_dir).stream("feed_lines"))
    return job.posts.read()


def post_redelivery_filter_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream monitored posts, dropping duplicates within ten minutes of the previous delivery."""
    job = RedeliveryFilterJob(spark, output_dir)
    replay(job, Tables(spark, data_dir).read("posts"))
    return job.passed.read()
