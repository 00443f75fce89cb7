"""Streaming job that tracks time to first reply for brand posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import MINUTE, seconds_between
from earshot.operators.brand import brand_posts, mentions_brand
from earshot.operators.posts import DELIVERY_KEY
from earshot.operators.windows import as_of_join
from earshot.sinks.daily import DailyTable
from earshot.sinks.tables import StateTable
from earshot.sources.tables import Tables
from earshot.streaming.job import StreamJob, latest_arrival, run_together
from earshot.streaming.replay import replay
from earshot.workspace import eager_checkpoint

REPLY_TIMEOUT_SECONDS = 15 * MINUTE

# Pending brand posts have a null reply_id. Replies are keyed by their parent's post_id.
_PENDING_SCHEMA = "post_id BIGINT, received_at TIMESTAMP, reply_id BIGINT"
_OUTCOMES_SCHEMA = (
    "post_id BIGINT, received_at TIMESTAMP, reply_id BIGINT, wait_seconds DOUBLE"
)


class FirstReplyJob(StreamJob):
    """Appends each brand post to `outcomes` once it gets a reply or times out after `seconds`.

    A stream-stream join would pair every delivery of a viral post with each of its replies in a
    single skewed task. An as-of join matches only the next reply.
    """

    columns = ("post_id", "text", "lang", "received_at", "reply_to_id")

    def __init__(
        self,
        spark: SparkSession,
        config: MonitorConfig = DEFAULT_CONFIG,
        folder: str | None = None,
        seconds: int = REPLY_TIMEOUT_SECONDS,
    ):
        super().__init__(spark, folder)
        self.outcomes = DailyTable(
            spark, f"{self.folder}/first_replies", _OUTCOMES_SCHEMA
        )
        self.unsettled = StateTable(spark, f"{self.folder}/unsettled", _PENDING_SCHEMA)
        self._terms = config.brand_terms
        self._seconds = seconds

    def essentials(self, posts: DataFrame) -> DataFrame:
        pruned = posts.withColumn(
            "text", when(mentions_brand(self._terms), col("text"))
        )
        return pruned.select(*self.columns).dropna(
            how="all", subset=["text", "reply_to_id"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        state = self.unsettled.before(batch_id)
        watermark = latest_arrival(batch)
        is_reply = col("reply_id").isNotNull()
        pending = brand_posts(batch, self._terms, anywhere=True).select(*DELIVERY_KEY)
        pending = pending.union(state.filter(~is_reply).select(*DELIVERY_KEY))
        replies = _select_replies(batch).unionByName(state.filter(is_reply))
        joined = eager_checkpoint(
            as_of_join(
                pending, replies, key="post_id", time="received_at", forward=True
            )
        )

        # Rows exactly at the watermark stay pending: the next batch may share that timestamp.
        replied_at = col("event.received_at")
        has_expired = seconds_between("received_at", watermark) > self._seconds
        is_resolved = has_expired | coalesce(replied_at < watermark, lit(False))
        wait_seconds = seconds_between("received_at", replied_at)
        resolved = joined.filter(is_resolved).select(
            *DELIVERY_KEY,
            when(wait_seconds <= self._seconds, col("event.reply_id")).alias(
                "reply_id"
            ),
            when(wait_seconds <= self._seconds, wait_seconds).alias("wait_seconds"),
        )
        next_state = replies.filter(col("received_at") >= watermark).unionByName(
            joined.filter(~is_resolved).select(*DELIVERY_KEY), allowMissingColumns=True
        )
        run_together(
            self.spark,
            lambda: self.outcomes.append_batch(resolved, batch_id),
            lambda: self.unsettled.save(next_state, batch_id),
        )


def _select_replies(posts: DataFrame) -> DataFrame:
    return posts.filter(col("reply_to_id") != col("post_id")).select(
        col("reply_to_id").alias("post_id"),
        "received_at",
        col("post_id").alias("reply_id"),
    )


def brand_first_reply_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the posts and match each brand post to its first reply within 15 minutes."""
    job = FirstReplyJob(spark, config, output_dir)
    replay(
        job, Tables(spark, data_dir).read("posts"), linger_seconds=REPLY_TIMEOUT_SECONDS
    )
    return job.outcomes.read()
