"""The end-to-end monitor: one post stream that feeds mentions, alerts and the audit log."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, timestamp_seconds

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import bucket_end, bucket_number
from earshot.sinks.audit import union_records, build_audit_entries
from earshot.sinks.monitor_tables import MonitorTables
from earshot.sinks.stores import StoredTables
from earshot.sources.feed import parse_posts_and_heartbeats
from earshot.sources.tables import Tables
from earshot.streaming.alerts import AlertJob
from earshot.streaming.job import StreamJob, run_together
from earshot.streaming.mentions import BrandMentionJob, ProductMentionJob
from earshot.streaming.replay import Replay
from earshot.streaming.trends import replay_buckets
from earshot.workspace import new_folder_path


class MentionMonitor(StreamJob):
    """Stores brand mentions, product mentions and notifications, with an audit log entry for each.

    Pass a new `run` name to reset the running means and the watch list.
    """

    def __init__(
        self,
        tables: Tables,
        config: MonitorConfig = DEFAULT_CONFIG,
        folder: str | None = None,
        run: str = "main",
    ):
        super().__init__(tables.spark, folder)
        self._brand = BrandMentionJob(self.spark, config, self.folder)
        self._products = ProductMentionJob(tables, config, self.folder)
        self._alerts = AlertJob(tables, config, self.folder, run=run)
        self.stored = MonitorTables(self.spark, self.folder)
        self.brand_mentions = self._brand.mentions
        self.product_mentions = self._products.mentions
        self.notifications = self._alerts.notifications
        self.audit_log = self.stored.audit_log

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not self._parts_are_done(batch_id):
            self._run_parts(batch, batch_id)
        new_records = union_records(
            *(table.read_batch(batch_id) for table in self.stored.outputs)
        )
        self.audit_log.append_batch(build_audit_entries(new_records), batch_id)

    def _parts_are_done(self, batch_id: int) -> bool:
        """Return whether all sub-jobs have already processed the batch.

        The audit log is written last, so its commit implies they all have, unless the run is new.
        """
        is_logged = batch_id <= self.audit_log.last_batch_id()
        return is_logged and batch_id in self._alerts.state.batch_ids()

    def _run_parts(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            # Run the cheapest sub-job first to populate the cache. Sub-jobs started concurrently
            # would each read and cache the same partition on different executors.
            self._brand.process(batch, batch_id)
            other_jobs = self._products, self._alerts
            run_together(
                self.spark,
                *(partial(job.process, batch, batch_id) for job in other_jobs)
            )
        finally:
            batch.unpersist()


def run_monitor_on_archive(
    tables: Tables, config: MonitorConfig, folder: str | None
) -> MonitorTables:
    """Run the monitor in `folder` on unprocessed archived posts and return its output tables."""
    monitor = MentionMonitor(tables, config, folder)
    replay_buckets(monitor, tables, config)
    return monitor.stored


def mention_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    config_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream posts through the full monitor and return all stored records.

    Brand terms and all other settings come from `config_file`, or the packaged config by default.
    """
    outputs = run_monitor_on_archive(
        Tables(spark, data_dir), MonitorConfig.load(config_file), output_dir
    )
    return outputs.records().drop("received_at")


def monitor_current_store_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full monitor on the stored catalogue and rules, merging their edits incrementally.

    Before each batch, the edits made up to its end are applied to the stores in `output_dir`.
    """
    source = Tables(spark, data_dir)
    folder = output_dir or new_folder_path(spark, "stream")
    tables = StoredTables(spark, data_dir, folder)
    tables.start_from(source)
    edits = {
        tables.catalogue: source.read("product_edits"),
        tables.rules: source.read("rule_edits"),
    }
    config = replace(config, follow_edit_logs=True, event_time=False)
    monitor = MentionMonitor(tables, config, folder)
    posts = source.read("posts")
    with Replay(
        posts, folder, monitor.essentials, bucket_seconds=config.bucket_seconds
    ) as feed:
        is_applied = lit(False)
        for time_slice in feed.deliver():
            is_before_end = col("edited_at") < timestamp_seconds(lit(time_slice.end))
            is_due, is_applied = is_before_end & ~is_applied, is_before_end
            run_together(
                spark,
                *(partial(store.apply, edits[store].filter(is_due)) for store in edits)
            )
            monitor.catch_up(feed.stream)
    return monitor.stored.records().drop("received_at")


def raw_feed_monitor_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full monitor directly on the raw feed lines and return all stored records.

    Keep-alives and notices are not stored, but they advance stream time and so close buckets.
    """
    tables = Tables(spark, data_dir)
    monitor = MentionMonitor(tables, folder=output_dir)
    with Replay(tables.read("feed_lines"), monitor.folder) as feed:
        for _ in feed.deliver():
            monitor.catch_up(parse_posts_and_heartbeats(feed.stream))
    return monitor.stored.records().drop("received_at")


def monitor_restart_resume(
    spark: SparkSession, data_dir: str, stops: int = 1, output_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: stop the monitor mid-stream, resume it and count stored records.

    After each stop, a new monitor recovers from the folder alone and reprocesses the last batch, as
    it would after a crash. Restarts must not affect the counts per record type and bucket.
    """
    tables = Tables(spark, data_dir)
    monitor = MentionMonitor(tables, folder=output_dir)
    with Replay(
        tables.read("posts"), monitor.folder, monitor.essentials, slices=stops + 1
    ) as feed:
        for slice_index, time_slice in enumerate(feed.deliver()):
            monitor.catch_up(feed.stream)
            if slice_index < stops:
                monitor = MentionMonitor(tables, folder=monitor.folder)
                monitor.process(time_slice.rows, monitor.audit_log.last_batch_id())

    moment = coalesce(bucket_end(bucket_number("received_at")), "moment").alias(
        "moment"
    )
    return (
        monitor.stored.records()
        .groupBy("record_type", moment)
        .agg(
            count("*").alias("stored_rows"),
            F.max("percentage_exceeded").alias("top_rate"),
        )
    )
