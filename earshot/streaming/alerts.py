"""Streaming jobs that emit alert notifications when time buckets close."""

from dataclasses import replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession

from earshot.config import DEFAULT_CONFIG, MonitorConfig
from earshot.functions.clock import DAY, MINUTE, last_second_before
from earshot.operators import cooldown
from earshot.operators.rules import RuleEvaluator, as_notifications
from earshot.sinks.daily import DailyTable
from earshot.sinks.monitor_tables import MonitorTables
from earshot.sinks.tables import StateTable
from earshot.sources.tables import RefreshingCache, Tables
from earshot.streaming.replay import Replay
from earshot.streaming.trends import ClosedBuckets, TrendJob, replay_buckets

COOLDOWN_SECONDS = 5 * MINUTE


class LiveRules:
    """Evaluates alert rules on closed buckets, picking up rule changes without a restart."""

    def __init__(self, tables: Tables, config: MonitorConfig):
        self._tables, self._config = tables, config
        self._books: dict[int, RefreshingCache[RuleEvaluator]] = {}

    def firings(self, closed_buckets: list[ClosedBuckets]) -> DataFrame:
        """Return one row per closed bucket, subject and triggered rule."""
        firing_dfs = (
            self._book(b.span.seconds).firings(b.series, b.span) for b in closed_buckets
        )
        return reduce(DataFrame.unionByName, firing_dfs)

    def _book(self, bucket_seconds: int) -> RuleEvaluator:
        build = RuleEvaluator
        table_names = ["alert_rules"]
        if self._config.rules_are_edited:
            build = partial(RuleEvaluator.under_edits, bucket_seconds=bucket_seconds)
            table_names.append("rule_edits")
        build = partial(build, own_product_only=self._config.own_rules_only)
        return self._books.setdefault(
            bucket_seconds, RefreshingCache(build, self._tables, *table_names)
        ).get()


class AlertJob(TrendJob):
    """Appends one row to `notifications` per closed bucket, subject and triggered rule."""

    @cached_property
    def notifications(self) -> DailyTable:
        """The notifications table, shared by all runs in this job's folder."""
        return MonitorTables(self.spark, self.folder).notifications

    @cached_property
    def _rules(self) -> LiveRules:
        return LiveRules(self.tables, self.config)

    def buckets_closed(
        self, closed_buckets: list[ClosedBuckets], batch_id: int
    ) -> None:
        self.notifications.append_batch(
            as_notifications(self._rules.firings(closed_buckets)), batch_id
        )


class CooldownJob(TrendJob):
    """Throttles alerts, appending one to `sent` only if at least `seconds` after its rule's last.

    Product rules apply only to their own product, so each rule fires at most once per bucket.
    """

    def __init__(
        self,
        tables: Tables,
        config: MonitorConfig = DEFAULT_CONFIG,
        folder: str | None = None,
        seconds: int = COOLDOWN_SECONDS,
    ):
        super().__init__(tables, replace(config, own_rules_only=True), folder)
        self.sent = DailyTable(
            self.spark,
            f"{self.folder}/sent",
            cooldown.SENT_SCHEMA,
            last_second_before("moment"),
        )
        self._waits = StateTable(
            self.spark, f"{self.folder}/waits", cooldown.COOLDOWN_STATE_SCHEMA
        )
        self._rules = LiveRules(tables, self.config)
        self._seconds = seconds

    def buckets_closed(
        self, closed_buckets: list[ClosedBuckets], batch_id: int
    ) -> None:
        firings = self._rules.firings(closed_buckets)
        cooldown_state = self._waits.before(batch_id)
        sent, cooldown_state = cooldown.throttle_firings(
            firings, cooldown_state, self._seconds
        )
        self.sent.append_batch(sent, batch_id)
        self._waits.save(cooldown_state, batch_id)


def brand_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream posts and alert when the brand's rate reaches a brand rule's threshold."""
    job = AlertJob(Tables(spark, data_dir), config, output_dir, products=False)
    alerts = _replay_notifications(job)
    return alerts.select(
        "notification_type", "brand_rule_id", "moment", "percentage_exceeded"
    )


def product_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream posts and alert when any watched product's rate reaches a product rule's threshold."""
    job = AlertJob(Tables(spark, data_dir), config, output_dir, brand=False)
    return _replay_notifications(job).select(
        "notification_type",
        "product_id",
        "product_rule_id",
        "moment",
        "percentage_exceeded",
    )


def alerts_live_rules_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream brand and product alerts, using the rules in effect at the end of each bucket."""
    config = replace(config, follow_rule_edits=True)
    return _replay_notifications(AlertJob(Tables(spark, data_dir), config, output_dir))


def brand_alerts_event_time_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream brand alerts by event time, so a backlog after an outage causes no false alerts.

    Posts whose event time is missing or far from their arrival time go to a side table.
    """
    config = replace(config, event_time=True)
    job = AlertJob(Tables(spark, data_dir), config, output_dir, products=False)
    alerts = _replay_notifications(job)
    return alerts.select("brand_rule_id", "moment", "percentage_exceeded")


def alerts_cooldown_stream(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    seconds: int = COOLDOWN_SECONDS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream alerts with a per-rule cooldown (default five minutes), counting suppressed alerts."""
    job = CooldownJob(Tables(spark, data_dir), config, output_dir, seconds)
    replay_buckets(job, job.tables, config)
    return job.sent.read()


def monitor_restart_fresh(
    spark: SparkSession,
    data_dir: str,
    config: MonitorConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream alerts, resetting the running means and the watch list at each UTC midnight."""
    tables = Tables(spark, data_dir)
    config = replace(config, follow_rule_edits=True, event_time=False)
    job = AlertJob(tables, config, output_dir)
    slice_options = {
        "slices": 1,
        "daily": True,
        "bucket_seconds": config.bucket_seconds,
    }
    with Replay(
        tables.read("posts"), job.folder, job.essentials, **slice_options
    ) as feed:
        for time_slice in feed.deliver():
            run = f"day-{time_slice.start // DAY}"
            AlertJob(tables, config, job.folder, run=run).catch_up(feed.stream)
    return job.notifications.read()


def _replay_notifications(job: AlertJob) -> DataFrame:
    replay_buckets(job, job.tables, job.config)
    return job.notifications.read()
