from collections import Counter
from dataclasses import replace
from pathlib import Path
from time import monotonic, time

import pytest
from pyspark.errors import StreamingQueryException

from earshot import streaming
from earshot.config import DEFAULT_CONFIG
from earshot.definitions import sql_definition
from earshot.operators.term_index import TermIndex
from earshot.sources import schemas
from earshot.sources.tables import BATCH_LIMIT_SETTING, Tables, stream_files
from earshot.streaming.alerts import AlertJob
from earshot.streaming.buzz import BuzzSessionJob, SlidingCountJob
from earshot.streaming.heartbeats import add_wall_clock_heartbeats
from earshot.streaming.ingest import FeedIngestJob, RedeliveryFilterJob
from earshot.streaming.mentions import BrandMentionJob, ProductMentionJob
from earshot.streaming.monitor import MentionMonitor
from earshot.streaming.replies import FirstReplyJob
from tests.support import (
    START,
    add_file,
    add_rows,
    timestamp_at,
    to_multiset,
    make_heartbeat,
    collect_as_dict,
    make_post,
    rows,
    run_sql,
    settings,
    write_tables,
)

ALWAYS_FIRING_RULE = ("always", "BrandRule", float("-inf"))


class Feed:
    """Test harness with a data directory and a file-based streaming source of posts."""

    def __init__(self, spark, folder):
        self.data_dir = write_tables(folder / "data")
        self.tables = Tables(spark, self.data_dir)
        self.output = str(folder / "output")
        self._inbox = folder / "inbox"
        self._inbox.mkdir()
        self.stream = stream_files(spark, str(self._inbox))

    def land(self, *posts) -> None:
        add_file(self._inbox, schemas.POSTS, posts)

    def send(self, job, *posts) -> None:
        """Process the posts with `job` as a single micro-batch."""
        self.land(*posts)
        job.catch_up(self.stream)


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path)


def make_brand_posts(count: int, offset_seconds: float, **overrides) -> list[dict]:
    return [
        make_post(post_id, "Zenda", offset_seconds, **overrides)
        for post_id in range(count)
    ]


def make_brand_alert_job(feed, config=DEFAULT_CONFIG, **options) -> AlertJob:
    return AlertJob(feed.tables, config, feed.output, products=False, **options)


def rates_by_moment(job) -> dict:
    return collect_as_dict(job.notifications.read(), "moment", "percentage_exceeded")


def test_rates_do_not_depend_on_batches_or_restarts(feed):
    add_rows(feed.data_dir, "alert_rules", [ALWAYS_FIRING_RULE])
    batches = [
        [make_post(1, "bonjour", 1, lang="fr")],
        [*make_brand_posts(2, 6), *make_brand_posts(1, 10)],
        [],
        make_brand_posts(3, 14),
        [*make_brand_posts(9, 24), make_heartbeat(25)],
    ]
    for batch in batches:
        job = make_brand_alert_job(feed)
        feed.send(job, *batch)
    assert rates_by_moment(job) == {
        timestamp_at(5): 0,
        timestamp_at(10): 0,
        timestamp_at(15): 100,
        timestamp_at(20): -50,
        timestamp_at(25): 150,
    }
    assert rows(job.latest()) == to_multiset(
        ("brand", None, 15, 5, 3.0, 150.0, timestamp_at(25))
    )


def test_out_of_order_post_counts_in_the_open_bucket(feed):
    add_rows(feed.data_dir, "alert_rules", [ALWAYS_FIRING_RULE])
    job = make_brand_alert_job(feed)
    feed.send(job, *make_brand_posts(1, 0), make_heartbeat(5))
    feed.send(job, *make_brand_posts(3, -60), make_heartbeat(10))
    assert rates_by_moment(job) == {timestamp_at(5): 0, timestamp_at(10): 100}


def test_changing_bucket_duration_requires_new_run_with_empty_state(feed):
    feed.send(make_brand_alert_job(feed), *make_brand_posts(4, 0))
    minute_config = replace(DEFAULT_CONFIG, bucket_seconds=60)
    with pytest.raises(StreamingQueryException, match="start a new run"):
        feed.send(
            make_brand_alert_job(feed, minute_config),
            *make_brand_posts(1, 60),
            make_heartbeat(120),
        )
    new_job = make_brand_alert_job(feed, minute_config, run="by-minute")
    new_job.catch_up(feed.stream)
    assert rows(new_job.latest(), "total", "buckets", "moment") == to_multiset(
        (1, 1, timestamp_at(120))
    )


@pytest.mark.parametrize("event_time", [False, True])
def test_new_run_first_evaluates_open_buckets_from_previous_run(feed, event_time):
    add_rows(feed.data_dir, "alert_rules", [("rise", "BrandRule", 1.0)])
    config = replace(DEFAULT_CONFIG, event_time=event_time)
    old_job, new_job = (
        make_brand_alert_job(feed, config, run=name) for name in ("old", "new")
    )
    feed.send(old_job, *make_brand_posts(2, 0), *make_brand_posts(50, 5))
    feed.send(new_job, *make_brand_posts(3, 7))
    feed.send(
        make_brand_alert_job(feed, config, run="new"),
        *make_brand_posts(1, 3_600),
        make_heartbeat(9_000),
    )
    assert rates_by_moment(new_job) == {timestamp_at(10): 2_400}
    assert (rows(old_job.latest(), "total"), rows(new_job.latest(), "total")) == (
        to_multiset(52),
        to_multiset(4),
    )


def test_missing_checkpoint_raises_instead_of_dropping_posts(spark, feed):
    feed.send(BrandMentionJob(spark, folder=feed.output), make_post(1, "Zenda"))
    Path(feed.output, "position").rename(Path(feed.output, "saved"))
    with pytest.raises(StreamingQueryException, match="lost or reset"):
        feed.send(BrandMentionJob(spark, folder=feed.output), make_post(2, "Zenda"))

    Path(feed.output, "position").rename(Path(feed.output, "refused"))
    Path(feed.output, "saved").rename(Path(feed.output, "position"))
    job = BrandMentionJob(spark, folder=feed.output)
    feed.send(job, make_post(3, "Zenda"))
    assert rows(job.mentions.read(), "post_id") == to_multiset(1, 2, 3)
    with pytest.raises(ValueError, match="belongs to a BrandMentionJob"):
        MentionMonitor(feed.tables, folder=feed.output).catch_up(feed.stream)


@pytest.mark.parametrize(
    "name", ["mention_monitor_stream", "product_sliding_counts_stream"]
)
def test_small_micro_batches_match_sql_definition(spark, awkward_dir, tmp_path, name):
    post_count = Tables(spark, awkward_dir).read("posts").count()
    with settings(spark, {BATCH_LIMIT_SETTING: str(post_count * 40)}):
        result = getattr(streaming, name)(spark, awkward_dir, output_dir=str(tmp_path))
    assert rows(result) == rows(run_sql(awkward_dir, sql_definition(name)))
    assert len(list(tmp_path.glob("position/commits/[0-9]*"))) >= 6


def test_file_backlog_is_processed_in_bounded_batches(spark, feed):
    for post_id in range(4):
        add_rows(feed.data_dir, "posts", [make_post(post_id, "Zenda")])
    with settings(spark, {BATCH_LIMIT_SETTING: "1"}):
        mentions_df = streaming.brand_mentions_stream(
            spark, feed.data_dir, output_dir=feed.output
        )
    assert rows(mentions_df, "post_id") == to_multiset(0, 1, 2, 3)
    assert len(list(Path(feed.output).glob("position/commits/[0-9]*"))) >= 4


def test_only_changed_terms_are_reindexed(feed, monkeypatch):
    term_counts = []
    original_init = TermIndex.__init__

    def spy_init(self, terms, *args):
        term_counts.append(terms.count())
        original_init(self, terms, *args)

    monkeypatch.setattr(TermIndex, "__init__", spy_init)
    add_rows(
        feed.data_dir,
        "products",
        [(product_id, f"Milk {product_id}") for product_id in range(50)],
    )
    job = ProductMentionJob(feed.tables, replace(DEFAULT_CONFIG, follow_edit_logs=True))
    feed.send(job, make_post(1, "milk 1", 0))
    feed.send(job, make_post(2, "milk 1", 5))
    add_rows(feed.data_dir, "product_edits", [(1, 1, timestamp_at(7), "upsert", "Tea")])
    feed.send(job, make_post(3, "milk 1 or tea", 10))
    feed.send(job, make_post(4, "milk 1", 15))
    assert term_counts == [50, 0, 1]
    assert rows(job.mentions.read(), "product_name") == to_multiset(
        "Milk 1", "Milk 1", "Tea"
    )


def test_event_time_waits_for_late_data_and_quarantines_invalid_timestamps(feed):
    add_rows(feed.data_dir, "alert_rules", [ALWAYS_FIRING_RULE])
    job = make_brand_alert_job(feed, replace(DEFAULT_CONFIG, event_time=True))
    feed.send(job, *make_brand_posts(3, 5), make_post(7, "Zenda", 5, created_at=None))
    feed.send(
        job,
        *make_brand_posts(1, 600, created_at=timestamp_at(0)),
        make_post(8, "Zenda", 601, created_at=timestamp_at(0)),
    )
    assert not rates_by_moment(job)
    feed.send(job, make_heartbeat(5_000))
    assert rates_by_moment(job) == {timestamp_at(5): 0, timestamp_at(10): 100}
    assert rows(job.untimely.read(), "post_id") == to_multiset(7, 8)


def test_crash_between_writes_preserves_exactly_once_output(feed, monkeypatch):
    add_rows(feed.data_dir, "products", [(1, "Zenda")])
    add_rows(feed.data_dir, "alert_rules", [ALWAYS_FIRING_RULE])
    failing_monitor = MentionMonitor(feed.tables, folder=feed.output)
    feed.send(failing_monitor, *make_brand_posts(1, 0))

    def fail(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(failing_monitor.product_mentions, "append_batch", fail)
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        feed.send(failing_monitor, *make_brand_posts(3, 5), make_heartbeat(10))

    monitor = MentionMonitor(feed.tables, folder=feed.output)
    monitor.catch_up(feed.stream)
    expected_counts = Counter(
        {("BrandMention",): 4, ("ProductMention",): 4, ("BrandNotification",): 2}
    )
    assert rows(monitor.stored.records(), "record_type") == expected_counts
    assert rates_by_moment(monitor) == {timestamp_at(5): 0, timestamp_at(10): 100}
    assert monitor.audit_log.read().count() == expected_counts.total()

    add_rows(
        feed.data_dir, "post_deletions", [(0, timestamp_at(20)), (2, timestamp_at(20))]
    )
    monitor.stored.purge(feed.tables.read("post_deletions"))
    assert rows(monitor.stored.records(), "post_id") == to_multiset(1, 1, None, None)


def test_running_monitor_reloads_rules_and_products_but_keeps_its_watch_list(feed):
    add_rows(feed.data_dir, "products", [(1, "Milk")])
    add_rows(feed.data_dir, "alert_rules", [("never", "ProductRule", 1e9, 1)])
    monitor = MentionMonitor(feed.tables, folder=feed.output)
    running_job = monitor.start(feed.stream, interval_seconds=0)
    try:
        feed.land(make_post(1, "milk and tea", 0), make_heartbeat(5))
        running_job.queries[0].processAllAvailable()
        add_rows(feed.data_dir, "products", [(2, "Tea")])
        add_rows(feed.data_dir, "alert_rules", [("new", "ProductRule", 0.0, 2)])
        feed.land(make_post(2, "milk and tea", 5), make_heartbeat(10))
    finally:
        running_job.stop()
    mentions = rows(monitor.product_mentions.read(), "post_id", "product_id")
    assert mentions == to_multiset((1, 1), (2, 1), (2, 2))
    notifications = rows(
        monitor.notifications.read(), "product_rule_id", "product_id", "moment"
    )
    assert notifications == to_multiset(("new", 1, timestamp_at(10)))


def test_catalogue_edits_between_batches_apply_from_edit_timestamp(feed):
    add_rows(feed.data_dir, "products", [(1, "Milk")])
    job = ProductMentionJob(feed.tables, replace(DEFAULT_CONFIG, follow_edit_logs=True))
    feed.send(job, make_post(1, "milk tea", 0))
    add_rows(
        feed.data_dir, "product_edits", [(1, 1, timestamp_at(10), "upsert", "Tea")]
    )
    feed.send(job, make_post(2, "milk tea", 9), make_post(3, "milk tea", 10))
    feed.send(job)
    names = collect_as_dict(job.mentions.read(), "post_id", "product_name")
    assert names == {1: "Milk", 2: "Milk", 3: "Tea"}


def test_wall_clock_heartbeats_close_buckets_while_feed_is_idle(feed):
    add_rows(feed.data_dir, "alert_rules", [ALWAYS_FIRING_RULE])
    job = make_brand_alert_job(feed, replace(DEFAULT_CONFIG, bucket_seconds=1))
    feed.land(*make_brand_posts(1, time() - START.timestamp()))
    stream = add_wall_clock_heartbeats(feed.stream, landing_seconds=0)
    deadline = monotonic() + 120
    running_job = job.start(stream, interval_seconds=1)
    try:
        while job.notifications.read().count() < 2 and monotonic() < deadline:
            running_job.wait(seconds=1)
    finally:
        running_job.stop()
    ((total, buckets),) = rows(job.latest(), "total", "buckets")
    assert total == 1
    assert buckets == len(rates_by_moment(job)) >= 2


def test_ingest_streams_posts_downstream_and_quarantines_other_lines(spark, feed):
    # Synthetic feed lines; the second one is truncated.
    payloads = [
        '{"id": 5, "text": "Zenda", "lang": "en"}',
        '{"id": 6, "te',
        '{"limit": 1}',
        "",
    ]
    brand_job = BrandMentionJob(spark)
    for first_line_id in (0, 10):
        lines = [
            (first_line_id + offset, timestamp_at(0), payload)
            for offset, payload in enumerate(payloads)
        ]
        add_rows(feed.data_dir, "feed_lines", lines)
        ingest_job = FeedIngestJob(spark, feed.output)
        ingest_job.catch_up(feed.tables.stream("feed_lines"))
        brand_job.catch_up(ingest_job.posts.stream())
    assert rows(ingest_job.posts.read(), "line_id") == to_multiset(0, 10)
    assert rows(ingest_job.quarantine.read(), "reason") == to_multiset(
        *["malformed", "limit", "blank"] * 2
    )
    assert rows(brand_job.mentions.read(), "post_id") == to_multiset(5, 5)


def test_duplicate_refreshes_dedup_ttl_and_expired_state_is_evicted(spark, feed):
    job = RedeliveryFilterJob(spark)
    feed.send(
        job,
        make_post(1, "a", 0),
        make_post(1, "a", 0),
        make_post(2, "a", 0),
        make_post(3, None, 600),
    )
    feed.send(job, make_post(3, None, 600), make_post(1, "a", 600))
    feed.send(
        job,
        make_post(2, "a", 600.000001),
        make_post(1, "a", 1_200),
        make_post(1, "a", 1_801),
    )
    deduplicated_posts = [(1, 0), (2, 0), (3, 600), (2, 600.000001), (1, 1_801)]
    expected = Counter(
        (post_id, timestamp_at(second)) for post_id, second in deduplicated_posts
    )
    assert rows(job.passed.read(), "post_id", "received_at") == expected
    assert rows(job.recent.read()) == to_multiset((1, timestamp_at(1_801)))


def test_first_reply_breaks_timestamp_tie_across_batch_boundary(spark, feed):
    job = FirstReplyJob(spark)
    feed.send(
        job,
        *make_brand_posts(3, 0),
        make_post(19, "hi", 10, reply_to_id=0),
        make_post(9, "", 10, reply_to_id=3),
    )
    feed.send(
        job,
        make_post(18, "hi", 10, reply_to_id=0, lang="fr"),
        make_post(3, "#zenda", 10),
    )
    feed.send(
        job,
        make_post(20, "hi", 900, reply_to_id=1),
        make_post(21, "hi", 900.5, reply_to_id=2),
    )
    expected = to_multiset((0, 18, 10.0), (1, 20, 900.0), (2, None, None), (3, 9, 0.0))
    assert rows(job.outcomes.read(), "post_id", "reply_id", "wait_seconds") == expected
    feed.send(job, make_heartbeat(901))
    assert not rows(job.unsettled.read())


def test_session_allows_gap_of_at_most_two_minutes(feed):
    add_rows(feed.data_dir, "products", [(1, "Milk")])
    job = BuzzSessionJob(feed.tables)
    feed.send(job, make_post(1, "milk", 0, followers=8), make_heartbeat(120))
    feed.send(
        job,
        make_post(2, "milk", 120),
        make_post(3, "milk", 240.000001),
        make_heartbeat(1_000),
    )
    next_start = timestamp_at(240.000001)
    assert rows(job.results()) == to_multiset(
        (1, timestamp_at(0), timestamp_at(120), 2, 8),
        (1, next_start, next_start, 1, None),
    )


def test_clock_skew_does_not_drop_late_post_from_its_windows(feed):
    add_rows(feed.data_dir, "products", [(1, "Milk")])
    job = SlidingCountJob(feed.tables)
    feed.send(job, make_post(1, "milk", 659, created_at=timestamp_at(1_259)))
    feed.send(
        job,
        make_post(2, "milk", 659, created_at=timestamp_at(59)),
        make_heartbeat(9_000),
    )
    starts = [*range(-240, 1, 60), *range(960, 1_201, 60)]
    assert collect_as_dict(job.results(), "window_start", "mentions") == {
        timestamp_at(s): 1 for s in starts
    }


def test_small_batch_does_not_rewrite_finalized_window_files(feed):
    add_rows(feed.data_dir, "products", [(1, "Milk")])
    job = SlidingCountJob(feed.tables, folder=feed.output)
    feed.send(job, make_post(1, "milk", 600), make_post(2, "milk", 2_400))
    finalized_files = set(Path(feed.output, "finished_windows").rglob("part-*"))
    feed.send(job, make_post(3, "milk", 2_401))
    assert (
        finalized_files
        and set(Path(feed.output, "finished_windows").rglob("part-*"))
        == finalized_files
    )
    assert rows(job.results(), "mentions") == to_multiset(*[1, 2] * 5)
