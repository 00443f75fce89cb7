"""Structured Streaming jobs.

Each module provides job classes, which continuously process any stream of posts, and entry-point
functions taking `(spark, data_dir)`, which stream a directory's archived data through a job and
return its output. Calling a function again with the same `output_dir` resumes from its checkpoint.
This package re-exports the entry-point functions.
"""

from earshot.streaming.alerts import (
    alerts_cooldown_stream,
    alerts_live_rules_stream,
    brand_alerts_event_time_stream,
    brand_alerts_stream,
    monitor_restart_fresh,
    product_alerts_stream,
)
from earshot.streaming.buzz import (
    product_buzz_sessions_stream,
    product_sliding_counts_stream,
)
from earshot.streaming.ingest import feed_ingest_stream, post_redelivery_filter_stream
from earshot.streaming.mentions import (
    brand_mentions_stream,
    product_mentions_live_catalogue_stream,
    product_mentions_stream,
)
from earshot.streaming.monitor import (
    mention_monitor_stream,
    monitor_current_store_stream,
    monitor_restart_resume,
    raw_feed_monitor_stream,
)
from earshot.streaming.replies import brand_first_reply_stream
from earshot.streaming.trends import trend_state_stream
from earshot.streaming.upkeep import (
    monitor_document_export,
    monitor_tables_repair,
    monitor_tables_retention,
)

__all__ = [
    "alerts_cooldown_stream",
    "alerts_live_rules_stream",
    "brand_alerts_event_time_stream",
    "brand_alerts_stream",
    "brand_first_reply_stream",
    "brand_mentions_stream",
    "feed_ingest_stream",
    "mention_monitor_stream",
    "monitor_current_store_stream",
    "monitor_document_export",
    "monitor_restart_fresh",
    "monitor_restart_resume",
    "monitor_tables_repair",
    "monitor_tables_retention",
    "post_redelivery_filter_stream",
    "product_alerts_stream",
    "product_buzz_sessions_stream",
    "product_mentions_live_catalogue_stream",
    "product_mentions_stream",
    "product_sliding_counts_stream",
    "raw_feed_monitor_stream",
    "trend_state_stream",
]
