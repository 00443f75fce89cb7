"""Batch jobs. Each takes `(spark, data_dir)` and optional settings, and returns a DataFrame."""

from earshot.plans.alerts import (
    alert_episodes,
    alert_evidence_posts,
    brand_alerts_relative,
    monitor_audit_log,
    outage_alert_report,
    product_alerts_own_rules,
    rule_firing_report,
)
from earshot.plans.backfills import (
    brand_mentions_backfill,
    mention_deletion_purge,
    mention_rematch_after_edits,
    notifications_backfill,
    product_mentions_backfill,
)
from earshot.plans.catalogue import (
    product_keywords,
    product_match_phrases,
    stop_word_audit,
    watched_products,
)
from earshot.plans.feed import (
    feed_delay_quantiles_approx,
    feed_gaps,
    feed_health_report,
    language_coverage,
)
from earshot.plans.imports import (
    catalogue_import,
    catalogue_upsert,
    post_archive_merge,
    rule_import,
)
from earshot.plans.learning import (
    brand_topic_discovery,
    mention_volume_forecast,
    post_relevance_model,
    post_tone_model,
    product_alias_discovery,
)
from earshot.plans.match_quality import (
    brand_misspellings,
    catalogue_keyword_selectivity,
    keyword_noise_report,
    mention_review_sample,
    missing_stop_words,
)
from earshot.plans.mentions import (
    brand_mentions_in_text,
    keyword_matches_relaxed,
    monitored_posts,
    product_keyword_matches,
    product_mentions_longest,
    product_mentions_normalized,
)
from earshot.plans.networks import (
    author_influence_rank,
    brand_conversation_spread,
    co_mention_clusters,
    product_co_mentions,
)
from earshot.plans.products import (
    mention_flooding_authors,
    product_mention_summary,
    product_reach_approx,
    share_of_voice,
    top_products_hourly,
    unwatched_rising_products,
)
from earshot.plans.trends import (
    brand_trend_series,
    product_spikes_trailing,
    product_trend_series,
    threshold_calibration,
)
from earshot.plans.vocabulary import (
    brand_context_terms,
    frequent_hashtags_approx,
    post_stop_word_removal,
)

__all__ = [
    "alert_episodes",
    "alert_evidence_posts",
    "author_influence_rank",
    "brand_alerts_relative",
    "brand_context_terms",
    "brand_conversation_spread",
    "brand_mentions_backfill",
    "brand_mentions_in_text",
    "brand_misspellings",
    "brand_topic_discovery",
    "brand_trend_series",
    "catalogue_import",
    "catalogue_keyword_selectivity",
    "catalogue_upsert",
    "co_mention_clusters",
    "feed_delay_quantiles_approx",
    "feed_gaps",
    "feed_health_report",
    "frequent_hashtags_approx",
    "keyword_matches_relaxed",
    "keyword_noise_report",
    "language_coverage",
    "mention_deletion_purge",
    "mention_flooding_authors",
    "mention_rematch_after_edits",
    "mention_review_sample",
    "mention_volume_forecast",
    "missing_stop_words",
    "monitor_audit_log",
    "monitored_posts",
    "notifications_backfill",
    "outage_alert_report",
    "post_archive_merge",
    "post_relevance_model",
    "post_stop_word_removal",
    "post_tone_model",
    "product_alerts_own_rules",
    "product_alias_discovery",
    "product_co_mentions",
    "product_keyword_matches",
    "product_keywords",
    "product_match_phrases",
    "product_mention_summary",
    "product_mentions_backfill",
    "product_mentions_longest",
    "product_mentions_normalized",
    "product_reach_approx",
    "product_spikes_trailing",
    "product_trend_series",
    "rule_firing_report",
    "rule_import",
    "share_of_voice",
    "stop_word_audit",
    "threshold_calibration",
    "top_products_hourly",
    "unwatched_rising_products",
    "watched_products",
]
