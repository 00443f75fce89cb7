"""Evaluate alert rules by product scope, validity period and threshold."""

from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    nanvl,
    sequence,
    when,
)

from earshot.functions.clock import bucket_number
from earshot.functions.numbers import magnitude_band
from earshot.operators.changelog import version_history, is_deleted, latest_versions
from earshot.operators.joins import broadcast_if_small
from earshot.operators.trends import BRAND, PRODUCT, BucketSpan
from earshot.workspace import eager_checkpoint

# Type tags for rules and the notifications they raise.
BRAND_RULE = "BrandRule"
PRODUCT_RULE = "ProductRule"
BRAND_NOTIFICATION = "BrandNotification"
PRODUCT_NOTIFICATION = "ProductNotification"

_UNBOUNDED = 2**62


def usable_threshold() -> Column:
    """Return the rule's threshold, or null if it is NaN."""
    return nanvl("threshold", lit(None))


def product_rules(rules: DataFrame) -> DataFrame:
    """Return the rules whose type is exactly 'ProductRule'."""
    return rules.filter(col("rule_type") == PRODUCT_RULE)


def watched_products(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the products referenced by any product rule, regardless of its threshold."""
    return products.join(product_rules(rules), "product_id", "left_semi")


class RuleEvaluator:
    """Prepares rules once and evaluates them against any number of trend series.

    Brand rules apply to the brand. Product rules apply to every product or, with
    `own_product_only`, only to the product they reference.

    Each rule is exploded into every rate band from its threshold upwards. This turns the threshold
    comparison into an equi-join that produces few candidate pairs that do not fire.
    """

    def __init__(self, rules: DataFrame, own_product_only: bool = False):
        rule_type = col("rule_type")
        subject = when(rule_type == BRAND_RULE, BRAND).when(
            rule_type == PRODUCT_RULE, PRODUCT
        )
        bands = sequence(magnitude_band("threshold"), magnitude_band(lit(float("inf"))))
        self._scope = _scope() if own_product_only else lit(0)
        self._has_periods = "since" in rules.columns
        self._listed = broadcast_if_small(
            rules.filter(subject.isNotNull() & usable_threshold().isNotNull())
            .withColumn("subject", subject)
            .withColumns({"scope": self._scope, "band": explode(bands)})
            .withColumnRenamed("product_id", "rule_product_id")
        )

    @classmethod
    def under_edits(
        cls,
        rules: DataFrame,
        edits: DataFrame,
        bucket_seconds: int,
        own_product_only: bool = False,
    ) -> Self:
        """Build an evaluator in which each bucket uses the latest rule versions before its end."""
        valid_from = coalesce(
            bucket_number("edited_at", bucket_seconds), lit(-_UNBOUNDED)
        )
        versions = version_history(rules, edits).withColumn("since", valid_from)
        next_valid_from = lead("since", 1, _UNBOUNDED).over(
            Window.partitionBy("rule_id").orderBy("since")
        )
        periods = (
            latest_versions(versions, "rule_id", "since")
            .withColumn("through", next_valid_from - 1)
            .filter(~is_deleted())
            .select(*rules.columns, "since", "through")
        )
        return cls(eager_checkpoint(periods), own_product_only)

    def firings(self, series: DataFrame, span: BucketSpan | None = None) -> DataFrame:
        """Join each row of `series` to the rules whose threshold its rate meets or exceeds.

        The rule's product is returned as `rule_product_id`. Pass the series' `span` to prune rule
        versions that were not in effect during it before the join.
        """
        banded_rules = self._listed
        should_fire = col("threshold") <= col("rate")
        if self._has_periods:
            valid_from = col("since")
            valid_through = col("through")
            should_fire &= col("bucket").between(valid_from, valid_through)
            if span is not None:
                banded_rules = banded_rules.filter(
                    (valid_from <= span.last) & (valid_through >= span.first)
                )
        banded_series = series.withColumns(
            {"scope": self._scope, "band": magnitude_band("rate")}
        )
        candidates = banded_series.join(banded_rules, ["subject", "scope", "band"])
        return candidates.filter(should_fire).drop("scope", "band", "since", "through")


def firings(
    series: DataFrame, rules: DataFrame, own_product_only: bool = False
) -> DataFrame:
    """Join each row of a trend series to the `rules` it triggers; see `RuleEvaluator`."""
    return RuleEvaluator(rules, own_product_only).firings(series)


def as_notifications(rule_firings: DataFrame) -> DataFrame:
    """Convert firings to the notification table schema."""
    is_brand = col("subject") == BRAND
    notification_type = when(is_brand, BRAND_NOTIFICATION).otherwise(
        PRODUCT_NOTIFICATION
    )
    return rule_firings.select(
        notification_type.alias("notification_type"),
        col("rate").alias("percentage_exceeded"),
        when(is_brand, col("rule_id")).alias("brand_rule_id"),
        when(~is_brand, col("rule_id")).alias("product_rule_id"),
        "moment",
        "product_id",
    )


def _scope() -> Column:
    """Return a join key: `product_id` for product rows and a constant for brand rows."""
    return when(col("subject") == PRODUCT, col("product_id")).otherwise(0)
