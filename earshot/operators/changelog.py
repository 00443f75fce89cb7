"""Apply a changelog of upserts and deletes to a keyed table.

Each edit contains the full new row plus `edited_at`, `edit_id` and `op`. The latest edit per key
wins, even if edits arrive out of order or are duplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when


def is_deleted() -> Column:
    """Return whether a row version is a delete; false for rows that were never edited."""
    return col("op").eqNullSafe("delete")


def null_if_deleted(column: str) -> Column:
    """Return the value of `column`, or null if the row version is a delete."""
    return when(~is_deleted(), col(column)).alias(column)


def version_history(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Union `base` with `edits`. Base rows have null edit columns, so they sort as oldest."""
    return base.unionByName(edits, allowMissingColumns=True)


def latest_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """Return the latest version per key, which may be a delete."""
    payload = struct(*(name for name in versions.columns if name not in keys))
    latest = max_by(payload, struct("edited_at", "edit_id")).alias("newest")
    return versions.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def apply_edits(base: DataFrame, edits: DataFrame, key: str) -> DataFrame:
    """Return the snapshot of `base` after applying all `edits`."""
    return (
        latest_versions(version_history(base, edits), key)
        .filter(~is_deleted())
        .select(*base.columns)
    )
