"""Versioned stores for the product catalogue and alert rules, updated from their changelogs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from earshot.operators.changelog import version_history, is_deleted, latest_versions
from earshot.operators.joins import broadcast_if_small
from earshot.sinks.tables import PartitionedTable
from earshot.sources import schemas
from earshot.sources.tables import Tables

SETTLED, RECENT = "settled", "recent"


class VersionedStore:
    """A keyed merge-on-read table that tolerates late, duplicate and out-of-order edits.

    The base layer (`SETTLED`) holds one version per key, including tombstones that prevent older
    edits from restoring deleted keys. Edits are appended to the delta layer (`RECENT`), so a load
    writes only its own rows and lagging readers can still find the versions they need.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        self.path = path
        self._key = key
        self._versions = PartitionedTable(
            spark, path, f"{schema}, layer STRING", "layer"
        )

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialize the store from an unedited snapshot, unless the store already exists."""
        if not self._versions.exists():
            self._append(SETTLED, version_history(snapshot, self._versions.empty()))

    def apply(self, edits: DataFrame) -> None:
        """Apply upserts and deletes, skipping duplicates and edits superseded in the base layer."""
        sort_key = struct("edited_at", "edit_id")
        settled = self.layer(SETTLED).filter(col("edit_id").isNotNull())
        self._append(
            RECENT,
            edits.distinct()
            .join(self.layer(RECENT), "edit_id", "left_anti")
            .join(
                settled.select(self._key, sort_key.alias("settled")), self._key, "left"
            )
            .filter(col("settled").isNull() | (sort_key > col("settled"))),
        )

    def compact(self, cutoff: datetime) -> None:
        """Merge edits before `cutoff` into the base layer. No reader may lag behind `cutoff`."""
        is_old = col("edited_at") < cutoff
        versions = self.layer(SETTLED).union(self.layer(RECENT).filter(is_old))
        self._replace(SETTLED, latest_versions(versions, self._key))
        self._replace(RECENT, self.layer(RECENT).filter(~is_old).hint("rebalance"))

    def layer(self, name: str) -> DataFrame:
        """Read the versions in the `SETTLED` or `RECENT` layer."""
        return self._versions.read().filter(col("layer") == name).drop("layer")

    def current(self) -> DataFrame:
        """Return the latest version of each non-deleted key. Only edited keys are shuffled."""
        settled = self.layer(SETTLED)
        recent = self.layer(RECENT)
        edited_keys = broadcast_if_small(recent.select(self._key))
        candidates = recent.unionByName(
            settled.join(edited_keys, self._key, "left_semi")
        )
        unchanged = settled.join(edited_keys, self._key, "left_anti")
        return unchanged.unionByName(latest_versions(candidates, self._key)).filter(
            ~is_deleted()
        )

    def _append(self, layer: str, versions: DataFrame) -> None:
        self._versions.append(versions.withColumn("layer", lit(layer)))

    def _replace(self, layer: str, versions: DataFrame) -> None:
        self._versions.replace_partitions(
            [layer], versions.withColumn("layer", lit(layer))
        )


class StoredTables(Tables):
    """Input tables whose products, rules and edits are read from the stores in `store_dir`."""

    def __init__(self, spark: SparkSession, folder: str, store_dir: str):
        super().__init__(spark, folder)
        self.catalogue = open_catalogue_store(spark, f"{store_dir}/catalogue")
        self.rules = VersionedStore(
            spark, f"{store_dir}/rules", schemas.RULE_EDITS, "rule_id"
        )
        self._layers = {
            "products": (self.catalogue, SETTLED),
            "product_edits": (self.catalogue, RECENT),
            "alert_rules": (self.rules, SETTLED),
            "rule_edits": (self.rules, RECENT),
        }

    def start_from(self, source: Tables) -> None:
        """Initialize each missing store from the corresponding unedited table in `source`."""
        for name, store in (("products", self.catalogue), ("alert_rules", self.rules)):
            if source.has(name):
                store.start_from(source.read(name))

    def read(self, name: str) -> DataFrame:
        if name not in self._layers:
            return super().read(name)
        store, layer = self._layers[name]
        versions = store.layer(layer).filter(~is_deleted() | (layer == RECENT))
        return versions.select(schemas.get_column_names(name))

    def path_of(self, name: str) -> str:
        if name not in self._layers:
            return super().path_of(name)
        store, layer = self._layers[name]
        return f"{store.path}/layer={layer}"


def open_catalogue_store(spark: SparkSession, path: str) -> VersionedStore:
    """Open the product catalogue store at `path`."""
    return VersionedStore(spark, path, schemas.PRODUCT_EDITS, "product_id")
