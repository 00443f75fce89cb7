"""Count item pairs that co-occur in at least two baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from earshot.operators.joins import fan_out, join_summary
from earshot.workspace import eager_checkpoint

ITEMS_PER_SALT = 256


def count_repeated_pairs(basket_items: DataFrame) -> DataFrame:
    """Return (item_a < item_b, together) where together >= 2, from distinct (basket, item) rows.

    The counts are exact, although most pairs within a basket are never generated:

    * Baskets with identical items are deduplicated and weighted.
    * Each item is excluded from its largest basket (prefix filtering, Chaudhuri et al., 2006). Items
      that share two baskets are still paired in the smaller one, and one lookup adds the excluded
      basket back. A one-off basket with thousands of items therefore generates no pairs.
    * The remaining items of a large basket are salted to spread the self-join across tasks.
    """
    ranked = eager_checkpoint(
        join_summary(basket_items, _distinct_baskets(basket_items), "basket")
    )
    largest_baskets = ranked.groupBy("item").agg(F.max("rank").alias("largest"))
    prefix_items = join_summary(ranked, largest_baskets, "item").filter(
        col("rank") < col("largest")
    )

    a_prefix_ends_first = col("a.largest") <= col("b.largest")
    candidates = (
        _pairs_within_baskets(eager_checkpoint(prefix_items))
        .groupBy(
            col("a.item").alias("item_a"),
            col("b.item").alias("item_b"),
            least("a.largest", "b.largest").alias("rank"),
            when(a_prefix_ends_first, col("b.item"))
            .otherwise(col("a.item"))
            .alias("item"),
        )
        .agg(F.sum("a.weight").alias("met"))
    )
    pair_count = col("met") + coalesce("weight", lit(0))
    return (
        candidates.join(ranked, ["rank", "item"], "left")
        .select("item_a", "item_b", pair_count.alias("together"))
        .filter(col("together") >= 2)
    )


def _distinct_baskets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate baskets of two or more items, adding a `weight` and a `rank` by size.

    An itemset shared by multiple baskets is emitted twice with its weight split, so that its items
    are still paired after prefix filtering excludes one of the two.
    """
    fingerprints = basket_items.groupBy("basket").agg(
        count("*").alias("size"),
        bit_xor(xxhash64("item")).alias("digest_low"),
        bit_xor(xxhash64("item", "item")).alias("digest_high"),
    )
    distinct_itemsets = (
        fingerprints.filter(col("size") > 1)
        .groupBy("size", "digest_low", "digest_high")
        .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
    )
    weights = array_remove(array(col("copies") - 1, lit(1)), 0)
    return distinct_itemsets.select(
        "*", posexplode(weights).alias("part", "weight")
    ).select("basket", "weight", struct("size", "basket", "part").alias("rank"))


def _pairs_within_baskets(prefix_items: DataFrame) -> DataFrame:
    num_salts = ceil(col("rank.size") / ITEMS_PER_SALT)
    salted = prefix_items.withColumn("lane", pmod(xxhash64("item"), num_salts))
    replicated = prefix_items.withColumn(
        "lane", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        fan_out(salted, "rank", "lane")
        .alias("a")
        .join(
            replicated.alias("b"),
            (col("a.rank") == col("b.rank"))
            & (col("a.lane") == col("b.lane"))
            & (col("a.item") < col("b.item")),
        )
    )
