"""Discover the aliases that people use for catalogue products.

Candidates are generated from words that appear in posts but not in the catalogue. They are then
matched against the posts as if they were product names, which gives an exact post count for each
proposed alias.

* 'hashtag': the name's words concatenated, as in #velmoraoatmilk.
* 'unaccented': the name with accents and extra whitespace removed.
* 'misspelling': the name with a typo in one word.
* 'nickname': a word that shares a prefix with a word of the name and occurs in name-like contexts.

Each candidate has a *plausibility* score from 0 to 1, based on its overlap with the name and, for
a single word, its context. Candidates are not restricted by word length or product popularity.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    inline,
    least,
    left,
    levenshtein,
    lit,
    log,
    lower,
    max_by,
    min_by,
    overlay,
    posexplode,
    posexplode_outer,
    sequence,
    split,
    struct,
    transform,
    when,
)

from earshot.functions.boundaries import split_on_word_boundaries
from earshot.functions.text import fold, phrase_of, strip_handles, strip_links, words
from earshot.operators.joins import join_sparse, join_summary
from earshot.operators.names import NameMatcher
from earshot.operators.posts import filter_matchable
from earshot.workspace import eager_checkpoint

_START_OF_TEXT = "_"
_MIN_PLAUSIBILITY = 0.55
# A word's context score reaches 1 when its preceding words are followed by a name at this rate.
_FULL_NAME_CUE = 0.15
# Each additional shared prefix letter multiplies a product's odds for a nickname by this factor.
_ODDS_PER_LETTER = 8.0


def discover_aliases(
    posts: DataFrame, products: DataFrame, lexicon: DataFrame, min_authors: int
) -> DataFrame:
    """Return one row per `alias` used by at least `min_authors` authors, with its product.

    An ambiguous alias resolves to the most mentioned product. `confidence` is that product's share
    of the competing products' mentions, times the alias's plausibility, times a support factor
    that approaches 1 as the author count grows.
    """
    posts = filter_matchable(posts, multiline=True)
    catalogue = eager_checkpoint(_with_popularity(products, posts))
    bigrams = eager_checkpoint(_count_bigrams(posts))
    unknown_words = eager_checkpoint(
        _find_unknown_words(bigrams, catalogue, lexicon, min_uses=min_authors)
    )
    # The split alternates separators and words, so words are at the odd positions.
    name_words = (
        catalogue.withColumn("pieces", split_on_word_boundaries("phrase"))
        .select("*", posexplode("pieces").alias("at", "word"))
        .filter(col("at") % 2 == 1)
    )
    candidates_by_kind = {
        "hashtag": _find_hashtags(catalogue, unknown_words),
        "unaccented": catalogue.withColumn("alias", fold("name")),
        "misspelling": _find_misspellings(name_words, unknown_words, bigrams),
        "nickname": _find_nicknames(name_words, unknown_words),
    }
    candidates = eager_checkpoint(
        _best_product_per_alias(candidates_by_kind, catalogue)
    )

    alias_names = candidates.select("alias", col("alias").alias("name"))
    matches = NameMatcher(alias_names, multiline=True).most_specific_matches(
        posts, key="alias"
    )
    usage = matches.groupBy("alias").agg(
        count_distinct("post_id").alias("post_count"),
        count_distinct("user_id").alias("authors"),
    )
    support = col("authors") / (col("authors") + 1)
    confidence = (col("confidence") * support).alias("confidence")
    return candidates.join(usage.filter(col("authors") >= min_authors), "alias").select(
        "product_id", "name", "alias", "kind", "post_count", "authors", confidence
    )


def _with_popularity(products: DataFrame, posts: DataFrame) -> DataFrame:
    """Deduplicate products by phrase and count the posts that mention each catalogue name."""
    catalogue = eager_checkpoint(
        products.filter(col("name").isNotNull())
        .groupBy(phrase_of("name").alias("phrase"))
        .agg(
            F.min("product_id").alias("product_id"),
            min_by("name", "product_id").alias("name"),
        )
    )
    matches = NameMatcher(catalogue.drop("phrase"), multiline=True).matches(posts)
    mentions = matches.groupBy("product_id").agg(count("*").alias("mentions"))
    return catalogue.join(mentions, "product_id", "left").fillna(0, ["mentions"])


def _find_unknown_words(
    bigrams: DataFrame, catalogue: DataFrame, lexicon: DataFrame, min_uses: int
) -> DataFrame:
    """Return post words as `used`, excluding product name words, stop words and likely usernames."""
    name_words = words(concat_ws(" ", "phrase", lower("name")))
    known_words = catalogue.select(explode(name_words).alias("word")).union(
        lexicon.select("word")
    )
    return (
        _compute_word_stats(bigrams, catalogue)
        .filter((col("uses") >= min_uses) & ~col("word").contains("_"))
        .join(known_words.distinct(), "word", "left_anti")
        .withColumnRenamed("word", "used")
    )


def _count_bigrams(posts: DataFrame) -> DataFrame:
    """Count the occurrences of each (`before`, `word`) bigram as `uses`."""
    text = concat_ws(
        " ", lit(_START_OF_TEXT), strip_handles(strip_links(lower("text")))
    )
    return (
        posts.select(words(text).alias("words"))
        .select("words", posexplode_outer("words").alias("at", "word"))
        .filter(col("at") > 0)
        .groupBy(get("words", col("at") - 1).alias("before"), "word")
        .agg(count("*").alias("uses"))
    )


def _compute_word_stats(bigrams: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each word's `uses` and `name_cue`, how often a name follows its preceding words."""
    name_start_rate = least(F.sum("mentions") / F.sum("uses"), lit(1.0))
    first_words = (
        catalogue.select(get(words("phrase"), 0).alias("word"), "mentions")
        .unionByName(bigrams, allowMissingColumns=True)
        .groupBy("word")
        .agg(name_start_rate.alias("opens_name"), F.sum("mentions").alias("mentions"))
        .filter(col("mentions") > 0)
    )
    name_follow_rate = F.sum(col("uses") * coalesce("opens_name", lit(0))) / F.sum(
        "uses"
    )
    cues = (
        join_summary(bigrams, first_words, "word", "left")
        .groupBy("before")
        .agg(name_follow_rate.alias("cue"))
    )
    name_cue = F.sum(col("uses") * col("cue")) / F.sum("uses")
    return (
        join_summary(bigrams, cues, "before")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), name_cue.alias("name_cue"))
    )


def _find_hashtags(catalogue: DataFrame, unknown_words: DataFrame) -> DataFrame:
    candidates = catalogue.withColumn("alias", concat_ws("", words("phrase")))
    return candidates.join(unknown_words, col("alias") == col("used"), "left_semi")


def _find_misspellings(
    name_words: DataFrame, unknown_words: DataFrame, bigrams: DataFrame
) -> DataFrame:
    """Generate misspelled names from typos seen with the same adjacent word as in the name."""
    typos = eager_checkpoint(
        _find_typo_pairs(name_words.select("word").distinct(), unknown_words)
    )
    bigram_contexts = array(
        struct(col("word").alias("used"), concat("before", lit("<")).alias("context")),
        struct(col("before").alias("used"), concat(lit(">"), "word").alias("context")),
    )
    observed_contexts = join_sparse(
        bigrams.select(inline(bigram_contexts)), typos, ["used"]
    )
    typo_contexts = observed_contexts.unionByName(typos.withColumn("context", lit("")))

    position = col("at")
    prev_word = get("pieces", position - 2)
    next_word = get("pieces", position + 2)
    context = coalesce(
        concat(prev_word, lit("<")), concat(lit(">"), next_word), lit("")
    )
    misspelled_tokens = transform(
        "pieces",
        lambda token, index: when(index == position, col("used")).otherwise(token),
    )
    # A close match to a single-word name is usually an unrelated word, so weight it by context.
    context_score = when(col("context") == "", _name_context_score()).otherwise(1)
    # `pieces` is several times larger than `phrase`, so drop it and recompute it after the join.
    name_contexts = name_words.withColumn("context", context).drop("pieces")
    return (
        join_sparse(name_contexts, typo_contexts, ["word", "context"])
        .withColumn("pieces", split_on_word_boundaries("phrase"))
        .withColumn("alias", concat_ws("", misspelled_tokens))
        .withColumn("plausibility", (1 - 1 / F.length("phrase")) * context_score)
    )


def _find_typo_pairs(name_words: DataFrame, unknown_words: DataFrame) -> DataFrame:
    """Find words one typo apart by joining on variants with at most one character deleted."""
    name_variants = _with_deletion_variants(
        name_words, "word", unknown_words.select(F.length("used"))
    )
    unknown_variants = _with_deletion_variants(
        unknown_words, "used", name_words.select(F.length("word"))
    )
    typos = name_variants.join(unknown_variants, "form").filter(
        _is_typo(col("word"), col("used"))
    )
    return typos.select("word", "used", "name_cue").distinct()


def _with_deletion_variants(
    df: DataFrame, word_col: str, other_lengths: DataFrame
) -> DataFrame:
    """Explode each word into itself and its single-character deletions, as `form`.

    Words whose length is not within 1 of any of `other_lengths` cannot match and are skipped.
    """
    length = col("length")
    lengths = other_lengths.toDF("length").distinct()
    allowed_lengths = lengths.select(explode(sequence(length - 1, length + 1)))
    deletion_position = explode(sequence(lit(1), F.length(word_col) + 1))
    return (
        df.join(
            allowed_lengths.toDF("length"), F.length(word_col) == length, "left_semi"
        )
        .withColumn("dropped", deletion_position)
        .select(
            *df.columns, overlay(word_col, lit(""), col("dropped"), 1).alias("form")
        )
    )


def _is_typo(correct: Column, observed: Column) -> Column:
    is_anagram = array_sort(split(correct, "")) == array_sort(split(observed, ""))
    return (levenshtein(correct, observed) == 1) | is_anagram


def _find_nicknames(name_words: DataFrame, unknown_words: DataFrame) -> DataFrame:
    """Find nickname candidates by joining unknown words to name words on a shared prefix.

    Many names share a prefix, so each prefix is reduced to its most mentioned product first.
    """
    unknown_words = unknown_words.filter(_name_context_score() >= _MIN_PLAUSIBILITY)
    name_words = name_words.select("word", "product_id", "name", "mentions").distinct()
    top_products = (
        _with_stems(
            name_words, "word", unknown_words.agg(F.max(F.length("used"))).scalar()
        )
        .groupBy("stem")
        .agg(
            _most_mentioned("word").alias("owner"),
            F.sum(col("mentions") + 1).alias("contest"),
        )
    )
    overlap = 2 * F.length("stem") / (F.length("used") + F.length("word"))
    log_odds = log(_ODDS_PER_LETTER, col("mentions") + 1) + F.length("stem")
    candidate = struct("product_id", "name", "mentions", "contest", "plausibility")
    return (
        _with_stems(
            unknown_words, "used", name_words.agg(F.max(F.length("word"))).scalar()
        )
        .join(
            top_products.select("stem", "owner.*", "contest").hint("rebalance"), "stem"
        )
        .withColumn("plausibility", overlap * _name_context_score())
        .filter(col("plausibility") >= _MIN_PLAUSIBILITY)
        .groupBy(col("used").alias("alias"))
        .agg(max_by(candidate, struct(log_odds, "stem")).alias("guess"))
        .select("alias", "guess.*")
    )


def _with_stems(df: DataFrame, word_col: str, max_length: Column) -> DataFrame:
    """Explode `word_col` into its prefixes of up to `max_length` characters, as `stem`."""
    lengths = explode(sequence(lit(1), least(F.length(word_col), max_length)))
    return df.withColumn("stem", lengths).withColumn("stem", left(word_col, "stem"))


def _name_context_score() -> Column:
    return least(col("name_cue") / _FULL_NAME_CUE, lit(1.0))


def _best_product_per_alias(
    candidates_by_kind: dict[str, DataFrame], catalogue: DataFrame
) -> DataFrame:
    """Select one product per alias, preferring the kind listed first, then the most mentions.

    Aliases that are already catalogue names are excluded.
    """
    ranked = [
        df.withColumn("rank", lit(rank))
        for rank, df in enumerate(candidates_by_kind.values())
    ]
    candidates = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ranked)
    total_mentions = F.sum(coalesce("contest", col("mentions") + 1))
    mention_share = (col("best.owner.mentions") + 1) / col("best.contest")
    return (
        candidates.fillna({"plausibility": 1.0})
        .filter(col("plausibility") >= _MIN_PLAUSIBILITY)
        .join(catalogue.select(col("phrase").alias("alias")), "alias", "left_anti")
        .groupBy("alias", "rank")
        .agg(
            _most_mentioned("plausibility").alias("owner"),
            total_mentions.alias("contest"),
        )
        .groupBy("alias")
        .agg(F.min(struct("rank", "owner", "contest")).alias("best"))
        .select(
            "alias",
            "best.owner.product_id",
            "best.owner.name",
            lit(list(candidates_by_kind))[col("best.rank")].alias("kind"),
            (mention_share * col("best.owner.plausibility")).alias("confidence"),
        )
    )


def _most_mentioned(extra_col: str) -> Column:
    product = struct("product_id", "name", "mentions", extra_col)
    return max_by(product, struct("mentions", bitwise_not("product_id")))
