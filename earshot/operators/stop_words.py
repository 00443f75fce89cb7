"""Remove stop words from token arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from earshot.functions.text import exclude_tokens
from earshot.operators.joins import join_summary
from earshot.operators.posts import MONITORED_LANGUAGES, filter_monitored

ANY_LANGUAGE = "any"


class StopWords:
    """English and Spanish stop words from a (lang, word) lexicon, used without normalisation.

    Lexicons with at most `inline_limit` entries are inlined into the query to avoid a join.
    """

    def __init__(self, lexicon: DataFrame, inline_limit: int = 5_000):
        self._lexicon = filter_monitored(lexicon)
        entries = self._lexicon.take(inline_limit + 1)
        self._entries = entries if len(entries) <= inline_limit else None

    def remove(
        self, df: DataFrame, tokens_column: str, language: Column | str = ANY_LANGUAGE
    ) -> DataFrame:
        """Remove stop words from the array in `tokens_column`, preserving order and duplicates.

        `language` selects the stop list, globally or per row: 'en', 'es', or 'any' for both.
        """
        language = lit(language)
        if self._entries is None:
            return self._remove_by_join(df, tokens_column, language)
        filtered_tokens = col(tokens_column)
        for lang_code in (*MONITORED_LANGUAGES, ANY_LANGUAGE):
            stop_words = {
                entry.word
                for entry in self._entries
                if lang_code in (entry.lang, ANY_LANGUAGE)
            }
            filtered_tokens = when(
                language.isin(lang_code), exclude_tokens(tokens_column, stop_words)
            ).otherwise(filtered_tokens)
        return df.withColumn(tokens_column, filtered_tokens)

    def _remove_by_join(
        self, df: DataFrame, tokens_column: str, language: Column
    ) -> DataFrame:
        stop_lists = self._lexicon.select(
            explode(array("lang", lit(ANY_LANGUAGE))).alias("list"), "word"
        )
        keyed = df.withColumn("list", language)
        keyed = keyed.withColumn(
            "digest", sha2(to_json(struct("list", tokens_column)), 256)
        )
        matched_stop_words = (
            keyed.select("digest", "list", explode(tokens_column).alias("word"))
            .join(stop_lists, ["list", "word"], "left_semi")
            .groupBy("digest")
            .agg(collect_set("word").alias("found"))
        )
        filtered_tokens = F.filter(
            tokens_column, lambda word: ~array_contains("found", word).eqNullSafe(True)
        )
        joined = join_summary(keyed, matched_stop_words, "digest", "left")
        return joined.withColumn(tokens_column, filtered_tokens).select(df.columns)
