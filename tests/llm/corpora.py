"""Small test corpora. All texts are synthetic, including the malformed and offensive ones."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "block",
    "score",
    "kept",
    "key",
    "suspect_id",
    "fingerprint",
    "component_id",
    "n_words",
    "n_removed",
    "spans",
    "ids",
    "length",
    "label",
    "first",
    "other_0",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\t\x0b\x0c\r",
    "word",
    " ",
    "!!! ???",
    "\x00",
    "日本語 😀",
)


def make_corpus(spark, records, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs and repartition it."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(records)).repartition(partitions)


def with_clashing_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        "*", *(lit(name).alias(name) for name in CLASHING_COLUMN_NAMES)
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ren tu sha po vel"
) -> str:
    """Generate sentences of synthetic words, including a few short, high-frequency ones."""
    syllable_pool = syllables.split()
    words = []
    for position in range(1, num_words + 1):
        word = "".join(rng.choices(syllable_pool, k=rng.choice([1, 2, 3, 3, 4])))
        words.append(
            word + "." * (position % 11 == 0) + ("\n" if position % 44 == 0 else " ")
        )
    return "".join(words).rstrip()
