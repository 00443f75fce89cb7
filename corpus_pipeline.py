"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that processes the full output of the previous
stage. All stages except the last preserve their input columns. See each operator's module for how
it handles nulls, ties, duplicate rows and very long texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from earshot.llm import jobs
from earshot.llm.exact_dedup import ExactDedup
from earshot.llm.simhash import SimHashDedup
from earshot.llm.substring_dedup import SubstringDedup
from earshot.operators.joins import repartition_small_scan
from earshot.workspace import output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on `sf_dir`'s labels. Empty texts are kept."""
    return jobs.toxicity_lexicon(spark, sf_dir).clean(
        repartition_small_scan(docs), jobs.TOXICITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the smallest id. Null and empty texts compare equal."""
    return ExactDedup().deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group, plus any with a null id."""
    return SimHashDedup().deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, and drop documents that lose all words."""
    deduped_df = SubstringDedup().deduplicate(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. An empty text counts as one token."""
    return jobs.packing_plan(docs, jobs.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet and read back. It goes to a new subdirectory of
    `output_dir` named after the stage, or to the cluster's shared directory by default. Empty
    input produces an empty result.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = output_path(spark, output_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
