"""Jobs that run each operator on a data directory with production settings.

The directory contains the Parquet tables `documents`, `labels` and `pages`. Jobs output decisions
and digests instead of texts and token ids, so that runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    trim,
)

from earshot.llm import bpe
from earshot.llm.corpus import normalize_whitespace
from earshot.llm.exact_dedup import ExactDedup
from earshot.llm.language_id import LanguageFilters
from earshot.llm.lexicon import Lexicon
from earshot.llm.packing import Packer
from earshot.llm.quality_classifier import score_quality
from earshot.llm.quality_rules import evaluate_quality
from earshot.llm.simhash import SimHashDedup
from earshot.llm.substring_dedup import SubstringDedup
from earshot.llm.toxicity import learn_lexicon
from earshot.llm.url_filter import ALLOW, BLOCK, UrlFilter, UrlRule
from earshot.llm.vocabulary import Vocabulary
from earshot.operators.joins import join_summary, repartition_small_scan

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{sf_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return repartition_small_scan(read_table(spark, sf_dir, "documents"))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production tokenizer from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word spans that occur in an earlier document, and hash the remaining text."""
    deduplicated = SubstringDedup().cuts(read_table(spark, sf_dir, "documents"))
    digest = sha2(trim(normalize_whitespace(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size of each document's duplicate group and the id to keep."""
    return ExactDedup().groups(read_documents(spark, sf_dir))


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text, and hash both the token ids and the decoded text."""
    results = bpe.encode_and_decode(
        read_documents(spark, sf_dir), load_vocabulary(tokenizer_dir)
    )
    return results.select(
        "doc_id",
        (octet_length("ids") / bpe.ID_BYTES).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def sequence_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's placement."""
    return packing_plan(read_documents(spark, sf_dir), load_vocabulary(tokenizer_dir))


def packing_plan(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the placement of each document piece, with a checksum instead of its token ids."""
    packer = Packer()
    pieces = packer.pieces(documents, vocabulary, END_OF_DOCUMENT_ID)
    return packer.place(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its transitive near-duplicate group."""
    groups = SimHashDedup().groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    documents = read_documents(spark, sf_dir)
    held_out = _in_fold(1, folds=3)
    predictions = LanguageFilters.learn(documents.filter(~held_out)).identify(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to host reputation.

    The trailing number in a page's URL path is its `doc_id`. `is_bad` is true if that document is
    labelled toxic or low quality, and null if it is unlabelled.
    """
    is_bad = F.max((col("toxic") == 1) | (col("quality") == 0))
    labels = (
        read_table(spark, sf_dir, "labels")
        .groupBy("doc_id")
        .agg(is_bad.alias("is_bad"))
    )
    url_doc_id = regexp_extract(
        "url", r"\A[^?#]*[^/?#]/([0-9]++)(/|\.html)?([?#]|\z)", 1
    )
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", url_doc_id.try_cast("bigint").alias("doc_id")
    )
    return UrlFilter(URL_RULES).judge(join_summary(pages, labels, "doc_id", "left"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a lexicon on 80% of the labels and score every document for toxicity."""
    score = toxicity_lexicon(spark, sf_dir).score(col("text")).alias("score")
    return _predict_labels(
        read_documents(spark, sf_dir).select("doc_id", score), TOXICITY_THRESHOLD
    )


def toxicity_lexicon(spark: SparkSession, sf_dir: str) -> Lexicon:
    """Train a toxicity lexicon on the directory's documents and training labels."""
    return learn_lexicon(
        read_documents(spark, sf_dir), _read_training_labels(spark, sf_dir, "toxic")
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, using only the positive labels in the 80% training split."""
    positives = _read_training_labels(spark, sf_dir, "quality").filter(
        col("label") == 1
    )
    return _predict_labels(
        score_quality(read_documents(spark, sf_dir), positives), QUALITY_THRESHOLD
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents to keep or drop using the base checks and a weighted vote of quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(read_documents(spark, sf_dir))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "posterior")


def _in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _is_held_out() -> Column:
    return _in_fold(0, folds=5)


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def _predict_labels(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        language_id,
        quality_scores,
        quality_verdicts,
        url_verdicts,
        exact_dedup,
        simhash_groups,
        substring_dedup,
        bpe_round_trip,
        sequence_packing,
    )
}
