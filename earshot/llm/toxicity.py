"""Learn the terms, weights and exception phrases of a toxicity lexicon from labelled documents.

Words and stems that are much more frequent in toxic documents become candidate terms. A unigram
or bigram around a hit becomes an exception if it is at least as frequent in clean documents. A
sparse logistic regression then weights the candidates, dropping those that merely co-occur with
toxic terms.

Edge cases: null labels and labels for unknown documents are ignored, and identical texts with the
same label are deduplicated. If either class has no examples, the lexicon is empty and every
document passes.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    explode,
    lit,
    log,
    split,
    transform,
    trim,
)

from earshot.llm.corpus import slice_batches, select_texts
from earshot.llm.lexicon import STEM_WILDCARD, Lexicon, Matcher, fold, hit_weight
from earshot.llm.training import minimise_adam, sample_labelled, sigmoid
from earshot.workspace import eager_checkpoint

_STEM_LENGTHS = range(4, 9)
_MIN_LIFT = 4
_MIN_DOCUMENTS = 2
_MIN_SUFFIXES = 3


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_terms: int = 1_000,
    l1_penalty: float = 0.02,
    l2_penalty: float = 0.02,
) -> Lexicon:
    """Learn a lexicon from `labels`, which has `doc_id` and `label` (1 for toxic, 0 for clean).

    The model is fitted on at most `max_examples` labelled documents per class, and has at most
    `max_terms` terms and `max_terms` exceptions. `l1_penalty` and `l2_penalty` regularise the
    term weights.
    """
    examples = _sample_examples(
        select_texts(documents), labels.select("doc_id", "label"), max_examples
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    if len(class_counts) < 2:
        return Lexicon({})
    terms = _select_candidate_terms(examples, class_counts, max_terms)
    exceptions = _find_exceptions(
        _hits(examples, Matcher(terms)), class_counts, max_terms
    )
    hits = _hits(examples, Matcher(terms, exceptions)).select(
        "label", "terms", "values"
    )
    *weights, bias = (
        _fit(hits.toArrow(), len(terms), l1_penalty, l2_penalty).round(3).tolist()
    )
    term_weights = {term: weight for term, weight in zip(terms, weights) if weight}
    return Lexicon(term_weights, exceptions, bias)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample each class and return the distinct pairs of `label` and normalised `text`."""
    labels = labels.withColumn("label", col("label").cast("int"))
    clean, toxic = (
        sample_labelled(documents, labels.filter(col("label") == label), limit)
        for label in (0, 1)
    )
    sampled = documents.join(broadcast(clean.union(toxic)), "doc_id").select(
        "label", "text"
    )

    def normalise_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.set_column(
                1, "text", pa.array(map(fold, batch["text"].to_pylist()))
            )

    return eager_checkpoint(
        sampled.mapInArrow(normalise_batches, "label int, text string").distinct()
    )


def _select_candidate_terms(
    examples: DataFrame, class_counts: dict[int, int], limit: int
) -> list[str]:
    """Return the words and stems that are most predictive of toxicity.

    A stem must occur with several suffixes; otherwise 'worthless' alone would produce a stem that
    also matches 'worthy'.
    """
    words = examples.select(
        "label", array_distinct(split(trim("text"), " ")).alias("words")
    )
    stems = concat(*map(_extract_stems, _STEM_LENGTHS))
    stats = _compute_entry_stats(
        words, array_distinct(concat("words", stems)), class_counts
    )
    candidates = stats.filter(
        (col("toxic") >= _MIN_DOCUMENTS) & (col("lift") >= _MIN_LIFT)
    )

    toxic_words = words.filter(col("label") == 1).select(explode("words").alias("word"))
    toxic_vocab = toxic_words.distinct().select(array("word").alias("words"))
    suffix_counts = (
        toxic_vocab.select(explode(stems).alias("entry")).groupBy("entry").count()
    )
    excluded_stems = suffix_counts.filter(col("count") < _MIN_SUFFIXES)
    return _top_entries(
        candidates.join(excluded_stems, "entry", "left_anti"),
        col("toxic") * log("lift"),
        limit,
    )


def _extract_stems(length: int) -> Column:
    longer_words = F.filter("words", lambda word: F.length(word) > length)
    return transform(
        longer_words, lambda word: concat(word.substr(1, length), lit(STEM_WILDCARD))
    )


def _find_exceptions(
    hits: DataFrame, class_counts: dict[int, int], limit: int
) -> list[str]:
    """Return the most frequent hit contexts that do not indicate toxicity."""
    stats = _compute_entry_stats(hits, col("contexts"), class_counts)
    benign = stats.filter((col("clean") >= _MIN_DOCUMENTS) & (col("lift") <= 1))
    return _top_entries(benign, col("clean"), limit)


def _compute_entry_stats(
    examples: DataFrame, entries: Column, class_counts: dict[int, int]
) -> DataFrame:
    """Count `toxic` and `clean` documents per `entry`; `lift` is the smoothed rate ratio."""
    grouped = examples.select("label", explode(entries).alias("entry")).groupBy("entry")
    stats = grouped.agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    )
    lift = (
        (col("toxic") + 0.5) / (col("clean") + 0.5) * class_counts[0] / class_counts[1]
    )
    return stats.withColumn("lift", lift)


def _top_entries(stats: DataFrame, score: Column, limit: int) -> list[str]:
    return [row.entry for row in stats.orderBy(score.desc(), "entry").take(limit)]


def _hits(examples: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each example's matched `terms`, their feature `values`, and the hit `contexts`."""

    def extract_features(label: int, text: str) -> tuple:
        hits, contexts = matcher.hits(text), set()
        for _, start, end in hits:
            prev_space = text.rfind(" ", 0, start)
            next_space = text.find(" ", end + 1)
            spans = (
                (start, end),
                (max(prev_space, 0), end),
                (start, max(next_space, end)),
            )
            contexts.update(text[left + 1 : right] for left, right in spans)
        counts = Counter(hit[0] for hit in hits)
        weight = hit_weight(text)
        return (
            label,
            list(counts),
            [count * weight for count in counts.values()],
            sorted(contexts),
        )

    item_types = {"terms": pa.int32(), "values": pa.float32(), "contexts": pa.string()}
    row_type = pa.struct(
        {"label": pa.int32()}
        | {name: pa.list_(item_types[name]) for name in item_types}
    )

    def extract_batch_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows = map(
                extract_features, batch["label"].to_pylist(), batch["text"].to_pylist()
            )
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    schema = "label int, terms array<int>, values array<float>, contexts array<string>"
    return examples.mapInArrow(extract_batch_features, schema)


def _fit(
    hits: pa.Table, term_count: int, l1_penalty: float, l2_penalty: float
) -> np.ndarray:
    """Fit a class-balanced logistic regression. Return non-negative term weights, then the bias."""
    labels = hits["label"].to_numpy()
    row_indices = pc.list_parent_indices(hits["terms"]).to_numpy()
    terms, values = (
        pc.list_flatten(hits[name]).to_numpy() for name in ("terms", "values")
    )
    class_counts = np.bincount(labels)
    sample_weights = (class_counts.min() / class_counts)[labels]

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        logits = bias + np.bincount(row_indices, values * weights[terms], len(labels))
        errors = sample_weights * (sigmoid(logits) - labels)
        weight_grads = np.bincount(terms, values * errors[row_indices], term_count)
        return np.append(weight_grads + l1_penalty + l2_penalty * weights, errors.sum())

    lower_bounds = np.append(np.zeros(term_count), -np.inf)
    return minimise_adam(
        compute_gradient,
        np.zeros(term_count + 1),
        steps=400,
        rate=0.3,
        floor=lower_bounds,
    )
