"""Text classification of posts, trained on hand-labelled examples."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    concat_ws,
    element_at,
    lit,
    lower,
    regexp_replace,
    size,
    zip_with,
)

from earshot.functions.text import strip_links, words
from earshot.workspace import eager_checkpoint

_FEATURES = 2**18
_REGULARISATION = 0.001
_ITERATIONS = 20


class PostClassifier:
    """Logistic regression on hashed features of a post's language, unigrams and bigrams.

    `examples` has `text`, `lang` and a `label` from `classes`. With fewer than two distinct labels
    no model is fitted: every post gets the only observed class, or uniform probabilities if there
    is none. Ties go to the class listed first.
    """

    def __init__(self, examples: DataFrame, classes: Sequence):
        self._classes = list(classes)
        seen_labels = {
            row.label for row in examples.select("label").distinct().collect()
        }
        self._learned = [label for label in self._classes if label in seen_labels]
        self._model = self._fit(examples) if len(self._learned) > 1 else None

    def classify(self, posts: DataFrame) -> DataFrame:
        """Add `chances` (probabilities in `classes` order) and `predicted` (the top class)."""
        if self._model is None:
            candidate_labels = self._learned or self._classes
            scored = posts
            probabilities = {
                label: lit(1 / len(candidate_labels)) for label in candidate_labels
            }
        else:
            scored = self._model.transform(_with_terms(posts))
            scored = scored.withColumn("learned", vector_to_array("probability"))
            probabilities = {
                label: col("learned")[i] for i, label in enumerate(self._learned)
            }
        probability_array = array(
            *(probabilities.get(label, lit(0.0)) for label in self._classes)
        )
        best_position = array_position("chances", array_max("chances")).cast("int")
        return scored.select(
            *posts.columns, probability_array.alias("chances")
        ).withColumn("predicted", element_at(lit(self._classes), best_position))

    def _fit(self, examples: DataFrame) -> PipelineModel:
        class_index = array_position(lit(self._learned), col("label")) - 1
        training_data = _with_terms(examples).select(
            "terms", class_index.alias("class_no")
        )
        hashing_tf = HashingTF(
            numFeatures=_FEATURES, binary=True, inputCol="terms", outputCol="features"
        )
        estimator = LogisticRegression(
            labelCol="class_no",
            regParam=_REGULARISATION,
            maxIter=_ITERATIONS,
            standardization=False,
        )
        return Pipeline(stages=[hashing_tf, estimator]).fit(
            eager_checkpoint(training_data)
        )


def _with_terms(posts: DataFrame) -> DataFrame:
    """Add `terms`: the language tag, unigrams and bigrams of each post.

    Links are stripped and numbers replaced with 0, since neither tends to repeat across posts.
    """
    normalised = regexp_replace(strip_links(lower("text")), "[0-9]+", "0")
    prefix_tokens = array(lit("<start>"), concat(lit("lang:"), "lang"))
    bigrams = zip_with(
        "words",
        F.slice("words", 2, size("words")),
        lambda word, next_word: concat_ws(" ", word, next_word),
    )
    tokenized = posts.withColumn("words", concat(prefix_tokens, words(normalised)))
    return tokenized.withColumn("terms", concat("words", bigrams))
