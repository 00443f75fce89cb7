"""Test quality filtering on synthetic data: bad texts are clean ones with one of four corruptions."""

import random
from collections import Counter

import numpy as np
import pytest

from earshot.llm.quality_classifier import (
    QualityModel,
    _non_negative_risk_gradients,
    score_quality,
)
from earshot.llm.quality_rules import RULES, LabelModel, Rule, evaluate_quality
from earshot.llm.signals import SIGNALS, compute_text_signals
from earshot.llm.training import sigmoid
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, make_df, collect_as_dict, rows

CORRUPTIONS = (
    lambda words: [word + "%%%" for word in words],
    lambda words: [word.upper() + "!!" for word in words],
    lambda words: [word + " |" for word in words if len(word) > 3],
    lambda words: [word for word in words[:3] for _ in range(40)],
)


def generate_mixed_corpus(
    seed: int, count: int, bad_share: float
) -> tuple[list[str], list[bool]]:
    rng = random.Random(seed)
    labels = [rng.random() > bad_share for _ in range(count)]

    def make_text(is_good: bool) -> str:
        clean_text = generate_text(rng, rng.randint(80, 200))
        return (
            clean_text
            if is_good
            else " ".join(rng.choice(CORRUPTIONS)(clean_text.split()))
        )

    return list(map(make_text, labels)), labels


def compute_base_counts(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_and_checks_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a", "b", "é😀", "<#", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 400))) for _ in range(200)]
    distinct_words = [f"w{i}" for i in range(50)]
    texts += [
        " ".join(distinct_words[:49]),
        " ".join(distinct_words),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
    ]
    texts += [
        " ".join(distinct_words[:n_distinct] + ["x"] * 25)
        for n_distinct in (24, 25, 26)
    ]
    records = [*enumerate(texts), (None, "a"), (0, texts[0])]
    verdicts = evaluate_quality(with_clashing_columns(make_corpus(spark, records)))
    expected = [(doc_id, *compute_base_counts(text)) for doc_id, text in records]
    assert rows(verdicts, "doc_id", *list(SIGNALS)[:5], "base_failed") == to_multiset(
        *((*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected)
    )
    assert (
        verdicts.filter("base_failed and kept or posterior not between 0 and 1").count()
        == 0
    )


def test_remaining_signals_match_hand_computed_values(spark):
    signals = compute_text_signals(
        make_corpus(spark, [(1, "The cat cat.\n \nBUY!! (it) of of of 42?")])
    ).first()
    assert {name: signals[name] for name in list(SIGNALS)[5:]} == {
        "n_lines": 2,
        "n_letters": 20,
        "n_capitals": 4,
        "n_digits": 2,
        "n_stops": 2,
        "n_exclamations": 2,
        "n_distinct_words": 7,
        "n_top_word": 3,
        "n_echoes": 2,
        "n_plain_words": 7,
        "n_short_words": 4,
        "n_shouted_words": 1,
    }


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = {"sharp": 0.97, "fair": 0.85, "weak": 0.7, "decent": 0.8, "blind": 0.5}
    abstention = 1

    def sample_votes(is_good: bool) -> list[int]:
        votes = (
            2 * (is_good != (rng.random() < accuracy))
            for accuracy in accuracies.values()
        )
        return [vote if rng.random() < 0.8 else abstention for vote in votes]

    schema = ", ".join(f"{name} int" for name in ["n_words", *accuracies])
    signals = make_df(
        spark, schema, [(99, *sample_votes(rng.random() < 0.7)) for _ in range(30_000)]
    )
    model = LabelModel.fit(
        signals, [Rule(name, name, (0, 0), (0, 1)) for name in accuracies]
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)


def test_rejects_low_quality_texts_but_tolerates_one_negative_vote(spark):
    texts, labels = generate_mixed_corpus(3, 400, bad_share=0.2)
    dup_line_texts = [
        generate_text(random.Random(seed), 100).replace("\n", "\nso\n")
        for seed in range(40)
    ]
    dup_line_texts = [f"so\n{text}\nso" for text in dup_line_texts]
    verdicts = evaluate_quality(make_corpus(spark, enumerate(texts + dup_line_texts)))
    assert verdicts.filter("n_dup_lines > 0.3 * n_lines").count() == 40
    assert collect_as_dict(verdicts, "doc_id", "kept") == dict(
        enumerate(labels + [True] * 40)
    )


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        evaluate_quality(make_corpus(spark, []), RULES * 2)


@pytest.mark.parametrize("bad_share", [0.0, 0.15, 0.6])
def test_classifier_learns_prior_and_quality_from_positive_labels_only(
    spark, bad_share
):
    texts, labels = generate_mixed_corpus(4, 1_200, bad_share)
    positive_ids = [(doc_id,) for doc_id in range(0, len(texts), 3) if labels[doc_id]]
    signals = compute_text_signals(make_corpus(spark, enumerate(texts))).cache()
    model = QualityModel.fit(
        signals, make_df(spark, "doc_id bigint", positive_ids), rows_per_shard=600
    )
    scores = collect_as_dict(
        signals.withColumn("score", model.score()), "doc_id", "score"
    )
    signals.unpersist()
    assert model.class_prior == pytest.approx(1 - bad_share, abs=0.06)
    assert (
        np.mean([(scores[doc_id] >= 0.3) == labels[doc_id] for doc_id in scores])
        >= 0.98
    )


@pytest.mark.parametrize("prior", [0.3, 0.99])
def test_non_negative_risk_gradients_match_finite_differences(prior):
    def compute_risk(logits: np.ndarray) -> float:
        positive, unlabelled = np.split(sigmoid(logits), 2)
        return prior * (1 - positive).mean() + max(
            0, unlabelled.mean() - prior * positive.mean()
        )

    logits = np.array([2.0, 1.0, 0.5, 1.5, -1.0, 0.0])
    expected = [
        (compute_risk(logits + step) - compute_risk(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    gradients = np.concatenate(
        _non_negative_risk_gradients(prior, *np.split(sigmoid(logits), 2))
    )
    assert gradients == pytest.approx(expected, abs=1e-6)


def test_classifier_scores_edge_case_rows(spark):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (4, "word"),
        (99, "la " * 200_000),
    ]
    documents = with_clashing_columns(make_corpus(spark, records))
    positive_ids = make_df(spark, "doc_id bigint", [(None,), (0,), (4,), (4,), (77,)])
    scored = score_quality(documents, positive_ids).filter("score between 0 and 1")
    assert rows(scored, "doc_id") == to_multiset(*(doc_id for doc_id, _ in records))
    assert rows(score_quality(documents, positive_ids.limit(0)), "score") == {
        (0.5,): len(records)
    }


def test_empty_table(spark):
    empty_corpus = make_corpus(spark, [])
    assert (
        evaluate_quality(empty_corpus).count()
        == score_quality(empty_corpus, empty_corpus).count()
        == 0
    )
