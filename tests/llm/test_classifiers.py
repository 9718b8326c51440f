"""Test the quality and toxicity classifiers on held-out documents."""

from random import Random

import numpy as np
import pytest

from ratebook.llm.label_model import fit_label_model
from ratebook.llm.quality import score_quality, train_quality
from ratebook.llm.sampling import SampleLimit, sample_texts
from ratebook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    make_df,
    generate_words,
)
from tests.support.compare import assert_same_rows

# Made-up words that stand in for insults.
INSULTS = "grob snarl blech zonk murk dreck".split()


def generate_junk_text(rng, kind):
    """Generate one of four kinds of low-quality text."""
    words = generate_words(rng, rng.randint(60, 200))
    if kind == 0:
        return " ".join(word + rng.choice("#$%") * 3 for word in words)
    if kind == 1:
        return " | ".join(word for word in words if len(word) > 3)
    return (
        f"{prose(rng, 10)}\n" * 12 if kind == 2 else f"{words[0].upper()} " * len(words)
    )


def insulting(rng, n_words):
    words = prose(rng, n_words).split()
    for _ in range(3 + n_words // 70):
        words.insert(rng.randrange(n_words), rng.choice(INSULTS))
    return " ".join(words)


def test_expectation_maximisation_recovers_known_accuracies():
    rng = np.random.default_rng(2)
    sensitivity = np.array([0.95, 0.9, 0.99, 0.7, 0.8])
    specificity = np.array([0.9, 0.5, 0.4, 0.8, 0.7])
    is_good = rng.random((50_000, 1)) < 0.7
    is_correct = rng.random((50_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_good == is_correct, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert np.allclose(
        [model.on_good, model.on_bad], [sensitivity, specificity], atol=0.03
    )


def test_quality_model_learns_without_labels(spark):
    def make_corpus(seed):
        rng = Random(seed)
        return [
            (
                n,
                (
                    prose(rng, rng.randint(30, 300))
                    if n % 5
                    else generate_junk_text(rng, n // 5 % 4)
                ),
            )
            for n in range(400)
        ]

    model = train_quality(
        make_documents_df(spark, make_corpus(1) + make_edge_case_rows(1001))
    )
    test_rows = make_corpus(2) + make_edge_case_rows(1001)
    scored = score_quality(make_documents_df(spark, test_rows), model).collect()
    assert len(scored) == len(test_rows) and all(0 <= row.score <= 1 for row in scored)
    rejected_ids = {row.doc_id for row in scored if not row.keep}
    assert rejected_ids - {1007} == {*range(0, 400, 5), 1001, 1002, 1003, None}


def test_detects_toxicity_in_held_out_documents_and_at_end_of_long_document(spark):
    def make_corpus(seed):
        rng = Random(seed)
        return [
            (n, (prose if n % 6 else insulting)(rng, 20 + n * 7 % 500))
            for n in range(480)
        ]

    labels = [(n, int(n % 6 == 0)) for n in range(480)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (1000, 0), (1003, 0), (5000, 1)]
    docs = make_documents_df(spark, make_corpus(1) + make_edge_case_rows(1000))
    model = train_toxicity(docs, make_df(spark, "doc_id long, toxic int", labels))

    clean = [row for row in make_corpus(2) if row[0] % 6] + make_edge_case_rows(2000)
    toxic = [
        *make_corpus(2)[::6],
        (999, f"{prose(Random(3), 5_000)} {insulting(Random(3), 300)}"),
    ]
    assert_same_rows(
        drop_toxic(make_documents_df(spark, clean + toxic), model),
        make_documents_df(spark, clean),
    )


def test_models_handle_insufficient_training_data(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, None)])
    empty_df = make_documents_df(spark, [])
    model = train_toxicity(docs, make_df(spark, "doc_id long, toxic int", [(1, 1)]))
    assert_same_rows(score_toxicity(docs, model), [(1, 0.0, 0), (2, 0.0, 0)])
    assert score_toxicity(empty_df, model).isEmpty()
    assert score_quality(empty_df, train_quality(empty_df)).isEmpty()


def test_sampling_respects_row_and_byte_limits_and_ignores_ids_and_partitioning(spark):
    texts = [f"text number {n:03}" for n in range(200)]
    docs = make_documents_df(spark, enumerate([*texts, *texts, "long " * 999]))
    assert len(sample_texts(docs, SampleLimit(rows=30, text_bytes=10_000))) == 30
    byte_limited = sample_texts(docs, SampleLimit(rows=30, text_bytes=160))
    shuffled_df = make_documents_df(spark, enumerate(texts[::-1])).repartition(3)
    assert len(byte_limited) == 10 and byte_limited == sample_texts(
        shuffled_df, SampleLimit(30, 160)
    )
