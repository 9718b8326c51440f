"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labellers vote on every document. Spark counts the vote patterns, from which a label
model estimates each labeller's accuracy. Its posterior labels then train a linear classifier over
hashed words and signals, which can also score texts on which the labellers abstain or tie.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.label_model import LabelModel, fit_label_model
from ratebook.llm.logistic import SparseRows, fit_sparse, sigmoid
from ratebook.llm.sampling import SampleLimit, sample_texts
from ratebook.llm.signals import LABELLERS, Labeller, compute_signals
from ratebook.llm.texts import map_text_batches, slice_by_size
from ratebook.llm.words import WordBatch, hash_strings, split_words

DEFAULT_SAMPLE_LIMIT = SampleLimit(rows=10_000, text_bytes=16 * 2**20)

_N_FEATURES = 2**18
_SIGNAL_BINS = 10


def _compute_votes(
    signals: dict[str, np.ndarray], labellers: Sequence[Labeller]
) -> np.ndarray:
    return np.column_stack([labeller.vote(signals) for labeller in labellers])


def _extract_features(words: WordBatch, signals: dict[str, np.ndarray]) -> SparseRows:
    """Build hashed features from square-root relative term frequencies and binned signals."""
    feature_ids = (words.hashes() % _N_FEATURES).astype(np.int64)
    flat_indices, counts = np.unique(
        words.owners * _N_FEATURES + feature_ids, return_counts=True
    )
    text_ids, feature_ids = np.divmod(flat_indices, _N_FEATURES)
    rows = [text_ids]
    columns = [feature_ids]
    values = [np.sqrt(counts / signals["n_words"][text_ids])]
    for name, signal in signals.items():
        bins = (
            np.log2(signal + 1)
            if name.startswith("n_")
            else np.sqrt(signal) * _SIGNAL_BINS
        )
        bin_names = pc.binary_join_element_wise(
            name, pa.array(bins.astype(int)).cast("string"), " "
        )
        rows.append(np.arange(words.n_texts))
        columns.append((hash_strings(bin_names) % _N_FEATURES).astype(np.int64))
        values.append(np.full(words.n_texts, len(signals) ** -0.5))
    return SparseRows(*map(np.concatenate, (rows, columns, values)), words.n_texts)


class QualityModel(NamedTuple):
    """The labellers, their fitted label model and the weights of the hashed features."""

    labellers: Sequence[Labeller]
    label_model: LabelModel
    weights: np.ndarray

    def judge(self, text: Column | str) -> Column:
        """Return P(good) from both the classifier (`score`) and the label model (`weak_label`)."""

        def score_batch(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            signals = compute_signals(words)
            score = sigmoid(_extract_features(words, signals).dot(self.weights)) * (
                signals["n_words"] > 0
            )
            weak_label = self.label_model.posterior(
                _compute_votes(signals, self.labellers)
            )
            return pa.StructArray.from_arrays(
                [score, weak_label], ["score", "weak_label"]
            )

        return_type = pa.struct({"score": pa.float64(), "weak_label": pa.float64()})
        return map_text_batches(text, score_batch, return_type)


def count_vote_patterns(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> DataFrame:
    """Count documents per distinct `votes` array, returning at most 3 ** len(labellers) rows."""

    def compute_batch_votes(texts: pa.Array) -> pa.Array:
        votes = _compute_votes(compute_signals(split_words(texts)), labellers)
        return pa.array(list(votes), pa.list_(pa.int8()))

    return docs.groupBy(
        map_text_batches("text", compute_batch_votes, pa.list_(pa.int8())).alias(
            "votes"
        )
    ).count()


def train_quality(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_limit: SampleLimit = DEFAULT_SAMPLE_LIMIT,
) -> QualityModel:
    """Fit the label model on all documents and the classifier on a sample up to `sample_limit`."""
    pattern_counts = sorted(count_vote_patterns(docs, labellers).collect())
    patterns = np.array([row["votes"] for row in pattern_counts]).reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(
        patterns, np.array([row["count"] for row in pattern_counts])
    )

    texts = sample_texts(docs, sample_limit)
    features = []
    targets = []
    if not len(texts):
        return QualityModel(labellers, label_model, np.zeros(_N_FEATURES, np.float32))
    for batch_slice in slice_by_size(pc.binary_length(texts).to_numpy()):
        words = split_words(texts[batch_slice])
        signals = compute_signals(words)
        features.append(_extract_features(words, signals))
        targets.append(label_model.posterior(_compute_votes(signals, labellers)))
    weights = fit_sparse(
        SparseRows.stack(features),
        np.concatenate(targets),
        _N_FEATURES,
        penalty=0.1,
        n_steps=150,
    )
    return QualityModel(labellers, label_model, weights.astype(np.float32))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score`, `weak_label` and `keep` (score >= `threshold`) for each row.

    Texts that are null or have no words score 0. Scores depend only on the text, so duplicate rows
    get the same score and ids may be null. Other columns are ignored.
    """
    scored = docs.select("doc_id", model.judge("text").alias("judged")).select(
        "doc_id", "judged.*"
    )
    return scored.withColumn("keep", F.col("score") >= threshold)
