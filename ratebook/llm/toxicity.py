"""Compression-based toxicity scoring that compares toxic and non-toxic Zstandard dictionaries.

Even a toxic document is mostly non-toxic words, and the random variation between two dictionaries
trained on raw text far outweighs the signal from an insult. Two techniques remove that noise:

- Each word is encoded as two fixed-width hash codes, one for its stem and one for the whole word.
  This prevents matches on arbitrary substrings and gives short and long words equal weight.
- The non-toxic dictionary is trained on non-toxic text. The toxic one is trained on discriminative
  codes only and has the non-toxic content appended, so common words cost the same in both.

A window's compression gain is the number of bytes saved by using the toxic dictionary. A document's
score rises with the number of windows whose gain reaches a threshold. Thresholds and scores are
calibrated on held-out documents.
"""

from collections.abc import Callable
from itertools import combinations, product, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.llm.logistic import fit_dense, sigmoid
from ratebook.llm.sampling import SampleLimit, sample_texts
from ratebook.llm.texts import map_text_batches
from ratebook.llm.words import (
    normalize_texts,
    mark_group_starts,
    hash_strings,
    compute_list_offsets,
    rolling_hashes,
    split_words,
)
from ratebook.toolkit.scratch import materialize

TOXIC_SCORE = 0.7
SAMPLE_PER_CLASS = SampleLimit(rows=5_000, text_bytes=6 * 2**20)

_STEM_LETTERS = 5
_WINDOW_CODES = 24
_DICTIONARY_BYTES = 32 * 2**10
_FOLDS = 5
_THRESHOLDS_BYTES = (2, 4, 8, 12, 18, 26)

# A code is discriminative if it is at least _LEAST_RATIO times as frequent in toxic text and its
# likelihood-ratio statistic reaches the cutoff that calibration selects from _CERTAINTIES.
_LEAST_RATIO, _CERTAINTIES = 4, (7, 12, 18)

# Zstandard stores a window uncompressed unless it saves several bytes, which would hide small
# gains. Highly compressible padding ensures that every window exceeds that minimum saving.
_PADDING = bytes(32)


class _Respelt(NamedTuple):
    """Texts encoded as 64-bit hash codes. `owners` holds the text index of each code."""

    codes: np.ndarray
    owners: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "_Respelt":
        words = split_words(normalize_texts(texts))
        stems = pc.utf8_slice_codeunits(words.vocabulary, 0, _STEM_LETTERS)
        hash_pairs = np.column_stack(
            [hash_strings(stems, 1), hash_strings(words.vocabulary)]
        )
        return cls(
            hash_pairs[words.codes].ravel(),
            words.owners.astype(np.int32).repeat(2),
            len(texts),
        )

    def where(self, selector: np.ndarray) -> "_Respelt":
        return _Respelt(self.codes[selector], self.owners[selector], self.n_texts)

    def only(self, codes: np.ndarray) -> "_Respelt":
        return self.where(pc.is_in(self.codes, pa.array(codes)).to_numpy(False))

    def windows(self) -> tuple[list[bytes], np.ndarray]:
        """Split all texts into padded windows and return them with each window's text index."""
        positions = (
            np.arange(len(self.codes))
            - compute_list_offsets(self.owners, self.n_texts)[self.owners]
        )
        starts = np.flatnonzero(positions % _WINDOW_CODES == 0)
        data = self.codes.tobytes()
        bounds = [*(starts * self.codes.itemsize).tolist(), None]
        return [data[a:b] + _PADDING for a, b in zip(bounds, bounds[1:])], self.owners[
            starts
        ]


def _build_compressor(content: bytes) -> Callable[[bytes], bytes]:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        hash_log=16,
        chain_log=15,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _compressed_sizes(windows: list[bytes], dictionary: bytes) -> np.ndarray:
    return np.fromiter(
        map(len, map(_build_compressor(dictionary), windows)), np.int32, len(windows)
    )


def _build_gain_features(
    gains: np.ndarray, text_indices: np.ndarray, n_texts: int, thresholds: tuple
) -> np.ndarray:
    """Build per-text features: an intercept and log1p window counts, total and per threshold."""
    index_groups = [
        text_indices,
        *(text_indices[gains >= threshold] for threshold in thresholds),
    ]
    counts = [np.bincount(indices, minlength=n_texts) for indices in index_groups]
    return np.column_stack([np.ones(n_texts), *np.log1p(counts)])


class ToxicityModel(NamedTuple):
    """The content of both dictionaries, gain thresholds in bytes, and the feature weights."""

    ordinary: bytes
    toxic: bytes
    thresholds: tuple[int, ...]
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic.

        The score is capped at 0.5 if no window reaches a gain threshold, including for null text.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            windows, text_indices = _Respelt.of(texts).windows()
            gains = _compressed_sizes(windows, self.ordinary) - _compressed_sizes(
                windows, self.toxic
            )
            features = _build_gain_features(
                gains, text_indices, len(texts), self.thresholds
            )
            probs = sigmoid(features @ self.weights)
            return pa.array(
                np.where(features[:, 2:].any(axis=1), probs, probs.clip(max=0.5))
            )

        return map_text_batches(text, score_batch, pa.float64())


def _train_dictionary(encoded: _Respelt) -> bytes:
    """Train a dictionary for use as raw content. Codes are uniform, so entropy tables go unused."""
    if encoded.codes.nbytes <= _DICTIONARY_BYTES:
        return encoded.codes.tobytes()
    samples = [chunk.tobytes() for chunk in np.array_split(encoded.codes, 64)]
    dictionary = zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=32, d=8, split_point=1.0
    )
    return dictionary.as_bytes()


def _find_novel_context_indices(encoded: _Respelt) -> np.ndarray:
    """Return the indices of words whose 4-gram context has not occurred before."""
    context_hashes = rolling_hashes(np.pad(encoded.codes[1::2], (1, 2)), 4)
    return np.sort(np.unique(context_hashes, return_index=True)[1])


def _count_mentions(
    encoded: _Respelt, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct codes and their document frequencies by fold and class.

    `group_ids` is `2 * fold + class` for each text. Only novel contexts are counted; otherwise a
    cluster of near-duplicates would make all its words look typical of its class.
    """
    novel_indices = _find_novel_context_indices(encoded)
    codes = []
    counts = []
    for positions in (2 * novel_indices, 2 * novel_indices + 1):
        by_code = encoded.where(
            positions[np.argsort(encoded.codes[positions], kind="stable")]
        )
        deduplicated = by_code.where(mark_group_starts(by_code.codes, by_code.owners))
        is_first = mark_group_starts(deduplicated.codes)
        codes.append(deduplicated.codes[is_first])
        counts.append(np.zeros((is_first.sum(), 2 * _FOLDS), np.int32))
        np.add.at(
            counts[-1], (np.cumsum(is_first) - 1, group_ids[deduplicated.owners]), 1
        )
    return np.concatenate(codes), np.concatenate(counts).reshape(-1, _FOLDS, 2)


def _compute_confidence_scores(
    n_nontoxic: np.ndarray, n_toxic: np.ndarray
) -> np.ndarray:
    """Return each code's likelihood-ratio statistic, or 0 if its toxic odds ratio is too low."""
    n_texts = n_nontoxic + n_toxic
    base_rate = (n_toxic.sum() + 1) / (n_texts.sum() + 2)
    toxic_rate = (n_toxic / n_texts.clip(min=1)).clip(1e-9, 1 - 1e-9)
    toxic_llr = np.log(toxic_rate / base_rate)
    nontoxic_llr = np.log((1 - toxic_rate) / (1 - base_rate))
    statistic = 2 * n_texts * (toxic_rate * toxic_llr + (1 - toxic_rate) * nontoxic_llr)
    return statistic * (toxic_llr - nontoxic_llr >= np.log(_LEAST_RATIO))


def _calibrate(
    gains: dict[int, np.ndarray], text_indices: np.ndarray, is_toxic: np.ndarray
) -> tuple:
    """Return the confidence cutoff, threshold pair and weights that minimize log loss."""

    def fit_candidate(cutoff: int, thresholds: tuple) -> tuple:
        features = _build_gain_features(
            gains[cutoff], text_indices, len(is_toxic), thresholds
        )
        weights = fit_dense(features, is_toxic, penalty=0.05)
        loss = np.logaddexp(0, np.where(is_toxic, -1, 1) * (features @ weights)).sum()
        return loss, cutoff, thresholds, weights

    return min(
        starmap(fit_candidate, product(gains, combinations(_THRESHOLDS_BYTES, 2)))
    )[1:]


def _fit(
    nontoxic_texts: pa.Array, toxic_texts: pa.Array, toxic_odds: float
) -> ToxicityModel:
    encoded = _Respelt.of(pa.concat_arrays([nontoxic_texts, toxic_texts]))
    is_toxic = np.arange(encoded.n_texts) >= len(nontoxic_texts)
    folds = np.arange(encoded.n_texts) % _FOLDS
    codes, counts = _count_mentions(encoded, 2 * folds + is_toxic)
    nontoxic_dictionary = _train_dictionary(encoded.where(~is_toxic[encoded.owners]))

    def train_toxic_dictionaries(fold_mask: np.ndarray) -> dict[int, bytes]:
        confidences = _compute_confidence_scores(
            *counts.sum(axis=1, where=fold_mask[:, None]).T
        )
        toxic_encoded = encoded.where((is_toxic & fold_mask[folds])[encoded.owners])
        return {
            cutoff: _train_dictionary(toxic_encoded.only(codes[confidences >= cutoff]))
            + nontoxic_dictionary
            for cutoff in _CERTAINTIES
        }

    gains = dict.fromkeys(_CERTAINTIES, np.zeros(0, int))
    text_indices = np.zeros(0, int)
    for holdout_fold in range(_FOLDS):
        windows, holdout_indices = encoded.where(
            (folds == holdout_fold)[encoded.owners]
        ).windows()
        baseline_sizes = _compressed_sizes(windows, nontoxic_dictionary)
        text_indices = np.append(text_indices, holdout_indices)
        for cutoff, dictionary in train_toxic_dictionaries(
            np.arange(_FOLDS) != holdout_fold
        ).items():
            gains[cutoff] = np.append(
                gains[cutoff], baseline_sizes - _compressed_sizes(windows, dictionary)
            )
    cutoff, thresholds, weights = _calibrate(gains, text_indices, is_toxic)
    weights[0] += np.log(toxic_odds * len(nontoxic_texts) / len(toxic_texts))
    toxic_dictionary = train_toxic_dictionaries(np.ones(_FOLDS, bool))[cutoff]
    return ToxicityModel(nontoxic_dictionary, toxic_dictionary, thresholds, weights)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: SampleLimit = SAMPLE_PER_CLASS
) -> ToxicityModel:
    """Fit a model on a sample of each `labels.toxic` class (0 and 1), capped by `per_class`.

    Scores are adjusted to the toxic class prior across all labels. Other label values and null ids
    are ignored, and a document with both labels counts as toxic. If either class has no texts,
    the returned model scores every text 0.
    """
    labels = (
        labels.selectExpr("doc_id", "int(toxic) AS toxic")
        .where("toxic IN (0, 1)")
        .dropna()
    )
    labels = materialize(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    samples = [
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class.rows)
        for label in (0, 1)
    ]
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(samples[0].union(samples[1])), "doc_id"
    )
    labelled = materialize(labelled, "labelled")
    texts = [
        sample_texts(labelled.where(F.col("toxic") == label), per_class)
        for label in (0, 1)
    ]
    if not all(map(len, texts)):
        return ToxicityModel(b"", b"", (), np.array([-np.inf, 0]))
    toxic_prior = labels.agg(F.avg("toxic")).first()[0]
    return _fit(*texts, toxic_prior / (1 - toxic_prior))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Return each row's `doc_id`, `score` and `predicted` (1 if the score reaches `threshold`).

    The score depends only on the text, so duplicate rows get the same score and ids may be null.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_SCORE
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.where(model.score("text") < threshold)
