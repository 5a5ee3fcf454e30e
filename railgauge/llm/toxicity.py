"""Toxicity scores from sparse logistic regression, fitted by FTRL-proximal (McMahan et al., 2013)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from railgauge.llm.arrays import (
    split_evenly,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    find_run_starts,
    sigmoid,
)
from railgauge.llm.sampling import SampleLimits, collect_training_sample
from railgauge.llm.words import Words
from railgauge.llm.workers import iter_text_slices, with_text_results

# Relative word positions: unigrams, bigrams and trigrams, then skip-grams with a gap of one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))
_FEATURE_HASH_BITS = 20
_NUM_FEATURES = len(NGRAM_OFFSETS) << _FEATURE_HASH_BITS


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 6
    least_updates: int = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of non-zero weights. Its size is bounded by the hash space, regardless of training set size.

    Noisy weights accumulate in texts much longer than the training texts. A text longer than ``part_words`` is
    therefore scored over several views: each chunk, and the full text with its n-grams discounted by their per-word
    ``rates`` in non-toxic text.
    """

    slots: np.ndarray
    weights: np.ndarray
    rates: np.ndarray
    bias: float
    part_words: int

    def score(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Return the probability that each text is toxic, taken as the maximum over its views."""
        features, scales, offsets, view_offsets = _build_views(
            Words(texts), self.slots, self.rates, self.part_words
        )
        view_scores = row_sums(self.weights[features] * scales, offsets)
        return (
            sigmoid(self.bias + np.maximum.reduceat(view_scores, view_offsets[:-1])),
        )


def fit_toxicity(
    examples: DataFrame,
    label_column: str = "toxic",
    text_column: str = "text",
    limits: SampleLimits = SampleLimits(rows=10_000, text_bytes=24 << 20),
    settings: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on a sample, capped by ``limits``, of the rows with a non-null label (1 for toxic, else 0).

    As in scoring, each text's highest-scoring view is used. If there are no labelled rows, every text scores 0.5.
    """
    texts, labels = collect_training_sample(examples, text_column, label_column, limits)
    is_toxic = labels == 1
    slots, values, rates, chunk_words = _select_toxic_features(texts, is_toxic)
    text_views = []
    for words in map(Words, iter_text_slices(texts)):
        features, scales, offsets, view_offsets = _build_views(
            words, slots, rates, chunk_words
        )
        views = list(
            zip(
                np.split(features, offsets[1:-1]),
                np.split(values[features] * scales, offsets[1:-1]),
            )
        )
        text_views += [views[start:end] for start, end in pairwise(view_offsets)]
    weights, bias = _fit_ftrl(text_views, is_toxic, len(slots), settings)
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        slots[nonzero],
        (weights * values)[nonzero].astype(np.float32),
        rates[nonzero],
        bias,
        chunk_words,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, computed on the full text. No shuffle is required.

    Features are binary, so an insult contributes equally regardless of its position or the length of the text.
    Features accumulate at any distance, unless non-toxic text of that length would contain them by chance.
    Null, empty and wordless texts are scored from the bias alone. Identical texts get identical scores, and empty
    input produces empty output.
    """
    return with_text_results(documents, text_column, model.score, "toxicity double")


def _hash_features(words: Words, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash slots of the n-grams starting in each chunk of ``lengths`` words, and chunk offsets.

    Each n-gram pattern has its own range of slots.
    """
    chunk_keys = lengths_to_row_indices(lengths) << 32
    keys = []
    for pattern_id, pattern in enumerate(NGRAM_OFFSETS):
        hashes, start_indices = words.grams(pattern)
        keys.append(
            chunk_keys[start_indices]
            | pattern_id << _FEATURE_HASH_BITS
            | (hashes >> np.uint64(64 - _FEATURE_HASH_BITS)).view(np.int64)
        )
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_run_starts(keys)]
    return keys.astype(np.int32), lengths_to_offsets(
        np.bincount(keys >> 32, minlength=len(lengths))
    )


def _build_views(
    words: Words, slots: np.ndarray, rates: np.ndarray, chunk_words: int
) -> tuple[np.ndarray, ...]:
    """Return feature indices into ``slots``, their scales, feature offsets per view, and view offsets per text.

    A text has one view per chunk, plus a full-text view if it has several chunks. In a chunk, each feature has scale 1.
    In the full text, its scale is the probability that the words beyond ``chunk_words`` would lack it if non-toxic.
    """
    chunk_counts, lengths = split_evenly(words.counts, chunk_words)
    hashed, offsets = _hash_features(words, lengths)
    is_known = np.zeros(_NUM_FEATURES, bool)
    is_known[slots] = True
    known_indices = np.flatnonzero(is_known[hashed])
    features = np.searchsorted(slots, hashed[known_indices])
    chunk_ids = np.searchsorted(offsets, known_indices, "right") - 1
    text_ids = lengths_to_row_indices(chunk_counts)[chunk_ids]
    view_offsets = lengths_to_offsets(chunk_counts + (chunk_counts > 1))
    chunk_view_ids = (
        chunk_ids + (view_offsets - lengths_to_offsets(chunk_counts))[text_ids]
    )
    full_view_ids = view_offsets[text_ids + 1] - 1
    keys = np.sort(
        np.concatenate(
            [
                chunk_view_ids << 32 | features,
                (full_view_ids << 32 | features)[chunk_counts[text_ids] > 1],
            ]
        )
    )
    keys = keys[find_run_starts(keys)]
    view_ids = keys >> 32
    features = keys.astype(np.int32)
    excess_words = np.zeros(view_offsets[-1])
    excess_words[view_offsets[1:] - 1] = np.maximum(0, words.counts - chunk_words)
    return (
        features,
        np.exp(-rates[features] * excess_words[view_ids]),
        lengths_to_offsets(np.bincount(view_ids, minlength=view_offsets[-1])),
        view_offsets,
    )


def _select_toxic_features(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the slots associated with toxicity, their values and rates per non-toxic word, and the p95 word count."""
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    lengths = []
    for words in map(Words, iter_text_slices(texts)):
        hashed, offsets = _hash_features(words, words.counts)
        for text_slots, label in zip(
            np.split(hashed, offsets[1:-1]), is_toxic[len(lengths) :]
        ):
            counts[int(label), text_slots] += 1
        lengths += words.counts.tolist()
    values = _log_count_ratios(counts, is_toxic)
    slots = np.flatnonzero(values).astype(np.int32)
    rates = (counts[0, slots] + 1) / (np.sum(lengths, where=~is_toxic) + 1)
    return slots, values[slots], rates, max(1, int(np.percentile([1, *lengths], 95)))


def _log_count_ratios(counts: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Compute each slot's feature value as the log ratio of its frequency in toxic versus non-toxic texts.

    With uniform values, a text's thousands of neutral n-grams would outweigh its few informative ones (Wang and
    Manning, 2012). The ratio is shrunk by its standard error. Multi-word n-grams are shrunk much more than unigrams,
    as there are so many that some always look informative by chance. Slots associated with non-toxic text stay at 0,
    so that they cannot offset an insult padded with harmless words.
    """
    prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    values = np.zeros((len(NGRAM_OFFSETS), 1 << _FEATURE_HASH_BITS), np.float32)
    for pattern, pattern_values, clean_counts, toxic_counts in zip(
        NGRAM_OFFSETS, values, *counts.reshape(2, *values.shape)
    ):
        candidates = np.flatnonzero(
            (toxic_counts > 0) & (clean_counts + toxic_counts > 1)
        )
        log_ratio = np.log(
            (toxic_counts[candidates] / prior + 1)
            / (clean_counts[candidates] / (1 - prior) + 1)
        )
        std_error = 1 / np.sqrt(
            (clean_counts[candidates] + toxic_counts[candidates]) * prior * (1 - prior)
        )
        pattern_values[candidates] = np.maximum(
            0,
            (
                log_ratio - std_error / 2
                if len(pattern) == 1
                else (log_ratio - 2 * std_error) / 4
            ),
        )
    return values.ravel()


def _fit_ftrl(
    text_views: list[list[tuple]],
    is_toxic: np.ndarray,
    num_features: int,
    settings: FtrlConfig,
) -> tuple[np.ndarray, float]:
    """Fit ``num_features`` weights and a bias from each text's views, given as sparse (indices, values) vectors."""
    # The bias is an extra coordinate, present in every view and exempt from L1 regularisation.
    text_views = [
        [
            (np.append(indices, num_features), np.append(values, 1))
            for indices, values in views
        ]
        for views in text_views
    ]
    l1 = np.append(np.full(num_features, settings.l1), 0)
    linear_acc, squared_grad_acc = np.zeros((2, num_features + 1))

    def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
        soft_thresholded = np.sign(linear_acc[indices]) * np.maximum(
            0, np.abs(linear_acc[indices]) - l1[indices]
        )
        return -soft_thresholded / (
            (settings.beta + np.sqrt(squared_grad_acc[indices])) / settings.alpha
            + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(
        max(settings.epochs, settings.least_updates // max(1, len(text_views)))
    ):
        for text_id in rng.permutation(len(text_views)):
            views = text_views[text_id]
            indices, values = (
                views[0]
                if len(views) == 1
                else max(views, key=lambda view: compute_weights(view[0]) @ view[1])
            )
            weights = compute_weights(indices)
            old_sum_sq = squared_grad_acc[indices]
            gradient = (sigmoid(weights @ values) - is_toxic[text_id]) * values
            squared_grad_acc[indices] = new_sum_sq = old_sum_sq + gradient**2
            linear_acc[indices] += (
                gradient
                - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / settings.alpha * weights
            )

    weights = compute_weights(slice(None))
    return weights[:-1], float(weights[-1])
