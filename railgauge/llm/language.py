"""Word-level language identification with a linear-chain conditional random field (CRF; Lafferty et al., 2001).

Emission scores come from each word's affixes, character n-grams and a lexicon. Learned transition scores favour the
same label for adjacent words unless the emissions indicate a language switch. Labels are only available per
document, so the CRF is trained on word spans concatenated from different documents.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from railgauge.llm.arrays import (
    split_evenly,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_starts,
    mix64,
)
from railgauge.llm.sampling import SampleLimits, collect_training_sample
from railgauge.llm.words import LOWER, MARK, Words
from railgauge.llm.workers import iter_text_slices, with_text_results

UNDETERMINED = "und"
MAX_CHAIN_WORDS = 128
_FEATURE_HASH_BITS = 18
_AFFIX_LENGTHS = (1, 2, 3)
_GRAM_LENGTHS = (1, 2, 3)
_LEAST_LEXICON_COUNT, _PURITY_LEVELS = 4, 4
_TRAINING_CHAINS = 128
_TRAINING_CHAIN_WORDS = 32
_MEAN_RUN_WORDS = 16
_LEARNING_RATE = 0.2


class Lexicon(NamedTuple):
    """Frequent words keyed by hash. Each entry encodes a word's dominant language and how exclusive it is to it."""

    hashes: np.ndarray
    entries: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry for each word hash, or 0 for unknown words."""
        return np.append(self.entries, 0)[
            pd.Index(self.hashes).get_indexer(hashes)
        ].astype(np.uint64)


class _Features(NamedTuple):
    """Hashed feature indices per distinct word. ``which`` maps each word position to its distinct word."""

    slots: np.ndarray
    offsets: np.ndarray
    which: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: emission weights per hashed feature and language, and transition weights per language pair."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return each text's dominant language, that language's expected share of words, and the language spans."""
        words = Words(texts, least=MARK)
        features = _extract_features(words, self.lexicon)
        emissions = row_sums(
            self.weights.take(features.slots, axis=0), features.offsets
        ).take(features.which, axis=0)
        marginals, _ = forward_backward(
            emissions, self.transitions, split_evenly(words.counts, MAX_CHAIN_WORDS)[1]
        )
        shares = (
            row_sums(marginals, words.offsets) / np.maximum(1, words.counts)[:, None]
        )

        language_names = pa.array([*self.languages, UNDETERMINED])
        has_letter = row_sums(words.kinds >= LOWER, words.text_offsets)
        labels = marginals.argmax(axis=1)
        boundaries = np.append(find_run_starts(words.owners, labels), len(labels))
        first, last = (
            indices[has_letter[words.owners[boundaries[:-1]]]]
            for indices in (boundaries[:-1], boundaries[1:] - 1)
        )
        text_starts = words.text_offsets[words.owners[first]]
        spans = pa.StructArray.from_arrays(
            [
                words.starts[first] - text_starts,
                words.ends[last] - text_starts,
                language_names.take(labels[first]),
            ],
            ["start", "end", "lang"],
        )
        return (
            language_names.take(
                np.where(has_letter, shares.argmax(axis=1), len(self.languages))
            ),
            np.where(has_letter, shares.max(axis=1).round(9), 0.0),
            to_list_array(np.searchsorted(first, words.offsets), spans),
        )


def fit_languages(
    examples: DataFrame,
    label_column: str = "lang",
    text_column: str = "text",
    sample_limits: SampleLimits = SampleLimits(rows=20_000, text_bytes=8 << 20),
    steps: int = 200,
) -> LanguageModel:
    """Train the CRF with AdaGrad, maximizing conditional likelihood on labelled rows sampled within ``sample_limits``.

    If the sample contains no words, the model only predicts ``und``.
    """
    texts, label_names = collect_training_sample(
        examples, text_column, label_column, sample_limits
    )
    languages, labels = np.unique(label_names, return_inverse=True)
    slices = []
    hashes = []
    word_labels = []
    row_offset = 0
    for text_slice in iter_text_slices(texts):
        words = Words(text_slice, least=MARK)
        slices.append(text_slice)
        hashes.append(words.hashes)
        word_labels.append(labels[row_offset + words.owners])
        row_offset += len(text_slice)
    word_counts = np.array([len(slice_labels) for slice_labels in word_labels])
    if not word_counts.any():
        empty_lexicon = Lexicon(np.zeros(0, np.uint64), np.zeros(0, np.int64))
        return LanguageModel(
            (UNDETERMINED,),
            empty_lexicon,
            np.zeros((1 << _FEATURE_HASH_BITS, 1), np.float32),
            np.zeros((1, 1)),
        )

    lexicon = _build_lexicon(np.concatenate(hashes), np.concatenate(word_labels))
    features = [
        _extract_features(Words(text_slice, least=MARK), lexicon)
        for text_slice in slices
    ]
    weights, weight_grad_sq_sum = np.zeros(
        (2, 1 << _FEATURE_HASH_BITS, len(languages)), np.float32
    )
    transitions, transition_grad_sq_sum = np.zeros((2, len(languages), len(languages)))
    rng = np.random.default_rng(0)
    for slice_index in rng.choice(
        len(slices), steps, p=word_counts / word_counts.sum()
    ):
        positions = _sample_batch_positions(word_counts[slice_index], rng)
        slots, weight_grad, transition_grad = _compute_gradients(
            weights,
            transitions,
            features[slice_index],
            positions,
            word_labels[slice_index],
        )
        weight_grad_sq_sum[slots] += weight_grad**2
        weights[slots] -= (
            _LEARNING_RATE * weight_grad / np.sqrt(1 + weight_grad_sq_sum[slots])
        )
        transition_grad_sq_sum += transition_grad**2
        transitions -= (
            5 * _LEARNING_RATE * transition_grad / np.sqrt(1 + transition_grad_sq_sum)
        )
    return LanguageModel(tuple(map(str, languages)), lexicon, weights, transitions)


def label_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_share`` and ``lang_spans``, the single-language character spans (start, end, lang).

    Every word is labelled; long texts are split into chains of at most ``MAX_CHAIN_WORDS`` words. ``lang_pred`` is
    the language with the highest mean marginal probability (``lang_share``), with ties broken alphabetically. Null
    texts and texts without letters get ``und``, share 0 and no spans. Identical texts get identical results, and
    empty input produces empty output. No shuffle is required.
    """
    result_schema = "lang_pred string, lang_share double, lang_spans array<struct<start: long, end: long, lang: string>>"
    return with_text_results(documents, text_column, model.label, result_schema)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute per-word marginal probabilities and expected transition counts for concatenated chains.

    The computation is vectorized across chains, processing one position per step.
    """
    emission_factors = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=float
    )
    transition_factors = np.exp(transitions)
    starts = lengths_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    ones = np.ones(len(transition_factors))
    positions_by_step = [
        starts[: np.count_nonzero(lengths > step)] + step
        for step in range(lengths.max(initial=0))
    ]
    alphas, scaled_factors = [], []
    for positions in positions_by_step:
        factor = emission_factors.take(positions, axis=0)
        alpha = (
            factor * (alphas[-1][: len(positions)] @ transition_factors)
            if alphas
            else factor
        )
        normalizer = (alpha @ ones)[:, None]
        alphas.append(alpha / normalizer)
        scaled_factors.append(factor / normalizer)

    marginals = np.empty_like(emission_factors)
    expected_counts = np.zeros_like(transition_factors)
    next_message = emission_factors[:0]
    for positions, alpha, factor in zip(
        positions_by_step[::-1], alphas[::-1], scaled_factors[::-1]
    ):
        beta = np.ones_like(alpha)
        beta[: len(next_message)] = next_message @ transition_factors.T
        expected_counts += alpha[: len(next_message)].T @ next_message
        marginals[positions], next_message = alpha * beta, factor * beta
    return marginals, expected_counts * transition_factors


def _build_lexicon(hashes: np.ndarray, labels: np.ndarray) -> Lexicon:
    word_stats = (
        pd.DataFrame({"word": hashes, "label": labels})
        .groupby(["word", "label"])
        .size()
        .reset_index(name="uses")
    )
    word_stats["rate"] = word_stats["uses"] / np.bincount(labels)[word_stats["label"]]
    word_stats["purity"] = word_stats["rate"] / word_stats.groupby("word")[
        "rate"
    ].transform("sum")
    dominant = word_stats.sort_values("purity", kind="stable").drop_duplicates(
        "word", keep="last"
    )
    dominant = dominant[dominant["uses"] >= _LEAST_LEXICON_COUNT]
    entries = dominant["label"] * _PURITY_LEVELS + np.ceil(
        dominant["purity"] * _PURITY_LEVELS
    )
    return Lexicon(dominant["word"].to_numpy(), entries.to_numpy(np.int64))


def _extract_features(words: Words, lexicon: Lexicon) -> _Features:
    word_ids, hashes = pd.factorize(words.hashes)
    representatives = np.empty(len(hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    starts = words.starts[representatives]
    ends = words.ends[representatives]

    word_features = [hashes, mix64(lexicon.look_up(hashes))]
    for length in _AFFIX_LENGTHS:
        word_features.append(
            words.span_hashes(starts, np.minimum(ends, starts + length), seed=1)
        )
        word_features.append(
            words.span_hashes(np.maximum(starts, ends - length), ends, seed=2)
        )
    feature_groups = [
        (
            np.stack(word_features, axis=1).ravel(),
            np.full(len(hashes), len(word_features)),
        )
    ]
    for length in _GRAM_LENGTHS:
        counts = np.maximum(0, ends - starts - length + 1)
        ngram_starts = concat_ranges(starts, counts)
        feature_groups.append(
            (words.span_hashes(ngram_starts, ngram_starts + length, seed=3), counts)
        )

    offsets = lengths_to_offsets(sum(counts for _, counts in feature_groups))
    slots = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1]
    for feature_hashes, counts in feature_groups:
        slots[concat_ranges(write_offsets, counts)] = feature_hashes >> np.uint64(
            64 - _FEATURE_HASH_BITS
        )
        write_offsets = write_offsets + counts
    return _Features(slots, offsets, word_ids)


def _sample_batch_positions(num_words: int, rng: np.random.Generator) -> np.ndarray:
    """Sample word positions for one training batch as contiguous runs with random starts and lengths."""
    batch_size = _TRAINING_CHAINS * _TRAINING_CHAIN_WORDS
    run_ids = np.cumsum(rng.random(batch_size) < 1 / _MEAN_RUN_WORDS)
    return (
        rng.integers(num_words, size=run_ids[-1] + 1)[run_ids] + np.arange(batch_size)
    ) % num_words


def _compute_gradients(
    weights: np.ndarray,
    transitions: np.ndarray,
    features: _Features,
    positions: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's active feature slots and the weight and transition gradients (expected - observed counts)."""
    word_ids = features.which[positions]
    counts = features.offsets[word_ids + 1] - features.offsets[word_ids]
    slots = features.slots[concat_ranges(features.offsets[word_ids], counts)]
    emissions = row_sums(weights.take(slots, axis=0), lengths_to_offsets(counts))
    marginals, transition_grad = forward_backward(
        emissions, transitions, np.full(_TRAINING_CHAINS, _TRAINING_CHAIN_WORDS)
    )

    chain_labels = labels[positions].reshape(_TRAINING_CHAINS, -1)
    np.subtract.at(transition_grad, (chain_labels[:, :-1], chain_labels[:, 1:]), 1)
    marginals[np.arange(len(positions)), labels[positions]] -= 1
    slot_codes, active_slots = pd.factorize(slots)
    word_indices = lengths_to_row_indices(counts)
    return (
        active_slots,
        np.stack(
            [np.bincount(slot_codes, errors[word_indices]) for errors in marginals.T],
            axis=1,
        ),
        transition_grad,
    )
