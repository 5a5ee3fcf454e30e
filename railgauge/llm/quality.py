"""Document quality scoring with attention-based multiple-instance learning (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. A dense layer encodes each passage, gated attention
pools the encodings, and a logistic output scores the result. One bad passage can thus give a long text a low score.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from railgauge.llm.arrays import (
    split_evenly,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_starts,
    sigmoid,
)
from railgauge.llm.sampling import SampleLimits, collect_training_sample
from railgauge.llm.words import PUNCTUATION, UPPER, Words
from railgauge.llm.workers import iter_text_slices, with_text_results

PASSAGE_WORDS = 48
_KINDS = UPPER + 1
_WORD_LENGTHS = 16
_WORD_BUCKETS = 128
_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3

Parameters = dict[str, np.ndarray]


class PassageBags(NamedTuple):
    """Passages for a batch of texts: features and a character span per passage, and the passage count per text."""

    features: np.ndarray
    spans: np.ndarray
    sizes: np.ndarray


class _ForwardPass(NamedTuple):
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """The network's few thousand parameters, and the centre and scale used to standardise its input features."""

    parameters: Parameters
    centre: np.ndarray
    scale: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's score, passage count, and the start, end and weight of its highest-attention passage."""
        bags = passages(texts)
        result = forward(
            self.parameters, (bags.features - self.centre) / self.scale, bags.sizes
        )
        top_passages = np.lexsort(
            (-result.attention, lengths_to_row_indices(bags.sizes))
        )[lengths_to_offsets(bags.sizes)[:-1]]
        return (
            result.scores.round(9),
            bags.sizes,
            *bags.spans[top_passages].T,
            result.attention[top_passages].round(9),
        )


def fit_quality(
    examples: DataFrame,
    label_column: str = "quality",
    text_column: str = "text",
    limits: SampleLimits = SampleLimits(rows=6000, text_bytes=16 << 20),
    steps: int = 800,
) -> QualityModel:
    """Train with Adam on a sample, capped by ``limits``, of the rows with a non-null label (1 for good, else 0).

    If there are no labelled rows, the model scores every text 0.5.
    """
    texts, labels = collect_training_sample(examples, text_column, label_column, limits)
    bag_batches = [passages(text_batch) for text_batch in iter_text_slices(texts)] or [
        passages(pa.array([""]))
    ]
    features, _, bag_sizes = (np.concatenate(column) for column in zip(*bag_batches))
    # Floor the scale so that standardisation does not amplify noise in the low-variance word hash buckets.
    centre = features.mean(axis=0, dtype=float)
    scale = np.maximum(features.std(axis=0), 0.05)

    rng = np.random.default_rng(0)
    bag_offsets = lengths_to_offsets(bag_sizes)
    parameters = init_parameters(features.shape[1], rng)
    first_moments, second_moments = (
        {name: np.zeros_like(value) for name, value in parameters.items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1 if len(labels) else 0):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = (
            features[concat_ranges(bag_offsets[bag_ids], bag_sizes[bag_ids])] - centre
        ) / scale
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            parameters, batch, bag_sizes[bag_ids], labels[bag_ids] == 1
        ).items():
            # Attention has no weight decay, so it can become sharp enough for bags much larger than the training bags.
            if name in ("encoder", "output"):
                gradient += _WEIGHT_DECAY * parameters[name]
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return QualityModel(parameters, centre, scale)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``quality`` from 0 to 1, the ``passages`` count, and the span and weight of the highest-attention passage.

    Every passage of every text is encoded. A null, empty or blank text is scored as a single passage with no words.
    Attention ties resolve to the first passage. Identical texts get identical scores, and empty input produces
    empty output. No shuffle is required.
    """
    result_schema = "quality double, passages long, focus_start long, focus_end long, focus_weight double"
    return with_text_results(documents, text_column, model.score, result_schema)


def passages(texts: pa.Array) -> PassageBags:
    """Split each full text into passages of nearly equal length and extract their structural and lexical features."""
    words = Words(texts, least=PUNCTUATION)
    bag_sizes, lengths = split_evenly(words.counts, PASSAGE_WORDS)
    boundaries = np.append(words.starts, len(words.points))[lengths_to_offsets(lengths)]
    boundaries[lengths_to_offsets(bag_sizes)] = words.text_offsets
    word_to_passage = lengths_to_row_indices(lengths)
    char_to_passage = lengths_to_row_indices(np.diff(boundaries))

    def histogram(
        passage_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        """Return a normalised histogram per passage. Those with few values sum to under 1, reflecting weaker evidence."""
        counts = np.bincount(
            passage_ids * num_bins + values, minlength=len(lengths) * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(
            min(num_bins, PASSAGE_WORDS / 2), counts.sum(axis=1, keepdims=True)
        )

    def duplicate_ratio(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        return histogram(
            word_to_passage,
            pd.Series(hashes + group_ids.view(np.uint64)).duplicated().to_numpy(),
            2,
        )[:, 1:]

    is_run_start = np.zeros(len(word_to_passage), np.int64)
    is_run_start[find_run_starts(words.hashes, word_to_passage)] = 1
    trigram_hashes = words.hashes.copy()
    for lag in (1, 2):
        same_text = words.owners[lag:] == words.owners[:-lag]
        trigram_hashes[lag:] += words.hashes[:-lag] * np.uint64(2 * lag + 1) * same_text
    features = [
        np.log1p(lengths)[:, None],
        histogram(char_to_passage, words.kinds, _KINDS),
        histogram(char_to_passage, words.points == ord("\n"), 2)[:, 1:],
        histogram(word_to_passage, words.kinds[words.starts], _KINDS),
        histogram(word_to_passage, words.kinds[words.ends - 1], _KINDS),
        histogram(
            word_to_passage,
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
        ),
        histogram(
            word_to_passage,
            (words.hashes % np.uint64(_WORD_BUCKETS)).view(np.int64),
            _WORD_BUCKETS,
        ),
        duplicate_ratio(words.hashes, word_to_passage),
        duplicate_ratio(words.hashes, np.cumsum(is_run_start)),
        duplicate_ratio(trigram_hashes, words.owners),
    ]
    spans = (
        np.stack([boundaries[:-1], boundaries[1:]], axis=1)
        - np.repeat(words.text_offsets[:-1], bag_sizes)[:, None]
    )
    return PassageBags(np.hstack(features, dtype=np.float32), spans, bag_sizes)


def init_parameters(num_features: int, rng: np.random.Generator) -> Parameters:
    """Initialise random weights and a zero output layer, so every bag initially scores 0.5."""
    shapes = {
        "encoder": (num_features, _ENCODING_SIZE),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
    }
    zeros = {
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
    return {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    } | zeros


def forward(
    parameters: Parameters, features: np.ndarray, bag_sizes: np.ndarray
) -> _ForwardPass:
    """Score bags of ``bag_sizes`` consecutive passages each, and return the intermediate activations as well."""
    offsets = lengths_to_offsets(bag_sizes)
    bag_ids = lengths_to_row_indices(bag_sizes)
    encoded = np.tanh(features @ parameters["encoder"] + parameters["encoder_bias"])
    content = np.tanh(encoded @ parameters["content"])
    gate = sigmoid(encoded @ parameters["gate"])
    attention_logits = (content * gate) @ parameters["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, offsets[:-1])[bag_ids]
    )
    attention /= row_sums(attention, offsets)[bag_ids]
    pooled = row_sums(attention[:, None] * encoded, offsets)
    scores = sigmoid(pooled @ parameters["output"] + parameters["output_bias"])
    return _ForwardPass(encoded, content, gate, attention, pooled, scores)


def compute_gradients(
    parameters: Parameters,
    features: np.ndarray,
    bag_sizes: np.ndarray,
    labels: np.ndarray,
) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    encoded, content, gate, attention, pooled, scores = forward(
        parameters, features, bag_sizes
    )
    bag_ids = lengths_to_row_indices(bag_sizes)
    errors = (scores - labels) / len(bag_sizes)
    grad_attention_logits = (
        attention
        * errors[bag_ids]
        * ((encoded - pooled[bag_ids]) @ parameters["output"])
    )
    grad_product = np.outer(grad_attention_logits, parameters["attention"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = np.outer(attention * errors[bag_ids], parameters["output"])
    grad_encoded += (
        grad_content @ parameters["content"].T + grad_gate @ parameters["gate"].T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return {
        "encoder": features.T @ grad_preactivation,
        "encoder_bias": grad_preactivation.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_attention_logits @ (content * gate),
        "output": errors @ pooled,
        "output_bias": errors.sum(keepdims=True),
    }
