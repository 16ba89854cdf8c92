"""Identify languages with a byte-level convolutional network.

Filters of several widths are convolved over a fixed-length window of UTF-8 bytes, max-pooled, and
passed to a softmax layer to produce language probabilities. Spark draws a bounded, class-balanced
training sample and runs inference on every window of every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    isnotnull,
    length,
    lit,
    shiftrightunsigned,
    struct,
    substring,
    when,
    xxhash64,
)

from landfall.llm import arrays
from landfall.llm.frames import PassthroughColumns

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
EXCERPT_BYTES = 1_024
WINDOW_BYTES = 128

_PADDING = 0x20
_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    sample_rows: int = 8_192
    """Maximum number of training documents. Each contributes one excerpt of `EXCERPT_BYTES`."""
    widths: tuple[int, ...] = (2, 3, 4)
    filters: int = 16
    """Number of filters per width. Increase this when training on many languages."""
    steps: int = 600
    batch_size: int = 128
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork(NamedTuple):
    """A trained language identification model."""

    languages: list[str]
    banks: list[np.ndarray]
    """One filter bank per width, with weights indexed by offset, byte value and filter."""
    output: np.ndarray
    bias: np.ndarray


def train_language_network(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train a network on ``text`` and ``lang``, using Adam on random crops of sampled excerpts.

    Rows with a null language or no letters are skipped. The sample is selected by text hash and
    balanced across languages, so the trained network does not depend on row order.
    """
    sample = _sample_excerpts(docs, config)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(config.seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    banks = [init_weights(width, 256, config.filters) for width in config.widths]
    output_weights = init_weights(len(banks) * config.filters, len(languages))
    network = ByteNetwork(
        languages.tolist(), banks, output_weights, np.zeros(len(languages), np.float32)
    )
    if len(languages) > 1:
        _fit(network, *arrays.concat_texts(sample["excerpt"]), labels, config, rng)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its mean probability as ``score``.

    Predictions use the full text and no other column, so identical texts get identical results. The
    result is `UNDETERMINED` with score 0 if the text is null or has no letters, or if the network
    was trained on no data. Ties are broken by language name. Empty input produces empty output.
    """

    @arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.concatenate(
            [
                _predict_probabilities(network, texts[s])
                for s in arrays.iter_slices(texts)
            ]
        )
        predicted_langs = pa.array(network.languages).take(probs.argmax(axis=1))
        return arrays.build_struct_array(
            lang=predicted_langs, score=probs.max(axis=1).clip(0, 1)
        )

    passthrough = PassthroughColumns(docs, "text")
    prediction = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
    if network.languages:
        prediction = when(_has_letter(), predict("text")).otherwise(prediction)
    df = passthrough.rows.withColumn("guess", prediction)
    df = df.withColumns({"lang_pred": col("guess.lang"), "score": col("guess.score")})
    return passthrough.restore(df, "lang_pred", "score")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _sample_excerpts(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    labelled_df = docs.filter(isnotnull("lang") & _has_letter()).select(
        col("lang").cast("string"),
        col("text").cast("binary"),
        shiftrightunsigned(xxhash64(lit(config.seed), "text"), 1).alias("draw"),
    )
    lang_counts = labelled_df.groupBy("lang").agg(approx_count_distinct("draw"))
    lang_counts = lang_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    count_by_lang = create_map(*(lit(value) for row in lang_counts for value in row))
    # Approximate the text's rank in a random ordering of the texts in its language.
    approx_rank = (
        col("draw") / 2.0**63 * count_by_lang.cast("map<string, long>")[col("lang")]
    )
    start = col("draw") % greatest(length("text") - EXCERPT_BYTES + 1, lit(1))
    excerpt = substring("text", start + 1, EXCERPT_BYTES)
    return (
        labelled_df.select(approx_rank.alias("place"), "lang", excerpt.alias("excerpt"))
        .filter(col("place") < config.sample_rows / max(len(lang_counts), 1))
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(config.sample_rows)
        .toArrow()
    )


def _build_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a matrix with one padded byte window per column."""
    offsets = np.arange(WINDOW_BYTES)[:, None]
    content = data.take(starts + offsets, mode="clip")
    return np.where(offsets < lengths, content, _PADDING).astype(np.intp)


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return feature maps indexed by position, window and filter.

    With one-hot encoded bytes, the convolution reduces to a sum of lookups.
    """
    num_positions = len(windows) - len(bank) + 1
    feature_map = bank[0].take(windows[:num_positions], axis=0)
    for offset in range(1, len(bank)):
        feature_map += bank[offset].take(
            windows[offset : offset + num_positions], axis=0
        )
    return feature_map


def _classify(network: ByteNetwork, pooled: np.ndarray) -> np.ndarray:
    logits = np.maximum(pooled, 0) @ network.output + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _predict_probabilities(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    """Return each text's language probabilities as a length-weighted mean over its windows."""
    data, offsets = arrays.concat_texts(texts, b" ")
    # Overlap the windows so that the widest filter covers every position.
    stride = WINDOW_BYTES - max(map(len, network.banks)) + 1
    window_counts = -(-np.diff(offsets) // stride)
    text_idx = arrays.lengths_to_parent_indices(window_counts)
    starts = offsets[text_idx] + stride * arrays.concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    lengths = np.minimum(offsets[text_idx + 1] - starts, WINDOW_BYTES)

    totals = np.zeros((len(texts), len(network.languages)))
    for batch_start in range(0, len(starts), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        windows = _build_windows(data, starts[batch], lengths[batch])
        pooled = np.hstack(
            [_convolve(bank, windows).max(axis=0) for bank in network.banks]
        )
        np.add.at(
            totals, text_idx[batch], _classify(network, pooled) * lengths[batch, None]
        )
    return totals / totals.sum(axis=1, keepdims=True)


def _fit(
    network: ByteNetwork,
    data: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    weights = [*network.banks, network.output, network.bias]
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    sampling_probs = 1 / np.bincount(labels)[labels] / len(network.languages)
    batches = rng.choice(
        len(labels), (config.steps, config.batch_size), p=sampling_probs
    )
    for step, rows in enumerate(batches, start=1):
        # Vary the crop length so the network handles short texts and the last window of long ones.
        excerpt_lengths = offsets[rows + 1] - offsets[rows]
        crop_lengths = np.minimum(
            rng.integers(4, WINDOW_BYTES + 1, len(rows)), excerpt_lengths
        )
        windows = _build_windows(
            data,
            offsets[rows] + rng.integers(excerpt_lengths - crop_lengths + 1),
            crop_lengths,
        )
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        gradients = _compute_gradients(network, windows, labels[rows])
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )


def _compute_gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return the mean cross-entropy gradients for each filter bank, the output weights and the bias."""
    feature_maps = [_convolve(bank, windows) for bank in network.banks]
    pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
    window_idx = np.arange(len(labels))
    logits_grad = _classify(network, pooled)
    logits_grad[window_idx, labels] -= 1
    logits_grad /= len(labels)

    gradients = []
    pooled_grads = np.hsplit(
        (logits_grad @ network.output.T) * (pooled > 0), len(network.banks)
    )
    for bank, feature_map, pooled_grad in zip(
        network.banks, feature_maps, pooled_grads
    ):
        # Max pooling propagates the gradient only to the argmax position.
        gradient = np.zeros_like(bank)
        max_positions = feature_map.argmax(axis=0)
        for offset, offset_grad in enumerate(gradient):
            byte_values = windows[max_positions + offset, window_idx[:, None]]
            np.add.at(offset_grad, (byte_values, np.arange(bank.shape[2])), pooled_grad)
        gradients.append(gradient)
    return [*gradients, np.maximum(pooled, 0).T @ logits_grad, logits_grad.sum(axis=0)]
