"""A text classifier that averages hashed subword embeddings and applies a linear softmax.

See Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification" (2017).
"""

from collections.abc import Sequence
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelspark.llm.kernels.texts import (
    lengths_to_bounds,
    segment_sums,
    iter_text_slices,
    split_words,
)

# Maximum subword length in characters, including the two word boundary markers.
MAX_SUBWORD_LENGTH = 4
# Learning rate of the output layer, relative to that of the averaged embedding.
OUTPUT_LEARNING_RATE = 0.02
# Grid search values for calibration.
SHARPNESS_GRID = np.geomspace(1 / 16, 8, 22)
PRIOR_SUBWORDS_GRID = (0.0, 4.0, 16.0, 64.0)

_SPACE = ord(" ")


class Classifier(NamedTuple):
    """Per-bucket embeddings and output layer weights. Bucket 0 is padding and is all zeros.

    Calibration multiplies the logits by ``sharpness`` and adds ``prior_subwords`` zero vectors to
    every average, which lowers confidence on short texts.
    """

    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    prior_subwords: float = 0.0


def hash_subwords(strings: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by subword length (rows) and start position (columns), and each string's column offsets.

    Hashing is case-insensitive, non-letter ASCII characters delimit words, and a subword must contain a letter.
    """
    lowered = pc.utf8_lower(strings)
    bounds = lengths_to_bounds(np.asarray(pc.utf8_length(lowered)) + 1)
    joined = (
        " "
        + " ".join(lowered.to_numpy(zero_copy_only=False))
        + " " * MAX_SUBWORD_LENGTH
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    is_letter = np.strings.isalpha(code_points.view("U1"))
    code_points = np.where(
        is_letter | (code_points > 127), code_points, np.uint32(_SPACE)
    )
    size = bounds[-1]
    buckets = np.empty((MAX_SUBWORD_LENGTH, size), np.uint32)
    hashes = np.ones(size, np.uint32)
    within_word = np.ones(size, bool)
    has_letter = np.zeros(size, bool)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (hashes ^ code_points[offset : offset + size]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        has_letter |= is_letter[offset : offset + size]
        if offset >= 2:
            within_word &= code_points[offset - 1 : offset - 1 + size] != _SPACE
        buckets[offset] = (hashes % np.uint32(n_buckets - 1) + np.uint32(1)) * (
            within_word & has_letter
        )
    return buckets, bounds


def compute_summed_logits(
    model: Classifier, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logits of each full text's summed embeddings, and its subword count."""
    words = split_words(texts)
    buckets, bounds = hash_subwords(words.vocabulary, len(model.embeddings))
    position_vectors = model.embeddings.take(buckets[0], axis=0)
    for row in buckets[1:]:
        position_vectors += model.embeddings.take(row, axis=0)
    word_vectors = segment_sums(position_vectors, bounds)
    subword_counts = segment_sums(np.count_nonzero(buckets, axis=0), bounds)
    text_vectors = segment_sums(word_vectors.take(words.codes, axis=0), words.bounds)
    logits = np.einsum("ij,jk->ik", text_vectors, model.output, dtype=np.float64)
    return logits, segment_sums(subword_counts[words.codes], words.bounds)


def predict_probabilities(
    model: Classifier, logits: np.ndarray, n_subwords: np.ndarray
) -> np.ndarray:
    """Return calibrated class probabilities from the output of :func:`compute_summed_logits`."""
    return _softmax(
        logits
        * (model.sharpness / np.maximum(n_subwords + model.prior_subwords, 1))[:, None]
    )


def train(
    texts: Sequence[str],
    labels: np.ndarray,
    shape: tuple[int, int, int],
    epochs: int,
    learning_rate: float,
    seed: int,
) -> Classifier:
    """Train with SGD on the cross-entropy loss, one text at a time, with linear learning rate decay.

    ``shape`` is (buckets, dimensions, classes). Embeddings are initialized to zero, so subwords
    unseen in training do not favor any class.
    """
    n_buckets, dimensions, n_classes = shape
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((n_buckets, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, n_classes)).astype(np.float32)
    examples = [
        (*bag, label)
        for bag, label in zip(_build_subword_bags(texts, n_buckets), labels)
        if len(bag[0])
    ]
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step_size, example_idx in zip(
        np.linspace(learning_rate, 0, len(order), endpoint=False).tolist(), order
    ):
        buckets, weights, label = examples[example_idx]
        bag_embeddings = embeddings.take(buckets, axis=0)
        average = weights @ bag_embeddings
        error = _softmax(average @ output)
        error[label] -= 1
        # Normalize so that the update to the averaged embedding is independent of text length.
        embeddings[buckets] = bag_embeddings - np.outer(
            weights * (step_size / (weights @ weights)), output @ error
        )
        output -= np.outer(average, error * (step_size * OUTPUT_LEARNING_RATE))
    return Classifier(embeddings, output)


def calibrate(
    model: Classifier, texts: Sequence[str], labels: np.ndarray
) -> Classifier:
    """Return the model with the calibration parameters that maximize the likelihood of the held-out labels.

    Labels are smoothed by one pseudo-example, so that perfect held-out accuracy does not cause overconfidence.
    """
    logits, n_subwords = compute_summed_logits(model, pa.array(texts, pa.string()))
    smoothing = 1 / (len(texts) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_likelihood(candidate: Classifier) -> float:
        return np.sum(
            targets
            * np.log(predict_probabilities(candidate, logits, n_subwords) + 1e-12)
        )

    grid = product(SHARPNESS_GRID.tolist(), PRIOR_SUBWORDS_GRID)
    return max(
        (
            model._replace(sharpness=scale, prior_subwords=prior)
            for scale, prior in grid
        ),
        key=log_likelihood,
    )


def _build_subword_bags(
    texts: Sequence[str], n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct subword buckets and their relative frequencies."""
    bags = []
    for text_slice in iter_text_slices([pa.array(texts, pa.string())]):
        buckets, bounds = hash_subwords(text_slice, n_buckets)
        for start, stop in pairwise(bounds):
            text_buckets = buckets[:, start:stop]
            unique_buckets, counts = np.unique(
                text_buckets[text_buckets > 0], return_counts=True
            )
            bags.append((unique_buckets, (counts / counts.sum()).astype(np.float32)))
    return bags


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
