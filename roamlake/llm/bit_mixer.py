"""Logistic context mixing (Mahoney, 2005), vectorized over arrays of byte n-grams.

An n-gram packs a target byte (lowest) and the preceding ``CONTEXT_BYTES`` bytes into an integer. The target's eight
bits are predicted in sequence. Each context order has a hash table of zero and one counts for the next bit. Their
logits are mixed using a weight set selected by a gate, and an adaptive probability map (APM) refines the result.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple, TypeVar

import numpy as np

Integers = TypeVar("Integers")

# Prime hash table sizes for contexts of 0 to 4 bytes.
TABLE_SIZES = (257, 65_537, 524_287, 2_097_143, 4_194_301)
TABLE_OFFSETS = (0, *itertools.accumulate(TABLE_SIZES))
ORDERS = range(len(TABLE_SIZES))
CONTEXT_BYTES = ORDERS[-1]
CONTEXT_MULTIPLIER = 1_540_483_477
PSEUDO_COUNT = 0.2
# The gate depends on the bit position and the counts of the two longest contexts, bucketed by these thresholds.
EVIDENCE_THRESHOLDS = np.array([1, 3, 10, 50, 500])
NUM_GATES = 8 * (len(EVIDENCE_THRESHOLDS) + 1) ** 2
NUM_INPUTS = len(ORDERS) + 1
# For each partial byte, the APM stores a correction at every integer logit up to this magnitude.
APM_MAX_LOGIT = 12
APM_KNOTS = 2 * APM_MAX_LOGIT + 2
NUM_MIXER_WEIGHTS = NUM_GATES * NUM_INPUTS
NUM_PARAMS = NUM_MIXER_WEIGHTS + 256 * APM_KNOTS
LEARNING_RATE = 0.05
TRAINING_BATCH_SIZE = 256
SCORING_BATCH_SIZE = 2_048


def context_slot(order: int, context: Integers, partial_byte: Integers) -> Integers:
    """Return a context's count table index, for arrays or Spark columns. A partial byte is a 1 then the bits so far."""
    multiplier = 256 if order < 2 else CONTEXT_MULTIPLIER
    return (
        TABLE_OFFSETS[order]
        + (context * multiplier + partial_byte) % TABLE_SIZES[order]
    )


def initial_params() -> np.ndarray:
    """Return the initial parameter vector: uniform mixer weights for each gate, followed by zeroed APM corrections."""
    weights = np.tile([1 / len(ORDERS)] * len(ORDERS) + [0], NUM_GATES)
    return np.concatenate([weights, np.zeros(NUM_PARAMS - NUM_MIXER_WEIGHTS)]).astype(
        np.float32
    )


class BitPrediction(NamedTuple):
    """Bit predictions, with the targets and intermediate values needed to compute the gradient."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    past_knot: np.ndarray
    refined: np.ndarray


def predict_bits(
    ngrams: np.ndarray, counts: np.ndarray, params: np.ndarray, is_counted: bool = False
) -> BitPrediction:
    """Predict the bits of each n-gram's last byte. If ``is_counted``, exclude its own occurrence (leave-one-out)."""
    bit_prefixes = ((ngrams[:, None] & 255) | 256) >> np.arange(7, -1, -1)
    bits = (bit_prefixes & 1).ravel().astype(np.float32)
    partial_bytes = bit_prefixes >> 1
    inputs = np.ones((len(bits), NUM_INPUTS), np.float32)
    gates = np.tile(np.arange(8), len(ngrams))
    for order in ORDERS:
        slots = context_slot(
            order, (ngrams[:, None] >> 8) & (256**order - 1), partial_bytes
        ).ravel()
        zeros, ones = counts.take(slots, axis=0).astype(np.float32).T
        if is_counted:
            zeros, ones = zeros - (1 - bits), ones - bits
        inputs[:, order] = np.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT))
        if order >= CONTEXT_BYTES - 1:
            context_counts = zeros + ones
            gates = gates * (len(EVIDENCE_THRESHOLDS) + 1) + sum(
                context_counts >= threshold
                for threshold in EVIDENCE_THRESHOLDS.tolist()
            )
    mixed_logits = np.einsum(
        "ij,ij->i",
        inputs,
        params[:NUM_MIXER_WEIGHTS].reshape(NUM_GATES, NUM_INPUTS).take(gates, axis=0),
    )
    apm_position = np.clip(mixed_logits, -APM_MAX_LOGIT, APM_MAX_LOGIT) + APM_MAX_LOGIT
    knots = (
        NUM_MIXER_WEIGHTS + partial_bytes.ravel() * APM_KNOTS + apm_position.astype(int)
    )
    interp_weight = apm_position - np.floor(apm_position)
    refined_logits = (
        mixed_logits
        + (1 - interp_weight) * params.take(knots)
        + interp_weight * params.take(knots + 1)
    )
    return BitPrediction(
        bits, inputs, gates, mixed_logits, knots, interp_weight, refined_logits
    )


def code_lengths(
    ngrams: np.ndarray, counts: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Return the code length, in bits, of each n-gram's last byte."""
    lengths = np.empty(len(ngrams), np.float32)
    for start in range(0, len(ngrams), SCORING_BATCH_SIZE):
        batch = slice(start, start + SCORING_BATCH_SIZE)
        prediction = predict_bits(ngrams[batch], counts, params)
        lengths[batch] = np.logaddexp(
            0, (1 - 2 * prediction.bits) * prediction.refined
        ).reshape(-1, 8).sum(axis=1) / np.log(2)
    return lengths


def learn(
    ngrams: np.ndarray, sample_weights: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one AdaGrad epoch over n-grams included in ``counts``. Return the parameters and each one's gradient norm."""
    params = initial_params()
    squared_grad_sum = np.zeros(NUM_PARAMS)
    for start in range(0, len(ngrams), TRAINING_BATCH_SIZE):
        batch = slice(start, start + TRAINING_BATCH_SIZE)
        gradient = _gradient(
            predict_bits(ngrams[batch], counts, params, is_counted=True),
            np.repeat(sample_weights[batch], 8),
        )
        squared_grad_sum += gradient**2
        params -= LEARNING_RATE * gradient / np.sqrt(1 + squared_grad_sum)
    return params, np.sqrt(squared_grad_sum)


def _gradient(prediction: BitPrediction, sample_weights: np.ndarray) -> np.ndarray:
    """Compute the log loss gradient. The mixer and the APM are each trained on the loss of their own output."""

    def compute_errors(logits: np.ndarray) -> np.ndarray:
        return sample_weights * (0.5 + 0.5 * np.tanh(logits / 2) - prediction.bits)

    weight_indices = prediction.gates[:, None] * NUM_INPUTS + np.arange(NUM_INPUTS)
    apm_errors = compute_errors(prediction.refined)
    return (
        np.bincount(
            weight_indices.ravel(),
            (compute_errors(prediction.mixed)[:, None] * prediction.inputs).ravel(),
            NUM_PARAMS,
        )
        + np.bincount(
            prediction.knots, apm_errors * (1 - prediction.past_knot), NUM_PARAMS
        )
        + np.bincount(
            prediction.knots + 1, apm_errors * prediction.past_knot, NUM_PARAMS
        )
    )
