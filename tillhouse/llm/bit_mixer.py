"""Vectorised logistic context mixing over arrays of byte windows.

A window packs a byte and the preceding `CONTEXT_BYTES` into one integer. For each of the byte's
eight bits, one predictor per context length looks up how often 0 and 1 followed that exact context.
Their log odds are mixed with gate-selected weights, and an adaptive probability map (APM) refines
the result. Based on Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression"
(2005).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import concat_ranges
from tillhouse.llm.bit_counts import BitCounts
from tillhouse.llm.text import SEPARATOR, sliding_uint64, separated_bytes

CONTEXT_BYTES = 4

_PREDICTORS = CONTEXT_BYTES + 1
_PRIOR_COUNT = np.float32(0.4)
# The gate combines the bit position with the number of predictors that reach this count.
_CONFIDENT_COUNT = 8
_NUM_WEIGHT_SETS = 8 * (_PREDICTORS + 1)
# The APM stores one correction per integer log-odds value and partial byte.
_MAX_LOG_ODDS = 16
_KNOTS = 2 * _MAX_LOG_ODDS + 2
_MAP_OFFSET = _NUM_WEIGHT_SETS * _PREDICTORS
_BITS_LEFT = np.arange(8, 0, -1)

_LEARNING_RATE = 0.05
_TRAINING_BATCH_SIZE = 128
_PREDICTION_BATCH_SIZE = 2048

# During scoring, per-text weights are updated after every block and reset for each segment.
SEGMENT_BYTES = 4096
BLOCK_BYTES = 32
ADAPTATION_RATE = np.float32(0.003)
_LANES = 32
_MAX_FINAL_LOG_ODDS = np.float32(20)


@dataclass(frozen=True)
class MixingModel:
    """The observed bit `counts`, with the mixer weights and the APM in `parameters`."""

    counts: BitCounts
    parameters: np.ndarray


class Prediction(NamedTuple):
    """Log odds of a 1 per window and bit: the dot product of `features` and their parameters."""

    bits: np.ndarray
    log_odds: np.ndarray
    places: np.ndarray
    features: np.ndarray


def initial_parameters() -> np.ndarray:
    """Return uniform predictor weights and an identity APM."""
    parameters = np.zeros(_MAP_OFFSET + 256 * _KNOTS, np.float32)
    parameters[:_MAP_OFFSET] = 1 / _PREDICTORS
    return parameters


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a window for every byte and end-of-text marker, and the window count per text."""
    data, offsets = separated_bytes(pc.ascii_lower(texts), CONTEXT_BYTES)
    windows = sliding_uint64(
        np.append(np.full(CONTEXT_BYTES, SEPARATOR, np.uint8), data)
    )
    is_target = np.ones(len(data), bool)
    is_target[offsets[1:, None] - np.arange(1, CONTEXT_BYTES)] = False
    windows = windows[: len(data)][is_target]
    windows &= np.uint64(256 ** (CONTEXT_BYTES + 1) - 1)
    return windows, np.diff(offsets) - (CONTEXT_BYTES - 1)


def window_grams(windows: np.ndarray) -> np.ndarray:
    """Pack the context length, context and next byte into one gram per predictor and window."""
    windows = windows.view(np.int64)
    lengths = np.arange(_PREDICTORS)[:, None]
    contexts = (windows & 256**CONTEXT_BYTES - 1) >> 8 * (CONTEXT_BYTES - lengths)
    return (lengths << 8 * CONTEXT_BYTES | contexts) << 8 | windows >> 8 * CONTEXT_BYTES


def predict(
    model: MixingModel, windows: np.ndarray, leave_out: bool = False
) -> Prediction:
    """Predict the bits of each window, using leave-one-out counts if `leave_out` is set."""
    byte = (windows >> np.uint64(8 * CONTEXT_BYTES)).view(np.int64)[:, None]
    partial_byte = (byte | 256) >> _BITS_LEFT
    bits = byte >> (_BITS_LEFT - 1) & 1
    counts = model.counts.look_up(window_grams(windows).ravel())
    zeros, ones = np.moveaxis(counts.reshape(_PREDICTORS, -1, 8, 2), -1, 0)
    if leave_out:
        zeros = zeros - (bits == 0)
        ones = ones - (bits == 1)
    inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
    gates = 8 * (zeros + ones >= _CONFIDENT_COUNT).sum(axis=0) + np.arange(8)
    weight_indices = gates * _PREDICTORS + np.arange(_PREDICTORS)[:, None, None]
    mixed = (model.parameters[weight_indices] * inputs).sum(axis=0)

    frac, knot = np.modf(mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS) + _MAX_LOG_ODDS)
    lower = _MAP_OFFSET + partial_byte * _KNOTS + knot.astype(np.int64)
    refined = (
        mixed
        + model.parameters[lower] * (1 - frac)
        + model.parameters[lower + 1] * frac
    )
    param_indices = np.concatenate((weight_indices, [lower, lower + 1]))
    return Prediction(
        bits, refined, param_indices, np.concatenate((inputs, [1 - frac, frac]))
    )


def learn_online(
    counts: BitCounts, windows: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run AdaGrad over the windows in order and return the parameters and their usage weights."""
    model = MixingModel(counts, initial_parameters())
    num_params = len(model.parameters)
    grad_sq_sum = np.ones(num_params)
    usage = np.zeros(num_params)
    for start in range(0, len(windows), _TRAINING_BATCH_SIZE):
        batch = slice(start, start + _TRAINING_BATCH_SIZE)
        bits, log_odds, param_indices, features = predict(
            model, windows[batch], leave_out=True
        )
        errors = bits - (1 + np.tanh(log_odds / 2)) / 2
        weighted = features * occurrences[batch, None]
        gradient = np.bincount(
            param_indices.ravel(), (weighted * errors).ravel(), num_params
        )
        usage += np.bincount(
            param_indices.ravel(), np.abs(weighted).ravel(), num_params
        )
        grad_sq_sum += gradient**2
        model.parameters[:] += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return model.parameters, usage


def code_lengths(model: MixingModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code length in bits and the symbol count of each text.

    A final mixer combines the model with its order-1 predictor, using one pair of weights per bit
    position. It starts with all weight on the model and adapts to the text online, so every bit
    is predicted from earlier bits only.
    """
    windows, symbol_counts = text_windows(texts)
    encoded = pa.array(windows).dictionary_encode()
    window_ids = encoded.indices.to_numpy()
    log_odds = _observed_bit_log_odds(model, encoded.dictionary.to_numpy())

    segment_counts = -(-symbol_counts // SEGMENT_BYTES)
    text_indices = np.arange(len(texts)).repeat(segment_counts)
    segment_offsets = SEGMENT_BYTES * concat_ranges(0, segment_counts)
    lengths = np.minimum(symbol_counts[text_indices] - segment_offsets, SEGMENT_BYTES)
    starts = np.cumsum(lengths) - lengths
    # Batch segments of similar length together, one per lane.
    order = np.argsort(lengths)
    costs = np.zeros(len(lengths))
    for lanes in np.split(order, range(_LANES, len(order), _LANES)):
        steps = np.arange(-(-lengths[lanes[-1]] // BLOCK_BYTES) * BLOCK_BYTES)[:, None]
        indices = window_ids.take(starts[lanes] + steps, mode="clip")
        indices[steps >= lengths[lanes]] = len(log_odds) - 1
        costs[lanes] = _adaptive_costs(log_odds, indices) - 8 * (
            len(steps) - lengths[lanes]
        )
    return np.bincount(text_indices, costs, len(texts)), symbol_counts


def _observed_bit_log_odds(model: MixingModel, windows: np.ndarray) -> np.ndarray:
    """Return both inputs of the final mixer as log odds of the observed bit.

    An extra trailing entry has zero log odds and pads lanes at a cost of one bit per padding bit.
    """
    observed = np.zeros((len(windows) + 1, 8, 2), np.float32)
    # Sorting the windows makes duplicate grams adjacent, so they are looked up only once.
    order = np.argsort(windows)
    for start in range(0, len(windows), _PREDICTION_BATCH_SIZE):
        batch = order[start : start + _PREDICTION_BATCH_SIZE]
        bits, log_odds, _, features = predict(model, windows[batch])
        signs = (2 * bits - 1).astype(np.float32)
        observed[batch, :, 0], observed[batch, :, 1] = (
            log_odds * signs,
            features[1] * signs,
        )
    return observed


def _adaptive_costs(log_odds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each lane, a column of `indices` into `log_odds`."""
    weights = np.zeros((8 * indices.shape[1], 2), np.float32)
    weights[:, 0] = 1
    costs = np.zeros(len(weights))
    for start in range(0, len(indices), BLOCK_BYTES):
        inputs = log_odds.take(indices[start : start + BLOCK_BYTES], axis=0).reshape(
            BLOCK_BYTES, -1, 2
        )
        terms = inputs * -weights
        error_odds = terms[..., 0] + terms[..., 1]
        np.exp(
            error_odds.clip(-_MAX_FINAL_LOG_ODDS, _MAX_FINAL_LOG_ODDS, out=error_odds),
            out=error_odds,
        )
        inverse_probs = error_odds + 1
        # Take one logarithm per four probabilities; clipping the odds keeps their product finite.
        costs += np.log2(
            inverse_probs.reshape(4, BLOCK_BYTES // 4, -1).prod(axis=0)
        ).sum(axis=0)
        errors = np.divide(error_odds, inverse_probs, out=error_odds)
        for column in range(2):
            weights[:, column] += ADAPTATION_RATE * np.einsum(
                "ij,ij->j", inputs[..., column], errors
            )
    return costs.reshape(-1, 8).sum(axis=1)
