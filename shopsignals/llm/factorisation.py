"""A second-order factorisation machine (Rendle, ICDM 2010) on sparse rows.

Feature ``i`` has a weight ``w_i`` and a latent vector ``v_i``. The margin of a row ``x`` is

    sum_i w_i x_i  +  sum_{i<j} <v_i, v_j> x_i x_j,

and the second sum equals ``(|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2``, which takes one pass.
Parameters are stored in one matrix with a column per feature: its weight, then its latent vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shopsignals.llm.training import sigmoid
from shopsignals.llm.words import concat_ranges


class SparseRows(NamedTuple):
    """Rows in CSR format. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` and must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        row_lengths = np.diff(self.bounds)[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], row_lengths)
        bounds = np.append(0, np.cumsum(row_lengths))
        return SparseRows(
            self.features[entry_indices], self.values[entry_indices], bounds
        )


def compute_margins(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the predicted log-odds for each row."""
    return _forward(parameters, rows)[0]


def run_adagrad(
    parameters: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    batches: np.ndarray,
    rate: float,
    weight_decay: float = 0.01,
) -> np.ndarray:
    """Return the parameters after one AdaGrad step on logistic loss per batch of row indices."""
    parameters, squared_grad_sums = parameters.copy(), np.ones_like(parameters)
    for row_indices in batches:
        batch = rows.take(row_indices)
        margin, terms, sums = _forward(parameters, batch)
        row_lengths = np.diff(batch.bounds)
        entry_grads = np.repeat(sums, row_lengths, axis=1) - terms
        entry_grads[0] = 1
        entry_grads *= (
            np.repeat(sigmoid(margin) - labels[row_indices], row_lengths) * batch.values
        )
        active_features, inverse_indices = np.unique(
            batch.features, return_inverse=True
        )
        gradient = np.array(
            [np.bincount(inverse_indices, grad) for grad in entry_grads]
        )
        gradient += weight_decay * parameters[:, active_features]
        squared_grad_sums[:, active_features] += gradient**2
        parameters[:, active_features] -= (
            rate * gradient / np.sqrt(squared_grad_sums[:, active_features])
        )
    return parameters


def _forward(parameters: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, ...]:
    terms = parameters.take(rows.features, axis=1) * rows.values
    sums = np.add.reduceat(terms, rows.bounds[:-1], axis=1, dtype=np.float64)
    sum_of_squares = np.add.reduceat(
        (terms[1:] ** 2).sum(axis=0), rows.bounds[:-1], dtype=np.float64
    )
    return sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2, terms, sums
