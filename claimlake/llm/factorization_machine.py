"""A second-order factorization machine (Rendle, 2010) with logistic loss."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from claimlake.llm.arrays import sigmoid
from claimlake.llm.sparse import SparseRows, SpilledRows
from claimlake.llm.training import Adam

_STEPS, _BATCH_ROWS, _RATE = 600, 1024, 0.1

Matrix = np.ndarray | SparseRows


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with a bias, linear weights, and pairwise interactions weighted by inner products of ``factors`` rows."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Matrix | SpilledRows,
        labels: np.ndarray,
        rank: int,
        sparsity: float,
        shrinkage: float,
    ) -> FactorizationMachine:
        """Minimise the total loss plus L1 (``sparsity``) and L2 (``shrinkage``) penalties on weights and factors.

        L1 applies only to the weights and L2 only to the factors. If either class is missing from the training data,
        the model predicts the smoothed positive rate for every row.
        """
        n_rows, n_features = features.shape
        positive_rate = (labels.sum() + 0.5) / (n_rows + 1.5)
        zeros = (
            np.zeros(shape, np.float32) for shape in (n_features, (n_features, rank))
        )
        model = cls(
            np.log([positive_rate / (1 - positive_rate)], dtype=np.float32), *zeros
        )
        if not 0 < labels.sum() < n_rows:
            return model

        rng = np.random.default_rng(0)
        model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
        linear_optimiser = Adam([model.bias, model.weights], _RATE, _STEPS)
        factor_optimiser = Adam([model.factors], _RATE / 5, _STEPS)
        for _ in range(_STEPS):
            batch = rng.choice(n_rows, min(n_rows, _BATCH_ROWS), replace=False)
            bias_grad, weights_grad, factors_grad = model._batch_gradients(
                features, labels, batch
            )
            linear_optimiser.step(
                [bias_grad, weights_grad + sparsity / n_rows * np.sign(model.weights)]
            )
            factor_optimiser.step(
                [factors_grad + 2 * shrinkage / n_rows * model.factors]
            )
        return model

    def margins(self, features: Matrix) -> np.ndarray:
        """Return the positive-class log odds of each row. Pairwise terms take time linear in the number of features."""
        return self._margins(features, features**2, features @ self.factors)

    def gradients(
        self, features: Matrix, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean loss with respect to the bias, weights and factors."""
        squared_features = features**2
        factor_sums = features @ self.factors
        errors = (
            (sigmoid(self._margins(features, squared_features, factor_sums)) - labels)
            / len(labels)
        ).astype(features.dtype)
        sum_term_grad = ((errors * factor_sums.T) @ features).T
        return (
            errors.sum(keepdims=True),
            errors @ features,
            sum_term_grad - (errors @ squared_features)[:, None] * self.factors,
        )

    def _batch_gradients(
        self, features: Matrix | SpilledRows, labels: np.ndarray, batch: np.ndarray
    ) -> list:
        """Compute `gradients` for the rows in ``batch``, reading spilled rows in chunks."""
        totals = [
            np.zeros_like(param) for param in (self.bias, self.weights, self.factors)
        ]
        for chunk in (
            features.parts(batch) if isinstance(features, SpilledRows) else [batch]
        ):
            for total, gradient in zip(
                totals, self.gradients(features[chunk], labels[chunk])
            ):
                total += len(chunk) / len(batch) * gradient
        return totals

    def _margins(
        self, features: Matrix, squared_features: Matrix, factor_sums: np.ndarray
    ) -> np.ndarray:
        interactions = (factor_sums**2).sum(axis=1) - squared_features @ np.einsum(
            "ij,ij->i", self.factors, self.factors
        )
        return self.bias + features @ self.weights + interactions / 2
