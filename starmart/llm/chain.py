"""A classifier chain of sparse logistic regressions (Read et al., 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starmart.llm.training import prior_logit, sigmoid


@dataclass(frozen=True)
class TrainingConfig:
    """``miss_cost`` is the cost of a false negative on a rare category, relative to a false positive."""

    folds: int = 5
    penalty: float = 0.1
    miss_cost: float = 4.0
    steps: int = 200


@dataclass(frozen=True)
class SparseFeatures:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, residuals: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * residuals[self.rows], self.shape[1]
        )

    def of_rows(self, row_mask: np.ndarray) -> SparseFeatures:
        entry_mask = row_mask[self.rows]
        new_row_indices = np.cumsum(row_mask) - 1
        return SparseFeatures(
            new_row_indices[self.rows[entry_mask]],
            self.columns[entry_mask],
            self.values[entry_mask],
            (int(row_mask.sum()), self.shape[1]),
        )

    def with_column(self, values: np.ndarray) -> SparseFeatures:
        num_rows, num_cols = self.shape
        return SparseFeatures(
            np.append(self.rows, np.arange(num_rows)),
            np.append(self.columns, np.full(num_rows, num_cols)),
            np.append(self.values, values),
            (num_rows, num_cols + 1),
        )


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: SparseFeatures, labels: np.ndarray, config: TrainingConfig
    ) -> LinearModel:
        """Fit an elastic-net logistic regression using accelerated proximal gradient descent.

        Features must be non-negative. Each weight's step size comes from a bound on its curvature.
        """
        if not len(labels):
            return cls(np.zeros(features.shape[1]), prior_logit(labels))
        design = features.with_column(np.ones(len(labels)))
        sample_weights = np.where(labels, config.miss_cost, 1)
        curvatures = (
            design.transposed_times(
                sample_weights * design.times(np.ones(design.shape[1]))
            )
            / 4
        )
        step_sizes = 1 / np.maximum(curvatures, 1e-9)
        shrinkage = np.append(config.penalty * step_sizes[:-1], 0)
        weights = lookahead = np.append(
            np.zeros(features.shape[1]), prior_logit(labels)
        )
        for step in range(config.steps):
            residuals = sample_weights * (labels - sigmoid(design.times(lookahead)))
            updated = lookahead + step_sizes * design.transposed_times(residuals)
            updated = (updated - np.clip(updated, -shrinkage, shrinkage)) / (
                1 + shrinkage
            )
            weights, lookahead = updated, updated + step / (step + 3) * (
                updated - weights
            )
        return cls(weights[:-1], float(weights[-1]))

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return sigmoid(self.intercept + features.times(self.weights))


def predict_out_of_fold(
    features: SparseFeatures, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Predict each row's probability with a model trained on the other folds."""
    predictions = np.empty(len(labels))
    for fold in range(config.folds):
        holdout_mask = np.arange(len(labels)) % config.folds == fold
        model = LinearModel.fit(
            features.of_rows(~holdout_mask), labels[~holdout_mask], config
        )
        predictions[holdout_mask] = model.probabilities(features.of_rows(holdout_mask))
    return predictions


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, each using the preceding models' probabilities as extra features."""

    links: tuple[LinearModel, ...]

    @classmethod
    def fit(
        cls,
        features: SparseFeatures,
        labels: np.ndarray,
        config: TrainingConfig = TrainingConfig(),
    ) -> ClassifierChain:
        """Fit one model per column of ``labels``, in column order.

        Later models train on out-of-fold probabilities, whose errors resemble those on unseen
        texts. True labels or in-sample predictions would make them over-rely on earlier models.
        """
        models = []
        for category_labels in labels.T:
            models.append(LinearModel.fit(features, category_labels, config))
            if len(models) < labels.shape[1]:
                features = features.with_column(
                    predict_out_of_fold(features, category_labels, config)
                )
        return cls(tuple(models))

    def probabilities(self, features: SparseFeatures) -> list[np.ndarray]:
        predictions = []
        for model in self.links:
            predictions.append(model.probabilities(features))
            features = features.with_column(predictions[-1])
        return predictions
