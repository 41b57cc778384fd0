"""Linear regression that is robust to outliers in both the label and the features.

It minimises the Cauchy loss by iteratively reweighted least squares (IRLS), and also downweights
high-leverage rows, whose features lie far from their medians. Each iteration is one aggregation.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A residual of this many interquartile ranges (IQRs) of the label halves a sample's weight.
RESIDUAL_SCALE = 2.0
# A feature this many of its IQRs from its median halves a sample's weight.
INPUT_SCALE = 10.0
# A small L2 penalty handles collinear and constant features.
RIDGE = 1e-4
# The fit has converged when no coefficient changes by more than this fraction of the label's IQR.
TOLERANCE = 2e-3


class RobustLinearModel(NamedTuple):
    """Column expressions for a row's predicted value and its final training weight."""

    value: Column
    weight: Column


def fit_robust_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, weight_col: str
) -> RobustLinearModel:
    """Regress ``label_col`` on ``feature_cols``, imputing null features with their median."""
    columns = [*feature_cols, label_col]
    quartiles = [
        q or [0.0] * 3
        for q in train_df.approxQuantile(columns, [0.25, 0.5, 0.75], 1e-4)
    ]
    medians = [median for _, median, _ in quartiles]
    iqrs = [max(q3 - q1, 1.0) for q1, _, q3 in quartiles]
    *scaled_features, target = [
        f"(coalesce({name} - {median!r}D, 0) / {iqr!r}D)"
        for name, median, iqr in zip(columns, medians, iqrs)
    ]
    terms = ["1", *scaled_features]
    leverage_penalty = " + ".join(
        f"pow({term} / {INPUT_SCALE}D, 4)" for term in scaled_features
    )

    coefficients, max_change = np.zeros(len(terms)), np.inf
    while True:
        fitted = " + ".join(
            f"{c!r}D * {term}" for c, term in zip(coefficients.tolist(), terms)
        )
        residual_penalty = f"pow(({target} - ({fitted})) / {RESIDUAL_SCALE}D, 2)"
        weight = f"{weight_col} / (1 + {leverage_penalty}) / (1 + {residual_penalty})"
        if max_change <= TOLERANCE:
            return RobustLinearModel(
                F.expr(fitted) * iqrs[-1] + medians[-1], F.expr(weight)
            )

        products = [
            f"coalesce(sum(trust * {a} * {b}), 0)"
            for a in terms
            for b in (*terms, target)
        ]
        sums = (
            train_df.selectExpr(*columns, f"{weight} AS trust")
            .selectExpr(*products)
            .first()
        )
        moments = np.reshape(sums, (len(terms), -1))
        ridge = RIDGE * (1 + moments[0, 0]) * np.eye(len(terms))
        prev_coefficients, coefficients = coefficients, np.linalg.solve(
            moments[:, :-1] + ridge, moments[:, -1]
        )
        max_change = np.abs(coefficients - prev_coefficients).max()
