"""Ordinary least squares in a single pass."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Singular values below this fraction of the largest are treated as rounding noise.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Regress `target` on a few non-null `features` with an intercept and return the prediction.

    Spark aggregates the means and covariances, and the small system is solved by pseudo-inverse.
    Unlike MLlib's iterative fallback, this stays exact for constant and collinear features.
    """
    columns = [*features, target]
    means, covariances = df.selectExpr(
        f"array({', '.join(f'avg(double({name}))' for name in columns)})",
        f"array({', '.join(f'covar_pop({a}, {b})' for a in features for b in columns)})",
    ).first()
    if means[-1] is None:
        return lit(None).cast("double")

    cov_matrix = np.array(covariances).reshape(len(features), len(columns))
    feature_cov = cov_matrix[:, :-1]
    target_cov = cov_matrix[:, -1]
    scales = np.sqrt(np.diag(feature_cov))
    scales[scales == 0] = 1
    correlations = feature_cov / np.outer(scales, scales)
    weights = (
        np.linalg.pinv(correlations, _COLLINEARITY_TOLERANCE)
        @ (target_cov / scales)
        / scales
    )
    return sum(
        (
            (col(name) - mean) * float(weight)
            for name, mean, weight in zip(features, means[:-1], weights, strict=True)
        ),
        start=lit(means[-1]),
    )
