"""Estimate price drivers by ordinary least squares in a single aggregation pass."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    covar_pop,
    log,
    when,
)

from pricetrail.operators.json_fields import filter_without_pushdown
from pricetrail.schemas import INPUT_PRICE
from pricetrail.sources.table import Table

REGRESSION_TERMS = Table(
    "regression_terms",
    {
        "term": "string",
        "coefficient": "double",
        "model_count": "bigint",
        "r_squared": "double",
    },
)

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


class LinearFit(NamedTuple):
    """An OLS result. `coefficients` has the intercept first, and is all None without a unique fit."""

    row_count: int
    coefficients: list[float | None]
    r_squared: float | None


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Fit ordinary least squares. Unlike Spark ML, this reports when the solution is not unique."""
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, all_columns_vary, means, moments = df.agg(
        count("*"),
        array_min(array(*[F.min(name) < F.max(name) for name in columns])),
        array(*[avg(name) for name in columns]),
        array(*[covar_pop(columns[i], columns[j]) for i, j in pairs]),
    ).first()
    undetermined_fit = LinearFit(row_count, [None] * len(columns), None)
    if not all_columns_vary:
        return undetermined_fit

    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(pairs, moments):
        covariance[i, j] = covariance[j, i] = moment
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if np.linalg.eigvalsh(feature_corr)[0] < _COLLINEARITY_TOLERANCE:
        return undetermined_fit

    standardized_slopes = np.linalg.solve(feature_corr, target_corr)
    slopes = standardized_slopes * stddevs[-1] / stddevs[:-1]
    intercept = means[-1] - slopes @ means[:-1]
    r_squared = float(standardized_slopes @ target_corr)
    return LinearFit(row_count, [float(intercept), *slopes.tolist()], r_squared)


def fit_price_regression(models: DataFrame) -> DataFrame:
    """Regress the log input price on log context length, multimodality and moderation."""
    features = {
        "log_context": log("context_length"),
        "multimodal": when(col("modality") != "text->text", 1.0).otherwise(0.0),
        "moderated": when(col("is_moderated"), 1.0).otherwise(0.0),
    }
    priced = filter_without_pushdown(
        models, (col(INPUT_PRICE) > 0) & (col("context_length") > 0)
    )
    observations = priced.withColumns({**features, "log_price": log(INPUT_PRICE)})
    fit = fit_least_squares(observations, list(features), "log_price")
    terms = zip(["intercept", *features], fit.coefficients)
    return REGRESSION_TERMS.from_rows(
        models.sparkSession, [(*term, fit.row_count, fit.r_squared) for term in terms]
    )
