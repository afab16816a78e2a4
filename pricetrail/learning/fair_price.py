"""Estimate a model's fair price from its capabilities and provider.

A ridge regression predicts the log input price from capabilities. A provider's mean residual is
then added, shrunk towards zero if it has few models. Models are split into folds by id and
predicted out of fold, so no model's price leaks into its own estimate.
"""

from __future__ import annotations

from functools import partial
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from pricetrail.functions.labels import KNOWN_MODALITIES
from pricetrail.functions.prices import paid
from pricetrail.schemas import INPUT_PRICE
from pricetrail.session import checkpoint, run_concurrently

# The staged columns that describe a model.
FEATURE_COLUMNS = (
    "provider",
    "context_length",
    "max_completion_tokens",
    "input_modalities",
    "output_modalities",
    "is_moderated",
    "model_created_at",
)

FOLDS = 5
_RIDGE_PENALTY = 0.01

# Shrinkage strength: a provider with this many priced models has its mean residual halved.
_PROVIDER_PRIOR_MODELS = 10

# The smallest and largest storable prices, on a log scale.
_LOG_PRICE_RANGE = (log(1e-6), log(1e12))


def estimate_fair_prices(models: DataFrame) -> DataFrame:
    """Return each model's actual and estimated input price. Expects one row per model."""
    features = _feature_expressions()
    examples = checkpoint(
        models.select(
            "model_id",
            "provider",
            col(INPUT_PRICE).alias("actual_input_price"),
            F.log(paid(INPUT_PRICE)).alias("log_price"),
            pmod(xxhash64("model_id"), FOLDS).cast("int").alias("fold"),
            *[
                F.expr(f"CAST({expr} AS double) AS {name}")
                for name, expr in features.items()
            ],
        )
    )
    priced = examples.where("log_price IS NOT NULL")
    priced_folds = set(priced.agg(collect_set("fold")).first()[0])
    predict_fold = partial(_predict_out_of_fold, priced, list(features), priced_folds)
    fold_tasks = [partial(predict_fold, fold) for fold in range(FOLDS)]
    predictions = run_concurrently(models.sparkSession, *fold_tasks)

    def estimate_provider_effect(fold: int) -> Column:
        residual = when(col("fold") != fold, col("log_price") - predictions[fold])
        return F.sum(residual) / (count(residual) + _PROVIDER_PRIOR_MODELS)

    provider_effects = priced.groupBy("provider").agg(
        array(*map(estimate_provider_effect, range(FOLDS))).alias("effects")
    )
    fold = col("fold")
    estimate = array(*predictions)[fold] + coalesce(col("effects")[fold], lit(0.0))
    lower_bound, upper_bound = map(lit, _LOG_PRICE_RANGE)
    estimate = exp(greatest(lower_bound, least(upper_bound, estimate)))
    return examples.join(provider_effects, "provider", "left").select(
        "model_id",
        "actual_input_price",
        when(lit(bool(priced_folds)), estimate).alias("estimated_input_price"),
    )


def _feature_expressions() -> dict[str, str]:
    """Return the SQL for each feature. Nullable numeric features get a missing-value indicator."""
    numeric_features = {
        "log_context": "ln(context_length)",
        "log_completion": "ln(max_completion_tokens)",
        # Implausible dates are data errors, and such outliers would dominate a linear fit.
        "created": "if(year(model_created_at) BETWEEN 2015 AND 2050,"
        " unix_seconds(model_created_at) / 1e8, NULL)",
    }
    features = {"moderated": "is_moderated <=> true"}
    for name, expr in numeric_features.items():
        features[name] = f"coalesce({expr}, 0)"
        features[f"lacks_{name}"] = f"{expr} IS NULL"
    for direction in ("input", "output"):
        for modality in KNOWN_MODALITIES:
            has_modality = f"array_contains({direction}_modalities, '{modality}')"
            features[f"{direction}_{modality}"] = f"{has_modality} <=> true"
    return features


def _predict_out_of_fold(
    priced: DataFrame, features: list[str], priced_folds: set[int], fold: int
) -> Column:
    """Predict the log price from a fit on the other folds, or 0 ($1) if they have no prices."""
    if not priced_folds - {fold}:
        return lit(0.0)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    regression = LinearRegression(
        labelCol="log_price", regParam=_RIDGE_PENALTY, solver="normal"
    )
    fit = regression.fit(assembler.transform(priced.where(col("fold") != fold)))
    terms = [
        f"{name} * {float(slope)!r}D" for name, slope in zip(features, fit.coefficients)
    ]
    return F.expr(" + ".join([f"{fit.intercept!r}D", *terms]))
