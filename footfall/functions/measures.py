"""Forecast error metrics and quantiles. Rows without a prediction are ignored."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, sqrt

# Approximate quantiles have a relative rank error of at most 1/10,000.
_QUANTILE_ACCURACY = 10_000


def absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute difference between the actual and predicted values."""
    return F.abs(actual - predicted)


def squared_error(actual: Column, predicted: Column) -> Column:
    """Return the squared difference between the actual and predicted values."""
    return (actual - predicted) * (actual - predicted)


def mae(actual: str, predicted: str) -> Column:
    """Return an aggregate expression for the mean absolute error between two columns."""
    return avg(absolute_error(col(actual), col(predicted)))


def rmse(actual: str, predicted: str) -> Column:
    """Return an aggregate expression for the root mean squared error between two columns."""
    return sqrt(avg(squared_error(col(actual), col(predicted))))


def error_summary(actual: str, predicted: str) -> list[Column]:
    """Return aggregate expressions for ``n_obs``, ``mae`` and ``rmse``."""
    return [
        count("*").alias("n_obs"),
        mae(actual, predicted).alias("mae"),
        rmse(actual, predicted).alias("rmse"),
    ]


def approx_quantiles(column: str, levels: Mapping[str, float]) -> list[Column]:
    """Return one aggregate expression per named quantile, all from a single mergeable sketch."""
    quantiles = percentile_approx(column, list(levels.values()), _QUANTILE_ACCURACY)
    return [quantiles[i].alias(name) for i, name in enumerate(levels)]
