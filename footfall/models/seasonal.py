"""An interpretable baseline: group level x time-of-day factor x weekday factor.

The factors are estimated by iterative proportional fitting: they are rescaled in turn until fitted
and actual totals match for every group, period of the day and weekday. Group levels stay
distributed; only the totals of the 6 x 7 period-weekday cells are collected to the driver.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    try_divide,
    weekday,
    zip_with,
)

from footfall.functions import clock
from footfall.functions.clock import PERIODS_PER_DAY
from footfall.sources.scratch import materialize

log = logging.getLogger(__name__)

_DAYS_PER_WEEK = 7
_PERIODS_PER_WEEK = PERIODS_PER_DAY * _DAYS_PER_WEEK


@dataclass(frozen=True)
class SeasonalModel:
    """Each group's ``level``, the shared seasonal factors and the convergence status."""

    levels: DataFrame
    period_factors: np.ndarray
    weekday_factors: np.ndarray
    iterations: int
    converged: bool

    def predict(self, df: DataFrame, output_col: str = "fitted_ridership") -> DataFrame:
        """Add the prediction (level x period factor x weekday factor); null for unseen groups."""
        seasonal_factor = _to_seasonal_array(
            np.outer(self.period_factors, self.weekday_factors)
        )[_season_index()]
        joined_df = df.join(self.levels, "group_key", "left")
        return joined_df.select(
            *df.columns, (col("level") * seasonal_factor).alias(output_col)
        )


def fit_seasonal(
    series: DataFrame, tolerance: float = 1e-6, max_iterations: int = 100
) -> SeasonalModel:
    """Fit the baseline on a materialized series. Missing intervals are not treated as zeros.

    The series is pre-aggregated to one row per group; each iteration is one pass over those rows.
    """
    indexed_df = series.withColumn("cell", _season_index())
    actual = _sum_by_season(indexed_df, col("ridership_4h"))
    counts = array(
        *[count_if(col("cell") == cell) for cell in range(_PERIODS_PER_WEEK)]
    )
    total = F.sum("ridership_4h").alias("total")
    group_stats = materialize(
        indexed_df.groupBy("group_key").agg(total, counts.alias("counts")), "groups"
    )

    period_factors = np.ones(PERIODS_PER_DAY)
    weekday_factors = np.ones(_DAYS_PER_WEEK)
    for iteration in range(1, max_iterations + 1):
        seasonal_factors = np.outer(period_factors, weekday_factors)
        group_levels = group_stats.withColumn(
            "level", _estimate_level(seasonal_factors)
        )
        per_cell = group_levels.select(
            "level", posexplode("counts").alias("cell", "n_rows")
        )
        exposure = _sum_by_season(per_cell, col("level") * col("n_rows"))
        converged = all(
            np.allclose(
                (exposure * seasonal_factors).sum(axis),
                actual.sum(axis),
                rtol=tolerance,
                atol=0,
            )
            for axis in (0, 1)
        )
        model = SeasonalModel(
            group_levels.select("group_key", "level"),
            period_factors,
            weekday_factors,
            iteration,
            converged,
        )
        if converged:
            break
        period_factors = _safe_divide(actual.sum(axis=1), exposure @ weekday_factors)
        weekday_factors = _safe_divide(actual.sum(axis=0), period_factors @ exposure)

    log.log(
        logging.INFO if model.converged else logging.WARNING,
        "seasonal fit: %d iterations, totals %s",
        model.iterations,
        "agree" if model.converged else "do not agree",
    )
    return model


def _season_index() -> Column:
    return clock.period_of_day(col("datetime")) * _DAYS_PER_WEEK + weekday("datetime")


def _to_seasonal_array(values: np.ndarray) -> Column:
    return lit(values.ravel())


def _estimate_level(seasonal_factors: np.ndarray) -> Column:
    """Return the level at which a group's fitted total equals its actual total."""
    weighted = zip_with(
        "counts",
        _to_seasonal_array(seasonal_factors),
        lambda count, factor: count * factor,
    )
    expected = aggregate(weighted, lit(0.0), lambda acc, x: acc + x)
    return coalesce(try_divide("total", expected), lit(0.0))


def _sum_by_season(df: DataFrame, value: Column) -> np.ndarray:
    totals = dict(df.groupBy("cell").agg(F.sum(value)).collect())
    return np.reshape(
        [totals.get(cell, 0.0) for cell in range(_PERIODS_PER_WEEK)],
        (-1, _DAYS_PER_WEEK),
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
