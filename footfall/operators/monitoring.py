"""Join predictions to actuals and build the per-group and global monitoring tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from footfall.functions import clock, measures, parsing
from footfall.operators.readings import counter_deltas
from footfall.operators.series import build_same_day_actuals
from footfall.operators.skew import detect_hot_keys, salted_join
from footfall.schemas import SERIES_KEY_COLUMNS

_TOTAL_COLUMNS = ("n_obs", "n_scored", "abs_error", "squared_error", "actual_ridership")


def monitoring_date() -> Column:
    """Return the reporting date of a prediction-actual pair."""
    return clock.day_of("datetime").alias("monitoring_date")


def join_actuals(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Inner join predictions to actuals on group and timestamp, adding absolute and squared errors.

    Unmatched rows on either side are dropped, and duplicate predictions each produce a row. NaN and
    infinite predictions become null, as do their errors.
    """
    actual = col("actual_ridership")
    predicted = col("predicted_ridership")
    # Force a sort-merge join: both sides compress so well that Spark would broadcast millions of rows.
    return (
        salted_join(
            predictions,
            actuals.hint("merge"),
            SERIES_KEY_COLUMNS,
            detect_hot_keys(predictions, SERIES_KEY_COLUMNS),
        )
        .withColumn("predicted_ridership", parsing.finite_or_null(predicted))
        .withColumns(
            {
                "abs_error": measures.absolute_error(actual, predicted),
                "squared_error": measures.squared_error(actual, predicted),
            }
        )
    )


def forecast_errors(raw_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute prediction errors against same-day actuals derived from raw readings."""
    return join_actuals(predictions, build_same_day_actuals(counter_deltas(raw_df)))


def error_totals(
    errors: DataFrame, group_cols: Sequence[str] = ("group_key",)
) -> DataFrame:
    """Aggregate counts and sums by day and ``group_cols``. Unlike means, these can be rolled up.

    ``n_obs`` counts all rows and ``n_scored`` counts those with a non-null prediction.
    """
    return errors.groupBy(monitoring_date(), *group_cols).agg(
        count("*").alias("n_obs"),
        count("abs_error").alias("n_scored"),
        F.sum("abs_error").alias("abs_error"),
        F.sum("squared_error").alias("squared_error"),
        F.sum("actual_ridership").alias("actual_ridership"),
    )


def _metrics(mean_alias: str) -> list[Column]:
    return [
        col("n_obs"),
        try_divide("abs_error", "n_scored").alias("mae"),
        sqrt(try_divide("squared_error", "n_scored")).alias("rmse"),
        (col("actual_ridership") / col("n_obs")).alias(mean_alias),
    ]


def group_metrics(totals: DataFrame) -> DataFrame:
    """Compute MAE, RMSE and mean actual ridership per day and group from :func:`error_totals`."""
    return totals.select("monitoring_date", "group_key", *_metrics("ridership_mean"))


def global_metrics(totals: DataFrame) -> DataFrame:
    """Compute daily MAE, RMSE and mean actual ridership over all rows, not by averaging groups."""
    return (
        totals.groupBy("monitoring_date")
        .agg(*[F.sum(name).alias(name) for name in _TOTAL_COLUMNS])
        .select("monitoring_date", *_metrics("mean_ridership"))
    )
