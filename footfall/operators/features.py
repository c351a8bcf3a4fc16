"""Lag, rolling and calendar features of a ridership series, for training and for scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_add,
    desc,
    explode_outer,
    lit,
    pmod,
    row_number,
    when,
)

from footfall.functions import clock
from footfall.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_PERIOD,
    PERIODS_PER_DAY,
)

GROUP_KEYS = ("group_key",)


@dataclass(frozen=True)
class Lookback:
    """A rolling mean of ``length`` consecutive values, ending ``lag`` steps before the current row.

    The result is null if any value is missing. A length of 1 is equivalent to a plain lag.
    """

    lag: int
    length: int = 1

    @property
    def reach(self) -> int:
        """The largest lag in the window, in steps."""
        return self.lag + self.length - 1

    def by_rows(self, value_col: str, keys: Sequence[str] = GROUP_KEYS) -> Column:
        """Compute the lookback by row offset. Missing or extra rows shift it to another hour."""
        window = Window.partitionBy(*keys).orderBy("datetime")
        first_lag, *other_lags = (
            F.lag(value_col, n).over(window) for n in range(self.lag, self.reach + 1)
        )
        return sum(other_lags, first_lag) / self.length

    def by_clock(self, value_col: str, keys: Sequence[str] = GROUP_KEYS) -> Column:
        """Compute the lookback in exact four-hour steps. A step with no row counts as missing."""
        epoch_seconds = clock.to_epoch_seconds(col("datetime"))
        # Partition by offset within the period so the frame only has rows whole steps apart.
        window = (
            Window.partitionBy(*keys, pmod(epoch_seconds, lit(SECONDS_PER_PERIOD)))
            .orderBy(epoch_seconds)
            .rangeBetween(
                -self.reach * SECONDS_PER_PERIOD, -self.lag * SECONDS_PER_PERIOD
            )
        )
        return when(
            count(value_col).over(window) == self.length, avg(value_col).over(window)
        )


LAST_DAY = Lookback(PERIODS_PER_DAY)
LAST_WEEK = Lookback(7 * PERIODS_PER_DAY)
# These features all lag by at least a day, so they are available when forecasting the next day.
DAY_AHEAD_FEATURES = {
    "entries_4h_last_week": LAST_WEEK,
    "entries_4h_last_day": LAST_DAY,
    "rolling_mean_prev_day": Lookback(PERIODS_PER_DAY, length=PERIODS_PER_DAY),
}
SHORT_HORIZON_FEATURES = {
    "lag_1": Lookback(1),
    "lag_6": LAST_DAY,
    "rolling_mean_3": Lookback(1, length=3),
}


def _add_features(series: DataFrame, lag_features: Mapping[str, Column]) -> DataFrame:
    return series.withColumns({**lag_features, **clock.calendar_columns()})


def add_training_features(
    series: DataFrame, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Add day-ahead features using row-based lags. Warm-up rows are kept, with null lags."""
    lag_features = {
        name: lookback.by_rows("ridership_4h", keys)
        for name, lookback in DAY_AHEAD_FEATURES.items()
    }
    return _add_features(series, lag_features)


def time_aligned_features(series: DataFrame) -> DataFrame:
    """Add day-ahead features using time-based lags, which gaps and extra rows cannot shift."""
    lag_features = {
        name: lookback.by_clock("ridership_4h")
        for name, lookback in DAY_AHEAD_FEATURES.items()
    }
    return _add_features(series, lag_features)


def add_short_horizon_features(series: DataFrame) -> DataFrame:
    """Add the features for predicting the next ``entries_4h``, and drop the warm-up rows."""
    lag_features = {
        name: lookback.by_rows("entries_4h")
        for name, lookback in SHORT_HORIZON_FEATURES.items()
    }
    max_lag_col = max(
        SHORT_HORIZON_FEATURES, key=lambda name: SHORT_HORIZON_FEATURES[name].reach
    )
    return _add_features(series, lag_features).filter(col(max_lag_col).isNotNull())


def latest_timestamp(series: DataFrame) -> Column:
    """Return the latest ``datetime`` across all groups, as a scalar subquery."""
    return series.select(F.max("datetime")).scalar()


def next_day(series: DataFrame) -> Column:
    """Return the day after the series ends, as a scalar subquery."""
    return date_add(clock.day_of(latest_timestamp(series)), 1)


def inference_features(series: DataFrame) -> DataFrame:
    """Build next-day scoring rows for every group, at every hour observed in any group.

    The new rows have a ``ridership_4h`` of 0, which feeds into the lags of later rows that day.
    """
    hours = series.select(collect_set(F.hour("datetime"))).scalar()
    return _build_scoring_features(
        series, GROUP_KEYS, next_day(series), hours, placeholder=0.0
    )


def own_hours_features(
    series: DataFrame, day: Column | None = None, keys: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Build scoring rows for ``day`` (default: the next day) at each group's own observed hours.

    The new rows have a null ``ridership_4h``, so any feature that depends on one is also null.
    """
    day = next_day(series) if day is None else day
    group_window = _latest_first_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hours = collect_set(F.hour("datetime")).over(group_window)
    return _build_scoring_features(series, keys, day, hours, placeholder=None)


def _latest_first_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(desc("datetime"))


def _build_scoring_features(
    series: DataFrame,
    keys: Sequence[str],
    day: Column,
    hours: Column,
    placeholder: float | None,
) -> DataFrame:
    """Extend each group's series to ``hours`` of a later ``day`` and return the new rows' features.

    Reuses :func:`add_training_features` to prevent training-serving skew. The new rows are exploded
    from each group's latest row, which avoids a join and a second shuffle.
    """
    max_lag = max(lookback.reach for lookback in DAY_AHEAD_FEATURES.values())
    recent_df = series.withColumns(
        {
            "_age": row_number().over(_latest_first_window(keys)),
            "_day": day,
            "_hours": hours,
        }
    ).filter(col("_age") <= max_lag)

    hour = col("_hour")
    null_and_hours = concat(array(lit(None).cast("int")), col("_hours"))
    extended_df = recent_df.withColumn(
        "_hour", explode_outer(when(col("_age") == 1, null_and_hours))
    ).select(
        *keys,
        coalesce(
            clock.add_seconds(col("_day"), hour * SECONDS_PER_HOUR), "datetime"
        ).alias("datetime"),
        when(hour.isNull(), col("ridership_4h"))
        .otherwise(placeholder)
        .alias("ridership_4h"),
        hour,
    )
    return (
        add_training_features(extended_df, keys).filter(hour.isNotNull()).drop("_hour")
    )
