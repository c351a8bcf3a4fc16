"""Encoding of feature rows as MLlib feature vectors."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    nullif,
    rint,
    signum,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from footfall.errors import ModelError
from footfall.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_PERIOD,
    PERIODS_PER_DAY,
)
from footfall.functions.parsing import finite_or_null
from footfall.operators import features
from footfall.schemas import DOUBLE, LONG, TEXT, build_schema
from footfall.sources.scratch import materialize

# Training row count and label sum per group, both overall and by period of the day.
_LABEL_STATS_SCHEMA = build_schema(n_rows=LONG, total=DOUBLE)
GROUP_STATS_SCHEMA = build_schema(
    group_key=TEXT, overall=_LABEL_STATS_SCHEMA, periods=ArrayType(_LABEL_STATS_SCHEMA)
)

# MLlib rejects missing values. The sentinel is below all real values, so a tree can split it off.
_MISSING_SENTINEL = -1e30
# Weight of the prior in a smoothed mean, expressed as a number of rows.
_PRIOR_ROWS = 0.5
_MAGNITUDES = 32


@dataclass(frozen=True)
class FeatureSpec:
    """A model's label and inputs: ``history`` features, calendar features and ``group_key``.

    A numeric value is treated as missing if it is null, non-finite or equal to ``missing_marker``.
    """

    label: str
    history: tuple[str, ...]
    missing_marker: float | None = None

    @property
    def numeric(self) -> tuple[str, ...]:
        """Names of the numeric features."""
        return (*self.history, "hour", "day_of_week")

    @property
    def names(self) -> tuple[str, ...]:
        """All feature names in vector order; ``group_key`` expands to the last three elements."""
        return (*self.numeric, "group_key")

    def value_of(self, name: str) -> Column:
        """Return a numeric feature as a double, with missing values replaced by the sentinel."""
        value = nullif(
            finite_or_null(col(name).try_cast("double")), lit(self.missing_marker)
        )
        return coalesce(value, lit(_MISSING_SENTINEL))


DAY_AHEAD_SPEC = FeatureSpec(
    "ridership_4h", tuple(features.DAY_AHEAD_FEATURES), missing_marker=-1.0
)
SHORT_HORIZON_SPEC = FeatureSpec("entries_4h", tuple(features.SHORT_HORIZON_FEATURES))


@dataclass(frozen=True)
class LabelSummary:
    """Count, mean, minimum and maximum of the training labels."""

    n_rows: int
    mean: float
    lowest: float
    highest: float


@dataclass(frozen=True)
class Encoder:
    """Builds feature vectors, with ``group_key`` as a target-encoded category.

    A group is encoded as its mean training label, both overall and for the row's period of the day.
    These are lightly smoothed towards the global mean and the group mean respectively, and fall
    back to them when there are no training rows. Groups are never merged, whatever the cardinality.

    MLlib picks split candidates at quantiles, which bins a hub with groups a hundred times smaller.
    To separate them, the period mean's order of magnitude is added as a categorical feature.

    The group statistics in ``tallies`` stay distributed: they are joined, never collected.
    """

    inputs: FeatureSpec
    tallies: DataFrame
    summary: LabelSummary

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> "Encoder":
        """Compute per-group label statistics from the training data."""

        def aggregate_label_stats(label: Column) -> Column:
            total = zeroifnull(F.sum(label)).cast("double")
            return struct(count(label).alias("n_rows"), total.alias("total"))

        label = col(spec.label)
        period_stats = [
            aggregate_label_stats(when(_period_index() == period, label))
            for period in range(PERIODS_PER_DAY)
        ]
        per_group = df.groupBy("group_key").agg(
            aggregate_label_stats(label).alias("overall"),
            array(*period_stats).alias("periods"),
            F.min(label).alias("lowest"),
            F.max(label).alias("highest"),
        )
        group_stats = materialize(per_group, "tallies")
        n_rows, total, *label_range = group_stats.agg(
            F.sum("overall.n_rows"),
            F.sum("overall.total"),
            F.min("lowest"),
            F.max("highest"),
        ).first()
        if not n_rows:
            raise ModelError("there are no rows to train on")
        return cls(
            spec, group_stats, LabelSummary(n_rows, total / n_rows, *label_range)
        )

    @property
    def columns(self) -> list[str]:
        """Names of the columns added by :meth:`add_inputs`, in feature vector order."""
        return [
            *(f"_input_{index}" for index in range(len(self.inputs.numeric) + 2)),
            "_magnitude",
        ]

    @property
    def n_magnitudes(self) -> int:
        """Number of magnitude buckets, capped because MLlib rejects more categories than rows."""
        return min(_MAGNITUDES, self.summary.n_rows)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the vector column ``features``."""
        return self.assemble(self.add_inputs(df))

    def add_inputs(self, df: DataFrame) -> DataFrame:
        """Add the encoded features as scalar columns, for steps that do not need a vector."""
        *numeric_cols, group_mean_col, period_mean_col, magnitude_col = self.columns
        period_stats = get("_tallies.periods", _period_index())
        group_stats = self.tallies.select(
            "group_key", struct("overall", "periods").alias("_tallies")
        )
        return (
            df.join(group_stats, "group_key", "left")
            .withColumns(
                dict(zip(numeric_cols, map(self.inputs.value_of, self.inputs.numeric)))
            )
            .withColumn(
                group_mean_col,
                _smoothed_mean(col("_tallies.overall"), lit(self.summary.mean)),
            )
            .withColumn(
                period_mean_col, _smoothed_mean(period_stats, col(group_mean_col))
            )
            .withColumn(magnitude_col, self._magnitude(col(period_mean_col)))
            .select(*df.columns, *self.columns)
        )

    def assemble(self, df: DataFrame) -> DataFrame:
        """Replace the columns added by :meth:`add_inputs` with the ``features`` vector."""
        nominal_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": self.n_magnitudes}
        }
        annotated_df = df.withMetadata(self.columns[-1], nominal_metadata)
        assembler = VectorAssembler(inputCols=self.columns, outputCol="features")
        return assembler.transform(annotated_df).drop(*self.columns)

    def _magnitude(self, value: Column) -> Column:
        """Bucketize a value on a log scale spanning the label range."""
        max_bucket = self.n_magnitudes - 1
        low, high = (
            _log_scale(lit(bound))
            for bound in (self.summary.lowest, self.summary.highest)
        )
        bucket = rint(
            zeroifnull(try_divide(_log_scale(value) - low, high - low)) * max_bucket
        )
        return greatest(lit(0.0), least(bucket, lit(max_bucket)))


def _log_scale(ridership: Column) -> Column:
    """Apply a signed log transform, defined for all values and roughly linear near zero."""
    return signum(ridership) * log1p(F.abs(ridership) / 100)


def _period_index() -> Column:
    return floor(col("hour") / (SECONDS_PER_PERIOD // SECONDS_PER_HOUR)).cast("int")


def _smoothed_mean(stats: Column, prior: Column) -> Column:
    mean = (stats["total"] + _PRIOR_ROWS * prior) / (stats["n_rows"] + _PRIOR_ROWS)
    return coalesce(mean, prior)
