"""Training, scoring and persistence of a global forecasting model shared by all groups."""

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, xxhash64

from footfall.errors import ModelError
from footfall.functions import measures
from footfall.functions.parsing import is_finite
from footfall.models.boosting import BinnedRows, binned_rows
from footfall.models.encoding import (
    DAY_AHEAD_SPEC,
    GROUP_STATS_SCHEMA,
    Encoder,
    FeatureSpec,
    LabelSummary,
)
from footfall.models.params import DAILY_TREES, MAX_BINS, SEED, TreeParams
from footfall.schemas import SERIES_KEY_COLUMNS
from footfall.session import cached
from footfall.sources import files
from footfall.sources.tables import read_table, replace_table

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session config keys: the maximum bins per feature and the number of rows encoded per task.
MAX_BINS_SETTING = "spark.footfall.model.maxBins"
ROWS_PER_TASK_SETTING = "spark.footfall.model.rowsPerTask"

_ROWS_PER_TASK = 50_000
_SLOTS = ("a", "b")


@dataclass(frozen=True)
class Forecaster:
    """A fitted model and the encoder used to train it."""

    encoder: Encoder
    model: Model

    def predict(
        self, df: DataFrame, output_col: str = "predicted_ridership"
    ) -> DataFrame:
        """Add a prediction column. Rows are scored independently and not clipped at zero."""
        scored = self.model.transform(self.encoder.transform(df))
        return scored.select(*df.columns, col("prediction").alias(output_col))

    def save(self, path: str) -> None:
        """Save the model to ``path``, replacing the current one.

        Saves alternate between two slots and write only to the inactive one. The manifest, with an
        incremented version, is written last, so an interrupted save leaves the old model active.
        """
        spark = self.encoder.tallies.sparkSession
        version = _read_latest_manifest(spark, path).get("version", -1) + 1
        slot_path = _get_slot_path(path, version)
        PipelineModel([self.model]).write().overwrite().save(f"{slot_path}/model")
        replace_table(self.encoder.tallies, f"{slot_path}/group_tallies")
        manifest = {
            "version": version,
            "inputs": asdict(self.encoder.inputs),
            "labels": asdict(self.encoder.summary),
        }
        files.write_json(spark, f"{slot_path}/manifest.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load the latest model committed to ``path`` by :meth:`save`."""
        manifest = _read_latest_manifest(spark, path)
        if not manifest:
            raise ModelError(f"there is no saved model in {path}")
        slot_path = _get_slot_path(path, manifest["version"])
        spec = manifest["inputs"]
        encoder = Encoder(
            FeatureSpec(spec["label"], tuple(spec["history"]), spec["missing_marker"]),
            read_table(spark, f"{slot_path}/group_tallies", GROUP_STATS_SCHEMA),
            LabelSummary(**manifest["labels"]),
        )
        return cls(encoder, PipelineModel.load(f"{slot_path}/model").stages[0])


@dataclass(frozen=True)
class TrainingSet:
    """An encoder and the full training data, ``encoded`` and ``binned``, reused across fits."""

    encoder: Encoder
    encoded: DataFrame
    binned: BinnedRows

    @property
    def matrix(self) -> DataFrame:
        """The training data with its features assembled into an MLlib vector."""
        return _assemble_features(self.encoded, self.encoder)

    def fit(self, params: TreeParams, n_trees: int = DAILY_TREES) -> Forecaster:
        """Fit gradient-boosted trees with squared-error loss."""
        estimator = params.regressor(n_trees, _get_max_bins(self.encoded.sparkSession))
        return Forecaster(self.encoder, self.binned.fit(estimator))

    def fit_with(self, estimator: Estimator) -> Forecaster:
        """Fit any Spark regressor that reads ``features`` and ``label``."""
        return Forecaster(self.encoder, estimator.fit(self.matrix))

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode labelled rows with the same schema as :attr:`matrix`, for :func:`evaluate`."""
        return _assemble_features(_encode_rows(df, self.encoder), self.encoder)


@contextmanager
def training_set(
    rows: DataFrame, inputs: FeatureSpec, keep_matrix: bool = True
) -> Iterator[TrainingSet]:
    """Encode the labelled subset of materialized ``rows`` and cache it within the context.

    Trees need only the binned data. If ``keep_matrix`` is false, the encoded data, which is several
    times larger, is unpersisted before fitting and recomputed on demand.
    """
    rows = rows.filter(is_finite(col(inputs.label)))
    encoder = Encoder.fit(rows, inputs)
    rows_per_task = rows.sparkSession.conf.get(
        ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)
    )
    n_partitions = math.ceil(encoder.summary.n_rows / int(rows_per_task))
    # Caching a single array column is much faster than caching one column per feature.
    packed_df = _encode_rows(rows, encoder).select(
        "row", array(encoder.columns).alias("all"), "label"
    )
    feature_cols = [
        col("all")[index].alias(name) for index, name in enumerate(encoder.columns)
    ]
    # Split thresholds come from rows sampled by position. Partitioning and sorting by row hash
    # makes the fit deterministic, regardless of input file layout or task retries.
    with cached(
        packed_df.repartition(n_partitions, "row").sortWithinPartitions("row")
    ) as cached_df:
        encoded = cached_df.select("row", *feature_cols, "label")
        with binned_rows(
            encoded, encoder, _get_max_bins(rows.sparkSession), SEED
        ) as binned:
            if not keep_matrix:
                cached_df.unpersist()
            yield TrainingSet(encoder, encoded, binned)


def fit_forecaster(
    rows: DataFrame,
    params: TreeParams = TreeParams(),
    inputs: FeatureSpec = DAY_AHEAD_SPEC,
) -> Forecaster:
    """Fit a single model on materialized ``rows``."""
    with training_set(rows, inputs, keep_matrix=False) as training:
        return training.fit(params)


def evaluate(model: Model, features_df: DataFrame) -> dict[str, float]:
    """Compute a model's ``rmse`` and ``mae`` on encoded rows in a single pass."""
    return compute_error_metrics(model.transform(features_df), "label", "prediction")


def compute_error_metrics(
    scored: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float]:
    """Compute ``rmse`` and ``mae`` of the prediction column against the label column."""
    rmse = measures.rmse(label_col, prediction_col)
    mae = measures.mae(label_col, prediction_col)
    return scored.agg(rmse.alias("rmse"), mae.alias("mae")).first().asDict()


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    A fit is a long chain of short Spark jobs, one per tree level, so serial fits idle executors.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def _get_max_bins(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BINS_SETTING, str(MAX_BINS)))


def _encode_rows(rows: DataFrame, encoder: Encoder) -> DataFrame:
    label = col(encoder.inputs.label)
    row_hash = xxhash64(*SERIES_KEY_COLUMNS, label).alias("row")
    return encoder.add_inputs(rows).select(
        row_hash, *encoder.columns, label.alias("label")
    )


def _assemble_features(encoded: DataFrame, encoder: Encoder) -> DataFrame:
    return encoder.assemble(encoded).select("row", "features", "label")


def _get_slot_path(path: str, version: int) -> str:
    return f"{path}/{_SLOTS[version % len(_SLOTS)]}"


def _read_latest_manifest(spark: SparkSession, path: str) -> dict:
    manifests = (
        files.read_json(spark, f"{path}/{slot}/manifest.json") for slot in _SLOTS
    )
    return max(
        filter(None, manifests), key=lambda manifest: manifest["version"], default={}
    )
