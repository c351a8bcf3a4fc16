"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from footfall.errors import ConfigurationError
from footfall.session import is_local_mode
from footfall.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique scratch directory under the checkpoint directory and return its path.

    It is deleted when the enclosing :func:`scope` exits. Without a scope it is kept until the
    application exits, because lazily evaluated DataFrames may still read from it.
    """
    path = f"{get_checkpoint_dir(spark)}/footfall-{label}-{uuid.uuid4().hex}"
    temp_dir = files.TemporaryDirectory(spark, path)
    if exit_stack := _active_scope.get():
        exit_stack.callback(temp_dir.remove)
    return path


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_active_scope.reset, _active_scope.set(exit_stack))
        yield


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage like ``checkpoint()``, but still allows column pruning and gives the
    optimizer accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, label)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
