"""Materialize intermediate results to shared cluster storage.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. The materialized data
survives executor loss, and downstream reads benefit from column pruning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerload.errors import LoadError
from ledgerload.filesystem import ManagedDirectory

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, defaulting to a temporary one in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise LoadError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerload-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedDirectory:
    """Create a scratch directory that is deleted no later than application exit."""
    folder = ManagedDirectory(spark, get_checkpoint_folder(spark), prefix="ledgerload-")
    folder.remove_at_exit()
    return folder


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and safe to use in paths and SQL."""
    return f"{prefix}{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame that reads it back.

    The data is kept until the enclosing :func:`scratch_scope` exits, or else the application does.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    register_cleanup(folder.remove)
    return _materialize_to_parquet(df, spark, folder, ())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized in a ``with`` block on exit. Intended for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_cleanup(callback: Callable[[], None]) -> None:
    """Register a callback to run when the enclosing :func:`scratch_scope`, if any, exits."""
    if scope := _scope.get():
        scope.callback(callback)


@contextmanager
def staged(
    df: DataFrame,
    *,
    spark: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block and yield the staged copy.

    ``spark`` is the session used to read the copy. It defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    with create_scratch_folder(spark) as folder:
        yield _materialize_to_parquet(df, spark, folder, partition_by)


def _materialize_to_parquet(
    df: DataFrame,
    spark: SparkSession,
    folder: ManagedDirectory,
    partition_by: Sequence[str],
) -> DataFrame:
    path = f"{folder.path}/rows"
    df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)
