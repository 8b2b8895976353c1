"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss.

Each application creates its own subdirectory, which is deleted when the application exits.
"""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from carrel.sources.folders import Folder
from carrel.sources.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless running in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return os.path.join(tempfile.gettempdir(), "carrel-checkpoints")


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint root."""
    root = get_checkpoint_root(spark)
    cache_key = spark.sparkContext.applicationId, root
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = Folder(spark, root).subfolder_until_exit(
            "carrel"
        )
    return _application_dirs[cache_key]


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path."""
    return (
        f"{_scoped_scratch_dir.get() or get_application_dir(spark)}/{uuid.uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the ``with`` block on exit, so they do not accumulate in streaming jobs."""
    with Folder(spark, get_application_dir(spark)).temporary_subfolder(
        "step"
    ) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each write in the ``with`` block.

    Otherwise the files remain until garbage collection, and a multi-step job needs disk space for all steps at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory path."""
    return output_dir or new_scratch_dir(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it, avoiding recomputation.

    This truncates the lineage and gives Spark accurate size statistics for planning downstream joins.
    """
    return write_parquet(rows, new_scratch_dir(rows.sparkSession))


def keeps_only_its_result[**Arguments](
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a multi-step job to materialize its result and delete its intermediate scratch tables on return."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        spark = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ).sparkSession
        result_dir = new_scratch_dir(spark)
        with short_lived_scratch(spark):
            return write_parquet(job(*args, **kwargs), result_dir)

    return wrapper
