"""Intermediate tables, kept in the shared folder that the session names in ``spark.checkpoint.dir``.

Only folders created here, under a random name, are ever removed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from tempfile import gettempdir
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import is_local, setting
from tillstar.sources.files import (
    qualify_path,
    hadoop_path,
    make_folder,
    require_distinct_paths,
)

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[tuple[str, str], str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to the system temp folder."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return gettempdir()


def _create_scratch_folder(spark: SparkSession) -> str:
    folder = f"{get_shared_folder(spark).rstrip('/')}/tillstar-{uuid4().hex}"
    make_folder(spark, folder)
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    cache_key = (spark.sparkContext.applicationId, get_shared_folder(spark))
    if cache_key not in _application_folders:
        folder = _create_scratch_folder(spark)
        filesystem, fs_path = hadoop_path(spark, folder)
        filesystem.deleteOnExit(fs_path)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def resolve_output_folder(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> str:
    """Return ``out_dir``, which must differ from ``data_dir``, or a scratch path if it is not set."""
    if out_dir:
        require_distinct_paths(spark, data_dir, out_dir)
    return out_dir or scratch_path(spark, "copy")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything staged inside the block on exit, so long-running jobs do not accumulate scratch data."""
    folder = _create_scratch_folder(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem, fs_path = hadoop_path(spark, folder)
        filesystem.delete(fs_path, True)


@contextmanager
def recovery_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden path under ``parent``. It is deleted on success and kept for recovery on failure."""
    folder = qualify_path(spark, f"{parent}/_recovery-{uuid4().hex}")
    yield folder
    filesystem, fs_path = hadoop_path(spark, folder)
    filesystem.delete(fs_path, True)


def stage(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and read it back.

    Unlike caching, this survives executor loss, allows column pruning for each consumer, and gives
    the optimizer actual size statistics. Pass ``spark`` to read the table back in a different session.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_result(spark: SparkSession, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build_fn``, then clean up its intermediate tables and shuffle files."""
    path = scratch_path(spark, "stage")
    with scratch_scope(spark), setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        result = build_fn()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
