"""SparkSession setup and cluster utilities shared by jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from importlib.resources import files
from importlib.resources.abc import Traversable
from io import BytesIO
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from breachlake.sources.files import create_temp_dir, temporary_folder, write_bytes

CHECKPOINT_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM won't JIT-compile methods larger than this, which wide feature tables would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Directory of the innermost active ``scratch_scope``.
_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

_CONTEXTS_WITH_LIBRARY: WeakSet[SparkContext] = WeakSet()
_DISTRIBUTION_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Job results don't depend on them."""
    builder = SparkSession.builder.appName("breachlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with ``settings`` overridden, so that they don't affect the caller's session."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(name) != value:
            session.conf.set(name, value)
    return session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    missing = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    try:
        for name, value in missing.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name in missing:
            spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not shared_dir:
        if not context.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="breachlake-"))
        shared_dir = context.getCheckpointDir()
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    return create_temp_dir(spark, get_shared_dir(spark))


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, whether or not it is installed there."""
    with _DISTRIBUTION_LOCK:
        if spark.sparkContext in _CONTEXTS_WITH_LIBRARY:
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files(__package__), __package__):
                archive.writestr(name, source)
        path = f"{create_scratch_dir(spark)}/{__package__}-{uuid4().hex}.zip"
        write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _CONTEXTS_WITH_LIBRARY.add(spark.sparkContext)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so that it survives executor loss.

    Unlike a checkpoint, the table is columnar: later scans benefit from column pruning, and counts read no columns.
    It is deleted when the enclosing ``scratch_scope`` exits, or on application exit if there is none.
    """
    return _materialize_in_scope(df, _SCRATCH_SCOPE.get(), partition_by)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables materialized within this context when it exits.

    Yields a variant of ``materialize`` that writes to the parent scope, for results that must outlive the context.
    """
    parent_scope = _SCRATCH_SCOPE.get()
    with temporary_folder(spark, get_shared_dir(spark)) as scope_dir:
        token = _SCRATCH_SCOPE.set(scope_dir)
        try:
            yield lambda df: _materialize_in_scope(df, parent_scope)
        finally:
            _SCRATCH_SCOPE.reset(token)


def _materialize_in_scope(
    df: DataFrame, scope_dir: str | None, partition_by: str | None = None
) -> DataFrame:
    path = (
        f"{scope_dir}/{uuid4().hex}"
        if scope_dir
        else create_scratch_dir(df.sparkSession)
    )
    df.write.parquet(path, mode="append", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context, such as one streaming micro-batch."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
