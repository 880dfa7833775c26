"""Intermediate tables kept on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martwright.sources.files import TemporaryFolder

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single machine may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder, deleted on scope exit, or on application exit if unscoped."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    scoped_folders = _scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this scope on exit. For jobs that write out their results."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


@contextmanager
def outside_scopes() -> Iterator[None]:
    """Let scratch folders created in this block outlive the enclosing scope, e.g. for caching."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Intended for multi-step jobs that materialize every step and so never reuse shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_value)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to a scratch table.

    Unlike an RDD checkpoint, Parquet gives downstream steps column pruning and accurate size
    statistics, which Spark uses to choose between broadcast and shuffle joins.
    """
    spark = df.sparkSession
    location = create_scratch_folder(spark)
    df.write.mode("append").parquet(location)
    return spark.read.schema(df.schema).parquet(location)
