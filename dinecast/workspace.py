"""Shared storage for intermediate tables, so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from dinecast.session import is_local
from dinecast.sources.files import TemporaryFolder

_lock = threading.Lock()
_application_scratch: WeakKeyDictionary[SparkContext, TemporaryFolder] = (
    WeakKeyDictionary()
)
_scoped_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch", default=None
)


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, after making sure that MLlib checkpoints there too.

    Only a local session may leave it unset; that one gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dinecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for a job with no output directory configured."""
    return f"{resolve_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in shared storage, deleted when the enclosing `scratch_scope` or the application ends."""
    return f"{_get_application_scratch(spark).path}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, using `spark` if given.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column pruning
    and gives the optimizer accurate size statistics. It is deleted when the enclosing `scratch_scope`
    exits or, if there is none, when the application ends.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so that scratch data doesn't accumulate."""
    scratch_dir = TemporaryFolder(spark, resolve_checkpoint_dir(spark))
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch_dir.remove()


def _get_application_scratch(spark: SparkSession) -> TemporaryFolder:
    if scoped_dir := _scoped_scratch.get():
        return scoped_dir
    with _lock:
        if spark.sparkContext not in _application_scratch:
            _application_scratch[spark.sparkContext] = TemporaryFolder(
                spark, resolve_checkpoint_dir(spark)
            )
        return _application_scratch[spark.sparkContext]
