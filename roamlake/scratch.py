"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss and gives the optimiser accurate size
statistics. Each application uses one scratch directory, which is deleted when the application exits.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from roamlake.session import run_concurrently
from roamlake.sources.files import HadoopPath

_application_scratch_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roamlake-"))
    return sc.getCheckpointDir()


def _get_scratch_dir(spark: SparkSession) -> str:
    if scoped_dir := _scoped_scratch_dir.get():
        return scoped_dir
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_scratch_dirs:
        scratch_dir = HadoopPath(spark, checkpoint_dir).new_folder("roamlake")
        scratch_dir.remove_at_exit()
        _application_scratch_dirs[cache_key] = scratch_dir.path
    return _application_scratch_dirs[cache_key]


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that is cleaned up when the application or the enclosing ``scratch_scope`` exits."""
    return f"{_get_scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit so that they do not accumulate in long-running jobs."""
    scoped_dir = HadoopPath(spark, _get_scratch_dir(spark)).new_folder("scope")
    token = _scoped_scratch_dir.set(scoped_dir.path)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        scoped_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and read it back."""
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [functools.partial(materialize, df) for df in dfs]
    )
