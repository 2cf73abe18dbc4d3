"""Materialization of intermediate tables on shared storage.

Results that are read more than once are written as Parquet under ``spark.checkpoint.dir``. Unlike
caching, this survives executor loss, allows column pruning in later scans, and gives the planner
accurate size statistics for choosing a join strategy.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from secondcart.filesystem import join_path, make_temporary_folder, temporary_folder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_roots: dict[tuple[str, str | None], str] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _fallback_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
    )


def _get_or_create_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
    key = (sc.applicationId, configured_folder)
    with _roots_lock:
        if key not in _roots:
            shared_folder = configured_folder or _fallback_folder(spark)
            _roots[key] = make_temporary_folder(spark, shared_folder, "secondcart")
            if sc.getCheckpointDir() is None:
                # MLlib tree ensembles truncate lineage only when a checkpoint directory is set.
                sc.setCheckpointDir(join_path(_roots[key], "lineage"))
        return _roots[key]


def _current_folder(spark: SparkSession) -> str:
    return _scope.get() or _get_or_create_root(spark)


def _unique_path(folder: str, purpose: str) -> str:
    return join_path(folder, f"{purpose}-{uuid.uuid4().hex[:12]}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path that lives as long as the current scope, or else the application."""
    return _unique_path(_current_folder(spark), purpose)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, so that it is computed only once."""
    return _write_and_reload(df, scratch_path(df.sparkSession, purpose))


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scope whose intermediate tables are deleted on exit.

    Yields a function like :func:`materialize` for results that must outlive the scope.
    """
    parent_folder = _current_folder(spark)
    with temporary_folder(spark, parent_folder, "scope") as folder:
        token = _scope.set(folder)
        try:
            yield lambda df, purpose: _write_and_reload(
                df, _unique_path(parent_folder, purpose)
            )
        finally:
            _scope.reset(token)
