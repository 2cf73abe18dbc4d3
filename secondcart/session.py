"""Spark session setup and default configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_APPLICATION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Folds and micro-batches rerun the same stages. These two settings let Spark compile the
    # generated code once and reuse the JIT-optimised classes.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Per-session class loaders slow down compilation and are unnecessary with a single session.
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session, applying defaults and ``overrides`` over the ``spark-submit`` config."""
    conf = {**_APPLICATION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def with_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
