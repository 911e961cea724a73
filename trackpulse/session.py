"""SparkSession setup and configuration tuned for these jobs.

The settings affect performance only. Job results do not depend on the session configuration or time zone.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE_PARENT = str(Path(__file__).resolve().parents[1])

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A daily run or micro-batch reuses far more plan fragments than the codegen cache's default of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Every AQE re-plan sends an explain string to listeners, and the verbose format is slow to build.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "trackpulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and the cluster configuration take precedence over ``SQL_DEFAULTS``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the source checkout to the local Python workers' ``PYTHONPATH``. On a cluster, use ``--py-files``."""
    worker_env = spark.sparkContext.environment
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if _PACKAGE_PARENT not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, _PACKAGE_PARENT])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
