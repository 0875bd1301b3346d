"""SparkSession setup with the configuration that the jobs expect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # In ANSI mode, a sum of cents fails on overflow instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single report run exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "ordermill",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Resources and ``spark.checkpoint.dir`` come from cluster config."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
