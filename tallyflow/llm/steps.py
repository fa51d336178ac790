"""Limit the peak disk usage of a multi-step job to that of its largest step."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyflow.storage import materialize_result

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Each session's original value of the setting, with one entry per job that is currently overriding it.
_conf_overrides: dict[SparkSession, list[str]] = {}
_lock = threading.Lock()


def run_with_cleanup(
    spark: SparkSession, run_steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``run_steps`` and clean up its intermediate data.

    Each step writes its output to a table, so its shuffle files are never needed again. Spark is configured to delete
    them immediately instead of waiting for garbage collection.
    """
    with _lock:
        saved_values = _conf_overrides.setdefault(spark, [])
        saved_values.append(
            saved_values[0] if saved_values else spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_result(spark, run_steps)
    finally:
        with _lock:
            original_value = saved_values.pop()
            if not saved_values:
                del _conf_overrides[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
