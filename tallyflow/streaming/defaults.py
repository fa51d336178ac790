"""Default Spark configuration for streaming queries. Values already set on the session take precedence."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyflow.storage import Folder, is_local_mode

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Store state off-heap in RocksDB, because several jobs may retain keys indefinitely.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local filesystem, Spark's default checkpoint file manager spawns several processes per file rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
}
# The number of state partitions is fixed on the first start, when the cluster may still be scaling up.
_MIN_CLUSTER_PARTITIONS = 200

_query_start_lock = threading.Lock()


@contextmanager
def stream_defaults(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Apply defaults for unset options while a query starts. The query keeps a copy; the session is restored."""
    with _query_start_lock:
        defaults = _get_default_conf(spark, checkpoint)
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _get_default_conf(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    if not is_local_mode(spark):
        return _STATE_STORE_CONF | {
            "spark.sql.shuffle.partitions": str(max(cores, _MIN_CLUSTER_PARTITIONS))
        }
    checkpoint_conf = (
        _LOCAL_CHECKPOINT_CONF if Folder(spark, checkpoint).is_local() else {}
    )
    return (
        _STATE_STORE_CONF
        | checkpoint_conf
        | {"spark.sql.shuffle.partitions": str(cores)}
    )
