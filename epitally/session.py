"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    # Delete unreferenced checkpoints, which is essential for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep a sketch per year and region in memory instead of falling back to sorting at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Loads and streams repeat the same plans, whose generated classes overflow the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of an expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_lock = threading.Lock()
# Maps (session, config key) to the original value followed by the active overrides.
_session_cache: dict[tuple[SparkSession, str], list] = {}


def create_session_builder(name: str = "epitally") -> SparkSession.Builder:
    """Return a session builder configured with :data:`SPARK_CONFIG`.

    Master, memory and shuffle partitions are left to the cluster configuration.
    """
    return SparkSession.builder.appName(name).config(map=SPARK_CONFIG)


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark config value. Overrides may nest or overlap across threads."""
    with _lock:
        values = _session_cache.setdefault((spark, name), [spark.conf.get(name, None)])
        spark.conf.set(name, value)
        values.append(value)
    try:
        yield
    finally:
        with _lock:
            del values[values.index(value, 1)]
            if values[-1] is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, values[-1])
            if len(values) == 1:
                del _session_cache[spark, name]
