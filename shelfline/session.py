"""SparkSession creation and configuration for the library's jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that Spark reads only at startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark reports average shuffle block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply unless overridden by the cluster or the caller.
QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions, even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_OVERRIDE_LOCK = threading.RLock()


def build_session(
    app_name: str = "shelfline",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session that uses the ``spark-submit`` master, or local mode if ``local_cores`` is given."""
    config = dict(STARTUP_SETTINGS)
    if local_cores is not None:
        config |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                local_cores
            ),
            "spark.ui.showConsoleProgress": "false",
        }
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=config | dict(settings or {}))
        .getOrCreate()
    )
    for key, value in QUERY_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str], if_unset: bool = False
) -> Iterator[None]:
    """Temporarily override session settings while holding a lock. With ``if_unset``, keep any existing values."""
    with _OVERRIDE_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                if original_settings[key] is None or not if_unset:
                    spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
