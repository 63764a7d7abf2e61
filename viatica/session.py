"""Spark session setup for the CLI. The library works with any session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A single phase or micro-batch overflows the default codegen cache, which would force every class to be recompiled.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Write clean and suspect rows to separate files concurrently to avoid sorting by partition first.
CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "4"}
# Size estimates made from compressed files are far too low for these tables, so join
# strategies are chosen at run time by AQE, from the measured size of each side.
SQL_DEFAULTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **CONCURRENT_WRITER_CONFIG,
    "spark.sql.session.timeZone": "UTC",
}

_defaults_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def start_session(app_name: str = "viatica") -> SparkSession:
    """Get or create a session without a web UI. SQL settings passed to ``spark-submit`` override the defaults."""
    spark = (
        SparkSession.builder.appName(app_name).config(map=STARTUP_CONFIG).getOrCreate()
    )
    submitted_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not submitted_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Contexts may overlap across threads. Settings are reference-counted and unset when the last context exits.
    """
    with _defaults_lock:
        for key in settings:
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, settings[key])
                _defaults_ref_counts.setdefault((spark, key), 0)
        acquired_keys = [
            key for key in settings if (spark, key) in _defaults_ref_counts
        ]
        _defaults_ref_counts.update((spark, key) for key in acquired_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            for key in acquired_keys:
                _defaults_ref_counts[spark, key] -= 1
                if not _defaults_ref_counts[spark, key]:
                    del _defaults_ref_counts[spark, key]
                    spark.conf.unset(key)
