"""Spark session setup for the CLI, and concurrent execution of independent steps in a session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings don't affect results; the jobs run in any session.
DEFAULT_SETTINGS = {
    # A build generates several hundred classes, and Spark caches only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Coded records compress so well that Spark's default 4 MB minimum split holds 200,000 rows.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Otherwise every AQE update renders the full detailed plan, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session, with `settings` overriding the defaults."""
    conf = DEFAULT_SETTINGS | dict(settings or {})
    return SparkSession.builder.appName("vitalake").config(map=conf).getOrCreate()


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently and return their results in order.

    Waits for all steps to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
