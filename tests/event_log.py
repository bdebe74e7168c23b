"""Collect per-task shuffle read metrics from the event log of an isolated Spark session."""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

from vitalake.operators.lookup import BROADCAST_LIMIT_SETTING
from vitalake.session import start_session

# Treat every join side that scales with the input as too large to broadcast.
_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.log.level": "ERROR",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def measure_shuffle_rows(work, settings, folder):
    """Run `work(spark)` and return each stage's properties and shuffle records read per task."""
    log_dir = folder / "events"
    log_dir.mkdir()
    dir_settings = {
        "spark.eventLog.dir": str(log_dir),
        "spark.checkpoint.dir": str(folder / "shared"),
    }
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(_run_in_session, work, _SETTINGS | dir_settings | settings).result()

    properties, records_read = {}, defaultdict(list)
    [log_file] = log_dir.iterdir()
    for event in map(json.loads, log_file.read_bytes().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            properties[event["Stage Info"]["Stage ID"]] = event["Properties"]
        elif "Task Metrics" in event:
            shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
            records_read[event["Stage ID"]].append(
                shuffle_metrics["Total Records Read"]
            )
    return [
        (properties[stage], rows_per_task)
        for stage, rows_per_task in records_read.items()
    ]


def _run_in_session(work, settings):
    with start_session(settings) as spark:
        work(spark)
