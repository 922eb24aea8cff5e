"""Collect I/O and shuffle metrics for Spark jobs from the event log."""

from __future__ import annotations

import json
import tempfile
from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def collect_execution_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> Counter:
    """Run `action` and return its metrics, summed across tasks.

    `read`, `shuffled` and `written` count input, shuffle write and output records.
    `made` is the total number of output rows across all operators.
    `shuffled_bytes` is the shuffle write size in bytes.
    """
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        lines = Path(log_dir, "events").read_text(encoding="utf-8").splitlines()

    totals = Counter()
    for task in (
        json.loads(line) for line in lines if "SparkListenerTaskEnd" in line[:40]
    ):
        if metrics := task.get("Task Metrics"):
            totals["read"] += metrics["Input Metrics"]["Records Read"]
            totals["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals["written"] += metrics["Output Metrics"]["Records Written"]
        accumulators = task["Task Info"]["Accumulables"]
        output_row_metrics = (
            acc for acc in accumulators if acc["Name"] == "number of output rows"
        )
        totals["made"] += sum(int(acc["Update"]) for acc in output_row_metrics)
    return totals
