"""Collect Spark input, shuffle and output record counts from an event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class TaskIOMetrics:
    """Counts of records read (from files and checkpoints), shuffled and written. Set when `counted_reads` exits."""

    records: int = 0
    shuffled: int = 0
    written: int = 0
    plans: str = ""


@contextmanager
def counted_reads(spark: SparkSession) -> Iterator[TaskIOMetrics]:
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = TaskIOMetrics()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
            spark_context.listenerBus().waitUntilEmpty()
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = list(map(json.loads, Path(log_dir, "events").read_text().splitlines()))
        task_metrics = [
            event["Task Metrics"] for event in events if "Task Metrics" in event
        ]
        metrics.records = sum(
            task["Input Metrics"]["Records Read"] for task in task_metrics
        )
        metrics.shuffled = sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        metrics.written = sum(
            task["Output Metrics"]["Records Written"] for task in task_metrics
        )
        metrics.plans = "".join(
            event.get("physicalPlanDescription", "") for event in events
        )
