"""Capture Spark execution metrics for a block of code from its event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from duebook.session import use_default_setting


@dataclass
class ExecutionMetrics:
    events: list[dict] = field(default_factory=list)

    def _per_task(self, group: str, metric: str) -> list[int]:
        task_metrics = (
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        )
        return [task[group][metric] for task in task_metrics]

    @property
    def shuffled_records(self) -> int:
        return sum(self._per_task("Shuffle Write Metrics", "Shuffle Records Written"))

    @property
    def shuffled_bytes(self) -> int:
        return sum(self._per_task("Shuffle Write Metrics", "Shuffle Bytes Written"))

    @property
    def most_records_in_a_task(self) -> int:
        """The maximum number of shuffle records read by a single task."""
        return max(self._per_task("Shuffle Read Metrics", "Total Records Read"))

    @property
    def plans(self) -> list[str]:
        """The executed physical plans, as text."""
        start_events = (
            event
            for event in self.events
            if event["Event"].endswith("SQLExecutionStart")
        )
        return [event["physicalPlanDescription"] for event in start_events]

    def scans_of(self, path: str) -> int:
        """Count the scan nodes in the executed plans whose location contains ``path``."""

        def count_scans(node: dict) -> int:
            is_scan = path in node["metadata"].get("Location", "")
            return is_scan + sum(map(count_scans, node["children"]))

        start_events = (
            event
            for event in self.events
            if event["Event"].endswith("SQLExecutionStart")
        )
        return sum(count_scans(event["sparkPlanInfo"]) for event in start_events)


@contextmanager
def capture_metrics(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    metrics = ExecutionMetrics()
    conf = jvm.org.apache.spark.SparkConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    untruncated_paths = use_default_setting(
        spark, "spark.sql.maxMetadataStringLength", 1000
    )
    with TemporaryDirectory() as log_dir, untruncated_paths:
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
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        metrics.events += map(
            json.loads, Path(log_dir, "events").read_bytes().splitlines()
        )
