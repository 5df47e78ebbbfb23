"""Capture Spark metrics and query plans for a block of code from the event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from anteroom.session import using_defaults

_PLAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}


class JobEvents:
    """Recorded Spark listener events and the metrics derived from them."""

    def __init__(self):
        self.events: list[dict] = []

    @property
    def jobs(self) -> int:
        return len(self._of("JobStart"))

    @property
    def plans(self) -> list[str]:
        return [
            event["physicalPlanDescription"] for event in self._of("SQLExecutionStart")
        ]

    @property
    def bytes_shuffled(self) -> int:
        task_metrics = (
            task["Task Metrics"]
            for task in self._of("TaskEnd")
            if "Task Metrics" in task
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )

    @property
    def bytes_spilled(self) -> int:
        task_metrics = (
            task["Task Metrics"]
            for task in self._of("TaskEnd")
            if "Task Metrics" in task
        )
        return sum(metrics["Disk Bytes Spilled"] for metrics in task_metrics)

    def rows_read(self, *substrings: str) -> int:
        """Count the rows output by file scans whose metadata contains all of ``substrings``."""
        accumulator_ids = {
            metric["accumulatorId"]
            for event in self._of("SQLExecutionStart", "SQLAdaptiveExecutionUpdate")
            for node in _walk_plan(event["sparkPlanInfo"])
            if all(
                substring in str(node["metadata"])
                for substring in ("ReadSchema", *substrings)
            )
            for metric in node["metrics"]
            if metric["name"] == "number of output rows"
        }
        updates = (
            update
            for task in self._of("TaskEnd")
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"])
            for update in updates
            if update["ID"] in accumulator_ids
        )

    def _of(self, *event_types: str) -> list[dict]:
        return [event for event in self.events if event["Event"].endswith(event_types)]


@contextmanager
def recorded(spark: SparkSession) -> Iterator[JobEvents]:
    """Record the Spark events emitted in the block. The result is populated when it exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    job_events = JobEvents()
    conf = context.getConf()
    for key in ("spark.eventLog.compress", "spark.eventLog.rolling.enabled"):
        conf.set(key, "false")
    with TemporaryDirectory() as log_dir, using_defaults(spark, _PLAN_METADATA_CONF):
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield job_events
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        job_events.events = list(
            map(json.loads, Path(log_dir, "log").read_bytes().splitlines())
        )


def _walk_plan(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from _walk_plan(child)
