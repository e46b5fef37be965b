"""Collect Spark execution metrics for a block of code from an event log."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession

_RECORDING_PROPERTY = "duebook.tests.recording"


@dataclass
class JobMetrics:
    """Spark job metrics. ``plans`` holds each query's final plan tree, in event log format."""

    jobs: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    plans: list[dict] = field(default_factory=list)
    rows_by_location: Counter[str] = field(default_factory=Counter)

    def rows_from(self, folder: str) -> int:
        return sum(
            rows
            for location, rows in self.rows_by_location.items()
            if folder in location
        )

    def scans(self, name: str) -> list[tuple[dict, bool]]:
        """Return (metadata, has downstream shuffle) for each Parquet scan matching ``name``."""

        def find_scans(node: dict, is_shuffled: bool) -> Iterator[tuple[dict, bool]]:
            node_name = node["nodeName"]
            metadata = node["metadata"]
            if (
                node_name.startswith("Scan parquet")
                and name in f"{node_name} {metadata}"
            ):
                yield metadata, is_shuffled
            for child in node["children"]:
                yield from find_scans(child, is_shuffled or node_name == "Exchange")

        return [scan for plan in self.plans for scan in find_scans(plan, False)]


def _scan_counters(node: dict) -> Iterator[tuple[int, str]]:
    for metric in node["metrics"]:
        if "Location" in node["metadata"] and metric["name"] == "number of output rows":
            yield metric["accumulatorId"], node["metadata"]["Location"]
    for child in node["children"]:
        yield from _scan_counters(child)


def _accumulate_metrics(
    metrics: JobMetrics, events: list[dict], recording_id: str
) -> None:
    job_starts = (
        event for event in events if event["Event"] == "SparkListenerJobStart"
    )
    jobs = [
        job
        for job in job_starts
        if job["Properties"].get(_RECORDING_PROPERTY) == recording_id
    ]
    stage_ids = {stage_id for job in jobs for stage_id in job["Stage IDs"]}
    exec_ids = {job["Properties"].get("spark.sql.execution.id") for job in jobs}
    plan_events = [event for event in events if "sparkPlanInfo" in event]
    locations = dict(
        pair for event in plan_events for pair in _scan_counters(event["sparkPlanInfo"])
    )
    plans = {str(event["executionId"]): event["sparkPlanInfo"] for event in plan_events}
    metrics.jobs, metrics.plans = len(jobs), [
        plan for exec_id, plan in plans.items() if exec_id in exec_ids
    ]
    for event in events:
        if (task_metrics := event.get("Task Metrics")) and event[
            "Stage ID"
        ] in stage_ids:
            metrics.rows_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in locations:
                    metrics.rows_by_location[locations[accumulator["ID"]]] += int(
                        accumulator["Update"]
                    )


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[JobMetrics]:
    """Record metrics for Spark jobs submitted by this thread and its child threads.

    The yielded ``JobMetrics`` is populated only after the block exits.
    """
    sc = spark.sparkContext
    recording_id = uuid4().hex
    metrics = JobMetrics()
    jvm, scala_sc = sc._jvm, sc._jsc.sc()
    conf = scala_sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        recording_id,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        scala_sc.hadoopConfiguration(),
    )
    listener.start()
    scala_sc.listenerBus().addToEventLogQueue(listener)
    sc.setLocalProperty(_RECORDING_PROPERTY, recording_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty(_RECORDING_PROPERTY, None)
        scala_sc.listenerBus().waitUntilEmpty(120_000)
        scala_sc.removeSparkListener(listener)
        listener.stop()
    _accumulate_metrics(
        metrics,
        list(map(json.loads, (folder / recording_id).read_bytes().splitlines())),
        recording_id,
    )


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
