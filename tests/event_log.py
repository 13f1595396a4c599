"""Capture the Spark event log during an action and extract execution metrics from it."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path


def capture_spark_events(
    spark, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    log_dir.mkdir()
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    return [json.loads(line) for line in (log_dir / "events").read_text().splitlines()]


def get_task_metrics(events: list[dict], metric_group: str, metric: str) -> list[int]:
    return [
        event["Task Metrics"][metric_group][metric]
        for event in events
        if "Task Metrics" in event
    ]


def sum_shuffle_writes(events: list[dict], unit: str) -> int:
    """Return total shuffle writes in ``unit``, either 'Records' or 'Bytes'."""
    return sum(
        get_task_metrics(events, "Shuffle Write Metrics", f"Shuffle {unit} Written")
    )


def broadcast_rows(events: list[dict]) -> list[int]:
    """Return the row count of each broadcast table."""

    def iter_accumulator_ids(node: dict) -> Iterator[int]:
        for metric in (
            node["metrics"] if node["nodeName"] == "BroadcastExchange" else ()
        ):
            if metric["name"] == "number of output rows":
                yield metric["accumulatorId"]
        for child in node["children"]:
            yield from iter_accumulator_ids(child)

    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    broadcast_acc_ids = {
        acc_id for plan in plans for acc_id in iter_accumulator_ids(plan)
    }
    updates = [update for event in events for update in event.get("accumUpdates", ())]
    return [row_count for acc_id, row_count in updates if acc_id in broadcast_acc_ids]


def max_sort_or_hash_rows(events: list[dict]) -> int:
    """Return the maximum number of rows read by any task that sorted or hashed its input."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return max(
        task["Input Metrics"]["Records Read"]
        + task["Shuffle Read Metrics"]["Total Records Read"]
        for task in task_metrics
        if task["Peak Execution Memory"]
    )
