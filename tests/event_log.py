"""Capture task metrics for a block of code from the Spark event log."""

import json
import re
import uuid
from contextlib import contextmanager
from typing import NamedTuple


class Task(NamedTuple):
    stage: int
    shuffled_rows: int
    shuffled_bytes: int
    most_rows: int
    read_rows: int
    written_bytes: int


@contextmanager
def capture_tasks(spark, folder):
    """Log events to ``folder`` and yield a list, filled on exit with the block's finished tasks."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = context.getConf()
    for feature in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{feature}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        context.applicationAttemptId(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
    )
    listener.start()
    context.listenerBus().waitUntilEmpty(60_000)
    context.addSparkListener(listener)
    tasks = []
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / log_name).open() as log:
        tasks.extend(
            _parse_task_event(event)
            for event in map(json.loads, log)
            if "Task Metrics" in event
        )


def get_broadcast_columns(folder):
    """Return the input column names of every BroadcastExchange in plans logged in ``folder``."""
    lines = [
        line for log in folder.glob("[!.]*") for line in log.read_text().splitlines()
    ]
    plans = "".join(
        json.loads(line).get("physicalPlanDescription", "") for line in lines
    )
    assert plans
    inputs = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plans)
    return set(re.findall(r"(\w+)#\d", "".join(inputs)))


def _parse_task_event(event):
    """Parse a task's metrics. ``most_rows`` is the largest output row count of any operator."""
    shuffle_metrics = event["Task Metrics"]["Shuffle Write Metrics"]
    accumulables = event["Task Info"]["Accumulables"]
    row_counts = [
        int(a["Update"])
        for a in accumulables
        if a.get("Name") == "number of output rows"
    ]
    shuffled = (
        shuffle_metrics["Shuffle Records Written"],
        shuffle_metrics["Shuffle Bytes Written"],
    )
    rows_read = event["Task Metrics"]["Input Metrics"]["Records Read"]
    bytes_written = event["Task Metrics"]["Output Metrics"]["Bytes Written"]
    return Task(
        event["Stage ID"],
        *shuffled,
        max(row_counts, default=0),
        rows_read,
        bytes_written,
    )
