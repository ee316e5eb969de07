"""Helpers for reading task metrics from the Spark event log."""

import json
import time
import uuid
from collections import defaultdict
from pathlib import Path

# Exclude events that contain full query plans, as they are large and not needed here.
EVENT_LOG_SETTINGS = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.eventLog.includeTaskMetricsAccumulators": "false",
    "spark.eventLog.excludedPatterns": ",".join(
        [
            "SparkListenerTaskStart",
            "SparkListenerStageSubmitted",
            "SparkListenerStageCompleted",
            "SparkListenerJobStart",
            "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
            "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
        ]
    ),
}


class EventLog:
    """Incremental event log reader that skips events logged before it was created."""

    def __init__(self, spark):
        self.spark = spark
        self.path = next(
            Path(spark.conf.get("spark.eventLog.dir")).glob(
                f"{spark.sparkContext.applicationId}*"
            )
        )
        self.offset = self.path.read_bytes().rfind(b"\n") + 1
        self._catch_up()

    def shuffled_rows(self):
        """Return the shuffle records read per task since the last call, grouped by stage ID."""
        records_by_stage = defaultdict(list)
        for event in self._catch_up():
            if "Task Metrics" in event:
                records_by_stage[event["Stage ID"]].append(
                    event["Task Metrics"]["Shuffle Read Metrics"]["Total Records Read"]
                )
        return dict(records_by_stage)

    def shuffled_bytes(self):
        """Return the total shuffle bytes written since the last call."""
        task_metrics = (
            event["Task Metrics"]
            for event in self._catch_up()
            if "Task Metrics" in event
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for metrics in task_metrics
        )

    def scanned_rows(self):
        """Return the number of input records each stage has read from files since the last call."""
        records_by_stage = defaultdict(int)
        for event in self._catch_up():
            if "Task Metrics" in event:
                records_by_stage[event["Stage ID"]] += event["Task Metrics"][
                    "Input Metrics"
                ]["Records Read"]
        return list(records_by_stage.values())

    def failed_fetches(self):
        """Count the tasks that have failed to fetch shuffle output since the last call."""
        return sum(
            event.get("Task End Reason", {}).get("Reason") == "FetchFailed"
            for event in self._catch_up()
        )

    def _catch_up(self):
        """Return new events. Logging is asynchronous, so run a sentinel job and poll until its end event appears."""
        sc = self.spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        self.spark.range(1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        events, deadline = [], time.monotonic() + 60
        while time.monotonic() < deadline:
            with self.path.open("rb") as log_file:
                log_file.seek(self.offset)
                lines = [line for line in log_file if line.endswith(b"\n")]
            self.offset += sum(map(len, lines))
            events += map(json.loads, lines)
            if {event.get("Job ID") for event in events} & set(
                sc.statusTracker().getJobIdsForGroup(job_group)
            ):
                return events
            time.sleep(0.02)
        raise TimeoutError("The event log has stopped.")
