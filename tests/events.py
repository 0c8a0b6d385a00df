"""Collect Spark I/O metrics for a block of code from the session's event log."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def _find_file_scans(node: dict) -> Iterator[tuple[int, str]]:
    """Yield the row count accumulator ID and input location of each file scan in a plan."""
    for metric in node["metrics"]:
        if "Location" in node["metadata"] and metric["name"] == "number of output rows":
            yield metric["accumulatorId"], node["metadata"]["Location"]
    for child in node["children"]:
        yield from _find_file_scans(child)


class IOMetrics:
    def __init__(self) -> None:
        self.rows_by_location: Counter[str] = Counter()
        self.rows_written = 0
        self.rows_shuffled = 0
        self.most_rows_received = 0

    def rows_read(self, path_filter: str = "") -> int:
        return sum(
            row_count
            for location, row_count in self.rows_by_location.items()
            if path_filter in location
        )


@contextmanager
def traffic(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield I/O metrics for the enclosed block. They are only populated once the block exits."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    metrics = IOMetrics()
    listener_bus.waitUntilEmpty()
    start_offset = log_path.stat().st_size
    yield metrics
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        events = [
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event"') and line.endswith(b"\n")
        ]
    scan_locations = dict(
        scan
        for event in events
        if "sparkPlanInfo" in event
        for scan in _find_file_scans(event["sparkPlanInfo"])
    )
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics.rows_written += event["Task Metrics"]["Output Metrics"][
                "Records Written"
            ]
            metrics.rows_shuffled += event["Task Metrics"]["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_rows_read = event["Task Metrics"]["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.most_rows_received = max(
                metrics.most_rows_received, shuffle_rows_read
            )
            for accumulator in event["Task Info"]["Accumulables"]:
                if accumulator["ID"] in scan_locations:
                    metrics.rows_by_location[scan_locations[accumulator["ID"]]] += int(
                        accumulator["Update"]
                    )
