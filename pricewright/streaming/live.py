"""Base class for persisted results that are updated incrementally with each load."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pricewright.operators import cleaning
from pricewright.operators.changes import to_totals_schema, aggregate_daily_totals
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import workspace
from pricewright.sources.versioned import (
    PartitionLayout,
    VersionedTable,
    bucket_by_product,
)


def start_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers at an interval such as '5 minutes' or, if None, processes available data and stops."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option("checkpointLocation", checkpoint_path).start()


class LiveResult(ABC):
    """A directory of incrementally updated tables that reflect all lines loaded so far.

    Lines can arrive weeks late and must still be counted, so a watermark could never evict streaming state. State is
    kept in the tables instead: it grows on shared storage rather than on executors, a load rewrites only the affected
    partitions, and a load that is replayed after a failure is detected by its ID and skipped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings

    def table(
        self, name: str, schema: StructType, layout: PartitionLayout | None = None
    ) -> VersionedTable:
        """Return a versioned table in this result's directory, bucketed by product by default."""
        layout = layout or bucket_by_product(self.settings.state_buckets)
        return VersionedTable(self.spark, f"{self.folder}/{name}", schema, layout)

    def relevant(self, lines: DataFrame) -> DataFrame:
        """Select the rows and columns that ``absorb`` needs. Runs in the streaming query to prune the file scan."""
        return to_totals_schema(cleaning.sales(lines, self.settings))

    def condensed(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate a batch. The result is materialized for ``absorb``, so the input is read only once."""
        return aggregate_daily_totals(df)

    @abstractmethod
    def absorb(self, load_id: str, batch_df: DataFrame) -> None:
        """Apply a load to the tables. Must be idempotent, including when retrying an interrupted load."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def load(self, load_id: str, lines: DataFrame) -> None:
        """Ingest a batch of invoice lines. ``load_id`` must be unique to the batch."""
        self._take(load_id, self.relevant(lines))

    def _take(self, load_id: str, batch_df: DataFrame) -> None:
        with workspace(self.spark) as materialize:
            self.absorb(load_id, materialize(self.condensed(batch_df)))

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start processing a stream of invoice lines, resuming from any checkpoint in this directory."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._take(f"batch-{batch_id}", batch_df)

        writer = self.relevant(lines).writeStream.foreachBatch(process_batch)
        return [start_query(writer, f"{self.folder}/checkpoint", trigger_interval)]
