"""Streaming ingestion of workbooks from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from pricewright import schemas
from pricewright.operators.sheets import (
    validate_workbook_records,
    parse_workbook_records,
    filter_valid_workbook_lines,
)
from pricewright.sources.scratch import cached, workspace
from pricewright.sources.versioned import VersionedTable
from pricewright.sources.workbooks import WorkbookFolder, decode_workbooks
from pricewright.streaming.live import start_query


class WorkbookInbox:
    """Appends each new workbook's lines to a table exactly once, and records a validation result for every file.

    Files must be moved into the inbox atomically; a partially written file would be recorded as unreadable.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.lines = VersionedTable(spark, f"{folder}/lines", schemas.WORKBOOK_LINES)
        self.verdicts = VersionedTable(
            spark, f"{folder}/verdicts", schemas.WORKBOOK_VERDICTS
        )

    def start(
        self, inbox: WorkbookFolder, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start streaming from an inbox, resuming from the checkpoint in ``self.folder``."""

        def ingest_batch(workbooks_df: DataFrame, batch_id: int) -> None:
            load_id = f"batch-{batch_id}"
            if self.verdicts.has_load(load_id):
                return
            with cached(workbooks_df), workspace(self.spark) as materialize:
                empty_files_df = inbox.new_and_empty(
                    self.verdicts.read()
                    .select("file_id")
                    .union(workbooks_df.select("file_id"))
                )
                records_df = materialize(
                    parse_workbook_records(
                        decode_workbooks(workbooks_df.unionByName(empty_files_df))
                    )
                )
                validation_df = validate_workbook_records(records_df)
                self.lines.append(
                    load_id, filter_valid_workbook_lines(records_df, validation_df)
                )
                self.verdicts.append(load_id, validation_df)

        writer = inbox.stream().writeStream.foreachBatch(ingest_batch)
        return [start_query(writer, f"{self.folder}/checkpoint", trigger_interval)]

    def read(self) -> DataFrame:
        """Return each file's status, with the line count, units and date range ingested from it."""
        file_stats_df = (
            self.lines.read()
            .groupBy("file_id")
            .agg(
                count("*").alias("line_count"),
                F.sum("quantity").alias("units"),
                F.min("invoice_date").alias("first_sale"),
                F.max("invoice_date").alias("last_sale"),
            )
        )
        summary_df = (
            self.verdicts.read()
            .select("file_id", "status")
            .join(file_stats_df, "file_id", "left")
        )
        return summary_df.fillna({"line_count": 0, "units": 0})
