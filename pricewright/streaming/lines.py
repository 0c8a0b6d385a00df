"""Incrementally updated tables of cleaned, quarantined and deduplicated invoice lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    sha2,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType

from pricewright import schemas
from pricewright.functions.numeric import sum_or_zero
from pricewright.operators import cleaning
from pricewright.schemas import DATE, LONG, TEXT, record
from pricewright.session import compute_partition_count
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources import files
from pricewright.sources.scratch import cached, workspace
from pricewright.sources.versioned import partition_by_month
from pricewright.streaming.live import LiveResult, start_query

CLEAN_LINES = record(schemas.LOADED_LINES, sale_date=DATE)
QUARANTINED_LINES = record(schemas.LOADED_LINES, outcome=TEXT)
DISTINCT_LINES = record(schemas.LINES, sale_date=DATE)
FINGERPRINTS = record(sale_date=DATE, fingerprint=BinaryType())
PRODUCT_TOTALS = record(
    stock_code=TEXT, line_count=LONG, qty=LONG, distinct_lines=LONG, distinct_qty=LONG
)
LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


class LineRouter:
    """Appends valid lines to a clean table and rejected lines, with the rule they failed, to a quarantine table.

    Both are Spark file sinks, which log every committed batch and so guarantee exactly-once output.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        for name in ("clean_lines", "quarantine"):
            files.make_folder(spark, f"{folder}/{name}")

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start routing a stream of invoice lines, resuming from any checkpoints in this directory."""
        classified_df = lines.withColumn(
            "outcome", cleaning.classify_line(self.settings)
        )
        outputs = {
            "clean_lines": cleaning.clean_lines(lines, self.settings),
            "quarantine": classified_df.filter(col("outcome") != cleaning.OUTCOME_KEPT),
        }
        queries = []
        for name, df in outputs.items():
            writer = df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            queries.append(
                start_query(
                    writer, f"{self.folder}/checkpoint/{name}", trigger_interval
                )
            )
        return queries

    def clean_lines(self) -> DataFrame:
        return self.spark.read.schema(CLEAN_LINES).parquet(f"{self.folder}/clean_lines")

    def quarantine(self) -> DataFrame:
        return self.spark.read.schema(QUARANTINED_LINES).parquet(
            f"{self.folder}/quarantine"
        )

    def read(self) -> DataFrame:
        """Aggregate line counts, units and late arrivals across both tables by load date and outcome."""
        valid_df = (
            self.clean_lines()
            .drop("sale_date")
            .withColumn("outcome", lit(cleaning.OUTCOME_KEPT))
        )
        combined_df = valid_df.unionByName(self.quarantine())
        return combined_df.groupBy(
            col("loaded_at").cast("date").alias("load_date"), "outcome"
        ).agg(
            count("*").alias("line_count"),
            sum_or_zero("quantity").alias("units"),
            count_if(
                col("loaded_at") > col("invoice_date") + expr(LATE_ARRIVAL_THRESHOLD)
            ).alias("late_lines"),
        )


def _add_fingerprint(lines: DataFrame) -> DataFrame:
    row_json = to_json(
        array(*[col(name).cast("string") for name in schemas.LINES.names])
    )
    return lines.withColumn("fingerprint", unhex(sha2(row_json, 256)))


def _build_sale_date_filter(df: DataFrame) -> Column:
    """Build a predicate that matches the sale dates in ``df``, including null if present."""
    dates = [date for (date,) in df.select("sale_date").distinct().collect()]
    date_literals = ", ".join(f"DATE '{date}'" for date in dates if date)
    predicate = (
        expr(f"sale_date IS NOT NULL AND sale_date IN ({date_literals})")
        if date_literals
        else lit(False)
    )
    return predicate | col("sale_date").isNull() if None in dates else predicate


class LiveDistinctLines(LiveResult):
    """Deduplicates lines, however late a duplicate arrives, and measures how much duplicates inflate demand.

    Duplicates have the same sale date, so a load is compared only with the SHA-256 fingerprints for its own sale dates.
    This avoids reading the stored lines and their long descriptions. Lines on dates with no fingerprints yet skip the
    comparison and are shuffled only once, to deduplicate within the load.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder, settings)
        self.lines = self.table(
            "distinct_lines", DISTINCT_LINES, partition_by_month("sale_date")
        )
        self.fingerprints = self.table(
            "fingerprints", FINGERPRINTS, partition_by_month("sale_date")
        )
        self.tallies = self.table("tallies", PRODUCT_TOTALS)

    def relevant(self, lines: DataFrame) -> DataFrame:
        return cleaning.clean_sales_lines(lines, self.settings).select(
            *DISTINCT_LINES.names
        )

    def condensed(self, df: DataFrame) -> DataFrame:
        """Count occurrences of each line. Range partitioning by date also clusters rows for the monthly partitions."""
        partitioned_df = df.repartitionByRange(
            compute_partition_count(self.spark, df.count()),
            "sale_date",
            *schemas.LINES.names,
        )
        return partitioned_df.groupBy(*DISTINCT_LINES.names).agg(
            count("*").alias("copies")
        )

    def absorb(self, load_id: str, batch_df: DataFrame) -> None:
        def merge_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            sums = [F.sum(name).alias(name) for name in PRODUCT_TOTALS.names[1:]]
            return (
                stored.unionByName(incoming, allowMissingColumns=True)
                .groupBy("stock_code")
                .agg(*sums)
            )

        stored_fingerprints = self.fingerprints.read(parts_of=batch_df).filter(
            _build_sale_date_filter(batch_df)
        )
        with workspace(self.spark) as materialize, cached(
            stored_fingerprints
        ) as seen_df:
            is_seen_date = _build_sale_date_filter(seen_df)
            skip_shuffle = compute_partition_count(self.spark, batch_df.count()) > 1
            unseen_df = (
                _add_fingerprint(batch_df.filter(is_seen_date))
                .join(seen_df, "fingerprint", "left_anti")
                .drop("fingerprint")
            )
            new_lines = batch_df.filter(~is_seen_date).unionByName(
                materialize(unseen_df)
            )
            raw_counts = batch_df.selectExpr(
                "stock_code", "copies AS line_count", "copies * quantity AS qty"
            )
            distinct_counts = new_lines.selectExpr(
                "stock_code", "1 AS distinct_lines", "quantity AS distinct_qty"
            )
            self.lines.append(load_id, new_lines, skip_shuffle)
            self.tallies.merge(
                load_id,
                raw_counts.unionByName(distinct_counts, allowMissingColumns=True),
                merge_totals,
                touching=batch_df,
            )
            # Write fingerprints last, so that a retry of an interrupted load identifies the same lines as new.
            self.fingerprints.append(load_id, _add_fingerprint(new_lines), skip_shuffle)

    def read(self) -> DataFrame:
        return self.tallies.read()
