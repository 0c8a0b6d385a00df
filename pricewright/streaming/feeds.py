"""Helpers for streaming invoice lines and replaying a static table as micro-batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from pricewright import schemas
from pricewright.session import run_concurrently
from pricewright.sources import files
from pricewright.sources.scratch import new_scratch_path
from pricewright.sources.workbooks import unpack_uploads

DEFAULT_NUM_BATCHES = 3
POLL_INTERVAL = "50 milliseconds"
MIN_ROWS_PER_FILE = 50_000


def read_line_stream(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream invoice lines from Parquet files that arrive in ``input_dir`` or its subdirectories."""
    reader = spark.readStream.schema(schemas.LOADED_LINES).options(
        recursiveFileLookup=True, maxFileAge=files.UNLIMITED_FILE_AGE
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Callable[[], None]]:
    """Yield a function that blocks until the queries have processed all available data. Stop the queries on exit."""

    def process_all_available() -> None:
        # Wait twice: the first call can return after a trigger that listed the input just before the latest batch landed.
        for query in [*queries, *queries]:
            query.processAllAvailable()

    try:
        yield process_all_available
    finally:
        for query in queries:
            query.stop()


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for self-terminating queries to finish. If one fails, stop the others."""
    with running(queries):
        for query in queries:
            query.awaitTermination()


@dataclass(frozen=True)
class Replay:
    """An input directory and the callbacks that publish a table to it one batch at a time, in arrival order."""

    inbox: str
    deliveries: Sequence[Callable[[], object]]

    def feed(self, start_queries: Callable[[str], Sequence[StreamingQuery]]) -> None:
        """Publish each batch as one micro-batch for the queries started by ``start_queries(interval)``.

        The queries are stopped before the last batch is published and restarted after, so every replay tests a restart.
        """
        *earlier_publishers, publish_last = self.deliveries
        with running(start_queries(POLL_INTERVAL)) as process_all_available:
            for publish in earlier_publishers:
                publish()
                process_all_available()
        publish_last()
        with running(start_queries(POLL_INTERVAL)) as process_all_available:
            process_all_available()


def _split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int
) -> tuple[list[DataFrame], int]:
    """Split rows into equal-width ranges of arrival date. Return one DataFrame per range and the total row count."""
    epoch_day = unix_date(col(arrival_col).cast("date"))
    min_day, max_day, row_count = (
        df.agg(F.min(epoch_day), F.max(epoch_day), count("*")).fillna(0).collect()[0]
    )
    batch_index = floor((epoch_day - min_day) * num_batches / (max_day - min_day + 1))
    return [df.filter(batch_index == i) for i in range(num_batches)], row_count


def _stage_batches(
    spark: SparkSession, writers: Sequence[Callable[[str], object]]
) -> Replay:
    """Stage all batches next to the input directory, so that each can later be published atomically."""
    root = new_scratch_path(spark)
    run_concurrently(
        spark, [partial(write, f"{root}/{i}") for i, write in enumerate(writers)]
    )
    files.make_folder(spark, f"{root}/inbox")
    indices = range(len(writers))
    return Replay(
        f"{root}/inbox",
        [
            partial(files.publish, spark, f"{root}/{i}", f"{root}/inbox/{i}")
            for i in indices
        ],
    )


def replay_lines(lines: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES) -> Replay:
    """Stage invoice lines for replay, writing enough Parquet files per batch to use the cluster's parallelism."""
    spark = lines.sparkSession
    batches, row_count = _split_by_arrival(lines, "loaded_at", num_batches)
    rows_per_file = max(
        row_count // (num_batches * spark.sparkContext.defaultParallelism),
        MIN_ROWS_PER_FILE,
    )
    return _stage_batches(
        spark,
        [
            batch.write.option("maxRecordsPerFile", rows_per_file).parquet
            for batch in batches
        ],
    )


def replay_uploads(
    uploads: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Replay:
    """Stage uploads for replay as batches of workbook files."""
    batches, _ = _split_by_arrival(uploads, "uploaded_at", num_batches)
    return _stage_batches(
        uploads.sparkSession, [partial(unpack_uploads, batch) for batch in batches]
    )
