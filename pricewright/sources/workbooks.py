"""Spark source for directories of xlsx workbooks."""

import itertools
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
    replace,
    sequence,
    substring_index,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from pricewright import schemas
from pricewright.schemas import INT, LONG, TEXT
from pricewright.session import clone_session
from pricewright.sources import files
from pricewright.sources.formats import create_local_dataframe
from pricewright.sources.xlsx import Workbook

WORKBOOK_PATTERN = "*.[xX][lL][sS][xX]"
UPLOAD_PREFIX = "upload-"
GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# Decoding is expensive per compressed byte, so tasks get far less input than Spark's default split size.
MIN_TASK_BYTES = 128 * 1024
MAX_TASK_BYTES = 64 * 1024 * 1024
MAX_READERS_PER_FILE = 32
ROWS_PER_BATCH = 10_000
# Spark's default 4 MB file open cost would produce one task and one output file for every 32 small workbooks.
SCAN_SETTINGS = {
    "spark.sql.files.openCostInBytes": 16 * 1024,
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
}

# Each record is either a data row or, if row_no is null, one reader's status record for the file. `found_columns` is a
# bitmask: bit n is set if any sheet contains the n-th invoice line column.
DECODED_SCHEMA = schemas.record(
    file_id=LONG,
    sheet_no=INT,
    row_no=LONG,
    serial_offset=INT,
    **dict.fromkeys(schemas.LINES.names, TEXT),
    file_name=TEXT,
    sheet_count=INT,
    found_columns=INT,
    read_error=TEXT,
)
_DECODED_ARROW_SCHEMA = to_arrow_schema(DECODED_SCHEMA)
_COLUMN_OF_HEADER = schemas.COLUMN_OF_HEADER
_COLUMN_BITS = {
    name: 1 << position for position, name in enumerate(schemas.LINES.names)
}


def _scan(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    binary_reader = reader.format("binaryFile").options(
        pathGlobFilter=WORKBOOK_PATTERN, recursiveFileLookup=True
    )
    return binary_reader.schema(BINARY_FILE_SCHEMA).load(paths)


def create_scan_session(spark: SparkSession) -> SparkSession:
    """Clone the session and configure it to partition workbook scans by size rather than by file count."""
    scan_session = clone_session(spark)
    for key, value in SCAN_SETTINGS.items():
        scan_session.conf.set(key, value)
    return scan_session


def is_workbook_source(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a workbook, a directory with a workbook at any depth, or an empty directory."""
    if files.is_file(spark, path):
        return path.lower().endswith(".xlsx")
    return bool(
        files.list_input_files(_scan(spark.read, path))
    ) or not files.glob_exists(spark, f"{path}/*")


@dataclass(frozen=True)
class WorkbookFolder:
    """Reads a workbook file or directory as rows of ``file_id``, ``file_name``, ``length`` and ``content``.

    'upload-17.xlsx' gets ID 17 if it is at the top level of the directory, or at any depth if ``unique_names`` is set
    (the caller must guarantee uniqueness). For all other files, the ID is a hash of the relative path.
    """

    spark: SparkSession
    path: str
    unique_names: bool = False

    def read(self) -> DataFrame:
        """Read all workbooks, including zero-byte files, which Spark skips but which must be reported as unreadable."""
        scan_df = _scan(self.spark.read, self.path)
        return self._identified(scan_df).unionByName(
            self._empty(self._listed(scan_df), scan_df)
        )

    def stream(self) -> DataFrame:
        """Stream workbooks as they arrive in the directory, excluding zero-byte files."""
        return self._identified(
            _scan(
                self.spark.readStream.option("maxFileAge", files.UNLIMITED_FILE_AGE),
                self.path,
            )
        )

    def new_and_empty(self, known_df: DataFrame) -> DataFrame:
        """Return zero-byte workbooks whose ``file_id`` is not in ``known_df``. Known files are not rescanned."""
        listing_df = self._listed(_scan(self.spark.read, self.path)).withColumn(
            "file_id", self._file_id()
        )
        new_paths = [
            row.path
            for row in listing_df.join(known_df, "file_id", "left_anti").collect()
        ]
        escaped_paths = [
            GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", path) for path in new_paths
        ]
        return self._empty(
            self._as_table(new_paths), _scan(self.spark.read, escaped_paths)
        )

    def _listed(self, scan_df: DataFrame) -> DataFrame:
        files.require_decodable_names(self.spark, self.path)
        return self._as_table(files.list_input_files(scan_df))

    def _as_table(self, paths: list[str]) -> DataFrame:
        return create_local_dataframe(
            self.spark, [{"path": path} for path in paths], schemas.record(path=TEXT)
        )

    def _empty(self, listing_df: DataFrame, scan_df: DataFrame) -> DataFrame:
        skipped_df = listing_df.join(scan_df.select("path"), "path", "left_anti")
        return self._identified(
            skipped_df.withColumns(
                {"length": lit(0).cast("bigint"), "content": lit(b"")}
            )
        )

    def _file_name(self) -> Column:
        return replace(
            "path", lit(files.qualify_path(self.spark, self.path).rstrip("/") + "/")
        )

    def _file_id(self) -> Column:
        name = (
            substring_index("path", "/", -1) if self.unique_names else self._file_name()
        )
        upload_id = regexp_extract(
            name, rf"\A{UPLOAD_PREFIX}(0|-?[1-9]\d*)\.xlsx\z", 1
        ).try_cast("bigint")
        return coalesce(upload_id, xxhash64(self._file_name()))

    def _identified(self, df: DataFrame) -> DataFrame:
        return df.select(
            self._file_id().alias("file_id"),
            self._file_name().alias("file_name"),
            "length",
            "content",
        )


def uploads_as_files(uploads: DataFrame) -> DataFrame:
    """Project a table of uploaded workbooks to the same columns as a directory scan."""
    content = col("file_bytes")
    return uploads.select(
        "file_id",
        "file_name",
        length(content).alias("length"),
        content.alias("content"),
    )


def unpack_uploads(uploads: DataFrame, folder: str) -> str:
    """Write each uploaded workbook to ``folder`` as 'upload-<file_id>.xlsx' on the executors.

    Files are written to a temporary path and then renamed, so task retries and streams never see a partial file.
    """
    spark = uploads.sparkSession
    files.make_folder(spark, folder)
    # Arrow and Hadoop use different URI schemes for the local and S3 file systems.
    output_uri = (
        files.qualify_path(spark, folder)
        .removeprefix("file:")
        .replace("s3a://", "s3://", 1)
    )

    def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = arrow_fs.FileSystem.from_uri(output_uri)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["file_bytes"]
            ):
                temp_path = f"{root}/.{uuid.uuid4().hex}.draft"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{UPLOAD_PREFIX}{file_id}.xlsx")
            yield batch.select(["file_id"])

    written_df = uploads.select("file_id", "file_bytes").mapInArrow(
        write_files, "file_id bigint"
    )
    written_df.write.format("noop").mode("append").save()
    return folder


def _column_positions(header: dict[int, str]) -> dict[str, int]:
    """Map each invoice line column to its position in the sheet, using the leftmost of any duplicate headers."""
    positions: dict[str, int] = {}
    for position, text in sorted(header.items()):
        if name := _COLUMN_OF_HEADER.get(text.strip()):
            positions.setdefault(name, position)
    return positions


def _read_split(
    file_id: int, file_name: str, content: bytes, reader: int, readers: int
) -> Iterator[dict]:
    """Yield the data rows from the chunks assigned round-robin to this reader, followed by a status record."""
    status = {"file_id": file_id, "file_name": file_name, "found_columns": 0}
    reader_cycle = itertools.cycle(range(readers))
    try:
        workbook = Workbook(content)
        for sheet_no, sheet_path in enumerate(workbook.sheets, start=1):
            sheet_metadata = {
                "file_id": file_id,
                "sheet_no": sheet_no,
                "serial_offset": workbook.serial_offset,
            }
            positions = None
            for chunk in workbook.pieces(sheet_path):
                is_assigned = next(reader_cycle) == reader
                rows = (
                    list(workbook.rows(chunk))
                    if is_assigned or positions is None
                    else []
                )
                if positions is None and rows:
                    positions = _column_positions(dict(rows).get(1, {}))
                    status["found_columns"] |= sum(
                        _COLUMN_BITS[name] for name in positions
                    )
                for row_no, cells in rows if is_assigned else ():
                    fields = {
                        name: cells[position]
                        for name, position in positions.items()
                        if position in cells
                    }
                    if fields and row_no > 1:
                        yield {**sheet_metadata, "row_no": row_no, **fields}
        status["sheet_count"] = len(workbook.sheets)
    except MemoryError:
        raise
    except Exception as error:
        # A corrupt file can raise many different zip, deflate or XML errors, and must not block the other files.
        status["read_error"] = f"{type(error).__name__}: {error}"
    yield status


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    splits = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(batch.num_rows)
    )
    records = (record for split in splits for record in _read_split(**split))
    while batch_records := list(itertools.islice(records, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_records, _DECODED_ARROW_SCHEMA)


def _expand_splits(workbooks: DataFrame, num_readers: Column) -> DataFrame:
    """Explode each workbook into one row per reader."""
    with_readers = workbooks.select(
        "file_id", "file_name", "content", num_readers.cast("int").alias("readers")
    )
    return with_readers.withColumn(
        "reader", explode(sequence(lit(0), col("readers") - 1))
    )


def _distribute_splits(workbooks: DataFrame, tasks: int, task_bytes: int) -> DataFrame:
    """Create splits of about ``task_bytes`` and spread each file's splits across partitions."""
    splits = _expand_splits(
        workbooks,
        least(floor(col("length") / task_bytes) + 1, lit(MAX_READERS_PER_FILE)),
    )
    return splits.repartitionById(
        tasks, pmod(F.hash("file_id").cast("bigint") + col("reader"), tasks).cast("int")
    )


def decode_workbooks(workbooks: DataFrame, total_bytes: int | None = None) -> DataFrame:
    """Decode workbooks into ``DECODED_SCHEMA`` records, splitting files above the target task size across tasks.

    If there is enough input for a full-size task per core, only oversized files are shuffled and the rest are decoded
    in their scan partitions. Passing an estimate as ``total_bytes`` avoids an extra pass to sum the file sizes; it
    affects only partitioning.
    """
    if total_bytes is None:
        # The filter lets the optimiser prune the zero-byte file lookup of a directory scan from this query.
        total_bytes = (
            workbooks.where(col("length") > 0).agg(F.sum("length")).collect()[0][0] or 0
        )
    bytes_per_core = (
        total_bytes / workbooks.sparkSession.sparkContext.defaultParallelism
    )
    task_bytes = math.ceil(min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES))
    num_tasks = max(math.ceil(total_bytes / task_bytes), 1)
    if bytes_per_core < MAX_TASK_BYTES:
        splits = _distribute_splits(workbooks, num_tasks, task_bytes)
    else:
        is_oversized = col("length") > task_bytes
        unshuffled_splits = _expand_splits(workbooks.where(~is_oversized), lit(1))
        splits = unshuffled_splits.union(
            _distribute_splits(workbooks.where(is_oversized), num_tasks, task_bytes)
        )
    return splits.mapInArrow(_decode_batches, DECODED_SCHEMA)
