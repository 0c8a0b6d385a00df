"""Parquet, CSV and JSON I/O for results. Writers overwrite existing data; readers take an explicit schema."""

import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricewright.sources import files

SUCCESS_MARKER = "_SUCCESS"


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing or was only partially written."""


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file or a folder with a ``_SUCCESS`` marker."""
    return files.is_file(spark, path) or files.exists(spark, f"{path}/{SUCCESS_MARKER}")


def require_write_complete(spark: SparkSession, path: str) -> str:
    if not is_write_complete(spark, path):
        raise MissingInputError(f"{path} is missing or was not written to its end")
    return path


def create_local_dataframe(
    spark: SparkSession, records: list[dict], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which is embedded in the plan and needs no task to read."""
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _overwrite_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def write_parquet(
    df: DataFrame, path: str, high_cardinality_columns: Iterable[str] = ()
) -> DataFrame:
    """Overwrite a Parquet table and read it back. Dictionary encoding is disabled for ``high_cardinality_columns``."""
    _overwrite_writer(df).options(
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in high_cardinality_columns
        }
    ).parquet(path)
    return read_parquet(df.sparkSession, path, df.schema)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(require_write_complete(spark, path))


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder of CSV files with headers and read it back. Leading and trailing whitespace is preserved."""
    _overwrite_writer(df).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return read_csv(df.sparkSession, path, df.schema)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    # The default nullValue would also turn a quoted empty code into null, so use a random sentinel that matches no data.
    return spark.read.options(escape='"', multiLine=True, nullValue=uuid.uuid4().hex)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV whose header matches the schema. A missing, zero-byte or header-only file yields an empty DataFrame."""
    if not files.exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return csv_reader(spark).csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder of JSON records, including null fields, and read it back."""
    _overwrite_writer(df).json(path, ignoreNullFields=False)
    return read_json(df.sparkSession, path, df.schema)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.json(require_write_complete(spark, path), schema, mode="FAILFAST")
