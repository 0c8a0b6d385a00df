"""Readers that validate input tables against their declared schemas before processing starts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Raise if a required column is absent, listing the missing and available columns. Extra columns are allowed."""
    found = df.columns
    missing = [name for name in required_columns if name not in found]
    if missing:
        raise ValueError(f"The table is missing the columns {missing}; found {found}")
    return df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    cast_exprs = [
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return require_columns(df, schema.names).selectExpr(*cast_exprs)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.INPUT_TABLES`` from ``data_dir``."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, name)), schemas.INPUT_TABLES[name]
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Map spreadsheet headers to column names, dropping unknown columns and keeping the leftmost of any duplicates."""
    column_names: list[str] = []
    for position, header in enumerate(map(str.strip, df.columns)):
        name = schemas.COLUMN_OF_HEADER.get(header, header)
        should_keep = name in schemas.LOADED_LINES.names and name not in column_names
        column_names.append(name if should_keep else f"unused_{position}")
    return df.toDF(*column_names).select(
        *[name for name in column_names if name in schemas.LOADED_LINES.names]
    )


def union_sources(sources: Sequence[DataFrame]) -> DataFrame:
    """Union invoice line tables by column name, keeping duplicate rows. Each column must be in at least one source."""

    def normalize_source(source: DataFrame) -> DataFrame:
        renamed_df = normalize_headers(source)
        return conform_to_schema(
            renamed_df,
            StructType([schemas.LOADED_LINES[name] for name in renamed_df.columns]),
        )

    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(normalize_source, sources),
    )
    missing = [name for name in schemas.LINES.names if name not in combined_df.columns]
    if missing:
        found = sorted({name for source in sources for name in source.columns})
        raise ValueError(
            f"The invoice lines are missing the columns {missing}; found {found}"
        )
    return combined_df.select(*schemas.LINES.names)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the eight invoice line columns from one or more Parquet tables."""
    return union_sources([spark.read.parquet(path) for path in paths])
