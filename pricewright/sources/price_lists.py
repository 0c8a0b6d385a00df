"""Reader for manually edited CSV price lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, when

from pricewright import schemas
from pricewright.functions.parsing import strip
from pricewright.sources import files
from pricewright.sources.formats import csv_reader, create_local_dataframe

LISTED_PRICES_SCHEMA = schemas.record(
    stock_code=schemas.TEXT, country_top=schemas.TEXT, recommended_price=schemas.DOUBLE
)


class InvalidPriceListError(ValueError):
    """Raised when a price list is missing a required column."""


def read_price_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``LISTED_PRICES_SCHEMA`` columns by name from a CSV file or a folder of files with the same header.

    Headers may be padded and in any order. Extra columns are ignored, and the leftmost of any duplicate columns is used.
    Stock codes and markets are preserved verbatim. A missing or empty list yields no rows, a blank price becomes null,
    and a non-numeric price fails the job that reads it.
    """
    header = (
        csv_reader(spark).csv(path).first() if files.has_content(spark, path) else None
    )
    if header is None:
        return create_local_dataframe(spark, [], LISTED_PRICES_SCHEMA)
    column_names = [(name or "").strip() for name in header]
    if missing := [
        name for name in LISTED_PRICES_SCHEMA.names if name not in column_names
    ]:
        raise InvalidPriceListError(
            f"The price list {path} is missing the columns {missing}; found {column_names}"
        )
    # Require the same header in every file of a folder to prevent misaligned columns.
    raw_df = csv_reader(spark).csv(
        path, header=True, enforceSchema=files.is_file(spark, path)
    )
    positional_df = raw_df.toDF(*map(str, range(len(column_names))))
    stock_code, market, raw_price = (
        col(str(column_names.index(name))) for name in LISTED_PRICES_SCHEMA.names
    )
    price = strip(raw_price).try_cast("double")
    parse_error = raise_error(
        concat(lit(f"A price in {path} is no number: "), raw_price)
    )
    validated_price = when(
        price.isNull() & (strip(raw_price) != ""), parse_error
    ).otherwise(price)
    return positional_df.select(stock_code, market, validated_price).toDF(
        *LISTED_PRICES_SCHEMA.names
    )
