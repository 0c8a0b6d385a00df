"""Cleaning rules that filter invoice lines to valid sales. All functions also support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, when

from pricewright.settings import DEFAULTS, Settings

# Invoice number prefix for cancellations, and placeholders for a missing code or country.
CANCELLATION_PREFIX = "C"
MISSING_CODE = "nan"
MISSING_COUNTRY = "Unknown"

OUTCOME_KEPT = "kept"


def is_cancellation() -> Column:
    """Check whether the invoice number starts with an upper-case 'C'. False for a null invoice number."""
    return col("invoice_no").isNotNull() & col("invoice_no").startswith(
        CANCELLATION_PREFIX
    )


def has_usable_quantity(settings: Settings) -> Column:
    return col("quantity").isNotNull() & (col("quantity") >= settings.min_qty)


def has_usable_price(settings: Settings) -> Column:
    price = col("unit_price")
    return price.isNotNull() & (price >= settings.min_price) & ~isnan(price)


def classify_line(settings: Settings = DEFAULTS) -> Column:
    """Return the first cleaning rule that rejects a line, or 'kept' if none does."""
    return (
        when(is_cancellation(), "cancelled")
        .when(~has_usable_quantity(settings), "bad_quantity")
        .when(~has_usable_price(settings), "bad_price")
        .otherwise(OUTCOME_KEPT)
    )


def drop_cancellations(lines: DataFrame) -> DataFrame:
    """Drop cancellation lines. The original sales are kept."""
    return lines.filter(~is_cancellation())


def filter_valid_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep lines that meet the minimum quantity and price. Null and NaN values are rejected."""
    return lines.filter(has_usable_quantity(settings) & has_usable_price(settings))


def standardize_keys(lines: DataFrame) -> DataFrame:
    """Fill null stock codes and countries so that they work as grouping and join keys. Other values are unchanged."""
    return lines.fillna({"stock_code": MISSING_CODE, "country": MISSING_COUNTRY})


def derive_sale_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sale_date", col("invoice_date").cast("date"))


def clean_sales_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid sales lines with a ``sale_date`` column. Duplicate and undated lines are kept."""
    return derive_sale_date(
        standardize_keys(filter_valid_lines(drop_cancellations(lines), settings))
    )


def clean_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid sales lines for publishing, with null invoice numbers also replaced by a placeholder."""
    return clean_sales_lines(lines, settings).fillna({"invoice_no": MISSING_CODE})


def sales(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid sales lines with the additive measures ``line_count``, ``qty`` and ``revenue``.

    Operators that take "sales" only sum these measures, so they accept both individual lines and stored daily totals.
    """
    measures = {
        "line_count": lit(1).cast("bigint"),
        "qty": col("quantity"),
        "revenue": col("quantity") * col("unit_price"),
    }
    return clean_sales_lines(lines, settings).withColumns(measures)


def drop_undated_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("sale_date").isNotNull())
