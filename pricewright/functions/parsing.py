"""Strict parsers for spreadsheet text. Each returns null for invalid input instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    floor,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from pricewright.functions.numeric import finite_or_null

# All Unicode whitespace characters (the highest is U+3000). By default, Spark's trim removes only ASCII spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"
INTEGER_PATTERN = r"\A[+-]?(\d+(\.0*)?|\.0+)\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?\z"
)

# Epoch for spreadsheet serial dates. The bounds correspond to 0001-01-01 and 10000-01-01.
SERIAL_EPOCH = "1899-12-30"
FIRST_SERIAL, END_SERIAL = -693_593, 2_958_466
SECONDS_PER_DAY = 86_400


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional sign and decimal point as a double. Commas, exponents and 'NaN' are rejected."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, accepting forms like '12.0'. Avoids casting through double, so no precision is lost."""
    # Use zero when the integer part is empty, as in '.0'.
    integer_part = regexp_replace(substring_index(text, ".", 1), r"\A[+-]?\z", "0")
    return when(text.rlike(INTEGER_PATTERN), integer_part.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid 'YYYY-MM-DD' date, optionally followed by a space or 'T' and 'HH:MM' or 'HH:MM:SS'."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def serial_to_timestamp(serial: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp rounded to the second, or null outside years 1 to 9999."""
    seconds = floor(serial * SECONDS_PER_DAY + 0.5)
    timestamp = lit(SERIAL_EPOCH).cast("timestamp_ntz") + seconds.try_cast(
        "interval second"
    )
    return when(
        (serial >= FIRST_SERIAL) & (serial < END_SERIAL - 0.5 / SECONDS_PER_DAY),
        timestamp,
    )
