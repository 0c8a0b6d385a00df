"""Parse and validate invoice lines from workbooks and from sheets exported as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    bit_get,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    format_string,
    get,
    lit,
    nullif,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from pricewright import schemas
from pricewright.functions.parsing import (
    parse_decimal,
    parse_timestamp,
    parse_integer,
    serial_to_timestamp,
    strip,
)
from pricewright.operators.skew import salted_join
from pricewright.schemas import HEADER_ALIASES, REQUIRED_HEADERS

STATUS_OK = "ok"


def parse_line_fields(
    raw_lines: DataFrame, serial_offset: Column | None = None
) -> DataFrame:
    """Parse the quantity, date and price columns from strings. Malformed values become null.

    ``bad_field`` names the first malformed field. With a ``serial_offset``, Excel serial dates are also accepted;
    out-of-range serial dates become null but are not flagged as malformed.
    """
    date_text = strip(col("invoice_date"))
    timestamp = parse_timestamp(date_text)
    must_parse = {
        name: col(name).isNotNull()
        for name in ("quantity", "invoice_date", "unit_price")
    }
    if serial_offset is not None:
        must_parse["invoice_date"] &= parse_decimal(date_text).isNull()
        timestamp = coalesce(
            timestamp, serial_to_timestamp(parse_decimal(date_text) + serial_offset)
        )
    parsed_cols = {
        "quantity": parse_integer(strip(col("quantity"))),
        "invoice_date": timestamp,
        "unit_price": parse_decimal(strip(col("unit_price"))),
    }
    malformed = [
        when(must_parse[name] & col(f"parsed_{name}").isNull(), name)
        for name in parsed_cols
    ]
    with_parsed = raw_lines.withColumns(
        {f"parsed_{name}": value for name, value in parsed_cols.items()}
    )
    typed_cols = {name: col(f"parsed_{name}") for name in parsed_cols}
    return with_parsed.withColumns(
        {"bad_field": coalesce(*malformed), **typed_cols}
    ).select(*raw_lines.columns, "bad_field")


def parse_workbook_records(decoded: DataFrame) -> DataFrame:
    """Parse decoded workbook rows, whose dates may be strings or Excel serial dates."""
    return parse_line_fields(decoded, col("serial_offset")).drop("serial_offset")


def missing_headers(found_bitmask: Column) -> Column:
    """Return a comma-separated list of the required headers whose bit is not set."""
    missing = [
        when(bit_get(found_bitmask, lit(bit)) == 0, header)
        for bit, header in enumerate(REQUIRED_HEADERS)
    ]
    return concat_ws(",", *missing)


def validate_workbook_records(records: DataFrame) -> DataFrame:
    """Validate parsed records, returning one row per file with its first failed check and the reason, or ``ok``."""
    bad_cell = when(
        col("bad_field").isNotNull(), struct("sheet_no", "row_no", "bad_field")
    )
    metadata_and_errors = records.filter(
        col("row_no").isNull() | col("bad_field").isNotNull()
    )
    file_summaries = metadata_and_errors.groupBy("file_id").agg(
        F.max("file_name").alias("file_name"),
        F.max("sheet_count").alias("sheet_count"),
        F.min("read_error").alias("read_error"),
        missing_headers(bit_or("found_columns")).alias("missing"),
        F.min(bad_cell).alias("bad"),
    )
    is_readable = col("read_error").isNull()
    bad_cell_message = format_string(
        "malformed %s in sheet %d, row %d",
        "bad.bad_field",
        "bad.sheet_no",
        "bad.row_no",
    )
    checks = {
        "unreadable": (~is_readable, col("read_error")),
        "no_sheets": (col("sheet_count") == 0, lit("the workbook has no sheets")),
        "missing_columns": (
            col("missing") != "",
            concat(lit("no sheet has "), "missing"),
        ),
        "bad_value": (col("bad").isNotNull(), bad_cell_message),
    }
    status = coalesce(
        *[when(failed, name) for name, (failed, _) in checks.items()], lit(STATUS_OK)
    )
    return file_summaries.select(
        "file_id",
        "file_name",
        status.alias("status"),
        when(is_readable, col("sheet_count")).alias("sheet_count"),
        when(status == "missing_columns", col("missing")).alias("missing_columns"),
        coalesce(*[when(failed, reason) for failed, reason in checks.values()]).alias(
            "reason"
        ),
    )


def filter_rejected_workbooks(validation_results: DataFrame) -> DataFrame:
    return validation_results.filter(col("status") != STATUS_OK)


def filter_valid_workbook_lines(
    records: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the data rows of workbooks that were not rejected. One malformed cell excludes the whole file."""
    rows = records.filter(col("row_no").isNotNull()).select(
        *schemas.WORKBOOK_LINES.names
    )
    return salted_join(
        rows, filter_rejected_workbooks(validation_results), ["file_id"], "left_anti"
    )


def _with_header_names(sheets: DataFrame) -> DataFrame:
    """Add arrays of ``trimmed`` headers and their canonical ``names``, preserving header positions."""
    aliases = create_map(
        *[lit(text) for pair in HEADER_ALIASES.items() for text in pair]
    )
    names = transform(
        "trimmed", lambda header: coalesce(try_element_at(aliases, header), header)
    )
    return sheets.withColumn("trimmed", transform("headers", strip)).withColumn(
        "names", names
    )


def _found_columns_bitmask() -> Column:
    """Return a bitmask of the required headers present in a sheet's ``names``."""
    bits = [
        when(array_contains("names", name), 1 << bit).otherwise(0)
        for bit, name in enumerate(REQUIRED_HEADERS)
    ]
    return sum(bits)


def validate_workbook_headers(sheets: DataFrame) -> DataFrame:
    """Check each workbook for missing required headers. A header counts as present if any sheet has it."""
    missing = missing_headers(bit_or(_found_columns_bitmask()))
    workbooks = (
        _with_header_names(sheets).groupBy("book_id").agg(missing.alias("book_missing"))
    )
    return workbooks.withColumn("book_valid", col("book_missing") == "")


def validate_sheet_headers(sheets: DataFrame) -> DataFrame:
    """Report headers missing from each sheet and its workbook, and count renamed, extra and duplicate headers."""
    required = F.filter("names", lambda name: name.isin(*REQUIRED_HEADERS))
    extra = F.filter("names", lambda name: (name != "") & ~name.isin(*REQUIRED_HEADERS))
    renamed = F.filter("trimmed", lambda header: header.isin(*HEADER_ALIASES))
    validated = _with_header_names(
        salted_join(sheets, validate_workbook_headers(sheets), ["book_id"])
    )
    return validated.select(
        "sheet_id",
        "book_id",
        missing_headers(_found_columns_bitmask()).alias("sheet_missing"),
        "book_missing",
        "book_valid",
        size(renamed).alias("renamed_headers"),
        size(extra).alias("extra_headers"),
        (size(required) - size(array_distinct(required))).alias("repeated_headers"),
    )


def parse_sheet_lines(
    sheets: DataFrame, rows: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Parse non-empty rows of valid ``workbooks`` into typed lines with ``bad_field`` and the original ``cells``."""
    valid_sheets = _with_header_names(
        salted_join(sheets, workbooks.filter("book_valid"), ["book_id"], "left_semi")
    )
    # A missing header gets index -1, so its cell lookup returns null.
    positions = array(
        *[
            array_position("names", header).cast("int") - 1
            for header in REQUIRED_HEADERS
        ]
    )
    with_positions = salted_join(
        rows,
        valid_sheets.select("sheet_id", positions.alias("positions")),
        ["sheet_id"],
    )
    fields = [
        nullif(get("cells", col("positions")[index]), lit("")).alias(name)
        for index, name in enumerate(REQUIRED_HEADERS.values())
    ]
    raw_lines = with_positions.select("sheet_id", "row_no", *fields, "cells")
    return parse_line_fields(
        raw_lines.filter(coalesce(*REQUIRED_HEADERS.values()).isNotNull())
    )
