"""Jobs that validate and ingest uploads from branches and buyers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pricewright.operators import sheets
from pricewright.operators.scenarios import find_price_list_conflicts
from pricewright.plans.inputs import Inputs
from pricewright.sources import files, formats, workbooks
from pricewright.sources.scratch import cached, resolve_output_folder


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status, sheet count and missing columns for each uploaded workbook."""
    inputs = Inputs(spark, data_dir)
    uploads = workbooks.uploads_as_files(inputs.table("workbook_files"))
    # Workbooks are already compressed, so the table's size on disk approximates their total size.
    records = workbooks.decode_workbooks(
        uploads, files.get_visible_bytes(spark, inputs.path("workbook_files"))
    )
    validation_results = sheets.validate_workbook_records(
        sheets.parse_workbook_records(records)
    )
    return validation_results.select(
        "file_id", "status", "sheet_count", "missing_columns"
    )


def check_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the headers of exported sheets and check that each workbook has all required columns."""
    return sheets.validate_sheet_headers(Inputs(spark, data_dir).table("sheet_headers"))


def union_sheet_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union and parse exported sheets, writing valid lines, quarantined rows and rejected workbooks separately."""
    inputs = Inputs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    headers = inputs.table("sheet_headers")
    validation_results = sheets.validate_workbook_headers(headers)
    formats.write_parquet(
        validation_results.filter(~col("book_valid")).drop("book_valid"),
        f"{output_path}/rejected_books",
    )
    with cached(
        sheets.parse_sheet_lines(
            headers, inputs.table("sheet_rows"), validation_results
        )
    ) as parsed:
        is_malformed = col("bad_field").isNotNull()
        lines = formats.write_parquet(
            parsed.filter(~is_malformed).drop("cells", "bad_field"),
            f"{output_path}/lines",
        )
        quarantine = formats.write_parquet(
            parsed.filter(is_malformed), f"{output_path}/quarantine"
        )
    return lines.unionByName(quarantine.drop("cells"), allowMissingColumns=True)


def load_price_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip price proposals through CSV, preserving stock codes, then deduplicate and flag conflicting prices."""
    proposals = Inputs(spark, data_dir).table("price_proposals")
    return find_price_list_conflicts(
        formats.write_csv(
            proposals, f"{resolve_output_folder(spark, output_dir)}/price_list"
        )
    )
