import os
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from pricewright import schemas
from pricewright.plans import ingestion, runs, streams
from pricewright.plans.stages import PricingRun
from pricewright.sources import files, workbooks
from pricewright.sources.workbooks import WorkbookFolder, decode_workbooks
from pricewright.sources.xlsx import CHUNK_BYTES, Workbook, column_number, plain_number
from pricewright.streaming.feeds import await_queries
from pricewright.streaming.workbooks import WorkbookInbox
from tests import shop
from tests.compare import assert_tables_equal, run_job_sql
from tests.events import traffic
from tests.shop import HEADERS
from tests.xlsx_files import (
    SPREADSHEET_NS,
    lines_to_sheet,
    build_upload_rows,
    build_workbook,
)

INVOICE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 7)
SHEET_ROW = [1001, "007", " Mug <large> ", 2, INVOICE_TIMESTAMP, 2.55, 17.0, "Côte"]
EXPECTED_LINE = (
    "1001",
    "007",
    " Mug <large> ",
    2,
    INVOICE_TIMESTAMP,
    2.55,
    "17",
    "Côte",
)
VALID_WORKBOOK = build_workbook(
    [HEADERS, SHEET_ROW, [], [None] * 8 + ["only an unused cell"], SHEET_ROW],
    [],
    [
        [" Price", "Till", "Invoice\t", "Price", "Quantity", "InvoiceDate", None, 5],
        [" 1.5 ", 3, "C7", "ignored", "-12.0", "2024-01-05T09:00"],
        [1e-05, None, "", None, None, 45000.999999],
    ],
)
VALID_WORKBOOK_LINES = [
    (1, 2, *EXPECTED_LINE),
    (1, 5, *EXPECTED_LINE),
    (3, 2, "C7", None, None, -12, datetime(2024, 1, 5, 9), 1.5, None, None),
    (3, 3, None, None, None, None, datetime(2023, 3, 16), 1e-05, None, None),
]
# The corrupt and invalid files below are synthetic test cases.
FILES = [
    (VALID_WORKBOOK, "ok", 3, None),
    (VALID_WORKBOOK, "ok", 3, None),
    (build_workbook([HEADERS[:4]], [HEADERS[4:]], inline=True), "ok", 2, None),
    (b"", "unreadable", None, None),
    (VALID_WORKBOOK[:-40], "unreadable", None, None),
    (
        build_workbook([HEADERS, SHEET_ROW], "<worksheet><sheetData><row"),
        "unreadable",
        None,
        None,
    ),
    (build_workbook(), "no_sheets", 0, None),
    (
        build_workbook([["invoiceno", *HEADERS[1:7]], [1, 2, 3, "many"]]),
        "missing_columns",
        1,
        "InvoiceNo,Country",
    ),
    (build_workbook([[], HEADERS, SHEET_ROW]), "missing_columns", 1, ",".join(HEADERS)),
    (build_workbook([HEADERS, SHEET_ROW, [1, 2, 3, 1.5]]), "bad_value", 1, None),
    (
        build_workbook([HEADERS, SHEET_ROW, [1, 2, 3, 4, "2024-02-30"]], inline=True),
        "bad_value",
        1,
        None,
    ),
    (build_workbook([HEADERS, SHEET_ROW, [1, 2, 3, 4, "soon"]]), "bad_value", 1, None),
    (build_workbook([HEADERS, SHEET_ROW], [["Price"], ["2,55"]]), "bad_value", 2, None),
]


@pytest.fixture(scope="module")
def upload_dir(tmp_path_factory):
    return shop.write_tables(
        tmp_path_factory.mktemp("uploads"),
        workbook_files=build_upload_rows(*[file[0] for file in FILES]),
    )


def ingest_workbook(spark, tmp_path, content: bytes) -> list[tuple]:
    (tmp_path / "Branch report é.XLSX").write_bytes(content)
    run = PricingRun(spark, str(tmp_path / "run"))
    assert run.ingest(str(tmp_path / "Branch report é.XLSX")) == 1
    return sorted(row[1:] for row in run.lines().collect())


@pytest.mark.parametrize(
    ("stored", "text"),
    [
        ("123", "123"),
        ("123.0", "123"),
        ("1.2E7", "12000000"),
        ("2.5499999999999998", "2.55"),
        ("1e-7", "0.0000001"),
    ],
)
def test_formats_numbers_as_plain_decimals(stored, text):
    assert plain_number(stored) == text


def test_column_number_handles_multi_letter_columns():
    assert [column_number(letters) for letters in ("A", "Z", "AA", "XFD")] == [
        1,
        26,
        27,
        16384,
    ]


def test_validation_assigns_first_matching_status(spark, upload_dir):
    expected = [(file_id, *file[1:]) for file_id, file in enumerate(FILES, start=1)]
    assert sorted(ingestion.validate_workbooks(spark, upload_dir).collect()) == expected


def test_ingest_loads_valid_files_and_records_rejected_files(
    spark, upload_dir, tmp_path
):
    lines_df = runs.ingest_workbooks(spark, upload_dir, str(tmp_path))
    assert lines_df.schema == schemas.WORKBOOK_LINES
    assert sorted(lines_df.collect()) == [
        (file_id, *line) for file_id in (1, 2) for line in VALID_WORKBOOK_LINES
    ]
    rejected = {
        row.file_id: row
        for row in PricingRun(spark, str(tmp_path)).rejected_workbooks().collect()
    }
    assert [rejected[file_id].status for file_id in sorted(rejected)] == [
        file[1] for file in FILES[3:]
    ]
    assert rejected[10].reason == "malformed quantity in sheet 1, row 3"
    assert all(row.reason for row in rejected.values())


def test_same_file_name_in_different_folders_is_ingested_separately(spark, tmp_path):
    for branch, content in {
        "north": VALID_WORKBOOK,
        "south": VALID_WORKBOOK,
        "west": b"",
        "_drafts": b"",
    }.items():
        (tmp_path / "in" / branch).mkdir(parents=True)
        (tmp_path / "in" / branch / "2024.xlsx").write_bytes(content)
    run = PricingRun(spark, str(tmp_path / "run"))
    run.prepare(str(tmp_path / "in"))
    assert [count for _, count in run.lines().groupBy("file_id").count().collect()] == [
        len(VALID_WORKBOOK_LINES)
    ] * 2
    assert run.rejected_workbooks().select("file_name", "status").collect() == [
        ("west/2024.xlsx", "unreadable")
    ]


def test_discovers_workbooks_recursively_without_upload_name_collisions(
    spark, tmp_path
):
    for branch, content in {
        "north [1]": VALID_WORKBOOK,
        "south 5%": VALID_WORKBOOK[:-40],
        "wést, *": b"",
    }.items():
        (tmp_path / "in/2024/03" / branch).mkdir(parents=True)
        (tmp_path / "in/2024/03" / branch / "upload-1.xlsx").write_bytes(content)
    run = PricingRun(spark, str(tmp_path / "run"))
    run.prepare(str(tmp_path / "in"))
    assert sorted(row[1:] for row in run.lines().collect()) == VALID_WORKBOOK_LINES
    rejected = sorted(row.file_name for row in run.rejected_workbooks().collect())
    assert rejected == [
        "2024/03/south 5%/upload-1.xlsx",
        "2024/03/wést, */upload-1.xlsx",
    ]
    known_files_df = shop.table(spark, "file_id long")
    new_empty_files_df = WorkbookFolder(spark, str(tmp_path / "in")).new_and_empty(
        known_files_df
    )
    assert [row.file_name for row in new_empty_files_df.collect()] == rejected[1:]


def test_finds_header_at_any_byte_offset(spark, tmp_path):
    def build_sheet_xml(data_offset: int) -> str:
        prefix = f'<worksheet xmlns="{SPREADSHEET_NS}"><cols>'
        data_tags = "</cols><sheetData>"
        cells = "".join(
            f'<c t="inlineStr"><is><t>{header}</t></is></c>' for header in HEADERS
        )
        rows = "".join(
            f'<row r="{row_no}"><c><v>{row_no}</v></c></row>'
            for row_no in range(2, 5002)
        )
        return f'{prefix.ljust(data_offset - len(data_tags))}{data_tags}<row r="1">{cells}</row>{rows}</sheetData></worksheet>'

    contents = [
        build_workbook(build_sheet_xml(data_offset))
        for data_offset in (16_383, 16_384, 16_385, CHUNK_BYTES, CHUNK_BYTES + 4, 2**20)
    ]
    lines_df = runs.ingest_workbooks(
        spark, shop.write_tables(tmp_path, workbook_files=build_upload_rows(*contents))
    )
    counts = lines_df.filter("invoice_no = row_no").groupBy("file_id").count().collect()
    assert dict(counts) == dict.fromkeys(range(1, 7), 5000)
    largest_workbook = Workbook(contents[-1])
    _, *remaining_chunks = largest_workbook.pieces(largest_workbook.sheets[0])
    assert remaining_chunks and max(map(len, remaining_chunks)) < 2 * CHUNK_BYTES


def test_out_of_range_date_serial_yields_null_invoice_date(spark, tmp_path):
    lines = ingest_workbook(
        spark,
        tmp_path,
        build_workbook(
            [HEADERS, SHEET_ROW, [1, 2, 3, 4, 20240105], [1, 2, 3, 4, 1e300]]
        ),
    )
    assert [line[6] for line in lines] == [INVOICE_TIMESTAMP, None, None]


def test_non_ascii_file_name_raises_under_ascii_locale(spark, tmp_path, monkeypatch):
    (tmp_path / "dépôt.xlsx").write_bytes(VALID_WORKBOOK)
    monkeypatch.setattr(
        files, "ASCII_ENCODINGS", [spark._jvm.System.getProperty("sun.jnu.encoding")]
    )
    with pytest.raises(OSError, match="dépôt.xlsx"):
        WorkbookFolder(spark, str(tmp_path)).read()


def test_parses_uncommon_sheet_xml_variants(spark, tmp_path):
    def build_inline_cell_xml(text):
        return f'<x:c t="inlineStr"><x:is><x:t>{text}</x:t></x:is></x:c>'

    rich_text_runs = "<x:r><x:t>two_x000D_</x:t></x:r><x:r><x:t>runs</x:t></x:r><x:rPh><x:t>hint</x:t></x:rPh>"
    cells = (
        '<x:c t="str"><x:f>A9</x:f><x:v>007</x:v></x:c><x:c t="b"><x:v>1</x:v></x:c>'
        f'<x:c t="inlineStr"><x:is>{rich_text_runs}</x:is></x:c><x:c/><x:c><x:v>1.5</x:v></x:c>'
    )
    rows = f"<x:row>{''.join(map(build_inline_cell_xml, HEADERS))}</x:row><x:row>{cells}</x:row>"
    sheet = f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>{rows}</x:sheetData></x:worksheet>'
    lines = ingest_workbook(
        spark, tmp_path, build_workbook(sheet, properties='<workbookPr date1904="1"/>')
    )
    assert lines == [
        (
            1,
            2,
            "007",
            "TRUE",
            "two\rruns",
            None,
            datetime(1904, 1, 2, 12),
            None,
            None,
            None,
        )
    ]


def test_large_workbook_is_split_across_tasks_without_missing_or_duplicate_rows(
    spark, tmp_path
):
    lines = [shop.line(f"SKU{i % 97}", i / 96, i, i / 8) for i in range(6000)]
    expected = [
        (sheet_no, row_no, *(line[name] for name in schemas.LINES.names))
        for sheet_no in (1, 2)
        for row_no, line in enumerate(lines, start=2)
    ]
    assert (
        ingest_workbook(
            spark,
            tmp_path,
            build_workbook(lines_to_sheet(lines), lines_to_sheet(lines)),
        )
        == expected
    )
    rows_df = decode_workbooks(WorkbookFolder(spark, str(tmp_path)).read()).filter(
        "row_no IS NOT NULL"
    )
    assert rows_df.select(spark_partition_id()).distinct().count() > 1


def test_shuffles_only_oversized_workbooks_when_input_saturates_all_cores(
    spark, larger_sample_dir, tmp_path, monkeypatch
):
    folder = workbooks.unpack_uploads(
        spark.read.parquet(f"{larger_sample_dir}/workbook_files.parquet"), str(tmp_path)
    )
    files_df = WorkbookFolder(spark, folder).read()
    expected = decode_workbooks(files_df).collect()
    sizes = sorted(file.stat().st_size for file in tmp_path.glob("*.xlsx"))
    task_bytes = sizes[-4]
    monkeypatch.setattr(workbooks, "MAX_TASK_BYTES", task_bytes)
    with traffic(spark) as metrics:
        records = decode_workbooks(
            files_df, task_bytes * spark.sparkContext.defaultParallelism
        ).collect()
    # Each task reading a file emits the same report record, so compare counts for data rows only.
    assert set(records) == set(expected)
    assert sum(row.row_no is not None for row in records) == sum(
        row.row_no is not None for row in expected
    )
    assert (
        0
        < metrics.rows_shuffled
        == sum(size // task_bytes + 1 for size in sizes if size > task_bytes)
    )


def test_validation_scans_uploads_once(spark, upload_dir):
    with traffic(spark) as metrics:
        validation_results = ingestion.validate_workbooks(spark, upload_dir).collect()
    assert metrics.rows_read("workbook_files") < 2 * len(validation_results)


def test_panel_from_workbooks_matches_panel_from_invoice_lines(spark, tmp_path):
    # A spreadsheet cannot distinguish an empty string or NaN from an empty cell.
    lines = [
        {
            name: None if value == "" or value != value else value
            for name, value in line.items()
        }
        for line in shop.invoice_lines()
    ]
    contents = [
        build_workbook(lines_to_sheet(lines[:900]), lines_to_sheet(lines[900:2000])),
        build_workbook(lines_to_sheet(lines[2000:]), inline=True),
    ]
    data_dir = shop.write_tables(
        tmp_path, invoice_lines=lines, workbook_files=build_upload_rows(*contents, b"")
    )
    prepared_df = runs.prepare_from_workbooks(spark, data_dir)
    assert_tables_equal(
        prepared_df.select(*schemas.PANEL.names), run_job_sql(data_dir, "prepare_panel")
    )
    stats_cols = ["stock_code", *schemas.PRICE_RANGE.names]
    assert_tables_equal(
        prepared_df.select(*stats_cols).distinct(),
        run_job_sql(data_dir, "sku_price_stats").select(stats_cols),
    )


@pytest.mark.parametrize("contents", [[], [b"", build_workbook()]])
def test_prepare_raises_without_valid_workbook(spark, tmp_path, contents):
    data_dir = shop.write_tables(tmp_path, workbook_files=build_upload_rows(*contents))
    assert runs.ingest_workbooks(spark, data_dir).count() == 0
    with pytest.raises(ValueError, match="No workbook"):
        runs.prepare_from_workbooks(spark, data_dir)


def test_stream_reports_every_file_and_matches_batch_ingest(
    spark, upload_dir, tmp_path
):
    report = sorted(
        streams.stream_workbook_ingest(spark, upload_dir, str(tmp_path)).collect()
    )
    expected_stats = [(4, -8, datetime(2023, 3, 16), INVOICE_TIMESTAMP)] * 2 + [
        (0, 0, None, None)
    ] * (len(FILES) - 2)
    assert report == [
        (i + 1, file[1], *expected_stats[i]) for i, file in enumerate(FILES)
    ]
    assert_tables_equal(
        WorkbookInbox(spark, str(tmp_path)).lines.read(),
        runs.ingest_workbooks(spark, upload_dir),
    )


def test_stream_detects_empty_files_and_files_with_old_mtime(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox = WorkbookInbox(spark, str(tmp_path / "tables"))
    inbox_dir.mkdir()
    for file_id, content in enumerate([b"", VALID_WORKBOOK, b""], start=1):
        (inbox_dir / f"upload-{file_id}.xlsx").write_bytes(content)
        mtime = datetime(2024 - file_id, 1, 1).timestamp()
        os.utime(inbox_dir / f"upload-{file_id}.xlsx", (mtime, mtime))
        await_queries(inbox.start(WorkbookFolder(spark, str(inbox_dir))))
    expected = [(1, "unreadable", 0), (2, "ok", 4), (3, "unreadable", 0)]
    assert sorted(row[:3] for row in inbox.read().collect()) == expected


def test_union_sheet_rows_writes_lines_quarantine_and_rejected_books(
    spark, shop_dir, tmp_path
):
    result_df = ingestion.union_sheet_rows(spark, shop_dir, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "rejected_books")).collect() == [
        (3, "UnitPrice,CustomerID,Country")
    ]
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "lines")),
        result_df.filter("bad_field IS NULL").drop("bad_field"),
    )
    source_cells = {
        (row["sheet_id"], row["row_no"]): row["cells"]
        for row in shop.edge_case_tables()["sheet_rows"]
    }
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert {row.bad_field for row in quarantined} == {
        "quantity",
        "invoice_date",
        "unit_price",
    }
    assert all(
        row.cells == source_cells[row.sheet_id, row.row_no] for row in quarantined
    )


def test_small_workbooks_are_packed_into_partitions_by_size(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    partition_counts = []
    (tmp_path / "inbox").mkdir()
    for i in range(100 * cores):
        (tmp_path / "inbox" / f"{i}.xlsx").write_bytes(VALID_WORKBOOK)

    def decode_spy(files_df):
        partition_counts.append(files_df.filter("length > 0").rdd.getNumPartitions())
        return decode_workbooks(files_df)

    monkeypatch.setattr(workbooks, "decode_workbooks", decode_spy)
    run = PricingRun(spark, str(tmp_path / "run"))
    assert run.ingest(str(tmp_path / "inbox")) == 100 * cores
    assert run.lines().count() == 100 * cores * len(VALID_WORKBOOK_LINES)
    assert partition_counts[0] <= cores + 1 and spark.conf.getAll == original_conf
