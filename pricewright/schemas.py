"""Schemas, keys and header mappings for all input and output tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def record(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A series is one product in one market; the panel has one row per series and day.
SERIES_KEYS = ["stock_code", "country_top"]
SERIES_DAY_KEYS = [*SERIES_KEYS, "sale_date"]
COUNTRY_DAY_KEYS = ["stock_code", "country", "sale_date"]

# Required sales spreadsheet headers mapped to column names, followed by their accepted aliases.
REQUIRED_HEADERS = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
HEADER_ALIASES = {
    "Invoice": "InvoiceNo",
    "Customer ID": "CustomerID",
    "Price": "UnitPrice",
}
COLUMN_OF_HEADER = REQUIRED_HEADERS | {
    alias: REQUIRED_HEADERS[header] for alias, header in HEADER_ALIASES.items()
}

LINES = record(
    invoice_no=TEXT,
    stock_code=TEXT,
    description=TEXT,
    quantity=LONG,
    invoice_date=TIMESTAMP,
    unit_price=DOUBLE,
    customer_id=TEXT,
    country=TEXT,
)
LOADED_LINES = record(LINES, loaded_at=TIMESTAMP)
WORKBOOK_LINES = record(record(file_id=LONG, sheet_no=INT, row_no=LONG), LINES)
WORKBOOK_VERDICTS = record(
    file_id=LONG,
    file_name=TEXT,
    status=TEXT,
    sheet_count=INT,
    missing_columns=TEXT,
    reason=TEXT,
)
TREE_NODE = record(
    feature=TEXT, threshold=DOUBLE, left_node=INT, right_node=INT, leaf_value=DOUBLE
)
TREES = record(tree_id=LONG, nodes=ArrayType(TREE_NODE))
PRICE_LIST = record(stock_code=TEXT, country_top=TEXT, proposed_price=DOUBLE)

INPUT_TABLES = {
    "invoice_lines": LOADED_LINES,
    "workbook_files": record(
        file_id=LONG, file_name=TEXT, uploaded_at=TIMESTAMP, file_bytes=BinaryType()
    ),
    "sheet_headers": record(sheet_id=LONG, book_id=LONG, headers=ArrayType(TEXT)),
    "sheet_rows": record(sheet_id=LONG, row_no=LONG, cells=ArrayType(TEXT)),
    "price_proposals": PRICE_LIST,
    "unit_costs": record(
        cost_id=LONG, stock_code=TEXT, valid_from=DATE, unit_cost=DOUBLE
    ),
    "sku_limits": record(
        stock_code=TEXT, min_advertised_price=DOUBLE, daily_supply=LONG
    ),
}

DAILY_TOTALS = record(
    stock_code=TEXT,
    country=TEXT,
    sale_date=DATE,
    line_count=LONG,
    qty=LONG,
    revenue=DOUBLE,
    first_loaded_at=TIMESTAMP,
    last_loaded_at=TIMESTAMP,
)
PANEL = record(
    stock_code=TEXT,
    country_top=TEXT,
    sale_date=DATE,
    qty=LONG,
    price=DOUBLE,
    dow=INT,
    month=INT,
    is_weekend=INT,
    rolling_qty_7=DOUBLE,
    rolling_price_7=DOUBLE,
    rolling_price_change_7=DOUBLE,
    log_qty=DOUBLE,
    log_price=DOUBLE,
)
PRICE_RANGE = record(hist_min_price=DOUBLE, hist_max_price=DOUBLE, median_price=DOUBLE)
SKU_STATS = record(record(stock_code=TEXT, observations=LONG), PRICE_RANGE)
MODEL_METADATA = record(
    cutoff_date=DATE,
    train_rows=LONG,
    holdout_rows=LONG,
    target=TEXT,
    features=ArrayType(TEXT),
    countries=ArrayType(TEXT),
    mae_log_qty_holdout=DOUBLE,
    constant_mae=DOUBLE,
)
RECOMMENDATIONS = record(
    record(
        stock_code=TEXT,
        country_top=TEXT,
        recommended_price=DOUBLE,
        predicted_qty=DOUBLE,
        predicted_profit=DOUBLE,
        unit_cost_assumed=DOUBLE,
    ),
    PRICE_RANGE,
)
PRICE_BOOK = record(
    stock_code=TEXT,
    country_top=TEXT,
    previous_price=DOUBLE,
    recommended_price=DOUBLE,
    predicted_profit=DOUBLE,
    merge_action=TEXT,
)
BACKTEST_DETAIL = record(
    sale_date=DATE,
    stock_code=TEXT,
    country_top=TEXT,
    price=DOUBLE,
    baseline_price=DOUBLE,
    recommended_price=DOUBLE,
    pred_qty_baseline=DOUBLE,
    pred_qty_reco=DOUBLE,
    base_profit=DOUBLE,
    reco_profit=DOUBLE,
)
BACKTEST_SUMMARY = record(
    holdout_days=LONG,
    holdout_rows=LONG,
    baseline_profit_total=DOUBLE,
    recommended_profit_total=DOUBLE,
    profit_uplift=DOUBLE,
    uplift_pct_vs_baseline=DOUBLE,
)
