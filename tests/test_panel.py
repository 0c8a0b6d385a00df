from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from pricewright import Settings, schemas
from pricewright.operators import cleaning, markets, panel
from pricewright.plans import runs
from pricewright.sources.tables import union_sources
from tests import shop
from tests.compare import assert_tables_equal
from tests.shop import NAN


@pytest.fixture(scope="module")
def lines(spark):
    rows = [
        ("1001", "MUG", 2, datetime(2024, 1, 5, 9), 10.0, "UK"),
        ("1002", "MUG", 6, datetime(2024, 1, 5, 23, 59), 6.0, "UK"),
        ("C1003", "MUG", 3, datetime(2024, 1, 5, 10), 10.0, "UK"),
        ("c1004", "MUG", 1, datetime(2024, 1, 6, 10), 14.0, "UK"),
        ("1005", "MUG", 0, datetime(2024, 1, 6, 11), 10.0, "UK"),
        ("1006", "00123", 1, datetime(2024, 1, 7, 12), 0.01, "FR"),
        ("1006", "00123", 1, datetime(2024, 1, 7, 12), 0.01, "FR"),
        ("1007", "00123", 5, datetime(2024, 1, 7, 13), 0.009, "FR"),
        ("1008", "MUG", 4, datetime(2024, 1, 8, 9), NAN, "DE"),
        ("1009", "MUG", 4, datetime(2024, 1, 5, 9), 5.0, None),
        ("1010", "MUG", 1, None, 5.0, "DE"),
        (None, "MUG", 1, datetime(2024, 1, 5, 15), 10.0, "DE"),
    ]
    return shop.table(
        spark,
        schemas.LINES,
        *[(*row[:2], None, *row[2:5], None, row[5]) for row in rows]
    )


def test_cleaning_keeps_duplicates_null_dates_and_boundary_values(lines):
    cleaned_df = cleaning.clean_lines(lines)
    expected_invoices = ["1001", "1002", "1006", "1006", "1009", "1010", "c1004", "nan"]
    assert sorted(row.invoice_no for row in cleaned_df.collect()) == expected_invoices
    assert_tables_equal(cleaning.clean_lines(cleaned_df), cleaned_df)


def test_cleaning_thresholds_are_configurable(lines):
    cleaned_df = cleaning.clean_lines(lines, Settings(min_qty=2, min_price=6))
    assert sorted(row.invoice_no for row in cleaned_df.collect()) == ["1001", "1002"]


def test_top_countries_count_undated_lines_and_break_ties_by_name(lines):
    assert markets.get_top_countries(cleaning.sales(lines), 2) == ["UK", "DE"]


def test_zero_top_countries_yields_single_market(lines):
    panel_df = panel.build_panel(
        cleaning.sales(lines), Settings(top_countries=0, min_obs=1)
    )
    assert {row.country_top for row in panel_df.collect()} == {"Other"}


def test_daily_rows_weight_prices_by_quantity(lines):
    panel_df = panel.build_panel(
        cleaning.sales(lines), Settings(top_countries=3, min_obs=1)
    )
    assert sorted(
        panel_df.select(
            *schemas.SERIES_DAY_KEYS, "qty", "price", "dow", "is_weekend"
        ).collect()
    ) == [
        ("00123", "FR", date(2024, 1, 7), 2, 0.01, 6, 1),
        ("MUG", "DE", date(2024, 1, 5), 1, 10, 4, 0),
        ("MUG", "Other", date(2024, 1, 5), 4, 5, 4, 0),
        ("MUG", "UK", date(2024, 1, 5), 8, 7, 4, 0),
        ("MUG", "UK", date(2024, 1, 6), 1, 14, 5, 1),
    ]


def test_min_obs_counts_rows_across_markets_not_distinct_days(lines):
    panel_df = panel.build_panel(
        cleaning.sales(lines), Settings(top_countries=3, min_obs=4)
    )
    assert panel.sku_price_stats(panel_df).collect() == [("MUG", 4, 5, 14, 8.5)]


def test_revenue_overflow_yields_null_price(spark):
    sales = cleaning.sales(
        shop.create_lines_df(spark, [shop.line(quantity=10, unit_price=1e308)])
    )
    row = panel.build_panel(sales, Settings(min_obs=1)).first()
    assert (row.qty, row.price, row.log_price, row.rolling_price_change_7) == (
        10,
        None,
        None,
        0,
    )


def test_rolling_features_span_rows_not_days(spark):
    days = [(1, 1), (1, 2), (1, 5), (1, 12), (1, 13), (2, 1), (2, 2), (3, 1)]
    prices = [10.0, 10.0, 20.0, 10.0, 10.0, 10.0, 10.0, 5.0]
    rows = [
        ("A", "UK", date(2024, *day), qty, price)
        for qty, (day, price) in enumerate(zip(days, prices), start=1)
    ]
    series = shop.table(spark, schemas.PANEL[:5], *reversed(rows))
    actual = panel.with_rolling_features(series).orderBy("sale_date").toPandas()
    assert list(actual.rolling_qty_7) == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]
    assert list(actual.rolling_price_7) == pytest.approx(
        [10, 10, 40 / 3, 12.5, 12, 70 / 6, 80 / 7, 75 / 7]
    )
    assert list(actual.rolling_price_change_7) == pytest.approx(
        [0, 0, 1 / 3, 1 / 8, 1 / 10, 1 / 12, 1 / 14, 0]
    )


def test_sources_are_unioned_by_normalised_column_name(spark):
    first_df = spark.createDataFrame(
        [(1, 123, 2, "2024-01-05 09:00", 1.5, 9.9, "x")]
    ).toDF(
        " Invoice",
        "StockCode ",
        "Quantity",
        "InvoiceDate",
        "Price",
        "UnitPrice",
        "Till no.",
    )
    second_df = spark.createDataFrame(
        [("UK", 17, "Mug", "A")],
        ["Country", "Customer ID", "Description", "stock_code"],
    )
    expected_first = ("1", "123", None, 2, datetime(2024, 1, 5, 9), 1.5, None, None)
    expected_second = (None, "A", "Mug", None, None, None, "17", "UK")
    assert union_sources([first_df, second_df, first_df]).collect() == [
        expected_first,
        expected_second,
        expected_first,
    ]
    with pytest.raises(
        ValueError,
        match=r"missing the columns \['description', 'customer_id', 'country'\].*Till no",
    ):
        union_sources([first_df])


def test_stored_panel_is_sorted_by_key_across_files(
    spark, shop_dir, tmp_path, as_if_large
):
    runs.prepare_panel(spark, shop_dir, output_dir=str(tmp_path))
    parts = [
        pq.read_table(part, columns=schemas.SERIES_DAY_KEYS)
        for part in sorted(tmp_path.glob("panel/*.parquet"))
    ]
    keys = [tuple(row.values()) for part in parts for row in part.to_pylist()]
    assert len(parts) > 1 and keys == sorted(keys)


@pytest.mark.parametrize(
    "wrong", [{"grid_steps": 0}, {"holdout_weeks": -1}, {"cost_ratio": NAN}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
