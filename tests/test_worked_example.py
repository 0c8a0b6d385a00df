"""Check job outputs against hand-calculated values on a small synthetic dataset.

SKU A has prices 10, 20 and 10 in the UK and 10 in FR: median 10, unit cost 6, candidate prices 8, 12, 16, 20 and 24.
B is always priced at 5: unit cost 3, candidate prices 4 to 6. C has too few observations. The model predicts 4 units
in FR at any price; elsewhere it predicts 10 up to a price of 10.5 and 1 above it. A's predicted profit at each
candidate price is therefore 20, 6, 10, 14, 18 in the UK and 8, 24, 40, 56, 72 in FR.
The holdout is A on 11 January in the UK and on 15 January in FR, with a baseline price of 15.
"""

from datetime import date, datetime
from math import log, sqrt

import pytest

from pricewright import Settings, schemas
from pricewright.cli import discover_jobs
from tests import shop
from tests.compare import assert_tables_equal
from tests.shop import line

EXAMPLE_SETTINGS = Settings(min_obs=3, holdout_weeks=1, top_countries=2, grid_steps=5)


def january_date(day: int) -> date:
    return date(2024, 1, day)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    lines = [
        *[
            line("A", day, qty, price, "UK")
            for day, qty, price in [(0, 9, 10.0), (2, 4, 20.0), (10, 9, 10.0)]
        ],
        line("A", 14, 3, 10.0, "FR"),
        *[line("B", day, 1, 5.0, "UK") for day in range(3)],
        line("C", 0, 2, 1.0, "DE"),
        line("A", 11, -4, 10.0, "UK", invoice_no="C1"),
        line("A", 1, 0, None, "UK"),
        line("A", 1, 7, shop.NAN, "UK"),
        line("A", 1, 5, 10.0, "FR", invoice_date=None),
    ]
    nodes = [
        {
            "feature": "country_top=FR",
            "threshold": 0.5,
            "left_node": 1,
            "right_node": 2,
        },
        {
            "feature": "log_price",
            "threshold": log(10.5),
            "left_node": 3,
            "right_node": 4,
        },
        *[{"leaf_value": log(1 + units)} for units in (4, 10, 1)],
    ]
    rows_by_table = {
        "unit_costs": [
            (1, "A", january_date(2), 7.0),
            (2, "A", january_date(2), 8.0),
            (3, "A", january_date(16), 1.0),
        ],
        "sku_limits": [("A", 12.0, 5), ("B", 11.0, 9)],
        "price_proposals": [
            ("A", "UK", 10.0),
            ("A", "UK", 10.0),
            ("A", "DE", 9.0),
            ("B", "UK", None),
        ],
        "sheet_headers": [
            (1, 1, [" Invoice", "InvoiceNo", "price", "", *shop.HEADERS[1:5]]),
            (2, 1, ["Price", "Customer ID"]),
        ],
    }
    tables = {
        name: [
            dict(zip(schemas.INPUT_TABLES[name].names, row))
            for row in rows_by_table[name]
        ]
        for name in rows_by_table
    }
    tables["demand_trees"] = [{"tree_id": 1, "nodes": nodes}]
    return shop.write_tables(
        tmp_path_factory.mktemp("worked"), invoice_lines=lines, **tables
    )


def assert_rows(result_df, expected) -> None:
    assert_tables_equal(
        result_df,
        shop.table(result_df.sparkSession, result_df.schema.toNullable(), *expected),
    )


UK_ERROR, FR_ERROR = log(11 / 10), log(5 / 4)
ONE_ROW_ERRORS = {"UK": (1, *[UK_ERROR] * 3, 1 / 9), "FR": (1, *[FR_ERROR] * 3, 1 / 3)}
MEAN_ERROR = (UK_ERROR + FR_ERROR) / 2
OVERALL_ERRORS = (
    2,
    MEAN_ERROR,
    sqrt((UK_ERROR**2 + FR_ERROR**2) / 2),
    MEAN_ERROR,
    2 / 12,
)
MARKET_SALES = {
    "UK": (6, 25, 275, 11, 2, 4, 1),
    "FR": (1, 3, 30, 10, 1, 1, 1),
    "Other": (1, 2, 2, 1, 1, 1, 1),
}
ALL_SALES = (8, 30, 307, 307 / 30, 3, 5, 1)

EXPECTED = {
    "cleaning_funnel": [
        ("UK", "used", 6, 25, 2),
        ("UK", "cancelled", 1, -4, 1),
        ("UK", "bad_quantity", 1, 0, 1),
        ("UK", "bad_price", 1, 7, 1),
        ("FR", "used", 1, 3, 1),
        ("FR", "undated", 1, 5, 1),
        ("DE", "sparse_sku", 1, 2, 1),
    ],
    "sku_coverage": [
        ("A", 4, 4, 2, january_date(1), january_date(15), True),
        ("B", 3, 3, 1, january_date(1), january_date(3), True),
        ("C", 1, 1, 1, january_date(1), january_date(1), False),
    ],
    "sales_overview": [
        *[
            ("month_market", "2024-01", market, *metrics)
            for market, metrics in MARKET_SALES.items()
        ],
        *[
            ("market", "ALL", market, *metrics)
            for market, metrics in MARKET_SALES.items()
        ],
        ("month", "2024-01", "ALL", *ALL_SALES),
        ("total", "ALL", "ALL", *ALL_SALES),
    ],
    "realised_margin": [
        ("A", january_date(1), 25, 290, 16, 200, 128, 0.64),
        ("B", january_date(1), 3, 15, 0, 0, 0, None),
        ("C", january_date(1), 2, 2, 0, 0, 0, None),
    ],
    "match_cancellations": [("1", "A", 10, datetime(2024, 1, 11), 9, 1, 4, 5)],
    "stage_counts": [(7, 2, 5, 2, 3)],
    "price_change_response": [
        ("A", "UK", january_date(3), 10, 20, 1, 2, 9, 6.5),
        ("A", "UK", january_date(11), 20, 10, -0.5, 8, 6.5, 9),
    ],
    "calendar_filled_panel": [
        ("A", "UK", january_date(1), True, 9, 10, 0, 9),
        ("A", "UK", january_date(2), False, 0, 10, 1, 9 / 2),
        ("A", "UK", january_date(3), True, 4, 20, 0, 13 / 3),
        *[
            ("A", "UK", january_date(day), False, 0, 20, day - 3, 13 / day)
            for day in range(4, 8)
        ],
        *[
            ("A", "UK", january_date(day), False, 0, 20, day - 3, 4 / 7)
            for day in (8, 9)
        ],
        ("A", "UK", january_date(10), False, 0, 20, 7, 0),
        ("A", "UK", january_date(11), True, 9, 10, 0, 9 / 7),
        ("A", "FR", january_date(15), True, 3, 10, 0, 3),
        *[("B", "UK", january_date(day), True, 1, 5, 0, 1) for day in (1, 2, 3)],
    ],
    "cross_price_effects": [
        ("A", "B", 1, 3, 2, None, None),
        ("B", "A", 1, 3, 2, None, None),
    ],
    "grid_edge_audit": [("UK", 2, 1, 1, 1, 1, 0, 1), ("FR", 1, 0, 1, 0, 1, 0, 0)],
    "demand_shape_audit": [("UK", 2, 0, 1, 0, 1), ("FR", 1, 0, 1, 0, 1)],
    "demand_at_price": [
        ("A", "UK", 10, True, 10, 40, 8, -20),
        ("A", "DE", 9, False, None, None, None, None),
    ],
    "single_price_per_sku": [("A", 2, 24, 5, 90, 92), ("B", 1, 6, 10, 30, 30)],
    "recommend_with_actual_costs": [
        ("A", "UK", 8, "actual", 24, 1, 16),
        ("A", "FR", 8, "actual", 24, 4, 64),
        ("B", "UK", 3, "proxy", 6, 10, 30),
    ],
    "recommend_above_price_floor": [
        ("A", "UK", 8, 24, 1, 18, "raised"),
        ("A", "FR", 24, 24, 4, 72, "free"),
        ("B", "UK", 6, 11, 1, 8, "floor"),
    ],
    "recommend_with_guardrails": [
        ("A", "UK", 10, 12, 12, 12, 1, 6, 40),
        ("A", "FR", 10, 12, 12, 12, 4, 24, 16),
        ("B", "UK", 5, 11, 11, 11, 1, 8, 20),
    ],
    "recommend_within_supply": [
        ("A", "UK", True, 4, 24, 1, 18),
        ("A", "FR", True, 4, 24, 4, 72),
        ("B", "UK", False, 4, 6, 10, 30),
    ],
    "holdout_error_by_segment": [
        ("all", "all", *OVERALL_ERRORS),
        ("sku", "A", *OVERALL_ERRORS),
        *[("market", market, *errors) for market, errors in ONE_ROW_ERRORS.items()],
        ("weekday", "3", *ONE_ROW_ERRORS["UK"]),
        ("weekday", "0", *ONE_ROW_ERRORS["FR"]),
    ],
    "uplift_by_market_week": [
        ("UK", january_date(8), 1, 1, 9, 20, 11, 11 / 9, 11),
        ("FR", january_date(15), 1, 1, 36, 72, 36, 1, 36),
    ],
    "uplift_distribution": [
        ("UK", 1, 1, 0, *[11] * 5, 1),
        ("FR", 1, 1, 0, *[36] * 5, 1),
    ],
    # Before the cutoff, A's estimated unit cost is 9, so the optimal UK price is 24; FR has no history yet.
    "backtest_as_of_cutoff": [
        ("UK", 1, 0, 9, 20, 18, 1),
        ("FR", 1, 1, 36, 72, 16, 16 / 36 - 1),
    ],
    "predicted_vs_realised_profit": [("A", 2, 12, 14, 48, 56, 56 / 48)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_values(spark, data_dir, name):
    assert_rows(
        discover_jobs()[name](spark, data_dir, EXAMPLE_SETTINGS), EXPECTED[name]
    )


def test_increasing_min_obs_shrinks_panel_until_empty(spark, data_dir):
    expected = [
        (2, 1, 1, 8, 3, 4, 30, january_date(8), 6, 2),
        (2, 4, 1, 4, 1, 2, 25, january_date(8), 2, 2),
        (2, 5, 1, 0, 0, 0, 0, None, 0, 0),
    ]
    assert_rows(
        discover_jobs()["panel_settings_sweep"](
            spark, data_dir, EXAMPLE_SETTINGS, [2], [1, 4, 5], [1]
        ),
        expected,
    )


def test_zero_margin_grid_stays_within_observed_price_range(spark, data_dir):
    expected = [
        (5, 0, "UK", 2, 20, 60, 1),
        (5, 0, "FR", 1, 4, 56, 2),
        (5, 20, "UK", 2, 20, 50, 1),
        (5, 20, "FR", 1, 4, 72, 2.4),
    ]
    assert_rows(
        discover_jobs()["grid_settings_sweep"](
            spark, data_dir, EXAMPLE_SETTINGS, [5], [0, 20]
        ),
        expected,
    )


def test_10_percent_price_increase_reduces_volume_90_percent_in_uk_only(
    spark, data_dir
):
    expected = [
        ("UK", 100, 1, 10, 100, 40, 1),
        ("UK", 110, 1, 1, 11, 5, 0.1),
        ("FR", 100, 1, 4, 40, 16, 1),
        ("FR", 110, 1, 4, 44, 20, 1),
    ]
    assert_rows(
        discover_jobs()["price_response_curve"](
            spark, data_dir, EXAMPLE_SETTINGS, [100, 110]
        ),
        expected,
    )


def test_headers_are_trimmed_renamed_and_counted(spark, data_dir):
    expected = [
        (1, 1, "UnitPrice,CustomerID,Country", "Country", False, 1, 1, 1),
        (
            2,
            1,
            "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,Country",
            "Country",
            False,
            2,
            0,
            0,
        ),
    ]
    assert_rows(discover_jobs()["check_sheet_headers"](spark, data_dir), expected)


def test_elasticity_regression_fits_mean_log_demand_at_both_prices(spark, data_dir):
    mean_log_qty_at_10 = log(10 * 10 * 4) / 3
    ss_log_price = 3 / 4 * log(2) ** 2
    ss_residual = 2 / 3 * log(10 / 4) ** 2
    slope = (log(5) - mean_log_qty_at_10) / log(2)
    ss_explained = slope**2 * ss_log_price
    expected_fit = (
        slope,
        mean_log_qty_at_10 - slope * log(10),
        ss_explained / (ss_explained + ss_residual),
        sqrt(ss_residual / 2 / ss_log_price),
    )
    assert_rows(
        discover_jobs()["sku_price_elasticity"](spark, data_dir, EXAMPLE_SETTINGS),
        [("A", 4, *expected_fit), ("B", 3, *[None] * 4)],
    )


def test_scaling_and_drift_use_training_set_statistics(spark, data_dir):
    # Day-of-week values are 0, 0, 1, 2 and 2 in the training set, and 3 and 0 in the holdout.
    train_stddev = sqrt(4 / 5)
    features_df = discover_jobs()["model_feature_matrix"](
        spark, data_dir, EXAMPLE_SETTINGS
    ).filter("is_holdout")
    assert_rows(
        features_df.select(
            "country_top", "z_dow", "z_month", "country_0", "country_1", "country_2"
        ),
        [("FR", -1 / train_stddev, 0, 1, 0, 0), ("UK", 2 / train_stddev, 0, 0, 1, 0)],
    )
    drift_df = discover_jobs()["feature_drift"](
        spark, data_dir, EXAMPLE_SETTINGS
    ).filter("feature IN ('dow', 'month')")
    assert_rows(
        drift_df,
        [
            ("dow", 1, 1.5, train_stddev, 0.5 / train_stddev, 0.5),
            ("month", 1, 1, 0, None, 0),
        ],
    )


def test_only_prices_beyond_a_factor_of_three_from_median_are_outliers(spark, tmp_path):
    lines = [
        line("A", day, 1, price)
        for day, price in enumerate([1.0, 2.0, 6.0, 6.0, 18.0, 60.0])
    ]
    outliers_df = discover_jobs()["price_outlier_days"](
        spark, shop.write_tables(tmp_path, invoice_lines=lines), EXAMPLE_SETTINGS
    )
    low = (january_date(1), 1, 1, 6, 1 / 6, "low")
    high = (january_date(6), 1, 60, 6, 10, "high")
    assert_rows(
        outliers_df, [("A", "Avalon", *outlier, 2, 18) for outlier in (low, high)]
    )
