from datetime import date

import pytest
from pyspark.sql.functions import log

from pricewright import Settings
from pricewright.operators import backtest
from pricewright.operators.holdout import split_by_time
from tests import shop
from tests.brute_force import FormulaModel

PRICES_SCHEMA = "stock_code string, country_top string, recommended_price double"


@pytest.fixture(scope="module")
def split(spark):
    panel = shop.table(
        spark,
        "sale_date date, stock_code string, country_top string, price double",
        (date(2024, 1, 1), "A", "UK", 8.0),
        (date(2024, 1, 8), "A", "UK", 12.0),
        (date(2024, 1, 9), "A", "UK", 14.0),
        (date(2024, 1, 15), "A", "FR", 16.0),
        (date(2024, 1, 15), "B", "UK", 5.0),
    )
    return split_by_time(
        panel.withColumn("log_price", log("price")), Settings(holdout_weeks=1)
    )


def run_backtest_detail(split, *prices, settings=Settings()):
    price_list_df = shop.table(split.panel.sparkSession, PRICES_SCHEMA, *prices)
    priced_df = backtest.attach_price_list(
        backtest.build_holdout(split, settings), price_list_df
    )
    return backtest.backtest_detail(priced_df, FormulaModel("20 - p"))


def test_unmatched_rows_fall_back_to_observed_price(split):
    detail = run_backtest_detail(split, ("A", "UK", 15.0), ("A", "UK", 15.0))
    assert split.cutoff == date(2024, 1, 8)
    assert [row[3:] for row in sorted(detail.collect())] == [
        pytest.approx((14, 10, 15, 10, 5, 22, 36)),
        pytest.approx((16, 10, 16, 10, 4, 22, 32.8)),
        pytest.approx((5, None, 5, 15, 15, 30, 30)),
    ]
    assert backtest.summarize_uplift(detail).first()[:] == pytest.approx(
        (2, 3, 74, 98.8, 24.8, 24.8 / 74)
    )


def test_conflicting_prices_fan_out_rows(split):
    detail = run_backtest_detail(
        split,
        ("A", "UK", 15.0),
        ("A", "UK", 11.0),
        ("A", "UK", None),
        ("A", "UK", shop.NAN),
    )
    assert sorted(row.recommended_price for row in detail.collect()) == [
        5,
        11,
        14,
        15,
        16,
    ]


def test_uplift_is_zero_at_baseline_price(split):
    summary = backtest.summarize_uplift(
        run_backtest_detail(split, ("A", "UK", 10.0), ("A", "FR", 10.0))
    ).first()
    assert (summary.profit_uplift, summary.uplift_pct_vs_baseline) == (0, 0)


def test_uplift_pct_is_null_when_baseline_profit_is_negative(split):
    summary = backtest.summarize_uplift(
        run_backtest_detail(split, settings=Settings(cost_ratio=2))
    ).first()
    assert summary.baseline_profit_total < 0 and summary.uplift_pct_vs_baseline is None
