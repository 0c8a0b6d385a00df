"""Test sketch error bounds and estimator accuracy on synthetic data with known parameters."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from pricewright.operators import backtest, causal, cleaning, overview
from pricewright.operators.elasticity import estimate_market_elasticities
from pricewright.operators.holdout import split_by_time
from pricewright.operators.panel import build_panel
from pricewright.plans import backtests, panel, sales
from pricewright.sources.scratch import materialize
from tests import shop
from tests.brute_force import FormulaModel
from tests.compare import run_job_sql

LOG_SALES_SCHEMA = "stock_code string, country_top string, sale_date date, log_price double, log_qty double"


@pytest.fixture(scope="module", params=["shop_dir", "larger_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def lines(data_dir) -> pd.DataFrame:
    return run_job_sql(data_dir, "bucketed_lines").to_pandas()


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir, lines):
    rows = {
        row.stock_code: row
        for row in sales.approx_price_quantiles(spark, data_dir).collect()
    }
    assert rows.keys() == set(lines.stock_code)
    for code, prices in lines.groupby("stock_code").unit_price:
        row, count = rows[code], len(prices)
        assert row[1:4] == (count, prices.min(), prices.max())
        assert row.min_price <= row.p05 <= row.p50 <= row.p95 <= row.max_price
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[4:]):
            assert (prices < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (prices <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir, lines):
    dated_lines = lines.dropna(subset="sale_date")
    month = dated_lines.sale_date.map(lambda day: day.replace(day=1))
    rows = sales.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row.sale_month for row in rows) == sorted(set(month))
    for row in rows:
        monthly = dated_lines[month == row.sale_month]
        cumulative = dated_lines[month <= row.sale_month]
        exact_counts = [*monthly[["stock_code", "invoice_no", "customer_id"]].nunique()]
        exact_counts += [*cumulative[["stock_code", "customer_id"]].nunique()]
        assert row.line_count == len(monthly)
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.05)


def test_finds_all_frequent_skus_with_bounded_count_error(spark, data_dir, lines):
    rows = sales.approx_frequent_skus(spark, data_dir).collect()
    for market, codes in lines.groupby("country_top").stock_code:
        counts, market_rows = codes.value_counts(), [
            row for row in rows if row.country_top == market
        ]
        required, allowed = (
            set(counts.index[counts >= support * len(codes)])
            for support in (0.01, 0.005)
        )
        assert required <= {row.stock_code for row in market_rows} <= allowed
        for row in market_rows:
            assert row.market_lines == len(codes)
            assert abs(row.estimated_lines - counts[row.stock_code]) <= 0.002 * len(
                codes
            )


def test_sketch_error_bounds_hold_at_high_cardinality(spark):
    count = 300_000
    lines_df = spark.range(count).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'FREQUENT' WHEN id % 250 = 1 THEN 'RARE' ELSE string(id) END AS stock_code",
        "string(id) AS invoice_no",
        "string(id % 70000) AS customer_id",
        "double(id) AS unit_price",
        "'UK' AS country_top",
        "DATE '2024-01-05' AS sale_date",
    )
    (frequent,) = overview.approx_frequent_skus(lines_df).collect()
    assert (
        frequent.stock_code == "FREQUENT"
        and abs(frequent.estimated_lines - count / 100) <= 0.002 * count
    )
    distinct = overview.approx_distinct_counts(lines_df).first()
    assert (distinct.invoices, distinct.customers_to_date) == pytest.approx(
        (count, 70_000), rel=0.05
    )
    quantiles = overview.approx_price_quantiles(
        lines_df.withColumn("stock_code", lit("ONE"))
    ).first()
    assert quantiles[4:] == pytest.approx(
        (0.05 * count, 0.5 * count, 0.95 * count), abs=0.01 * count
    )


def test_fixed_effects_match_dummy_variable_regression(spark, data_dir):
    rows = {
        row.country_top: row
        for row in panel.fixed_effects_elasticity(spark, data_dir).collect()
    }
    markets = run_job_sql(data_dir, "prepare_panel").to_pandas().groupby("country_top")
    assert rows.keys() == markets.groups.keys()
    for market, market_panel in markets:
        product_dummies = pd.get_dummies(market_panel.stock_code)
        week_dummies = pd.get_dummies(
            market_panel.sale_date.map(lambda day: day - timedelta(day.weekday()))
        )
        design_matrix = np.column_stack(
            [market_panel.log_price, product_dummies, week_dummies]
        )
        coefficients = np.linalg.lstsq(design_matrix, market_panel.log_qty)[0]
        rmse = math.sqrt(
            ((market_panel.log_qty - design_matrix @ coefficients) ** 2).mean()
        )
        expected = (
            len(market_panel),
            product_dummies.shape[1],
            week_dummies.shape[1],
            coefficients[0],
            rmse,
        )
        assert rows[market][1:] == pytest.approx(expected, abs=1e-9)


def test_elasticity_is_null_when_prices_are_collinear_with_fixed_effects(spark):
    monday = date(2024, 1, 1)
    collinear = [
        (
            str(sku),
            "UK",
            monday + timedelta(weeks=week),
            sku + 0.1 * week**2,
            float(sku == week),
        )
        for sku in range(2)
        for week in range(2)
    ]
    disconnected = [
        ("9", "UK", monday + timedelta(weeks=30), 1.0, 1.0),
        ("9", "FR", monday, 1.0, 1.0),
    ]
    fr_row, uk_row = sorted(
        estimate_market_elasticities(
            shop.table(spark, LOG_SALES_SCHEMA, *collinear, *disconnected)
        ).collect()
    )
    assert fr_row == ("FR", 1, 1, 1, None, 0)
    assert uk_row[1:] == pytest.approx((5, 3, 3, None, math.sqrt(1 / 5)))


def test_causal_estimate_is_not_confounded_by_bulk_discounts(spark):
    rng, elasticity = random.Random(2), -1.5
    lines = []
    list_prices = {
        (sku, week): rng.choice([8.0, 10.0, 12.5])
        for sku in range(30)
        for week in range(36)
    }
    for (sku, week), price in list_prices.items():
        for day, country in [(day, country) for day in (0, 3) for country in "ABC"]:
            noise = rng.gauss(0, 0.5)
            quantity = round(
                200 * (price / 10) ** elasticity * math.exp(noise + math.sin(week / 4))
            )
            lines.append(
                shop.line(
                    str(sku),
                    7 * week + day,
                    quantity,
                    price * (0.7 if noise > 0.5 else 1),
                    country,
                )
            )
    split = split_by_time(
        materialize(build_panel(cleaning.sales(shop.create_lines_df(spark, lines))))
    )

    assert all(
        row.elasticity < elasticity - 0.3
        for row in estimate_market_elasticities(split.train).collect()
    )
    elasticities = causal.estimate_elasticities(split.train)
    assert list(elasticities.products.toPandas().elasticity) == pytest.approx(
        [elasticity] * 30, abs=0.2
    )
    holdout_df = backtest.build_holdout(split).replace("0", "NEW", "stock_code")
    priced_df = holdout_df.withColumn("recommended_price", lit(16.0))
    for row in causal.estimated_uplift(
        priced_df, elasticities, FormulaModel("1000")
    ).collect():
        market_pdf = priced_df.where(col("country_top") == row.country_top).toPandas()
        true_profit, clipped_profit = (
            (
                (price - market_pdf.unit_cost_assumed)
                * market_pdf.qty
                * (price / market_pdf.price) ** elasticity
            ).sum()
            for price in (
                16.0,
                market_pdf.price.where(market_pdf.stock_code == "NEW", 12.5),
            )
        )
        assert (
            row.rows_beyond_evidence
            == row.holdout_rows
            == 30 * row.rows_of_new_products
        )
        assert (row.estimated_profit, row.profit_within_evidence) == pytest.approx(
            (true_profit, clipped_profit), rel=0.05
        )
        assert (
            row.estimated_profit_low
            < true_profit
            < row.estimated_profit_high
            < row.model_profit
        )


def test_causal_job_accounts_for_every_holdout_row(spark, sample_dir):
    uplift = backtests.causal_price_uplift(spark, sample_dir).toPandas()
    holdout = run_job_sql(sample_dir, "holdout_baselines").to_pandas()
    assert uplift.holdout_rows.sum() == len(holdout)
    assert uplift.realised_profit.sum() == pytest.approx(
        holdout.eval("(price - unit_cost_assumed) * qty").sum()
    )
    assert uplift.rows_of_new_products.sum() == holdout.baseline_price.isna().sum()
    assert uplift.eval(
        "estimated_profit_low < estimated_profit < estimated_profit_high"
    ).all()


def test_causal_job_returns_null_estimates_without_correlated_price_changes(
    spark, shop_dir
):
    for row in backtests.causal_price_uplift(spark, shop_dir).collect():
        assert row.holdout_rows > 0 and (row.mean_elasticity, row.estimated_uplift) == (
            None,
            None,
        )


@pytest.mark.parametrize(
    "job",
    [
        sales.approx_price_quantiles,
        sales.approx_distinct_counts,
        sales.approx_frequent_skus,
        panel.fixed_effects_elasticity,
        backtests.causal_price_uplift,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
