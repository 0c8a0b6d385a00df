"""Reporting jobs for invoice line data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import (
    cancellations,
    cleaning,
    costs,
    coverage,
    markets,
    overview,
)
from pricewright.plans.inputs import Inputs
from pricewright.settings import DEFAULTS, Settings


def clean_invoice_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize keys, and drop cancellations and lines with an invalid quantity or price."""
    return cleaning.clean_lines(Inputs(spark, data_dir).lines(), settings)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the raw lines per country that reach the panel and those dropped by each cleaning rule."""
    return coverage.cleaning_funnel(Inputs(spark, data_dir).lines(), settings)


def country_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank countries by sales line count and map each to its market."""
    return markets.rank_countries(
        Inputs(spark, data_dir, settings).sales(), settings.top_countries
    )


def daily_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate lines into daily units and quantity-weighted prices, including rarely sold products."""
    return Inputs(spark, data_dir, settings).days()


def sku_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which products have enough daily observations to be modelled."""
    return coverage.compute_product_coverage(
        daily_sales(spark, data_dir, settings), settings.min_obs
    )


def panel_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    top_countries: Sequence[int] = (3, 5, 10),
    min_obs: Sequence[int] = (20, 60, 120),
    holdout_weeks: Sequence[int] = (4, 8, 12),
) -> DataFrame:
    """Count panel, training, holdout and recommendation rows for each combination of settings."""
    sales = Inputs(spark, data_dir, settings).sales()
    return coverage.sweep_panel_settings(sales, top_countries, min_obs, holdout_weeks)


def sales_overview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return key sales metrics by month and market, with subtotals and a grand total."""
    return overview.sales_overview(Inputs(spark, data_dir, settings).market_sales())


def realised_margin(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly margin using unit costs as of each sale date, to validate the assumed cost ratio."""
    inputs = Inputs(spark, data_dir, settings)
    return costs.compute_monthly_margin(inputs.sales(), inputs.table("unit_costs"))


def match_cancellations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match cancellations to their original sales."""
    return cancellations.match_cancellations(Inputs(spark, data_dir).lines(), settings)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's price percentiles to get price ranges that are robust to outliers."""
    return overview.approx_price_quantiles(Inputs(spark, data_dir, settings).sales())


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of products, invoices and customers."""
    return overview.approx_distinct_counts(Inputs(spark, data_dir, settings).sales())


def approx_frequent_skus(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find frequent products per market, including all with at least 1% of its lines and none below 0.5%."""
    return overview.approx_frequent_skus(
        Inputs(spark, data_dir, settings).market_sales()
    )
