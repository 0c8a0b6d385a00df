"""The daily panel: units, price and model features per product, market and day.

Lines are aggregated by day before any grouping by product. This leaves each product with at most one row per market
and calendar day regardless of its line count, which prevents skew in windows partitioned by product or series.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    log1p,
    median,
    row_number,
    try_divide,
)
from pyspark.sql.types import StructType

from pricewright import schemas
from pricewright.functions.dates import calendar_features
from pricewright.functions.numeric import finite_or_null, log_price
from pricewright.operators.cleaning import drop_undated_rows
from pricewright.operators.markets import OTHER_MARKET, with_markets
from pricewright.operators.rolling import ROLLING_MEANS, ROLLING_ROWS, rolled_products
from pricewright.schemas import COUNTRY_DAY_KEYS, SERIES_KEYS, SERIES_DAY_KEYS
from pricewright.session import compute_partition_count
from pricewright.settings import DEFAULTS, Settings

# Ratio and mean columns, which have nearly as many distinct values as rows.
HIGH_CARDINALITY_COLUMNS = ("price", "log_price", *ROLLING_MEANS)


def product_window() -> WindowSpec:
    return Window.partitionBy("stock_code")


def date_asc_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("sale_date")


def date_desc_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(desc("sale_date"))


def sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("line_count", "qty", "revenue")]


def with_mean_price(totals: DataFrame) -> DataFrame:
    """Add the quantity-weighted mean ``price`` to aggregated sales."""
    return totals.withColumn("price", finite_or_null(try_divide("revenue", "qty")))


def aggregate_country_days(sales: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate sales by product, country and day, keeping undated rows. Supports both market ranking and bucketing."""
    return sales.groupBy(*COUNTRY_DAY_KEYS, *extra_keys).agg(*sum_measures())


def aggregate_daily_sales(market_sales: DataFrame) -> DataFrame:
    """Aggregate line count, units, revenue and price by product, market and day. Days without sales have no row."""
    return with_mean_price(
        drop_undated_rows(market_sales).groupBy(*SERIES_DAY_KEYS).agg(*sum_measures())
    )


def _price_change(previous_price: Column) -> Column:
    return coalesce(try_divide("price", previous_price) - 1, lit(0.0))


def with_rolling_features(
    days: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add rolling means of quantity, price and relative price change over the current and six preceding rows.

    The first price change in a series is 0 and counts towards the mean. ``rolling_qty_7`` includes the current day's
    quantity, so using it to predict that quantity causes target leakage; ``with_prior_qty`` avoids this.
    """
    series_window = date_asc_window(keys)
    rolling_window = series_window.rowsBetween(1 - ROLLING_ROWS, 0)
    with_changes = days.withColumn(
        "price_change", _price_change(lag("price").over(series_window))
    )
    means = {
        name: avg(source).over(rolling_window) for name, source in ROLLING_MEANS.items()
    }
    return with_changes.withColumns(means).drop("price_change")


def with_prior_qty(panel: DataFrame) -> DataFrame:
    """Add ``prior_qty_7``, the mean quantity over the seven preceding rows; null on the first row of a series."""
    return panel.withColumn(
        "prior_qty_7", avg("qty").over(date_asc_window().rowsBetween(-ROLLING_ROWS, -1))
    )


def log_features() -> dict[str, Column]:
    """Return expressions for the log-transformed target and price feature."""
    return {"log_qty": log1p("qty"), "log_price": log_price(col("price"))}


def filter_sparse_skus(days: DataFrame, min_obs: int) -> DataFrame:
    """Keep products with at least ``min_obs`` rows across all markets."""
    with_counts = days.withColumn("observations", count("*").over(product_window()))
    return with_counts.filter(col("observations") >= min_obs).drop("observations")


def _as_panel(df: DataFrame) -> DataFrame:
    return df.withColumns(calendar_features("sale_date") | log_features()).select(
        *schemas.PANEL.names
    )


def build_panel_in_partitions(
    days_by_product: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the panel from daily sales that are already partitioned by product.

    Each partition must fit in memory and is returned sorted by key. Use this when materializing the full panel.
    Window functions copy every row three times and sum each value seven times, row by row, but they let downstream
    plans prune unused features and reuse their partitioning.
    """
    days = days_by_product.select(*SERIES_DAY_KEYS, "qty", "price")
    output_schema = StructType(
        [*days.schema, *(schemas.PANEL[name] for name in ROLLING_MEANS)]
    )
    return _as_panel(
        days.mapInArrow(partial(rolled_products, settings.min_obs), output_schema)
    )


def repartition_by_product(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Hash-partition rows by product. Input that already has this partitioning is not shuffled again."""
    return (
        rows.repartition(tasks, "stock_code")
        if tasks
        else rows.repartition("stock_code")
    )


def build_panel_from_days(
    days: DataFrame, settings: Settings = DEFAULTS, tasks: int | None = None
) -> DataFrame:
    """Add features to daily sales and drop sparse products. All windows share one shuffle and one sort."""
    sorted_days = repartition_by_product(days, tasks).sortWithinPartitions(
        *SERIES_DAY_KEYS
    )
    return _as_panel(
        with_rolling_features(filter_sparse_skus(sorted_days, settings.min_obs))
    )


def build_sorted_panel(
    country_days: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the panel, sorted by key, from the materialized output of ``aggregate_country_days``.

    All rolling means share one range shuffle on product. Each task sorts its whole partition, so the partition count
    scales with the row count, except for small inputs. Top countries are already aggregated at market level, so only
    the 'Other' market is re-aggregated.
    """
    partitions = compute_partition_count(
        country_days.sparkSession, country_days.count()
    )
    bucketed = with_markets(country_days, settings.top_countries)
    is_other = col("country_top") == OTHER_MARKET
    other_days = aggregate_daily_sales(bucketed.filter(is_other))
    days = (
        with_mean_price(drop_undated_rows(bucketed.filter(~is_other)))
        .select(*other_days.columns)
        .union(other_days)
    )
    by_product = (
        days.repartitionByRange(partitions, "stock_code")
        if partitions > 1
        else days.repartitionByRange("stock_code")
    )
    return build_panel_in_partitions(by_product, settings)


def aggregate_market_days(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Derive markets from the top countries in ``sales``, then aggregate by product, market and day."""
    return aggregate_daily_sales(with_markets(sales, settings.top_countries))


def build_panel(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the panel from sales: assign markets, aggregate by day, drop sparse products and add features."""
    return build_panel_from_days(aggregate_market_days(sales, settings), settings)


def price_range_aggregates() -> dict[str, Column]:
    """Return unweighted min, max and exact median aggregates for a product's daily prices across all markets."""
    return {
        "hist_min_price": F.min("price"),
        "hist_max_price": F.max("price"),
        "median_price": median("price"),
    }


def sku_price_stats(panel: DataFrame) -> DataFrame:
    """Return each product's row count and minimum, maximum and median price, including the holdout period."""
    statistics = [
        aggregate.alias(name) for name, aggregate in price_range_aggregates().items()
    ]
    return panel.groupBy("stock_code").agg(
        count("*").alias("observations"), *statistics
    )


def with_price_range(days: DataFrame) -> DataFrame:
    """Add product-level price statistics to each row."""
    return days.withColumns(
        {
            name: aggregate.over(product_window())
            for name, aggregate in price_range_aggregates().items()
        }
    )


def latest_value_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregates that select each column's latest value. Dates are unique within a series."""
    return [expr(f"max_by({name}, sale_date) AS {name}") for name in columns]


def get_latest_context(panel: DataFrame) -> DataFrame:
    """Return the latest row of each series, regardless of its age."""
    return panel.groupBy(*SERIES_KEYS).agg(
        *latest_value_aggregates(
            [name for name in panel.columns if name not in SERIES_KEYS]
        )
    )


def get_latest_rows(
    rows: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return the latest ``n`` rows of each series."""
    ranked = rows.withColumn("recency", row_number().over(date_desc_window(keys)))
    return ranked.filter(f"recency <= {n}").drop("recency")


def compute_latest_features(
    days: DataFrame, keys: Sequence[str] = SERIES_KEYS, extra: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest row of each series, computing rolling features for that row only.

    ``extra`` holds additional aggregates to evaluate over that row's rolling window.
    """
    with_changes = days.withColumn(
        "price_change", _price_change(lead("price").over(date_desc_window(keys)))
    )
    means = [avg(source).alias(name) for name, source in ROLLING_MEANS.items()]
    latest_values = latest_value_aggregates(
        [name for name in days.columns if name not in keys]
    )
    return (
        get_latest_rows(with_changes, ROLLING_ROWS, keys)
        .groupBy(*keys)
        .agg(*latest_values, *means, *extra)
    )
