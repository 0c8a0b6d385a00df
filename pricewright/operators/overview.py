"""Summary metrics for sales lines: exact aggregates and cheaper approximations from mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricewright.functions.dates import month_start
from pricewright.functions.numeric import sum_or_zero
from pricewright.operators.cleaning import drop_undated_rows
from pricewright.operators.panel import sum_measures

ALL = "ALL"
DISTINCT_COUNTS = {
    "skus": "stock_code",
    "invoices": "invoice_no",
    "customers": "customer_id",
}
PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Sketches are sized for 0.2% rank error, 0.8% standard error on distinct counts and under 0.1% frequency error.
QUANTILE_ACCURACY = 500
DISTINCT_SKETCH_BITS = 14
FREQUENT_ITEMS_TRACKED = 4_000
MIN_FREQUENT_SHARE = 0.0075


def _count_first_occurrences(sales: DataFrame) -> DataFrame:
    """Count first occurrences at each grain, by month, market and member kind (product, invoice or customer).

    A member counts towards a subtotal only in the first (month, market) cell of that subtotal where it occurs, which
    makes distinct counts additive. Pre-aggregating to one row per member and cell prevents skew in the windows.
    """
    cell_keys = ["month", "country_top"]
    measures = ["line_count", "qty", "revenue"]
    monthly = drop_undated_rows(sales).withColumn("month", month_start("sale_date"))
    members = monthly.unpivot(
        [*cell_keys, *measures], list(DISTINCT_COUNTS.values()), "kind", "member"
    )
    occurrences = (
        members.dropna(subset="member")
        .groupBy("member", "kind", *cell_keys)
        .agg(*sum_measures())
    )

    month_window, market_window = (
        Window.partitionBy("member", "kind").orderBy(name) for name in cell_keys
    )
    is_first = {
        "month_market": lit(True),
        "month": ~lag("month").over(month_window).eqNullSafe(col("month")),
        "market": ~lag("country_top")
        .over(market_window)
        .eqNullSafe(col("country_top")),
        "total": row_number().over(month_window) == 1,
    }
    flagged = occurrences.withColumns(
        {f"in_{grain}": flag for grain, flag in is_first.items()}
    )
    counts = [count_if(f"in_{grain}").alias(f"in_{grain}") for grain in is_first]
    return flagged.groupBy(*cell_keys, "kind").agg(*sum_measures(), *counts)


def sales_overview(sales: DataFrame) -> DataFrame:
    """Roll up totals and exact distinct counts of bucketed sales by month and market, with subtotals and a grand total."""
    month = date_format(col("month").cast("timestamp_ntz"), "yyyy-MM")
    market = col("country_top")
    all_lit = lit(ALL)
    labels = {
        "month_market": (month, market),
        "month": (month, all_lit),
        "market": (all_lit, market),
        "total": (all_lit, all_lit),
    }
    subtotals = [
        struct(
            lit(grain).alias("grain"),
            month_label.alias("sale_month"),
            market_label.alias("country_top"),
            col(f"in_{grain}").alias("members"),
        )
        for grain, (month_label, market_label) in labels.items()
    ]
    cells = _count_first_occurrences(sales).select(
        inline(array(*subtotals)), "kind", "line_count", "qty", "revenue"
    )

    def sum_for_kind(column: str, kind: str = "stock_code") -> Column:
        return sum_or_zero(when(col("kind") == kind, col(column)))

    # Every line has a stock code, so summing the product cells gives the full totals.
    return cells.groupBy("grain", "sale_month", "country_top").agg(
        sum_for_kind("line_count").alias("line_count"),
        sum_for_kind("qty").alias("units"),
        sum_for_kind("revenue").alias("revenue"),
        try_divide(sum_for_kind("revenue"), sum_for_kind("qty")).alias("mean_price"),
        *[
            sum_for_kind("members", kind).alias(name)
            for name, kind in DISTINCT_COUNTS.items()
        ],
    )


def approx_price_quantiles(valid_lines: DataFrame) -> DataFrame:
    """Return each product's exact price range and approximate percentiles, weighting all lines equally."""
    estimates = percentile_approx(
        "unit_price", list(PRICE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return valid_lines.groupBy("stock_code").agg(
        count("*").alias("line_count"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        *[estimates[idx].alias(name) for idx, name in enumerate(PRICE_QUANTILES)],
    )


def approx_distinct_counts(valid_lines: DataFrame) -> DataFrame:
    """Estimate distinct products, invoices and customers per month, merging HLL sketches for cumulative counts."""

    def hll_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), DISTINCT_SKETCH_BITS
        )

    monthly_sketches = (
        drop_undated_rows(valid_lines)
        .groupBy(month_start("sale_date").alias("sale_month"))
        .agg(
            count("*").alias("line_count"),
            *[
                hll_sketch(column).alias(name)
                for name, column in DISTINCT_COUNTS.items()
            ],
        )
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    cumulative_window = Window.orderBy("sale_month")
    merged = {
        f"{name}_to_date": hll_union_agg(name).over(cumulative_window)
        for name in ("skus", "customers")
    }
    estimates = {
        name: hll_sketch_estimate(name) for name in [*DISTINCT_COUNTS, *merged]
    }
    return monthly_sketches.withColumns(merged).withColumns(estimates)


def approx_frequent_skus(
    valid_lines: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find products with roughly ``min_share`` or more of a market's lines, using a fixed-size frequent-items sketch."""
    # At most 1 / min_share products can reach the threshold, so the top-k list includes all of them.
    top_k = call_function(
        "approx_top_k",
        col("stock_code"),
        lit(int(1 / min_share) + 1),
        lit(FREQUENT_ITEMS_TRACKED),
    )
    markets = valid_lines.groupBy("country_top").agg(
        count("*").alias("market_lines"), top_k.alias("leaders")
    )
    exploded = markets.select(
        "country_top",
        "market_lines",
        inline("leaders").alias("stock_code", "estimated_lines"),
    )
    frequent = exploded.filter(
        col("estimated_lines") >= min_share * col("market_lines")
    )
    return frequent.select(
        "country_top", "stock_code", "market_lines", "estimated_lines"
    )
