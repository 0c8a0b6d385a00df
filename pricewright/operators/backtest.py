"""Backtests that compare predicted holdout profit at baseline prices and at alternative prices.

Both sides of the comparison are predictions from the same model, so the uplift is an estimate rather than realised
profit. ``compare_with_actuals`` and the ``causal`` module validate it against observed sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    median,
    try_divide,
    when,
)

from pricewright import schemas
from pricewright.functions.dates import week_start
from pricewright.functions.numeric import (
    TOLERANCE,
    finite_or_null,
    safe_divide,
    sum_or_zero,
)
from pricewright.models.base import DemandModel
from pricewright.operators.holdout import TimeSplit
from pricewright.operators.ordering import OrderedRows
from pricewright.operators.pricing import unit_cost
from pricewright.operators.skew import salted_join
from pricewright.schemas import SERIES_KEYS
from pricewright.settings import DEFAULTS, Settings

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
TOP_GAINS_COUNT = 10


def compute_baseline_prices(
    split: TimeSplit, sku_stats_df: DataFrame | None = None
) -> DataFrame:
    """Compute each product's training and overall median price, taking the latter from ``sku_stats_df`` if given."""
    if sku_stats_df is None:
        return split.panel.groupBy("stock_code").agg(
            median(when(~split.in_holdout, col("price"))).alias("baseline_price"),
            median("price").alias("median_price_all"),
        )
    train_medians_df = split.train.groupBy("stock_code").agg(
        median("price").alias("baseline_price")
    )
    overall_medians_df = sku_stats_df.select(
        "stock_code", col("median_price").alias("median_price_all")
    )
    return train_medians_df.join(overall_medians_df, "stock_code", "right")


def build_holdout(
    split: TimeSplit,
    settings: Settings = DEFAULTS,
    sku_stats_df: DataFrame | None = None,
) -> DataFrame:
    """Add both median prices and the assumed cost to the holdout. ``baseline_price`` is null for unseen products."""
    joined_df = split.holdout.join(
        compute_baseline_prices(split, sku_stats_df), "stock_code", "left"
    )
    return joined_df.withColumn(
        "unit_cost_assumed", unit_cost("median_price_all", settings)
    )


def deduplicate_recommendations(prices_df: DataFrame) -> DataFrame:
    """Return the distinct recommended prices for each series, treating NaN as null."""
    return prices_df.select(
        *SERIES_KEYS,
        finite_or_null(col("recommended_price")).alias("recommended_price"),
    ).distinct()


def attach_recommendations(
    df: DataFrame, recommendations_df: DataFrame, output_col: str = "recommended_price"
) -> DataFrame:
    """Add each series' single recommended price, or null if it has none."""
    return df.join(
        recommendations_df.select(
            *SERIES_KEYS, col("recommended_price").alias(output_col)
        ),
        SERIES_KEYS,
        "left",
    )


def attach_price_list(df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Join each row to every distinct price listed for its series; unmatched rows appear once with a null price.

    A manual price list can hold any number of prices for one series, so it is the salted side of the join.
    """
    unmatched_keys_df = df.select(*SERIES_KEYS).subtract(
        prices_df.select(*SERIES_KEYS).distinct()
    )
    # Put the keys from df first so that the join runs in its SparkSession, whichever session read the price list.
    all_prices_df = unmatched_keys_df.unionByName(
        deduplicate_recommendations(prices_df), allowMissingColumns=True
    )
    return salted_join(all_prices_df, df, SERIES_KEYS, skew_of=prices_df)


def predict_at_price(
    df: DataFrame, model: DemandModel, price: Column, qty_col: str, profit_col: str
) -> DataFrame:
    """Add predicted demand and profit at ``price``, falling back to the row's observed price where it is null."""
    effective_price = coalesce(price, col("price"))
    profit = (effective_price - col("unit_cost_assumed")) * col(qty_col)
    return model.demand_at_price(df, effective_price, qty_col).withColumn(
        profit_col, profit
    )


def backtest_detail(
    priced_df: DataFrame, model: DemandModel, *extra_cols: str
) -> DataFrame:
    """Predict demand and profit for each holdout row at its ``baseline_price`` and its ``recommended_price``."""
    baseline_df = predict_at_price(
        priced_df, model, col("baseline_price"), "pred_qty_baseline", "base_profit"
    )
    scored_df = predict_at_price(
        baseline_df, model, col("recommended_price"), "pred_qty_reco", "reco_profit"
    )
    filled_df = scored_df.withColumn(
        "recommended_price", coalesce("recommended_price", "price")
    )
    return filled_df.select(*schemas.BACKTEST_DETAIL.names, *extra_cols)


def summarize_uplift(detail_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute total baseline and recommended profit with absolute and relative uplift, overall or per group."""
    baseline = sum_or_zero("base_profit")
    recommended = sum_or_zero("reco_profit")
    return detail_df.groupBy(*group_cols).agg(
        count_distinct("sale_date").alias("holdout_days"),
        F.count("*").alias("holdout_rows"),
        baseline.alias("baseline_profit_total"),
        recommended.alias("recommended_profit_total"),
        (recommended - baseline).alias("profit_uplift"),
        (safe_divide(recommended, baseline) - 1).alias("uplift_pct_vs_baseline"),
    )


def summarize_weekly_uplift(detail_df: DataFrame) -> DataFrame:
    """Aggregate uplift by market and week, and add each market's cumulative uplift."""
    weekly_df = summarize_uplift(
        detail_df, "country_top", week_start("sale_date").alias("week_start")
    )
    cumulative_window = Window.partitionBy("country_top").orderBy("week_start")
    return weekly_df.withColumn(
        "cumulative_uplift", F.sum("profit_uplift").over(cumulative_window)
    )


def uplift_distribution(detail_df: DataFrame) -> DataFrame:
    """Compute each market's gainer and loser counts, exact percentiles of series uplift, and the top gains' share.

    Percentiles are interpolated from distributed ranks, as Spark's exact percentile holds a whole market in one task.
    """
    uplift_df = detail_df.groupBy(*SERIES_KEYS).agg(
        F.sum(col("reco_profit") - col("base_profit")).alias("uplift")
    )
    ordered_rows = OrderedRows.by(uplift_df, "country_top", "uplift", "stock_code")
    ranked_df = ordered_rows.accumulate({"rank": lit(1)}, within=["country_top"]).rows
    uplift = col("uplift")
    rank = col("rank")
    count = col("rank_total")

    def interpolate_percentile(quantile: float) -> Column:
        distance = F.abs(rank - 1 - quantile * (count - 1))
        return F.sum(when(distance < 1, (1 - distance) * uplift))

    gain = when(uplift > TOLERANCE, uplift)
    return ranked_df.groupBy("country_top").agg(
        F.count("*").alias("series_count"),
        F.count(gain).alias("gainers"),
        count_if(uplift < -TOLERANCE).alias("losers"),
        *[
            interpolate_percentile(quantile).alias(name)
            for name, quantile in PERCENTILES.items()
        ],
        (F.sum(when(rank > count - TOP_GAINS_COUNT, gain)) / F.sum(gain)).alias(
            "top10_share"
        ),
    )


def compute_hindsight_gap(
    holdout_df: DataFrame,
    model: DemandModel,
    hindsight_df: DataFrame,
    early_df: DataFrame,
) -> DataFrame:
    """Compare each market's predicted holdout profit at baseline prices and under two sets of recommendations."""
    df = attach_recommendations(
        attach_recommendations(holdout_df, hindsight_df, "hindsight_price"),
        early_df,
        "early_price",
    )
    scenarios = ("baseline", "hindsight", "early")
    for scenario in scenarios:
        df = predict_at_price(
            df, model, col(f"{scenario}_price"), f"{scenario}_qty", f"{scenario}_profit"
        )
    return df.groupBy("country_top").agg(
        F.count("*").alias("holdout_rows"),
        count_if(col("early_price").isNull()).alias("fallback_rows"),
        *[
            F.sum(f"{scenario}_profit").alias(f"{scenario}_profit_total")
            for scenario in scenarios
        ],
        (safe_divide(F.sum("early_profit"), F.sum("baseline_profit")) - 1).alias(
            "early_uplift_ratio"
        ),
    )


def compare_with_actuals(holdout_df: DataFrame, model: DemandModel) -> DataFrame:
    """Compare each product's predicted and realised quantity and profit at the observed prices."""
    scored_df = predict_at_price(
        holdout_df, model, col("price"), "pred_qty", "pred_profit"
    )
    realised_profit = F.sum((col("price") - col("unit_cost_assumed")) * col("qty"))
    return scored_df.groupBy("stock_code").agg(
        F.count("*").alias("holdout_rows"),
        F.sum("qty").alias("realised_qty"),
        F.sum("pred_qty").alias("predicted_qty"),
        realised_profit.alias("realised_profit"),
        F.sum("pred_profit").alias("predicted_profit"),
        safe_divide(F.sum("pred_profit"), realised_profit, least=1e-6).alias(
            "profit_ratio"
        ),
    )


def simulate_price_response(
    holdout_df: DataFrame, model: DemandModel, percentages: Sequence[int]
) -> DataFrame:
    """Predict volume, revenue and profit per market, with observed prices scaled to each of ``percentages``."""
    scaled_price = col("price") * col("price_pct") / 100
    scenarios_df = holdout_df.withColumn("price_pct", explode(lit(list(percentages))))
    scored_df = predict_at_price(
        scenarios_df, model, scaled_price, "case_qty", "case_profit"
    )
    totals_df = scored_df.groupBy("country_top", "price_pct").agg(
        F.count("*").alias("holdout_rows"),
        F.sum("case_qty").alias("pred_qty"),
        F.sum(scaled_price * col("case_qty")).alias("pred_revenue"),
        F.sum("case_profit").alias("pred_profit"),
    )
    reference_qty = F.max(when(col("price_pct") == 100, col("pred_qty"))).over(
        Window.partitionBy("country_top")
    )
    return totals_df.withColumn("qty_index", try_divide("pred_qty", reference_qty))
