"""Price optimization by grid search for each product and market."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    desc,
    element_at,
    get,
    greatest,
    inline_outer,
    lit,
    size,
    transform,
    zip_with,
)

from pricewright import schemas
from pricewright.functions.curves import (
    to_recommendation_columns,
    select_best_candidate,
    make_candidate,
    linspace_prices,
)
from pricewright.functions.dates import calendar_features
from pricewright.functions.numeric import (
    PRICE_EPSILON,
    TOLERANCE,
    log_price,
    safe_divide,
    log_demand_to_units,
)
from pricewright.models.base import DemandModel
from pricewright.operators.holdout import date_literal
from pricewright.operators.ordering import OrderedRows
from pricewright.operators.panel import (
    filter_sparse_skus,
    get_latest_context,
    compute_latest_features,
    repartition_by_product,
    sku_price_stats,
    with_price_range,
)
from pricewright.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from pricewright.settings import DEFAULTS, Settings


def build_contexts_from_days(
    days: DataFrame,
    settings: Settings = DEFAULTS,
    extra: Sequence[Column] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Build the pricing context for each series: its latest panel row and its product's price statistics.

    Requires one shuffle and one sort of the daily sales, without building the full panel.
    """
    partitioned = repartition_by_product(
        days.select(*SERIES_DAY_KEYS, "qty", "price"), tasks
    )
    sorted_days = partitioned.sortWithinPartitions(*SERIES_KEYS, desc("sale_date"))
    latest = compute_latest_features(
        filter_sparse_skus(with_price_range(sorted_days), settings.min_obs), extra=extra
    )
    return latest.withColumns(
        {**calendar_features("sale_date"), "log_price": log_price(col("price"))}
    )


def build_contexts_from_panel(panel: DataFrame) -> DataFrame:
    """Build pricing contexts from a materialized panel. Both join inputs are aggregates, so the shuffle is small."""
    return attach_sku_stats(get_latest_context(panel), sku_price_stats(panel))


def attach_sku_stats(latest: DataFrame, stats: DataFrame) -> DataFrame:
    """Join product-level price statistics onto the latest row of each series."""
    return latest.join(
        stats.select("stock_code", *schemas.PRICE_RANGE.names), "stock_code", "left"
    )


def with_age(contexts: DataFrame, last_date: date | None) -> DataFrame:
    """Add ``age_days``, the number of days from each context's sale date to the panel's ``last_date``."""
    return contexts.withColumn(
        "age_days", datediff(date_literal(last_date), "sale_date")
    )


def unit_cost(median_price_col: str, settings: Settings = DEFAULTS) -> Column:
    """Estimate unit cost as a fixed fraction of the median price, for use when purchase costs are unknown."""
    return coalesce(col(median_price_col) * settings.cost_ratio, lit(0.0))


def scaled_grid(
    lower_mult: Column | float, upper_mult: Column | float, steps: Column | int
) -> Column:
    """Build a price grid between multiples of the product's historical minimum and maximum price."""
    lower_bound = greatest(col("hist_min_price") * lower_mult, lit(PRICE_EPSILON))
    return linspace_prices(
        lower_bound, greatest(col("hist_max_price") * upper_mult, lower_bound), steps
    )


def price_grid(settings: Settings = DEFAULTS) -> Column:
    """Build the default price grid. It extends beyond the observed range, where tree models predict flat demand."""
    return scaled_grid(
        settings.price_lower_mult, settings.price_upper_mult, settings.grid_steps
    )


def with_profit_curve(
    contexts: DataFrame,
    model: DemandModel,
    settings: Settings = DEFAULTS,
    prices: Column | None = None,
) -> DataFrame:
    """Add ``unit_cost_assumed`` and ``curve``: predicted demand and profit at ``prices`` (default: the price grid)."""
    with_prices = contexts.withColumn(
        "prices", price_grid(settings) if prices is None else prices
    )
    scored = model.predict_each(with_prices, transform("prices", log_price))
    cost = unit_cost("median_price", settings)
    curve = transform(
        arrays_zip("prices", "predictions"),
        lambda point, idx: make_candidate(
            idx, point["prices"], log_demand_to_units(point["predictions"]), cost
        ),
    )
    return scored.withColumns({"unit_cost_assumed": cost, "curve": curve}).drop(
        "prices", "predictions"
    )


def with_profit_curve_and_extra(
    contexts: DataFrame, model: DemandModel, settings: Settings, price: Column
) -> DataFrame:
    """Add the grid's ``curve`` and an ``extra`` candidate at ``price``, scoring both in a single pass."""
    curves = with_profit_curve(
        contexts, model, settings, concat(price_grid(settings), array(price))
    )
    return curves.withColumns(
        {
            "extra": element_at("curve", -1),
            "curve": F.slice("curve", 1, settings.grid_steps),
        }
    )


def explode_curves(curves: DataFrame) -> DataFrame:
    """Explode profit curves into one row per series and candidate price."""
    return curves.select(
        *SERIES_KEYS, "unit_cost_assumed", inline_outer("curve")
    ).select(
        *SERIES_KEYS,
        "grid_idx",
        col("price").alias("candidate_price"),
        "unit_cost_assumed",
        col("qty").alias("pred_qty"),
        col("profit").alias("pred_profit"),
    )


def with_best_candidate(curves: DataFrame) -> DataFrame:
    """Add ``winner``, the candidate with the highest profit, even if that profit is negative."""
    return curves.withColumn("winner", select_best_candidate("curve"))


def recommend(
    contexts: DataFrame, model: DemandModel, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one price recommendation per series."""
    return with_best_candidate(with_profit_curve(contexts, model, settings)).select(
        *SERIES_KEYS,
        *to_recommendation_columns(col("winner")),
        "unit_cost_assumed",
        *schemas.PRICE_RANGE.names,
    )


def rank_recommendations(recommendations: DataFrame) -> DataFrame:
    """Rank by predicted profit, overall and per market, and add the cumulative share of total positive profit."""
    columns = [*SERIES_KEYS, "recommended_price", "predicted_profit"]
    # Round so that floating-point noise does not break ties between equal profits.
    ordered = OrderedRows.by(
        recommendations.select(*columns),
        F.round("predicted_profit", 6).desc(),
        *SERIES_KEYS,
    )
    overall = ordered.accumulate(
        {"overall_rank": lit(1), "gain": greatest("predicted_profit", lit(0.0))}
    )
    ranked = overall.accumulate({"market_rank": lit(1)}, within=["country_top"]).rows
    share = safe_divide(col("gain"), col("gain_total"))
    return ranked.select(
        *columns, "overall_rank", "market_rank", share.alias("cumulative_share")
    )


def audit_best_candidates(
    curves: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the recommendations flagged by each sanity check, per market. ``curves`` must include ``age_days``."""
    best = col("winner")
    checks = {
        "at_lowest": best["grid_idx"] == 0,
        "at_highest": best["grid_idx"] == settings.grid_steps - 1,
        "below_history": best["price"] < col("hist_min_price") - TOLERANCE,
        "above_history": best["price"] > col("hist_max_price") + TOLERANCE,
        "no_profit": best["profit"] <= TOLERANCE,
        "stale": col("age_days") >= settings.holdout_days,
    }
    counts = [count_if(condition).alias(name) for name, condition in checks.items()]
    return (
        with_best_candidate(curves)
        .groupBy("country_top")
        .agg(count("*").alias("series_count"), *counts)
    )


def audit_demand_shapes(curves: DataFrame) -> DataFrame:
    """Count implausible demand curves per market.

    The tree models have no monotonicity constraint, which the price search exploits. Demand increases with price
    somewhere on a ``rising`` curve and is constant on a ``flat`` one. The best candidate is ``on_rise`` if a lower
    price has lower demand, and ``on_flat_tail`` if it is the last candidate and has the same demand as the previous one.
    """
    qty, best = col("curve.qty"), col("winner")
    qty_diffs = zip_with(
        F.slice(qty, 2, size(qty)), qty, lambda curr, prev: curr - prev
    )
    checks = {
        "rising": array_max(qty_diffs) > TOLERANCE,
        "flat": array_max(qty) - array_min(qty) <= TOLERANCE,
        "on_rise": best["qty"] - array_min(F.slice(qty, 1, best["grid_idx"] + 1))
        > TOLERANCE,
        "on_flat_tail": (best["grid_idx"] == size(qty) - 1)
        & (F.abs(get(qty_diffs, size(qty) - 2)) <= TOLERANCE),
    }
    counts = [count_if(condition).alias(name) for name, condition in checks.items()]
    return (
        with_best_candidate(curves)
        .groupBy("country_top")
        .agg(count("*").alias("series_count"), *counts)
    )
