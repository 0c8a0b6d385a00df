"""Pricing scenario analysis for alternative costs, price grids, proposed prices and objectives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_sort,
    avg,
    col,
    collect_list,
    count,
    explode,
    lit,
    nullif,
    posexplode,
    signum,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from pricewright.functions.curves import (
    to_recommendation_columns,
    recompute_profits,
    make_candidate,
    pareto_optimal_candidates,
)
from pricewright.functions.numeric import finite_or_null
from pricewright.models.base import DemandModel
from pricewright.operators.pricing import (
    with_profit_curve,
    scaled_grid,
    with_best_candidate,
)
from pricewright.operators.skew import salted_join
from pricewright.schemas import SERIES_KEYS
from pricewright.settings import DEFAULTS, Settings


def find_price_list_conflicts(proposals: DataFrame) -> DataFrame:
    """Deduplicate a price list, count each row's occurrences and flag series with conflicting prices.

    Empty strings and NaN are treated as null, and comparisons are null-safe.
    """
    normalized_keys = {name: nullif(col(name), lit("")) for name in SERIES_KEYS}
    normalized = proposals.withColumns(
        {**normalized_keys, "proposed_price": finite_or_null(col("proposed_price"))}
    )
    deduped = normalized.groupBy(*SERIES_KEYS, "proposed_price").agg(
        count("*").alias("copies")
    )
    # A struct join key also matches when the stock code or market is null.
    join_key = struct(*SERIES_KEYS).alias("series")
    price_counts = deduped.groupBy(*SERIES_KEYS).agg(
        count("proposed_price").alias("prices_for_series")
    )
    joined = salted_join(
        deduped.select("*", join_key),
        price_counts.select(join_key, "prices_for_series"),
        ["series"],
    )
    return joined.drop("series").withColumn("conflicting", col("prices_for_series") > 1)


def evaluate_proposals(
    proposals: DataFrame, curves: DataFrame, model: DemandModel
) -> DataFrame:
    """Predict demand and profit at each distinct proposed price, with the profit gap to the series' best candidate."""
    distinct_proposals = proposals.dropna().distinct()
    joined = salted_join(
        distinct_proposals,
        with_best_candidate(curves).drop("curve"),
        SERIES_KEYS,
        "left",
    )
    scored = model.demand_at_price(joined, col("proposed_price"), "proposed_qty")
    best_candidate = col("winner")
    qty = when(best_candidate.isNotNull(), col("proposed_qty"))
    profit = (col("proposed_price") - col("unit_cost_assumed")) * qty
    return scored.select(
        *SERIES_KEYS,
        "proposed_price",
        best_candidate.isNotNull().alias("known_series"),
        qty.alias("pred_qty"),
        profit.alias("pred_profit"),
        best_candidate["price"].alias("recommended_price"),
        (best_candidate["profit"] - profit).alias("profit_gap"),
    )


def sweep_cost_ratios(curves: DataFrame, cost_pcts: Sequence[int]) -> DataFrame:
    """Recommend prices for each assumed cost percentage. Demand does not depend on cost, so it is scored once."""
    cost = col("cost_pct") / 100 * col("median_price")
    scenarios = curves.withColumn("cost_pct", explode(lit(list(cost_pcts)))).withColumn(
        "unit_cost_assumed", cost
    )
    recomputed = scenarios.withColumn(
        "curve", recompute_profits("curve", col("unit_cost_assumed"))
    )
    return with_best_candidate(recomputed).select(
        *SERIES_KEYS,
        "cost_pct",
        "unit_cost_assumed",
        *to_recommendation_columns(col("winner")),
    )


def sweep_grids(
    contexts: DataFrame,
    model: DemandModel,
    grid_sizes: Sequence[int],
    margin_pcts: Sequence[int],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the best candidates' predictions by market for each combination of grid size and margin.

    A margin is the percentage by which the grid extends beyond the historical price range.
    """
    scenarios = contexts.withColumn("grid_steps", explode(lit(list(grid_sizes))))
    scenarios = scenarios.withColumn("margin_pct", explode(lit(list(margin_pcts))))
    margin = col("margin_pct") / 100
    curves = with_profit_curve(
        scenarios,
        model,
        settings,
        scaled_grid(1 - margin, 1 + margin, col("grid_steps")),
    )
    return (
        with_best_candidate(curves)
        .groupBy("grid_steps", "margin_pct", "country_top")
        .agg(
            count("*").alias("series_count"),
            F.sum("winner.qty").alias("total_qty"),
            F.sum("winner.profit").alias("total_profit"),
            avg(try_divide("winner.price", "median_price")).alias("mean_price_ratio"),
        )
    )


def recommend_uniform_prices(curves: DataFrame) -> DataFrame:
    """Recommend one price per product across all markets, with the profit of per-market pricing for comparison."""
    products = curves.groupBy("stock_code").agg(
        collect_list("curve").alias("curves"),
        F.max("unit_cost_assumed").alias("cost"),
        F.sum(array_max("curve.profit")).alias("separate_profit"),
    )

    def aggregate_across_markets(point):
        qty = aggregate(
            "curves", lit(0.0), lambda acc, curve: acc + curve[point["grid_idx"]]["qty"]
        )
        return make_candidate(point["grid_idx"], point["price"], qty, col("cost"))

    combined = products.withColumn(
        "curve", transform(col("curves")[0], aggregate_across_markets)
    )
    return with_best_candidate(combined).select(
        "stock_code",
        size("curves").alias("markets"),
        *to_recommendation_columns(col("winner")),
        "separate_profit",
    )


def profit_volume_frontier(curves: DataFrame) -> DataFrame:
    """Return each series' Pareto-optimal candidates for profit and volume, ranked by descending profit."""
    by_profit = array_sort(
        pareto_optimal_candidates("curve"),
        lambda a, b: signum(b["profit"] - a["profit"]).cast("int"),
    )
    return curves.select(
        *SERIES_KEYS, posexplode(by_profit).alias("position", "point")
    ).select(
        *SERIES_KEYS,
        "point.grid_idx",
        col("point.price").alias("candidate_price"),
        col("point.qty").alias("pred_qty"),
        col("point.profit").alias("pred_profit"),
        (col("position") + 1).alias("frontier_rank"),
    )
