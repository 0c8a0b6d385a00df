"""Price optimization under a daily supply constraint shared across a product's markets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    element_at,
    exists,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from pricewright.functions.curves import (
    to_recommendation_columns,
    filter_top_candidates,
)
from pricewright.functions.numeric import TOLERANCE
from pricewright.operators.pricing import with_best_candidate
from pricewright.schemas import INT, SERIES_KEYS
from pricewright.sources.scratch import materialize

# Maximum relative optimality gap in profit for a supply-constrained product.
MAX_SHORTFALL = 0.001
BISECTION_ITERATIONS = 24


def _find_shadow_price(
    qty: np.ndarray, profit: np.ndarray, limit: float
) -> tuple[float, np.ndarray]:
    """Approximate the lowest per-unit penalty at which the per-market optima satisfy the supply limit.

    Return this shadow price and the selected candidate indices. Bisecting on its arctangent avoids the need for
    an upper bound.
    """
    markets = np.arange(len(qty))
    low = 0.0
    high = np.pi / 2
    feasible_choice = qty.argmin(axis=1)
    for _ in range(BISECTION_ITERATIONS):
        middle = (low + high) / 2
        choice = (profit - np.tan(middle) * qty).argmax(axis=1)
        if qty[markets, choice].sum() <= limit:
            high, feasible_choice = middle, choice
        else:
            low = middle
    return np.tan(low), feasible_choice


def solve_supply_knapsack(
    qty: np.ndarray, profit: np.ndarray, limit: float, max_gap: float = 0.0
) -> np.ndarray:
    """Select one candidate per market (matrix row) to maximize profit using at most ``limit`` units in total.

    Uses the Nemhauser-Ullmann algorithm, adding one market at a time. A partial solution is pruned if it is
    infeasible, its shadow-price upper bound cannot beat the incumbent, or it is dominated by one using fewer units.
    The result is exact by default. With ``max_gap``, profits are bucketed so that at most this fraction of the
    optimal profit is lost, and the bucket count bounds the number of partial solutions for any number of markets.
    """
    shadow_price, incumbent = _find_shadow_price(qty, profit, limit)
    min_qty = qty.min(axis=1)
    max_net_profit = (profit - shadow_price * qty).max(axis=1)
    lower_bound = profit[np.arange(len(qty)), incumbent].sum()
    upper_bound = max_net_profit.sum() + shadow_price * limit
    step = max_gap * max(lower_bound, -upper_bound, 0.0) / len(qty)

    cum_qty = np.zeros(1)
    cum_profit = np.zeros(1)
    choices = np.empty((1, 0), dtype=np.int32)
    for market in range(len(qty)):
        cum_qty = np.add.outer(cum_qty, qty[market]).ravel()
        cum_profit = np.add.outer(cum_profit, profit[market]).ravel()
        profit_bound = (
            cum_profit
            + max_net_profit[market + 1 :].sum()
            + shadow_price * (limit - cum_qty)
        )
        (viable_idx,) = np.nonzero(
            (cum_qty + min_qty[market + 1 :].sum() <= limit)
            & (profit_bound > lower_bound)
        )
        if not len(viable_idx):
            return incumbent
        order = viable_idx[np.lexsort((-cum_profit[viable_idx], cum_qty[viable_idx]))]
        profit_level = (
            cum_profit[order] // step
            if step and market < len(qty) - 1
            else cum_profit[order]
        )
        frontier_idx = order[
            np.append(True, profit_level[1:] > np.maximum.accumulate(profit_level)[:-1])
        ]
        parent_idx, candidate_idx = np.divmod(frontier_idx, qty.shape[1])
        cum_qty = cum_qty[frontier_idx]
        cum_profit = cum_profit[frontier_idx]
        choices = np.column_stack([choices[parent_idx], candidate_idx])
    return choices[-1] if cum_profit[-1] > lower_bound else incumbent


def _allocate_supply(qty: pa.Array, profit: pa.Array, limit: pa.Array) -> pa.Array:
    def to_padded_matrix(markets: Sequence[list[float]]) -> np.ndarray:
        # Pad shorter rows with their last candidate. Ties resolve to the first, so padding is never selected.
        width = max(map(len, markets))
        return np.array([row + row[-1:] * (width - len(row)) for row in markets])

    choices = [
        solve_supply_knapsack(
            to_padded_matrix(quantities.as_py()),
            to_padded_matrix(profits.as_py()),
            supply,
            MAX_SHORTFALL,
        )
        for quantities, profits, supply in zip(qty, profit, limit.to_pylist())
    ]
    return pa.array(choices, pa.list_(pa.int32()))


def _filter_pareto_optimal(curve: Column) -> Column:
    """Keep the candidates that are more profitable than every candidate with a lower quantity."""

    def is_dominated(point: Column) -> Column:
        return exists(
            curve,
            lambda other: (other["qty"] < point["qty"])
            & (other["profit"] >= point["profit"]),
        )

    return F.filter(curve, lambda point: ~is_dominated(point))


def recommend_within_supply(curves: DataFrame, supply_limits: DataFrame) -> DataFrame:
    """Jointly optimize each product's prices across markets to maximize profit subject to its daily supply.

    If even the minimum total demand exceeds supply, ``feasible`` is false and each market gets its lowest-demand
    candidate. The solver only receives the Pareto-optimal candidates of feasible products whose unconstrained
    optimum exceeds supply.
    """
    min_qty_candidate = element_at(
        filter_top_candidates("curve", lambda point: -point["qty"]), -1
    )
    market = struct("country_top", "curve", "winner", min_qty_candidate.alias("slow"))
    products = (
        with_best_candidate(curves)
        .groupBy("stock_code")
        .agg(
            sort_array(collect_list(market)).alias("markets"),
            F.sum("winner.qty").alias("wanted"),
            F.sum(array_min("curve.qty")).alias("least"),
        )
    )
    supply = when(col("daily_supply") < 0, 0).otherwise(col("daily_supply"))
    limit = coalesce(supply + TOLERANCE, lit(float("inf")))
    is_feasible = col("least") <= limit
    is_unconstrained = col("wanted") <= limit
    classified = materialize(
        products.join(
            supply_limits.select("stock_code", "daily_supply"), "stock_code", "left"
        ).select(
            "stock_code",
            "markets.country_top",
            is_feasible.alias("feasible"),
            limit.alias("limit"),
            when(is_unconstrained, col("markets.winner"))
            .when(~is_feasible, col("markets.slow"))
            .alias("point"),
            when(
                is_feasible & ~is_unconstrained,
                transform("markets.curve", _filter_pareto_optimal),
            ).alias("options"),
        )
    )
    allocate_udf = arrow_udf(_allocate_supply, ArrayType(INT))
    choice = allocate_udf(
        transform("options", lambda c: c["qty"]),
        transform("options", lambda c: c["profit"]),
        "limit",
    )
    needs_solver = col("options").isNotNull()
    solved = classified.filter(needs_solver).withColumn(
        "point", zip_with("options", choice, lambda curve, idx: curve[idx])
    )
    per_market = inline(arrays_zip("country_top", "point"))
    selected = (
        classified.filter(~needs_solver)
        .union(solved)
        .select("stock_code", "feasible", per_market)
    )
    return selected.select(
        *SERIES_KEYS,
        "feasible",
        "point.grid_idx",
        *to_recommendation_columns(col("point"))
    )
