"""Column expressions for price curves: arrays of candidate prices for one product and market.

Each candidate is a struct of ``grid_idx``, ``price``, ``qty`` and ``profit``, and curves are sorted by ascending
price. Storing a curve in a single row lets candidates be selected without a shuffle, sort or join.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    exists,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from pricewright.functions.numeric import TOLERANCE


def linspace_prices(
    min_price: Column, max_price: Column, num_points: Column | int
) -> Column:
    """Return an array of evenly spaced prices, including both endpoints. A single point yields ``min_price``."""
    last_idx = lit(num_points) - 1

    def price_at(idx: Column) -> Column:
        interpolated = min_price + try_divide(idx * (max_price - min_price), last_idx)
        return (
            when(idx == 0, min_price)
            .when(idx == last_idx, max_price)
            .otherwise(interpolated)
        )

    return transform(sequence(lit(0), last_idx), price_at)


def make_candidate(
    grid_idx: Column, price: Column, qty: Column, cost: Column
) -> Column:
    """Build a candidate struct, computing profit from price, quantity and unit cost."""
    profit = (price - cost) * qty
    return struct(
        grid_idx.alias("grid_idx"),
        price.alias("price"),
        qty.alias("qty"),
        profit.alias("profit"),
    )


def recompute_profits(curve: Column | str, cost: Column) -> Column:
    """Recompute each candidate's profit for a new unit cost, leaving price and demand unchanged."""
    return transform(
        curve,
        lambda point: make_candidate(
            point["grid_idx"], point["price"], point["qty"], cost
        ),
    )


def filter_top_candidates(
    curve: Column | str, score_fn: Callable[[Column], Column]
) -> Column:
    """Return the candidates within ``TOLERANCE`` of the maximum score, in ascending price order."""
    return aggregate(
        curve,
        lit(None).cast("double"),
        lambda max_score, point: greatest(max_score, score_fn(point)),
        lambda max_score: F.filter(
            curve, lambda point: score_fn(point) >= max_score - TOLERANCE
        ),
    )


def select_best_candidate(
    curve: Column | str,
    score_fn: Callable[[Column], Column] = lambda point: point["profit"],
) -> Column:
    """Return the highest-scoring candidate, breaking ties by lowest price, or null for an empty curve."""
    return get(filter_top_candidates(curve, score_fn), 0)


def filter_by_optimal_demand_floor(curve: Column | str) -> Column:
    """Return the candidates whose demand is at least that of the most profitable candidate."""
    # Wrap the best candidate in a single-element array so it is evaluated once rather than once per candidate.
    best_array = array(select_best_candidate(curve))
    return flatten(
        transform(
            best_array,
            lambda best: F.filter(curve, lambda point: point["qty"] >= best["qty"]),
        )
    )


def pareto_optimal_candidates(curve: Column | str) -> Column:
    """Return the Pareto frontier over profit and quantity, breaking ties by lowest price."""

    def dominates(other: Column, point: Column) -> Column:
        profit_diff = other["profit"] - point["profit"]
        qty_diff = other["qty"] - point["qty"]
        is_no_worse = (profit_diff >= -TOLERANCE) & (qty_diff >= -TOLERANCE)
        is_better = (
            (profit_diff > TOLERANCE)
            | (qty_diff > TOLERANCE)
            | (other["grid_idx"] < point["grid_idx"])
        )
        return is_no_worse & is_better

    return F.filter(
        curve, lambda point: ~exists(curve, lambda other: dominates(other, point))
    )


def to_recommendation_columns(point: Column) -> list[Column]:
    """Return a candidate's price, demand and profit, aliased to match the recommendation table schema."""
    return [
        point["price"].alias("recommended_price"),
        point["qty"].alias("predicted_qty"),
        point["profit"].alias("predicted_profit"),
    ]
