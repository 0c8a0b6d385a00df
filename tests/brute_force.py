"""Brute-force reference implementations of scoring and pricing, used to verify the Spark jobs."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, log1p

from pricewright.models.base import DemandModel


class Candidate(NamedTuple):
    grid_idx: int
    price: float
    qty: float
    profit: float


class FormulaModel(DemandModel):
    """A model whose demand is a SQL expression of the candidate price ``p``."""

    def __init__(self, demand_expr: str) -> None:
        self.demand = demand_expr

    def predict(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("p", exp("log_price"))
            .withColumn("prediction", log1p(expr(self.demand)))
            .drop("p")
        )


def predict_row(trees: Sequence[dict], row: dict) -> float:
    total = 0.0
    for tree in trees:
        node = tree["nodes"][0]
        while (feature := node["feature"]) is not None:
            column, is_market, market = feature.partition("=")
            value = row[column] == market if is_market else row[column]
            goes_left = value is not None and value <= node["threshold"]
            node = tree["nodes"][node["left_node" if goes_left else "right_node"]]
        total += node["leaf_value"]
    return total


def demand(trees: Sequence[dict], row: dict, price: float) -> float:
    return max(
        math.expm1(predict_row(trees, row | {"log_price": math.log(max(price, 1e-6))})),
        0.0,
    )


def curve(
    trees: Sequence[dict],
    context: dict,
    price_bounds: tuple[float, float] | None = None,
) -> list[Candidate]:
    low, high = price_bounds or (
        0.8 * context["hist_min_price"],
        1.2 * context["hist_max_price"],
    )
    candidates = []
    for grid_idx in range(25):
        price = low + grid_idx * (high - low) / 24
        qty = demand(trees, context, price)
        candidates.append(
            Candidate(
                grid_idx, price, qty, (price - 0.6 * context["median_price"]) * qty
            )
        )
    return candidates


def best(
    candidates: Sequence[Candidate],
    score_fn: Callable[[Candidate], float] = lambda c: c.profit,
) -> Candidate:
    max_score = max(map(score_fn, candidates))
    return next(
        candidate for candidate in candidates if score_fn(candidate) >= max_score - 1e-9
    )
