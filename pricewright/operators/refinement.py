"""Refinement of price recommendations by coarse-to-fine grid search."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from pricewright.functions.curves import to_recommendation_columns, linspace_prices
from pricewright.functions.numeric import TOLERANCE
from pricewright.models.base import DemandModel
from pricewright.operators.pricing import (
    price_grid,
    with_profit_curve,
    with_best_candidate,
)
from pricewright.schemas import SERIES_KEYS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import materialize

ONE_CENT = 0.01


def refine_prices(
    contexts: DataFrame,
    model: DemandModel,
    settings: Settings = DEFAULTS,
    precision: float = ONE_CENT,
) -> DataFrame:
    """Iteratively search between the best candidate's neighbours until the grid spacing is at most ``precision``.

    Each iteration scores only the series that have not converged. The spacing shrinks geometrically, so any
    realistic price converges within a few iterations.
    """
    last_idx = settings.grid_steps - 1

    def search_grid(df: DataFrame, prices: Column) -> DataFrame:
        grid = col("curve.price")
        best_idx = col("winner.grid_idx")
        lower = grid[greatest(best_idx - 1, lit(0))]
        upper = grid[least(best_idx + 1, lit(last_idx))]
        width = grid[last_idx] - grid[0]
        # Also stop if the interval no longer shrinks: too few grid steps, or prices too large for doubles to resolve cents.
        should_refine = (width > last_idx * (precision + TOLERANCE)) & (
            upper - lower < width
        )
        state_updates = {
            "rounds": col("rounds") + 1,
            "grid_profit": coalesce("grid_profit", "winner.profit"),
            "lower": lower,
            "upper": upper,
            "settled": ~should_refine,
        }
        scored = with_best_candidate(with_profit_curve(df, model, settings, prices))
        return materialize(scored.withColumns(state_updates).drop("curve"))

    initial_state = contexts.withColumns(
        {"rounds": lit(0), "grid_profit": lit(None).cast("double")}
    )
    iterations = [search_grid(initial_state, price_grid(settings))]
    refined_grid = linspace_prices(col("lower"), col("upper"), settings.grid_steps)
    while not (unconverged := iterations[-1].filter(~col("settled"))).isEmpty():
        iterations.append(search_grid(unconverged, refined_grid))

    converged = reduce(DataFrame.unionByName, iterations).filter("settled")
    return converged.select(
        *SERIES_KEYS, "rounds", *to_recommendation_columns(col("winner")), "grid_profit"
    )
