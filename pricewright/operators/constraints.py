"""Price recommendations constrained by a minimum advertised price or a maximum change from the current price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    greatest,
    least,
    size,
    when,
)

from pricewright.functions.curves import (
    to_recommendation_columns,
    select_best_candidate,
    linspace_prices,
)
from pricewright.functions.numeric import TOLERANCE
from pricewright.models.base import DemandModel
from pricewright.operators.history import impute_price_outliers
from pricewright.operators.pricing import (
    build_contexts_from_days,
    with_profit_curve,
    with_profit_curve_and_extra,
    with_best_candidate,
)
from pricewright.schemas import SERIES_KEYS
from pricewright.settings import DEFAULTS, Settings


def get_price_floors(limits: DataFrame) -> DataFrame:
    """Return ``stock_code`` and ``floor`` for products that have a minimum advertised price."""
    return limits.select(
        "stock_code", col("min_advertised_price").alias("floor")
    ).dropna()


def recommend_above_floor(
    contexts: DataFrame,
    limits: DataFrame,
    model: DemandModel,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend the best candidate at or above the product's price floor, or the floor itself if there is none."""
    floor = col("floor")
    with_floors = contexts.join(get_price_floors(limits), "stock_code", "left").fillna(
        {"floor": 0.0}
    )
    curves = with_best_candidate(
        with_profit_curve_and_extra(with_floors, model, settings, floor)
    )
    allowed = curves.withColumn(
        "allowed", F.filter("curve", lambda point: point["price"] >= floor - TOLERANCE)
    )
    status = (
        when(col("winner.price") >= floor - TOLERANCE, "free")
        .when(size("allowed") == 0, "floor")
        .otherwise("raised")
    )
    selected = allowed.withColumn(
        "chosen", coalesce(select_best_candidate("allowed"), "extra")
    )
    return selected.select(
        *SERIES_KEYS,
        col("winner.price").alias("free_price"),
        *to_recommendation_columns(col("chosen")),
        status.alias("status")
    )


def recommend_with_guardrails(
    daily_sales: DataFrame,
    limits: DataFrame,
    model: DemandModel,
    max_move: float,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Recommend prices within the historical range and ``max_move`` of the current price, but never below the floor.

    The standard grid is sensitive to mistyped prices and extends beyond the observed range, where tree models predict
    unbounded profit. Here, outliers are imputed before any feature, range or cost is computed. The floor overrides the
    other bounds, and an allowed current price is kept unless a candidate is more profitable.
    """
    current = col("current_price")
    floor = col("floor")
    contexts = build_contexts_from_days(
        impute_price_outliers(daily_sales), settings
    ).withColumn("current_price", col("price"))
    bounds = {
        "lowest_allowed": greatest("hist_min_price", current * (1 - max_move), floor),
        "highest_allowed": greatest(
            least("hist_max_price", current * (1 + max_move)), floor
        ),
    }
    with_bounds = contexts.join(
        get_price_floors(limits), "stock_code", "left"
    ).withColumns(bounds)
    # The current price is listed first, so it wins a tie.
    prices = concat(
        array(current), linspace_prices(*map(col, bounds), settings.grid_steps)
    )
    allowed = F.filter("curve", lambda point: point["price"] >= col("lowest_allowed"))
    curves = with_profit_curve(with_bounds, model, settings, prices).withColumn(
        "allowed", allowed
    )
    selected = curves.withColumn("winner", select_best_candidate("allowed"))
    current_profit = col("curve")[0]["profit"].alias("current_profit")
    return selected.select(
        *SERIES_KEYS,
        current,
        *bounds,
        *to_recommendation_columns(col("winner")),
        current_profit
    )
