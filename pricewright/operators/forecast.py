"""Recursive multi-step demand forecasting at the recommended prices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    concat,
    date_add,
    greatest,
    inline_outer,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
    zip_with,
)

from pricewright.functions.dates import calendar_features
from pricewright.functions.numeric import log_price, log_demand_to_units
from pricewright.models.base import DemandModel
from pricewright.operators.holdout import date_literal, get_last_sale_date
from pricewright.operators.panel import ROLLING_ROWS
from pricewright.operators.pricing import (
    build_contexts_from_days,
    with_profit_curve,
    with_best_candidate,
)
from pricewright.schemas import SERIES_KEYS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import materialize

DAYS_PER_PLAN = 7


def _array_sum(values: Column) -> Column:
    return aggregate(array_compact(values), lit(0.0), lambda acc, x: acc + x)


def _array_mean(values: Column) -> Column:
    return _array_sum(values) / size(array_compact(values))


def _slice_rolling_window(values: Column) -> Column:
    return F.slice(
        values, greatest(size(values) - ROLLING_ROWS + 1, lit(1)), ROLLING_ROWS
    )


def _build_initial_state(
    daily_sales: DataFrame, model: DemandModel, settings: Settings
) -> DataFrame:
    """Return one row per series with its recommended price and its recent quantities and prices, oldest first."""
    history = sort_array(collect_list(struct("sale_date", "qty", "price"))).alias(
        "history"
    )
    contexts = build_contexts_from_days(daily_sales, settings, extra=[history])
    return with_best_candidate(with_profit_curve(contexts, model, settings)).select(
        *SERIES_KEYS,
        "sale_date",
        col("winner.price").alias("recommended_price"),
        col("history.qty").cast("array<double>").alias("quantities"),
        col("history.price").alias("prices"),
    )


def _next_day_features() -> dict[str, Column]:
    """Return feature expressions for the next day. Its quantity is unknown, so the rolling mean excludes it."""
    prices = concat("prices", array("recommended_price"))
    changes = zip_with(
        F.slice(prices, 2, ROLLING_ROWS),
        "prices",
        lambda curr, prev: try_divide(curr, prev) - 1,
    )
    return {
        "log_price": log_price(col("recommended_price")),
        "rolling_qty_7": _array_mean(col("quantities")),
        "rolling_price_7": _array_mean(_slice_rolling_window(prices)),
        # In a short series the first row is still in the window, so its price change of 0 counts towards the mean.
        "rolling_price_change_7": _array_sum(changes)
        / size(_slice_rolling_window(prices)),
        "prices": _slice_rolling_window(prices),
        **calendar_features("forecast_date"),
    }


def forecast_demand(
    daily_sales: DataFrame,
    model: DemandModel,
    settings: Settings = DEFAULTS,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast daily demand for each series for ``horizon_days`` days after the panel's last date.

    The state is one row per series with its recent history in arrays, so each step is a projection with no window.
    """
    state = materialize(_build_initial_state(daily_sales, model, settings))
    last_date = date_literal(get_last_sale_date(state))
    features = _next_day_features()
    qty = log_demand_to_units(col("prediction"))
    step_forecast = array(
        struct("horizon", "forecast_date", "rolling_qty_7", qty.alias("forecast_qty"))
    )
    quantities = _slice_rolling_window(concat("quantities", array(qty))).alias(
        "quantities"
    )

    for horizon in range(1, horizon_days + 1):
        step_input = state.withColumns(
            {"horizon": lit(horizon), "forecast_date": date_add(last_date, horizon)}
        )
        forecasts = (
            step_forecast if horizon == 1 else concat("forecasts", step_forecast)
        )
        state = model.predict(step_input.withColumns(features)).select(
            *SERIES_KEYS,
            "recommended_price",
            "prices",
            quantities,
            forecasts.alias("forecasts"),
        )
        if horizon < horizon_days:
            # A stage boundary lets the next step reuse the Python workers; materializing truncates the query plan.
            state = (
                state.hint("rebalance", *SERIES_KEYS)
                if horizon % DAYS_PER_PLAN
                else materialize(state)
            )

    return state.select(
        *SERIES_KEYS, "recommended_price", inline_outer("forecasts")
    ).select(
        *SERIES_KEYS,
        "horizon",
        "forecast_date",
        "recommended_price",
        "rolling_qty_7",
        "forecast_qty",
    )
