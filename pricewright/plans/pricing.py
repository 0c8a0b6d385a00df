"""Price optimization and scenario analysis jobs that use the saved demand model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.operators import constraints, costs, pricing, scenarios, supply, volume
from pricewright.operators.forecast import forecast_demand
from pricewright.operators.holdout import get_last_sale_date
from pricewright.operators.refinement import refine_prices
from pricewright.plans.inputs import Inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import materialize


def profit_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return predicted demand and profit at every candidate price for each product and market."""
    return pricing.explode_curves(Inputs(spark, data_dir, settings).curves())


def rank_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank recommendations by predicted profit, overall and per market, and report profit concentration."""
    inputs = Inputs(spark, data_dir, settings)
    return pricing.rank_recommendations(
        pricing.recommend(inputs.contexts(), inputs.saved_model(), settings)
    )


def grid_edge_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count recommendations that are on the grid boundary, outside the historical range, unprofitable or stale."""
    inputs = Inputs(spark, data_dir, settings)
    contexts = materialize(inputs.contexts())
    with_age_df = pricing.with_age(contexts, get_last_sale_date(contexts))
    return pricing.audit_best_candidates(
        pricing.with_profit_curve(with_age_df, inputs.saved_model(), settings), settings
    )


def demand_shape_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count series whose predicted demand does not decrease with price, and the affected recommendations."""
    return pricing.audit_demand_shapes(Inputs(spark, data_dir, settings).curves())


def demand_at_price(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict demand and profit at each proposed price and compare with the recommended price."""
    inputs = Inputs(spark, data_dir, settings)
    model = inputs.saved_model()
    curves = pricing.with_profit_curve(inputs.contexts(), model, settings)
    return scenarios.evaluate_proposals(inputs.table("price_proposals"), curves, model)


def cost_ratio_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cost_pcts: Sequence[int] = (40, 50, 60, 70, 80),
) -> DataFrame:
    """Report each recommendation's sensitivity to the assumed cost ratio."""
    return scenarios.sweep_cost_ratios(
        Inputs(spark, data_dir, settings).curves(), cost_pcts
    )


def grid_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    grid_steps: Sequence[int] = (5, 25, 49),
    margin_pcts: Sequence[int] = (0, 10, 20),
) -> DataFrame:
    """Compare predicted profit per market across price grids of different resolutions and widths."""
    inputs = Inputs(spark, data_dir, settings)
    return scenarios.sweep_grids(
        inputs.contexts(), inputs.saved_model(), grid_steps, margin_pcts, settings
    )


def single_price_per_sku(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend one price per product across all markets and compare its profit with per-market pricing."""
    return scenarios.recommend_uniform_prices(
        Inputs(spark, data_dir, settings).curves()
    )


def profit_volume_frontier(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the prices on the Pareto frontier of profit and volume."""
    return scenarios.profit_volume_frontier(Inputs(spark, data_dir, settings).curves())


def recommend_with_actual_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend prices using unit costs as of the last sale date, falling back to the assumed cost."""
    inputs = Inputs(spark, data_dir, settings)
    contexts = materialize(inputs.contexts())
    unit_costs = costs.get_costs_as_of(
        inputs.table("unit_costs"), get_last_sale_date(contexts)
    )
    return costs.recommend_at_costs(
        pricing.with_profit_curve(contexts, inputs.saved_model(), settings), unit_costs
    )


def recommend_above_price_floor(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend prices that respect each product's minimum advertised price."""
    inputs = Inputs(spark, data_dir, settings)
    limits = inputs.table("sku_limits")
    return constraints.recommend_above_floor(
        inputs.contexts(), limits, inputs.saved_model(), settings
    )


def recommend_with_guardrails(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    max_move: float = 0.15,
) -> DataFrame:
    """Recommend prices, ignoring price outliers and capping relative changes unless a price floor requires more."""
    inputs = Inputs(spark, data_dir, settings)
    limits = inputs.table("sku_limits")
    model = inputs.saved_model()
    return constraints.recommend_with_guardrails(
        inputs.days(), limits, model, max_move, settings
    )


def recommend_within_supply(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Jointly optimize each product's prices across markets for profit, subject to its daily supply limit."""
    inputs = Inputs(spark, data_dir, settings)
    return supply.recommend_within_supply(inputs.curves(), inputs.table("sku_limits"))


def volume_target_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend prices using the smallest per-unit reward that maintains each market's median-price volume."""
    inputs = Inputs(spark, data_dir, settings)
    return volume.recommend_for_volume_target(
        inputs.contexts(), inputs.saved_model(), settings
    )


def refine_price_search(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refine each recommendation with a coarse-to-fine grid search until the step size is one cent."""
    inputs = Inputs(spark, data_dir, settings)
    return refine_prices(inputs.contexts(), inputs.saved_model(), settings)


def recursive_demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, days: int = 7
) -> DataFrame:
    """Forecast daily demand at the recommended prices, using each day's forecast as input to the next."""
    inputs = Inputs(spark, data_dir, settings)
    return forecast_demand(inputs.days(), inputs.saved_model(), settings, days)
