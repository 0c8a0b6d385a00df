"""Jobs that evaluate the saved model and its recommendations on the holdout period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.models import evaluation
from pricewright.models.base import DemandModel
from pricewright.operators import backtest, causal
from pricewright.operators.holdout import TimeSplit, date_literal
from pricewright.operators.pricing import build_contexts_from_panel, recommend
from pricewright.plans.inputs import Inputs
from pricewright.schemas import SERIES_DAY_KEYS
from pricewright.settings import DEFAULTS, Settings


def _build_holdout_with_recommendations(
    split: TimeSplit, model: DemandModel, settings: Settings
) -> DataFrame:
    recommendations = recommend(build_contexts_from_panel(split.panel), model, settings)
    return backtest.attach_recommendations(
        backtest.build_holdout(split, settings), recommendations
    )


def backtest_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each holdout row's demand and profit at the baseline and recommended prices with the saved model."""
    inputs = Inputs(spark, data_dir, settings)
    model = inputs.saved_model()
    return backtest.backtest_detail(
        _build_holdout_with_recommendations(inputs.split(), model, settings), model
    )


def score_saved_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Batch-score the full panel with the saved demand model."""
    inputs = Inputs(spark, data_dir, settings)
    scored = evaluation.score_rows(inputs.panel(), inputs.saved_model())
    return scored.select(*SERIES_DAY_KEYS, "qty", "prediction", "pred_qty", "residual")


def holdout_error_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the saved model's holdout error overall and by market, weekday and product."""
    inputs = Inputs(spark, data_dir, settings)
    return evaluation.errors_by_segment(
        evaluation.score_rows(inputs.split().holdout, inputs.saved_model())
    )


def holdout_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the backtest input: holdout rows with each product's baseline price and assumed cost."""
    split = Inputs(spark, data_dir, settings).split(*SERIES_DAY_KEYS, "qty", "price")
    return backtest.build_holdout(split, settings).select(
        *SERIES_DAY_KEYS,
        date_literal(split.cutoff).alias("cutoff_date"),
        "qty",
        "price",
        "baseline_price",
        "median_price_all",
        "unit_cost_assumed",
    )


def price_response_curve(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    price_pcts: Sequence[int] = (70, 80, 90, 100, 110, 120, 130),
) -> DataFrame:
    """Simulate each market's volume, revenue and profit when all prices are scaled by the same percentage."""
    inputs = Inputs(spark, data_dir, settings)
    return backtest.simulate_price_response(
        backtest.build_holdout(inputs.split(), settings),
        inputs.saved_model(),
        price_pcts,
    )


def uplift_by_market_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate the backtest's model-implied uplift by market and week."""
    return backtest.summarize_weekly_uplift(backtest_detail(spark, data_dir, settings))


def uplift_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the distribution and concentration of uplift across the products in each market."""
    return backtest.uplift_distribution(backtest_detail(spark, data_dir, settings))


def backtest_as_of_cutoff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest recommendations built only from pre-holdout rows to measure look-ahead bias."""
    inputs = Inputs(spark, data_dir, settings)
    split = inputs.split()
    model = inputs.saved_model()
    hindsight_recs, as_of_recs = (
        recommend(build_contexts_from_panel(df), model, settings)
        for df in (split.panel, split.train)
    )
    return backtest.compute_hindsight_gap(
        backtest.build_holdout(split, settings), model, hindsight_recs, as_of_recs
    )


def predicted_vs_realised_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and realised holdout profit at the actual prices charged."""
    inputs = Inputs(spark, data_dir, settings)
    return backtest.compare_with_actuals(
        backtest.build_holdout(inputs.split(), settings), inputs.saved_model()
    )


def causal_price_uplift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the uplift of recommended prices from observed price changes rather than model predictions."""
    inputs = Inputs(spark, data_dir, settings)
    split = inputs.split()
    model = inputs.saved_model()
    elasticities = causal.estimate_elasticities(split.train)
    return causal.estimated_uplift(
        _build_holdout_with_recommendations(split, model, settings), elasticities, model
    )
