"""Jobs that analyze the daily panel without a demand model."""

from pyspark.sql import DataFrame, SparkSession

from pricewright import schemas
from pricewright.models import evaluation, features
from pricewright.operators import (
    baskets,
    cleaning,
    elasticity,
    history,
    holdout,
    panel,
    pricing,
)
from pricewright.plans.inputs import Inputs
from pricewright.plans.stages import SKU_STATS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.formats import write_parquet
from pricewright.sources.scratch import materialize, resolve_output_folder


def sku_price_stats(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each product's minimum, maximum and median daily price, and the unit cost assumed from the median."""
    stats = panel.sku_price_stats(Inputs(spark, data_dir, settings).panel())
    stats_with_cost = stats.withColumn(
        "unit_cost_assumed", pricing.unit_cost("median_price", settings)
    )
    return write_parquet(
        stats_with_cost, f"{resolve_output_folder(spark, output_dir)}/{SKU_STATS}"
    )


def stage_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows each pipeline stage would process, without training or pricing."""
    return holdout.stage_counts(
        Inputs(spark, data_dir, settings).split(*schemas.SERIES_DAY_KEYS)
    )


def latest_contexts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest pricing context per product and market, with its age and the product's price range."""
    contexts = materialize(Inputs(spark, data_dir, settings).contexts())
    value_cols = [
        "price",
        "dow",
        "month",
        "is_weekend",
        *panel.ROLLING_MEANS,
        *schemas.PRICE_RANGE.names,
    ]
    contexts_with_age = pricing.with_age(contexts, holdout.get_last_sale_date(contexts))
    return contexts_with_age.select(*schemas.SERIES_DAY_KEYS, "age_days", *value_cols)


def price_outlier_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find daily price outliers (likely typos) that widen a product's price grid, and the range excluding them."""
    return history.find_price_outliers(Inputs(spark, data_dir, settings).panel())


def price_change_response(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List large price changes with the demand observed before and after each."""
    return history.detect_price_changes(Inputs(spark, data_dir, settings).panel())


def calendar_filled_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Gap-fill each series with zero-sales days and compute rolling demand over calendar days."""
    return history.fill_calendar(Inputs(spark, data_dir, settings).panel())


def sku_price_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a log-log demand regression for each product."""
    return elasticity.estimate_product_elasticities(
        Inputs(spark, data_dir, settings).panel()
    )


def fixed_effects_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each market's price elasticity with product and week fixed effects."""
    log_panel = (
        Inputs(spark, data_dir, settings)
        .panel()
        .select(*schemas.SERIES_DAY_KEYS, "log_price", "log_qty")
    )
    return elasticity.estimate_market_elasticities(materialize(log_panel))


def cross_price_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate cross-price effects on each product's demand from its most frequently co-purchased products."""
    inputs = Inputs(spark, data_dir, settings)
    daily_panel = materialize(
        inputs.panel().select(*schemas.SERIES_DAY_KEYS, "price", "log_price", "log_qty")
    )
    return baskets.cross_price_effects(
        baskets.find_top_companions(
            cleaning.clean_lines(inputs.lines(), settings), daily_panel
        ),
        daily_panel,
    )


def model_feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the panel by time and build the model input: standardized features and market indicators."""
    return features.build_feature_matrix(
        Inputs(spark, data_dir, settings).split(), markets=settings.top_countries + 1
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure feature and target drift between the training and holdout periods."""
    return evaluation.feature_drift(Inputs(spark, data_dir, settings).split())
