"""Jobs that train demand models for evaluation, comparison or promotion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricewright.models import selection, storage
from pricewright.models.evaluation import holdout_mae, score_rows
from pricewright.models.features import FEATURES, TARGET, drop_incomplete_rows
from pricewright.models.identity import ProductAwareModel
from pricewright.models.intervals import INTERVAL_QUANTILES, with_prediction_intervals
from pricewright.models.linear import LinearModel, PerProductModel
from pricewright.models.occurrence import predict_sale_probabilities
from pricewright.models.training import fit_demand_model
from pricewright.operators.holdout import TimeSplit, split_by_time
from pricewright.operators.panel import with_prior_qty
from pricewright.plans.inputs import Inputs
from pricewright.plans.stages import MODEL
from pricewright.schemas import BOOLEAN, DOUBLE, LONG, SERIES_DAY_KEYS, record
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.formats import create_local_dataframe
from pricewright.sources.scratch import resolve_output_folder

PROMOTION_SCHEMA = record(
    holdout_rows=LONG,
    saved_mae=DOUBLE,
    new_mae=DOUBLE,
    constant_mae=DOUBLE,
    promoted=BOOLEAN,
    serving_mae=DOUBLE,
)


def _model_path(spark: SparkSession, output_dir: str | None) -> str:
    return f"{resolve_output_folder(spark, output_dir)}/{MODEL}"


def holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train, save and reload the demand model, and score the holdout with the original and reloaded models."""
    split = Inputs(spark, data_dir, settings).training_split()
    path = _model_path(spark, output_dir)
    model = fit_demand_model(split, settings)
    storage.evaluate_and_save(model, split, settings, path)
    reloaded_predictions = storage.load_trained(spark, path).predict(split.holdout)
    predictions = score_rows(
        reloaded_predictions.withColumnRenamed("prediction", "reloaded_prediction"),
        model,
    )
    return predictions.select(
        *SERIES_DAY_KEYS, TARGET, "prediction", "reloaded_prediction", "pred_qty"
    )


def tune_demand_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    depths: Sequence[int] = (4, 6),
    learning_rates: Sequence[float] = (0.06, 0.12),
) -> DataFrame:
    """Tune tree depth and learning rate on a validation period, then refit, evaluate and save the best model."""
    split = Inputs(spark, data_dir, settings).training_split()
    return selection.tune_hyperparameters(
        split, settings, depths, learning_rates, _model_path(spark, output_dir)
    )


def rolling_origin_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, folds: int = 3
) -> DataFrame:
    """Run rolling-origin cross-validation to check whether the demand model's error is stable over time."""
    return selection.evaluate_rolling_origin(
        Inputs(spark, data_dir, settings).training_split(), settings, folds
    )


def compare_learners(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the boosted trees with other learners and with simple baselines on the same holdout."""
    return selection.compare_learners(
        Inputs(spark, data_dir, settings).training_split(), settings
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a demand model and compute permutation feature importance, mainly to check its reliance on price."""
    split = Inputs(spark, data_dir, settings).training_split()
    return selection.permutation_importance(
        split.holdout, fit_demand_model(split, settings), settings.seed
    )


def train_without_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and predict with the current day's quantity excluded from the rolling feature to avoid target leakage."""
    features = ["prior_qty_7" if name == "rolling_qty_7" else name for name in FEATURES]
    columns = ["stock_code", "sale_date", TARGET, *features]
    panel_df = Inputs(spark, data_dir, settings).stored_panel(
        lambda panel: with_prior_qty(panel).select(*columns)
    )
    # Compute the cutoff before dropping each series' first rows so that it matches the other models' cutoff.
    unfiltered_split = split_by_time(panel_df, settings)
    split = TimeSplit(
        drop_incomplete_rows(unfiltered_split.panel, features), unfiltered_split.cutoff
    )
    predictions = fit_demand_model(split, settings, features).predict(split.holdout)
    return predictions.select(*SERIES_DAY_KEYS, "prior_qty_7", TARGET, "prediction")


def train_with_product_identity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a demand model with product identity features, save it with its encodings, and score the holdout."""
    split = Inputs(spark, data_dir, settings).training_split()
    model = ProductAwareModel.train(split, settings, _model_path(spark, output_dir))
    return model.predict(split.holdout).select(
        *SERIES_DAY_KEYS, "sku_train_rows", TARGET, "prediction"
    )


def train_per_sku(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save one demand model per product, with a shared fallback model for products with little history."""
    split = Inputs(spark, data_dir, settings).training_split()
    path = _model_path(spark, output_dir)
    PerProductModel.fit(split, settings.min_obs).save(path)
    predictions = PerProductModel.load(spark, path).predict(split.holdout)
    return predictions.select(
        *SERIES_DAY_KEYS, "sku_train_rows", "model_scope", TARGET, "prediction"
    )


def demand_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return an 80% demand prediction interval for each holdout row."""
    split = Inputs(spark, data_dir, settings).training_split()
    return with_prediction_intervals(split, LinearModel.fit(split)).select(
        *SERIES_DAY_KEYS, "qty", *INTERVAL_QUANTILES
    )


def sale_day_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the probability of at least one sale for each series and holdout day."""
    return predict_sale_probabilities(
        Inputs(spark, data_dir, settings).split(*SERIES_DAY_KEYS, "price")
    )


def promote_better_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a new demand model and promote it only if it outperforms the serving model on the holdout.

    ``output_dir`` is a model registry. An empty registry is initialized with the saved model from ``data_dir``.
    """
    inputs = Inputs(spark, data_dir, settings)
    split = inputs.training_split()
    registry = inputs.model_registry(resolve_output_folder(spark, output_dir))
    saved_mae = holdout_mae(split.holdout, registry.load()).model
    registry.record(registry.current, saved_mae)

    version = f"trained-{len(registry.errors)}"
    new_errors = storage.evaluate_and_save(
        fit_demand_model(split, settings), split, settings, registry.path(version)
    )
    promoted = registry.record(version, new_errors.model)
    metrics = {
        "holdout_rows": new_errors.rows,
        "saved_mae": saved_mae,
        "new_mae": new_errors.model,
        "constant_mae": new_errors.constant,
        "promoted": promoted,
        "serving_mae": holdout_mae(split.holdout, registry.load()).model,
    }
    return create_local_dataframe(spark, [metrics], PROMOTION_SCHEMA)
