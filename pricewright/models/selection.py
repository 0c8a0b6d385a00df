"""Tuning, cross-validation and model comparison. Independent fits run concurrently, each giving one row of metrics."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count, count_if, lit

from pricewright.models.evaluation import (
    holdout_mae,
    mae,
    rmse,
    rolling_mean_prediction,
    compute_permutation_errors,
)
from pricewright.models.features import TrainingProfile
from pricewright.models.linear import LinearModel
from pricewright.models.storage import evaluate_and_save
from pricewright.models.training import (
    TrainedModel,
    build_gbt_regressor,
    fit_boosted_models,
    fit_demand_model,
    fit_forest,
)
from pricewright.operators.holdout import TimeSplit
from pricewright.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, record
from pricewright.session import run_concurrently
from pricewright.settings import Settings
from pricewright.sources.formats import create_local_dataframe

TRIALS_SCHEMA = record(
    max_depth=INT,
    learning_rate=DOUBLE,
    fit_rows=LONG,
    validation_rows=LONG,
    validation_mae=DOUBLE,
    constant_mae=DOUBLE,
    chosen=BOOLEAN,
    holdout_mae=DOUBLE,
)
FOLDS_SCHEMA = record(
    fold=INT,
    cutoff_date=DATE,
    train_rows=LONG,
    test_rows=LONG,
    model_mae=DOUBLE,
    constant_mae=DOUBLE,
    rolling_mae=DOUBLE,
)
LEARNERS_SCHEMA = record(
    learner=TEXT, holdout_rows=LONG, mae_log=DOUBLE, rmse_log=DOUBLE, mae_rank=INT
)
IMPORTANCES_SCHEMA = record(
    feature=TEXT,
    holdout_rows=LONG,
    base_mae=DOUBLE,
    shuffled_mae=DOUBLE,
    importance=DOUBLE,
    importance_rank=INT,
)


def tune_hyperparameters(
    split: TimeSplit,
    settings: Settings,
    depths: Sequence[int],
    rates: Sequence[float],
    path: str,
) -> DataFrame:
    """Grid-search tree depth and learning rate, then refit the best model, evaluate it and save it to ``path``.

    Validation uses the last training weeks, never the holdout. Ties go to the lower depth, then the lower rate.
    """
    spark = split.panel.sparkSession
    validation_split = split.earlier(settings.holdout_days)
    param_grid = list(product(sorted(depths), sorted(rates)))
    learners = [
        build_gbt_regressor(replace(settings, max_depth=depth, learning_rate=rate))
        for depth, rate in param_grid
    ]

    def evaluate_trial(model: TrainedModel, depth: int, rate: float) -> dict:
        errors = holdout_mae(validation_split.holdout, model, model.profile.target_mean)
        return {
            "max_depth": depth,
            "learning_rate": rate,
            "fit_rows": model.profile.rows,
            "validation_rows": errors.rows,
            "validation_mae": errors.model,
            "constant_mae": errors.constant,
            "chosen": False,
        }

    models = fit_boosted_models(validation_split, learners, settings)
    trials = run_concurrently(
        spark,
        [
            partial(evaluate_trial, model, *params)
            for model, params in zip(models, param_grid)
        ],
    )
    best_trial = min(trials, key=lambda trial: trial["validation_mae"] or 0.0)
    best_settings = replace(
        settings,
        max_depth=best_trial["max_depth"],
        learning_rate=best_trial["learning_rate"],
    )
    best_trial.update(
        chosen=True,
        holdout_mae=evaluate_and_save(
            fit_demand_model(split, best_settings), split, best_settings, path
        ).model,
    )
    return create_local_dataframe(spark, trials, TRIALS_SCHEMA)


def evaluate_rolling_origin(
    split: TimeSplit, settings: Settings, num_folds: int
) -> DataFrame:
    """Run rolling-origin cross-validation backwards from the holdout. Errors are null without train or test rows."""
    spark = split.panel.sparkSession
    fold_splits = [split]
    while len(fold_splits) < num_folds:
        fold_splits.append(fold_splits[-1].earlier(settings.holdout_days))

    def evaluate_fold(fold: int, fold_split: TimeSplit) -> dict:
        row_counts = fold_split.panel.agg(
            count_if(~fold_split.in_holdout).alias("train_rows"),
            count_if(fold_split.in_holdout).alias("test_rows"),
        ).collect()[0]
        metrics = {
            "fold": fold,
            "cutoff_date": fold_split.cutoff,
            **row_counts.asDict(),
        }
        if all(row_counts):
            model = fit_demand_model(fold_split, settings)
            errors = holdout_mae(fold_split.holdout, model, model.profile.target_mean)
            metrics.update(
                model_mae=errors.model,
                constant_mae=errors.constant,
                rolling_mae=errors.rolling,
            )
        return metrics

    tasks = [
        partial(evaluate_fold, fold, fold_split)
        for fold, fold_split in enumerate(fold_splits, start=1)
    ]
    return create_local_dataframe(spark, run_concurrently(spark, tasks), FOLDS_SCHEMA)


def compare_learners(split: TimeSplit, settings: Settings) -> DataFrame:
    """Rank two baselines and three learners by MAE on the same holdout."""
    spark = split.panel.sparkSession
    holdout_df = split.holdout
    training_mean = TrainingProfile.of(split, features=()).require_rows().target_mean
    predictors = {
        "constant": lambda: holdout_df.withColumn("prediction", lit(training_mean)),
        "rolling_mean": lambda: holdout_df.withColumn(
            "prediction", rolling_mean_prediction()
        ),
        "linear": lambda: LinearModel.fit(split).predict(holdout_df),
        "random_forest": lambda: fit_forest(split, settings).predict(holdout_df),
        "boosted_trees": lambda: fit_demand_model(split, settings).predict(holdout_df),
    }

    def evaluate_learner(learner: str) -> Row:
        prediction = col("prediction")
        metrics = [count("*").alias("holdout_rows"), mae(prediction).alias("mae_log")]
        scored_df = predictors[learner]()
        return scored_df.agg(
            lit(learner).alias("learner"), *metrics, rmse(prediction).alias("rmse_log")
        ).collect()[0]

    results = run_concurrently(
        spark, [partial(evaluate_learner, learner) for learner in predictors]
    )
    ranked = enumerate(
        sorted(results, key=lambda result: (result.mae_log or 0.0, result.learner)),
        start=1,
    )
    return create_local_dataframe(
        spark,
        [{**result.asDict(), "mae_rank": rank} for rank, result in ranked],
        LEARNERS_SCHEMA,
    )


def permutation_importance(
    holdout_df: DataFrame, model: TrainedModel, seed: int
) -> DataFrame:
    """Rank features by the increase in MAE when each is permuted individually across the holdout rows."""
    base_errors = holdout_mae(holdout_df, model)
    permuted_mae = dict(
        compute_permutation_errors(
            holdout_df, base_errors.rows, model, seed, model.features
        ).collect()
    )
    ranked = sorted(
        model.features, key=lambda name: (-permuted_mae.get(name, 0.0), name)
    )
    importances = [
        {
            "feature": name,
            "holdout_rows": base_errors.rows,
            "base_mae": base_errors.model,
            "shuffled_mae": permuted_mae.get(name),
            "importance": (
                permuted_mae[name] - base_errors.model if base_errors.rows else None
            ),
            "importance_rank": rank,
        }
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        holdout_df.sparkSession, importances, IMPORTANCES_SCHEMA
    )
