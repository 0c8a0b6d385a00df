"""Holdout evaluation of demand models: error metrics, permutation importance and feature drift."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    lead,
    lit,
    log1p,
    pmod,
    rint,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from pricewright.functions.numeric import TOLERANCE, log_demand_to_units
from pricewright.models.base import DemandModel
from pricewright.models.features import FEATURES, NUMERIC_FEATURES, TARGET
from pricewright.operators.holdout import TimeSplit
from pricewright.operators.ordering import OrderedRows
from pricewright.schemas import SERIES_DAY_KEYS

ROWS_PER_SHUFFLE_GROUP = 4_000
DRIFT_DECIMALS = 9


def rolling_mean_prediction() -> Column:
    """Return the baseline prediction: the series' rolling mean quantity, on the log scale."""
    return log1p("rolling_qty_7")


def mae(prediction: Column) -> Column:
    return avg(F.abs(prediction - col(TARGET)))


def rmse(prediction: Column) -> Column:
    return sqrt(avg(F.pow(prediction - col(TARGET), 2)))


def holdout_mae(
    df: DataFrame, model: DemandModel, constant: float | None = None
) -> Row:
    """Return the count ``rows`` and the log-scale MAEs ``model``, ``constant`` and ``rolling`` (None if no rows)."""
    predictions = {
        "model": col("prediction"),
        "constant": lit(constant),
        "rolling": rolling_mean_prediction(),
    }
    metrics = [mae(prediction).alias(name) for name, prediction in predictions.items()]
    return model.predict(df).agg(count("*").alias("rows"), *metrics).collect()[0]


def score_rows(df: DataFrame, model: DemandModel) -> DataFrame:
    """Add the prediction at the observed price, the predicted units and the residual."""
    prediction = col("prediction")
    return model.predict(df).withColumns(
        {
            "pred_qty": log_demand_to_units(prediction),
            "residual": col(TARGET) - prediction,
        }
    )


def errors_by_segment(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics for scored rows, overall and per market, weekday and product."""
    segments = {
        "all": lit("all"),
        "market": col("country_top"),
        "weekday": col("dow").cast("string"),
        "sku": col("stock_code"),
    }
    unpivoted_df = scored_df.withColumns(segments).unpivot(
        ["qty", TARGET, "prediction", "pred_qty"],
        list(segments),
        "segment_type",
        "segment",
    )
    prediction = col("prediction")
    return unpivoted_df.groupBy("segment_type", "segment").agg(
        count("*").alias("holdout_rows"),
        mae(prediction).alias("mae_log"),
        rmse(prediction).alias("rmse_log"),
        avg(prediction - col(TARGET)).alias("bias_log"),
        try_divide(F.sum(F.abs(col("pred_qty") - col("qty"))), F.sum("qty")).alias(
            "wape"
        ),
    )


def with_permuted_columns(
    df: DataFrame, row_count: int, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add ``donor``: a struct of ``columns`` from a random permutation of the rows.

    Rows are hashed into buckets of bounded size and ordered randomly within each. Every row takes the next row's
    values, wrapping around at the end. The hash is a seeded hash of the row key, so task retries are deterministic.
    """
    key_hash = xxhash64(lit(seed), *SERIES_DAY_KEYS)
    num_buckets = max(math.ceil(row_count / ROWS_PER_SHUFFLE_GROUP), 1)
    window = Window.partitionBy(pmod(key_hash, num_buckets)).orderBy(
        key_hash, *SERIES_DAY_KEYS
    )
    values = struct(*columns)
    return df.withColumn(
        "donor", coalesce(lead(values).over(window), first(values).over(window))
    )


def compute_permutation_errors(
    df: DataFrame,
    row_count: int,
    model: DemandModel,
    seed: int,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the model's MAE with each feature permuted in turn, using a single scoring pass."""
    trials_df = with_permuted_columns(df, row_count, features, seed).withColumn(
        "feature", explode(lit(list(features)))
    )
    permuted_cols = {
        name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
        for name in features
    }
    scored_df = model.predict(trials_df.withColumns(permuted_cols))
    return scored_df.groupBy("feature").agg(
        mae(col("prediction")).alias("shuffled_mae")
    )


def feature_drift(
    split: TimeSplit, columns: Sequence[str] = (*NUMERIC_FEATURES, TARGET)
) -> DataFrame:
    """Compute each column's mean shift and exact Kolmogorov-Smirnov distance between training and holdout rows."""
    wide_df = split.panel.select(
        split.in_holdout.alias("held_out"),
        *[col(name).cast("double") for name in columns],
    )
    long_df = wide_df.unpivot("held_out", list(columns), "feature", "value")
    is_holdout = col("held_out")
    train_value = when(~is_holdout, col("value"))
    holdout_value = when(is_holdout, col("value"))
    moments_df = long_df.groupBy("feature").agg(
        avg(train_value).alias("train_mean"),
        avg(holdout_value).alias("holdout_mean"),
        stddev_pop(train_value).alias("train_sd"),
    )

    quantized_value = rint(col("value") * 10**DRIFT_DECIMALS).alias("level")
    counts_df = long_df.groupBy("feature", quantized_value).agg(
        count(train_value).alias("train_count"),
        count(holdout_value).alias("holdout_count"),
    )
    cumulative_counts = OrderedRows.by(counts_df, "feature", "level").accumulate(
        {"train": col("train_count"), "holdout": col("holdout_count")},
        within=["feature"],
    )
    cdf_diff = F.abs(
        try_divide("train", "train_total") - try_divide("holdout", "holdout_total")
    )
    distances_df = cumulative_counts.rows.groupBy("feature").agg(
        F.max(cdf_diff).alias("ks_distance")
    )

    feature_names_df = split.panel.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("feature")
    )
    shift = when(
        col("train_sd") >= TOLERANCE,
        (col("holdout_mean") - col("train_mean")) / col("train_sd"),
    )
    drift_df = feature_names_df.join(moments_df, "feature", "left").withColumn(
        "mean_shift", shift
    )
    return drift_df.join(distances_df, "feature", "left")
