"""Prediction intervals for daily demand."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    floor,
    lit,
    percentile_approx,
    try_element_at,
)

from pricewright.functions.numeric import log_demand_to_units
from pricewright.models.base import DemandModel
from pricewright.models.evaluation import score_rows
from pricewright.operators.holdout import TimeSplit

INTERVAL_QUANTILES = {"qty_low": 0.1, "qty_mid": 0.5, "qty_high": 0.9}
# Residuals are binned by predicted log demand. Even the largest quantities produce fewer than 200 bins.
PREDICTION_BIN_WIDTH = 0.25
# Weight, in rows, of the pooled quantiles when they are blended with a bin's own quantiles.
POOLED_WEIGHT = 100


def _prediction_bin() -> Column:
    return floor(col("prediction") / PREDICTION_BIN_WIDTH)


def residual_quantiles(train_df: DataFrame, model: DemandModel) -> Column:
    """Return the ``INTERVAL_QUANTILES`` of the training residuals for the bin containing a row's ``prediction``.

    Quantiles are approximated with mergeable sketches and shrunk towards the pooled ones, more so for smaller bins.
    """
    quantiles = percentile_approx("residual", list(INTERVAL_QUANTILES.values()))
    binned_df = score_rows(train_df, model).withColumn("band", _prediction_bin())
    stats_by_bin = {
        row[0]: row[1:]
        for row in binned_df.rollup("band").agg(count("*"), quantiles).collect()
    }
    _, pooled_quantiles = stats_by_bin.pop(None)
    map_entries = []
    for bin_index, (row_count, bin_quantiles) in stats_by_bin.items():
        blended = np.average(
            [bin_quantiles, pooled_quantiles],
            axis=0,
            weights=[row_count, POOLED_WEIGHT],
        )
        map_entries += [lit(bin_index).cast("bigint"), lit(blended.tolist())]
    return coalesce(
        try_element_at(create_map(*map_entries), _prediction_bin()),
        lit(pooled_quantiles),
    )


def with_prediction_intervals(split: TimeSplit, model: DemandModel) -> DataFrame:
    """Return the holdout rows with an 80% prediction interval and a median, in whole units.

    Interval width is estimated per demand level, since residual variance differs between slow and fast sellers.
    It is based on the training residuals, so the model should be simple enough not to overfit.
    """
    offsets = residual_quantiles(split.train, model)
    bounds = [
        F.round(log_demand_to_units(col("prediction") + offsets[i])).cast("bigint")
        for i in range(len(INTERVAL_QUANTILES))
    ]
    return model.predict(split.holdout).withColumns(
        dict(zip(INTERVAL_QUANTILES, bounds))
    )
