"""Price optimization that meets each market's sales volume target with minimal profit loss."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    signum,
    sort_array,
    transform,
    when,
)

from pricewright.functions.curves import (
    to_recommendation_columns,
    select_best_candidate,
    filter_by_optimal_demand_floor,
)
from pricewright.functions.numeric import TOLERANCE
from pricewright.models.base import DemandModel
from pricewright.operators.pricing import with_profit_curve_and_extra
from pricewright.schemas import SERIES_KEYS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import materialize

# The per-unit volume bonus is discretized into ticks of 1/1000.
TICKS_PER_UNIT = 1_000
MAX_TICK = 1_000 * TICKS_PER_UNIT
VOLUME_TOLERANCE = 1e-6


def _best_candidate_at_tick(tick: Column) -> Column:
    return select_best_candidate(
        "curve", lambda point: point["profit"] + tick / TICKS_PER_UNIT * point["qty"]
    )


def _compute_volume_increments(curves: DataFrame) -> DataFrame:
    """Compute the incremental volume from series switching candidates, per market and bonus tick.

    A series can only switch at a breakpoint where a candidate first beats all lower-quantity candidates, so only
    those ticks are evaluated.
    """

    def compute_breakpoint_tick(point: Column) -> Column:
        def compute_crossover_tick(other: Column) -> Column:
            gain_per_tick = (point["qty"] - other["qty"]) / TICKS_PER_UNIT
            # Ties go to the lower-priced candidate.
            profit_gap = (
                other["profit"]
                - point["profit"]
                + signum(point["grid_idx"] - other["grid_idx"]) * TOLERANCE
            )
            return when(gain_per_tick > 0, profit_gap / gain_per_tick)

        tick = array_max(transform("curve", compute_crossover_tick))
        return ceil(least(greatest(tick, lit(0.0)), lit(float(MAX_TICK))))

    ticks = sort_array(array_distinct(transform("curve", compute_breakpoint_tick)))
    breakpoints = curves.withColumn(
        "curve", filter_by_optimal_demand_floor("curve")
    ).withColumn("ticks", ticks)
    breakpoints = breakpoints.withColumn(
        "volumes", transform("ticks", lambda tick: _best_candidate_at_tick(tick)["qty"])
    )
    exploded = breakpoints.select(
        "country_top",
        "extra",
        "volumes",
        posexplode_outer("ticks").alias("position", "tick"),
    )
    position = col("position")
    return exploded.groupBy("country_top", "tick").agg(
        F.sum(
            get("volumes", position) - coalesce(get("volumes", position - 1), lit(0.0))
        ).alias("added"),
        F.sum(when(position == 0, col("extra.qty"))).alias("target"),
    )


def recommend_for_volume_target(
    contexts: DataFrame, model: DemandModel, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend prices using the smallest per-unit bonus that keeps each market's volume at its median-price level."""
    scored = with_profit_curve_and_extra(contexts, model, settings, col("median_price"))
    curves = materialize(scored.select(*SERIES_KEYS, "curve", "extra"))

    # Each window partition has at most one row per tick, regardless of the market's series count.
    cumulative_window = Window.partitionBy("country_top").orderBy("tick")
    volumes = _compute_volume_increments(curves).withColumns(
        {
            "volume": F.sum("added").over(cumulative_window),
            "target_qty": F.sum("target").over(cumulative_window),
        }
    )
    min_feasible_tick = F.min(
        when(col("volume") >= col("target_qty") - VOLUME_TOLERANCE, col("tick"))
    )
    bonuses = volumes.groupBy("country_top").agg(
        F.max("target_qty").alias("target_qty"),
        coalesce(min_feasible_tick, lit(MAX_TICK)).alias("tick"),
        min_feasible_tick.isNotNull().alias("reached"),
    )

    # Broadcast the bonuses, which have only one row per market.
    selected = curves.join(broadcast(bonuses), "country_top").withColumn(
        "chosen", _best_candidate_at_tick(col("tick"))
    )
    bonus = (col("tick") / TICKS_PER_UNIT).alias("unit_bonus")
    return selected.select(
        *SERIES_KEYS,
        "target_qty",
        bonus,
        "reached",
        *to_recommendation_columns(col("chosen")),
    )
