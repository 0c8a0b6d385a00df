"""Incremental jobs that update a stored result with the invoice lines loaded since the last run.

Run them repeatedly with the same ``output_dir``. In a new folder, they first backfill the result as of two
weeks before the latest load.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from pricewright import schemas
from pricewright.operators import cleaning
from pricewright.operators.changes import upsert_prices
from pricewright.operators.panel import aggregate_country_days, aggregate_market_days
from pricewright.operators.pricing import build_contexts_from_days, recommend
from pricewright.plans.inputs import Inputs
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources.scratch import resolve_output_folder, workspace
from pricewright.sources.versioned import VersionedTable
from pricewright.streaming.panel import LivePanel
from pricewright.streaming.totals import LiveDailySales

HISTORY_DAYS_BACK = 14


def _get_load_cutoffs(lines: DataFrame, *days_back: int) -> list[str]:
    """Return ISO timestamps ``days_back`` days before the latest ``loaded_at``. Each cutoff is also its load's ID."""
    latest: datetime | None = lines.agg(F.max("loaded_at")).collect()[0][0]
    return (
        [
            (latest - timedelta(days)).isoformat(timespec="microseconds")
            for days in days_back
        ]
        if latest
        else []
    )


def _timestamp_literal(text: str | None) -> Column:
    return lit(text).cast("timestamp_ntz")


def _iter_pending_loads(
    lines: DataFrame, last_load: str | None, cutoffs: Sequence[str]
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each cutoff after the last applied load, with the lines loaded since the previous cutoff."""
    start = last_load or ""
    for cutoff in [cutoff for cutoff in cutoffs if cutoff > start]:
        snapshot_df = lines.filter(col("loaded_at") <= _timestamp_literal(cutoff))
        yield cutoff, (
            snapshot_df.filter(col("loaded_at") > _timestamp_literal(start))
            if start
            else snapshot_df
        )
        start = cutoff


def merge_late_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge new and late-arriving lines into the stored daily totals in weekly batches, without a full rebuild.

    ``merge_action`` records whether the last two weeks of loads inserted a row, updated it or left it unchanged.
    """
    lines = Inputs(spark, data_dir).table("invoice_lines")
    daily_sales = LiveDailySales(
        spark, resolve_output_folder(spark, output_dir), settings
    )
    cutoffs = _get_load_cutoffs(lines, HISTORY_DAYS_BACK, 7, 0)
    for load_id, batch_df in _iter_pending_loads(
        lines, daily_sales.totals.last_load, cutoffs
    ):
        daily_sales.load(load_id, batch_df)
    history_cutoff = _timestamp_literal(min(cutoffs, default=None))
    action = (
        when(col("last_loaded_at") <= history_cutoff, "unchanged")
        .when(col("first_loaded_at") > history_cutoff, "inserted")
        .otherwise("updated")
    )
    return daily_sales.read().select(
        *schemas.COUNTRY_DAY_KEYS,
        "line_count",
        "qty",
        "price",
        action.alias("merge_action"),
    )


def refresh_panel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored panel with new and late-arriving lines, and return the changed rows."""
    lines = Inputs(spark, data_dir).table("invoice_lines")
    panel = LivePanel(spark, resolve_output_folder(spark, output_dir), settings)
    last_load = panel.history.totals.last_load
    cutoffs = (
        _get_load_cutoffs(lines, 0)
        if last_load
        else _get_load_cutoffs(lines, HISTORY_DAYS_BACK, 0)
    )
    for load_id, batch_df in _iter_pending_loads(lines, last_load, cutoffs):
        panel.load(load_id, batch_df)
    return panel.changes.read()


def upsert_recommendations(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert a new pricing run into the stored recommendations, keeping each series' previous price."""
    inputs = Inputs(spark, data_dir)
    lines = inputs.table("invoice_lines")
    model = inputs.saved_model()
    price_book = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/price_book",
        schemas.PRICE_BOOK,
    )
    if cutoffs := (
        _get_load_cutoffs(lines, 0)
        if price_book.last_load
        else _get_load_cutoffs(lines, HISTORY_DAYS_BACK, 0)
    ):
        first_run = coalesce(
            *[
                when(col("loaded_at") <= _timestamp_literal(cutoff), cutoff)
                for cutoff in cutoffs
            ]
        )
        with workspace(spark) as store:
            totals = store(
                aggregate_country_days(
                    cleaning.sales(lines, settings), first_run.alias("first_run")
                )
            )
            for cutoff in cutoffs:
                contexts = build_contexts_from_days(
                    aggregate_market_days(
                        totals.filter(col("first_run") <= cutoff), settings
                    ),
                    settings,
                )
                price_book.merge(
                    cutoff, recommend(contexts, model, settings), upsert_prices
                )
    return price_book.read()
