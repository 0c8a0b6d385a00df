"""Jobs that replay the input tables through the streaming queries for backfills or testing.

Each table is replayed in three batches, with a query restart before the last. To stream from a live input folder
instead, call ``start`` on the classes in ``pricewright.streaming``.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.plans.inputs import Inputs
from pricewright.schemas import COUNTRY_DAY_KEYS
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources import files
from pricewright.sources.scratch import resolve_output_folder
from pricewright.sources.workbooks import WorkbookFolder
from pricewright.streaming.feeds import read_line_stream, replay_lines, replay_uploads
from pricewright.streaming.lines import LineRouter, LiveDistinctLines
from pricewright.streaming.live import LiveResult
from pricewright.streaming.prices import DriftPolicy, LivePrices, SelfTuningPrices
from pricewright.streaming.totals import LiveContexts, LiveDailySales, LiveFloorBreaches
from pricewright.streaming.workbooks import WorkbookInbox


def _create_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    folder = resolve_output_folder(spark, output_dir)
    if files.exists(spark, f"{folder}/checkpoint"):
        raise FileExistsError(
            f"{folder} holds a stream already, and replaying into it would count the input twice"
        )
    return folder


def _replay_and_read(stream: LiveResult | LineRouter, data_dir: str) -> DataFrame:
    replay = replay_lines(Inputs(stream.spark, data_dir).table("invoice_lines"))
    replay.feed(partial(stream.start, read_line_stream(stream.spark, replay.inbox)))
    return stream.read()


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each workbook exactly once as it arrives in a folder, and return a per-file ingestion report."""
    stream = WorkbookInbox(spark, _create_output_folder(spark, output_dir))
    replay = replay_uploads(Inputs(spark, data_dir).table("workbook_files"))
    replay.feed(
        partial(stream.start, WorkbookFolder(spark, replay.inbox, unique_names=True))
    )
    return stream.read()


def stream_clean_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean incoming lines, write valid ones to a table, quarantine invalid ones, and count both."""
    return _replay_and_read(
        LineRouter(spark, _create_output_folder(spark, output_dir), settings), data_dir
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate incoming lines into daily units and weighted prices."""
    totals = _replay_and_read(
        LiveDailySales(spark, _create_output_folder(spark, output_dir), settings),
        data_dir,
    )
    return totals.select(
        *COUNTRY_DAY_KEYS, "line_count", "qty", "price", "last_loaded_at"
    )


def stream_repeated_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect duplicate and redelivered lines on arrival, and measure how much they inflate demand."""
    return _replay_and_read(
        LiveDistinctLines(spark, _create_output_folder(spark, output_dir), settings),
        data_dir,
    )


def stream_latest_contexts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the latest rolling features per product and country, handling out-of-order lines."""
    return _replay_and_read(
        LiveContexts(spark, _create_output_folder(spark, output_dir), settings),
        data_dir,
    )


def stream_price_floor_breaches(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Monitor incoming sales for prices below the minimum advertised price."""
    limits = Inputs(spark, data_dir).table("sku_limits")
    return _replay_and_read(
        LiveFloorBreaches(
            spark, _create_output_folder(spark, output_dir), limits, settings
        ),
        data_dir,
    )


def stream_reprice(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update price recommendations with the saved model as sales lines arrive."""
    model = Inputs(spark, data_dir).saved_model()
    return _replay_and_read(
        LivePrices(spark, _create_output_folder(spark, output_dir), model, settings),
        data_dir,
    )


def stream_retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    policy: DriftPolicy = DriftPolicy(),
) -> DataFrame:
    """Monitor the serving model's error on incoming sales; retrain, promote and reprice when drift is detected."""
    folder = _create_output_folder(spark, output_dir)
    registry = Inputs(spark, data_dir).model_registry(f"{folder}/registry")
    return _replay_and_read(
        SelfTuningPrices(spark, folder, registry, settings, policy), data_dir
    )
