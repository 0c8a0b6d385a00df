"""Tests that jobs avoid redundant input scans and that incremental loads limit I/O to the affected partitions."""

from pathlib import Path

import pytest

from pricewright import Settings
from pricewright.cli import discover_jobs
from pricewright.plans.inputs import Inputs
from pricewright.streaming.lines import LiveDistinctLines
from pricewright.streaming.panel import LivePanel
from pricewright.streaming.prices import DriftPolicy, LivePrices, SelfTuningPrices
from pricewright.streaming.totals import LiveContexts
from tests import shop
from tests.events import traffic

PRODUCTS, DAYS = 960, 8
SHORT_HISTORY_SETTINGS = Settings(min_obs=DAYS)
NEVER = DriftPolicy(max_growth=1e9, max_share_of_rolling=1e9)
PER_PRODUCT_RESULTS = {
    "panel": lambda inputs, folder: LivePanel(
        inputs.spark, folder, SHORT_HISTORY_SETTINGS
    ),
    "contexts": lambda inputs, folder: LiveContexts(
        inputs.spark, folder, SHORT_HISTORY_SETTINGS
    ),
    "prices": lambda inputs, folder: LivePrices(
        inputs.spark, folder, inputs.saved_model(), SHORT_HISTORY_SETTINGS
    ),
    "self_tuning": lambda inputs, folder: SelfTuningPrices(
        inputs.spark,
        folder,
        inputs.model_registry(f"{folder}/registry"),
        SHORT_HISTORY_SETTINGS,
        NEVER,
    ),
}


@pytest.fixture(scope="module")
def history(spark):
    lines = [
        shop.line(str(sku), 31 * day, 1 + (sku + day) % 5)
        for sku in range(PRODUCTS)
        for day in range(DAYS)
    ]
    return shop.create_lines_df(spark, lines)


def list_scratch_folders(spark) -> set[Path]:
    return set(
        Path(spark.conf.get("spark.checkpoint.dir")).glob("pricewright-scratch-*")
    )


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("prepare_panel", 1),
        ("cleaning_funnel", 1),
        ("match_cancellations", 2),
        ("upsert_recommendations", 2),
    ],
)
def test_invoice_lines_scan_count(spark, sample_dir, name, passes):
    line_count = Inputs(spark, sample_dir).lines().count()
    with traffic(spark) as metrics:
        discover_jobs()[name](spark, sample_dir).collect()
    assert metrics.rows_read("invoice_lines") == passes * line_count


@pytest.mark.parametrize("name", PER_PRODUCT_RESULTS)
def test_single_product_load_reads_and_writes_only_its_bucket(
    spark, shop_dir, history, tmp_path, name
):
    live = PER_PRODUCT_RESULTS[name](Inputs(spark, shop_dir), str(tmp_path))
    scratch_dirs = list_scratch_folders(spark)
    live.load("history", history)
    partitions_before = set(tmp_path.glob("*/data/*/part=[0-9]*"))
    with traffic(spark) as metrics:
        live.load("late", shop.create_lines_df(spark, [shop.line("7", 31, 2, 12.0)]))
    (bucket,) = {
        folder.name
        for folder in set(tmp_path.glob("*/data/*/part=[0-9]*")) - partitions_before
    }
    bucketed_locations = [
        loc
        for loc in metrics.rows_by_location
        if "part=" in loc and "part=none" not in loc
    ]
    assert bucketed_locations and all(
        loc.count("part=") == loc.count(bucket) for loc in bucketed_locations
    )
    assert metrics.rows_written < PRODUCTS * DAYS / 10
    assert list_scratch_folders(spark) == scratch_dirs


def test_deduplication_reads_only_fingerprints_in_matching_time_partition(
    spark, history, tmp_path
):
    live = LiveDistinctLines(spark, str(tmp_path))
    live.load("history", history)
    with traffic(spark) as metrics:
        live.load("copy", history.limit(1))
    assert (
        metrics.rows_read("/distinct_lines/"),
        metrics.rows_read("/fingerprints/"),
    ) == (0, PRODUCTS)
    assert live.read().filter("line_count > distinct_lines").select(
        "stock_code"
    ).collect() == [("0",)]
    assert live.lines.read().count() == PRODUCTS * DAYS
