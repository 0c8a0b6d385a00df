"""Tests that incremental updates match a full rebuild, regardless of how lines arrive or where a load fails."""

import random
from datetime import timedelta

import numpy as np
import pytest

from pricewright import Settings, schemas
from pricewright.operators.changes import upsert_prices
from pricewright.operators.pricing import build_contexts_from_panel, recommend
from pricewright.plans import streams, updates
from pricewright.plans.inputs import Inputs
from pricewright.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from pricewright.sources.files import Journal
from pricewright.streaming.feeds import await_queries, read_line_stream
from pricewright.streaming.lines import LineRouter, LiveDistinctLines
from pricewright.streaming.panel import LivePanel
from pricewright.streaming.prices import DriftPolicy, LivePrices, SelfTuningPrices
from pricewright.streaming.totals import LiveContexts, LiveDailySales, LiveFloorBreaches
from tests import shop
from tests.compare import assert_tables_equal, run_job_sql

LINES = shop.invoice_lines()
FAST_SETTINGS = Settings(boosting_rounds=2)
LIVE_RESULTS = {
    "stream_daily_sales": lambda inputs, folder: LiveDailySales(inputs.spark, folder),
    "stream_latest_contexts": lambda inputs, folder: LiveContexts(inputs.spark, folder),
    "stream_repeated_lines": lambda inputs, folder: LiveDistinctLines(
        inputs.spark, folder
    ),
    "stream_price_floor_breaches": lambda inputs, folder: LiveFloorBreaches(
        inputs.spark, folder, inputs.table("sku_limits")
    ),
    "stream_reprice": lambda inputs, folder: LivePrices(
        inputs.spark, folder, inputs.saved_model()
    ),
    "prepare_panel": lambda inputs, folder: LivePanel(inputs.spark, folder),
}


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory) -> str:
    """Write a snapshot of the shop data as of two weeks before the latest load and return its directory."""
    cutoff = max(line["loaded_at"] for line in LINES) - timedelta(days=14)
    snapshot = [line for line in LINES if line["loaded_at"] <= cutoff]
    return shop.write_tables(
        tmp_path_factory.mktemp("history"),
        invoice_lines=snapshot,
        demand_trees=shop.demand_trees(),
    )


def align_old_and_new_results(
    history_dir: str, shop_dir: str, job_name: str, keys: list[str]
):
    old, new = (
        run_job_sql(data_dir, job_name).to_pandas().set_index(keys)
        for data_dir in (history_dir, shop_dir)
    )
    return (df.sort_index() for df in old.align(new))


@pytest.mark.parametrize("name", LIVE_RESULTS)
def test_out_of_order_stream_recovers_from_mid_batch_failure(
    spark, shop_dir, tmp_path, monkeypatch, name
):
    shuffled = random.Random(5).sample(LINES, len(LINES))
    for batch_idx in range(2):
        shop.write_tables(
            tmp_path / "inbox" / str(batch_idx), invoice_lines=shuffled[batch_idx::2]
        )
    live = LIVE_RESULTS[name](Inputs(spark, shop_dir), str(tmp_path / "result"))
    stream = read_line_stream(spark, str(tmp_path / "inbox"), max_files_per_batch=1)
    original_append = Journal.append

    def fail_after_first_commit_of_second_batch(journal, entry, number):
        original_append(journal, entry, number)
        if entry["load"] == "batch-1":
            raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(Journal, "append", fail_after_first_commit_of_second_batch)
        await_queries(live.start(stream))
    await_queries(live.start(stream))
    expected = run_job_sql(shop_dir, name)
    assert_tables_equal(live.read().select(expected.column_names), expected)


def test_refresh_panel_reports_changes_and_matches_full_rebuild(
    spark, shop_dir, history_dir, tmp_path
):
    old, new = align_old_and_new_results(
        history_dir, shop_dir, "prepare_panel", SERIES_DAY_KEYS
    )
    changed = ((old - new).abs() > 1e-9).any(axis=1)
    actions = np.select(
        [old.qty.isna(), new.qty.isna(), changed],
        ["inserted", "deleted", "updated"],
        "",
    )
    expected = new.fillna(old)[actions != ""]

    live = LivePanel(spark, str(tmp_path))
    for _ in range(2):
        actual = updates.refresh_panel(
            spark, shop_dir, output_dir=str(tmp_path)
        ).toPandas()
        actual = actual.set_index(SERIES_DAY_KEYS).sort_index()
        assert list(actual.index) == list(expected.index)
        assert list(actual.pop("merge_action")) == list(actions[actions != ""])
        assert actual.values == pytest.approx(expected.values, abs=1e-9, rel=1e-9)
    assert set(actions) == {"", "inserted", "deleted", "updated"}
    assert_tables_equal(live.read(), run_job_sql(shop_dir, "prepare_panel"))
    assert_tables_equal(
        live.sku_stats.read(),
        run_job_sql(shop_dir, "sku_price_stats").select(schemas.SKU_STATS.names),
    )


def test_incremental_load_updates_only_affected_products(spark, shop_dir, tmp_path):
    late_lines = [
        next(line for line in LINES if line["stock_code"] == code)
        for code in ("SIXTY", "007")
    ]
    earlier_lines = [
        line for line in LINES if not any(line is late_line for late_line in late_lines)
    ]
    panel = LivePanel(spark, str(tmp_path / "panel"))
    prices = LivePrices(
        spark, str(tmp_path / "prices"), Inputs(spark, shop_dir).saved_model()
    )
    for live in (panel, prices):
        live.load("earlier", shop.create_lines_df(spark, earlier_lines))
        live.load("late", shop.create_lines_df(spark, late_lines))
    change_counts = dict(panel.changes.read().groupBy("stock_code").count().collect())
    assert (
        change_counts.keys() == {"SIXTY", "007"}
        and change_counts["SIXTY"] == 60
        and change_counts["007"] <= 8
    )
    assert_tables_equal(panel.read(), run_job_sql(shop_dir, "prepare_panel"))
    assert_tables_equal(
        panel.sku_stats.read(),
        run_job_sql(shop_dir, "sku_price_stats").select(schemas.SKU_STATS.names),
    )
    assert_tables_equal(prices.read(), run_job_sql(shop_dir, "recommend_prices"))


def test_upsert_keeps_previous_price_and_is_idempotent(
    spark, shop_dir, history_dir, tmp_path
):
    old, new = align_old_and_new_results(
        history_dir, shop_dir, "recommend_prices", SERIES_KEYS
    )
    before = old.recommended_price
    after = new.recommended_price
    conditions = [before.isna(), after.isna(), (before - after).abs() > 1e-9]
    actions = np.select(conditions, ["inserted", "retired", "repriced"], "same_price")
    for _ in range(2):
        actual = updates.upsert_recommendations(
            spark, shop_dir, output_dir=str(tmp_path)
        ).toPandas()
        actual = actual.set_index(SERIES_KEYS).sort_index()
        assert list(actual.index) == list(new.index)
        assert list(actual.pop("merge_action")) == list(actions)
        assert actual.values == pytest.approx(
            np.column_stack([before, after, new.predicted_profit]), nan_ok=True
        )
    assert len(set(actions)) == 4


def test_subsequent_runs_resume_from_last_load(spark, shop_dir, history_dir, tmp_path):
    for data_dir in (history_dir, shop_dir, history_dir):
        totals = updates.merge_late_lines(
            spark, data_dir, output_dir=str(tmp_path / "totals")
        )
        updates.refresh_panel(spark, data_dir, output_dir=str(tmp_path / "panel"))
    assert_tables_equal(
        totals.drop("merge_action"),
        run_job_sql(shop_dir, "merge_late_lines").drop_columns("merge_action"),
    )
    assert_tables_equal(
        LivePanel(spark, str(tmp_path / "panel")).read(),
        run_job_sql(shop_dir, "prepare_panel"),
    )


@pytest.mark.parametrize(
    "job",
    [
        updates.refresh_panel,
        updates.upsert_recommendations,
        streams.stream_workbook_ingest,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_retired_series_keeps_last_price_until_reinserted(spark):
    price_book = shop.table(
        spark,
        schemas.PRICE_BOOK,
        *[(code, "UK", 3.0, None, None, "retired") for code in "AB"]
    )
    recommendations = shop.table(
        spark, schemas.RECOMMENDATIONS[:5], ("B", "UK", 4.0, 1.0, 2.0)
    )
    expected = [
        ("A", "UK", 3, None, None, "retired"),
        ("B", "UK", None, 4, 2, "inserted"),
    ]
    assert sorted(upsert_prices(price_book, recommendations).collect()) == expected


def test_router_splits_lines_into_clean_and_quarantined(spark, shop_dir, tmp_path):
    streams.stream_clean_lines(spark, shop_dir, output_dir=str(tmp_path))
    router = LineRouter(spark, str(tmp_path))
    expected = run_job_sql(shop_dir, "clean_invoice_lines")
    assert_tables_equal(router.clean_lines().drop("loaded_at"), expected)
    assert router.quarantine().count() == len(LINES) - expected.num_rows
    with pytest.raises(FileExistsError, match="twice"):
        streams.stream_clean_lines(spark, shop_dir, output_dir=str(tmp_path))


def test_drifted_saved_model_is_replaced_and_prices_use_serving_model(
    spark, sample_dir, tmp_path
):
    log = sorted(
        streams.stream_retrain_on_drift(
            spark, sample_dir, FAST_SETTINGS, str(tmp_path)
        ).collect()
    )
    assert [row.load for row in log] == ["batch-0", "batch-1", "batch-2"]
    assert (
        log[0].monitored_model == "saved"
        and log[0].drifted
        and log[-1].serving_model != "saved"
    )
    for row in log:
        assert row.promoted == (
            row.challenger_mae is not None and row.challenger_mae < row.monitored_mae
        )
        assert row.serving_model == (row.load if row.promoted else row.monitored_model)
    inputs = Inputs(spark, sample_dir)
    live = SelfTuningPrices(
        spark, str(tmp_path), inputs.model_registry(str(tmp_path / "registry"))
    )
    assert_tables_equal(
        live.recommendations.read(),
        recommend(build_contexts_from_panel(inputs.panel()), live.registry.load()),
    )


def test_retrains_only_when_demand_drifts(spark, shop_dir, tmp_path):
    rng = random.Random(1)

    def make_lines(start_day: int, end_day: int, elasticity: float):
        days = range(start_day, end_day)
        offers = [
            (str(sku), day, rng.choice([6.0, 8.0, 10.0, 12.0, 15.0]))
            for sku in range(12)
            for day in days
        ]
        lines = [
            shop.line(sku, day, round(40 * (price / 10) ** elasticity), price)
            for sku, day, price in offers
        ]
        return shop.create_lines_df(
            spark,
            [
                line | {"quantity": line["quantity"] + rng.randint(0, 6)}
                for line in lines
            ],
        )

    registry = Inputs(spark, shop_dir).model_registry(str(tmp_path / "registry"))
    settings = Settings(boosting_rounds=2, holdout_weeks=2)
    live = SelfTuningPrices(
        spark, str(tmp_path), registry, settings, DriftPolicy(max_growth=1.5)
    )
    loads = {
        "1-start": make_lines(0, 80, -1),
        "2-same": make_lines(80, 100, -1),
        "3-new": make_lines(100, 200, -3),
    }
    for load_id in [*loads, "3-new"]:
        live.load(load_id, loads[load_id])
    outcomes = [
        (row.drifted, row.serving_model) for row in sorted(live.read().collect())
    ]
    assert outcomes == [(True, "1-start"), (False, "1-start"), (True, "3-new")]
