import json
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col

from pricewright import Settings, cli, schemas
from pricewright.operators.pricing import build_contexts_from_panel
from pricewright.plans import runs
from pricewright.plans.runner import RunFailedError, run_stages
from pricewright.plans.stages import PricingRun
from pricewright.schemas import SERIES_KEYS, SERIES_DAY_KEYS
from pricewright.sources.formats import MissingInputError
from tests import shop
from tests.compare import assert_tables_equal, run_job_sql
from tests.xlsx_files import lines_to_sheet, build_upload_rows, build_workbook

FAST_SETTINGS = Settings(boosting_rounds=2)


def get_statuses(reports) -> list[str]:
    return [report.status for report in reports]


def get_part_file_mtimes(folder: str) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@pytest.fixture(scope="module")
def source(shop_dir) -> str:
    return f"{shop_dir}/invoice_lines.parquet"


@pytest.fixture(scope="module")
def finished(spark, shop_dir, tmp_path_factory) -> PricingRun:
    run_dir = str(tmp_path_factory.mktemp("run"))
    runs.retrain_and_backtest(spark, shop_dir, FAST_SETTINGS, run_dir)
    return PricingRun(spark, run_dir, FAST_SETTINGS)


def copy_run(run: PricingRun, tmp_path: Path, *exclude_patterns: str) -> PricingRun:
    shutil.copytree(
        run.folder, tmp_path / "copy", ignore=shutil.ignore_patterns(*exclude_patterns)
    )
    return replace(run, folder=str(tmp_path / "copy"))


def test_recommendations_match_best_candidates_of_trained_model(
    spark, shop_dir, finished
):
    grid = spark.createDataFrame(run_job_sql(shop_dir, "profit_curves")).select(
        *SERIES_KEYS, "candidate_price"
    )
    scored = finished.model().demand_at_price(
        build_contexts_from_panel(finished.panel()).join(grid, SERIES_KEYS),
        col("candidate_price"),
        "demand",
    )
    points = scored.toPandas().eval(
        "profit = (candidate_price - 0.6 * median_price) * demand"
    )
    tied = points[
        points.profit >= points.groupby(SERIES_KEYS).profit.transform("max") - 1e-9
    ]
    expected = (
        tied.sort_values("candidate_price")
        .groupby(SERIES_KEYS)[["candidate_price", "demand", "profit"]]
        .first()
    )
    actual = finished.recommendations().toPandas().set_index(SERIES_KEYS).sort_index()
    assert list(actual.index) == list(expected.index)
    assert actual.values[:, :3] == pytest.approx(expected.values)
    assert_tables_equal(
        runs.retrain_and_recommend(spark, shop_dir, FAST_SETTINGS),
        finished.recommendations(),
    )


def test_backtest_evaluates_all_holdout_rows_at_stored_recommended_price(
    spark, shop_dir, finished
):
    baselines = run_job_sql(shop_dir, "holdout_baselines")
    columns = [*SERIES_DAY_KEYS, "price", "baseline_price"]
    detail = finished.backtest_detail()
    assert_tables_equal(detail.select(columns), baselines.select(columns))
    assert detail.join(
        finished.recommendations(), [*SERIES_KEYS, "recommended_price"], "left_anti"
    ).isEmpty()
    joined = detail.toPandas().merge(
        baselines.select([*SERIES_DAY_KEYS, "unit_cost_assumed"]).to_pandas()
    )
    base_margin = joined.baseline_price.fillna(joined.price) - joined.unit_cost_assumed
    assert list(joined.base_profit) == pytest.approx(
        list(base_margin * joined.pred_qty_baseline)
    )
    summary = finished.backtest_summary().first()
    assert summary[1:4] == pytest.approx(
        (len(joined), joined.base_profit.sum(), joined.reco_profit.sum())
    )


def test_recommendations_csv_is_sorted_by_profit_descending(finished):
    part_files = sorted(Path(finished.path("recommendations")).glob("*.csv"))
    written = pd.concat(
        pd.read_csv(part, dtype={"stock_code": str}, keep_default_na=False)
        for part in part_files
    )
    assert list(written.columns) == schemas.RECOMMENDATIONS.names
    assert written.predicted_profit.is_monotonic_decreasing
    assert {"007", "7", "", " pad ", 'a,"b"\n', "nan"} <= set(written.stock_code)


def test_summary_json_keeps_null_fields(spark, empty_dir, tmp_path):
    runs.backtest_uplift(spark, empty_dir, output_dir=str(tmp_path))
    summary = json.loads(
        "".join(part.read_text() for part in tmp_path.glob("backtest_summary/*.json"))
    )
    assert summary == dict.fromkeys(schemas.BACKTEST_SUMMARY.names, 0) | {
        "uplift_pct_vs_baseline": None
    }


def test_resumed_run_matches_uninterrupted_run(
    spark, shop_dir, shop_panel, finished, tmp_path
):
    panel_count = len(shop_panel)
    holdout_count = shop_panel.is_holdout.sum()
    assert runs.resume_stopped_run(
        spark, shop_dir, FAST_SETTINGS, str(tmp_path)
    ).collect() == [
        (1, "prepare", "ok", panel_count),
        (1, "train", "ok", panel_count - holdout_count),
        (1, "recommend", "failed", None),
        (1, "evaluate", "not_run", None),
        (2, "prepare", "reused", panel_count),
        (2, "train", "reused", panel_count - holdout_count),
        (2, "recommend", "ok", shop_panel.groupby(SERIES_KEYS).ngroups),
        (2, "evaluate", "ok", holdout_count),
    ]
    assert_tables_equal(
        PricingRun(spark, str(tmp_path)).backtest_detail(), finished.backtest_detail()
    )


def test_resume_rewrites_only_missing_and_downstream_outputs(
    finished, source, tmp_path
):
    run = copy_run(finished, tmp_path, "recommendations")
    upstream_mtimes = get_part_file_mtimes(run.path("panel")) | get_part_file_mtimes(
        run.path("model")
    )
    assert get_statuses(run_stages(run, source, resume=True)) == [
        "reused",
        "reused",
        "ok",
        "ok",
    ]
    all_mtimes = get_part_file_mtimes(run.folder)
    assert upstream_mtimes.items() <= all_mtimes.items()
    assert get_statuses(run_stages(run, source, resume=True)) == ["reused"] * 4
    assert get_part_file_mtimes(run.folder) == all_mtimes


def test_rebuilt_panel_or_changed_settings_invalidate_outputs(
    finished, source, tmp_path
):
    run = copy_run(finished, tmp_path)
    high_cost_run = replace(run, settings=replace(FAST_SETTINGS, cost_ratio=0.9))
    assert get_statuses(
        run_stages(high_cost_run, None, resume=True, stages=["evaluate"])
    ) == ["ok"]
    assert get_statuses(run_stages(run, source, stages=["prepare"])) == ["ok"]
    assert get_statuses(run_stages(run, source, resume=True)) == [
        "reused",
        "ok",
        "ok",
        "ok",
    ]
    assert_tables_equal(run.backtest_detail(), finished.backtest_detail())


def test_resume_reruns_stage_when_its_settings_or_input_change(
    finished, source, tmp_path
):
    run = copy_run(finished, tmp_path)
    high_cost_run = replace(run, settings=replace(FAST_SETTINGS, cost_ratio=0.9))
    assert get_statuses(run_stages(high_cost_run, source, resume=True)) == [
        "reused",
        "reused",
        "ok",
        "ok",
    ]
    (tmp_path / "lines").mkdir()
    for name in ("first", "second"):
        shutil.copy(source, tmp_path / "lines" / f"{name}.parquet")
        reports = [
            run_stages(run, str(tmp_path / "lines"), resume=True, stages=["prepare"])[0]
            for _ in range(2)
        ]
        assert get_statuses(reports) == ["ok", "reused"]


@pytest.mark.parametrize(
    ("stage", "needed"),
    [("train", "panel"), ("recommend", "sku_stats"), ("evaluate", "model")],
)
def test_stage_error_includes_missing_input_path(finished, tmp_path, stage, needed):
    run = copy_run(finished, tmp_path, needed)
    (report,) = run_stages(run, None, stages=[stage])
    assert report.status == "failed" and isinstance(report.error, MissingInputError)
    assert run.path(needed) in str(report.error)


def test_evaluate_uses_observed_prices_if_recommendations_missing_and_fails_if_incomplete(
    finished, tmp_path
):
    run = copy_run(finished, tmp_path, "recommendations")
    run.evaluate()
    assert (
        run.backtest_detail().where("recommended_price = price").count()
        == finished.backtest_detail().count()
    )
    run_stages(runs.InterruptedRun(run.spark, run.folder), None, stages=["recommend"])
    with pytest.raises(MissingInputError, match="recommendations"):
        run.evaluate()
    (report,) = run_stages(run, None, stages=["evaluate"])
    assert "recommend did not finish" in str(report.error)


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        run_stages(PricingRun(spark, str(tmp_path / "run")), str(tmp_path / "nowhere"))
    with pytest.raises(MissingInputError, match="workbook_files"):
        runs.run_all_stages(spark, str(tmp_path), output_dir=str(tmp_path / "run"))
    assert list(tmp_path.iterdir()) == []


def test_all_stages_run_from_workbooks_and_rerun_overwrites_output(spark, tmp_path):
    def run_pipeline(num_days: int):
        lines = [
            shop.line(day=day, quantity=9 - day % 5, unit_price=5 + day % 5)
            for day in range(num_days)
        ]
        data_dir = shop.write_tables(
            tmp_path / str(num_days),
            workbook_files=build_upload_rows(
                build_workbook(lines_to_sheet(lines)), b""
            ),
        )
        return runs.run_all_stages(
            spark, data_dir, FAST_SETTINGS, str(tmp_path / "run")
        ).first()

    assert run_pipeline(200)[:4] == (200, 1, 56, 56)
    assert run_pipeline(150)[:4] == (150, 1, 56, 56)
    with pytest.raises(
        RunFailedError,
        match="no training rows.*prepare: ok, train: failed, recommend: not_run",
    ):
        run_pipeline(30)


def test_cli_recommends_prices_with_saved_model(
    spark, shop_dir, source, tmp_path, capsys
):
    model_path = f"{shop_dir}/demand_trees.parquet"
    assert (
        cli.main(
            ["run", "--input", source, "--output", str(tmp_path), "--model", model_path]
        )
        == 0
    )
    stage_statuses = [line.split()[:2] for line in capsys.readouterr().out.splitlines()]
    assert stage_statuses == [
        ["prepare", "ok"],
        ["recommend", "ok"],
        ["evaluate", "ok"],
    ]
    assert_tables_equal(
        PricingRun(spark, str(tmp_path)).backtest_summary(),
        run_job_sql(shop_dir, "backtest_uplift"),
    )
    assert cli.main(["run", "--output", str(tmp_path), "--stages", "recommend"]) == 1


def test_cli_passes_settings_to_job(spark, shop_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            [
                "job",
                "country_buckets",
                "--data",
                shop_dir,
                "--top-countries",
                "1",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert {row.country_top for row in spark.read.parquet(output_path).collect()} == {
        "Avalon",
        "Other",
    }
