"""Jobs that run the pipeline up to a given stage and return that stage's persisted output."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricewright import schemas
from pricewright.plans.inputs import Inputs
from pricewright.plans.runner import raise_on_failure, run_stages
from pricewright.plans.stages import RECOMMENDATIONS, PricingRun, require_input
from pricewright.schemas import INT, LONG, TEXT, record
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources import files
from pricewright.sources.formats import create_local_dataframe
from pricewright.sources.scratch import resolve_output_folder, new_scratch_path
from pricewright.sources.tables import table_path
from pricewright.sources.workbooks import unpack_uploads

ATTEMPTS_SCHEMA = record(attempt=INT, stage=TEXT, status=TEXT, output_rows=LONG)


def _get_workbook_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the uploaded workbooks into a scratch folder and return its path."""
    inputs = Inputs(spark, data_dir)
    require_input(spark, inputs.path("workbook_files"))
    return unpack_uploads(inputs.table("workbook_files"), new_scratch_path(spark))


def _prepare_run(
    spark: SparkSession, data_dir: str, settings: Settings, output_dir: str | None
) -> PricingRun:
    run = PricingRun(spark, resolve_output_folder(spark, output_dir), settings)
    run.prepare(table_path(data_dir, "invoice_lines"))
    return run


def _with_saved_model(run: PricingRun, data_dir: str) -> PricingRun:
    return replace(run, saved_model=table_path(data_dir, "demand_trees"))


def ingest_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all sheets of the uploaded workbooks into one invoice lines table and record the rejected files."""
    run = PricingRun(spark, resolve_output_folder(spark, output_dir))
    run.ingest(_get_workbook_folder(spark, data_dir))
    return run.lines()


def prepare_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the panel and product statistics for the uploaded workbooks and return them joined on stock code."""
    run = PricingRun(spark, resolve_output_folder(spark, output_dir), settings)
    run.prepare(_get_workbook_folder(spark, data_dir))
    return run.panel().join(run.sku_stats().drop("observations"), "stock_code")


def prepare_panel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Clean the invoice lines and write the daily product-by-market panel with its features."""
    return _prepare_run(spark, data_dir, settings, output_dir).panel()


def train_demand_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit and save the boosted-tree model of log demand, and return its metadata with the holdout error."""
    run = _prepare_run(spark, data_dir, settings, output_dir)
    run.train()
    return run.model_metadata()


def recommend_prices(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend the most profitable price for every product and market with the saved model."""
    run = _with_saved_model(
        _prepare_run(spark, data_dir, settings, output_dir), data_dir
    )
    run.recommend()
    return run.recommendations()


def retrain_and_recommend(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model from the invoice lines, then reload it to recommend prices."""
    run = _prepare_run(spark, data_dir, settings, output_dir)
    run.train()
    run.recommend()
    return run.recommendations()


def backtest_uplift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Summarize the saved model's predicted holdout profit at median and recommended prices."""
    run = _with_saved_model(
        _prepare_run(spark, data_dir, settings, output_dir), data_dir
    )
    run.recommend()
    run.evaluate()
    return run.backtest_summary()


def backtest_price_list(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest the manual price proposals with the saved model and return row-level results."""
    inputs = Inputs(spark, data_dir)
    run = _with_saved_model(
        _prepare_run(spark, data_dir, settings, output_dir), data_dir
    )
    has_proposals = files.exists(spark, inputs.path("price_proposals"))
    prices = (
        inputs.table("price_proposals")
        if has_proposals
        else create_local_dataframe(spark, [], schemas.PRICE_LIST)
    )
    run.evaluate(prices.withColumnRenamed("proposed_price", "recommended_price"))
    return run.backtest_detail()


def retrain_and_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all four stages on the invoice lines and return the row-level backtest of the new model."""
    run = PricingRun(spark, resolve_output_folder(spark, output_dir), settings)
    raise_on_failure(run_stages(run, table_path(data_dir, "invoice_lines")))
    return run.backtest_detail()


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the uploaded workbooks; return the backtest summary with panel and recommendation counts."""
    run = PricingRun(spark, resolve_output_folder(spark, output_dir), settings)
    prepare_report, _, recommend_report, _ = raise_on_failure(
        run_stages(run, _get_workbook_folder(spark, data_dir))
    )
    return run.backtest_summary().select(
        lit(prepare_report.output_rows).cast("bigint").alias("panel_rows"),
        lit(recommend_report.output_rows).cast("bigint").alias("recommendations"),
        "*",
    )


class InterruptedRun(PricingRun):
    """A run whose recommend stage fails after a partial write, used to test failure recovery."""

    def recommend(self) -> None:
        header = ",".join(schemas.RECOMMENDATIONS.names)
        files.write_text(
            self.spark, f"{self.path(RECOMMENDATIONS)}/part-interrupted.csv", header
        )
        raise RuntimeError("pricing was interrupted on purpose")


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a failure in the recommend stage, resume the run, and report stage statuses for both attempts."""
    folder = resolve_output_folder(spark, output_dir)
    source = table_path(data_dir, "invoice_lines")
    interrupted_reports = run_stages(InterruptedRun(spark, folder, settings), source)
    resumed_reports = raise_on_failure(
        run_stages(PricingRun(spark, folder, settings), source, resume=True)
    )
    rows = [
        {
            "attempt": attempt,
            "stage": report.stage,
            "status": report.status,
            "output_rows": report.output_rows,
        }
        for attempt, stage_reports in enumerate(
            [interrupted_reports, resumed_reports], start=1
        )
        for report in stage_reports
    ]
    return create_local_dataframe(spark, rows, ATTEMPTS_SCHEMA)
