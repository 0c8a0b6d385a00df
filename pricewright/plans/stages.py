"""The four stages of a pricing run. Each reads the persisted output of upstream stages, so it can run separately."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from pricewright import schemas
from pricewright.functions.numeric import sum_or_zero
from pricewright.models import storage
from pricewright.models.base import DemandModel
from pricewright.models.features import drop_incomplete_rows
from pricewright.models.training import TrainedModel, fit_demand_model
from pricewright.operators import backtest, cleaning, panel, pricing, sheets
from pricewright.operators.holdout import split_by_time
from pricewright.schemas import SERIES_KEYS
from pricewright.session import clone_session_for_size
from pricewright.settings import DEFAULTS, Settings
from pricewright.sources import files, formats, workbooks
from pricewright.sources.formats import MissingInputError
from pricewright.sources.scratch import cached, workspace
from pricewright.sources.tables import read_lines

log = logging.getLogger(__name__)

# Output paths, relative to the run folder.
LINES = "lines"
REJECTED_WORKBOOKS = "rejected_workbooks"
PANEL = "panel"
SKU_STATS = "sku_stats"
MODEL = "model"
RECOMMENDATIONS = "recommendations"
BACKTEST_DETAIL = "backtest_detail"
BACKTEST_SUMMARY = "backtest_summary"
PRICE_LISTS = "price_lists"


def require_input(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise MissingInputError(f"The input {path} does not exist")
    return path


@dataclass(frozen=True)
class PricingRun:
    """A pipeline run that writes all stage outputs under one folder. Rerunning a stage overwrites its output.

    If ``saved_model`` is set, pricing and backtesting use the model at that path instead of one trained in this run.
    """

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS
    saved_model: str | None = None

    def path(self, output: str, list_name: str | None = None) -> str:
        return (
            f"{self.folder}/{PRICE_LISTS}/{list_name}/{output}"
            if list_name
            else f"{self.folder}/{output}"
        )

    def ingest(self, source: str) -> int:
        """Write the lines of valid workbooks and a list of rejected ones; return the number of valid workbooks."""
        scan_session = workbooks.create_scan_session(self.spark)
        workbook_files = workbooks.WorkbookFolder(
            scan_session, require_input(self.spark, source)
        ).read()
        with workspace(self.spark) as materialize:
            records = materialize(
                sheets.parse_workbook_records(
                    workbooks.decode_workbooks(workbook_files)
                )
            )
            with cached(sheets.validate_workbook_records(records)) as statuses:
                total, valid = statuses.agg(
                    F.count("*"), count_if(col("status") == sheets.STATUS_OK)
                ).collect()[0]
                formats.write_parquet(
                    sheets.filter_rejected_workbooks(statuses),
                    self.path(REJECTED_WORKBOOKS),
                )
                formats.write_parquet(
                    sheets.filter_valid_workbook_lines(records, statuses),
                    self.path(LINES),
                )
        log.info(
            "Ingested %d of %d workbooks; the others are listed in %s",
            valid,
            total,
            REJECTED_WORKBOOKS,
        )
        return valid

    def prepare(self, source: str) -> None:
        """Stage 1: build and write the panel and product statistics from workbooks or a Parquet table of lines."""
        if workbooks.is_workbook_source(self.spark, require_input(self.spark, source)):
            if not self.ingest(source):
                raise ValueError(
                    f"No workbook in {source} is usable; see {self.path(REJECTED_WORKBOOKS)}"
                )
            source = self.path(LINES)
        tuned_session = clone_session_for_size(
            self.spark, files.get_total_bytes(self.spark, source)
        )
        sales = cleaning.sales(read_lines(tuned_session, source), self.settings)
        with workspace(tuned_session) as materialize:
            sorted_panel = panel.build_sorted_panel(
                materialize(panel.aggregate_country_days(sales)), self.settings
            )
            saved_panel = formats.write_parquet(
                sorted_panel, self.path(PANEL), panel.HIGH_CARDINALITY_COLUMNS
            )
        stats = formats.write_parquet(
            panel.sku_price_stats(saved_panel), self.path(SKU_STATS)
        )
        row_count, product_count = stats.agg(
            sum_or_zero("observations"), F.count("*")
        ).collect()[0]
        log.info(
            "Prepared %d panel rows for %d products in %s",
            row_count,
            product_count,
            self.path(PANEL),
        )

    def train(self) -> TrainedModel:
        """Stage 2: fit the demand model on the training period, evaluate it on the holdout and save it."""
        split = split_by_time(drop_incomplete_rows(self.panel()), self.settings)
        model = fit_demand_model(split, self.settings)
        errors = storage.evaluate_and_save(
            model, split, self.settings, self.path(MODEL)
        )
        log.info(
            "Trained on %d rows; mean absolute log error %s on %d",
            model.profile.rows,
            errors.model,
            errors.rows,
        )
        return model

    def recommend(self) -> None:
        """Stage 3: write the most profitable price for each series to CSV, sorted by descending predicted profit."""
        contexts = pricing.attach_sku_stats(
            panel.get_latest_context(self.panel()), self.sku_stats()
        )
        # Cache because a global sort samples its input first, which would score every candidate twice.
        with cached(
            pricing.recommend(contexts, self.model(), self.settings)
        ) as best_prices:
            count = best_prices.count()
            formats.write_csv(
                best_prices.orderBy(desc("predicted_profit"), *SERIES_KEYS),
                self.path(RECOMMENDATIONS),
            )
        log.info("Recommended %d prices in %s", count, self.path(RECOMMENDATIONS))

    def evaluate(
        self,
        prices: DataFrame | None = None,
        list_name: str | None = None,
        holdout: DataFrame | None = None,
    ) -> int:
        """Stage 4: backtest a price list (by default the run's recommendations) and write the detail and summary.

        Return the number of rows matched to a listed price. Unmatched rows (all rows if there is no list) fall back
        to their observed price. If ``list_name`` is given, results are written to a separate folder for that list.
        Pass a materialized ``holdout`` to reuse it across several lists.
        """
        holdout = self.holdout() if holdout is None else holdout
        model = self.model()
        if prices is None:
            joined = backtest.attach_recommendations(
                holdout, backtest.deduplicate_recommendations(self.recommendations())
            )
        else:
            joined = backtest.attach_price_list(holdout, prices)
        flagged = joined.withColumn("listed", col("recommended_price").isNotNull())
        with cached(backtest.backtest_detail(flagged, model, "listed")) as detail:
            formats.write_csv(
                detail.drop("listed"), self.path(BACKTEST_DETAIL, list_name)
            )
            formats.write_json(
                backtest.summarize_uplift(detail),
                self.path(BACKTEST_SUMMARY, list_name),
            )
            matched_count = detail.filter("listed").count()
        log.info(
            "Backtested the last %d days, %d rows of them at a listed price",
            self.settings.holdout_days,
            matched_count,
        )
        return matched_count

    def holdout(self) -> DataFrame:
        """Return the holdout rows with baseline prices and costs. Join parallelism scales with the panel size."""
        tuned_run = replace(
            self,
            spark=clone_session_for_size(
                self.spark, files.get_total_bytes(self.spark, self.path(PANEL))
            ),
        )
        return backtest.build_holdout(
            split_by_time(tuned_run.panel(), self.settings),
            self.settings,
            tuned_run.sku_stats(),
        )

    def lines(self) -> DataFrame:
        return formats.read_parquet(
            self.spark, self.path(LINES), schemas.WORKBOOK_LINES
        )

    def rejected_workbooks(self) -> DataFrame:
        return formats.read_parquet(
            self.spark, self.path(REJECTED_WORKBOOKS), schemas.WORKBOOK_VERDICTS
        )

    def panel(self) -> DataFrame:
        return formats.read_parquet(self.spark, self.path(PANEL), schemas.PANEL)

    def sku_stats(self) -> DataFrame:
        return formats.read_parquet(self.spark, self.path(SKU_STATS), schemas.SKU_STATS)

    def model(self) -> DemandModel:
        """Load the model used for pricing and backtesting."""
        if self.saved_model:
            return storage.load_model(self.spark, self.saved_model)
        return storage.load_trained(self.spark, self.path(MODEL))

    def model_metadata(self) -> DataFrame:
        return storage.read_metadata(self.spark, self.path(MODEL))

    def recommendations(self) -> DataFrame:
        """Read the recommendations. Return an empty DataFrame if none exist; raise if the write was incomplete."""
        path = self.path(RECOMMENDATIONS)
        if files.exists(self.spark, path):
            formats.require_write_complete(self.spark, path)
        return formats.read_csv(self.spark, path, schemas.RECOMMENDATIONS)

    def backtest_detail(self, list_name: str | None = None) -> DataFrame:
        path = formats.require_write_complete(
            self.spark, self.path(BACKTEST_DETAIL, list_name)
        )
        return formats.read_csv(self.spark, path, schemas.BACKTEST_DETAIL)

    def backtest_summary(self, list_name: str | None = None) -> DataFrame:
        return formats.read_json(
            self.spark, self.path(BACKTEST_SUMMARY, list_name), schemas.BACKTEST_SUMMARY
        )
