"""Run pipeline stages in order, stopping at the first failure, with support for resuming."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pricewright.plans.stages import RECOMMENDATIONS, PricingRun, require_input
from pricewright.sources.files import Journal, fingerprint
from pricewright.sources.formats import MissingInputError, require_write_complete
from pricewright.sources.price_lists import read_price_list

log = logging.getLogger(__name__)

STAGES = ("prepare", "train", "recommend", "evaluate")


@dataclass(frozen=True)
class StageReport:
    """The outcome of a stage, with status 'ok', 'reused', 'failed' or 'not_run'."""

    stage: str
    status: str
    output_rows: int | None = None
    error: Exception | None = None


class RunFailedError(RuntimeError):
    """Raised when a stage fails. The message lists all stage statuses; the cause is the original exception."""


def raise_on_failure(reports: Sequence[StageReport]) -> Sequence[StageReport]:
    """Raise ``RunFailedError`` if any stage failed; otherwise return the reports unchanged."""
    for report in reports:
        if report.error:
            statuses = ", ".join(f"{r.stage}: {r.status}" for r in reports)
            raise RunFailedError(f"{report.error} ({statuses})") from report.error
    return reports


def count_stage_rows(run: PricingRun, stage: str) -> int:
    """Count a stage's panel, training, recommendation or backtest rows. Raise if any of its output is incomplete."""
    if stage == "prepare":
        run.sku_stats()
        return run.panel().count()
    if stage == "train":
        return run.model_metadata().collect()[0].train_rows
    if stage == "recommend":
        require_write_complete(run.spark, run.path(RECOMMENDATIONS))
        return run.recommendations().count()
    run.backtest_summary()
    return run.backtest_detail().count()


def run_stages(
    run: PricingRun,
    source: str | None,
    resume: bool = False,
    stages: Sequence[str] = STAGES,
    price_list_path: str | None = None,
) -> list[StageReport]:
    """Run stages on workbooks or invoice lines and return a report for each. Stages after a failure are skipped.

    The run's journal records the settings and input fingerprints of each completed stage, and None for a stage that
    started but did not finish. Starting a stage invalidates all downstream entries, so ``resume`` never reuses output
    that is incomplete or whose upstream results, input files or stage settings have changed. If ``price_list_path``
    is given, that CSV price list is backtested instead of the recommendations.
    """
    if "prepare" in stages:
        require_input(run.spark, source)
    journal = Journal(run.spark, run.path("journal"))
    signatures = journal.latest({})
    actions = {
        "prepare": lambda: run.prepare(source),
        "train": run.train,
        "recommend": run.recommend,
        "evaluate": lambda: run.evaluate(
            read_price_list(run.spark, price_list_path) if price_list_path else None
        ),
    }
    input_paths = {
        "prepare": [source],
        "recommend": [run.saved_model],
        "evaluate": [run.saved_model, price_list_path],
    }

    def execute_stage(stage: str, signature: dict) -> int:
        stage_index = STAGES.index(stage)
        for upstream in STAGES[:stage_index]:
            if signatures.get(upstream, {}) is None and not (
                upstream == "train" and run.saved_model
            ):
                raise MissingInputError(
                    f"The stage {upstream} did not finish in {run.folder}"
                )
        for stale_stage in STAGES[stage_index:]:
            signatures.pop(stale_stage, None)
        journal.append(signatures | {stage: None})
        actions[stage]()
        row_count, signatures[stage] = count_stage_rows(run, stage), signature
        journal.append(signatures)
        return row_count

    def run_or_reuse_stage(stage: str) -> StageReport:
        fingerprints = [
            fingerprint(run.spark, path) for path in input_paths.get(stage, ()) if path
        ]
        signature = {"settings": run.settings.of_stage(stage), "inputs": fingerprints}
        if resume and signatures.get(stage) == signature:
            try:
                return StageReport(stage, "reused", count_stage_rows(run, stage))
            except MissingInputError as missing_error:
                log.warning("Stage %s has to run again: %s", stage, missing_error)
        try:
            return StageReport(stage, "ok", execute_stage(stage, signature))
        except Exception as error:
            log.error("Stage %s failed: %s", stage, error)
            return StageReport(stage, "failed", error=error)

    reports: list[StageReport] = []
    for stage in stages:
        has_failed = any(report.error for report in reports)
        reports.append(
            StageReport(stage, "not_run") if has_failed else run_or_reuse_stage(stage)
        )
        log.info("Stage %s: %s", stage, reports[-1].status)
    return reports
