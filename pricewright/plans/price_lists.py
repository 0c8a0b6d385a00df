"""Compare manually edited price lists using one run's stored panel and model."""

import logging
from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from pricewright import schemas
from pricewright.plans.stages import PricingRun
from pricewright.schemas import LONG, TEXT, record
from pricewright.sources.formats import create_local_dataframe
from pricewright.sources.price_lists import InvalidPriceListError, read_price_list
from pricewright.sources.scratch import workspace

log = logging.getLogger(__name__)

LIST_BACKTESTS_SCHEMA = record(
    record(
        list_name=TEXT,
        status=TEXT,
        detail_rows=LONG,
        listed_rows=LONG,
        holdout_days=LONG,
    ),
    schemas.BACKTEST_SUMMARY[2:],
)


def backtest_csv_lists(run: PricingRun, paths: Mapping[str, str]) -> DataFrame:
    """Backtest named CSV price lists, write their detail and summary tables, and return one metrics row per list.

    A list missing a required column is marked 'rejected' and has no metrics; the error is logged and processing
    continues. The holdout and its baseline prices are computed once, when the first list is accepted.
    """

    def backtest_list(name: str, get_holdout: Callable[[], DataFrame]) -> dict:
        try:
            prices = read_price_list(run.spark, paths[name])
        except InvalidPriceListError as error:
            log.error("%s", error)
            return {"list_name": name, "status": "rejected"}
        result = {
            "list_name": name,
            "status": "ok",
            "listed_rows": run.evaluate(prices, name, get_holdout()),
        }
        summary = run.backtest_summary(name).first()
        return result | summary.asDict() | {"detail_rows": summary.holdout_rows}

    with workspace(run.spark) as store:
        get_holdout = cache(lambda: store(run.holdout()))
        return create_local_dataframe(
            run.spark,
            [backtest_list(name, get_holdout) for name in paths],
            LIST_BACKTESTS_SCHEMA,
        )
