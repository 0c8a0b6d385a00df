"""Tests that vectorized rolling features in stored panels match the window function implementation."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from pricewright import Settings
from pricewright.operators import panel
from pricewright.plans.runs import prepare_panel
from pricewright.schemas import SERIES_DAY_KEYS
from tests import shop

DAILY_SALES_SCHEMA = (
    "stock_code string, country_top string, sale_date date, qty bigint, price double"
)
PRICES = [2.1, 0.7, 0.0, -3.0, None, 1e12, 0.1, *[None] * 8, 0.3, 5.0]


@pytest.mark.parametrize("min_obs", [0, 6, 7, 1_000])
def test_vectorized_features_match_window_features_in_key_order(spark, min_obs):
    rows = [
        (
            code,
            market,
            date(1969, 12, 20) + timedelta(3 * day),
            7**day + 2**55 * (day == 2),
            price,
        )
        for code, length in {
            "é": 17,
            "": 17,
            "Z": 3,
            "a": 1,
            "\U0001f600": 9,
            "￮": 9,
        }.items()
        for day, price in enumerate(PRICES[:length])
        for market in ("Other", "")
    ]
    daily_df = shop.table(spark, DAILY_SALES_SCHEMA, *reversed(rows))
    settings = Settings(min_obs=min_obs)
    expected = (
        panel.build_panel_from_days(daily_df, settings)
        .orderBy(*SERIES_DAY_KEYS)
        .collect()
    )
    assert (
        panel.build_panel_in_partitions(
            panel.repartition_by_product(daily_df, 1), settings
        ).collect()
        == expected
    )
    assert (
        sorted(
            panel.build_panel_in_partitions(
                panel.repartition_by_product(daily_df, 8), settings
            ).collect()
        )
        == expected
    )


def test_stored_panel_disables_dictionary_encoding_for_rolling_means(spark, tmp_path):
    data_dir = shop.write_tables(
        tmp_path, invoice_lines=[shop.line(day=day) for day in range(100)]
    )
    assert prepare_panel(spark, data_dir, output_dir=str(tmp_path)).count() == 100
    (metadata,) = filter(
        lambda meta: meta.num_rows,
        map(pq.read_metadata, tmp_path.glob("panel/*.parquet")),
    )
    columns = {
        column["path_in_schema"]: column
        for column in metadata.row_group(0).to_dict()["columns"]
    }
    assert "DICTIONARY" in str(columns["stock_code"]["encodings"])
    assert "DICTIONARY" not in str(columns["rolling_price_7"]["encodings"])
