"""Test that product features are added to the training rows with a single join."""

import pytest

from pricewright import Settings
from pricewright.models.features import NUMERIC_FEATURES, TrainingProfile
from pricewright.models.identity import ProductAwareModel, with_identity_features
from pricewright.operators.holdout import TimeSplit, split_by_time
from tests.events import traffic

NUM_ROWS = 60_000


def test_panel_is_joined_once_and_scaling_matches_row_level_stats(
    spark, tmp_path, as_if_large
):
    panel = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "string(id div 500) AS stock_code",
        "'Avalon' AS country_top",
        "date_add(DATE '2023-01-01', int(id % 500 + id div 2000)) AS sale_date",
        "id div 500 % 5 + id % 11 / 7 AS log_price",
        "id div 500 % 3 + id % 4 / 3 AS log_qty",
        *[
            f"double(id % {modulus}) AS {name}"
            for modulus, name in enumerate(NUMERIC_FEATURES[1:], start=2)
        ],
    )
    split = split_by_time(panel)
    with traffic(spark) as metrics:
        model = ProductAwareModel.train(
            split, Settings(boosting_rounds=1, max_depth=2, max_bins=32), str(tmp_path)
        )
    assert metrics.rows_shuffled < 1.5 * NUM_ROWS

    actual = model.trees.profile
    expected = TrainingProfile.of(
        TimeSplit(with_identity_features(panel, model.traits), split.cutoff),
        model.trees.features,
    )
    assert (actual.rows, actual.countries, list(actual.means)) == (
        expected.rows,
        expected.countries,
        list(expected.means),
    )
    assert actual.means == pytest.approx(expected.means, abs=1e-10)
    assert actual.scales == pytest.approx(expected.scales, abs=1e-10)
