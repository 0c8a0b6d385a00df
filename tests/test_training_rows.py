"""Tests for the materialized dataset used to train and compare models."""

from pricewright.models.features import drop_incomplete_rows
from pricewright.operators import panel
from pricewright.plans.inputs import Inputs
from tests.compare import assert_tables_equal


def test_training_rows_match_panel_without_using_window_functions(
    spark, shop_dir, monkeypatch
):
    inputs = Inputs(spark, shop_dir)
    expected = drop_incomplete_rows(inputs.panel())
    monkeypatch.delattr(panel, "Window")
    assert_tables_equal(inputs.training_split().panel, expected)
