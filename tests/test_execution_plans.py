"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from pricewright.cli import discover_jobs
from pricewright.plans.inputs import Inputs

SCORING_PASSES = {
    "profit_curves": 1,
    "score_saved_model": 1,
    "cost_ratio_sweep": 1,
    "grid_settings_sweep": 1,
    "profit_volume_frontier": 1,
    "single_price_per_sku": 1,
    "recommend_above_price_floor": 1,
    "price_response_curve": 1,
    "demand_at_price": 2,
    "backtest_detail": 3,
    "recursive_demand_forecast": 7,
    "cleaning_funnel": 0,
    "sales_overview": 0,
    "realised_margin": 0,
    "match_cancellations": 0,
    "panel_settings_sweep": 0,
    "check_sheet_headers": 0,
}


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("result", [Inputs.panel, Inputs.contexts])
def test_feature_plan_has_pruned_filtered_scan_two_shuffles_and_one_sort(
    spark, sample_dir, capsys, result
):
    plan = get_query_plan(result(Inputs(spark, sample_dir)), capsys)
    nodes = operators(plan)
    assert [nodes.count(name) for name in ("Scan", "Exchange", "Sort")] == [1, 2, 1]
    assert nodes.index("HashAggregate") < nodes.index("Exchange")
    assert (
        "GreaterThanOrEqual(quantity,1)" in plan
        and "GreaterThanOrEqual(unit_price,0.01)" in plan
    )
    assert (
        "description" not in plan and "customer_id" not in plan and "Python" not in plan
    )


@pytest.mark.parametrize("name", SCORING_PASSES)
def test_plan_has_no_redundant_scoring_or_unbounded_broadcast(
    spark, sample_dir, capsys, as_if_large, name
):
    plan = get_query_plan(discover_jobs()[name](spark, sample_dir), capsys)
    assert plan.count("score_trees(") == SCORING_PASSES[name]
    assert not {"BroadcastExchange", "CartesianProduct", "BatchEvalPython"} & set(
        operators(plan)
    )
    assert "SinglePartition" not in plan


def test_filled_calendar_is_not_sorted_or_shuffled(spark, sample_dir, capsys):
    nodes = operators(
        get_query_plan(
            discover_jobs()["calendar_filled_panel"](spark, sample_dir), capsys
        )
    )
    assert not {"Sort", "Exchange"} & set(nodes[nodes.index("Generate") :])


def test_solver_runs_only_on_supply_constrained_products(spark, sample_dir, capsys):
    plan = get_query_plan(
        discover_jobs()["recommend_within_supply"](spark, sample_dir), capsys
    )
    nodes = operators(plan)
    assert (
        nodes.count("ArrowEvalPython") == 1
        and "score_trees(" not in plan
        and "Exchange" not in nodes
    )
    assert (
        nodes[nodes.index("ArrowEvalPython") - 1] == "Filter"
        and "IsNotNull(options)" in plan
    )
