import itertools
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import collect_list, sort_array, struct

from pricewright import Settings
from pricewright.functions.curves import select_best_candidate
from pricewright.operators.pricing import with_profit_curve, recommend
from pricewright.operators.refinement import refine_prices
from pricewright.operators.supply import MAX_SHORTFALL, solve_supply_knapsack
from pricewright.plans import pricing
from tests import brute_force, shop
from tests.brute_force import FormulaModel, best
from tests.compare import run_job_sql

CONTEXT_SCHEMA = "stock_code string, country_top string, hist_min_price double, hist_max_price double, median_price double"
TREES = shop.demand_trees()


def series_of(row) -> tuple[str, str]:
    return row["stock_code"], row["country_top"]


def get_recommendation_values(row) -> tuple[float, float, float]:
    return row.recommended_price, row.predicted_qty, row.predicted_profit


def close_to(expected):
    return pytest.approx(expected, rel=1e-9, abs=1e-9)


@pytest.fixture(scope="module")
def contexts(shop_dir):
    return {
        series_of(row): row
        for row in run_job_sql(shop_dir, "latest_contexts").to_pylist()
    }


@pytest.fixture(scope="module")
def curves(contexts):
    return {
        series: brute_force.curve(TREES, context)
        for series, context in contexts.items()
    }


def test_grid_spans_widened_range_and_breaks_ties_by_lower_price(spark):
    context = shop.table(spark, CONTEXT_SCHEMA, ("A", "UK", 5.0, 10.0, 10.0))
    model = FormulaModel("12 - p")
    curve = with_profit_curve(context, model, Settings(grid_steps=5)).first().curve
    assert [point.price for point in curve] == [4, 6, 8, 10, 12]
    assert [point.profit for point in curve] == close_to([-16, 0, 8, 8, 0])
    assert get_recommendation_values(
        recommend(context, model, Settings(grid_steps=5)).first()
    ) == close_to((8, 4, 8))


def test_single_step_grid_uses_lower_bound_and_clips_negative_demand(spark):
    context = shop.table(spark, CONTEXT_SCHEMA, ("A", "UK", 5.0, 10.0, 10.0))
    assert get_recommendation_values(
        recommend(context, FormulaModel("-0.5"), Settings(grid_steps=1)).first()
    ) == (4, 0, 0)


@pytest.mark.parametrize(
    ("profits", "winner"), [([1, 1 + 5e-10], 0), ([1, 1 + 5e-9], 1), ([-3, -2, -2], 1)]
)
def test_profits_tie_only_within_tolerance(spark, profits, winner):
    points = [
        {"grid_idx": grid_idx, "profit": float(profit)}
        for grid_idx, profit in enumerate(profits)
    ]
    curves_df = shop.table(
        spark, "curve array<struct<grid_idx: int, profit: double>>", (points,)
    )
    assert (
        curves_df.select(select_best_candidate("curve")["grid_idx"]).first()[0]
        == winner
    )


def test_pareto_frontier_matches_non_dominated_candidates(spark, shop_dir, curves):
    def is_dominated(point, other):
        gains = (other.profit - point.profit, other.qty - point.qty)
        return min(gains) >= -1e-9 and (max(gains) > 1e-9 or other.price < point.price)

    expected = set()
    for series, curve in curves.items():
        frontier = [
            point
            for point in curve
            if not any(is_dominated(point, other) for other in curve)
        ]
        ranked = enumerate(sorted(frontier, key=lambda point: -point.profit), start=1)
        expected |= {(*series, point.grid_idx, rank) for rank, point in ranked}
    rows = pricing.profit_volume_frontier(spark, shop_dir).collect()
    assert sorted(
        (*series_of(row), row.grid_idx, row.frontier_rank) for row in rows
    ) == sorted(expected)
    for row in rows:
        assert row[2:6] == close_to(curves[series_of(row)][row.grid_idx])


@given(
    qty=arrays(float, (3, 4), elements=st.integers(0, 9)),
    profit=arrays(float, (3, 4), elements=st.integers(-9, 9)),
    room=st.integers(0, 20),
)
def test_supply_knapsack_matches_brute_force_optimum(qty, profit, room):
    markets = range(3)
    limit = qty.min(axis=1).sum() + room
    feasible = [
        choice
        for choice in itertools.product(range(4), repeat=3)
        if qty[markets, choice].sum() <= limit
    ]
    selected = solve_supply_knapsack(qty, profit, limit)
    assert qty[markets, selected].sum() <= limit
    assert profit[markets, selected].sum() == max(
        profit[markets, choice].sum() for choice in feasible
    )


@pytest.mark.parametrize("shape", ["smooth", "proportional"])
def test_supply_knapsack_bounds_shortfall_and_frontier_size_for_many_markets(
    monkeypatch, shape
):
    rng = np.random.default_rng(0)
    sort_sizes = []
    lexsort = np.lexsort
    prices = np.linspace(8, 24, 25)
    markets = range(21)
    qty = np.rint(
        rng.uniform(2e3, 2e4, (21, 1)) * (prices / 10) ** -rng.uniform(2, 3, (21, 1))
    )
    profit = (prices - 6) * qty if shape == "smooth" else 3 * qty
    limit = int(1.8 * qty.min(axis=1).sum())
    best_by_units = np.zeros(limit + 1)
    for units, gains in zip(qty.astype(int), profit):
        shifted = [
            np.append(np.full(n, -np.inf), best_by_units + gain)[: limit + 1]
            for n, gain in zip(units, gains)
        ]
        best_by_units = np.max(shifted, axis=0)

    monkeypatch.setattr(
        np, "lexsort", lambda keys: sort_sizes.append(len(keys[0])) or lexsort(keys)
    )
    selected = solve_supply_knapsack(qty, profit, limit, MAX_SHORTFALL)
    assert (
        qty[markets, selected].sum() <= limit
        and max(sort_sizes, default=0) <= 25 * 21 / MAX_SHORTFALL
    )
    assert profit[markets, selected].sum() >= (1 - MAX_SHORTFALL) * best_by_units[-1]


def test_guardrails_ignore_recent_price_outlier(spark, tmp_path):
    def recommend_for(name: str, recent_price: float):
        prices = [8.0, 10.0, 12.0] * 21 + [recent_price, 10.0]
        lines = [shop.line("MUG", day, 5, price) for day, price in enumerate(prices)]
        data_dir = shop.write_tables(
            tmp_path / name, invoice_lines=lines, demand_trees=TREES, sku_limits=[]
        )
        return pricing.recommend_with_guardrails(spark, data_dir).collect()

    assert (
        recommend_for("mistyped", 1200.0)
        == recommend_for("median", 10.0)
        != recommend_for("dearer", 29.0)
    )


def test_guardrails_enforce_price_floor(spark, larger_sample_dir):
    limits = spark.read.parquet(f"{larger_sample_dir}/sku_limits.parquet").dropna(
        subset="min_advertised_price"
    )
    actual = (
        pricing.recommend_with_guardrails(spark, larger_sample_dir)
        .join(limits, "stock_code")
        .toPandas()
    )
    assert actual.eval("recommended_price >= min_advertised_price").all()
    assert actual.eval("current_price < min_advertised_price").any()


def max_profit_within_limit(market_curves, limit: float) -> float:
    """Return the maximum total profit within the supply limit, using a meet-in-the-middle search over the markets."""

    def enumerate_totals(half):
        choices = list(itertools.product(*half))
        return np.array(
            sorted(
                (sum(c.qty for c in choice), sum(c.profit for c in choice))
                for choice in choices
            )
        ).T

    (qty, profit), (other_qty, other_profit) = enumerate_totals(
        market_curves[:3]
    ), enumerate_totals(market_curves[3:])
    feasible_counts = np.searchsorted(other_qty, limit - qty, side="right")
    return (
        profit
        + np.append(-np.inf, np.maximum.accumulate(other_profit))[feasible_counts]
    ).max()


def test_supply_allocation_maximizes_profit(spark, shop_dir, curves):
    supply = {
        row["stock_code"]: row["daily_supply"]
        for row in shop.edge_case_tables()["sku_limits"]
    }
    rows = sorted(pricing.recommend_within_supply(spark, shop_dir).collect())
    assert [series_of(row) for row in rows] == sorted(curves)
    covered_cases = set()
    for code, group in itertools.groupby(rows, lambda row: row.stock_code):
        sku_rows = list(group)
        sku_curves = [curves[series_of(row)] for row in sku_rows]
        limit = np.inf if supply.get(code) is None else max(supply[code], 0) + 1e-9
        feasible = (
            sum(min(point.qty for point in curve) for curve in sku_curves) <= limit
        )
        assert {row.feasible for row in sku_rows} == {feasible}
        for row, curve in zip(sku_rows, sku_curves):
            assert get_recommendation_values(row) == close_to(curve[row.grid_idx][1:])
        if sum(best(curve).qty for curve in sku_curves) <= limit:
            covered_cases.add("ample")
            assert [row.grid_idx for row in sku_rows] == [
                best(curve).grid_idx for curve in sku_curves
            ]
        elif feasible:
            covered_cases.add("rationed")
            assert sum(row.predicted_qty for row in sku_rows) <= limit
            assert sum(row.predicted_profit for row in sku_rows) == close_to(
                max_profit_within_limit(sku_curves, limit)
            )
        else:
            covered_cases.add("short")
            min_qty_indices = [
                best(curve[::-1], lambda point: -point.qty).grid_idx
                for curve in sku_curves
            ]
            assert [row.grid_idx for row in sku_rows] == min_qty_indices
    assert covered_cases == {"ample", "rationed", "short"}


def test_volume_bonus_is_minimum_that_reaches_target(spark, shop_dir, contexts, curves):
    def best_point(series, bonus):
        return best(curves[series], lambda point: point.profit + bonus * point.qty)

    rows = pricing.volume_target_prices(spark, shop_dir).collect()
    assert sorted(map(series_of, rows)) == sorted(curves)
    assert any(0 < row.unit_bonus < 1000 for row in rows)
    for row in rows:
        market = [series for series in curves if series[1] == row.country_top]
        target = sum(
            brute_force.demand(
                TREES, contexts[series], contexts[series]["median_price"]
            )
            for series in market
        )
        reaches_target = {
            offset: sum(
                best_point(series, row.unit_bonus + offset).qty for series in market
            )
            >= target - 1e-6
            for offset in (-0.001, 0)
        }
        assert row.target_qty == close_to(target)
        assert row.reached == reaches_target[0] and (
            row.reached or row.unit_bonus == 1000
        )
        assert row.unit_bonus == 0 or not reaches_target[-0.001]
        assert get_recommendation_values(row) == close_to(
            best_point(series_of(row), row.unit_bonus)[1:]
        )


def test_refinement_converges_to_one_cent_grid_step(spark, shop_dir, contexts, curves):
    rows = pricing.refine_price_search(spark, shop_dir).collect()
    assert sorted(map(series_of, rows)) == sorted(curves)
    assert len({row.rounds for row in rows}) > 2
    for row in rows:
        curve, rounds = curves[series_of(row)], 1
        assert row.grid_profit == close_to(best(curve).profit)
        while (curve[-1].price - curve[0].price) / 24 > 0.01 + 1e-9:
            best_idx = best(curve).grid_idx
            bounds = (
                curve[max(best_idx - 1, 0)].price,
                curve[min(best_idx + 1, 24)].price,
            )
            curve = brute_force.curve(TREES, contexts[series_of(row)], bounds)
            rounds = rounds + 1
        assert (row.rounds, *get_recommendation_values(row)) == close_to(
            (rounds, *best(curve)[1:])
        )


def test_refinement_stops_when_grid_cannot_narrow(spark):
    context = shop.table(spark, CONTEXT_SCHEMA, ("A", "UK", 5.0, 10.0, 10.0))
    row = refine_prices(context, FormulaModel("12 - p"), Settings(grid_steps=3)).first()
    assert (row.rounds, row.recommended_price) == (1, 8)


@pytest.mark.parametrize("days", [7, 9])
def test_recursive_forecast_uses_prior_predictions_as_features(
    spark, shop_dir, shop_panel, curves, days
):
    forecast = pricing.recursive_demand_forecast(spark, shop_dir, days=days).collect()
    rows_by_key = {(*series_of(row), row.horizon): row for row in forecast}
    histories = shop_panel.groupby(["stock_code", "country_top"])
    assert len(forecast) == days * len(curves)
    assert histories.size().min() < 7
    for series, history in histories:
        price, quantities, prices = (
            best(curves[series]).price,
            list(history.qty),
            list(history.price),
        )
        for horizon in range(1, days + 1):
            day = shop_panel.sale_date.max() + timedelta(days=horizon)
            prices.append(price)
            price_changes = [0.0] + [
                new / old - 1 for old, new in itertools.pairwise(prices)
            ]
            features = {
                "country_top": series[1],
                "dow": day.weekday(),
                "month": day.month,
                "is_weekend": day.weekday() >= 5,
                "rolling_qty_7": np.mean(quantities[-7:]),
                "rolling_price_7": np.mean(prices[-7:]),
                "rolling_price_change_7": np.mean(price_changes[-7:]),
            }
            quantities.append(brute_force.demand(TREES, features, price))
            row = rows_by_key[(*series, horizon)]
            assert row.forecast_date == day
            assert row[-3:] == close_to(
                (price, features["rolling_qty_7"], quantities[-1])
            )


@pytest.mark.parametrize(
    "job",
    [
        pricing.profit_volume_frontier,
        pricing.recommend_within_supply,
        pricing.volume_target_prices,
        pricing.refine_price_search,
        pricing.recursive_demand_forecast,
    ],
)
def test_empty_panel_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_higher_cost_never_increases_profit_or_volume(spark, shop_dir):
    sweep_df = pricing.cost_ratio_sweep(spark, shop_dir, cost_pcts=range(10, 100, 10))
    sorted_by_cost = sort_array(
        collect_list(struct("cost_pct", "predicted_profit", "predicted_qty"))
    )
    for _, _, scenarios in (
        sweep_df.groupBy("stock_code", "country_top").agg(sorted_by_cost).collect()
    ):
        assert (np.diff(np.array(scenarios)[:, 1:], axis=0) <= 1e-9).all()
