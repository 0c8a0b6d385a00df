import math
import random
from collections import Counter
from itertools import permutations

import pytest

from pricewright.operators.baskets import find_top_companions
from pricewright.plans.panel import cross_price_effects
from tests import shop
from tests.events import traffic


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("large", [0, 4])
def test_pair_counts_are_exact_regardless_of_large_basket_threshold(spark, large):
    rng = random.Random(3)
    codes = [f"P{i}" for i in range(60)]
    baskets = [
        rng.sample(codes, size)
        for size in [55, 30, 30, 9, *[rng.randint(1, 4) for _ in range(40)]]
    ]
    lines = [(str(i), code) for i, basket in enumerate(baskets) for code in basket]
    lines += lines[::3] + [("nan", code) for code in codes]
    lines_df = shop.table(spark, "invoice_no string, stock_code string", *lines)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = [
        (code, companion, rank, -neg_count)
        for code in codes
        for rank, (neg_count, companion) in enumerate(
            sorted((-n, b) for (a, b), n in pair_counts.items() if a == code)[:5],
            start=1,
        )
    ]
    assert sorted(
        find_top_companions(lines_df, lines_df, large=large).collect()
    ) == sorted(expected)


def test_blockwise_pair_counts_are_exact_without_shuffling_a_row_per_pair(
    spark, monkeypatch
):
    monkeypatch.setattr("pricewright.operators.baskets.PAIRS_PER_BLOCK", 10_000)
    rng = random.Random(4)
    codes = [f"P{i}" for i in range(800)]
    baskets = [["BAG", *rng.sample(codes, size)] for size in [300, 200, *[80] * 60]]
    lines = [(str(i), code) for i, basket in enumerate(baskets) for code in basket]
    lines_df = shop.table(spark, "invoice_no string, stock_code string", *lines)
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    ranks, expected = Counter(), []
    for (code, companion), count in sorted(
        pair_counts.items(), key=lambda item: (-item[1], item[0])
    ):
        ranks[code] += 1
        if ranks[code] <= 5:
            expected.append((code, companion, ranks[code], count))
    with traffic(spark) as metrics:
        actual = find_top_companions(lines_df, lines_df, large=100).collect()
    assert sorted(actual) == sorted(expected)
    assert metrics.rows_shuffled < 0.75 * len(pair_counts)


def test_handles_single_invoice_containing_all_products(spark):
    lines_df = spark.range(100_000, 150_000).selectExpr(
        "'1' AS invoice_no", "string(id) AS stock_code"
    )
    actual = dict(
        find_top_companions(lines_df, lines_df)
        .groupBy("companion_code")
        .count()
        .collect()
    )
    assert actual == {f"10000{digit}": 49_999 for digit in range(5)} | {"100005": 5}


def test_recovers_known_own_and_cross_price_elasticities(spark, tmp_path):
    rng, lines = random.Random(1), []
    for day in range(40):
        for country, base_demand in {"UK": 1e6, "FR": 1e5}.items():
            tea = rng.choice([8.0, 10.0, 12.0])
            pot = rng.choice([15.0, 20.0])
            units = round(base_demand * (tea / 10) ** -2 * math.sqrt(pot / 20)) - 1
            lines += [
                shop.line("TEA", day, units, tea, country),
                shop.line("POT", day, 3, pot, country),
            ]
    lines += [
        shop.line("TEA", 50, 1, 1000.0, "UK"),
        shop.line("POT", 50, 3, 20.0, "UK"),
    ]
    pot, tea = sorted(
        cross_price_effects(
            spark, shop.write_tables(tmp_path, invoice_lines=lines)
        ).collect()
    )
    assert tea == pytest.approx(("TEA", "POT", 1, 41, 80, -2, 0.5), abs=1e-4)
    assert pot == pytest.approx(("POT", "TEA", 1, 41, 80, 0, 0), abs=1e-9)
