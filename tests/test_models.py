import json
import math
import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import SparkContext
from pyspark.sql.functions import col, explode, lit, when

from pricewright import Settings, schemas
from pricewright.models import storage, trees
from pricewright.models.evaluation import holdout_mae, with_permuted_columns
from pricewright.models.features import FEATURES, drop_incomplete_rows
from pricewright.models.leaf_masks import LeafMasks
from pricewright.models.training import fit_demand_model
from pricewright.models.trees import TreeTableModel
from pricewright.operators import cleaning
from pricewright.operators.holdout import TimeSplit, split_by_time
from pricewright.operators.panel import build_panel
from pricewright.operators.pricing import build_contexts_from_panel, with_profit_curve
from pricewright.sources.formats import MissingInputError, create_local_dataframe
from pricewright.sources.scratch import materialize
from tests import brute_force, shop
from tests.compare import assert_tables_equal
from tests.memory import measure_peak_bytes

FAST_SETTINGS = Settings(boosting_rounds=3)
SMALL_NUMBERS = st.integers(0, 4).map(float)
NESTED_TREES = st.recursive(
    st.floats(-1, 1),
    lambda subtree: st.tuples(
        st.sampled_from(["log_price", "dow"]), SMALL_NUMBERS, subtree, subtree
    ),
)


def flatten_tree(tree, nodes=None) -> list[dict]:
    nodes = [] if nodes is None else nodes
    if isinstance(tree, float):
        nodes.append({"feature": None, "threshold": None, "leaf_value": tree})
        return nodes
    nodes.append(
        node := {"feature": tree[0], "threshold": tree[1], "left_node": len(nodes) + 1}
    )
    node["right_node"] = len(flatten_tree(tree[2], nodes))
    return flatten_tree(tree[3], nodes)


def assert_mask_scores_match_traversal(nested_trees, values):
    forest = [{"nodes": flatten_tree(tree)} for tree in nested_trees]
    expected = [
        brute_force.predict_row(forest, {"dow": dow, "log_price": price})
        for dow in values
        for price in values
    ]
    masks = LeafMasks([tree["nodes"] for tree in forest])
    scores = masks.score(
        {"dow": np.array(values)},
        np.tile(values, len(values)),
        np.full(len(values), len(values)),
    )
    assert list(scores) == pytest.approx(expected, abs=1e-12)


@given(st.lists(NESTED_TREES, min_size=1, max_size=4))
def test_leaf_masks_match_traversal_on_thresholds_and_missing_values(nested_trees):
    assert_mask_scores_match_traversal(
        nested_trees, [-1.0, 0.0, 0.5, 1.0, 2.0, 3.0, 4.0, 9.0, math.nan]
    )


def test_scores_tree_with_leaves_spanning_multiple_masks():
    def build_tree(low, high):
        mid = (low + high) // 2
        return (
            float(low)
            if low == high
            else ("log_price", mid, build_tree(low, mid), build_tree(mid + 1, high))
        )

    assert_mask_scores_match_traversal(
        [build_tree(0, 199)], [float(value) for value in range(0, 200, 3)]
    )


@pytest.fixture(scope="module")
def planted(spark) -> TimeSplit:
    """Return a synthetic time split of 20 products in two countries, all with a price elasticity of -2.5."""
    rng = random.Random(3)
    prices = [
        (str(sku), country, day, rng.uniform(5, 15))
        for sku in range(20)
        for country in "AB"
        for day in range(200)
    ]
    lines = [
        shop.line(sku, day, round(200 * (price / 5) ** -2.5), price, country)
        for sku, country, day, price in prices
    ]
    return split_by_time(
        materialize(build_panel(cleaning.sales(shop.create_lines_df(spark, lines))))
    )


@pytest.fixture(scope="module")
def model(planted):
    return fit_demand_model(planted, FAST_SETTINGS)


def test_saved_trees_are_scored_in_blocks_and_missing_features_take_right_branch(
    spark, planted
):
    forest = [
        tree | {"tree_id": tree_id}
        for tree_id, tree in enumerate(shop.demand_trees() * 3)
    ]
    input_df = planted.holdout.withColumn(
        "rolling_price_7", when(col("dow") > 2, col("rolling_price_7"))
    )
    assert len(forest) > trees.TREES_PER_BLOCK
    for row in (
        TreeTableModel(create_local_dataframe(spark, forest, schemas.TREES))
        .predict(input_df)
        .collect()
    ):
        assert row.prediction == pytest.approx(
            brute_force.predict_row(forest, row.asDict()), abs=1e-9
        )


def test_saved_model_without_trees_predicts_zero(spark, planted):
    scored_df = TreeTableModel(
        create_local_dataframe(spark, [], schemas.TREES)
    ).predict(planted.holdout)
    assert scored_df.select("prediction").distinct().collect() == [(0,)]


def test_rejects_saved_model_exceeding_max_trees(spark):
    forest = [
        {"tree_id": tree_id, "nodes": flatten_tree(1.0)}
        for tree_id in range(trees.MAX_TREES + 1)
    ]
    with pytest.raises(ValueError, match="at most"):
        TreeTableModel(create_local_dataframe(spark, forest, schemas.TREES))


def test_model_learns_that_demand_falls_with_price(planted, model):
    errors = holdout_mae(planted.holdout, model, model.profile.target_mean)
    assert errors.model < 0.1 * errors.constant
    demand_df = model.demand_at_price(
        model.demand_at_price(planted.holdout, lit(6.0), "cheap"), lit(14.0), "dear"
    )
    assert demand_df.where("cheap <= dear").isEmpty()
    assert_tables_equal(demand_df.drop("cheap", "dear"), planted.holdout)


def test_unseen_markets_and_missing_features_are_scored(planted, model):
    unseen_df = planted.holdout.withColumns(
        {"country_top": lit("Atlantis"), "rolling_price_7": lit(None).cast("double")}
    )
    assert np.isfinite(model.predict(unseen_df).toPandas().prediction).all()
    assert drop_incomplete_rows(unseen_df).isEmpty()


def test_profit_curve_matches_scoring_each_price_individually(planted, model):
    curves = with_profit_curve(build_contexts_from_panel(planted.panel), model)
    pointwise_df = model.demand_at_price(
        curves.withColumn("point", explode("curve")), col("point.price"), "alone"
    )
    comparison = pointwise_df.select("point.qty", "alone").toPandas()
    assert len(comparison) == 40 * 25 and list(comparison.qty) == list(comparison.alone)


def test_trained_model_scores_candidate_prices_without_explode_or_shuffle(
    planted, model, capsys
):
    with_profit_curve(
        build_contexts_from_panel(planted.panel).checkpoint(), model
    ).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "Exchange" not in plan


def test_leaf_mask_predictions_match_mllib(planted, model):
    unseen_df = planted.holdout.withColumns(
        {"country_top": lit("Atlantis"), "log_price": lit(None).cast("double")}
    )
    input_df = planted.panel.unionByName(unseen_df)
    expected = model.regressor.transform(
        input_df.withColumn("features", model.profile.assemble_features())
    )
    assert_tables_equal(
        model.predict(input_df), expected.drop("features"), tolerance=1e-12
    )


def test_training_is_independent_of_partitioning_and_holdout_labels(planted, model):
    corrupted_df = planted.panel.withColumn(
        "log_qty", when(planted.in_holdout, 99.0).otherwise(col("log_qty"))
    )
    retrained_model = fit_demand_model(
        replace(planted, panel=corrupted_df.repartition(5)), FAST_SETTINGS
    )
    assert_tables_equal(
        retrained_model.predict(planted.holdout), model.predict(planted.holdout)
    )


def test_training_is_deterministic_across_cluster_sizes(spark, monkeypatch):
    def fit_and_predict(cores: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        lines = spark.range(420_000, numPartitions=cores).selectExpr(
            "string(id % 200) AS stock_code",
            "timestampadd(DAY, int(id / 200) % 700, TIMESTAMP_NTZ '2023-01-01') AS invoice_date",
            "5 + pmod(hash(id), 50) / 10 AS unit_price",
            "1 + bigint(pmod(xxhash64(id), 900) / unit_price / unit_price) AS quantity",
            "'1' AS invoice_no",
            "'UK' AS country",
        )
        split = split_by_time(materialize(build_panel(cleaning.sales(lines))))
        model = fit_demand_model(split, FAST_SETTINGS)
        assert model.profile.rows > 100_000
        return model.predict(split.holdout)

    assert_tables_equal(fit_and_predict(2), fit_and_predict(7))


def test_training_requires_rows_before_cutoff(planted):
    for panel in (planted.holdout, planted.panel.limit(0)):
        with pytest.raises(ValueError, match="no training rows"):
            fit_demand_model(split_by_time(panel), FAST_SETTINGS)


def test_load_model_uses_default_features_and_rejects_incomplete_save(
    spark, planted, model, tmp_path
):
    storage.evaluate_and_save(model, planted, FAST_SETTINGS, str(tmp_path))
    metadata = json.loads((tmp_path / storage.METADATA_FILE).read_text())
    del metadata["features"]
    storage.files.write_text(
        spark, str(tmp_path / storage.METADATA_FILE), json.dumps(metadata)
    )
    loaded_model = storage.load_model(spark, str(tmp_path))
    assert loaded_model.features == FEATURES
    assert_tables_equal(
        loaded_model.predict(planted.holdout),
        model.predict(planted.holdout),
        tolerance=0,
    )

    storage.files.write_text(spark, str(tmp_path / storage.METADATA_FILE), "")
    with pytest.raises(MissingInputError, match="not saved to its end"):
        storage.load_model(spark, str(tmp_path))


def test_registry_promotes_only_a_strictly_better_model(spark, tmp_path):
    registry = storage.ModelRegistry(spark, str(tmp_path))
    versions = [
        ("first", 0.5),
        ("equal", 0.5),
        ("unmeasured", None),
        ("first", 0.4),
        ("better", 0.3),
        ("worse", 0.35),
    ]
    assert [registry.record(*version) for version in versions] == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]
    assert storage.ModelRegistry(spark, str(tmp_path)).current == "better"
    assert registry.errors == dict(versions)


def test_permuted_column_is_a_random_permutation_of_original(planted):
    permuted_df = with_permuted_columns(planted.panel, 8000, ["price"], seed=1).select(
        "price", col("donor.price").alias("given")
    )
    actual = permuted_df.toPandas()
    assert sorted(actual.price) == sorted(actual.given)
    assert abs(actual.price.corr(actual.given)) < 0.05


def test_large_batch_is_scored_with_bounded_memory():
    leaves = [
        {"feature": None, "threshold": None, "leaf_value": value}
        for value in (0.0, 1.0)
    ]
    features = ["dow"] * 30 + ["log_price"] * 20
    masks = LeafMasks(
        [
            [
                {"feature": name, "threshold": 3, "left_node": 1, "right_node": 2},
                *leaves,
            ]
            for name in features
        ]
    )
    days = np.arange(50_000) % 7
    counts = np.arange(50_000) % 3
    prices = np.arange(counts.sum()) % 5
    assert (
        masks.score({"dow": days}, prices, counts)
        == 30 * (days.repeat(counts) > 3) + 20 * (prices > 3)
    ).all()
    assert (
        measure_peak_bytes(lambda: masks.score({"dow": days}, prices, counts))
        < len(days) * len(features) * 8 / 4
    )
