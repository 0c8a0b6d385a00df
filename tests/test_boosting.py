"""Test that boosting on binned blocks produces the same trees as MLlib with far less shuffling."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr

from pricewright import Settings, session
from pricewright.models import boosting
from pricewright.models.histograms import ROOT_NODE, Bins, Tree
from pricewright.models.training import build_gbt_regressor, fit_demand_model
from pricewright.plans.inputs import Inputs
from tests.events import traffic
from tests.memory import measure_peak_bytes

NUM_ROWS = 4_000
FEATURE_COLUMNS = ["wide", "other", "few", "flag", "constant"]


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(NUM_ROWS, numPartitions=3).selectExpr(
        "string(id) AS stock_code",
        "'UK' AS country_top",
        "DATE '2024-01-01' AS sale_date",
        "float(pmod(hash(id), 1000) / 100) AS wide",
        "float(pmod(xxhash64(id), 700) / 100 - 3) AS other",
        "float(id % 7) AS few",
        "float(id % 2) AS flag",
        "float(1) AS constant",
    )
    label = expr(
        "3 + sin(wide) + flag * other / 3 + few / 9 + pmod(hash(stock_code), 9973) / 20000"
    )
    return df.withColumns(
        {
            "log_qty": label,
            "label": label,
            "features": array_to_vector(array(*FEATURE_COLUMNS)),
        }
    )


def train_boosted_model(examples, settings: Settings):
    with boosting.binned(
        examples, NUM_ROWS, [col(name) for name in FEATURE_COLUMNS], settings
    ) as dataset:
        return dataset.boost(build_gbt_regressor(settings))


def collect_predictions(model, examples) -> list[float]:
    return [
        value for (value,) in model.transform(examples).select("prediction").collect()
    ]


@pytest.mark.parametrize("bins", [255, 600])
def test_predictions_match_mllib(examples, bins):
    settings = Settings(boosting_rounds=3, max_depth=4, max_bins=bins)
    expected = collect_predictions(
        build_gbt_regressor(settings).fit(examples), examples
    )
    assert collect_predictions(
        train_boosted_model(examples, settings), examples
    ) == pytest.approx(expected, abs=1e-6)


def test_model_is_invariant_to_task_count_and_residual_recomputation(
    examples, monkeypatch
):
    settings = Settings(boosting_rounds=4, max_depth=2)
    expected = collect_predictions(train_boosted_model(examples, settings), examples)
    monkeypatch.setattr(session, "MIN_ROWS_PER_TASK", 500)
    monkeypatch.setattr(boosting, "MAX_HISTOGRAMS_AT_ONCE", 4)
    monkeypatch.setattr(boosting, "ROUNDS_PER_LINEAGE", 2)
    assert (
        collect_predictions(train_boosted_model(examples, settings), examples)
        == expected
    )


def test_fit_shuffles_blocks_rather_than_rows(spark, sample_dir):
    split = Inputs(spark, sample_dir).training_split()
    with traffic(spark) as metrics:
        model = fit_demand_model(split, Settings(boosting_rounds=2))
    assert metrics.rows_shuffled < model.profile.rows / 10


def test_bins_have_approximately_equal_frequency():
    assert list(boosting.compute_bin_edges(np.arange(100.0), 4)) == [24.5, 49.5, 74.5]
    assert list(boosting.compute_bin_edges(np.array([1, 1, np.nan, 3]), 4)) == [2]
    assert list(boosting.compute_bin_edges(np.ones(5), 4)) == []


@pytest.mark.parametrize("sizes", [(255, 7, 2, 200, 12), (600, 3, 255)])
@pytest.mark.parametrize("depth", [0, 3, 7])
def test_leaf_assignment_uses_at_most_one_lookup_per_word_at_any_depth(sizes, depth):
    rng = np.random.default_rng(depth)
    bins = Bins([np.arange(size - 1) + 0.5 for size in sizes])
    values = rng.integers(0, sizes, (NUM_ROWS, len(sizes)))
    columns = [*values.T, rng.random(NUM_ROWS)]
    (packed,) = bins.pack(
        [pa.record_batch(columns, names=[str(i) for i in range(len(columns))])]
    )
    codes, residuals = block = bins.unpack(
        [column[0].as_py() for column in packed.columns]
    )
    splits = {
        node: (node % len(sizes), int(rng.integers(sizes[node % len(sizes)])))
        for node in range(1, 2**depth)
    }
    tree = Tree(splits, {node: node + 1j for node in range(1, 2 ** (depth + 1))})
    leaf_ids = np.full(NUM_ROWS, ROOT_NODE)
    for node, (feature, split_bin) in splits.items():
        leaf_ids = np.where(
            leaf_ids == node, 2 * node + (values[:, feature] > split_bin), leaf_ids
        )

    assert all(
        len(lookup.allowed) <= len(codes)
        for lookup in bins.lookups(tree, tree.leaves())
    )
    ((_, updated_residuals),) = bins.subtract([[(tree, 1.0)]], [block])
    assert (residuals - updated_residuals == leaf_ids).all()
    (histograms,) = bins.histograms([(tree, tree.leaves())], [block])
    assert (histograms.sum(axis=0) == next(bins.root_histograms(1, [block]))).all()
    for leaf, histogram in zip(tree.leaves(), histograms, strict=True):
        for totals, column in zip(bins.by_bin(histogram), values[leaf_ids == leaf].T):
            assert (totals.imag == np.bincount(column, minlength=len(totals))).all()
            assert (
                totals.real
                == np.bincount(column, residuals.ravel()[leaf_ids == leaf], len(totals))
            ).all()


def test_joint_training_shares_passes_and_matches_separate_training(
    examples, monkeypatch
):
    trials = [
        Settings(boosting_rounds=3, max_depth=2),
        Settings(boosting_rounds=3, max_depth=3, learning_rate=0.12),
        Settings(boosting_rounds=2, max_depth=3, min_leaf_rows=600),
    ]
    expected = [
        collect_predictions(train_boosted_model(examples, settings), examples)
        for settings in trials
    ]
    passes, original_summed = [], boosting._summed
    monkeypatch.setattr(
        boosting, "_summed", lambda *args: passes.append(1) or original_summed(*args)
    )
    monkeypatch.setattr(boosting, "ROUNDS_PER_LINEAGE", 2)
    with boosting.binned(
        examples, NUM_ROWS, [col(name) for name in FEATURE_COLUMNS], Settings()
    ) as dataset:
        models = dataset.boost_together(
            [build_gbt_regressor(settings) for settings in trials]
        )
    assert [collect_predictions(model, examples) for model in models] == expected
    assert len(passes) == 3 * 3


def test_histogram_pass_upcasts_only_codes_needed_by_tree():
    num_rows = 100_000
    bins = Bins([np.arange(254) + 0.5] * 6)
    codes = (
        np.random.default_rng(0)
        .integers(0, 2**16, (bins.words, num_rows))
        .astype(bins.dtype)
    )
    block = codes, np.ones((1, num_rows), np.int32)
    stump = Tree({ROOT_NODE: (0, 9)}, dict.fromkeys([ROOT_NODE, 2, 3], 1j))
    assert (
        measure_peak_bytes(lambda: list(bins.histograms([(stump, [2])], [block])))
        < codes.astype(np.intp).nbytes / 2
    )


def test_low_cardinality_features_are_packed_before_transfer_to_python(
    examples, capsys
):
    bins = Bins(
        [
            np.arange(200) / 20,
            np.arange(200) / 50,
            np.arange(6.0),
            np.array([0.5]),
            np.array([]),
        ]
    )
    with_missing_values = expr(
        "CASE few WHEN 2 THEN NULL WHEN 3 THEN float('NaN') ELSE few END"
    )
    df = examples.withColumn("few", with_missing_values).select(
        *FEATURE_COLUMNS, "log_qty"
    )
    packed = boosting._packed(df, bins)
    packed.explain()
    plan_line = capsys.readouterr().out.partition("MapInArrow")[2].splitlines()[0]
    assert [name for name in FEATURE_COLUMNS if f"{name}#" in plan_line] == [
        "wide",
        "other",
    ] and plan_line.count("word_") == 1
    assert packed.collect() == df.mapInArrow(bins.pack, packed.schema).collect()


def test_root_row_counts_are_computed_only_in_first_round(examples, monkeypatch):
    sums, original_summed = [], boosting._summed
    monkeypatch.setattr(
        boosting,
        "_summed",
        lambda *args: sums.append(original_summed(*args)) or sums[-1],
    )
    assert (
        train_boosted_model(
            examples, Settings(boosting_rounds=3, max_depth=1)
        ).totalNumNodes
        == 3 * 3
    )
    assert list(map(np.iscomplexobj, sums)) == [True, False, False]
