import math
import random
import zlib

import numpy as np
import pytest

from pricewright.llm import jobs, statements
from pricewright.llm.documents import read_documents, read_labels, get_training_labels
from pricewright.llm.linear_svm import (
    SparseRow,
    dual_coordinate_descent,
    platt_scaling,
    sigmoid,
)
from pricewright.llm.quality_classifier import (
    drop_low_quality_documents,
    fit_quality_model,
    log_count_ratios,
    score_quality,
)
from pricewright.llm.quality_rules import (
    NUM_BUCKETS,
    PRIOR_PER_BUCKET,
    apply_quality_rules,
    fit_log_ratios,
)
from tests import shop
from tests.compare import assert_tables_equal, run_sql
from tests.llm import brute_force, corpus

ZERO_WEIGHTS = [0.0] * NUM_BUCKETS


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_rules_job_matches_sql_and_keeps_high_quality_documents(
    spark, larger_sample_dir, sample_labels, capsys
):
    result = jobs.quality_rule_verdicts(spark, larger_sample_dir)
    actual = result.toArrow()
    expected = run_sql(larger_sample_dir, statements.REPETITION_COUNTS_SQL)
    assert_tables_equal(actual.select(expected.column_names), expected)
    labelled = actual.to_pandas().merge(sample_labels)
    assert not labelled.query("base_failed").kept.any()
    retention_rate = labelled.query("not base_failed").groupby("quality").kept.mean()
    assert retention_rate[1] == 1 and retention_rate[0] < 0.1
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_rule_counts_match_hand_computed_values(spark):
    eight_gram = "a b c d e f g 🌫"
    text = f"{eight_gram}\n\n \n{eight_gram}\n \n<5%> x\xa0y\n{eight_gram}\r\nend"
    (row,) = apply_quality_rules(
        corpus.create_documents_df(spark, [(1, text)]), ZERO_WEIGHTS
    ).collect()
    assert row == (1, 27, 34, 3, 1, 24, True, False, 0.0)


def test_repetition_counts_and_threshold_boundaries(spark):
    rng = random.Random(2)
    unique = [f"w{i}" for i in range(60)]
    word_lists = [rng.choices("ab", k=rng.randint(0, 60)) for _ in range(100)]
    word_lists += [
        unique[:19],
        unique[:20],
        unique[:51] + unique[:9],
        unique[:50] + unique[:9],
    ]
    rows = [*enumerate(map(" ".join, word_lists), 100), *corpus.EDGE_CASE_DOCS]
    actual = apply_quality_rules(
        corpus.create_documents_df(spark, rows), ZERO_WEIGHTS
    ).collect()
    assert [(row.doc_id, row.n_repeat_words) for row in actual] == [
        (n, brute_force.count_repeated_words(t)) for n, t in rows
    ]
    assert [row.kept for row in actual[100:104]] == [False, True, True, False]
    assert actual[104] == (1, 0, 0, 0, 0, 0, True, False, 0.0)


def test_log_ratio_matches_smoothed_ngram_distributions(spark):
    good_text = " ".join(["fine"] * 30_000)
    spam_text = " ".join(["spam"] * 10_000)
    raw_df = corpus.create_documents_df(spark, [(1, good_text), (2, spam_text)])
    actual = apply_quality_rules(
        raw_df, fit_log_ratios(raw_df, raw_df.where("doc_id = 1"))
    ).collect()
    prior = PRIOR_PER_BUCKET * NUM_BUCKETS
    for row, raw_count, trusted_count in zip(actual, (30_000, 10_000), (30_000, 0)):
        raw_prob = (raw_count + 1) / (80_000 + NUM_BUCKETS)
        trusted_prob = (trusted_count + prior * raw_prob) / (60_000 + prior)
        assert row.log_ratio == pytest.approx(
            math.log(trusted_prob / raw_prob), abs=1e-4
        )


def test_only_base_rules_apply_without_trusted_documents(awkward, no_documents):
    assert fit_log_ratios(awkward, no_documents) == pytest.approx(ZERO_WEIGHTS)
    assert (
        apply_quality_rules(
            no_documents, fit_log_ratios(no_documents, no_documents)
        ).collect()
        == []
    )


def test_log_count_ratios_are_normalized_and_zero_for_unseen_features():
    ratios = log_count_ratios(np.array([[6, 3, 0], [0, 19, 0]]))
    assert ratios == pytest.approx([math.log(0.1 / 0.7), math.log(1.05 / 0.4), 0])


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = np.column_stack([rng.normal(size=(60, 3)) / 2, np.ones(60)])
    labels = points @ [2, -1, 0, 0.3] + rng.normal(size=60) / 2 > 0
    rows = [SparseRow(np.arange(3), point[:3]) for point in points]
    solution = np.append(
        *dual_coordinate_descent(rows, labels, 3, cost=0.5, tolerance=1e-6)
    )

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + 0.5 * np.maximum(1 - (2 * labels - 1) * (points @ weights), 0).sum()
        )

    assert all(
        loss(solution + step) > loss(solution)
        for step in rng.normal(size=(2000, 4)) * 0.02
    )


def test_platt_scaling_recovers_logistic_curve_and_handles_perfect_separation():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    assert platt_scaling(
        margins, rng.random(20_000) < sigmoid(3 * margins - 1)
    ) == pytest.approx((3, -1), abs=0.1)
    assert 3 < platt_scaling(margins, margins > 0)[0] < 100


def test_classifier_job_is_accurate_on_held_out_documents(
    spark, larger_sample_dir, sample_texts, sample_labels
):
    scores = jobs.quality_scores(spark, larger_sample_dir).toPandas()
    assert (
        sorted(scores.doc_id) == sorted(sample_texts)
        and scores.score.between(0, 1).all()
    )
    assert list(scores.held_out) == list(map(is_held_out, scores.doc_id))
    assert list(scores.predicted) == list(scores.score >= 0.3)
    acceptance_rate = (
        scores.merge(sample_labels)
        .query("held_out")
        .groupby("quality")
        .predicted.mean()
    )
    assert acceptance_rate[1] >= 0.99 and acceptance_rate[0] <= 0.1


def test_training_labels_are_deduplicated_and_exclude_nulls_and_holdout(spark):
    holdout, train = (
        [n for n in range(30) if is_held_out(n) == in_holdout]
        for in_holdout in (True, False)
    )
    rows = [
        (holdout[0], 1),
        (train[0], 1),
        (train[0], 1),
        (train[1], 0),
        (train[1], 1),
        (train[2], None),
        (None, 1),
    ]
    assert sorted(
        get_training_labels(
            shop.table(spark, "doc_id long, quality int", *rows)
        ).collect()
    ) == [
        (train[0], 1),
        (train[1], 0),
    ]


def test_sampled_model_is_partition_invariant_and_filters_by_score(
    spark, larger_sample_dir, awkward
):
    docs = read_documents(spark, larger_sample_dir)
    labels = get_training_labels(read_labels(spark, larger_sample_dir))
    model, refit_model = (
        fit_quality_model(df, labels, max_fit_rows=100)
        for df in (docs, docs.repartition(3))
    )
    assert np.array_equal(model.weights, refit_model.weights)
    scored = score_quality(awkward, model).collect()
    filtered_df = drop_low_quality_documents(awkward, model)
    assert (
        all(0 <= row.score <= 1 for row in scored)
        and len({row.score for row in scored[:3]}) == 1
    )
    assert filtered_df.dtypes == awkward.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [
        row.doc_id for row in scored if row.predicted
    ]


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [([], 0.5, 0.5), ([(4, 1), (5, 1)], 0.6, 1), ([(1, 0)], 0, 0.3)],
)
def test_scores_follow_class_prior_with_single_class_or_no_labels(
    spark, awkward, no_documents, labels, low, high
):
    model = fit_quality_model(
        awkward, shop.table(spark, "doc_id long, label int", *labels)
    )
    assert all(
        low <= row.score <= high for row in score_quality(awkward, model).collect()
    )
    assert score_quality(no_documents, model).collect() == []
