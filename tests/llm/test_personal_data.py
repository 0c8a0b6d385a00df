"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import hashlib
import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, cos, expr, sin, size

from pricewright.llm import jobs
from pricewright.llm.personal_data import find_personal_data, redact_personal_data
from pricewright.llm.span_examples import NUM_SENTENCES, generate_synthetic_annotations
from pricewright.llm.span_model import SpanModel, fit_span_model, build_margin_sql
from tests.llm import brute_force, corpus
from tests.llm.brute_force import PII_RULES

CARD_NUMBER = "4111111111111111"


@pytest.fixture(scope="module")
def model(spark) -> SpanModel:
    return fit_span_model(generate_synthetic_annotations(spark))


def test_rule_spans_match_reference_regexes(spark, model):
    fragments = [
        "a",
        "b.c",
        "@",
        "@x.y",
        ".",
        ".",
        "-",
        "_",
        "+",
        "+1",
        " ",
        "(",
        ")",
        "25",
        "6",
        "0.1.",
        CARD_NUMBER,
        "🌫",
        "٣",
    ]
    rng = random.Random(8)
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=80))) for doc_id in range(100, 500)
    ]
    rows += [row for row in corpus.EDGE_CASE_DOCS if row[0] != 9]
    actual = find_personal_data(
        corpus.create_documents_df(spark, rows), model
    ).collect()
    assert {span.kind for row in actual for span in row.rule_spans} == set(PII_RULES)
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        assert row.doc_id == doc_id
        assert [
            (s.kind, s.start, s.end) for s in row.rule_spans
        ] == brute_force.rule_spans(text, PII_RULES)
        assert [span for span in row.spans if span.score == 1] == row.rule_spans


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark, model):
    texts = [
        "x" * 500_000,
        "7" * 200_000,
        "a@b" + ".c" * 100_000,
        "+1" + "(" * 200_000,
        "é 10.0.0.1;" * 10_000,
    ]
    span_counts = (
        find_personal_data(corpus.create_documents_df(spark, enumerate(texts)), model)
        .select(size("rule_spans"))
        .collect()
    )
    assert [count for (count,) in span_counts] == [0, 0, 1, 0, 10_000]


def test_model_detects_pii_missed_by_rules_without_false_positives(
    spark, model, no_documents
):
    cases = {
        "Ring (415) 555-0134 today": "Ring [PHONE] today",
        "Mobile: 4155550134.": "Mobile: [PHONE].",
        "🌫 ann.lee [at] example [dot] com wrote": "🌫 [EMAIL] wrote",
        f"paid with {CARD_NUMBER} 10.1.2.3 late": "paid with [CARD] [IP] late",
        "from 2001:db8::8a2e:370:7334 again": "from [IP] again",
        "SSN 219-09-9999, ann@example.com": "SSN [NATIONAL_ID], [EMAIL]",
    }
    non_pii_texts = [
        "Order 4155550134 shipped",
        "at 12:30:45 on 03.04.2021",
        "pi is 3.1415926535",
        "ISBN 9780306406157",
    ]
    non_pii_texts += [
        "invoice no. 219-09-9999",
        "4111111111111112 stars",
        "Licensed under the Apache License, Version 2.0.",
    ]
    input_rows, expected_rows = (
        [*enumerate([*texts, *non_pii_texts], 20), *corpus.EDGE_CASE_DOCS]
        for texts in (cases, cases.values())
    )
    redacted_df = redact_personal_data(
        corpus.create_documents_df(spark, input_rows), model
    )
    assert (
        redacted_df.collect()
        == corpus.create_documents_df(spark, expected_rows).collect()
    )
    assert find_personal_data(no_documents, model).collect() == []


def test_precision_and_recall_on_holdout_sentences(spark, model):
    holdout_rows = generate_synthetic_annotations(
        spark, NUM_SENTENCES + 2000
    ).collect()[NUM_SENTENCES:]
    docs_df = corpus.create_documents_df(
        spark, enumerate(row.text for row in holdout_rows)
    )
    actual = find_personal_data(docs_df, model).collect()
    expected_spans = {
        (doc_id, *span) for doc_id, row in enumerate(holdout_rows) for span in row.spans
    }
    span_scores = {
        (row.doc_id, span.kind, span.start, span.end): span.score
        for row in actual
        for span in row.spans
    }
    model_spans = {span for span, score in span_scores.items() if score < 1}
    assert len(expected_spans & span_scores.keys()) > 0.93 * len(expected_spans)
    assert len(expected_spans & model_spans) > 0.93 * len(model_spans)


def test_margin_sql_matches_gbt_raw_prediction(spark):
    x = array(sin("id"), col("id") % 7 / 1e9, cos("id"))
    label = (x[0] * x[2] + x[1] * 1e8 > 0.3).cast("double")
    train_df = spark.range(300).select(
        x.alias("x"), array_to_vector(x).alias("features"), label.alias("label")
    )
    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(train_df.coalesce(1))
    for raw_prediction, margin in (
        gbt_model.transform(train_df)
        .select("rawPrediction", expr(build_margin_sql(gbt_model)))
        .collect()
    ):
        assert margin == pytest.approx(raw_prediction[1])


def test_rejects_too_few_annotations(spark):
    with pytest.raises(ValueError, match="Too few"):
        fit_span_model(generate_synthetic_annotations(spark, 1))


def test_job_reports_every_document_without_python_udfs(
    spark, larger_sample_dir, sample_texts, capsys
):
    result_df = jobs.personal_data_spans(spark, larger_sample_dir)
    actual = result_df.collect()
    assert len(actual) == len(sample_texts) and any(row.spans for row in actual)
    for row in actual:
        text = sample_texts[row.doc_id]
        spans = brute_force.rule_spans(text, PII_RULES)
        serialized_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert sum(bool(row.spans) and not any(row[1:5]) for row in actual) <= 0.002 * len(
        actual
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "UDF" not in plan
