import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pricewright.llm import jobs
from pricewright.llm.token_attribution import (
    ATTRIBUTION_RULES,
    SECTIONS_SCHEMA,
    attribute_tokens,
)
from tests import shop
from tests.llm import corpus

SECTIONED_DOCS_SCHEMA = f"doc_id long, text string, fields {SECTIONS_SCHEMA}"


def brute_force_attribution(offsets, sections, rule: str) -> tuple[Counter, Counter]:
    counts, crossing_counts = Counter(), Counter()
    for start, end in offsets:
        candidates = []
        for i, (_, low, high) in enumerate(sections):
            if (
                None not in (low, high)
                and (overlap := min(end, high) - max(start, low)) > 0
            ):
                candidates.append(
                    (
                        {"most": -overlap, "first": low, "last": -low}[rule],
                        low,
                        i,
                        overlap < end - start,
                    )
                )
        *_, section_no, crosses_boundary = min(candidates, default=(None, False))
        counts[section_no] += 1
        crossing_counts[section_no] += crosses_boundary
    return counts, crossing_counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_tokenizer_offsets(spark, tokenizer, rule):
    rng = random.Random(9)
    rows = [(-1, "no sections at all", None), (-2, None, [("title", 0, 5)])]
    for doc_id in range(80):
        text = corpus.generate_text(doc_id, 10) + " 霧🌫  it's\n\ninternational"
        bounds = sorted(rng.choices(range(len(text) + 3), k=12))
        sections = [
            ("field", low, high + rng.choice([0, 0, 0, -2, 4]))
            for low, high in zip(bounds, bounds[1:])
        ]
        rows.append(
            (
                doc_id,
                text,
                rng.sample([*sections, (None, None, 9), ("open", 3, None)], 12),
            )
        )
    actual = attribute_tokens(
        shop.table(spark, SECTIONED_DOCS_SCHEMA, *rows), col("fields"), rule
    ).collect()
    for doc_id, text, sections in rows:
        offsets, doc_rows = tokenizer.encode(text or "").offsets, [
            row for row in actual if row.doc_id == doc_id
        ]
        counts, crossing_counts = brute_force_attribution(offsets, sections or [], rule)
        indexed = [*enumerate(sections or []), (None, (None, None, None))]
        assert [row[1:7] for row in doc_rows] == [
            (i, *section, counts[i], crossing_counts[i]) for i, section in indexed
        ]
        assert {row.doc_tokens for row in doc_rows} == {len(offsets)}
        assert sum(row.token_share for row in doc_rows) == pytest.approx(len(offsets))


def test_boundary_crossing_token_is_counted_once_and_prorated_by_characters(spark):
    # 'Hello' and ' world' are one token each; the section boundary falls after ' w'.
    docs = shop.table(
        spark,
        SECTIONED_DOCS_SCHEMA,
        (1, "Hello world", [("title", 0, 7), ("body", 7, 11)]),
    )
    actual = (
        attribute_tokens(docs, col("fields"))
        .select("name", "n_tokens", "n_crossing", "token_share")
        .collect()
    )
    assert actual == [
        ("title", 1, 0, pytest.approx(4 / 3)),
        ("body", 1, 1, pytest.approx(2 / 3)),
        (None, 0, 0, 0),
    ]


def test_job_counts_every_paragraph_and_every_token(
    spark, larger_sample_dir, sample_texts, tokenizer
):
    actual = jobs.paragraph_token_counts(spark, larger_sample_dir).toPandas()
    assert set(actual.doc_id) == set(sample_texts)
    for doc_id, rows in actual.groupby("doc_id"):
        text, paragraphs = sample_texts[doc_id], rows.dropna().astype(
            {"start": int, "end": int}
        )
        assert rows.n_tokens.sum() == len(tokenizer.encode(text).ids)
        assert [text[row.start : row.end] for row in paragraphs.itertuples()] == list(
            filter(None, text.split("\n"))
        )
        assert list(paragraphs.name) == ["lead"] + ["body"] * (len(paragraphs) - 1)


def test_reports_token_totals_for_edge_case_documents(awkward, no_documents, tokenizer):
    totals = (
        attribute_tokens(awkward)
        .where("section_no IS NULL")
        .select("doc_id", "doc_tokens")
        .collect()
    )
    assert totals == [
        (doc_id, len(tokenizer.encode(text or "").ids))
        for doc_id, text in corpus.EDGE_CASE_DOCS
    ]
    assert attribute_tokens(awkward.where("text IS NULL")).collect() == [
        (1, None, None, None, None, 0, 0, 0, 0)
    ]
    assert attribute_tokens(no_documents).collect() == []
