import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, concat, lit, when

from pricewright.llm import jobs, statements
from pricewright.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import assert_tables_equal, run_sql
from tests.llm import corpus


def expected_exact_duplicates(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return corpus.sort_rows(
        (
            doc_id,
            min(group)[2],
            len(group),
            doc_id == min(group)[2],
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, group in groups.items()
        for *_, doc_id in group
    )


def test_job_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(larger_sample_dir, statements.EXACT_DUPLICATE_GROUPS_SQL)
    assert_tables_equal(jobs.exact_duplicate_groups(spark, larger_sample_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_multilevel_comparison_distinguishes_texts_differing_at_any_byte(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, "".join(rng.choices("éè\0 \n", k=rng.randint(0, 7))))
        for doc_id in range(600)
    ]
    result_df = find_exact_duplicates(
        corpus.create_documents_df(spark, rows), first_digit=1, growth=2
    )
    assert corpus.sort_rows(result_df.collect()) == expected_exact_duplicates(rows)


def test_long_texts_are_compared_in_full(spark):
    long_text = corpus.generate_text(8, 30_000)
    rows = [
        *corpus.EDGE_CASE_DOCS,
        (20, long_text[:-1] + "!"),
        (21, long_text + "\n"),
        (22, corpus.generate_text(6)),
        (23, "\xa0"),
    ]
    assert corpus.sort_rows(
        find_exact_duplicates(corpus.create_documents_df(spark, rows)).collect()
    ) == expected_exact_duplicates(rows)


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "ab"),
        (1, "other"),
        (None, "c"),
        (None, "c"),
        (None, "d"),
        (2, "d"),
        (3, None),
    ]
    docs_df = corpus.create_documents_df(spark, rows)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(1, "a b"), (1, "other"), (2, "d"), (3, None), (None, "c")]
    assert (
        corpus.sort_rows(deduplicated_df.select("doc_id", "text").collect()) == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_duplicate_group(spark):
    text = when(col("id") % 3 == 2, corpus.generate_text(1)).otherwise(
        col("id").cast("string")
    )
    result_df = find_exact_duplicates(
        spark.range(30_000).select(col("id").alias("doc_id"), text.alias("text"))
    )
    assert result_df.filter("NOT kept").groupBy(
        "keep_id", "group_size"
    ).count().collect() == [(2, 10_000, 9_999)]


def test_empty_input_returns_no_rows(no_documents):
    assert drop_exact_duplicates(no_documents).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_repeated_rows_are_partially_deduplicated_before_shuffle(spark):
    doc_id = when(col("id") % 3 == 0, lit(7)).cast("long").alias("doc_id")
    duplicates_df = spark.range(3000, numPartitions=4).select(
        doc_id, concat(lit("text "), col("id") % 2).alias("text")
    )
    deduplicated_df = drop_exact_duplicates(duplicates_df)
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    plan_below_partial_limit = plan.split(", 1, Partial")[1].split("Range")[0]
    assert "Exchange" not in plan_below_partial_limit
    assert sorted(deduplicated_df.collect()) == [(7, "text 0"), (7, "text 1")]
