import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pricewright.llm import jobs, near_duplicates, statements
from pricewright.llm.components import connected_components
from pricewright.llm.minhash import (
    FALSE_NEGATIVE_RATE,
    UNIVERSE_BITS,
    CirculantMinHash,
    SimilarityConfig,
)
from pricewright.sources.scratch import workspace
from tests import shop
from tests.compare import assert_tables_equal, run_sql
from tests.llm import brute_force, corpus


@pytest.fixture(scope="module")
def hasher() -> CirculantMinHash:
    return CirculantMinHash(*SimilarityConfig().banding(), seed=1)


@pytest.fixture(scope="module")
def tangle() -> dict[int, str | None]:
    """Return variants around the threshold, a near-duplicate chain, copies and distinct texts sharing a passage."""
    rng = random.Random(4)
    original = corpus.words(1, 100)
    passage = corpus.words(2, 60)

    def mutate_words(words: list[str], num_changes: int) -> list[str]:
        changed_indices = set(rng.sample(range(len(words)), num_changes))
        return [
            f"new{rng.randrange(4)}" if i in changed_indices else word
            for i, word in enumerate(words)
        ]

    word_lists = [mutate_words(original, rng.randint(2, 9)) for _ in range(150)]
    word_lists += [
        corpus.words(3, 400)[start : start + 100] for start in range(0, 300, 10)
    ]
    word_lists += [
        passage + corpus.words(100 + seed, rng.randint(3, 30)) for seed in range(150)
    ]
    word_lists += [corpus.words(4, 30)] * 160 + [
        list("abcde"),
        list("abcdef"),
        list("ABCDEFGH"),
    ]
    texts = [*map(" ".join, word_lists), "Solo", "solo\n", "É", "é", "", "", None, " "]
    return dict(enumerate(rng.sample(texts, len(texts))))


def get_component_ids(
    spark, texts: dict, similarity: SimilarityConfig
) -> dict[int, int]:
    rows = near_duplicates.find_near_duplicates(
        corpus.create_documents_df(spark, texts.items()), similarity
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_shingles == len(
            brute_force.shingles(texts[row.doc_id], similarity.shingle_words)
        )
        assert row.kept == (row.doc_id == row.component_id)
    return {row.doc_id: row.component_id for row in rows}


def test_signature_holds_minimum_rank_for_each_circular_shift(hasher):
    hashes = SimilarityConfig().shingle_hashes(corpus.generate_text(1, 1500).encode())
    permuted = hasher.scatter[hashes >> np.uint64(64 - UNIVERSE_BITS)]
    signature = hasher.signature(hashes)
    for shift in (0, 1, 77, len(signature) - 1):
        assert signature[shift] == np.roll(hasher.ranks, -shift)[permuted].min()


def test_signature_and_band_collision_rates_follow_jaccard_similarity(hasher):
    random_sets = np.random.default_rng(2).integers(
        2**64, size=(400, 100), dtype=np.uint64
    )
    pairs = [(hashes[:90], hashes[10:]) for hashes in random_sets]
    assert np.mean(
        [hasher.signature(a) == hasher.signature(b) for a, b in pairs]
    ) == pytest.approx(0.8, abs=0.01)
    collisions = np.array([hasher.buckets(a) == hasher.buckets(b) for a, b in pairs])
    assert (
        collisions.mean()
        == pytest.approx(0.8 ** SimilarityConfig().banding()[1], abs=0.015)
        and collisions.any(axis=1).all()
    )


@pytest.mark.parametrize("percent", [1, 50, 80, 95, 100])
def test_banding_bounds_false_negative_rate(percent):
    num_bands, rows_per_band = SimilarityConfig(percent=percent).banding()
    assert (1 - (percent / 100) ** rows_per_band) ** num_bands <= FALSE_NEGATIVE_RATE


def test_job_matches_reference_sql(spark, larger_sample_dir):
    expected = run_sql(larger_sample_dir, statements.NEAR_DUPLICATE_GROUPS_SQL)
    assert_tables_equal(jobs.near_duplicate_groups(spark, larger_sample_dir), expected)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("width", "percent"), [(2, 80), (5, 60)])
def test_components_match_brute_force(spark, tangle, width, percent):
    expected = brute_force.near_duplicate_components(tangle, width, percent)
    assert (
        get_component_ids(spark, tangle, SimilarityConfig(width, percent)) == expected
    )


def test_multi_pass_pair_comparison_matches_brute_force(spark, tangle, monkeypatch):
    monkeypatch.setattr(near_duplicates, "MEETINGS_PER_PREFIX", 0.05)
    monkeypatch.setattr(near_duplicates, "ALLOWANCE_GROWTH", 10_000)
    assert get_component_ids(
        spark, tangle, SimilarityConfig(2, 80)
    ) == brute_force.near_duplicate_components(tangle, 2, 80)


def test_merges_large_components_without_comparing_all_pairs(spark, monkeypatch):
    similarity = SimilarityConfig(2, 80)
    group_size = 1000
    pair_counts = []
    texts = [
        (doc_id, " ".join([*corpus.words(1, 40), f"end{doc_id}"]).encode())
        for doc_id in range(2 * group_size)
    ]
    candidates_df = shop.table(spark, "doc_id long, text binary", *texts)
    components_df = candidates_df.select(
        "doc_id", (col("doc_id") % 2).alias("component_id"), lit(1).alias("centrality")
    )
    verify_pairs = near_duplicates._confirmed

    def count_and_verify_pairs(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return verify_pairs(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_verify_pairs)
    with workspace(spark) as materialize:
        shingle_sets_df = materialize(
            near_duplicates._get_distinct_shingle_sets(
                components_df, candidates_df, similarity
            )
        )
        unmerged_df = materialize(components_df.filter("doc_id > 1").drop("centrality"))
        actual = near_duplicates._merge_components(
            unmerged_df, shingle_sets_df, candidates_df, similarity, materialize
        ).collect()
    assert sorted(actual) == [(doc_id, 0) for doc_id in range(1, 2 * group_size)]
    assert sum(pair_counts) < group_size**2 / 10


def test_prefix_filter_has_no_false_negatives(spark, tangle):
    similarity = SimilarityConfig(2, 80)
    texts = {doc_id: (text or "").encode() for doc_id, text in tangle.items()}
    rows = [
        (doc_id, similarity.shingle_hashes(text).view(np.int64))
        for doc_id, text in texts.items()
    ]
    shingle_sets_df = shop.table(
        spark, "doc_id long, shingles array<long>", *rows
    ).withColumns({"component_id": col("doc_id") % 7, "centrality": col("doc_id")})
    candidate_pairs = set(
        map(
            frozenset,
            near_duplicates._generate_prefix_pairs(
                near_duplicates._build_prefix_index(shingle_sets_df, 80)
            ).collect(),
        )
    )
    shingles = {doc_id: similarity.shingles(text) for doc_id, text in texts.items()}
    cross_component_pairs = [(a, b) for a in texts for b in range(a) if a % 7 != b % 7]
    similar_pairs = {
        frozenset((a, b))
        for a, b in cross_component_pairs
        if similarity.holds(shingles[a], shingles[b])
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 1.5 * len(
        similar_pairs
    )


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_converge_with_few_edges_per_task(spark):
    rng = random.Random(6)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(100, 400)],
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    with workspace(spark) as materialize:
        edges_df = materialize(
            shop.table(spark, "a long, b long", *rng.sample(edges, len(edges)))
        )
        actual = connected_components(
            edges_df, materialize, links_per_task=10
        ).collect()
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_preserves_schema_and_rows_with_blank_text_or_null_id(spark):
    duplicates = [
        (20, corpus.generate_text(8, 30_000)[:-500]),
        (21, corpus.generate_text(5).upper().replace("É", "é").replace("Ö", "ö")),
    ]
    docs_df = corpus.create_documents_df(
        spark, [*corpus.EDGE_CASE_DOCS, *duplicates, (22, corpus.generate_text(6))]
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = corpus.sort_rows([*corpus.EDGE_CASE_DOCS, (22, corpus.generate_text(6))])
    assert (
        corpus.sort_rows(deduplicated_df.select("doc_id", "text").collect()) == expected
    )


def test_empty_input_returns_no_rows(no_documents):
    assert near_duplicates.drop_near_duplicates(no_documents).collect() == []
