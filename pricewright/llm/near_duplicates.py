"""Near-duplicate detection: MinHash LSH generates candidates, and exact Jaccard similarity on full texts verifies them.

A bucket may hold a third of the corpus, either duplicates or dissimilar texts with shared boilerplate, so its pairs are
never enumerated. Each member is compared with one pivot, which links duplicates in linear time. If a bucket still spans
several components, prefix filtering finds every cross-component pair that could reach the threshold. When there are
many, a sample is verified first: one edge merges two components, so their remaining pairs can be skipped.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from pricewright.llm.batches import iter_rows, make_text_udf
from pricewright.llm.components import connected_components
from pricewright.llm.documents import select_texts
from pricewright.llm.minhash import CirculantMinHash, SimilarityConfig
from pricewright.operators.skew import salted_join
from pricewright.sources.scratch import Store, materialize, workspace

SKETCH_SCHEMA = (
    StructType().add("n_shingles", LongType()).add("buckets", ArrayType(LongType()))
)
# Initial fan-out limit for the prefix join (output rows per input row), and its growth factor per pass.
MEETINGS_PER_PREFIX = 32
ALLOWANCE_GROWTH = 8


def _compute_sketches(
    corpus: DataFrame, similarity: SimilarityConfig, seed: int
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the LSH ``buckets`` for each document."""

    def make_sketcher() -> Callable[[bytes], tuple]:
        hasher = CirculantMinHash(*similarity.banding(), seed)

        def compute_sketch(text: bytes) -> tuple:
            hashes = similarity.shingle_hashes(text)
            return len(hashes), hasher.buckets(hashes)

        return compute_sketch

    return corpus.select(
        "doc_id", make_text_udf(make_sketcher, SKETCH_SCHEMA)("text").alias("sketch")
    ).select("doc_id", "sketch.*")


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets. ``centrality`` is the total size of a document's shared buckets."""
    entries = sketches.filter(col("doc_id").isNotNull()).select(
        "doc_id", explode("buckets").alias("bucket")
    )
    shared_buckets = (
        entries.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    members = salted_join(entries, shared_buckets.hint("shuffle_hash"), ["bucket"])
    return members.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("doc_id"))
    )


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's highest-centrality document, which is usually the original."""
    pivots = members.groupBy("bucket").agg(
        F.max(struct("centrality", "doc_id"))["doc_id"].alias("other_id")
    )
    pairs = salted_join(members.select("bucket", "doc_id"), pivots, ["bucket"]).select(
        "doc_id", "other_id"
    )
    return pairs.filter(col("doc_id") != col("other_id")).distinct()


def _confirmed(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the similarity threshold, comparing exact shingles rather than hashes."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(4)(similarity.shingles)
        for batch in batches:
            is_similar = [
                similarity.holds(shingles(text), shingles(other))
                for _, _, text, other in iter_rows([batch])
            ]
            yield batch.select(["doc_id", "other_id"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    with_text = salted_join(pairs, candidates, ["doc_id"])
    with_both_texts = salted_join(
        with_text,
        candidates.toDF("other_id", "other_text"),
        ["other_id"],
        skew_of=pairs,
    )
    return with_both_texts.select(
        "doc_id", "other_id", "text", "other_text"
    ).mapInArrow(verify_pairs, pairs.schema)


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _find_unresolved_documents(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return documents in buckets that span multiple components. Buckets of two are skipped as already compared."""
    assigned = _with_components(members.filter(col("size") > 2), components)
    bucket_stats = assigned.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("mixed")
    )
    unresolved = salted_join(
        assigned, bucket_stats.filter("mixed"), ["bucket"], "left_semi", skew_of=members
    )
    return unresolved.select("doc_id", "component_id", "centrality").distinct()


def _get_distinct_shingle_sets(
    unresolved: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``shingles`` once per distinct text in each component, since exact duplicates add no new edges."""
    shingle_udf = make_text_udf(
        lambda: lambda text: similarity.shingle_hashes(text).view(np.int64),
        ArrayType(LongType()),
    )
    distinct_texts = (
        candidates.join(unresolved, "doc_id")
        .groupBy("component_id", "text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("centrality").alias("centrality"))
    )
    return distinct_texts.withColumn("shingles", shingle_udf("text")).drop("text")


def _build_prefix_index(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Index each set's prefix: shingles that could be the rarest one shared with a near-duplicate in another component.

    With shingles ordered rarest first, enough must remain from that position to meet the required overlap; ``reach`` is
    the largest matching set size for which they do. Shingles confined to one component cannot add to the overlap, and
    boilerplate sorts last, so neither generates pairs. ``leads`` flags the leader component, which contains the
    highest-centrality document with that shingle.
    """
    with_size = shingle_sets.withColumn("size", size("shingles"))
    postings = with_size.withColumn("shingle", explode("shingles")).drop("shingles")
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        max_by("component_id", "centrality").alias("leader"),
        (F.min("component_id") < F.max("component_id")).alias("mixed"),
    )
    shared_postings = salted_join(
        postings.drop("centrality"),
        shingle_stats.filter("mixed").hint("shuffle_hash"),
        ["shingle"],
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    n_remaining = row_number().over(frequency_window).cast("long")
    max_match_size = floor(n_remaining * (100 + percent) / percent) - col("size")
    is_leader = col("component_id") == col("leader")
    ranked = shared_postings.select(
        "shingle",
        "doc_id",
        "component_id",
        "size",
        max_match_size.alias("reach"),
        is_leader.alias("leads"),
    )
    return ranked.filter(100 * col("reach") >= percent * col("size"))


def _can_be_smaller_side() -> Column:
    """Return whether a prefix row can match a set at least as large as its own."""
    return col("reach") >= col("size")


def _estimate_join_fanout(prefixes: DataFrame) -> float:
    """Estimate the output rows per prefix row of the ``_generate_prefix_pairs`` join, using only counts."""
    is_follower = ~col("leads")
    follower_pairs = count("*").cast("double") * count_if(
        _can_be_smaller_side() & is_follower
    )
    leader_pairs = count_if(is_follower).cast("double") * count_if(
        _can_be_smaller_side() & ~is_follower
    )
    counts = prefixes.groupBy("shingle").agg(
        (follower_pairs + leader_pairs).alias("met"), count("*").alias("rows")
    )
    return counts.agg(F.sum("met") / F.sum("rows")).first()[0] or 0.0


def _generate_prefix_pairs(prefixes: DataFrame, fraction: float = 1.0) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle, sampling ``fraction`` of the smaller-side documents.

    The leader component is never joined with itself.
    """
    is_sampled = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52 < fraction
    smaller = prefixes.filter(_can_be_smaller_side() & is_sampled).select(
        "shingle",
        "leads",
        struct("doc_id", "component_id", "size", "reach").alias("other"),
    )
    join_flags = when(col("leads"), array(lit(False))).otherwise(
        array(lit(False), lit(True))
    )
    larger = prefixes.withColumn("leads", explode(join_flags))
    joined = salted_join(larger, smaller, ["shingle", "leads"]).filter(
        (col("component_id") != col("other.component_id"))
        & (struct("other.size", "other.doc_id") < struct("size", "doc_id"))
        & (col("size") <= col("other.reach"))
        & (col("other.size") <= col("reach"))
    )
    return joined.select("doc_id", col("other.doc_id").alias("other_id")).distinct()


def _merge_components(
    components: DataFrame,
    shingle_sets: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Merge components linked by near-duplicates in ``shingle_sets``. The final pass checks all remaining pairs."""
    max_fanout = MEETINGS_PER_PREFIX
    while True:
        prefixes = store(_build_prefix_index(shingle_sets, similarity.percent))
        fanout = _estimate_join_fanout(prefixes)
        if fanout:
            edges = _confirmed(
                store(_generate_prefix_pairs(prefixes, max_fanout / fanout)),
                candidates,
                similarity,
            )
            components = connected_components(components.union(store(edges)), store)
        if fanout <= max_fanout:
            return components
        shingle_sets = store(
            _with_components(shingle_sets.drop("component_id"), components)
        )
        max_fanout = max_fanout * ALLOWANCE_GROWTH


def _compute_components(
    corpus: DataFrame, sketches: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    members = store(_get_bucket_members(sketches))
    candidates = store(
        corpus.join(
            members.select("doc_id").distinct().hint("shuffle_hash"),
            "doc_id",
            "left_semi",
        )
    )
    edges = store(
        _confirmed(store(_generate_pivot_pairs(members)), candidates, similarity)
    )
    components = connected_components(edges, store)

    shingle_sets = store(
        _get_distinct_shingle_sets(
            _find_unresolved_documents(members, components), candidates, similarity
        )
    )
    return _merge_components(components, shingle_sets, candidates, similarity, store)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig(), seed: int = 42
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and only that document is marked ``kept``.
    Texts with no words never match. Rows with a null id never match either, and are kept with a null component.
    Rows that share an id are treated as one document with the edges of all their texts.
    """
    corpus = select_texts(docs).withColumn("text", col("text").cast("binary"))
    with workspace(docs.sparkSession) as store:
        sketches = store(_compute_sketches(corpus, similarity, seed))
        assigned = _with_components(
            sketches.drop("buckets"),
            _compute_components(corpus, sketches, similarity, store),
        )
        return materialize(
            assigned.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, preserving all columns."""
    duplicate_ids = (
        find_near_duplicates(docs, similarity)
        .filter(~col("kept"))
        .select("doc_id")
        .hint("shuffle_hash")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
