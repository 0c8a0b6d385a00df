"""Built-in jobs. Each applies one operator to the full ``documents`` table in ``data_dir`` and returns the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, inline, sha2, substr

from pricewright.llm import personal_data, secret_scan
from pricewright.llm.documents import (
    is_held_out,
    join_labels,
    read_documents,
    read_labels,
    get_training_labels,
)
from pricewright.llm.exact_duplicates import find_exact_duplicates
from pricewright.llm.minhash import SimilarityConfig
from pricewright.llm.near_duplicates import find_near_duplicates
from pricewright.llm.quality_classifier import fit_quality_model, score_quality
from pricewright.llm.quality_rules import apply_quality_rules, fit_log_ratios
from pricewright.llm.sentence_pieces import encode_pieces
from pricewright.llm.span_examples import generate_synthetic_annotations
from pricewright.llm.span_model import fit_span_model
from pricewright.llm.spans import Rule, count_kind, format_spans
from pricewright.llm.token_attribution import attribute_tokens
from pricewright.llm.token_matrices import token_matrices, write_matrices
from pricewright.llm.vector_packing import ID_BYTES, pack_examples
from pricewright.sources.scratch import resolve_output_folder


def _build_span_report(spans_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Report all spans per document, plus counts and a hash of the strict rule matches for comparing runs."""
    rule_spans = col("rule_spans")
    return spans_df.select(
        "doc_id",
        *[count_kind(rule_spans, rule.kind).alias(f"n_{rule.kind}") for rule in rules],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def write_token_matrices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token id matrices, with segment boundaries and positions, and return their rows."""
    matrices_df = token_matrices(read_documents(spark, data_dir))
    return write_matrices(
        matrices_df, f"{resolve_output_folder(spark, output_dir)}/token_matrices"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% similarity threshold on word bigrams."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credential spans detected in each document."""
    return _build_span_report(
        secret_scan.find_secrets(read_documents(spark, data_dir)), secret_scan.RULES
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document on length, repetition and similarity to documents labelled high quality."""
    docs = read_documents(spark, data_dir)
    reference_docs = join_labels(
        docs,
        get_training_labels(read_labels(spark, data_dir)).filter(col("label") == 1),
    )
    return apply_quality_rules(docs, fit_log_ratios(docs, reference_docs))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 1024-token sequences and return each segment's location and token id checksum."""
    segments = pack_examples(read_documents(spark, data_dir)).select(
        "sequence_id", "input_ids", inline("segments")
    )
    token_ids = substr(
        "input_ids", ID_BYTES * col("offset") + 1, ID_BYTES * col("length")
    )
    checksum = crc32(token_ids).alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with a SentencePiece vocabulary and verify the encode/decode round trip."""
    return encode_pieces(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans detected in each document."""
    model = fit_span_model(generate_synthetic_annotations(spark))
    return _build_span_report(
        personal_data.find_personal_data(read_documents(spark, data_dir), model),
        personal_data.RULES,
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and identify each group's canonical document."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each document's tokens to its paragraphs, so paragraph counts sum to the document total."""
    return attribute_tokens(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the 80% training split and score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, get_training_labels(read_labels(spark, data_dir)))
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
