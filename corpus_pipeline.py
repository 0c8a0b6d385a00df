"""Corpus preprocessing pipeline: quality filtering, deduplication, secret redaction and sequence packing.

Each stage takes the Spark session, the previous stage's output and the input data directory. All stages except the
last preserve the input schema. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pricewright.llm.documents import read_documents, read_labels, get_training_labels
from pricewright.llm.exact_duplicates import drop_exact_duplicates
from pricewright.llm.near_duplicates import drop_near_duplicates
from pricewright.llm.quality_classifier import (
    drop_low_quality_documents,
    fit_quality_model,
)
from pricewright.llm.secret_scan import redact_secrets
from pricewright.llm.vector_packing import pack_examples
from pricewright.sources.scratch import materialize, workspace


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_quality_model(
        read_documents(spark, sf_dir), get_training_labels(read_labels(spark, sf_dir))
    )
    return drop_low_quality_documents(docs, model)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep exactly one row per group: longest text, then smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_of_alike_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (80% similarity on five-word shingles), keeping the smallest id in each cluster.

    Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a redaction marker and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed sequence of up to 1024 token ids, with its loss mask and source document segments."""
    return pack_examples(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_of_equal_texts),
    ("minhash_near_dedup", keep_one_of_alike_texts),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as store:
        for stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
