"""Corpus table readers and the text and label helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, make_valid_utf8

from pricewright.sources.tables import require_columns, table_path

# Word delimiters, matching those used by ``bytes.split``.
WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FOLDS = 5
MAX_BROADCAST_LABELS = 2_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(
        spark.read.parquet(table_path(data_dir, "documents")), ["doc_id", "text"]
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_columns(
        spark.read.parquet(table_path(data_dir, "labels")), ["doc_id", "quality"]
    )


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("long"), sanitise_text().alias("text"))


def is_held_out() -> Column:
    """Flag documents in the 20% holdout set, whose labels must not be used for training. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False))


def get_training_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``label`` for documents outside the holdout set with a quality of 0 or 1.

    Conflicting labels resolve to 0 (low quality).
    """
    valid_df = labels.filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1) & ~is_held_out()
    )
    return valid_df.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        F.min("quality").cast("int").alias("label")
    )


def join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join texts with their labels. Small label tables are broadcast to avoid shuffling the text."""
    can_broadcast = labels.count() <= MAX_BROADCAST_LABELS
    return select_texts(docs).join(
        broadcast(labels) if can_broadcast else labels.hint("shuffle_hash"), "doc_id"
    )
