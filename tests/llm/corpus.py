"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests import shop

SYLLABLES = [
    "an",
    "ber",
    "co",
    "dé",
    "el",
    "fi",
    "gus",
    "ha",
    "in",
    "jo",
    "ka",
    "lu",
    "mö",
    "ne",
    "or",
    "pa",
]
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "row",
    "key",
    "spans",
    "salt",
    "rest",
    "block",
    "ids",
    "size",
    "words",
    "sections",
]


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int = 80) -> str:
    random_words = words(seed, num_words)
    return " ".join(
        " ".join(random_words[i : i + 9]).capitalize() + "."
        for i in range(0, num_words, 9)
    )


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (None, generate_text(6)),
    (
        7,
        "霧 🌫️ ▁ nul\0 \ufeff next\x85line   two  spaces\n\n \n it's <|endoftext|> \x1c ",
    ),
    (8, generate_text(8, 30_000)),
    (9, "x" * 50_000),
    (-(2**63), "1 " * 10_000),
]


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns that every operator must tolerate."""
    df = shop.table(spark, "doc_id long, text string", *rows)
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    return df.withColumns(
        extra_columns | dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
