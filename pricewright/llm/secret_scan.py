"""Secret detection and redaction, using regex rules in Spark SQL plus scoring of assigned literals the rules miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    regexp_extract,
    sort_array,
    transform,
)
from pyspark.sql.types import DataType

from pricewright.llm.arrays import with_columns_evaluated_once
from pricewright.llm.assignments import score_literals
from pricewright.llm.batches import make_text_udf
from pricewright.llm.documents import select_texts
from pricewright.llm.spans import (
    SPANS_SCHEMA,
    Rule,
    redact_documents,
    find_rule_matches,
    rule_spans,
    span,
)

KINDS = ("assign", "access", "hex", "literal")
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
MIN_SCORE = 0.6
REDACTION_MARKER = "[SECRET]"


def _assigned_value_length(assignment: Column) -> Column:
    return length(regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))


RULES = (
    Rule(
        "assign",
        ASSIGNMENT_PATTERN,
        lambda value: _assigned_value_length(value) >= MIN_ASSIGNED_CHARS,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)


def _find_literal_spans(text: Column, min_score: float) -> Column:
    rank = KINDS.index("literal")

    def find_spans(doc_text: str) -> list[tuple]:
        literals = score_literals(doc_text)
        return [
            (start, rank, end, "literal", score)
            for start, end, score in literals
            if score >= min_score
        ]

    return make_text_udf(lambda: find_spans, DataType.fromDDL(SPANS_SCHEMA))(text)


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Detect secrets and return ``doc_id``, ``rule_spans`` and the combined ``spans`` for each row, without a shuffle.

    The rules match long values assigned to well-known names (``assign``, including the name), cloud ``access`` keys and
    long ``hex`` strings. ``spans`` also includes ``literal`` values that score at least ``min_score`` and are assigned
    to a sensitive name, directly or through other constants. Spans of different kinds may overlap. A null or empty text
    has no spans.
    """
    text = col("text")
    detected = with_columns_evaluated_once(
        select_texts(docs),
        rule_spans=rule_spans(text, RULES, KINDS),
        added=_find_literal_spans(text, min_score),
    )
    return detected.select(
        "doc_id", "rule_spans", sort_array(concat("rule_spans", "added")).alias("spans")
    )


def redact_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Replace the spans from ``find_secrets`` with ``REDACTION_MARKER``, preserving all rows and columns.

    For assignments, only the value is redacted.
    """
    text, (assign_rule, *other_rules) = col("text"), RULES
    value_spans = transform(
        find_rule_matches(text, assign_rule),
        lambda match: span(
            match["end"] - _assigned_value_length(match["value"]),
            match["end"],
            assign_rule.kind,
            KINDS,
        ),
    )
    secret_spans = concat(
        value_spans,
        rule_spans(text, other_rules, KINDS),
        _find_literal_spans(text, min_score),
    )
    return redact_documents(
        docs,
        lambda df: with_columns_evaluated_once(df, spans=secret_spans),
        lambda kind: lit(REDACTION_MARKER),
    )
