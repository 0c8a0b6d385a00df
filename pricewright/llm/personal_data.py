"""PII detection and redaction in pure Spark SQL, using strict rules plus a model for the cases they miss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    forall,
    format_string,
    length,
    sort_array,
    split,
    upper,
)

from pricewright.llm.arrays import with_columns_evaluated_once
from pricewright.llm.documents import select_texts
from pricewright.llm.span_candidates import KINDS, extract_digits, luhn_remainder
from pricewright.llm.span_model import SpanModel
from pricewright.llm.spans import Rule, drop_nested_spans, redact_documents, rule_spans


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    return length(extract_digits(value)).between(12, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


def _is_phone(value: Column) -> Column:
    return length(extract_digits(value)).between(9, 15)


# Matches start only at the beginning of a character run, and possessive quantifiers prevent backtracking. This gives
# the same matches as the naive patterns, but in linear time and without recursion on very long runs.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)


def _with_spans(df: DataFrame, model: SpanModel) -> DataFrame:
    detected = with_columns_evaluated_once(
        model.with_accepted(df), rule_spans=rule_spans(col("text"), RULES, KINDS)
    )
    outermost_spans = drop_nested_spans(concat("rule_spans", "accepted"))
    model_spans = F.filter(outermost_spans, lambda candidate: candidate["score"] < 1)
    return with_columns_evaluated_once(
        detected, spans=sort_array(concat("rule_spans", model_spans))
    )


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII and return ``doc_id``, ``rule_spans`` and the combined ``spans`` for each row, without a shuffle.

    The rules match email addresses, IPv4 addresses, Luhn-valid card numbers and international phone numbers. Rule spans
    are always retained and score 1. Candidates accepted by the model are added unless nested in another span; they
    cover national and spelled-out formats, and values the rules miss because of adjacent digits. A null or empty text
    has no spans.
    """
    return _with_spans(select_texts(docs), model).select(
        "doc_id", "rule_spans", "spans"
    )


def _redaction_marker(kind: Column) -> Column:
    return format_string("[%s]", upper(kind))


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans from ``find_personal_data`` with markers like ``[PHONE]``, preserving all rows and columns."""
    return redact_documents(docs, lambda df: _with_spans(df, model), _redaction_marker)
