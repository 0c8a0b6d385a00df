"""Find, format and redact text spans using only Spark SQL expressions.

A span is a struct of ``start``, ``rank``, ``end``, ``kind`` and ``score``. Offsets are in code points, zero-based and
end-exclusive; ``rank`` is the index of its kind in the scanner's list, so spans sort by start and then by kind.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from pricewright.llm.arrays import (
    bind,
    with_columns_evaluated_once,
    lagged,
    record,
    prefix_scan,
)
from pricewright.llm.documents import sanitise_text

SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
CONTEXT_CHARS = 32
UTF32_BOM = b"\0\0\xfe\xff"


class Rule(NamedTuple):
    """A detection rule: the leftmost, non-overlapping matches of ``pattern`` whose text passes ``accepts``."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)


def span(
    start: Column,
    end: Column,
    kind: str,
    kinds: Sequence[str],
    score: Column | float = 1.0,
) -> Column:
    return record(
        start=start,
        rank=lit(kinds.index(kind)),
        end=end,
        kind=lit(kind),
        score=lit(score),
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``start``, ``end``, ``value``, and ``before`` and ``after`` context up to adjacent matches.

    Spark does not expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        strides = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            prefix_scan(strides, lambda left, right: left + right),
            lambda end, index: record(
                start=end - length(values[index]),
                end=end,
                value=values[index],
                before=F.right(gaps[index], lit(CONTEXT_CHARS)),
                after=F.left(gaps[index + 1], lit(CONTEXT_CHARS)),
            ),
        )

    def bind_gaps(values: Column) -> Column:
        return bind(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_matches(values, gaps),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), bind_gaps)


def find_rule_matches(text: Column, rule: Rule) -> Column:
    return F.filter(
        find_matches(text, rule.pattern), lambda match: rule.accepts(match["value"])
    )


def rule_spans(text: Column, rules: Sequence[Rule], kinds: Sequence[str]) -> Column:
    """Return the sorted spans from all rules. Spans from different rules may overlap."""

    def find_spans(rule: Rule) -> Column:
        return transform(
            find_rule_matches(text, rule),
            lambda match: span(match["start"], match["end"], rule.kind, kinds),
        )

    return sort_array(concat(*map(find_spans, rules)))


def count_kind(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def drop_nested_spans(spans: Column) -> Column:
    """Drop nested spans, keeping the highest-scoring of any duplicates. The result is sorted by both start and end."""

    def filter_outermost(sorted_spans: Column) -> Column:
        prev_max_ends = bind(
            prefix_scan(sorted_spans["end"], lambda left, right: greatest(left, right)),
            lagged,
        )
        return bind(
            prev_max_ends,
            lambda max_ends: F.filter(
                sorted_spans, lambda s, index: s["end"] > max_ends[index]
            ),
        )

    keyed_spans = transform(
        spans,
        lambda s: record(
            start=s["start"], longer=-s["end"], better=-s["score"], span=s
        ),
    )
    return bind(sort_array(keyed_spans)["span"], filter_outermost)


def _redact_text(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace spans with markers. Slicing fixed-width UTF-32 avoids scanning from the start for each offset."""

    def replace_spans(utf32_text: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(UTF32_BOM), substr(utf32_text, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def build_part(s: Column, prev_end: Column) -> Column:
            return when(
                s["start"] >= prev_end,
                concat(slice_text(prev_end, s["start"]), marker(s["kind"])),
            )

        parts = zip_with(sorted_spans, lagged(sorted_spans["end"]), build_part)
        return concat(
            array_join(parts, ""),
            slice_text(element_at(sorted_spans, -1)["end"], length(text)),
        )

    return bind(
        drop_nested_spans(spans),
        lambda sorted_spans: bind(
            encode(text, "UTF-32"),
            lambda utf32_text: replace_spans(utf32_text, sorted_spans),
        ),
    )


def redact_documents(
    docs: DataFrame,
    with_spans: Callable[[DataFrame], DataFrame],
    marker: Callable[[Column], Column],
) -> DataFrame:
    """Replace each group of overlapping spans with one ``marker(kind)``, preserving all rows and columns.

    ``with_spans`` adds a ``spans`` column to a DataFrame with a ``text`` column. If present, ``n_chars`` is recomputed
    from the redacted text. Rows without spans, including those with null text, are unchanged.
    """
    spans_df = with_spans(
        docs.select(struct("*").alias("row"), sanitise_text().alias("text"))
    )
    redacted_df = with_columns_evaluated_once(
        spans_df,
        new=when(size("spans") > 0, _redact_text(col("text"), col("spans"), marker)),
    )
    row = col("row").withField("text", coalesce("new", "row.text"))
    if "n_chars" in docs.columns:
        n_chars = length("new").cast(docs.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(n_chars, "row.n_chars"))
    return redacted_df.select(row.alias("row")).select("row.*")
