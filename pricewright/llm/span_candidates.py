"""High-recall PII candidate generation, and the features used to classify the candidates."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from pricewright.llm.arrays import array_sum
from pricewright.llm.spans import find_matches, span

KINDS = ("email", "ip", "card", "phone", "national_id")


class CandidateGenerator(NamedTuple):
    """A bounded-length regex, applied only to texts that match the cheaper ``trigger`` prefilter."""

    kind: str
    trigger: str
    pattern: str


def _make_numeric_generator(kind: str, pattern: str) -> CandidateGenerator:
    return CandidateGenerator(kind, "[0-9]", f"(?<![0-9])(?:{pattern})(?![0-9])")


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?i)[\[(]at[\])]| @ | dot ",
        r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[(]at[\])] ?| at | @ )"
        r"[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,5}",
    ),
    CandidateGenerator(
        "ip", ":", r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])"
    ),
    _make_numeric_generator("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
    _make_numeric_generator("card", r"[0-9]{13,19}"),
    _make_numeric_generator(
        "card", r"[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?"
    ),
    _make_numeric_generator(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}",
    ),
    _make_numeric_generator(
        "phone", r"(?:\+|00?)[1-9][0-9]{0,4}(?:[ ./-][0-9]{2,8}){1,4}"
    ),
    _make_numeric_generator("national_id", r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
)

# Keywords that precede each PII kind in English, German, French and Spanish, and those that precede non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": ("email", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "server", "client", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "kreditkarte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "national_id": ("ssn", "social security", "taxpayer", "national id"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "part",
    "tracking",
    "total",
    "timestamp",
    "rechnung",
)
UNITS = ("bytes", "km", "ms", "usd", "eur", "views")


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn checksum of a digit string modulo 10. Zero means the check digit is valid."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    return array_sum(transform(split(reverse(digits), ""), weight_digit)) % 10


def find_candidate_spans(text: Column) -> Column:
    """Run ``find_matches`` for every generator, adding ``generator`` and ``span`` fields. Matches may overlap."""

    def generate_candidates(
        generator_index: int, generator: CandidateGenerator
    ) -> Column:
        def to_candidate(match: Column) -> Column:
            candidate_span = span(match["start"], match["end"], generator.kind, KINDS)
            return match.withField("generator", lit(generator_index)).withField(
                "span", candidate_span
            )

        prefiltered_text = when(text.rlike(generator.trigger), text).otherwise("")
        return transform(
            find_matches(prefiltered_text, generator.pattern), to_candidate
        )

    return concat(
        *[
            generate_candidates(index, generator)
            for index, generator in enumerate(GENERATORS)
        ]
    )


def _build_keyword_pattern(keywords: tuple[str, ...]) -> str:
    return rf"(?iU)\b(?:{'|'.join(keywords)})\b"


def features(candidate: Column) -> Column:
    """Build a numeric feature array from a candidate's format and context."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    digits = extract_digits(value)
    digit_groups = regexp_extract_all(value, lit("[0-9]+"), 0)
    keyword_matches = [
        when(
            candidate["span"]["kind"] == kind,
            before.rlike(_build_keyword_pattern(keywords)),
        )
        for kind, keywords in CONTEXT_KEYWORDS.items()
    ]
    format_features = [
        *[candidate["generator"] == index for index in range(len(GENERATORS))],
        *[
            value.rlike(pattern)
            for pattern in (
                r"^\+",
                r"[(\[]",
                r"\.",
                "-",
                " ",
                "/",
                "::",
                "(?i) dot ",
                "[A-Za-z]",
            )
        ],
        length(value),
        length(digits),
        size(digit_groups),
        regexp_count(value, lit(":")),
        F.ascii(digits),
        forall(digit_groups, lambda group: group.cast("double") <= 255),
        luhn_remainder(digits) == 0,
    ]
    context_features = [
        coalesce(*keyword_matches),
        before.rlike(_build_keyword_pattern(NON_PII_KEYWORDS) + r"\W*(?:\w+\W+)?$"),
        before.rlike(r"(?:[\p{Alnum}_$#/=]|\p{Alnum}[.,-])\z"),
        after.rlike(r"^(?:[\p{Alnum}_%]|[.,/-]\p{Alnum})"),
        after.rlike("^ ?" + _build_keyword_pattern(UNITS)),
    ]
    return array(
        *[feature.cast("double") for feature in format_features + context_features]
    )
