"""Annotated sentences for training PII detection when a corpus has no annotations. All values are synthetic."""

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    length,
    lit,
    pmod,
    replace,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from pricewright.llm.arrays import record
from pricewright.llm.span_candidates import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    UNITS,
    extract_digits,
    luhn_remainder,
)

NUM_SENTENCES = 12_000
# Character set for each uppercase template placeholder. L is the Luhn check digit of a card number.
ALPHABETS = {
    "D": "0123456789",
    "N": "23456789",
    "X": "abcdefghijklmnopqrstuvwxyz",
    "H": "0123456789abcdef",
}
NEUTRAL_PREFIXES = (
    "",
    "see",
    "and then",
    "it is",
    "(",
    "with the",
    "und",
    "de la",
    "as follows:",
    "since 2019",
    "1.",
)
NEUTRAL_SUFFIXES = (
    "",
    ".",
    ", and",
    " is",
    " or the",
    ")",
    " 20",
    ". The",
    "\n",
    " +1",
)


class SentenceTemplate(NamedTuple):
    """Value templates with prefixes and suffixes. Values are PII of type ``kind``, or hard negatives if it is None."""

    kind: str | None
    templates: tuple[str, ...]
    leads: tuple[str, ...] = NEUTRAL_PREFIXES
    endings: tuple[str, ...] = NEUTRAL_SUFFIXES
    gaps: tuple[str, ...] = (" ", " ", ": ", " no. ")


EMAILS = (
    "XXXX [at] XXXXX [dot] com",
    "XXX.XXXXX(at)XXXX.de",
    "XXXXDD at XXXXXX dot org",
    "X.XXXXXX @ XXXXX.net",
)
IPV6 = ("2001:db8:HHH:HHHH:HH:HHHH:HHH:HHHH", "fe80::HHH:HHHH:HHHH", "2a0D:HHH::H")
IPV4 = ("1DD[.]ND[.]D[.]1DD", "ND.1DD.D.ND")
CARDS = ("4DDDDDDDDDDDDDDL", "5DDDDDDDDDDDDDDL", "37DDDDDDDDDDDDL", "6011DDDDDDDDDDDL")
GROUPED_CARDS = (
    "4DDD DDDD DDDD DDDL",
    "5DDD-DDDD-DDDD-DDDL",
    "4DDD.DDDD.DDDD.DDDL",
    "37DD DDDDDD DDDDL",
)
PHONE_NUMBERS = (
    "(NDD) NDD-DDDD",
    "+1 (NDD) NDD-DDDD",
    "+ND ND DDDD DDDD",
    "0N DD DD DD DD",
    "0ND DDDD DDDD",
    "0ND/NDDDDDD",
)
DASHED_PHONES = ("NDD-NDD-DDDD", "NDD.NDD.DDDD", "1-NDD-NDD-DDDD")
UNFORMATTED_PHONES = ("NDDNDDDDDD", "NDD NDD DDDD")
NATIONAL_IDS = ("DDD-DD-DDDD",)
UNFORMATTED_IDS = ("NDDDDDDDD", "DDD DD DDDD")
DATES_AND_TIMES = (
    "1D:0D:3D",
    "0N.0N.20DD",
    "0N/1D/19DD",
    "0N-1D-DD",
    "0N.DD",
    "+N.DD",
    "1NDDDDDDDD",
    "1NDDDDDDDDDDD",
)
OTHER_CODES = ("HH:HH:HH:HH:HH:HH", "face::add", "978DDDDDDDDDD", "N.9DD.DDD.DDD")
YEARS = ("19DD 19DD 20DD", "20DD 20DD 20DD 20DD")
PHRASES = ("available at XXXXX.com", "arrives at N.DD", "N @ ND.DD", "look at XXXX.XXX")
RANDOM_NUMBERS = (
    "DDDDDDDDDDDDDDDD",
    "DDDDDDDDDDDDDDDDDD",
    "DDDD-DDDD-DDDD-DDDD",
    "DDDD DDDD DDDD DDDD",
)
AMBIGUOUS_NUMBERS = DASHED_PHONES + UNFORMATTED_PHONES + NATIONAL_IDS + UNFORMATTED_IDS

SENTENCE_TEMPLATES = (
    SentenceTemplate("email", EMAILS, NEUTRAL_PREFIXES + CONTEXT_KEYWORDS["email"]),
    SentenceTemplate("ip", IPV6 + IPV4, NEUTRAL_PREFIXES + CONTEXT_KEYWORDS["ip"]),
    SentenceTemplate("card", CARDS, NEUTRAL_PREFIXES + CONTEXT_KEYWORDS["card"]),
    SentenceTemplate(
        "card", GROUPED_CARDS, NEUTRAL_PREFIXES + CONTEXT_KEYWORDS["card"]
    ),
    SentenceTemplate(
        "phone", PHONE_NUMBERS, NEUTRAL_PREFIXES + CONTEXT_KEYWORDS["phone"]
    ),
    SentenceTemplate(
        "phone", DASHED_PHONES, NEUTRAL_PREFIXES + CONTEXT_KEYWORDS["phone"]
    ),
    SentenceTemplate("phone", UNFORMATTED_PHONES, CONTEXT_KEYWORDS["phone"]),
    SentenceTemplate(
        "national_id", NATIONAL_IDS, NEUTRAL_PREFIXES + CONTEXT_KEYWORDS["national_id"]
    ),
    SentenceTemplate("national_id", UNFORMATTED_IDS, CONTEXT_KEYWORDS["national_id"]),
    SentenceTemplate(
        None, DATES_AND_TIMES, NEUTRAL_PREFIXES + CONTEXT_KEYWORDS["ip"] + ("call",)
    ),
    SentenceTemplate(None, OTHER_CODES + YEARS + PHRASES),
    SentenceTemplate(None, RANDOM_NUMBERS, NEUTRAL_PREFIXES + NON_PII_KEYWORDS),
    SentenceTemplate(None, UNFORMATTED_PHONES + UNFORMATTED_IDS),
    SentenceTemplate(None, AMBIGUOUS_NUMBERS, NON_PII_KEYWORDS),
    SentenceTemplate(
        None,
        AMBIGUOUS_NUMBERS + CARDS,
        ("id_", "0.", "3.", "$", "SKU-", "/", "a"),
        gaps=("",),
    ),
    SentenceTemplate(
        None,
        AMBIGUOUS_NUMBERS + CARDS,
        endings=(*[f" {unit}" for unit in UNITS], "-77", "ab", ".5"),
    ),
)


def _choose_by_hash(choices: Column, *salt: Column) -> Column:
    return choices[pmod(xxhash64("id", *salt), size(choices)).cast("int")]


def _fill_template(template: Column) -> Column:
    def fill_placeholder(char: Column, index: Column) -> Column:
        replacements = [
            when(char == placeholder, _choose_by_hash(split(lit(alphabet), ""), index))
            for placeholder, alphabet in ALPHABETS.items()
        ]
        return coalesce(*replacements, char)

    return array_join(transform(split(template, ""), fill_placeholder), "")


def generate_synthetic_annotations(
    spark: SparkSession, num_sentences: int = NUM_SENTENCES
) -> DataFrame:
    """Generate deterministic ``text`` and ground-truth ``spans``, with one PII value or hard negative per sentence."""
    schema = (
        "array<struct<kind: string, "
        + ", ".join(f"{name}: array<string>" for name in SentenceTemplate._fields[1:])
        + ">>"
    )
    templates = from_json(
        lit(json.dumps([template._asdict() for template in SENTENCE_TEMPLATES])), schema
    )
    templates_df = (
        spark.range(num_sentences)
        .select("id", _choose_by_hash(templates).alias("setting"))
        .select("id", "setting.*")
    )
    sampled_df = templates_df.select(
        "id",
        "kind",
        *[
            _choose_by_hash(col(name), lit(name)).alias(name)
            for name in SentenceTemplate._fields[1:]
        ],
    )
    filled_df = sampled_df.withColumns(
        {"lead": concat("leads", "gaps"), "value": _fill_template(col("templates"))}
    )
    check_digit = (
        10 - luhn_remainder(concat(extract_digits(col("value")), lit("0")))
    ) % 10
    text = concat(
        "lead", replace("value", lit("L"), check_digit.cast("string")), "endings"
    )
    value_span = record(
        kind=col("kind"), start=length("lead"), end=length("lead") + length("value")
    )
    return filled_df.select(
        text.alias("text"),
        F.filter(array(value_span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )
