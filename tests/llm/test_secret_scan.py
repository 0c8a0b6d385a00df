"""All credentials in this file are dummy test values."""

import hashlib
import random
import time

import pytest

from pricewright.llm import jobs
from pricewright.llm.assignments import score_literals
from pricewright.llm.secret_scan import MIN_SCORE, find_secrets, redact_secrets
from tests.llm import brute_force, corpus
from tests.llm.brute_force import SECRET_RULES

ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def get_flagged_literals(text: str) -> list[str]:
    return [
        text[start:end]
        for start, end, score in sorted(score_literals(text))
        if score >= MIN_SCORE
    ]


@pytest.mark.parametrize(
    ("text", "secrets"),
    [
        ("it's here: db_pass = 'tr0ub4dor&3'", ["tr0ub4dor&3"]),
        (
            '{"user": "ann", "clientSecret":\n  "made up \\" phrase"}',
            ['made up \\" phrase'],
        ),
        ("db:\n  host: db1.example.com\n  password: hunter2\n", ["hunter2"]),
        ("export SIGNING_KEY=bWFkZSB1cA0xMg==\n", ["bWFkZSB1cA0xMg=="]),
        ("private_key: bWFkZSB1cA0xMgo=\n", ["bWFkZSB1cA0xMgo="]),
        ("login: password=made-up-99", ["made-up-99"]),
        ('api_key: str = r"made-up-1"; pwd := `made-up-2`', ["made-up-1", "made-up-2"]),
        (
            "$config['auth_token'] = 'made-up-1'; ['secret' => 'made-up-2']",
            ["made-up-1", "made-up-2"],
        ),
        (
            '#define WIFI_PASSWORD "made-up-1"\n<password>made-up-2</password>',
            ["made-up-1", "made-up-2"],
        ),
        ('dsn = "Server=db1;Uid=ann;Pwd=made-up-11;"', ["made-up-11"]),
        (
            "https://example.com/?user=ann&access_token=madeup12345&page=2",
            ["madeup12345"],
        ),
        ('PRIVATE_KEY = """\nmade up 1\nmade up 2\n"""', ["\nmade up 1\nmade up 2\n"]),
        (
            'a = "made"\nb = a + "-up"\nunused = "made-up-0"\npassword = b + "-77"',
            ["made", "-up", "-77"],
        ),
        (
            'SEED=made-up-77\nSECRET=${SEED}\nx = "up-88"\ntoken = f"made-{x}"',
            ["made-up-77", "up-88", "made-{x}"],
        ),
        (
            'x = "made-up-old"\nx = "made-up-new"\npassword = x\nx = "made-up-late"',
            ["made-up-new"],
        ),
        ('db = connect(host="db1", password="made-up-1")', ["made-up-1"]),
        ('old=password=("made-up-1")', ["made-up-1"]),
        (
            'LOGIN=(password="made-up-1")\nDB=(\n pwd = "made-up-2")',
            ["made-up-1", "made-up-2"],
        ),
        (
            'password = os.getenv("DB_PASSWORD")\nsecret = vault["path1/name"]\ntoken = next_token',
            [],
        ),
        (
            'password = "<your password>"\nsecret = "${FROM_ENV}"\ntoken = "[SECRET]"\npwd = ""',
            [],
        ),
        (
            'password_file = "/etc/app/pass1"\npublic_key = "made-up-1"\ntokenizer = "byte-bpe-50k"',
            [],
        ),
        ('if password == "made-up-1": print("The secret: Understanding")', []),
    ],
)
def test_flags_literals_that_flow_into_sensitive_names(text, secrets):
    assert get_flagged_literals(text) == secrets


@pytest.mark.parametrize(
    "unit",
    ["a=", "a: ", 'a="b" ', 'a="', "a=a+a\n", 'a="""', "a", "a:", "a=(", "<a>", "a=${"],
)
def test_lexer_handles_long_repetitive_input(unit):
    assert get_flagged_literals(unit * 50_000 + '\n;\npassword = "made-up-1"')[-1:] == [
        "made-up-1"
    ]


@pytest.mark.parametrize(
    "chain", ["a:" * 20_000 + "(", "a=" * 20_000 + "f["], ids=["colons", "equals"]
)
def test_long_assignment_chain_ending_in_call_is_not_rescanned(chain):
    start = time.process_time()
    assert get_flagged_literals(chain + 'password = "made-up-1"') == ["made-up-1"]
    assert time.process_time() - start < 5


def test_rule_spans_match_reference_regexes(spark):
    parts = [
        "token",
        "API_key",
        "paſſword",
        "PassWd",
        *" :=\"'",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "🌫",
        "\n",
    ]
    rng = random.Random(5)
    rows = [
        (doc_id, "".join(rng.choices(parts, k=120))) for doc_id in range(100, 500)
    ] + corpus.EDGE_CASE_DOCS
    actual = find_secrets(corpus.create_documents_df(spark, rows)).collect()
    assert {span.kind for row in actual for span in row.spans} == {
        *SECRET_RULES,
        "literal",
    }
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        assert row.doc_id == doc_id
        assert [
            (s.kind, s.start, s.end) for s in row.rule_spans
        ] == brute_force.rule_spans(text, SECRET_RULES)
        assert [span for span in row.spans if span.kind != "literal"] == row.rule_spans


def test_job_reports_counts_digest_and_all_spans(
    spark, larger_sample_dir, sample_texts
):
    actual = jobs.secret_spans(spark, larger_sample_dir).collect()
    assert len(actual) == len(sample_texts) and any(row.spans for row in actual)
    for row in actual:
        spans = brute_force.rule_spans(sample_texts[row.doc_id], SECRET_RULES)
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in SECRET_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_redaction_replaces_only_secrets(spark, no_documents):
    raw_text = f'\ufeff🌫 token = "{"ab12" * 8}" and {ACCESS_KEY}\ufeff; x = "made up!"; pwd = x'
    redacted_text = (
        '\ufeff🌫 token = "[SECRET]" and [SECRET]\ufeff; x = "[SECRET]"; pwd = x'
    )
    large_docs = [(21, f"é {ACCESS_KEY} " * 20_000), (21, "é [SECRET] " * 20_000)]
    redacted = redact_secrets(
        corpus.create_documents_df(
            spark, [(20, raw_text), large_docs[0], *corpus.EDGE_CASE_DOCS]
        )
    )
    expected = corpus.create_documents_df(
        spark, [(20, redacted_text), large_docs[1], *corpus.EDGE_CASE_DOCS]
    )
    assert (redacted.dtypes, redacted.collect()) == (
        expected.dtypes,
        expected.collect(),
    )
    assert not any(row.spans for row in find_secrets(expected).collect())
    assert (
        redact_secrets(no_documents).collect()
        == find_secrets(no_documents).collect()
        == []
    )
