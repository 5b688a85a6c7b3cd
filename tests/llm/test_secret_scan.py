import random
import re

from pyspark.sql.functions import bool_and, col, when

from tests.llm import brute_force
from tests.llm.corpus import (
    Docs,
    documents,
    make_edge_case_docs,
    make_prose,
    to_sorted_tuples,
)
from touchline.llm import secret_scan
from touchline.llm.secret_scan import RULES, redact_secrets, scan_secrets

# All credentials in this file are fake test values.
ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
SECRET_KEY = "madeUp0Key/" * 3 + "Example"
HEX_TOKEN = "0123456789abcdef" * 2


def make_fuzz_docs() -> Docs:
    fragments = [
        "password",
        "PassWD",
        "token",
        "Api_Key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "é",
    ]
    fragments += [
        "abc12",
        "abcdef",
        "AKIA",
        ACCESS_KEY_ID,
        HEX_TOKEN[:23],
        HEX_TOKEN,
        "token:",
        "secret = ",
    ]
    rng = random.Random(0)
    return [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(300)]


def test_high_confidence_spans_match_reference_regex_scan(spark):
    rows = [
        *make_fuzz_docs(),
        *make_edge_case_docs(),
        (9009, HEX_TOKEN),
        (None, ACCESS_KEY_ID),
        (1, HEX_TOKEN),
        (1, HEX_TOKEN),
    ]
    rows.append((9100, f"{make_prose(50_000, 1)} " + f"token={HEX_TOKEN} " * 3000))
    actual = [
        (row.doc_id, [tuple(span)[:3] for span in row.spans if span.strong])
        for row in scan_secrets(documents(spark, rows)).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [
            (doc_id, brute_force.find_high_confidence_secrets(text))
            for doc_id, text in rows
        ]
    )


def test_low_confidence_spans_require_complementary_match_in_scope(spark):
    expected = {
        f"a lone {SECRET_KEY} and": [],
        "user: alice at https://db.example.test/app": [],
        f"pwd=hunter2 {SECRET_KEY}": [],
        f"😀 {ACCESS_KEY_ID}\n{SECRET_KEY}": [ACCESS_KEY_ID, SECRET_KEY],
        f"{ACCESS_KEY_ID}\n\n{SECRET_KEY}": [ACCESS_KEY_ID],
        f"{ACCESS_KEY_ID}\n[staging]\n{SECRET_KEY}": [ACCESS_KEY_ID],
        f"{ACCESS_KEY_ID}{' ' * 200}{SECRET_KEY}": [ACCESS_KEY_ID, SECRET_KEY],
        f"{SECRET_KEY}{' ' * 201}{ACCESS_KEY_ID}": [ACCESS_KEY_ID],
        "Server=db.example.test;Uid=app;Pwd=s3cr;": [
            "Server=db.example.test",
            "Uid=app",
            "Pwd=s3cr",
        ],
        "see https://api.example.test with token=abcdef": [
            "https://api.example.test",
            "token=abcdef",
        ],
        f"https://example.test/{SECRET_KEY}": [],
        "user=alice\n\nuser=bob pin: 1234\n\npin: 9999": ["user=bob", "pin: 1234"],
        "use postgres://app:made!up@db.example.test:5432/shop.": [
            "app",
            "made!up",
            "db.example.test:5432/shop",
        ],
        'server="redis://:madeup@cache.example.test"': ["madeup", "cache.example.test"],
        "ssh://git@example.test:22/app or https://example.test:8080?to=bob@example.test": [],
        "mailto:bob@example.test at 10:30@home": [],
    }
    texts = list(expected)
    rows = scan_secrets(documents(spark, list(enumerate(texts)))).collect()
    assert {
        texts[doc_id]: [texts[doc_id][span.start : span.end] for span in spans]
        for doc_id, spans in rows
    } == expected


def test_redaction_masks_exactly_the_reported_spans(spark):
    rows = [
        *make_fuzz_docs(),
        (300, HEX_TOKEN),
        (301, f"{ACCESS_KEY_ID}{HEX_TOKEN}"),
        (302, f"user=bob 😀 {SECRET_KEY} é"),
    ]
    spans = {
        row.doc_id: [span[1:3] for span in row.spans]
        for row in scan_secrets(documents(spark, rows)).collect()
    }
    expected = [
        (doc_id, brute_force.mask_spans(text, spans[doc_id], "#"))
        for doc_id, text in rows
    ]
    edge_case_rows = [*make_edge_case_docs(), (None, HEX_TOKEN), (9009, HEX_TOKEN)]
    for doc_id, text in edge_case_rows:
        high_confidence_spans = [
            span[1:] for span in brute_force.find_high_confidence_secrets(text)
        ]
        expected.append(
            (doc_id, text and brute_force.mask_spans(text, high_confidence_spans, "#"))
        )
    assert to_sorted_tuples(
        redact_secrets(documents(spark, rows + edge_case_rows), "#")
    ) == to_sorted_tuples(documents(spark, expected))


def test_prefilter_hints_have_no_false_negatives(spark):
    key_names = [
        "PASSWORD",
        "passwd",
        "Secret",
        "token",
        "api_key",
        "ApiKey",
        "pwd",
        "pass",
        "passphrase",
        "PIN",
        "auth",
    ]
    separators = [
        f"{quote}{' ' * num_spaces}{operator}"
        for quote in ("", "'", '"')
        for num_spaces in (0, 1, 2, 300)
        for operator in ":="
    ]
    texts = [
        f"{key_name}{separator}madeup"
        for key_name in key_names
        for separator in separators
    ]
    prefixes = [
        (filler * 45)[:size]
        for filler in ("a ", "😀", "é\n", "x" * 19 + "-")
        for size in range(45)
    ]
    texts += [
        f"{prefix}{secret}{suffix}"
        for prefix in prefixes
        for secret in (ACCESS_KEY_ID, HEX_TOKEN[:24], SECRET_KEY[:20])
        for suffix in ("", " and")
    ]
    texts += [f"amqp://{user}:madeup@example.test" for user in ("", "app", "a" * 64)]
    texts += [
        f"{'a b ' * 500_000}{ACCESS_KEY_ID}",
        *(text for _, text in make_fuzz_docs()),
    ]
    text_col = col("text")
    rules_with_hints = [rule for rule in RULES if rule.hint]
    hint_checks = (
        bool_and(when(text_col.rlike(rule.pattern), text_col.rlike(rule.hint)))
        for rule in rules_with_hints
    )
    assert list(documents(spark, list(enumerate(texts))).agg(*hint_checks).first()) == [
        True
    ] * len(rules_with_hints)


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, [])).count()
        == redact_secrets(documents(spark, [])).count()
        == 0
    )


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    monkeypatch.setattr(secret_scan, "materialize_step", lambda df: df)
    docs = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    for result in (scan_secrets(docs), redact_secrets(docs)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plan)
