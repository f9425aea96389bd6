"""Tests for secret scanning. All credentials are synthetic and come from a seeded random generator."""

import re
from hashlib import sha256
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import lit

from skyvigil.llm import queries
from skyvigil.llm.forest import Forest
from skyvigil.llm.secret_examples import generate_seed_findings
from skyvigil.llm.secret_scan import MASK, SecretScanner, build_corpus_dictionary
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support import (
    collect_row_counts,
    executed_plans,
    create_df,
    collect_rows,
    get_physical_plan,
)

HEX = digits + "abcdef"
BASE62 = ascii_letters + digits
FINDINGS_SCHEMA = {
    "before": "string",
    "value": "string",
    "after": "string",
    "path": "string",
    "is_secret": "int",
}


def drawn(rng: Random, alphabet: str, size: int) -> str:
    return "".join(rng.choices(alphabet, k=size))


@pytest.fixture(scope="module")
def scanner(spark) -> SecretScanner:
    return SecretScanner.fit(generate_seed_findings(spark))


def test_accuracy_on_unseen_values_and_contexts(spark, scanner):
    rng, cases = Random(1), []
    for _ in range(30):
        cases += [
            (
                True,
                "we use ",
                "AKIA" + drawn(rng, ascii_uppercase + "234567", 16),
                " for the bucket",
            ),
            (True, "db_password: ", drawn(rng, BASE62, 14), "\nport: 5432"),
            (True, "client_secret='", drawn(rng, HEX, 40), "'"),
            (
                True,
                "git clone https://",
                "ghp_" + drawn(rng, BASE62, 36),
                "@example.com",
            ),
            (False, "fixed in commit ", drawn(rng, HEX, 40), " last week"),
            (False, "order number ", drawn(rng, digits, 16), "."),
            (False, "api_key = '", "INSERT_YOUR_TOKEN", "'"),
            (False, "then call ", "createRequestHandlerFactory", "(config)"),
        ]
    docs_df = documents(
        spark,
        [
            (n, before + value + after)
            for n, (_, before, value, after) in enumerate(cases)
        ],
    )
    findings = sorted(
        collect_rows(
            scanner.findings(docs_df),
            "doc_id",
            "start",
            "length",
            "value_sha256",
            "is_secret",
        )
    )
    expected_spans = [
        (n, len(case[1]), len(case[2]), sha256(case[2].encode()).hexdigest())
        for n, case in enumerate(cases)
    ]
    assert [row[:4] for row in findings] == expected_spans
    assert sum(row[4] == case[0] for row, case in zip(findings, cases)) >= 0.97 * len(
        cases
    )


def test_masks_only_secrets_and_leaves_edge_case_rows_unchanged(spark, scanner):
    rng = Random(2)
    password, token, commit = (drawn(rng, HEX, 40) for _ in range(3))
    text = f'🙂\0 password={password} commit {commit} {generate_text(rng, 20_000)} TOKEN = "{token}"'
    rows = [(1, text), (1, text), (None, text)]
    masked = [
        (doc_id, text.replace(password, MASK).replace(token, MASK))
        for doc_id, _ in rows
    ]
    docs_df = documents(spark, rows + make_edge_case_rows())
    assert collect_row_counts(
        scanner.redact(docs_df, path="path")
    ) == collect_row_counts(documents(spark, masked + make_edge_case_rows()))
    assert collect_row_counts(
        scanner.redact(documents(spark, masked))
    ) == collect_row_counts(documents(spark, masked))

    findings = collect_rows(
        scanner.findings(docs_df.withColumn("path", lit(None)), "path"),
        "doc_id",
        "start",
        "is_secret",
    )
    expected = {
        (i, text.index(value), value != commit)
        for i in (1, None)
        for value in (password, commit, token)
    }
    assert (len(findings), set(findings)) == (6, expected)
    assert (
        collect_rows(scanner.findings(documents(spark, [])))
        == collect_rows(scanner.redact(documents(spark, [])))
        == []
    )


def test_masks_url_passwords_but_not_ports_or_placeholders(spark, scanner):
    rng = Random(4)
    url_templates = [
        "use postgres://app:{}@db.example:5432/shop",
        "CACHE='redis://:{}@cache.example'",
    ]
    with_secrets = [
        template.format(drawn(rng, BASE62, size))
        for template in url_templates
        for size in (10, 14, 32)
    ]
    masked = [template.format(MASK) for template in url_templates for _ in range(3)]
    without_secrets = [
        url_templates[0].format(value)
        for value in ("${DB_PASSWORD}", "<your_password>", MASK)
    ]
    without_secrets.append("see https://shop.example:8443/team/@anna")
    redacted_df = scanner.redact(
        documents(spark, enumerate(with_secrets + without_secrets))
    )
    assert sorted(collect_rows(redacted_df, "doc_id", "text")) == list(
        enumerate(masked + without_secrets)
    )


def test_learns_to_ignore_fixture_paths_from_reviewed_findings(spark):
    rng = Random(3)
    label_by_path = {"tests/fixtures.py": 0, "deploy/prod.env": 1}
    reviewed_findings = [
        ("token=", drawn(rng, HEX, 32), None, *path_and_label)
        for _ in range(50)
        for path_and_label in label_by_path.items()
    ]
    trained_scanner = SecretScanner.fit(
        create_df(spark, FINDINGS_SCHEMA, [*reviewed_findings, (None,) * 5]), trees=9
    )
    rows = [
        (label, f"token={drawn(rng, HEX, 32)}", path)
        for path, label in label_by_path.items()
    ]
    docs_df = create_df(
        spark, {"doc_id": "bigint", "text": "string", "file": "string"}, rows
    )
    assert sorted(
        collect_rows(trained_scanner.findings(docs_df, "file"), "doc_id", "is_secret")
    ) == [(0, False), (1, True)]
    assert "Exchange" not in get_physical_plan(trained_scanner.redact(docs_df, "file"))
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(create_df(spark, FINDINGS_SCHEMA, reviewed_findings[:1]))


def test_forest_sql_expression_reproduces_training_labels(spark):
    grid_df = spark.range(400).selectExpr("id % 20 - 9.5 AS x", "id div 20 / 1e5 AS y")
    train_df = grid_df.selectExpr("*", "int(x > -3 AND y > 7.5e-5) AS label")
    vote_fraction_sql = Forest.fit(
        train_df, ["x", "y"], trees=7, depth=6
    ).share_of_votes("f")
    assert (
        train_df.selectExpr("struct(x, y) AS f", "label")
        .where(f"round({vote_fraction_sql}) != label")
        .isEmpty()
    )


def test_dictionary_contains_most_frequent_alphabetic_words(spark):
    docs_df = documents(
        spark, [(1, "rare often often x1y2 x1y2 x1y2 a a a also"), (2, None)]
    )
    assert build_corpus_dictionary(docs_df, 2) == ["often", "also"]
    assert build_corpus_dictionary(docs_df.limit(0)) == []


def test_query_detects_sample_tokens_without_python_udfs(spark, sample_dir):
    docs = collect_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = {
        (i, match.end())
        for i, text in docs
        for match in re.finditer('(?i)token = "', text)
    }
    with executed_plans(spark) as plans:
        findings = collect_rows(
            queries.secret_findings(spark, sample_dir), "doc_id", "start", "is_secret"
        )
    assert {row[:2] for row in findings if row[2]} == expected
    assert len(findings) > len(expected) > 0
    assert not re.search("Python|Pandas|InArrow", "".join(plans))
