"""Tests that the random forest separates secrets from false positives. All credentials are fake test data."""

import re

import pytest
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from orderloom.llm.forest import fit_forest
from orderloom.llm.queries import secret_report
from orderloom.llm.secret_examples import generate_synthetic_findings
from orderloom.llm.secret_scan import (
    CODE_WORDS,
    build_corpus_dictionary,
    redact_secrets,
    scan_secrets,
    find_secret_candidates,
    train_secret_model,
)
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpus import documents

HEX_SECRET = "9f2c4e7a1b8d3065cafe71d20b94e6a85c3f07d1"
ALPHANUMERIC_SECRET = "q7Zt0LxV4mRb9KpW2sYd8NcE5hJu3GfA"

# Maps each text template to the secret substituted into it.
SECRETS = {
    'é😀 token = "{}" and more': HEX_SECRET,
    "export SERVICE_API_KEY={}\nexport DEBUG=1": ALPHANUMERIC_SECRET,
    '"client_secret": "{}", "scope": "read"': ALPHANUMERIC_SECRET[::-1],
    "curl -H 'Authorization: Bearer {}' localhost": ALPHANUMERIC_SECRET,
    "I pushed {} by mistake": "ghp_" + ALPHANUMERIC_SECRET + "Zk41",
    "see mysql://root:{}@db.example.org/shop": "Xk29!vLq7#pz",
    "db_password: {}": "r8T!kq2Zx#Lm",
    "key file:\n{}\nend": f"-----BEGIN RSA PRIVATE KEY-----\n{ALPHANUMERIC_SECRET}\n{ALPHANUMERIC_SECRET[::-1]}==\n-----END RSA PRIVATE KEY-----",
}
NON_SECRETS = [
    f"fixed in commit {HEX_SECRET} last week",
    f'sha256 = "{HEX_SECRET}{HEX_SECRET[:24]}"',
    "request_id: 3f2b8c1e-9d4a-4e7b-a1c6-5b8e2d7f0a94",
    'api_key = "your_api_key_here"',
    "password = ${DATABASE_PASSWORD}",
    'token = "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx"',
    "the DefaultSessionManagerFactoryProvider class",
    "Note: internationalization is hard",
]


@pytest.fixture(scope="module")
def findings(spark):
    return generate_synthetic_findings(spark)


@pytest.fixture(scope="module")
def model(findings):
    return train_secret_model(findings.filter("doc_id % 5 != 0"))


def test_redacts_secrets_and_preserves_non_secrets(spark, model):
    docs = documents(
        spark,
        [
            *(template.format(secret) for template, secret in SECRETS.items()),
            *NON_SECRETS,
        ],
    )
    assert (
        find_secret_candidates(docs).select("doc_id").distinct().count() == docs.count()
    )
    expected = [*(template.format("[SECRET]") for template in SECRETS), *NON_SECRETS]
    assert [row.text for row in redact_secrets(docs, model).collect()] == expected


def test_classifies_held_out_findings_accurately(findings, model):
    held_out = findings.filter("doc_id % 5 = 0")
    docs = held_out.selectExpr(
        "is_secret AS doc_id", "before || value || after AS text", "path"
    )
    rates_df = (
        scan_secrets(docs, model, "path")
        .groupBy("doc_id")
        .agg(F.avg(F.expr("int(size(secrets) > 0)")))
    )
    positive_rates = dict(rates_df.collect())
    assert positive_rates[True] > 0.95 and positive_rates[False] < 0.05


def test_trains_on_custom_labels(spark):
    rows = [
        (
            doc_id,
            f'token = "{doc_id}{HEX_SECRET}"',
            "deploy/.env" if doc_id % 2 else "tests/data.py",
        )
        for doc_id in range(200)
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, file string")
    labelled = find_secret_candidates(docs, "file").withColumn(
        "is_secret", F.col("path").endswith(".env")
    )
    flagged = scan_secrets(
        docs, train_secret_model(labelled, max_findings=100), "file"
    ).filter("size(secrets) > 0")
    assert_rows_equal(
        flagged.select("doc_id"), [(doc_id,) for doc_id in range(1, 200, 2)]
    )
    with pytest.raises(ValueError, match="both"):
        train_secret_model(labelled.filter("is_secret"))


def test_forest_expression_matches_spark_ml_probabilities(spark, tmp_path):
    examples = spark.range(500).selectExpr(
        "array(id % 7d, sin(id), sqrt(id)) AS features",
        "id % 7 + 3 * sin(id) + hash(id) % 3 > 3 AS label",
    )
    forest = fit_forest(examples, str(tmp_path / "forest"), trees=7, depth=5, seed=1)
    predictions = examples.select(
        forest.probability(F.col("features")), array_to_vector("features")
    ).toDF("own", "features")
    scored = RandomForestClassificationModel.load(str(tmp_path / "forest")).transform(
        predictions
    )
    assert (
        scored.agg(
            F.max(F.abs(F.col("own") - vector_to_array("probability")[1]))
        ).first()[0]
        < 1e-12
    )


def test_edge_case_rows_without_secrets_are_unchanged(awkward_documents, model):
    assert_rows_equal(redact_secrets(awkward_documents, model), awkward_documents)
    actual = scan_secrets(awkward_documents, model).drop("n_candidates")
    assert_rows_equal(actual, [(row.doc_id, []) for row in awkward_documents.collect()])


def test_report_finds_secrets_without_udfs_or_shuffles(spark, given_documents):
    report = secret_report(spark, {"documents": given_documents})
    assert not re.search("EvalPython|InArrow|Exchange", physical_plan(report))
    expected = [
        (row.doc_id, *match.span(1))
        for row in given_documents.collect()
        for match in re.finditer('token = "([0-9a-f]{40})"', row.text, re.IGNORECASE)
    ]
    assert expected
    assert_rows_equal(
        report.select("doc_id", F.inline("secrets")).drop("probability"), expected
    )


def test_dictionary_contains_most_frequent_words(spark):
    docs = documents(
        spark, ["Plum plum fig, pear is is is", None, "PLUM pear yam fig kiwi"]
    )
    assert set(build_corpus_dictionary(docs, size=4)) - set(CODE_WORDS) == {
        "plum",
        "fig",
        "pear",
        "kiwi",
    }


def test_plan_does_not_duplicate_dictionary_per_example_template(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        "orderloom.llm.secret_examples.staged",
        lambda docs: plans.append(physical_plan(docs)) or docs,
    )
    generate_synthetic_findings(spark, ["aardvark", "zebra"])
    assert 0 < plans[0].count("aardvark") < 20
