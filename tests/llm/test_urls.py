"""Test URL rules and the tree-based fallback classifier. All URLs are synthetic."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from ledgerload.llm import queries
from ledgerload.llm.urls import (
    apply_rules,
    build_lexical_features,
    train_url_model,
    generate_weak_labels,
)
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.texts import assert_no_python_workers, generate_text, read_sql_file
from tests.rows import create_df

# Each case is (URL, expected host, expected path, longest matching rule).
CASES = [
    (
        "https://WWW.Example.com/en/a?b",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://awww.example.com/en/#x", "awww.example.com", "/en/", "example.com/en/"),
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("x://net/fr/?next=http://a.com/", "net", "/fr/", "net/fr/"),
    ("http://a.net/es/\n" + "é" * 50_000, "a.net", "/es/\n" + "é" * 50_000, "net/es/"),
    ("http://a.net/es", "a.net", "/es", None),
    ("http://a.com?/", "a.com", "", None),
    ("http://É.com:80/", "É.com:80", "/", None),
    ("example.com/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def pages(spark, urls):
    rows = [(n % 5 or None, url, "mine", "mine") for n, url in enumerate(urls)]
    return create_df(
        spark, "page_id bigint, url string, host string, verdict string", *rows
    )


def create_labelled_urls_df(spark, rows):
    return create_df(spark, "url string, verdict string", *rows)


def example(n: int) -> tuple[str, str]:
    rng, site_name = Random(n), generate_text(n, 1)
    if n % 2:
        return (
            f"https://{site_name}.example/{generate_text(-n, 3).replace(' ', '/')}",
            "allow",
        )
    tracking_params = "&".join(f"{key}={rng.getrandbits(30)}" for key in "abcd")
    spam_urls = [
        f"{rng.getrandbits(48):x}.example/",
        f"{site_name}.example/?{tracking_params}",
        f"{site_name}.test/a",
    ]
    return f"https://{spam_urls[n % 3]}", "block"


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "block"),
        ("http://a.example/", None),
        ("http://b.example/", "maybe"),
    ]
    return train_url_model(
        create_labelled_urls_df(
            spark, [*map(example, range(600)), example(0), *invalid_rows]
        )
    )


def test_classifies_unseen_urls_by_lexical_features_and_domain_suffix(spark, model):
    expected_verdicts = dict(map(example, range(600, 800)))
    predictions_df = model.judge(pages(spark, expected_verdicts))
    assert_no_python_workers(predictions_df)
    is_correct = [
        expected_verdicts[row.url] == row.verdict for row in predictions_df.collect()
    ]
    assert sum(is_correct) >= 0.97 * len(expected_verdicts)


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark, model):
    rows = model.judge(
        pages(spark, [case[0] for case in CASES]), queries.URL_RULES
    ).collect()
    assert_rows_equal(
        [(row.host, row.path, row.rule) for row in rows], [case[1:] for case in CASES]
    )
    verdict_by_rule = {str(rule): rule.verdict for rule in queries.URL_RULES}
    for row in rows:
        model_verdict = "block" if row.block_probability > 0.5 else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, model_verdict)


def test_statistics_include_all_labelled_urls_without_target_leakage(spark):
    verdicts = Random(0).choices(["allow", "block"], k=600)
    rows = [
        (f"https://site{1000 + n}.example/", verdict)
        for n, verdict in enumerate(verdicts)
    ]
    trained_model = train_url_model(create_labelled_urls_df(spark, rows))
    totals = trained_model.statistics.agg(F.sum("urls"), F.sum("blocks")).first()
    assert tuple(totals) == (5 * len(rows), 5 * verdicts.count("block"))
    assert trained_model.statistics.filter("urls = 1").count() == 2 * len(rows)

    # The labels are random, so high accuracy would mean they leaked into training via the statistics.
    predictions = (
        trained_model.judge(pages(spark, dict(rows))).select("url", "verdict").collect()
    )
    assert len(set(map(tuple, predictions)) & set(rows)) < 0.7 * len(rows)


def test_lexical_features(spark):
    url = "http://a-1.b.example/x/y2/?p=1&q=2#top"
    features = build_lexical_features()
    row = apply_rules(pages(spark, [url]), []).withColumns(features).first()
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert row.entropy == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert (row.length, row.host_depth, row.path_depth, row.parameters) == (
        len(url),
        3,
        2,
        2,
    )
    assert row.digit_ratio == 4 / len(url)


def test_weak_labels(spark):
    urls = [
        "http://a.net/es/",
        "http://big-casino.example/",
        "http://pillsbury.example/",
        None,
    ]
    labels_df = generate_weak_labels(pages(spark, urls), queries.URL_RULES)
    assert [row.verdict for row in labels_df.collect()] == [
        "block",
        "block",
        "allow",
        "allow",
    ]


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], "allow"), ([example(0), example(2)], "block")]
)
def test_handles_fewer_than_two_classes_and_empty_input(spark, rows, verdict):
    constant_model = train_url_model(create_labelled_urls_df(spark, rows))
    assert (
        constant_model.judge(pages(spark, ["http://a.example/"])).first().verdict
        == verdict
    )
    assert constant_model.judge(pages(spark, [])).collect() == []


def test_sample_rule_verdicts_match_expected_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir).drop("block_probability")
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    assert_matches_sql(rule_verdicts_df, read_sql_file("url_rule_matches"), sample_dir)
