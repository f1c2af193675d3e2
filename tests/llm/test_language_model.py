"""Tests for the suffix-tree language model, using a reference implementation and held-out text."""

from __future__ import annotations

import zlib
from random import Random

import pytest

from ledgerload.llm import queries
from ledgerload.llm.language_model import train_language_model
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm import by_hand
from tests.llm.texts import EDGE_CASE_DOCS, documents, read_sql_file
from tests.metrics import counting_rows


def patterned(seed: int) -> str:
    """Generate text in which the word after "x y" depends on the word before "x y"."""
    rng = Random(seed)
    phrases = ["a x y A", "b x y B", "c", "d", "e", f"rare{rng.randrange(150)}"]
    return " ".join(rng.choices(phrases, [9, 9, 9, 9, 9, 1], k=30))


def test_scores_match_reference_model(spark, large_plan):
    train_docs = [*((n, patterned(n)) for n in range(60)), *EDGE_CASE_DOCS]
    eval_docs = [*((n, patterned(n)) for n in range(55, 70)), *EDGE_CASE_DOCS]
    reference = by_hand.SuffixTree([text for _, text in train_docs])
    assert ("a", "x", "y") in reference.states
    assert ("c", "d", "e") not in reference.states
    tokens = [
        *(ngram[0] for ngram in reference.counts if len(ngram) == 1),
        "never seen",
    ]
    assert sum(
        reference.probability(("a", "x", "y"), token) for token in tokens
    ) == pytest.approx(1)

    model = train_language_model(documents(spark, train_docs))
    scores_df = model.score(documents(spark, eval_docs)).select(
        "doc_id", "n_tokens", "score"
    )
    assert_rows_equal(
        scores_df,
        [
            (n, len(reference.tokens(text)), reference.score(text))
            for n, text in eval_docs
        ],
    )
    assert (
        sum(level["retained"].sum() for level in model.levels)
        == len(reference.states) - 1
    )


@pytest.mark.parametrize("min_share", [0.01, 1.0])
def test_retains_rare_contexts_in_heavily_duplicated_corpus(
    spark, large_plan, min_share
):
    texts = [
        *map(patterned, range(30)),
        *["p q r s"] * 4,
        *["t u v"] * 3,
        *["one copy"] * 500,
    ]
    reference = by_hand.SuffixTree(texts)
    assert ("p",) in reference.states
    assert ("t",) not in reference.states

    model = train_language_model(
        documents(spark, enumerate(texts)), min_share=min_share
    )
    eval_docs = list(enumerate([*texts[25:40], "p q unseen s", patterned(99), None]))
    scores_df = model.score(documents(spark, eval_docs)).select("doc_id", "score")
    assert_rows_equal(scores_df, [(n, reference.score(text)) for n, text in eval_docs])
    assert model.tree.count() == sum(count >= 4 for count in reference.counts.values())
    assert model.tree.filter("retained").count() == len(reference.states) - 1


def test_largest_scoring_shuffle_is_a_fraction_of_token_count(spark, large_plan):
    texts = list(map(patterned, range(200)))
    reference = by_hand.SuffixTree(texts)
    docs_df = documents(spark, enumerate(texts))
    model = train_language_model(docs_df, min_share=0.02)
    with counting_rows(spark) as metrics:
        scores = model.score(docs_df).select("doc_id", "score").collect()
    assert_rows_equal(
        scores, [(n, reference.score(text)) for n, text in enumerate(texts)]
    )
    assert 0 < metrics.largest_shuffle < model.train_tokens / 3


def test_min_share_limits_level_size_but_not_vocabulary(spark):
    docs_df = documents(spark, [(n, patterned(n)) for n in range(60)])
    model = train_language_model(docs_df, min_share=0.05)
    assert max(map(len, model.levels)) <= 20 < model.vocabulary.count()


def test_sample_baseline_matches_sql_and_contexts_improve_held_out_scores(
    spark, sample_dir
):
    scores_df = queries.language_model_scores(spark, sample_dir)
    rows = scores_df.collect()
    held_out_ids = [
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 7 == 2
    ]
    sql = f"WITH held_out_ids AS (SELECT unnest({held_out_ids}) AS doc_id) SELECT * FROM (\n%s)"
    assert_matches_sql(
        scores_df.drop("score"), sql % read_sql_file("unigram_scores"), sample_dir
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_handles_empty_corpus(spark):
    model = train_language_model(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert_rows_equal(
        model.score(documents(spark, [(1, "two words")])), [(1, 3, 0, 0.0, 0.0)]
    )
