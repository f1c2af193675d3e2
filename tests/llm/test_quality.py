"""Test the quality classifier on held-out texts. Low-quality examples are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerload.llm import queries
from ledgerload.llm.nbsvm import dual_coordinate_descent, log_count_ratios
from ledgerload.llm.quality import train_quality_model
from tests.comparison import assert_rows_equal
from tests.llm.texts import COLUMNS, EDGE_CASE_DOCS, documents, generate_text
from tests.rows import create_df


def text_of(doc_id: int) -> str:
    """Generate clean text for even IDs and one of three kinds of low-quality text for odd IDs."""
    text = generate_text(doc_id, 20 + doc_id % 50)
    low_quality = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        f"{generate_text(doc_id, 1)} " * 40,
    ]
    return low_quality[doc_id % 3] if doc_id % 2 else text


def labels(spark, *rows):
    return create_df(spark, "doc_id bigint, label int", *rows)


def test_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(80, 3))
    targets = np.sign(features @ [1, -2, 0] + 0.5 + rng.normal(size=80))

    def objective(weights):
        losses = np.maximum(1 - targets * (features @ weights[:3] + weights[3]), 0)
        return weights @ weights / 2 + 0.5 * losses.sum()

    solution = dual_coordinate_descent(
        [np.arange(3)] * 80, features, targets, 3, 0.5, 1e-6, 5000
    )
    fitted_weights = np.append(*solution)
    perturbed_weights = fitted_weights + rng.normal(scale=0.01, size=(300, 4))
    assert objective(fitted_weights) <= min(map(objective, perturbed_weights))


def test_log_count_ratios_favour_class_containing_feature():
    examples = [np.array(features) for features in ([0, 2], [0, 2], [0, 2], [1, 2])]
    ratios = log_count_ratios(examples, np.array([1, 1, 1, 0]), 4)
    assert np.sign(ratios.round(6)).tolist() == [1, -1, 0, 0]


def test_filters_unseen_low_quality_text_and_scores_edge_case_rows(spark):
    docs_df = documents(
        spark, [*((n, text_of(n)) for n in range(300)), *EDGE_CASE_DOCS]
    )
    invalid_labels = [
        (None, 1),
        (9004, None),
        (9005, 7),
        (9006, 0),
        (9006, 1),
        (123456, 0),
    ]
    label_rows = [
        *((n, 1 - n % 2) for n in range(200)),
        (0, 1),
        (9001, 0),
        (9007, 1),
        *invalid_labels,
    ]
    model = train_quality_model(docs_df, labels(spark, *label_rows), max_examples=150)

    filtered_df = model.keep(docs_df)
    assert filtered_df.columns == COLUMNS
    held_out_df = filtered_df.filter("doc_id BETWEEN 200 AND 299").select("doc_id")
    assert_rows_equal(held_out_df, [(n,) for n in range(200, 300, 2)])
    scores = model.score(documents(spark, EDGE_CASE_DOCS)).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in EDGE_CASE_DOCS]
    assert all(0 <= row.score <= 1 for row in scores)
    assert scores[1].score == scores[2].score == scores[3].score


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(9004, 1), (9005, 1)], 0.75)]
)
def test_handles_fewer_than_two_classes_and_empty_input(spark, known, score):
    docs_df = documents(spark, EDGE_CASE_DOCS if known else [])
    model = train_quality_model(docs_df, labels(spark, *known))
    assert_rows_equal(
        model.score(documents(spark, EDGE_CASE_DOCS)).select("score"),
        [(score,)] * len(EDGE_CASE_DOCS),
    )
    assert model.score(documents(spark, [])).collect() == []


def test_predicts_held_out_sample_labels_without_leakage(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scores.items()
    )
    held_out_labels = [
        row for row in labels_df.collect() if scores[row.doc_id].held_out
    ]
    assert (
        np.mean(
            [scores[row.doc_id].predicted == row.quality for row in held_out_labels]
        )
        >= 0.95
    )

    flipped_label = when(queries.is_in_fold(1, of=3), 1 - col("quality")).otherwise(
        col("quality")
    )
    model = queries.fit_quality_model(
        docs_df.repartition(3), labels_df.withColumn("quality", flipped_label)
    )
    assert_rows_equal(
        model.score(docs_df), [(doc_id, row.score) for doc_id, row in scores.items()]
    )
