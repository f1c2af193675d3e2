"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerload.scratch import materialize
from tests.comparison import assert_rows_equal
from tests.llm.texts import COLUMNS, EDGE_CASE_DOCS, documents, generate_text
from tests.rows import create_df

PASSAGE = generate_text("passage", 60)
ITEM = generate_text("item", 20)
CLEAN_DOCS = {n: generate_text(n, 100) for n in range(30)} | {
    30: generate_text("original", 3000),
    31: f"{generate_text(31, 200)} {PASSAGE}",
}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 50).upper().replace(" ", "!! ") for n in range(100, 120)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[3], 201: f"{CLEAN_DOCS[30]} more"}
REPEATED_PASSAGE_DOCS = {300: f"{PASSAGE}\n{generate_text(300, 200)}"}
CONTAMINATED_DOCS = {400: f"{generate_text(400, 90)} {ITEM} {generate_text(-400, 90)}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_path) -> str:
    path = tmp_path_factory.mktemp("corpus")
    label_rows = [*((n, 1) for n in range(20)), *((n, 0) for n in range(100, 112))]
    tables = {
        "documents": documents(
            spark,
            (
                CLEAN_DOCS
                | LOW_QUALITY_DOCS
                | DUPLICATE_DOCS
                | REPEATED_PASSAGE_DOCS
                | CONTAMINATED_DOCS
            ).items(),
        ),
        "labels": create_df(spark, "doc_id bigint, quality int", *label_rows),
        "benchmark": create_df(spark, "item_id bigint, text string", (1, ITEM)),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_only_clean_text_is_packed(spark, folder, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = [
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False).ids) + 1)
        for doc_id, text in (CLEAN_DOCS | {300: generate_text(300, 200)}).items()
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length"), expected
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_DOCS, (31, CLEAN_DOCS[31]), *REPEATED_PASSAGE_DOCS.items()], []],
    ids=["odd", "none"],
)
def test_stages_preserve_columns_on_edge_case_and_empty_input(spark, folder, rows):
    docs_df, counts = documents(spark, rows), []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.columns == COLUMNS
        counts.append(docs_df.count())
    # Deduplication drops the repeated row and three of the four null or blank texts.
    assert counts == ([16, 12, 12, 12] if rows else [0] * 4)
    assert all(row.n_chars == len(row.text or "") for row in docs_df.collect())
    assert pack(spark, docs_df, folder).filter("start = 0").count() == counts[-1]
