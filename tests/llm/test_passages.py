"""Test suffix-array and chunk-based passage deduplication against a brute-force reference."""

from __future__ import annotations

from random import Random

import pytest

from ledgerload.llm import queries
from ledgerload.llm.chunk_dedup import chunks, find_repeated_chunks
from ledgerload.llm.corpus import Corpus
from ledgerload.llm.suffix_dedup import find_repeated_passages
from tests.comparison import assert_rows_equal
from tests.llm import by_hand
from tests.llm.texts import COLUMNS, EDGE_CASE_DOCS, documents, generate_text

parametrize_methods = pytest.mark.parametrize(
    "find", [find_repeated_passages, find_repeated_chunks]
)


def removed(row) -> set[int]:
    return {
        position
        for span in row.removed_spans
        for position in range(span.start, span.end)
    }


def assert_only_spans_removed(rows, texts):
    for row, text in zip(rows, texts, strict=True):
        removed_positions = removed(row)
        assert by_hand.words(row.text) == [
            word
            for position, word in enumerate(by_hand.words(text))
            if position not in removed_positions
        ]
        assert row.removed_words == len(removed_positions)
        assert removed_positions or row.text == text


def test_sparse_suffix_array_finds_all_repeats_among_partial_matches(spark, large_plan):
    rng = Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(70)]
    texts += [texts[5]] * 40
    texts += [
        f"{rng.choice(texts)[:9]} {generate_text(1, 12)} {text[:9]}" for text in texts
    ]
    result = find_repeated_passages(
        documents(spark, enumerate(texts)), min_words=14, head_words=4
    )
    rows = sorted(result.report().collect())
    assert [*map(removed, rows)] == by_hand.find_repeated_word_positions(texts, 14)
    assert_only_spans_removed(rows, texts)


def test_removes_repeated_passages_from_sample(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    texts = [row.text for row in sorted(docs_df.collect())]
    expected = by_hand.find_repeated_word_positions(texts, 50)
    assert [
        *map(removed, sorted(queries.repeated_passages(spark, sample_dir).collect()))
    ] == expected

    removed_by_chunks = [
        *map(removed, sorted(queries.repeated_chunks(spark, sample_dir).collect()))
    ]
    overlap_count = sum(
        len(a & b) for a, b in zip(expected, removed_by_chunks, strict=True)
    )
    assert overlap_count > 0.85 * sum(map(len, expected)) > 0
    assert all(
        map(
            set.issubset,
            removed_by_chunks,
            by_hand.find_repeated_word_positions(texts, 25),
        )
    )


def test_keeps_text_whose_chunks_are_scattered_across_earlier_documents(spark):
    words = generate_text("patchwork", 200).split()
    texts = [" ".join(words[start : start + 24]) for start in range(len(words))]
    docs_df = documents(spark, enumerate([*texts, " ".join(words)]))
    assert (
        find_repeated_chunks(docs_df).report().filter("removed_words > 0").collect()
        == []
    )


def test_chained_digests_match_brute_force_chunk_sequence_search(spark, large_plan):
    rng = Random(2)
    phrases = [generate_text(n, 3 + 4 * n) for n in range(8)]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(9))) for _ in range(120)]
    docs_df = documents(spark, enumerate(texts))
    chunk_rows = chunks(Corpus.of(docs_df)).collect()
    boundaries = [
        sorted(row.end for row in chunk_rows if row.key == key)
        for key in range(len(texts))
    ]
    expected = by_hand.find_repeated_chunk_word_positions(texts, boundaries, 25)
    assert 40 < sum(map(bool, expected)) < len(texts)
    assert [
        *map(removed, sorted(find_repeated_chunks(docs_df).report().collect()))
    ] == expected


@parametrize_methods
def test_removes_51_word_repeats_at_any_offset_and_keeps_short_repeats(
    spark, large_plan, find
):
    texts = [
        f"{generate_text((n, copy), n)} {generate_text(n, size).replace(' ', sep)} {generate_text((copy, n), 9 * copy)}"
        for n, size in enumerate([51] * 40 + [15] * 10)
        for copy, sep in enumerate([" ", " ", "\r\n"])
    ]
    rows = sorted(find(documents(spark, enumerate(texts))).report().collect())
    assert [row.removed_words >= 25 for row in rows] == [False, True, True] * 40 + [
        False
    ] * 30
    assert_only_spans_removed(rows, texts)


@parametrize_methods
def test_keeps_edge_case_rows_and_removes_duplicate_row(spark, find):
    docs_df = documents(spark, EDGE_CASE_DOCS)
    result = find(docs_df)
    deduplicated_df = result.documents("n_chars")
    assert deduplicated_df.columns == COLUMNS
    assert_rows_equal(deduplicated_df, set(docs_df.collect()))
    assert_rows_equal(
        result.report().filter("removed_words > 0").select("doc_id", "text"),
        [(9007, "")],
    )


@parametrize_methods
def test_deduplicates_passages_of_a_single_repeated_word(spark, find):
    docs_df = documents(spark, enumerate(["so so", "so " * 60, "so " * 80]))
    short, first, second = (
        row.removed_words for row in sorted(find(docs_df).report().collect())
    )
    assert short == first == 0
    assert second > 70


@parametrize_methods
def test_empty_input_returns_empty_report(spark, find):
    assert find(documents(spark, [])).report().collect() == []


def test_chunks_cover_text_and_insertion_changes_only_nearby_chunks(spark):
    prefix = generate_text(1, 300)
    suffix = generate_text(2, 300)
    docs_df = documents(
        spark, [(0, f"{prefix} {suffix}"), (1, f"{prefix} three new words {suffix}")]
    )
    chunk_rows = sorted(chunks(Corpus.of(docs_df)).collect())
    original, edited = ([row for row in chunk_rows if row.key == key] for key in (0, 1))
    assert [row.start for row in edited] + [603] == [0] + [row.end for row in edited]
    assert len({row.end - row.start for row in original}) > 5
    assert (
        0 < len({row.digest for row in original} - {row.digest for row in edited}) <= 4
    )
