"""Tests for benchmark contamination detection. The questions and their variants are synthetic."""

from __future__ import annotations

from ledgerload.llm import queries
from ledgerload.llm.decontamination import find_contamination
from ledgerload.llm.templates import with_template
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    COLUMNS,
    EDGE_CASE_DOCS,
    assert_no_python_workers,
    documents,
    generate_text,
)
from tests.rows import create_df

QUESTION_TEMPLATE = (
    "{0} walks {2} {3} to the market with {1} and buys {4} apples there. "
    "How far does {5} walk if the way back is also {6} {3} long?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", "Bob", 3, "km", 12, "Alice", 3)


def benchmark(spark, *rows):
    return create_df(
        spark,
        "item_id bigint, text string, words string",
        *[(*r, "mine") for r in rows],
    )


def test_template_replaces_names_numbers_and_units(spark):
    df = with_template(
        create_df(spark, "text string", ("If Zoë pays $1,250.50 for TWO kg, OK?",))
    )
    assert_no_python_workers(df)
    assert " ".join(df.first().template) == (
        "if <name> pays <unit> <number> for <number> <unit> ok"
    )


def test_classifies_question_variants(spark):
    cases = [
        (ORIGINAL_QUESTION, "verbatim"),
        (ORIGINAL_QUESTION.lower(), "verbatim"),
        (ORIGINAL_QUESTION.upper().replace(" ", " -\n"), "verbatim"),
        (
            QUESTION_TEMPLATE.format("Ravi", "Mei", 7.5, "miles", "nine", "Ravi", 7.5),
            "reparameterised",
        ),
        (
            QUESTION_TEMPLATE.format("Bob", "Alice", 3, "km", 3, "Bob", 3),
            "reparameterised",
        ),
        (
            QUESTION_TEMPLATE.format("Ravi", "Mei", 7, "miles", 9, "Mei", 7),
            "inconsistent",
        ),
        (
            QUESTION_TEMPLATE.format("Ravi", "Mei", 7, "miles", 9, "Ravi", 8),
            "inconsistent",
        ),
        (
            QUESTION_TEMPLATE.format("Ravi", "Ravi", 7, "miles", 9, "Ravi", 7),
            "inconsistent",
        ),
        (
            QUESTION_TEMPLATE.format("he", "her", "many", "steps", "red", "he", "many"),
            None,
        ),
        ("what is the capital city of Peru", "reparameterised"),
        ("what is the capital city of the moon", None),
        (" ".join(map(str, range(20))), "verbatim"),
        (" ".join(map(str, range(50, 70))), None),
        ("too short to tell", None),
    ]
    rows = [
        (n, f"{generate_text(n, n)} {text} {generate_text(-n, 9)}")
        for n, (text, _) in enumerate(cases)
    ]
    items = [
        ORIGINAL_QUESTION,
        "What is the capital city of France?",
        cases[-3][0],
        cases[-1][0],
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, *enumerate(items))
    )

    expected = [(n, kind, n) for n, (_, kind) in enumerate(cases) if kind]
    assert_rows_equal(result.matches().select("doc_id", "kind", "start"), expected)
    clean_ids = [
        (n,) for n, (_, kind) in enumerate(cases) if kind in (None, "inconsistent")
    ]
    assert_rows_equal(result.documents().select("doc_id"), clean_ids)


def test_detects_questions_with_many_placeholders_at_every_offset(spark):
    speed_template = (
        "If {} drives {} miles in {} hours {} minutes, what is his average speed?"
    )
    height_template = "What is {} feet {} inches in metric?"
    pairs = [
        (
            speed_template.format("Tom", 120, 2, 30),
            speed_template.format("Raj", 90, 3, 15),
        ),
        (height_template.format(5, 3), height_template.format(6, 2)),
    ]
    list_templates = {
        100: "what is the mean of these values {}",
        200: "{} is a list that you must sort",
    }
    for first, template in list_templates.items():
        number_lists = (
            " ".join(map(str, range(start, start + 20)))
            for start in (first, first + 50)
        )
        pairs.append(tuple(map(template.format, number_lists)))
    cases = [
        (item_id, variant, "reparameterised")
        for item_id, (_, variant) in enumerate(pairs)
    ]
    cases += [
        (item_id, text.title(), "verbatim") for item_id, (text, _) in enumerate(pairs)
    ]
    padded_cases = [
        (*case, offset, suffix_len)
        for case in cases
        for offset in range(8)
        for suffix_len in (0, 9)
    ]
    rows = [
        (n, "filler " * offset + text + " filler" * suffix_len)
        for n, (_, text, _, offset, suffix_len) in enumerate(padded_cases)
    ]
    benchmark_df = benchmark(spark, *enumerate(text for text, _ in pairs))
    result = find_contamination(documents(spark, rows), benchmark_df)
    expected = [
        (n, item_id, kind, offset)
        for n, (item_id, _, kind, offset, _) in enumerate(padded_cases)
    ]
    assert_rows_equal(result.matches().drop("tokens"), expected)


def test_minimum_match_length_is_13_tokens_at_any_offset(spark, large_plan):
    words = generate_text("item", 40).split()
    cases = [
        (size, offset, item_start)
        for size in (12, 13)
        for offset in range(8)
        for item_start in (0, 5, 27)
    ]
    rows = [
        (n, " ".join(["filler"] * offset + words[item_start : item_start + size]))
        for n, (size, offset, item_start) in enumerate(cases)
    ]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, (7, " ".join(words)))
    )
    expected = [
        (n, 7, offset, 13) for n, (size, offset, _) in enumerate(cases) if size == 13
    ]
    assert_rows_equal(result.matches().drop("kind"), expected)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    tail = " ".join(generate_text("long", 30_000).split()[-13:])
    items = [
        (1, None),
        (2, ""),
        (3, tail),
        (3, tail),
        (4, tail),
        (5, generate_text("one id", 20)),
    ]
    items += [(6, generate_text("twice", 20)), (None, generate_text("no id", 20))]
    result = find_contamination(
        documents(spark, EDGE_CASE_DOCS), benchmark(spark, *items)
    )
    report_rows = result.report().collect()
    assert len(report_rows) == len(EDGE_CASE_DOCS)
    assert_rows_equal(
        [(row.doc_id, *row.item_ids) for row in report_rows if row.contaminated],
        [(9005, 3, 4), (9007, 6), (9007, 6), (9008, 5), (None,)],
    )
    clean_df = result.documents()
    assert (clean_df.columns, clean_df.count()) == (COLUMNS, len(EDGE_CASE_DOCS) - 5)


def test_handles_empty_corpus_or_benchmark(spark):
    empty_corpus_result = find_contamination(
        documents(spark, []), benchmark(spark, (1, ORIGINAL_QUESTION))
    )
    assert empty_corpus_result.report().collect() == []
    empty_benchmark_result = find_contamination(
        documents(spark, [(1, ORIGINAL_QUESTION)]), benchmark(spark)
    )
    assert empty_benchmark_result.documents().count() == 1


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    docs, items = (
        queries.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = {
        row.doc_id: sorted(i.item_id for i in items if i.text in row.text)
        for row in docs
    }
    report_df = queries.benchmark_contamination(spark, sample_dir)
    assert dict(report_df.select("doc_id", "item_ids").collect()) == expected
    assert any(expected.values())
