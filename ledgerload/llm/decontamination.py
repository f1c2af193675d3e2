"""Detect benchmark items in documents, even when numbers, names or units have been substituted.

Both sides are normalized to templates, in which those three token types become typed placeholders
(slots). Documents are split into non-overlapping windows and items into sliding windows, so any
common run of ``2 * width - 1`` tokens has a window that joins on its template or its words. A
slot-only template would join with every table of numbers, so nearby windows that contain a literal
word are used instead. Each candidate match is then aligned with the full item and verified token
by token, including whether its slots were substituted consistently.

Only SQL expressions are used. The candidate scan needs no shuffle if the benchmark is small enough
to broadcast, and only documents with candidate matches are tokenised again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    explode_outer,
    flatten,
    forall,
    greatest,
    inline,
    instr,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgerload.llm.corpus import Corpus
from ledgerload.llm.frames import nested_literal, measured, stored, workspace
from ledgerload.llm.templates import NAME, is_slot, with_template
from ledgerload.operators.frames import with_columns_no_pushdown

# Labels for aligned token pairs: same word, same slot value, substituted slot value, or mismatch.
_WORD = "w"
_KEPT = "k"
_REFILLED = "r"
_MISMATCH = "x"


@dataclass(frozen=True)
class Contamination:
    """The matches between a corpus and a benchmark."""

    corpus: Corpus
    found: DataFrame

    def matches(self) -> DataFrame:
        """Return each match's ``doc_id``, ``item_id``, ``kind``, start position and token count.

        The kinds are ``verbatim``, ``reparameterised`` and ``inconsistent``. The last has the
        item's wording but an inconsistent slot mapping, and doesn't count as contamination.
        """
        return self.found.drop("key")

    def report(self) -> DataFrame:
        """Return each document's ``contaminated`` flag, matched items and longest match length."""
        by_document = self._leaks().groupBy("key")
        summary_df = by_document.agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("tokens").alias("longest_match"),
            bool_or(col("kind") == "reparameterised").alias("reparameterised"),
        )
        joined_df = self.corpus.texts().join(summary_df, "key", "left")
        return joined_df.select(
            "doc_id",
            isnotnull("item_ids").alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            zeroifnull("longest_match").alias("longest_match"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )

    def documents(self) -> DataFrame:
        """Return the uncontaminated documents with all their original columns."""
        contaminated_keys_df = measured(self._leaks().select("key"))
        return self.corpus.restore(
            self.corpus.rows.join(contaminated_keys_df, "key", "left_anti")
        )

    def _leaks(self) -> DataFrame:
        return self.found.filter("kind != 'inconsistent'")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_tokens: int = 13,
    min_item_tokens: int = 7,
) -> Contamination:
    """Match documents against benchmark items (``item_id``, ``text``).

    A match is a run of ``min_tokens`` tokens, or an entire shorter item. Punctuation and spacing are
    ignored, and all-lowercase or all-uppercase copies also match. If slots were substituted, at
    least half that many tokens must be literal words, each value must always map to the same
    replacement, and distinct names must stay distinct. Items shorter than ``min_item_tokens`` are
    skipped because they would match by chance.

    Null and empty texts on either side never match. Long texts are not truncated. Null ids and
    duplicate rows are checked normally, but a null ``item_id`` isn't listed. An empty benchmark
    flags no documents, and an empty corpus produces an empty result. Other columns are not read.
    """
    corpus = Corpus.of(documents)
    with workspace() as store:
        items_df = store(
            _prepare_benchmark_items(
                benchmark, min_tokens, min(min_item_tokens, min_tokens)
            )
        )
        widths = [row.width for row in items_df.select("width").distinct().collect()]
        window_matches_df = _document_windows(corpus.texts(), widths).join(
            measured(store(_item_windows(items_df))), "window"
        )
        shift = (col("position") - col("item_position")).alias("shift")
        alignments = collect_set(struct("item", "item_tokens", shift)).alias(
            "alignments"
        )
        candidates_df = store(window_matches_df.groupBy("key").agg(alignments))

        passages_df = _aligned_passages(
            corpus.texts().join(measured(candidates_df), "key")
        )
        item_lookup_df = items_df.selectExpr(
            "item", "item_ids", "words AS item_words", "template AS item_template"
        )
        verified_df = _verify_passages(
            passages_df.join(measured(item_lookup_df), "item"), min_tokens
        )
        return Contamination(corpus, stored(verified_df))


def _prepare_benchmark_items(
    benchmark: DataFrame, min_tokens: int, min_item_tokens: int
) -> DataFrame:
    """Deduplicate items by text, and assign each a window width that guarantees detection."""
    by_text = benchmark.groupBy(col("text").cast("string").alias("text"))
    items_df = with_template(by_text.agg(collect_set("item_id").alias("item_ids")))
    num_tokens = array_size("words")
    long_width = (min_tokens + 1) // 2
    short_width = (min_item_tokens + 1) // 2
    width = when(num_tokens >= min_tokens, long_width).otherwise(short_width)
    return items_df.filter(num_tokens >= min_item_tokens).withColumns(
        {"item": xxhash64("text"), "item_tokens": num_tokens, "width": width}
    )


def _slice_token_window(column: str, position: Column) -> Column:
    return F.slice(column, position + 1, col("width"))


def _item_windows(items_df: DataFrame) -> DataFrame:
    # Names are detected by capitalization, so they appear as literal words in a single-case copy.
    caseless_template = zip_with(
        "template",
        "words",
        lambda token, word: when(token == NAME, word).otherwise(token),
    )
    positions = sequence(lit(0), col("item_tokens") - col("width"))
    template, words = (
        _slice_token_window(name, col("item_position"))
        for name in ("template", "words")
    )
    template_hash = when(~forall(template, is_slot), xxhash64(template))
    window_hash = explode(array_compact(array(template_hash, xxhash64(words)))).alias(
        "window"
    )
    return (
        items_df.withColumn("template", explode(array("template", caseless_template)))
        .withColumn("item_position", explode(positions))
        .select(window_hash, "item", "item_tokens", "item_position")
        .distinct()
    )


def _document_windows(texts_df: DataFrame, widths: list[int]) -> DataFrame:
    width = col("width")
    last_start = size("words") - width

    def get_nearby_positions(position: Column) -> Column:
        return sequence(
            greatest(position - width, lit(0)), least(position + width, last_start)
        )

    def hash_window(column: str, position: Column) -> Column:
        return struct(
            position.alias("position"),
            xxhash64(_slice_token_window(column, position)).alias("window"),
        )

    def build_join_keys(position: Column) -> Column:
        template = _slice_token_window("template", position)
        template_keys, word_keys = (
            array(hash_window(name, position)) for name in ("template", "words")
        )
        # A substituted copy contains literal words, so it includes one end of any run of slots in it.
        nearby_keys = transform(
            get_nearby_positions(position), lambda start: hash_window("template", start)
        )
        return (
            when(~exists(template, is_slot), template_keys)
            .when(forall(template, is_slot), concat(word_keys, nearby_keys))
            .otherwise(concat(word_keys, template_keys))
        )

    windows = flatten(
        transform(
            when(last_start >= 0, sequence(lit(0), last_start, width)), build_join_keys
        )
    )
    exploded_widths = explode(nested_literal(widths, "array<int>"))
    return (
        with_template(texts_df)
        .withColumn("width", exploded_widths)
        .select("key", inline(windows))
    )


def _aligned_passages(candidates_df: DataFrame) -> DataFrame:
    """Extract the document tokens that overlap the benchmark item in each alignment."""

    def extract_passage(alignment: Column) -> Column:
        start = greatest(alignment["shift"], lit(0))
        item_offset = start - alignment["shift"]
        length = alignment["item_tokens"] - item_offset
        return struct(
            alignment["item"].alias("item"),
            start.alias("start"),
            item_offset.alias("skipped"),
            *(
                F.slice(name, start + 1, length).alias(name)
                for name in ("words", "template")
            ),
        )

    passages = inline(transform("alignments", extract_passage))
    return with_template(candidates_df).select("key", "doc_id", passages)


def _verify_passages(passages_df: DataFrame, min_tokens: int) -> DataFrame:
    """Classify each aligned passage by its longest run of matching tokens."""
    aligned_item_columns = [
        F.slice(name, col("skipped") + 1, size("words")).alias(name)
        for name in ("item_words", "item_template")
    ]
    df = with_columns_no_pushdown(
        passages_df, pairs=arrays_zip("words", "template", *aligned_item_columns)
    )
    df = with_columns_no_pushdown(
        df, marks=array_join(transform("pairs", _classify_token_pair), "")
    )
    df = with_columns_no_pushdown(
        df, run=_longest_run(_MISMATCH), same=_longest_run(_REFILLED + _MISMATCH)
    )

    min_length = least(size("item_words"), lit(min_tokens))
    has_enough_words = 2 * regexp_count("run", lit(_WORD)) >= min_length
    is_substituted = (
        (F.length("run") >= min_length)
        & col("run").contains(_REFILLED)
        & has_enough_words
    )
    is_consistent = _has_consistent_slot_mapping(
        F.slice("pairs", instr("marks", col("run")), F.length("run"))
    )
    kind = (
        when(is_substituted & is_consistent, "reparameterised")
        .when(F.length("same") >= min_length, "verbatim")
        .when(is_substituted, "inconsistent")
    )
    df = with_columns_no_pushdown(df, kind=kind).filter("kind IS NOT NULL")
    matched_run = when(col("kind") == "verbatim", col("same")).otherwise(col("run"))
    return df.select(
        "key",
        "doc_id",
        explode_outer("item_ids").alias("item_id"),
        "kind",
        (col("start") + instr("marks", matched_run) - 1).alias("start"),
        F.length(matched_run).alias("tokens"),
    )


def _classify_token_pair(pair: Column) -> Column:
    is_same_word = pair["words"] == pair["item_words"]
    is_item_slot = is_slot(pair["item_template"])
    return (
        when(is_same_word, when(is_item_slot, _KEPT).otherwise(_WORD))
        .when(pair["template"] == pair["item_template"], _REFILLED)
        .otherwise(_MISMATCH)
    )


def _longest_run(delimiters: str) -> Column:
    runs = split("marks", f"[{delimiters}]")
    return array_max(
        transform(runs, lambda run: struct(F.length(run), run.alias("run")))
    ).run


def _has_consistent_slot_mapping(pairs: Column) -> Column:
    """Check that each item slot value maps to one replacement, and distinct names stay distinct."""

    def count_distinct(token_pairs: Column, *fields: str) -> Column:
        values = transform(
            token_pairs, lambda pair: concat_ws(" ", *(pair[name] for name in fields))
        )
        return size(array_distinct(values))

    slots = F.filter(pairs, lambda pair: is_slot(pair["item_template"]))
    names = F.filter(pairs, lambda pair: pair["item_template"] == NAME)
    is_single_valued = count_distinct(slots, "item_words", "words") == count_distinct(
        slots, "item_words"
    )
    return is_single_valued & (
        count_distinct(names, "item_words", "words") == count_distinct(names, "words")
    )
