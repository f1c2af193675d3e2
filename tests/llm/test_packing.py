"""Tests for sequence packing, using a sequential reference packer and round-trip checks."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerload.llm import queries
from ledgerload.llm.packing import pack_documents, assemble_sequences
from ledgerload.llm.tokens import TextEncoder
from tests.comparison import assert_rows_equal
from tests.llm import by_hand
from tests.llm.texts import EDGE_CASE_DOCS, documents, generate_text
from tests.rows import create_df

_TEXT_FRAGMENTS = [*" \n\r\t,.'aZé7!\u00a0\u2003東", "'s", "  ", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request, spark, tokenizer_path):
    path = str(Path(tokenizer_path).with_name(request.param))
    return TextEncoder.from_file(spark, path, end_id=0), Tokenizer.from_file(path)


def sort_contiguous_pieces(pieces_df, window: int) -> list:
    """Return the pieces sorted by sequence and offset, asserting that they are contiguous."""
    rows = sorted(pieces_df.collect(), key=lambda row: (row.sequence_id, row.offset))
    global_offset = 0
    for row in rows:
        assert divmod(global_offset, window) == (row.sequence_id, row.offset)
        assert 0 < row.length <= window - row.offset
        global_offset += row.length
    return rows


@settings(max_examples=4, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_fragment_encoding_matches_full_text_encoding(encoders, rng):
    encoder, tokenizer = encoders
    texts = [
        "".join(rng.choices(_TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)
    ]
    batches = encoder.encode_batches([pa.record_batch({"text": texts})])
    actual = [
        np.frombuffer(ids, "<u2").tolist()
        for b in batches
        for ids in b["ids"].to_pylist()
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]


def test_distributed_packing_matches_sequential_reference(
    spark, large_plan, tokenizer_path, encode
):
    rows = [(n, generate_text(n, 5 + n % 40), "aaabbc"[n % 6]) for n in range(90)]
    quanta = {"a": 10.25, "b": 21.375, "c": 0.375}
    targets = {source: quantum / 32 for source, quantum in quanta.items()}
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer_path, window=32, targets=targets
    )
    packed_tokens = [
        (row.source, row.doc_id, token)
        for row in sort_contiguous_pieces(pieces_df, 32)
        for token in np.frombuffer(row.ids, "<u4")
    ]
    queues = [
        [
            (source, n, token)
            for n, text, doc_source in rows
            if doc_source == source
            for token in encode(text)
        ]
        for source in quanta
    ]
    assert packed_tokens == by_hand.deficit_round_robin(queues, list(quanta.values()))
    for start in range(0, 32 * 50, 32):
        source_counts = Counter(
            source for source, _, _ in packed_tokens[start : start + 32]
        )
        assert all(
            abs(source_counts[source] - quantum) < 3
            for source, quantum in quanta.items()
        )


def test_packs_every_sample_token_exactly_once(spark, sample_dir, encode):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    token_ids = {
        row.doc_id: np.array(encode(row.text), "<u4") for row in docs_df.collect()
    }
    packed_counts = Counter()
    sources = defaultdict(set)
    for row in sort_contiguous_pieces(queries.packed_pieces(spark, sample_dir), 1024):
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        packed_counts[row.doc_id] += row.length
        sources[row.sequence_id].add(row.source)
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert all(
        sources[sequence_id] == sources[0] for sequence_id in range(len(sources) - 2)
    )


def test_handles_edge_case_documents_and_many_small_sources(
    spark, tokenizer_path, encode
):
    rows = [(*row, [None, "", "big"][n % 3]) for n, row in enumerate(EDGE_CASE_DOCS)]
    rows += [(n, "tiny", f"site {n}") for n in range(200)]
    pieces = sort_contiguous_pieces(
        pack_documents(documents(spark, rows), tokenizer_path), 1024
    )
    actual = [
        (row.doc_id, token) for row in pieces for token in np.frombuffer(row.ids, "<u4")
    ]
    assert Counter(actual) == Counter(
        (n, token) for n, text, _ in rows for token in encode(text)
    )


def test_handles_empty_corpus_and_rejects_invalid_targets(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path).collect() == []
    with pytest.raises(ValueError):
        pack_documents(
            documents(spark, []), tokenizer_path, targets={"a": 0.7, "b": 0.7}
        )


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def serialize_ids(*token_ids):
        return np.array(token_ids, "<u4").tobytes()

    schema = "sequence_id bigint, offset bigint, length bigint, ids binary"
    pieces_df = create_df(
        spark,
        schema,
        (0, 2, 1, serialize_ids(3)),
        (0, 0, 2, serialize_ids(1, 2)),
        (1, 0, 2, serialize_ids(4, 5)),
    )
    sequences = assemble_sequences(pieces_df, window=4, pad_id=9).collect()
    assert_rows_equal(
        [
            (row.sequence_id, bytes(row.ids), row.length, *row.boundaries)
            for row in sequences
        ],
        [(0, serialize_ids(1, 2, 3, 9), 3, 0, 2), (1, serialize_ids(4, 5), 2, 0)],
    )
