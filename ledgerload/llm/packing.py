"""Pack documents into fixed-length token sequences that each follow a target source mixture.

Each source is a token queue, scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
every round a queue is credited its quantum (its share of a window) and emits that many whole
tokens. The fractional remainder, its deficit, carries over. The output is split into full windows.

Documents can be split at any token, so after ``r`` rounds a queue has emitted
``floor(r * quantum)`` tokens, capped at its size. Each task can therefore compute any deficit at
any round and place its documents exactly as a sequential packer would, independently of other
tasks.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)

from ledgerload.llm.arrays import (
    Batches,
    as_binary,
    get_bytes_and_offsets,
    changes,
    columns_to_numpy,
    sizes_to_offsets,
    sizes_to_run_ids,
    concat_ranges,
    rebatch_by_size,
)
from ledgerload.llm.corpus import Corpus
from ledgerload.llm.frames import nested_literal, measured, stored
from ledgerload.llm.tokens import TextEncoder
from ledgerload.operators.running import with_preceding_aggregates

# Quanta are fixed-point integers in units of 1/65,536 token, so all tasks round identically.
_UNIT = 1 << 16
_MIN_QUANTUM = _UNIT // 16
_PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | os.PathLike,
    *,
    window: int = 1024,
    end_id: int = 0,
    targets: Mapping[str, float] | None = None,
    windows_per_round: int = 1,
) -> DataFrame:
    """Pack every token of ``documents`` exactly once and return one row per document piece.

    A piece holds ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start`` and
    encoded in ``ids`` as little-endian 32-bit integers. It is located at ``offset`` in
    ``sequence_id``. Only the last sequence can be shorter than ``window``.

    ``targets`` maps ``source`` values to their share of each window. Other sources split the
    remainder in proportion to their size, so without targets all are exhausted at the same time.
    An exhausted source's share is redistributed to the rest. Sources with less than one token per
    window share a queue. ``windows_per_round`` enforces the mixture over that many windows, so
    larger values produce longer pieces.

    A null or empty text is encoded as just ``end_id``, and a long text spans multiple sequences.
    Null sources use the shared queue. Queues are ordered by ``doc_id``, nulls last, and duplicate
    rows are each packed. Other columns are not read. Empty input produces no pieces.
    """
    targets = dict(targets or {})
    if (
        any(share <= 0 for share in targets.values())
        or sum(targets.values()) > 1 + 1e-9
    ):
        raise ValueError("targets must be positive shares that add up to at most 1")
    corpus = Corpus.of(documents)
    encoder = TextEncoder.from_file(documents.sparkSession, tokenizer_path, end_id)
    source = col(corpus.inner_name("source")).cast("string").alias("source")
    tokens_df = stored(encoder.encode(corpus.texts(source)))

    sources, schedule = _plan_queues(tokens_df, targets, window * windows_per_round)
    source_pos = array_position(nested_literal(sources, "array<string>"), col("source"))
    queue = when(source_pos > 0, source_pos - 1).otherwise(len(sources)).alias("queue")
    positions_df = with_preceding_aggregates(
        tokens_df.select("key", "doc_tokens", queue),
        ["queue"],
        ["key"],
        sums={"position": col("doc_tokens")},
    )
    queued_df = tokens_df.join(measured(stored(positions_df.drop("doc_tokens"))), "key")
    return queued_df.mapInArrow(
        partial(_split_into_pieces, schedule, window, encoder.id_type), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, *, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids``, ``length`` and ``boundaries``.

    ``length`` excludes padding. A short sequence is padded to ``window`` with ``pad_id``,
    unless its length is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").cast("int").alias("length"),
    )
    pad_length = when(bit_count("length") == 1, 0).otherwise(window - col("length"))
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences_df.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        "length",
        col("pieces.offset").alias("boundaries"),
    )


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule for queues of ``totals`` tokens with per-round ``quanta``."""

    totals: np.ndarray
    quanta: np.ndarray

    def round_of(self, queue: np.ndarray | int, position: np.ndarray) -> np.ndarray:
        """Return the round in which ``queue`` emits the token at ``position``."""
        return ((position + 1) * _UNIT - 1) // self.quanta[queue]

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens ``queue`` has emitted after the given number of rounds."""
        rounds = np.minimum(rounds, self.round_of(queue, self.totals[queue]) + 1)
        return np.minimum(rounds * self.quanta[queue] // _UNIT, self.totals[queue])

    def before_turn(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the total tokens emitted before the turn of ``queue`` in a zero-based round."""
        return sum(
            self.sent(other, rounds + (other < queue))
            for other in range(len(self.totals))
        )


def _plan_queues(
    tokens_df: DataFrame, targets: dict[str, float], tokens_per_round: int
) -> tuple[list[str], Schedule]:
    """Return the sources with a dedicated queue, largest first, and the schedule.

    The shared queue is last in the schedule. Apart from the targets, at most ``tokens_per_round``
    sources can be large enough for a dedicated queue.
    """
    total = tokens_df.agg(zeroifnull(F.sum("doc_tokens"))).first()[0]
    sizes_df = (
        tokens_df.dropna(subset="source")
        .groupBy("source")
        .agg(F.sum("doc_tokens").alias("size"))
    )
    has_own_queue = (col("size") >= total / tokens_per_round) | col("source").isin(
        list(targets)
    )
    size_rows = sorted(
        sizes_df.filter(has_own_queue).collect(),
        key=lambda row: (-row.size, row.source),
    )
    sources = [row.source for row in size_rows]

    totals = np.array(
        [*(row.size for row in size_rows), total - sum(row.size for row in size_rows)]
    )
    shares = np.array([*(targets.get(source, 0.0) for source in sources), 0.0])
    untargeted_totals = np.where(shares == 0, totals, 0)
    shares += (
        max(1 - shares.sum(), 0) * untargeted_totals / max(untargeted_totals.sum(), 1)
    )
    quanta = np.round(shares / (shares.sum() or 1) * tokens_per_round * _UNIT).astype(
        np.int64
    )
    return sources, Schedule(totals, np.maximum(quanta, _MIN_QUANTUM))


def _split_into_pieces(
    schedule: Schedule, window: int, id_type: np.dtype, batches: Batches
) -> Batches:
    for batch in rebatch_by_size(batches, "ids", 1 << 20):
        rows, starts, output_offsets, lengths = _contiguous_segments(schedule, batch)
        first_sequence = output_offsets // window
        piece_counts = (output_offsets + lengths - 1) // window - first_sequence + 1
        segment = sizes_to_run_ids(piece_counts)
        sequence = concat_ranges(first_sequence, piece_counts)
        piece_start = np.maximum(output_offsets[segment], sequence * window)
        length = (
            np.minimum((output_offsets + lengths)[segment], (sequence + 1) * window)
            - piece_start
        )

        ids = get_bytes_and_offsets(batch["ids"])[0].view(id_type).astype("<u4")
        doc_metadata = batch.select(["doc_id", "source", "doc_tokens"]).take(
            rows[segment]
        )
        yield pa.record_batch(
            {
                **{name: doc_metadata[name] for name in doc_metadata.column_names},
                "start": starts[segment] + piece_start - output_offsets[segment],
                "length": length,
                "sequence_id": sequence,
                "offset": piece_start - sequence * window,
                "ids": as_binary(ids, sizes_to_offsets(length)),
            }
        )


def _contiguous_segments(
    schedule: Schedule, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Return the row index, document offset, output offset and length of each contiguous segment."""
    queue, position, size = columns_to_numpy(batch, "queue", "position", "doc_tokens")
    first_round = schedule.round_of(queue, position)
    round_counts = schedule.round_of(queue, position + size - 1) - first_round + 1
    rows, rounds = sizes_to_run_ids(round_counts), concat_ranges(
        first_round, round_counts
    )
    queue, position, size = queue[rows], position[rows], size[rows]

    tokens_sent = schedule.sent(queue, rounds)
    queue_offset = np.maximum(position, tokens_sent)
    lengths = (
        np.minimum(position + size, schedule.sent(queue, rounds + 1)) - queue_offset
    )
    output_offsets = schedule.before_turn(queue, rounds) + queue_offset - tokens_sent
    rows, starts, output_offsets, lengths = [
        column[lengths > 0]
        for column in (rows, queue_offset - position, output_offsets, lengths)
    ]
    bounds = np.flatnonzero(changes(rows, output_offsets - starts))
    return (
        rows[bounds],
        starts[bounds],
        output_offsets[bounds],
        np.add.reduceat(lengths, bounds),
    )
