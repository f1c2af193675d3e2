"""Encode texts as token ids using a ``tokenizers`` file.

Most words occur many times. A byte-level BPE never merges across word boundaries, so each task
splits its texts there and tokenizes each distinct fragment once. This gives the same ids as
encoding whole texts, at a fraction of the cost. Other tokenizer types receive whole texts.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from dataclasses import dataclass
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from ledgerload.llm.arrays import (
    Batches,
    as_binary,
    get_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_size,
)

_SEPARATORS = " \n,."
_SLICES_PER_BATCH = 128
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſЁА-яё]+")

# Byte-level BPE alphabet: visible Latin-1 bytes map to themselves, and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(0x100)
)


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer and the end-of-text token id appended to every text."""

    definition: Broadcast
    end_id: int
    id_type: np.dtype
    splits_at_words: bool

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str | os.PathLike, end_id: int
    ) -> TextEncoder:
        """Load and broadcast a tokenizer JSON file. Only the driver needs access to the file."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        broadcast = spark.sparkContext.broadcast(definition)
        return cls(
            broadcast,
            end_id,
            id_type,
            _is_standard_byte_level_bpe(json.loads(definition)),
        )

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``ids`` (an ``id_type`` array as bytes) and the token count."""
        token_fields = StructField("ids", BinaryType()), StructField(
            "doc_tokens", LongType()
        )
        schema = StructType([*texts.drop("text").schema, *token_fields])
        return texts.mapInArrow(self.encode_batches, schema)

    def encode_batches(self, batches: Batches) -> Batches:
        """Encode one partition's Arrow batches for :meth:`encode`."""
        # Each task has one core, so a thread pool would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = None
        slices = rebatch_by_size(batches, "text")
        while group := list(islice(slices, _SLICES_PER_BATCH)):
            tokenizer = tokenizer or _load_full_text_tokenizer(self.definition.value)
            yield from self._encode_group(tokenizer, group)
            pa.default_memory_pool().release_unused()

    def _encode_group(
        self, tokenizer: Tokenizer, group: list[pa.RecordBatch]
    ) -> Batches:
        fragments, offsets_by_batch = zip(
            *(self._fragments(batch["text"]) for batch in group), strict=True
        )
        dict_encoded = pa.chunked_array(fragments).dictionary_encode()
        unique_fragments = (
            dict_encoded.chunks[-1].dictionary if len(dict_encoded) else fragments[0]
        )
        lookup_ids, lookup_offsets = _encode_fragments(
            tokenizer, unique_fragments, self.splits_at_words
        )
        lookup_ids = lookup_ids.astype(self.id_type)
        lookup_sizes = np.diff(lookup_offsets)
        indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        bounds = pairwise(sizes_to_offsets(np.array([*map(len, fragments)])))
        for batch, text_offsets, (start, end) in zip(
            group, offsets_by_batch, bounds, strict=True
        ):
            batch_indices = indices[start:end].to_numpy()
            sizes = lookup_sizes[batch_indices]
            offsets = sizes_to_offsets(sizes)[text_offsets]
            ids = np.insert(
                lookup_ids[concat_ranges(lookup_offsets[batch_indices], sizes)],
                offsets[1:],
                self.end_id,
            )
            offsets += np.arange(len(offsets))
            encoded_batch = batch.drop_columns("text").append_column(
                "ids", as_binary(ids, offsets)
            )
            yield encoded_batch.append_column("doc_tokens", pa.array(np.diff(offsets)))

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split at boundaries no token can span. Return the fragments and each text's offset."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_at_words:
            is_space, is_newline, is_comma, is_period = (
                data == ord(separator) for separator in _SEPARATORS
            )
            is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
            is_visible = (data > 0x20) & (data < 0x7F)
            is_whitespace = is_space | is_newline
            precedes_letter = np.roll(is_letter, -1)
            precedes_letter[offsets[offsets > 0] - 1] = False
            is_boundary[1:-1] = (is_letter[:-1] & (is_comma | is_period)[1:]) | (
                is_visible[:-1] & is_whitespace[1:]
            )
            is_boundary[:-1] |= is_whitespace & precedes_letter
            is_boundary[1:] |= is_newline & precedes_letter
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return as_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def _is_standard_byte_level_bpe(definition: dict) -> bool:
    """Check for a byte-level BPE with the default regex and no settings that affect splitting."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["content"][:1].isalpha()
            or set(token["content"]) & set(_SEPARATORS)
            for token in definition.get("added_tokens", ())
        )
    )


def _load_full_text_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_fragments(
    tokenizer: Tokenizer, fragments: pa.Array, splits_at_words: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each fragment independently and return the concatenated ids and their offsets.

    A byte-level pre-tokenizer never splits a plain word, so those go directly to the BPE model.
    """
    ids = array("I")
    offsets = array("q", [0])
    bpe_tokenize = tokenizer.model.tokenize
    batches = rebatch_by_size([pa.record_batch({"fragment": fragments})], "fragment")
    for fragment in chain.from_iterable(
        batch[0].to_numpy(zero_copy_only=False) for batch in batches
    ):
        text = fragment.decode("utf-8", "replace")
        if splits_at_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            byte_level_text = codecs.charmap_decode(fragment, "strict", _BYTE_ALPHABET)[
                0
            ]
            ids.fromlist([token.id for token in bpe_tokenize(byte_level_text)])
        else:
            ids.fromlist(tokenizer.encode(text, add_special_tokens=False).ids)
        offsets.append(len(ids))
    return np.asarray(ids), np.asarray(offsets)
