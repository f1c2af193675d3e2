"""A Bloom filter of 64-bit hashes, used to drop non-matching rows before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, shiftright

from ledgerload.llm.arrays import columns_to_numpy
from ledgerload.llm.frames import workspace

_MAX_BLOCKS = 1 << 22


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each hash sets two bits of one 64-bit block.

    Uses at most 32 MiB. Saturation raises the false positive rate, but never causes false negatives.
    """

    blocks: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> BloomFilter:
        """Build a filter from the ``code`` column of a materialized DataFrame."""
        num_blocks = min(df.count() // 2 + 1, _MAX_BLOCKS)
        block = pmod(shiftright("code", 12), lit(num_blocks)).alias("block")
        bitmask = expr(
            "shiftleft(1L, int(code & 63)) | shiftleft(1L, int((code >> 6) & 63))"
        )
        with workspace() as store:
            nonzero_blocks = store(
                df.groupBy(block).agg(bit_or(bitmask).alias("bits"))
            ).toArrow()
        blocks = np.zeros(num_blocks, np.int64)
        blocks.put(*columns_to_numpy(nonzero_blocks, "block", "bits"))
        return cls(blocks)

    @property
    def false_share(self) -> float:
        """The estimated false positive rate."""
        return float(np.mean((np.bitwise_count(self.blocks.view(np.uint64)) / 64) ** 2))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means it is definitely not in the filter."""
        bitmask = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63)
        return self.blocks[(hashes >> 12) % len(self.blocks)] & bitmask == bitmask
