"""A cardinality sketch for approximate distinct page counts, mergeable by bitwise OR.

Spark's HyperLogLog sketches are opaque objects that disable codegen for the aggregation and do not
expose whether a merge changed them. This sketch uses a few plain BIGINT columns instead
(probabilistic counting; Flajolet and Martin, 1985).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.draws import uniform

# Number of bit positions over which a bit's probability halves. 128 gives about 6% standard error.
BITS_PER_LEVEL = 128
EXTRA_LEVELS = 2


class BitSketch:
    """Cardinality sketch for sets of up to `capacity` elements.

    Each element sets one bit, with probability decaying exponentially by bit index, so the number
    of set bits grows logarithmically with the cardinality.
    """

    def __init__(self, capacity: int) -> None:
        num_levels = math.log2(max(2, capacity / BITS_PER_LEVEL)) + EXTRA_LEVELS
        self._words = [
            f"word_{n}" for n in range(math.ceil(num_levels * BITS_PER_LEVEL / 64))
        ]
        self.num_words = len(self._words)
        self._num_bits = 64 * self.num_words
        # Sending one string literal to the JVM is much faster than thousands of numeric literals.
        sizes_csv = ",".join(f"{size:.6g}" for size in self._sizes(capacity))
        self._size_by_bits = F.split(F.lit(sizes_csv), ",").cast("array<double>")
        # Estimated cardinality, indexed by the number of set bits.
        self.sizes = np.array(sizes_csv.split(","), float)

    def bit(self, element: Column, seed: int) -> Column:
        """Return the index of the bit that an element sets."""
        level = -F.log2(1 - uniform(seed, element))
        return F.floor(level * BITS_PER_LEVEL).cast("int") % self._num_bits

    def of(self, element: Column, seed: int) -> list[Column]:
        """Build the columns of a single-element sketch."""
        bit = self.bit(element, seed)
        word = F.shiftright(bit, 6)
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        return [
            F.when(word == index, mask).otherwise(0).alias(name)
            for index, name in enumerate(self._words)
        ]

    def union(self) -> list[Column]:
        """Return aggregate expressions that merge sketches."""
        return [F.bit_or(name).alias(name) for name in self._words]

    def set_bits(self) -> Column:
        """Count the set bits. The count increases whenever a merge changes the sketch."""
        return F.expr(" + ".join(f"bit_count({name})" for name in self._words))

    def size(self, num_set_bits: Column) -> Column:
        """Estimate the cardinality. The estimate is exactly 1 when one bit is set."""
        return F.get(self._size_by_bits, num_set_bits)

    def _sizes(self, capacity: int) -> np.ndarray:
        """Build a lookup table from set-bit count to the cardinality with that expected count."""
        bit_weights = 0.5 ** (np.arange(self._num_bits) / BITS_PER_LEVEL)
        log_miss_probs = np.log1p(-bit_weights / bit_weights.sum())
        cardinalities = np.geomspace(1, max(2, capacity), 400)
        expected_bits = -np.expm1(np.outer(cardinalities, log_miss_probs)).sum(axis=1)
        return np.interp(np.arange(self._num_bits + 1), expected_bits, cardinalities)
