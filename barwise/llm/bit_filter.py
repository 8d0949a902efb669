"""Filters of bounded size that pick the rows which may be in a large set of numbers."""

from __future__ import annotations

from math import ceil, log2

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bits of a filter (32 MB); every task gets a copy. Fewer entries take a smaller one.
FILTER_BITS = 1 << 28


def filter_bits(most: int) -> int:
    """Size of a filter in which ``most`` entries leave room, within the limit."""
    return min(FILTER_BITS, 1 << max(16, ceil(log2(4 * most + 1))))


def marks_of(numbers: DataFrame) -> Broadcast[np.ndarray]:
    """A filter in which every number of the one column of ``numbers``, a hash, is marked."""
    numbers = numbers.toDF("number")
    bits = filter_bits(numbers.count())
    bit = F.pmod("number", F.lit(bits))
    words = numbers.groupBy(F.floor(bit / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")
    )
    marks = np.zeros(bits // 64, np.int64)
    for row in words.toLocalIterator():
        marks[row.word] = row.bits
    return numbers.sparkSession.sparkContext.broadcast(marks)


def marked(marks: np.ndarray, number):
    """Whether a number, or each of an array, is marked; true for all that were, and for a few others."""
    return marks[number % (64 * len(marks)) // 64] >> (number % 64) & 1 > 0
