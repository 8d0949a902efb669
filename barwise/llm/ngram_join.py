"""Link documents whose sets of word shingles are similar, and group the linked.

All sets are put in one common order: first shingles that no other text has, then
those of a few texts, last those of many, such as a passage that is quoted often.

- A set with enough shingles of its own is similar to no other and is not indexed.
- Two similar sets differ in few places, so near the front of the order some
  neighbours are the same in both. Such *runs* of neighbours are indexed.

Unrelated texts hardly ever share a run, however many there are, even if they share
single shingles or a common passage. What the index brings together forms candidate
groups. Within a group the sets are compared in blocks of bounded size, and only
links that connect something new are kept, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.llm.shingles import scramble, shingle_sets
from barwise.session import scratch_path

#: Most bits of a filter (32 MB); every task gets a copy. Less text takes a smaller one.
FILTER_BITS = 1 << 28
#: A shingle met this often is common and comes last in the order.
COMMON = 32
#: Neighbours in the order that are indexed together.
RUN = 3
#: Shingles counted together, and sets compared together.
RANGE_SHINGLES = 1 << 21
#: Last bits of 32 that are left out when the shingles of a range are counted.
#: That takes about one in 30 for met again, and lets the shuffle send half the bytes.
LEFT_OUT = 6
BLOCK_SETS = 1000
#: Texts hashed at a time, and shingles gathered before they are sent; both bound a task's memory.
SLICE_TEXTS = 2000
SENT_SHINGLES = 1 << 21
#: Width of the signatures that rule out most pairs of a block.
SIGNATURE_BITS = 2048


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_TEXTS):
            yield batch.slice(start, SLICE_TEXTS)


def set_name(shingles: np.ndarray) -> int | None:
    """One 64-bit number for a whole set; None for the empty one."""
    size = np.uint64(len(shingles))
    return int(scramble(shingles + size).sum().view(np.int64)) if size else None


def prefix_size(sizes, least: Fraction):
    """How many elements of a set must be looked at to meet any similar set."""
    return sizes - -(-sizes * least.numerator // least.denominator) + 1


def runs(shingles: np.ndarray, length: int) -> np.ndarray:
    """One number for each ``length`` neighbours."""
    count = max(0, len(shingles) - length + 1)
    keys = shingles[:count]
    for i in range(1, length):
        keys = scramble(keys * np.uint64(3) + shingles[i : i + count])
    return keys


def index_keys(shingles: np.ndarray, spread: np.ndarray, least: Fraction) -> np.ndarray:
    """Index entries of one set; ``spread`` is 0 for its own shingles, 1 for shared and 2 for common ones.

    A similar set lacks fewer than ``prefix_size`` of these shingles, and the two differ
    in d elements or less, d being ``differ`` at most. Of the first r * (d + 1) elements
    of their union at least r * (d + 1) - d are in both sets, in d + 1 runs or fewer, so
    one run has r elements. The union has that many if it is large enough: for r = 2
    always, given a similarity above 2/3, for r = ``RUN`` from ``RUN / (1 - RUN * (1 - least))``
    elements on. Smaller sets are indexed by both.
    """
    size, own = len(shingles), np.count_nonzero(spread == 0)
    differ = size * (least.denominator - least.numerator) // least.numerator
    if not differ or own >= prefix_size(size, least):
        return shingles[:0]
    shared = shingles[np.argsort(spread, kind="stable")][own:]
    keys = runs(shared[: max(0, RUN * (differ + 1) - own)], RUN)
    if size * (1 - RUN * (1 - least)) < RUN:
        keys = np.concatenate((keys, runs(shared[: max(0, 2 * (differ + 1) - own)], 2)))
    return keys


def short_hashes(shingles: np.ndarray, ranges: int) -> np.ndarray:
    """The place of each shingle within its range of hashes, in 32 bits."""
    return (shingles * np.uint64(ranges) >> np.uint64(32)).astype(np.uint32)


def pack_steps(numbers: np.ndarray) -> bytes:
    """Rising 32-bit numbers as the steps between them, lowest bytes first.

    Steps are small, so the last two quarters are nearly all zeros, which the
    compression of a shuffle removes.
    """
    return np.diff(numbers, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_steps(packed: bytes) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.uint32)
    return np.cumsum(steps, dtype=np.uint32)


def count_by_range(sets: list[np.ndarray], ranges: int) -> pa.RecordBatch:
    """The shingles of ``sets`` in ranges of their hash, as packed short hashes.

    ``shingles`` holds each one once, ``again`` those met more than once, each
    followed by how many more times.
    """
    met = np.concatenate(sets)
    met.sort()
    first = np.flatnonzero(np.append(True, met[1:] != met[:-1]))
    hashes, counts = met[first], np.diff(first, append=len(met))
    del met, first
    starts = np.searchsorted(hashes, np.arange(ranges, dtype=np.uint64) * np.uint64(2**64 // ranges))
    edges = np.append(starts, len(hashes))
    short = short_hashes(hashes, ranges)
    repeated = np.flatnonzero(counts > 1)
    again = np.stack((short[repeated], counts[repeated] - 1), axis=1).astype(np.uint32)
    again_edges = np.searchsorted(repeated, edges)
    found = np.flatnonzero(np.diff(edges))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(found, pa.int32()),
            pa.array([pack_steps(short[edges[r] : edges[r + 1]] >> LEFT_OUT) for r in found], pa.binary()),
            pa.array([again[again_edges[r] : again_edges[r + 1]].tobytes() for r in found], pa.binary()),
        ],
        names=["range", "shingles", "again"],
    )


def filter_bits(most: int) -> int:
    """Size of a filter in which ``most`` entries leave room, within the limit."""
    return min(FILTER_BITS, 1 << max(16, ceil(log2(4 * most + 1))))


def marks_of(numbers: DataFrame) -> Broadcast[np.ndarray]:
    """A filter of bounded size in which each number of the only column, a hash, is marked."""
    numbers = numbers.toDF("number")
    # Most numbers that are asked for are not marked, so few of the bits may be set.
    bits = filter_bits(16 * numbers.count())
    bit = F.pmod("number", F.lit(bits))
    words = numbers.groupBy(F.floor(bit / 64).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")
    )
    marks = np.zeros(bits // 64, np.int64)
    for row in words.toLocalIterator():
        marks[row.word] = row.bits
    return numbers.sparkSession.sparkContext.broadcast(marks)


def marked(marks: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Which ``numbers`` may be among those in the filter; never false for one that is."""
    return (marks[numbers % (64 * len(marks)) // 64] >> (numbers % 64) & 1).astype(bool)


def spread_filter(docs: DataFrame, width: int, folder: str) -> np.ndarray:
    """Bits that are set for shingles of several texts, and bits for common ones.

    All shingles of all texts are counted, in ranges of their hash. Tasks gather
    theirs, count them and send each range that holds any as packed numbers, a
    shingle once however often it was met. A bit that is set by chance, as happens
    in a full filter, only adds entries to the index; no link depends on it.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one shingle in 12 is met again in a corpus with some copies; a word takes about 6 bytes.
    bits = filter_bits(total // 72)
    ranges = min(bits // 64, 1 << max(6, ceil(log2(total / 6 / RANGE_SHINGLES + 1))))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            held += shingle_sets(batch.column("text").to_pylist(), width)
            size = sum(map(len, held))
            if size >= SENT_SHINGLES:
                yield count_by_range(held, ranges)
                held, size = [], 0
        if size:
            yield count_by_range(held, ranges)

    def mark(part: pd.DataFrame) -> pd.DataFrame:
        values, counts = np.unique(np.concatenate([*map(unpack_steps, part["shingles"])]), return_counts=True)
        again, more = np.frombuffer(b"".join(part["again"]), np.uint32).reshape(-1, 2).T
        np.add.at(counts, np.searchsorted(values, again >> LEFT_OUT), more)
        marks = np.zeros((2, bits // ranges), bool)
        for row, least in zip(marks, (2, COMMON)):
            row[values[counts >= least] % len(row)] = True
        return pd.DataFrame({"range": part["range"].iloc[:1], "bits": [np.packbits(marks).tobytes()]})

    docs.select("text").mapInArrow(split, "range int, shingles binary, again binary").groupBy("range").applyInPandas(
        mark, "range int, bits binary"
    ).write.parquet(f"{folder}/filter")
    found = np.zeros((ranges, 2, bits // ranges // 8), np.uint8)
    for row in docs.sparkSession.read.parquet(f"{folder}/filter").toLocalIterator():
        found[row.range] = np.frombuffer(row.bits, np.uint8).reshape(2, -1)
    return found


def spread_of(shingles: np.ndarray, found: np.ndarray) -> np.ndarray:
    """For each shingle 0 if only one text has it, 1 if several have it, 2 if it is common."""
    ranges, _, width = found.shape
    at = (shingles // np.uint64(2**64 // ranges)).astype(np.int64)
    bit = (short_hashes(shingles, ranges) >> LEFT_OUT).astype(np.int64) % (8 * width)
    several, common = (found[at, row, bit >> 3] >> (7 - (bit & 7)) & 1 for row in (0, 1))
    return several + (several & common)


def link_block(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, least: Fraction) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` that join what was not yet connected.

    A signature has one bit for each shingle hash, flipped by each shingle. Two
    signatures differ in no more bits than their sets differ in elements, so most
    pairs are ruled out by one matrix product; the rest are compared exactly.
    """
    signs = np.ones((len(sets), SIGNATURE_BITS), np.float32)
    for i, shingles in enumerate(sets):
        odd = np.bincount((shingles % np.uint64(SIGNATURE_BITS)).astype(np.int64), minlength=SIGNATURE_BITS) & 1
        signs[i, odd > 0] = -1
    sizes = np.array([len(s) for s in sets])
    group, links = np.arange(len(sets)), []
    top, bottom = least.numerator, least.denominator
    for i in left:
        differ = (SIGNATURE_BITS - signs[right] @ signs[i]) / 2
        both = sizes[right] + sizes[i]
        near = right[(differ * (top + bottom) <= both * (bottom - top)) & (right != i)]
        while len(near := near[group[near] != group[i]]):
            j, near = near[0], near[1:]
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if shared * bottom >= (sizes[i] + sizes[j] - shared) * top:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, similarity: str | float = "0.8"
) -> DataFrame:
    """One row per input row: its id, ``n_shingles`` and ``component_id``.

    Two texts are linked if the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``similarity``; ``component_id`` is the smallest id that
    links lead to. Words are compared without regard to A-Z or a-z; a text with
    fewer words than ``width`` is one shingle. Texts without words, and null, are
    linked with nothing, and their ``component_id`` is their own id. Rows that
    share an id are linked only by their texts. Other columns are ignored.
    Shingles are told apart by 64-bit hashes. The similarity must be above 2/3:
    below, the index could miss links.
    """
    spark = docs.sparkSession
    least = Fraction(str(similarity))
    if not Fraction(2, 3) < least <= 1:
        raise ValueError(f"similarity must be above 2/3 and at most 1, not {similarity}")
    folder = scratch_path(spark, "similar")
    texts = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    shared = spark.sparkContext.broadcast(spread_filter(texts, width, folder))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), width)
            keys = [index_keys(s, spread_of(s, shared.value), least).view(np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_name(s) for s in sets], pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "node", "keys"],
            )

    kind = texts.schema["doc_id"].dataType.simpleString()
    texts.mapInArrow(index, f"doc_id {kind}, n_shingles long, node long, keys array<long>").write.parquet(f"{folder}/index")
    indexed = spark.read.parquet(f"{folder}/index")

    labels = connected_components(_links(indexed, texts, width, least))
    named = (
        indexed.select("doc_id", "n_shingles", "node")
        .join(labels, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    )
    smallest = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _links(indexed: DataFrame, texts: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Edges (a, b) that connect all similar sets, from the index entries."""
    # A window needs one shuffle of the entries; a join with the smallest node of each key would take two.
    entries = indexed.select(F.explode("keys").alias("key"), F.col("node").alias("a"))
    met = entries.withColumn("b", F.min("a").over(Window.partitionBy("key"))).where("a <> b").select("a", "b")
    groups = connected_components(met).select("node", F.col("component").alias("group"))

    # Only the sizes of a group are put in order. Among sets of one size the name, a hash,
    # picks the place, so blocks are nearly equal and no task sees a whole group.
    path = scratch_path(texts.sparkSession, "grouped")
    nodes = indexed.groupBy("node", "n_shingles").agg(F.min(F.xxhash64("doc_id")).alias("copy"))
    nodes.join(groups, "node").write.parquet(path)
    one = texts.sparkSession.read.parquet(path)
    smaller = Window.partitionBy("group").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, -1)
    sizes = one.groupBy("group", "n_shingles").agg(F.count(F.lit(1)).alias("alike"))
    sizes = sizes.withColumn("start", F.coalesce(F.sum("alike").over(smaller), F.lit(0)))
    place = F.col("start") + F.pmod("node", "alike")
    placed = one.join(sizes, ["group", "n_shingles"]).withColumn("block", F.floor(place / BLOCK_SETS))
    blocks = placed.groupBy("group", "block").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    larger = blocks.select("group", F.col("block").alias("right"), F.col("low").alias("right_low"))
    pairs = (
        blocks.join(larger, "group")
        .where((F.col("right") >= F.col("block")) & (F.col("high") * least.denominator >= F.col("right_low") * least.numerator))
        .select("group", F.col("block").alias("left"), "right")
    )
    sides = pairs.select("group", "left", "right", F.explode(F.array_distinct(F.array("left", "right"))).alias("block"))
    # Sets are large, so they come last: each is sent to its name and from there to its comparisons.
    compared = placed.select("node", "group", "block").join(sides, ["group", "block"])
    members = _sets_of(one, texts, width).dropDuplicates(["node"]).join(compared, "node")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        block, nodes = part["block"].to_numpy(), part["node"].to_numpy()
        sets = [np.asarray(s, np.int64).view(np.uint64) for s in part["shingles"]]
        left, right = (np.flatnonzero(block == part[side].iloc[0]) for side in ("left", "right"))
        links = link_block(sets, left, right, least)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return (
        members.select("group", "left", "right", "block", "node", "shingles")
        .groupBy("group", "left", "right")
        .applyInPandas(compare, "a long, b long")
    )


def _sets_of(wanted: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The sets (node, shingles) of the ``wanted`` nodes, hashed again from the texts.

    Of equal texts only the one whose id has the hash ``copy`` is taken. A filter of
    bounded size picks the texts. It may let others pass, which the join that follows
    leaves out.
    """
    shared = marks_of(wanted.select(F.col("node").bitwiseXOR(F.col("copy"))))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text").to_pylist(), width)
            names = np.array([set_name(s) or 0 for s in sets], np.int64)
            picked = np.flatnonzero(marked(shared.value, names ^ batch.column("copy").to_numpy()))
            found = {int(names[i]): sets[i].view(np.int64) for i in picked if len(sets[i])}
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array(found.values(), pa.list_(pa.int64()))], names=["node", "shingles"]
            )

    return texts.select("text", F.xxhash64("doc_id").alias("copy")).mapInArrow(pick, "node long, shingles array<long>")
