"""Align the tokens that two tokenizers make of the same text.

Byte offsets where a token of both ends cut the text into groups, the smallest spans
that both tokenizers cover with whole tokens. Inside a group, tokens whose bytes
overlap are linked. Counted over a corpus, the links tell which token of one
vocabulary stands for which of the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.byte_bpe import ByteEncoder, read_ranks
from barwise.session import scratch_path

#: Texts aligned before their rows leave the worker.
ROWS_AT_ONCE = 200


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for; none for control pieces."""
    found = []
    for i in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            found.append(bytes([int(piece[3:-1], 16)]))
        else:
            found.append(b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace("▁", " ").encode())
    return found


def align(
    ids_a: np.ndarray, ids_b: np.ndarray, widths_a: np.ndarray, widths_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many tokens of each list precede the end of each group, and all links.

    A group ends where a token of both lists does. Each stretch between neighbouring
    ends, of whichever tokens, lies in one token of both lists and is their link. Links
    are numbers with the first id in the upper half.
    """
    ends_a, ends_b = np.cumsum(widths_a[ids_a]), np.cumsum(widths_b[ids_b])
    ends = np.union1d(ends_a, ends_b)
    at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
    both = np.flatnonzero((ends_a[at_a] == ends) & (ends_b[at_b] == ends))
    return at_a[both] + 1, at_b[both] + 1, (ids_a[at_a] << 32) + ids_b[at_b]


def group_names(size_a: int, size_b: int) -> list[str]:
    """Every id as it stands in a group: inside or at the end of the first list, then of the second."""
    return [f"{i}{end}" for size, last in ((size_a, "|"), (size_b, ";")) for i in range(size) for end in (",", last)]


def write_groups(
    ids_a: np.ndarray, ids_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray, names: list[str], size_a: int
) -> str:
    """The groups as text, ``17,4|230;5|6``: each token's name is put in its place."""
    last_a, last_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    last_a[stops_a - 1] = last_b[stops_b - 1] = 1
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    placed = np.empty(len(ids_a) + len(ids_b), np.int64)
    placed[np.arange(len(ids_a)) + np.append(0, stops_b)[group_a]] = 2 * ids_a + last_a
    placed[np.arange(len(ids_b)) + stops_a[group_b]] = 2 * (size_a + ids_b) + last_b
    return "".join(map(names.__getitem__, placed.tolist()))[:-1]


def align_tokens(
    docs: DataFrame, vocabulary_a: str | None = None, model_b: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per text: its id, token counts, groups and links.

    ``vocabulary_a`` is the file of a byte-level BPE tokenizer (``.json`` or
    ``.tiktoken``), ``model_b`` a SentencePiece model that puts a space before each
    text; the same space goes before the text for the first. Both files are read on
    the driver; by default they are ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
    the folder that the variable TOKENIZER_DIR names. Special tokens are never made.

    ``groups`` joins the groups in order by ``;``, each written as the ids of both
    lists, like ``17,4|230``. ``links`` has each pair of linked ids and its number in
    the text. A text without tokens has zeros and an empty ``groups``: a null or empty
    one, and one that a tokenizer does not give back byte for byte. Other columns are
    ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks = read_ranks(vocabulary_a or os.path.join(folder, "byte_bpe_50k.json"))
    with open(model_b or os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        shared = docs.sparkSession.sparkContext.broadcast((ranks, model.read()))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model = shared.value
        encoder, pieces = ByteEncoder(ranks), sentencepiece.SentencePieceProcessor(model_proto=model)
        bytes_a, bytes_b = {rank: token for token, rank in ranks.items()}, piece_bytes(pieces)
        widths_a = np.array([len(bytes_a.get(i, b"")) for i in range(max(bytes_a) + 1)])
        widths_b = np.array([len(piece) for piece in bytes_b])
        names_of, none = group_names(len(widths_a), len(widths_b)), np.zeros(0, np.int64)

        def row(text: str) -> tuple:
            ids_a, ids_b = encoder.encode(" " + text) if text else [], pieces.encode(text, num_threads=1)
            raw = (" " + text).encode()
            if b"".join([bytes_a[i] for i in ids_a]) != raw or b"".join([bytes_b[i] for i in ids_b]) != raw:
                return 0, 0, 0, 0, "", none, none
            ids_a, ids_b = np.array(ids_a), np.array(ids_b)
            stops_a, stops_b, links = align(ids_a, ids_b, widths_a, widths_b)
            groups = write_groups(ids_a, ids_b, stops_a, stops_b, names_of, len(widths_a))
            return len(ids_a), len(ids_b), len(stops_a), len(links), groups, *np.unique(links, return_counts=True)

        names = ["n_a", "n_b", "n_groups", "n_links", "groups"]
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                *columns, links, times = zip(*[row(text) for text in part.column("text").to_pylist()])
                ends = pa.array([0, *accumulate(map(len, links))], pa.int32())
                pairs = np.concatenate(links)
                flat = [x.astype(np.int32) for x in (pairs >> 32, pairs & 0xFFFFFFFF, np.concatenate(times))]
                struct = pa.StructArray.from_arrays([*map(pa.array, flat)], ["a", "b", "n"])
                arrays = [part.column("id"), *map(pa.array, columns), pa.ListArray.from_arrays(ends, struct)]
                yield pa.RecordBatch.from_arrays(arrays, [id_col, *names, "links"])

    id_ = F.col(f"`{id_col}`")
    kind = docs.select(id_).schema[0].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, n_links long, groups string"
    return docs.select(id_.alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")).mapInArrow(
        align_batches, f"`{id_col}` {kind}, {counts}, links array<struct<a: int, b: int, n: int>>"
    )


def rate_links(aligned: DataFrame) -> DataFrame:
    """Compare each text's links with those of the whole corpus.

    ``aligned`` has the ``links`` of :func:`align_tokens` and any other columns; they
    are stored once, so that no text is encoded twice. In place of ``links`` come
    ``n_best``, the links whose pair is the most frequent one of its second token
    (ties included), and ``count_sum``, the frequencies of all links added up.
    """
    spark = aligned.sparkSession
    path = scratch_path(spark, "alignment")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")
    links = texts.select("_row", F.inline("links"))
    pairs = links.groupBy("a", "b").agg(F.sum("n").alias("total"))
    # A token has at most one pair with each token of the other vocabulary.
    best = F.col("total") == F.max("total").over(Window.partitionBy("b"))
    pairs.withColumn("best", best).write.parquet(f"{path}/pairs")
    rated = links.join(spark.read.parquet(f"{path}/pairs"), ["a", "b"])
    sums = rated.groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum")
    )
    found = texts.drop("links").join(sums, "_row", "left").drop("_row")
    return found.fillna(0, ["n_best", "count_sum"])
