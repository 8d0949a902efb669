"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than encoding the document, and
their counts do not add up. Here each document is encoded once. The byte span of
every token is then joined with the spans of the sections, both sorted, and a
token that crosses a boundary goes to one section by an explicit rule.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.byte_bpe import ByteEncoder, read_ranks

RULES = ("start", "end", "most")


def tokens_per_section(starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray, rule: str) -> np.ndarray:
    """How many tokens fall to each section.

    ``starts`` and ``ends`` are the tokens' byte offsets, ``cuts`` the ascending
    ends of the sections, which cover the text without gaps. By rule ``start`` a
    token counts where its first byte is, by ``end`` where its last byte is, by
    ``most`` where most of its bytes are (between its two ends; ties: the earlier).
    """
    first = np.searchsorted(cuts, starts, side="right")
    if rule != "start":
        last = np.searchsorted(cuts, ends - 1, side="right")
        if rule == "end":
            first = last
        else:
            first = np.where((first != last) & (cuts[first] - starts < ends - cuts[last - 1]), last, first)
    return np.bincount(first, minlength=len(cuts))


def count_section_tokens(
    docs: DataFrame,
    vocabulary: str | None = None,
    rule: str = "start",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per line of each text: id, section from 0, its bytes and its tokens.

    A section is a line with its line feed, so a document's counts add up to the
    tokens of its whole text. A null or empty text is one section without bytes
    and tokens. ``vocabulary`` is the path of a ``.tiktoken`` file, read on the
    driver; the default is ``byte_bpe_50k.tiktoken`` in the folder that the
    variable TOKENIZER_DIR names. Other columns of ``docs`` are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}, not {rule!r}")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(ranks.value)
        widths = np.zeros(max(ranks.value.values()) + 1, np.int64)
        widths[list(ranks.value.values())] = [len(token) for token in ranks.value]
        for batch in batches:
            sections, sizes, tokens = [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                raw = np.frombuffer(text.encode(), np.uint8)
                cuts = np.append(np.flatnonzero(raw[:-1] == 10) + 1, len(raw))
                ends = np.cumsum(widths[np.asarray(encoder.encode(text), np.int64)])
                starts = np.concatenate(([0], ends[:-1])) if len(ends) else ends
                sections.append(len(cuts))
                sizes.append(np.diff(cuts, prepend=0))
                tokens.append(tokens_per_section(starts, ends, cuts, rule))
            if sections:
                rows = np.repeat(np.arange(len(sections)), sections)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(rows)),
                        pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sections])),
                        pa.array(np.concatenate(sizes).astype(np.int64)),
                        pa.array(np.concatenate(tokens).astype(np.int64)),
                    ],
                    names=[id_col, "section", "n_bytes", "n_tokens"],
                )

    kind = docs.select(f"`{id_col}`").schema[0].dataType.simpleString()
    return docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    ).mapInArrow(count, f"`{id_col}` {kind}, section int, n_bytes long, n_tokens long")
