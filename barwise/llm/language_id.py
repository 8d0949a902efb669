"""Identify a text's language with a small convolutional network over its bytes.

Bytes are embedded, filters of several widths slide over fixed-length windows, each
filter keeps its largest answer, and a softmax names the language. The network is
plain numpy: it learns on the driver from a bounded sample of labelled texts and is
then applied to every window of every text, wherever Spark has placed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = (2, 3, 4, 5)
WINDOW = 256
UNKNOWN = "und"


def byte_windows(raw: bytes, window: int = WINDOW) -> np.ndarray:
    """All bytes of a text as rows of equal length, the last one filled with zeros."""
    rows = max(1, -(-len(raw) // window))
    return np.frombuffer(raw.ljust(rows * window, b"\0"), np.uint8).reshape(rows, window)


@dataclass
class ByteNetwork:
    """Weights of the network; ``languages`` gives the order of its outputs."""

    languages: list[str]
    embedding: np.ndarray  # 256 x dimensions
    filters: np.ndarray  # (longest width x dimensions) x filters
    bias: np.ndarray
    output: np.ndarray  # filters x languages
    output_bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int, dimensions: int = 6, per_width: int = 8) -> ByteNetwork:
        random = np.random.default_rng(seed)
        draw = lambda scale, *shape: (scale * random.standard_normal(shape)).astype(np.float32)
        filters = len(WIDTHS) * per_width
        return cls(
            languages,
            draw(0.5, 256, dimensions),
            draw(0.3, max(WIDTHS) * dimensions, filters) * cls.reach(dimensions, per_width),
            np.zeros(filters, np.float32),
            draw(0.3, filters, len(languages)),
            np.zeros(len(languages), np.float32),
        )

    @staticmethod
    def reach(dimensions: int, per_width: int) -> np.ndarray:
        """1 where a filter of its width sees an input, else 0."""
        rows = np.arange(max(WIDTHS) * dimensions) // dimensions
        return (rows[:, None] < np.repeat(WIDTHS, per_width)[None, :]).astype(np.float32)

    def patches(self, windows: np.ndarray) -> np.ndarray:
        """Embedded bytes under the longest filter at every position."""
        padded = np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))
        embedded = self.embedding[padded]
        view = np.lib.stride_tricks.sliding_window_view(embedded, max(WIDTHS), axis=1)
        return view.transpose(0, 1, 3, 2).reshape(*windows.shape, -1)

    def probabilities(self, windows: np.ndarray, step: int = 64) -> np.ndarray:
        """Softmax over the languages for each window."""
        out = []
        for at in range(0, len(windows), step):
            answers = (self.patches(windows[at : at + step]) @ self.filters).max(axis=1)
            out.append(_softmax(np.maximum(answers + self.bias, 0) @ self.output + self.output_bias))
        return np.concatenate(out)

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int, batch: int, seed: int) -> None:
        """Adam on the cross-entropy; only the winning position of a filter learns."""
        random = np.random.default_rng(seed)
        weights = [self.embedding, self.filters, self.bias, self.output, self.output_bias]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        dimensions, mask = self.embedding.shape[1], self.filters != 0
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(windows), batch)
            x, y = windows[chosen], labels[chosen]
            patches = self.patches(x)
            answers = patches @ self.filters
            where = answers.argmax(axis=1)
            top = np.take_along_axis(answers, where[:, None, :], axis=1)[:, 0] + self.bias
            hidden = np.maximum(top, 0)
            error = _softmax(hidden @ self.output + self.output_bias)
            error[np.arange(batch), y] -= 1
            error /= batch
            back = (error @ self.output.T) * (top > 0)
            seen = patches[np.arange(batch)[:, None], where]  # batch x filters x inputs
            on_bytes = np.zeros_like(self.embedding)
            reached = np.pad(x, ((0, 0), (0, max(WIDTHS) - 1)))[
                np.arange(batch)[:, None, None], where[:, :, None] + np.arange(max(WIDTHS))
            ]
            np.add.at(on_bytes, reached, (back[:, :, None] * self.filters.T[None]).reshape(*reached.shape, dimensions))
            slopes = [on_bytes, np.einsum("bf,bfi->if", back, seen) * mask, back.sum(0), hidden.T @ error, error.sum(0)]
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def learn_languages(
    labelled: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    id_col: str = "doc_id",
    texts_per_language: int = 1000,
    steps: int = 500,
    seed: int = 5,
) -> ByteNetwork | None:
    """Learn from about ``texts_per_language`` texts of each language.

    The texts are chosen by a hash of their id; a stretch of each goes to the
    driver. Rows without text or language are left out; None if nothing is left.
    """
    rows = labelled.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")
    ).where("lang is not null and text <> ''")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 20)) / (1 << 20)
    share = F.lit(0.0)
    for lang, count in counts.items():
        share = F.when(F.col("lang") == lang, texts_per_language / count).otherwise(share)
    start = F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.greatest(F.char_length("text") - 2 * WINDOW, F.lit(1))) + 1
    sample = (
        rows.where(draw < share)
        .select("id", "lang", F.col("text").substr(start.cast("int"), F.lit(2 * WINDOW)).alias("stretch"))
        .sort("id", "lang", "stretch")
        .collect()
    )
    if not sample:
        return None
    languages = sorted({r.lang for r in sample})
    windows = [byte_windows(r.stretch.encode()) for r in sample]
    labels = np.repeat([languages.index(r.lang) for r in sample], [len(w) for w in windows])
    network = ByteNetwork.start(languages, seed)
    network.train(np.concatenate(windows), labels, steps, batch=64, seed=seed)
    return network


def language_of(text: Column, network: ByteNetwork | None) -> Column:
    """A struct of ``lang`` and ``score``, the mean probability over all windows.

    Windows count by how much text they hold. Texts that are null or have no
    letter, and all texts if nothing was learned, are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for text in texts:
                if network is None or text is None or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                windows = byte_windows(text.encode())
                held = np.count_nonzero(windows, axis=1)
                mean = held @ network.probabilities(windows) / held.sum()
                found.append((network.languages[mean.argmax()], min(1.0, float(mean.max()))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return identify(text)
