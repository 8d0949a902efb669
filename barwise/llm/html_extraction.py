"""Extract a page's main text with a conditional random field over its blocks.

A page is cut into leaf blocks: stretches of text between block-level tags. Each
block is described by its ancestors (tags, class and id names) and by its text. A
linear-chain CRF, trained in numpy on labelled pages, weighs these features and the
step from block to block; Viterbi decoding then picks the best labelling of a page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Parts of a formula, which is text like any other.
INLINE |= frozenset(
    """math annotation annotation-xml maction menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts
    mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split()
)
SPACING = frozenset("br img input wbr mspace mtd".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Not shown as text; an annotation repeats its formula in another notation.
HIDDEN = frozenset("script style template noscript head title svg iframe object annotation annotation-xml".split())
#: What can stand in a head. Anything else ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
#: Words in tag, class and id names around text that is not the article's.
AROUND = frozenset(
    """nav navigation menu header masthead footer aside sidebar ad ads advert advertisement sponsored promo banner cookie
    cookies consent notice alert form search login signup subscribe newsletter share social related recommended comment
    comments respond reply disqus breadcrumb breadcrumbs pagination toolbar popup modal widget button select textarea""".split()
)
#: The same for text that usually is.
WITHIN = frozenset("article main content post story entry".split())
#: Elements around the whole page or article. Their class and id names tell its layout
#: (no-sidebar, comments-open), not what a block in them is.
WHOLE = frozenset("html body article main".split())
_NAME = re.compile(r"[a-z]+")


class BlockParser(HTMLParser):
    """Collects (text, names of all ancestors, share of the text inside links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, frozenset[str], float]] = []
        self.open: list[tuple[str, frozenset[str]]] = []
        self.opened: Counter[str] = Counter()  # how often each tag is open
        self.pieces: list[str] = []
        self.linked = self.links = self.hidden = 0

    def handle_starttag(self, tag, attrs):
        if tag not in IN_HEAD:
            self.finish_head()
        if tag in SPACING:
            self.pieces.append(" ")
        elif tag not in INLINE:
            self.finish_block()
            if tag in ("p", "li") and self.open and self.open[-1][0] == tag:
                self.close_to(len(self.open) - 1)
        if tag in VOID:
            return
        names = self.open[-1][1] if self.open and tag != "main" else frozenset()  # never part of what is around
        own = {tag}
        if tag not in WHOLE:
            own.update(w for k, v in attrs if k in ("class", "id", "role") and v for w in _NAME.findall(v.lower()))
        self.open.append((tag, names if own <= names else names | own))
        self.opened[tag] += 1
        self.links += tag == "a"
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag):
        if tag not in INLINE and tag not in VOID:
            self.finish_block()
        if not self.opened[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.close_to(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def finish_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.close_to(len(self.open) - 1)

    def close_to(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.opened[tag] -= 1
            self.links -= tag == "a"
            self.hidden -= tag in HIDDEN
        del self.open[at:]

    def handle_data(self, data):
        if self.hidden and data.strip():
            self.finish_head()
        if not self.hidden:
            self.pieces.append(data)
            self.linked += len(data) * (self.links > 0)

    def finish_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.blocks.append((text, self.open[-1][1] if self.open else frozenset(), min(1.0, self.linked / len(text))))
        self.pieces, self.linked = [], 0


def page_blocks(html: str | None) -> list[tuple[str, frozenset[str], float]]:
    """The leaf blocks of a page in order; none for a null or empty page."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    parser.finish_block()
    return parser.blocks


def block_features(blocks: list[tuple[str, frozenset[str], float]]) -> np.ndarray:
    """A row of numbers for each block; the second column tells WITHIN names.

    Those don't count under AROUND names: a comment in an article is a comment.
    """
    rows = [
        (
            1.0,
            not names.isdisjoint(WITHIN) and names.isdisjoint(AROUND),
            not names.isdisjoint(AROUND),
            "p" in names,
            not names.isdisjoint(("h1", "h2", "h3", "h4")),
            "li" in names,
            linked,
            min(len(text), 400) / 400,
            text[-1] in ".!?\"'”»",
            "©" in text[:40],
        )
        for text, names, linked in blocks
    ]
    return np.asarray(rows, np.float64).reshape(len(rows), 10)


def marked_labels(blocks: list[tuple[str, frozenset[str], float]]) -> np.ndarray:
    """Labels of a page that marks its article itself: 1 within it, else 0."""
    return np.array(
        [int(not names.isdisjoint(("article", "main")) and names.isdisjoint(AROUND)) for _, names, _ in blocks]
    )


def name_weights() -> np.ndarray:
    """Weights that go by names alone, for what the learned pages don't show."""
    weights = np.zeros((10, 2))
    weights[:3, 1] = (0.5, 2.0, -4.0)
    return weights


@dataclass
class BlockLabeller:
    """A linear-chain CRF with labels 0 (around) and 1 (main text)."""

    weights: np.ndarray  # features x 2
    steps: np.ndarray  # 2 x 2, from label to label

    @classmethod
    def train(cls, pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150) -> BlockLabeller:
        """Maximise the likelihood of (features, labels) pages by Adam, all pages at once.

        Weights start from those of the names and are drawn towards them.
        """
        longest = max(len(labels) for _, labels in pages)
        x = np.zeros((len(pages), longest, pages[0][0].shape[1]))
        y, real = np.zeros((len(pages), longest), int), np.zeros((len(pages), longest))
        for i, (features, labels) in enumerate(pages):
            x[i, : len(labels)], y[i, : len(labels)], real[i, : len(labels)] = features, labels, 1
        both = real[:, 1:] * real[:, :-1]
        at = np.eye(2)[y] * real[..., None]
        moves = np.einsum("pta,ptb,pt->ab", at[:, :-1], at[:, 1:], both)
        model = cls(name_weights(), np.zeros((2, 2)))
        means, squares = [0.0, 0.0], [0.0, 0.0]
        for step in range(1, rounds + 1):
            single, double = model.marginals(x, real, both)
            slopes = [
                np.einsum("ptf,pta->fa", x, at - single) / real.sum() - 1e-4 * (model.weights - name_weights()),
                (moves - double) / real.sum() - 1e-4 * model.steps,
            ]
            for i, (values, slope) in enumerate(zip((model.weights, model.steps), slopes)):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope**2
                values += 0.1 * means[i] / (1 - 0.9**step) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
        return model

    def marginals(self, x: np.ndarray, real: np.ndarray, both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: label probabilities by block, expected moves in total."""
        scores = (x @ self.weights) * real[..., None]
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, scores.shape[1]):
            moved = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.steps, axis=1)
            ahead[:, t] = np.where(real[:, t, None] > 0, moved + scores[:, t], ahead[:, t - 1])
        for t in range(scores.shape[1] - 2, -1, -1):
            moved = np.logaddexp.reduce(self.steps + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None] > 0, moved, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        single = np.exp(ahead + behind - total[..., None]) * real[..., None]
        pairs = ahead[:, :-1, :, None] + self.steps + (scores + behind)[:, 1:, None, :] - total[..., None, None]
        pairs = np.where(both[..., None, None] > 0, pairs, -np.inf)
        return single, np.exp(pairs).sum(axis=(0, 1))

    def decode(self, features: np.ndarray) -> list[int]:
        """The most likely labels of one page (Viterbi)."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        scores, came = (features @ self.weights).tolist(), []
        a, b = scores[0]
        for next_a, next_b in scores[1:]:
            came.append((int(b + ba > a + aa), int(b + bb > a + ab)))
            a, b = max(a + aa, b + ba) + next_a, max(a + ab, b + bb) + next_b
        labels = [int(b > a)]
        for choice in reversed(came):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def learn_labeller(pages: DataFrame, html_col: str = "html", sample: int = 300, most_chars: int = 100_000) -> BlockLabeller:
    """Learn from about ``sample`` pages that mark their article with a tag of its own.

    Each page is shown twice, once without the features of names like article, so
    that pages without such names are labelled by the rest. The sample is chosen by
    a hash of the page among those of up to ``most_chars`` characters and goes to
    the driver. Without any such page, names alone decide.
    """
    html = F.col(f"`{html_col}`")
    marked = pages.select(html.alias("html")).where(
        html.rlike("(?i)<(article|main)[\\s>]") & (F.char_length(html) <= most_chars)
    )
    share = sample / max(1, marked.count())
    rows = marked.where(F.pmod(F.xxhash64(F.lit(3), "html"), F.lit(1 << 20)) / (1 << 20) < share).distinct().sort("html").collect()
    shown = []
    for row in rows:
        blocks = page_blocks(row.html)
        if blocks:
            features, labels = block_features(blocks), marked_labels(blocks)
            hidden = features.copy()
            hidden[:, 1] = 0
            shown += [(features, labels), (hidden, labels)]
    if not shown:
        return BlockLabeller(name_weights(), np.zeros((2, 2)))
    return BlockLabeller.train(shown)


def main_text(html: Column, labeller: BlockLabeller) -> Column:
    """The main text of a page, its blocks joined by single spaces; empty if none."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = []
            for page in batch:
                blocks = page_blocks(page)
                labels = labeller.decode(block_features(blocks)) if blocks else []
                texts.append(" ".join(text for (text, _, _), label in zip(blocks, labels) if label))
            yield pd.Series(texts, dtype=object)

    return extract(html)
