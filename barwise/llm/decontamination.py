"""Find test items in training texts, also with a few edits, by pigeonhole matching.

A test item with an error budget of k edits is cut into k + 1 pieces. Wherever the
item occurs within its budget, at least one piece occurs unchanged. One automaton
finds all pieces of all items in a single pass over a text; Myers' bit-parallel
distance then verifies the surroundings of every hit.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import SPACE_CHARS, SPACE_RUN, lower_ascii

#: One edit is allowed for each so many characters of an item.
CHARS_PER_EDIT = 20
#: Items searched in one pass over the documents; it bounds the automaton.
ITEMS_PER_PASS = 5000
#: Shorter items, such as "yes" or "4", occur in texts that have never seen the benchmark.
EVIDENCE_CHARS = 20
#: Two characters within a word. Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words.
_JOINED = re.compile("[^\\W\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2}")


def comparable(text):
    """A-Z in lower case, runs of white space as one space, none at the ends."""
    return lower_ascii(F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUN, " "), F.lit(SPACE_CHARS)))


def best_match(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text`` and that part's end.

    Myers' algorithm: a column of the distance table lives in two bit vectors, and
    each character of the text updates all rows at once.
    """
    where: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        where[char] |= 1 << i
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = every, 0, len(item)
    best, end = distance, 0
    for position, char in enumerate(text, 1):
        same = where.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | (every & ~(diagonal | up)), up & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1) & every, (right_down << 1) & every
        up, down = right_down | (every & ~(diagonal | right_up)), right_up & diagonal
        if distance < best:
            best, end = distance, position
    return best, end


def whole_words(text: str, start: int, stop: int) -> bool:
    """Whether ``text[start:stop]`` neither begins nor ends within a word."""
    return not any(_JOINED.match(text[at - 1 : at + 1]) for at in (start, stop) if at)


class ItemSearch:
    """Searches texts for a set of items, each within its own error budget.

    An item too short for any edit must stand in the text as whole words.
    """

    def __init__(self, items: list[str], chars_per_edit: int = CHARS_PER_EDIT):
        self.items = items
        self.budgets = [len(item) // chars_per_edit for item in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for number, (item, budget) in enumerate(zip(items, self.budgets)):
            cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[item[a:b]].append((number, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """For every item found: its least distance and where that match ends."""
        found: dict[int, tuple[int, int]] = {}
        searched: set[tuple[int, int]] = set()
        if not self.items:
            return found
        for last, places in self.automaton.iter(text):
            for number, offset in places:
                size, budget = len(self.items[number]), self.budgets[number]
                if not budget:
                    if number not in found and whole_words(text, last + 1 - size, last + 1):
                        found[number] = (0, last + 1)
                    continue
                start = max(0, last + 1 - offset - budget)
                stop = start + size + 3 * budget
                if found.get(number, (1, 0))[0] == 0 or (number, start) in searched:
                    continue
                searched.add((number, start))  # an item's windows are all of one size
                distance, end = best_match(self.items[number], text[start:stop])
                if distance <= budget and distance < found.get(number, (size, 0))[0]:
                    found[number] = (distance, start + end)
        return found


def _passes(benchmark: DataFrame, id_col: str, text_col: str, least_chars: int = 1) -> Iterator[list[tuple]]:
    """The items of at least so many characters, in blocks of about ITEMS_PER_PASS."""
    items = benchmark.select(F.col(f"`{id_col}`").alias("id"), comparable(F.col(f"`{text_col}`")).alias("item"))
    items = items.where(F.char_length("item") >= max(1, least_chars)).distinct()
    blocks = ceil(items.count() / ITEMS_PER_PASS)
    for block in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).sort("id", "item").collect()]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and test item found in it.

    ``edits`` is the distance of the best match, ``match_end`` the offset after it
    in the text as compared (lower case, single spaces). One edit is allowed per
    20 characters, so shorter items must occur unchanged, and as whole words. Null and empty texts and
    items match nothing; other columns are ignored. The items are read to the
    driver in blocks of bounded size, with one pass over the documents for each.
    """
    kinds = [docs.select(f"`{id_col}`").schema[0].dataType, benchmark.select(f"`{item_id_col}`").schema[0].dataType]
    schema = f"doc_id {kinds[0].simpleString()}, item_id {kinds[1].simpleString()}, edits int, match_end long"
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), comparable(F.col(f"`{text_col}`")).alias("text")).where("text <> ''")

    def search(block: list[tuple]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            items = ItemSearch([item for _, item in block])
            for batch in batches:
                rows = [
                    (doc, block[number][0], *match)
                    for doc, text in zip(batch["id"], batch["text"])
                    for number, match in items.find(text).items()
                ]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "match_end"])

        return texts.mapInPandas(run, schema)

    found = docs.sparkSession.createDataFrame([], schema)
    for block in _passes(benchmark, item_id_col, item_text_col):
        found = found.unionByName(search(block))
    return found


def without_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_chars: int = EVIDENCE_CHARS,
) -> DataFrame:
    """The documents in which no test item occurs, with all their columns.

    Same rule as :func:`find_benchmark_items`, but items of fewer than
    ``least_chars`` characters are no evidence of a leak and remove nothing.
    Texts are tested where they are read, so nothing is shuffled.
    """
    for block in _passes(benchmark, item_id_col, item_text_col, least_chars):
        docs = docs.where(_free_of(block)(comparable(F.col(f"`{text_col}`"))))
    return docs


def _free_of(block: list[tuple]):
    """A column function: whether a text holds none of the block's items."""

    @F.pandas_udf("boolean")
    def free(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        items = ItemSearch([item for _, item in block])
        for texts in batches:
            yield texts.map(lambda text: not items.find(text)).astype(bool)

    return free
