"""Repair the turn structure of chats at the lowest cost of edits.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn. Rows are kept, given another role or deleted, and empty turns are
inserted, until the roles read like that. Finding the cheapest edits is a lightest
derivation: an item says "the first i rows are dealt with, and the roles so far leave
the grammar in this state"; each edit deduces another item from it. An agenda pops the
items by (cost, letters of the edits), and since an edit never lowers either, an item
is final when popped (Knuth's generalisation of Dijkstra's algorithm).

Only one letter per row takes part in the search. Texts are moved once, to join the
edits. Rows are ordered by a range shuffle, so a long conversation is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import SPACE_CHARS
from barwise.session import scratch_path

#: State of the grammar after a role: nothing yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, CUT_SHORT = 2, 1, 5, 5

#: Letter of a row by its role's initial (the last one: any other role): sound,
#: cut short, or to be deleted.
SOUND, TRUNCATED, DELETED = "suax", "SUAX", "0123"
#: Rows of one conversation that the search takes at a time.
BLOCK_BITS = 9


def _edits(rows: str, i: int, state: int) -> Iterator[tuple[int, str, int, int, str]]:
    """Every edit possible at an item: its cost and letter, the next item, and the new role if it sets one."""
    for initial in ROLES:
        if (state, initial) in FOLLOWS:
            yield INSERT, "I", i, FOLLOWS[state, initial], initial
    if i == len(rows):
        return
    yield DELETE, "D", i + 1, state, ""
    if rows[i] in DELETED:
        return
    late, own = CUT_SHORT * (rows[i] in TRUNCATED), rows[i].lower()
    if (state, own) in FOLLOWS:
        yield late, "K", i + 1, FOLLOWS[state, own], ""
    for initial in ROLES:
        if initial != own and (state, initial) in FOLLOWS:
            yield late + REROLE, "R", i + 1, FOLLOWS[state, initial], initial


def lightest(rows: str, entries: dict[int, tuple[int, str]], to_the_end: bool) -> dict[int, tuple[int, str, str]]:
    """The lightest derivations of items after all ``rows``: state to (cost, letters, roles).

    ``entries`` holds the cost and letters with which each state is reached before the
    first row. At the end of a conversation only the lightest complete item is derived,
    before it every state's, without inserts after the last row (they belong to the rows
    that follow). ``roles`` has a letter per edit: the role it sets, or a space.
    """
    agenda = [(cost, letters, 0, state, "") for state, (cost, letters) in entries.items()]
    agenda.sort()
    final, found = set(), {}
    while agenda and not (found and to_the_end):
        cost, letters, i, state, roles = heappop(agenda)
        if (i, state) in final:
            continue
        final.add((i, state))
        if i == len(rows):
            if not to_the_end or state in COMPLETE:
                found[state] = (cost, letters, roles)
            if not to_the_end:
                continue
        for price, letter, at, then, role in _edits(rows, i, state):
            if (at, then) not in final:
                heappush(agenda, (cost + price, letters + letter, at, then, roles + (role or " ")))
    return found


@lru_cache(maxsize=100_000)
def cheapest_edits(blocks: tuple[str, ...]) -> tuple[tuple[int, str, str], ...]:
    """Cost, letters and new roles of the cheapest edits, for each block of a conversation's rows.

    Among equally cheap edits those with the smallest letters in ASCII order win.
    Between blocks only the best way into each state lives on. They deal with the same
    rows and end on one, so none's letters can begin another's, and the rank of their
    letters can stand for them in later comparisons.
    """
    entries, steps = {START: (0, "")}, []
    for number, rows in enumerate(blocks):
        found = lightest(rows, entries, to_the_end=number == len(blocks) - 1)
        steps.append((found, {letters: state for state, (_, letters) in entries.items()}))
        ranked = sorted(found, key=lambda state: found[state][1])
        entries = {state: (found[state][0], str(rank)) for rank, state in enumerate(ranked)}
    (state,), chosen = steps[-1][0], []
    for found, entered in reversed(steps):
        cost, letters, roles = found[state]
        mark = letters[: len(letters) - len(roles)]
        chosen.append((cost, letters[len(mark) :], roles))
        state = entered[mark]
    chosen.reverse()
    before = [0, *[cost for cost, _, _ in chosen]]
    return tuple((cost - b, letters, roles) for b, (cost, letters, roles) in zip(before, chosen))


def _ordered(turns: DataFrame, columns: list[str]) -> DataFrame:
    """Rows without texts, each with its ``place`` in the order of conversation and turn."""
    conv_id, turn, role, text = (F.col(f"`{c}`") for c in columns)
    text, role = F.coalesce(text, F.lit("")), F.coalesce(role, F.lit(""))
    trimmed = F.rtrim(text, F.lit(SPACE_CHARS))
    rows = turns.where(conv_id.isNotNull()).select(
        conv_id.alias("conv_id"),
        turn.alias("turn"),
        role.alias("role"),
        F.xxhash64(text).alias("content"),
        (trimmed == "").alias("blank"),
        (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("open_end"),
    )
    order = ["conv_id", "turn", "role", "content"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    path = scratch_path(turns.sparkSession, "turns")
    placed.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of each block, for conversations given as lists of blocks."""
    for batch in batches:
        conversations, columns = [], {name: [] for name in ("first", "illegal", "cost", "letters", "roles")}
        for number, blocks in enumerate(batch.column("blocks").to_pylist()):
            before = ""
            for block, edits in zip(blocks, cheapest_edits(tuple(block["rows"] for block in blocks))):
                initials = before + block["rows"].translate(_INITIALS)
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                for column, value in zip(columns.values(), (block["first"], illegal, *edits)):
                    column.append(value)
                conversations.append(number)
                before = initials[-1]
        yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id").take(pa.array(conversations, pa.int64())), **columns})


_INITIALS = str.maketrans(TRUNCATED + DELETED, SOUND + SOUND)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation, and the turns of the repaired conversations.

    The report has ``conv_id``, the turn numbers missing between the first and the
    last (``gaps``), rows that are ``blank``, a ``duplicate`` (role and text occurred
    before) or ``truncated`` (no closing ``.``, ``!`` or ``?``) by their first such
    fault, ``illegal`` pairs of neighbouring roles, and the ``cost`` and ``audit`` of
    the repair: K(eep) 0, R(erole) 1, D(elete) 2, I(nsert) 5, and 5 more for each
    truncated row that stays. Blank and duplicate rows are always deleted.

    The second table has ``conv_id``, ``place`` and ``step`` (which order a
    conversation's turns), ``role`` and ``text``.

    Rows are taken by turn, null first; those with the same turn by role, then by a
    hash of the text. Null roles and texts count as empty, and an empty or unknown role
    can't be kept. Rows without a conversation id are left out. Other columns are ignored.
    """
    rows = _ordered(turns, [id_col, turn_col, role_col, text_col])
    originals = rows.groupBy("conv_id", "role", "content").agg(F.min("place").alias("place"))
    duplicate = F.col("original").isNull() & ~F.col("blank")
    flagged = rows.join(originals.select("place", F.lit(True).alias("original")), "place", "left").select(
        "conv_id",
        "turn",
        "place",
        F.col("blank").cast("long").alias("blank"),
        duplicate.cast("long").alias("duplicate"),
        (F.col("open_end") & ~F.col("blank") & ~duplicate).cast("long").alias("truncated"),
        F.substring("role", 1, 1).alias("initial"),
    )
    kind_of_role = F.when(F.col("initial") == "s", 1).when(F.col("initial") == "u", 2).when(F.col("initial") == "a", 3).otherwise(4)
    letters = F.when(F.col("blank") + F.col("duplicate") > 0, DELETED).when(F.col("truncated") > 0, TRUNCATED).otherwise(SOUND)
    coded = flagged.withColumn("letter", F.substring(letters, kind_of_role, F.lit(1))).drop("initial")
    path = scratch_path(turns.sparkSession, "turns")
    coded.write.parquet(f"{path}/coded")
    coded = turns.sparkSession.read.parquet(f"{path}/coded")

    by_turn = coded.groupBy("conv_id", "turn").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    faults = by_turn.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]
    )

    in_order = F.array_sort(F.collect_list(F.struct("place", "letter")))
    blocks = coded.groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("block")).agg(in_order.alias("rows"))
    block = F.struct(F.col("rows")[0]["place"].alias("first"), F.array_join("rows.letter", "").alias("rows"))
    conversations = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(block)).alias("blocks"))
    kind = rows.schema["conv_id"].dataType.simpleString()
    conversations.mapInArrow(
        _search, f"conv_id {kind}, first long, illegal long, cost long, letters string, roles string"
    ).write.parquet(f"{path}/edits")
    edits = turns.sparkSession.read.parquet(f"{path}/edits")

    audits = edits.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("first", "letters")))["letters"], "").alias("audit"),
    )
    return faults.join(audits, "conv_id"), _repaired(turns, rows, edits, [id_col, role_col, text_col])


def _repaired(turns: DataFrame, rows: DataFrame, edits: DataFrame, columns: list[str]) -> DataFrame:
    """The turns that the edits leave or insert, with their texts."""
    steps = edits.select(
        "conv_id", "first", F.posexplode(F.arrays_zip(F.split("letters", "").alias("edit"), F.split("roles", "").alias("role"))).alias("step", "e"), "letters"
    ).select(
        "conv_id",
        # Inserts take no row, so a row's place follows from the edits before it that do.
        (F.col("first") + F.length(F.translate(F.substring("letters", F.lit(1), F.col("step")), "I", ""))).alias("place"),
        "step",
        "e.edit",
        F.when(F.col("e.role") == "u", "user").when(F.col("e.role") == "a", "assistant").alias("new_role"),
    )
    inserted = steps.where("edit = 'I'").select("conv_id", "place", "step", F.col("new_role").alias("role"), F.lit("").alias("text"))
    staying = steps.where("edit in ('K', 'R')").select("place", "step", "new_role")
    staying = rows.select("conv_id", "place", "role", "content").join(staying, "place")
    # Of rows with the same role and text only one can stay, so these name it.
    key = ["conv_id", "role", "content"]
    conv_id, role, text = (F.col(f"`{c}`") for c in columns)
    texts = turns.select(
        conv_id.alias("conv_id"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")
    ).withColumn("content", F.xxhash64("text"))
    kept = texts.dropDuplicates(key).join(staying, key)
    return kept.select("conv_id", "place", "step", F.coalesce("new_role", "role").alias("role"), "text").unionByName(inserted)
