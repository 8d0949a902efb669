"""Revisions and previews on a few rows made up for the test, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from barwise.operators.bar_analytics import bar_revisions
from barwise.plans.warehouse import preview

DAY = 86_400_000


def test_bar_revisions_by_hand(spark):
    fetched = [dt.datetime(2020, 1, d) for d in range(1, 5)]
    rows = [
        ("A", DAY, fetched[0], "r1", 0, 10.0),
        ("A", DAY, fetched[1], "r2", 0, 11.0),
        ("A", DAY, fetched[1], "r2", 0, 11.0),  # delivered twice
        ("A", DAY, fetched[2], "r3", 4, 10.0),  # back to the first version
        ("A", 2 * DAY, fetched[0], "r1", 1, 12.0),
        ("A", 2 * DAY, fetched[1], "r2", 1, 12.0),  # never revised
        ("B", DAY, fetched[0], "r4", 0, None),
        ("B", DAY, fetched[3], "r5", 0, 7.0),
        ("B", None, fetched[3], "r5", 1, 8.0),
        ("B", None, fetched[3], "r6", 1, 9.0),  # no time, no bar
    ]
    elements = spark.createDataFrame(
        [(*row, 1.0, 1.0, 1.0, 1.0, 1.0, 1) for row in rows],
        "symbol string, t long, fetched_at timestamp, response_id string, index int, c double, "
        "v double, vw double, o double, h double, l double, n long",
    )
    assert {tuple(r) for r in bar_revisions(elements).collect()} == {
        ("A", DAY, dt.date(1970, 1, 2), 2, 3, 10.0, 10.0),
        ("B", DAY, dt.date(1970, 1, 2), 2, 2, None, 7.0),
    }


def test_preview_shows_rows_of_the_relation(spark):
    relation = spark.range(20)
    shown = [r.id for r in preview(relation, 5).collect()]
    assert len(shown) == len(set(shown)) == 5 and set(shown) <= set(range(20))
    assert preview(relation.where("id < 3"), 5).count() == 3
