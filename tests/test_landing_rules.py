"""Rules for landed text lines, on lines made up for the test."""

from __future__ import annotations

import datetime as dt

from barwise import schemas
from barwise.sources.landing import parse_landing, quarantine_reasons
from barwise.sources.payloads import null_payload_counts

HEADER = schemas.LANDING_HEADER
GOOD = "2020-07-20,0,100.0,1.5,1.0,2.0,3.0,0.5,1595217600000,42,QVX,,,"
# Made-up landed lines: one of each kind of damage the scan must survive.
LINES = [
    (1, 1, HEADER),
    (1, 2, GOOD),
    (1, 3, GOOD + "\r"),
    (1, 4, ""),
    (1, 5, HEADER),
    (1, 6, "2020-07-21,1,100.0,1.5,1.0,2.0,3.0,0.5,1595304000000,42.0,QVX,2020-07-01,9999-12-31,3.9"),
    (1, 7, "2020-07-22,2,100.0"),
    (1, 8, "2020-07-23,3,n/a,1.5,1.0,2.0,3.0,0.5,1595476800000,42,QVX,,,"),
    (1, 9, "2020-07-24,4,100.0,1.5,1.0,2.0,3.0,0.5,1595563200000,42,QV,X,,,"),
    (2, 1, GOOD),
]


def _lines(spark):
    return spark.createDataFrame(LINES, schemas.LANDING_LINE)


def test_parse_skips_headers_and_blank_lines_and_nulls_bad_fields(spark):
    rows = {r["index"]: r for r in parse_landing(_lines(spark), keep=("file_id", "line_no")).collect() if r.file_id == 1}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert rows[1].number_of_trades is None and rows[1].unemployment_rate == 3.9
    assert rows[1].realtime_start == "2020-07-01"
    assert rows[2].volume == 100.0 and rows[2].close_price is None and rows[2].symbol is None
    assert rows[3].volume is None and rows[3].close_price == 2.0
    assert rows[4].symbol == "QV" and rows[4].realtime_start == "X"
    parsed = parse_landing(_lines(spark), keep=("file_id", "line_no")).collect()
    # Line 1 of a file is skipped even when it is data; the CR line parses like the clean one.
    assert sorted((r.file_id, r.line_no) for r in parsed) == [(1, 2), (1, 3), (1, 6), (1, 7), (1, 8), (1, 9)]
    first = [r for r in parsed if r.line_no in (2, 3)]
    assert first[0].date == dt.date(2020, 7, 20) and tuple(first[0])[2:] == tuple(first[1])[2:]


def test_quarantine_reasons(spark):
    got = sorted((r.line_no, r.reason) for r in quarantine_reasons(_lines(spark)).collect())
    assert got == [(6, "bad_field"), (7, "field_count"), (8, "bad_field"), (9, "field_count")]


def test_null_payload_counts(spark):
    payloads = spark.createDataFrame(
        [(1, None), (2, []), (3, [(1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0, 1)])],
        f"response_id long, results {schemas.BAR_PAYLOAD['results'].dataType.simpleString()}",
    )
    counts = null_payload_counts(bar_payloads=payloads)
    assert counts == {"bar_responses": 3, "bar_null_results": 1}
