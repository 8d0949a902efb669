"""Fetch daily bars from the bar service, page by page.

What to fetch is a table of requests, one row per symbol and URL, so no list of symbols
passes through the driver and a symbol may hold any character. Executors fetch the
documents. Responses that are already landed as files need no service: Spark's own
readers read those (:func:`barwise.sources.payloads.read_bar_payload_files`).
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "symbol string, index int, v double, vw double, o double, c double, h double, l double, t bigint, n int"
BAR_TYPES = {**dict.fromkeys(["v", "vw", "o", "c", "h", "l"], pa.float64()), "t": pa.int64(), "n": pa.int32()}
DAY_MS = 86_400_000


def bar_requests(symbols: DataFrame, url: str, start: str, end: str) -> DataFrame:
    """A request for every distinct ``symbol``, from a URL with ``{symbol}``, ``{start}`` and ``{end}`` in it."""
    template = url.replace("{start}", start).replace("{end}", end)
    quoted = F.replace(F.url_encode("symbol"), F.lit("+"), F.lit("%20"))
    wanted = symbols.where("symbol is not null").select("symbol").distinct()
    return wanted.select("symbol", F.replace(F.lit(template), F.lit("{symbol}"), quoted).alias("url"))


def bar_pages(url: str | None, api_key: str | None = None, timeout: int = 60) -> Iterator[list[dict]]:
    """The bars of each page, from ``url`` on along the ``next_url`` of every page.

    A page that can't be fetched is an error, and so is one that lacks its bars without
    saying that there are none (``resultsCount`` 0).
    """
    while url:
        if api_key:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode({"apiKey": api_key})
        with urllib.request.urlopen(url, timeout=timeout) as response:
            page = json.load(response)
        bars = page.get("results")
        if bars is None and page.get("resultsCount") != 0:
            raise ValueError(f"a page of the bar service has no results: {page.get('status')} {page.get('error', '')}")
        yield bars or []
        url = page.get("next_url")


def fetch_bars(
    requests: DataFrame, start: str | None = None, end: str | None = None, api_key: str | None = None, parallel: int = 32
) -> DataFrame:
    """One row per bar of every request, as delivered.

    ``requests`` has columns ``symbol`` and ``url``, the URL of the first page.
    ``index`` counts the bars of a request from 0 across its pages. Bars of UTC days
    outside ``start`` to ``end`` (``yyyy-MM-dd``, both included) are left out whatever
    the service returns; bars without a time stay. Up to ``parallel`` requests run at a
    time, and a page that can't be fetched fails the run.
    """
    midnight = lambda day: (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * DAY_MS
    first = midnight(start) if start else -(1 << 63)
    last = midnight(end) + DAY_MS if end else 1 << 63

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                seen = 0
                for page in bar_pages(request["url"], api_key):
                    bars = [(i, bar) for i, bar in enumerate(page, seen) if bar.get("t") is None or first <= bar["t"] < last]
                    seen += len(page)
                    columns = {name: pa.array([bar.get(name) for _, bar in bars], kind) for name, kind in BAR_TYPES.items()}
                    symbol = pa.array([request["symbol"]] * len(bars), pa.string())
                    yield pa.RecordBatch.from_pydict({"symbol": symbol, "index": pa.array([i for i, _ in bars], pa.int32()), **columns})

    return requests.select("symbol", "url").repartition(parallel, "url").mapInArrow(fetch, SCHEMA)
