"""Fetch economic series by URL from the series service."""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "series_id string, index int, realtime_start string, realtime_end string, date string, value string"
FIELDS = ["realtime_start", "realtime_end", "date", "value"]


def fetch_observations(url: str, timeout: int = 60) -> list[dict]:
    """The ``observations`` of the JSON document at ``url``; an error if it has none."""
    with urllib.request.urlopen(url, timeout=timeout) as response:
        document = json.load(response)
    if document.get("observations") is None:
        raise ValueError(f"the document at {url} has no observations")
    return document["observations"]


def read_series(requests: DataFrame, parallel: int = 32) -> DataFrame:
    """One row per observation of every requested series, as unchanged text.

    ``requests`` has one row per series: ``series_id`` and the ``url`` of its
    document. Executors fetch up to ``parallel`` documents at a time. A document
    that cannot be fetched or has no observations fails the run.
    """
    columns = [("series_id", pa.string()), ("index", pa.int32()), *[(name, pa.string()) for name in FIELDS]]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                rows = [
                    {"series_id": request["series_id"], "index": index, **observation}
                    for index, observation in enumerate(fetch_observations(request["url"]))
                ]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(columns))

    return requests.select("series_id", "url").repartition(parallel, "series_id").mapInArrow(fetch, SCHEMA)
