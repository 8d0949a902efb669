"""Series documents fetched by URL. All series and values are made up for the tests."""

from __future__ import annotations

import json

import pytest

from barwise.sources.series_service import read_series


def request(folder, series_id, document):
    path = folder / f"{len(list(folder.iterdir()))}.json"
    path.write_text(json.dumps(document))
    return series_id, path.as_uri()


def test_observations_come_back_as_text(spark, tmp_path):
    first = {"date": "2024-01-01", "value": ".", "realtime_start": None, "other": 1}
    documents = [
        request(tmp_path, "a b/ü,", {"observations": [first, {"date": "2024-02-32", "value": "3.70"}]}),
        request(tmp_path, "A B/ü,", {"observations": []}),
    ]
    rows = read_series(spark.createDataFrame(documents, "series_id string, url string")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("a b/ü,", 0, None, None, "2024-01-01", "."),
        ("a b/ü,", 1, None, None, "2024-02-32", "3.70"),
    ]


@pytest.mark.parametrize("document", [{"error": "unknown series"}, {"observations": None}, None])
def test_a_missing_list_or_document_fails_the_run(spark, tmp_path, document):
    asked = request(tmp_path, "x", document) if document else ("x", (tmp_path / "none.json").as_uri())
    with pytest.raises(Exception, match="observations|none.json"):
        read_series(spark.createDataFrame([asked], "series_id string, url string")).collect()
