"""Test fetching against mock sources. The bearer token below is a dummy value."""

from itertools import count
from urllib.error import HTTPError

import pytest

from pricetrail.jobs import fetch
from pricetrail.jobs.fetch import HttpGet, fetch_day
from pricetrail.plans.responses import (
    summarize_fetch_reliability,
    grade_responses,
    find_failed_shards,
)
from pricetrail.schemas import RESPONSES, SHARDS
from pricetrail.sources.day_table import DatePartitionedTable
from tests.builders import make_catalogue, day, make_response
from tests.compare import collect_rows

ZERO_RETRY_DELAYS = (0, 0, 0, 0)


def make_mock_source(statuses_by_url):
    """Create a mock request function that returns each URL's status codes in order."""
    body = make_response(0, 1, 0, make_catalogue(0))[-1]
    call_counters = {}

    def send(url):
        status = statuses_by_url[url][next(call_counters.setdefault(url, count()))]
        return status, body if status == 200 else None

    return send


def test_retries_only_transient_failures(spark, tmp_path):
    statuses_by_url = {
        "good": [200],
        "flaky": [None, 429, 200],
        "down": [503] * 9,
        "locked": [401, 200],
    }
    responses = DatePartitionedTable(spark, str(tmp_path), RESPONSES)
    shards_df = SHARDS.from_rows(spark, enumerate(statuses_by_url))
    fetch_day(
        responses,
        shards_df,
        day(1),
        make_mock_source(statuses_by_url),
        ZERO_RETRY_DELAYS,
    )

    graded_df = grade_responses(responses.read())
    assert collect_rows(summarize_fetch_reliability(graded_df)) == [
        (day(1), 4, 1, 1, 2, 9, 1, 1, 4, 1, 0)
    ]
    failed_shards_df = find_failed_shards(graded_df)
    assert collect_rows(failed_shards_df, "source", "responses", "is_transient") == [
        ("down", 4, True),
        ("locked", 1, False),
    ]

    fetch_day(
        responses,
        failed_shards_df,
        day(1),
        make_mock_source({"down": [200], "locked": [200]}),
        ZERO_RETRY_DELAYS,
    )
    assert responses.read().select("response_id").distinct().count() == 11
    assert find_failed_shards(grade_responses(responses.read())).isEmpty()


def test_file_url_returns_status_200_and_body(tmp_path):
    (tmp_path / "catalogue.json").write_text('"é"', encoding="utf-8")
    assert HttpGet()((tmp_path / "catalogue.json").as_uri()) == (200, '"é"')


@pytest.mark.parametrize(
    "failure, status",
    [(HTTPError("", 429, "", None, None), 429), (TimeoutError(), None)],
)
def test_request_errors_are_returned_as_responses(monkeypatch, failure, status):
    def mock_urlopen(request, timeout):
        assert request.unredirected_hdrs == {"Authorization": "Bearer made-up"}
        raise failure

    monkeypatch.setattr(fetch, "urlopen", mock_urlopen)
    send = HttpGet({"Authorization": "Bearer made-up"})
    assert send("https://catalogue.invalid") == (status, None)
    assert "made-up" not in repr(send)
