"""The discovery source without a network: retries, page splitting, HTTP answers."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.error

import pytest

from feedreel.sources import api


class Flaky(api.Transport):
    """Made-up transport: throttles twice, then answers."""

    def __init__(self):
        self.calls = 0

    def get(self, page):
        self.calls += 1
        if self.calls <= 2:
            return 429, '{"status_code": 25, "status_message": "made-up throttle"}'
        return 200, json.dumps({"page": page, "results": [], "total_pages": 3, "total_results": 0})


def test_fetch_retries_throttled_pages():
    t = Flaky()
    status, body = api.fetch(t, 1, retries=3, backoff=0)
    assert status == 200 and t.calls == 3 and json.loads(body)["page"] == 1


def test_fetch_gives_up_after_bounded_retries():
    t = Flaky()
    status, _ = api.fetch(t, 1, retries=1, backoff=0)
    assert status == 429 and t.calls == 2


def test_partitions_cover_each_page_once():
    reader = api.DiscoverReader({"total_pages": "23", "pages_per_partition": "5"})
    parts = reader.partitions()
    pages = [p for part in parts for p in range(part.first, part.last + 1)]
    assert pages == list(range(1, 24))
    assert api.DiscoverReader({"total_pages": "0"}).partitions() == []


def test_trailing_window_includes_both_ends():
    assert api.trailing_window(dt.date(2024, 3, 1), 1) == ("2024-02-29", "2024-03-01")
    params = api.discover_params(gte="2024-02-29", lte="2024-03-01")
    assert params["primary_release_date.gte"] == "2024-02-29" and params["include_adult"] == "false"


def test_tv_window_asks_for_first_air_dates():
    params = api.discover_params("tv", gte="2024-02-29", lte="2024-03-01")
    assert params["first_air_date.gte"] == "2024-02-29" and "primary_release_date.gte" not in params


def answers(monkeypatch, status, body):
    """Let every HTTP request get a made-up answer; returns the list of requests."""
    asked = []

    def urlopen(request, timeout):
        asked.append(request)
        if status != 200:
            raise urllib.error.HTTPError(request.full_url, status, "made up", {}, io.BytesIO(body))
        answer = io.BytesIO(body)
        answer.status = 200
        return answer

    monkeypatch.setattr(api.urllib.request, "urlopen", urlopen)
    return asked


def test_http_requests_carry_window_page_and_token(monkeypatch):
    monkeypatch.setenv("MADE_UP_TOKEN", "not-a-real-token")
    asked = answers(monkeypatch, 200, '{"page": 7, "results": [], "total_pages": 9, "x": "é"}'.encode())
    options = {"kind": "tv", "base_url": "https://api.invalid/3/", "params": '{"air_date.gte": "2024-01-01"}', "token_env": "MADE_UP_TOKEN"}
    reader = api.DiscoverReader(options)
    assert reader.transport(7, 7).get(7) == (200, '{"page": 7, "results": [], "total_pages": 9, "x": "é"}')
    assert asked[0].full_url == "https://api.invalid/3/discover/tv?air_date.gte=2024-01-01&page=7"
    assert asked[0].get_header("Authorization") == "Bearer not-a-real-token"
    assert reader.total_pages() == 9


@pytest.mark.parametrize("status,body", [(401, b'{"status_code": 7}'), (200, b"<html>"), (200, b'{"page": 1}')])
def test_a_first_page_without_a_count_is_an_error(monkeypatch, status, body):
    answers(monkeypatch, status, body)
    with pytest.raises(RuntimeError, match="no page count"):
        api.DiscoverReader({"backoff": "0"}).partitions()


def test_no_more_tasks_than_requests_at_a_time():
    parts = api.DiscoverReader({"total_pages": "1000", "pages_per_partition": "5", "max_concurrency": "4"}).partitions()
    assert len(parts) == 4 and [p for part in parts for p in part.numbers()] == list(range(1, 1001))


def test_throttled_requests_wait_as_long_as_told(monkeypatch):
    """Made-up answers: 429 with a time to wait in seconds, then with a date, then the page."""
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    clock, waits = [0.0], iter(["7", "Mon, 01 Jan 2024 00:01:00 GMT"])
    asked_at = []

    class Clock(dt.datetime):
        @classmethod
        def now(cls, tz=None):
            return now + dt.timedelta(seconds=clock[0])

    def urlopen(request, timeout):
        asked_at.append(clock[0])
        header = next(waits, None)
        if header:
            raise urllib.error.HTTPError(request.full_url, 429, "made up", {"Retry-After": header}, io.BytesIO(b""))
        answer = io.BytesIO(b"{}")
        answer.status = 200
        return answer

    monkeypatch.setattr(api.urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(api.dt, "datetime", Clock)
    monkeypatch.setattr(api.time, "sleep", lambda seconds: clock.__setitem__(0, clock[0] + seconds))
    transport = api.HttpTransport("https://api.invalid", "movie", {}, "", 1)
    assert api.fetch(transport, 1, retries=3, backoff=1) == (200, "{}")
    assert asked_at == [0, 7, 60]


def test_unreadable_times_to_wait_count_as_none():
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    assert [api.seconds_to_wait(x, now) for x in (None, "soon", "-3", "2.5")] == [0, 0, 0, 2.5]


def test_large_bodies_make_more_batches():
    rows = [("movie", page, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 200, 1, 5, "x" * (api.BATCH_CHARS // 2)) for page in range(1, 6)]
    batches = list(api.in_batches(iter(rows)))
    assert [b["page"].to_pylist() for b in batches] == [[1, 2], [3, 4], [5]]
    assert [row for b in batches for row in zip(*b.to_pydict().values(), strict=True)] == rows
