"""Tests for fetching from the source API with network calls stubbed. The host and API key are fake."""

import base64
import io
import json
from datetime import datetime
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from tallyhouse.plans.fetch import poll_source
from tallyhouse.plans.refresh import stage
from tallyhouse.plans.staging import stage_new_history
from tallyhouse.sources import service
from tallyhouse.tables import (
    API_PAGES,
    DETAIL,
    RAW,
    STAGING,
    STG_COURIERS,
    STG_DELIVERIES,
    STG_RESTAURANTS,
)
from tests.support.compare import collect_tuples
from tests.support.rows import POLLED_AT, make_delivery, make_pages_df

URL = "https://source.invalid/v1"
HEADERS = {"X-Api-Key": "made-up"}


def make_fake_service(collections, failing_pages=()):
    """Return a fake service that paginates documents and responds with 403 for the given (collection, offset) pairs."""

    def fake_transport(url, headers, timeout):
        url_parts = urlsplit(url)
        collection = url_parts.path.removeprefix("/v1/")
        query = dict(parse_qsl(url_parts.query))
        offset = int(query["offset"])
        if headers != HEADERS or (collection, offset) in failing_pages:
            return 403, "Forbidden"
        documents = collections[collection]
        if collection == "deliveries":
            documents = [
                document
                for document in documents
                if query["from"] <= document["order_ts"] <= query["to"]
            ]
        return 200, json.dumps(documents[offset : offset + 50], indent=1)

    return service.Service(URL, HEADERS, connections=3, transport=fake_transport)


def test_polling_stores_every_response_and_resumes_from_cursor(warehouse):
    dimension_docs = [{"_id": f"m{n}"} for n in range(170)]
    deliveries = [make_delivery(f"o{n}", 1 + n // 20) for n in range(400)]
    source = make_fake_service(
        {
            "couriers": dimension_docs,
            "restaurants": dimension_docs,
            "deliveries": deliveries,
        },
        [("restaurants", 50)],
    )

    def poll_and_stage(day):
        poll_id = poll_source(
            source, warehouse.open(RAW), warehouse.open(STAGING), datetime(2024, 9, day)
        )
        stage_new_history(*map(warehouse.open, (RAW, STAGING, DETAIL)))
        pages_df = warehouse.read(API_PAGES).filter(f"poll_id = {poll_id}")
        return collect_tuples(
            pages_df, "collection", "page_offset", "http_status", "body"
        )

    pages = poll_and_stage(19)
    assert ("couriers", 150, 200, json.dumps(dimension_docs[150:], indent=1)) in pages
    assert ("restaurants", 50, 403, "Forbidden") in pages
    assert [
        warehouse.read(table).count()
        for table in (STG_COURIERS, STG_RESTAURANTS, STG_DELIVERIES)
    ] == [170, 0, 360]
    assert (
        sum(
            len(json.loads(body))
            for collection, _, _, body in poll_and_stage(30)
            if collection == "deliveries"
        )
        == 60
    )
    assert warehouse.read(STG_DELIVERIES).count() == 400


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([None, 429, 200], 200), ([500, 502, 503, 200], 503), ([404, 200], 404)],
)
def test_only_transient_failures_are_retried(statuses, final):
    status_iter = iter(statuses)
    source = service.Service(
        URL, backoff_seconds=0, transport=lambda *_: (next(status_iter), "")
    )
    assert source.get("couriers", {"offset": 0}) == (final, "")


def test_api_key_is_not_leaked_in_repr_or_redirects(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return addinfourl(io.BytesIO('["é"]'.encode()), {}, URL, 200)

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    assert service.http_get(URL, HEADERS, 1) == (200, '["é"]')
    assert (requests[0].headers, list(requests[0].unredirected_hdrs.values())) == (
        {},
        ["made-up"],
    )
    assert "made-up" not in repr(service.Service(URL, HEADERS))


@pytest.mark.parametrize(
    ("error", "response"),
    [
        (HTTPError(URL, 503, "", {}, io.BytesIO(b"busy")), (503, "busy")),
        (URLError("no route"), (None, None)),
    ],
)
def test_http_get_returns_errors_as_responses(monkeypatch, error, response):
    def fake_urlopen(request, timeout):
        raise error

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    assert service.http_get(URL, {}, 1) == response


@pytest.mark.parametrize(
    ("content_type", "names"),
    [("text/json; charset=windows-1251", ["Вера"]), ("text/json", [])],
)
def test_non_utf8_body_is_staged_only_when_charset_is_declared(
    spark, warehouse, monkeypatch, content_type, names
):
    raw_body = '[{"_id": "c1", "name": "Вера"}]'.encode("cp1251")
    response = addinfourl(
        io.BytesIO(raw_body), {"Content-Type": content_type}, URL, 200
    )
    monkeypatch.setattr(service, "urlopen", lambda request, timeout: response)
    status, body = service.http_get(URL, {}, 1)
    stage(
        warehouse,
        make_pages_df(
            spark,
            [
                (1, "couriers", 0, POLLED_AT, status, body),
                (1, "couriers", 50, POLLED_AT, 200, "[]"),
            ],
        ),
    )
    assert [
        json.loads(row.object_value)["name"]
        for row in warehouse.read(STG_COURIERS).collect()
    ] == names
    assert (
        names
        or base64.b64decode(body.removeprefix("data:text/json;base64,")) == raw_body
    )
