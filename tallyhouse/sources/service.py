"""HTTP client that executors use to read the paginated source API."""

from __future__ import annotations

import base64
import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from email.message import Message
from http.client import HTTPException
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTTP status and body. Both are None if no response was received.
Response = tuple[int | None, str | None]
Transport = Callable[[str, Mapping[str, str], float], Response]

_RESPONSE_COLUMNS = (
    "collection string, page_offset bigint, http_status int, body string"
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "collection": pa.string(),
        "page_offset": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_PAGES_PER_BATCH = 256


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> Response:
    """Send a single GET request. Headers may contain API keys, so they are not forwarded on redirects."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, decode_body(
                response.read(), response.headers.get("Content-Type", "")
            )
    except (OSError, HTTPException):
        return None, None


def decode_body(body: bytes, content_type: str) -> str:
    """Decode a response body using its declared charset, defaulting to UTF-8.

    An undecodable body is returned as a ``data:`` URL, which is lossless and never parses as a valid page.
    """
    message = Message()
    message["Content-Type"] = content_type
    try:
        text = body.decode(message.get_content_charset("utf-8"))
        # Round-trip through UTF-8 to reject lone surrogates, which some charsets allow but tables cannot store.
        return text.encode().decode()
    except (LookupError, ValueError):
        return f"data:{content_type};base64,{base64.b64encode(body).decode()}"


@dataclass(frozen=True)
class Service:
    """Source API client with retry and timeout settings. ``connections`` limits concurrent requests."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 30.0
    transport: Transport = http_get

    def get(self, collection: str, query_params: Mapping[str, object]) -> Response:
        """Fetch one page, retrying with exponential backoff on no response, throttling (429) or a server error (5xx)."""
        url = f"{self.base_url.rstrip('/')}/{collection}?{urlencode(query_params, quote_via=quote)}"
        status, body = self.transport(url, self.headers, self.timeout_seconds)
        for retry in range(self.attempts - 1):
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            status, body = self.transport(url, self.headers, self.timeout_seconds)
        return status, body

    def scan(
        self,
        spark: SparkSession,
        listings: Mapping[str, Mapping[str, str]],
        page_size: int,
    ) -> DataFrame:
        """Scan each collection in ``listings`` with its query parameters and return one row per response.

        The page count is unknown until an empty page is returned, so task ``i`` of ``n`` reads
        pages ``i``, ``i + n`` and so on until it reaches one without documents. Together the tasks
        cover the listing, with one extra request each. The DataFrame refetches on every
        action, so write it once.
        """

        def fetch_pages(task_id: int) -> Iterator[tuple]:
            for collection, query_params in listings.items():
                for offset in count(task_id * page_size, self.connections * page_size):
                    status, body = self.get(
                        collection, {"offset": offset, **query_params}
                    )
                    yield collection, offset, status, body
                    if status != 200 or not _has_documents(body):
                        break

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pages = (
                page
                for batch in batches
                for task_id in batch["id"].to_pylist()
                for page in fetch_pages(task_id)
            )
            while chunk := list(islice(pages, _PAGES_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=_RESPONSE_SCHEMA)

        return spark.range(
            0, self.connections, numPartitions=self.connections
        ).mapInArrow(fetch_partition, _RESPONSE_COLUMNS)


def _has_documents(body: str | None) -> bool:
    try:
        page = json.loads(body or "")
    except ValueError:
        return False
    return isinstance(page, list) and bool(page)
