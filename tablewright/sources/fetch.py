"""Fetch a DataFrame of URLs on the executors, producing the schema that the API and HTML readers expect."""

import datetime as dt
import json
import urllib.request
from collections.abc import Collection, Iterator, Mapping
from http.client import HTTPException
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tablewright.frames import as_schema
from tablewright.scratch import stage

# The status_code recorded when a request gets no response.
UNREACHABLE_STATUS = 0

_FETCH_RESULT_SCHEMA = "url string, content_type string, status_code int, body string, fetched_at timestamp"
_RESPONSES_PER_BATCH = 20


def fetch_responses(
    urls_df: DataFrame,
    headers: Mapping[str, str] | None = None,
    next_key: str | None = None,
    schemes: Collection[str] = ("http", "https"),
    timeout_seconds: float = 30.0,
) -> DataFrame:
    """Fetch each ``url`` and stage the responses, including failures, so that requests are not repeated.

    If ``next_key`` is set, follow that pagination link in each JSON body until it is missing, repeats, or points
    to a host other than the one the headers were meant for. Each task sends one request at a time. URLs whose
    scheme is not in ``schemes`` are marked unreachable without being opened, so that the input cannot expose
    the executors' local files.
    """
    arrow_schema = to_arrow_schema(as_schema(_FETCH_RESULT_SCHEMA))

    def fetch_pages(url: str | None) -> Iterator[dict]:
        visited = set()
        while url and url not in visited:
            visited.add(url)
            response = _fetch_url(url, headers or {}, schemes, timeout_seconds)
            yield response
            url = next_key and _get_next_url(response, next_key)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_urls = (url for batch in batches for url in batch["url"].to_pylist())
        responses = (response for url in start_urls for response in fetch_pages(url))
        while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    responses_df = urls_df.select("url").mapInArrow(
        fetch_partition, _FETCH_RESULT_SCHEMA
    )
    return stage(
        responses_df.select(xxhash64("url", "fetched_at").alias("response_id"), "*"),
        "responses",
    ).frame


def as_text_files(responses_df: DataFrame) -> DataFrame:
    """Convert successful responses to file rows for the CSV and JSON readers, taking file names from the URLs."""
    file_name = regexp_extract("url", r"([^/?#]*)(?:[?#].*)?\z", 1)
    files_df = responses_df.where(col("status_code") == 200).select(
        "response_id", file_name, "body", "fetched_at"
    )
    return files_df.toDF("file_id", "file_name", "content", "landed_at")


def _fetch_url(
    url: str,
    headers: Mapping[str, str],
    schemes: Collection[str],
    timeout_seconds: float,
) -> dict:
    metadata = {"url": url, "fetched_at": dt.datetime.now(dt.UTC)}
    try:
        request = urllib.request.Request(url)
        if request.type not in schemes:
            raise ValueError(f"The scheme of {url} is not allowed")
        for name, value in headers.items():
            request.add_unredirected_header(name, value)
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            body = response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )
            content_type = response.headers.get_content_type()
            return {
                **metadata,
                "content_type": content_type,
                "status_code": response.status or 200,
                "body": body,
            }
    except HTTPError as error:
        return {
            **metadata,
            "content_type": error.headers.get_content_type(),
            "status_code": error.code,
        }
    except (OSError, HTTPException, ValueError, LookupError):
        return {**metadata, "status_code": UNREACHABLE_STATUS}


def _get_next_url(response: dict, next_key: str) -> str | None:
    try:
        link = json.loads(response["body"])[next_key]
        next_url = urljoin(response["url"], link) if isinstance(link, str) else ""
        return (
            next_url
            if urlsplit(next_url)[:2] == urlsplit(response["url"])[:2]
            else None
        )
    except (ValueError, LookupError, TypeError):
        return None
