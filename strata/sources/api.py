"""Fetching result pages from an HTTP API, one request per row.

The caller supplies the transport: a function from a request URL to the
response body text, raising on failure.  Requests are spread over tasks and
fetched in Arrow batches inside ``mapInPandas``; each row records the body or
the error, so one failing page never fails the job.  Land the result (for
example with ``write_zone``) before using it twice, so pages are not fetched
again when the plan is recomputed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, body string, error string"


def url_transport(timeout: float = 30.0, headers: dict[str, str] | None = None) -> Callable[[str], str]:
    """A transport for ``fetch_pages`` built on the standard library's URL opener.

    It handles ``http(s)://`` and ``file://`` URLs and decodes bodies as UTF-8.
    API keys belong in ``headers``, supplied by the caller at run time.
    """
    def fetch(url: str) -> str:
        from urllib.request import Request, urlopen
        with urlopen(Request(url, headers=headers or {}), timeout=timeout) as response:
            return response.read().decode("utf-8")
    return fetch


def page_requests(df: DataFrame, base_url: str, path_col: str, page_col: str,
                  query: str = "") -> DataFrame:
    """Request URLs ``<base>/<path>?page=<n>&<query>`` built per row."""
    sep = "&" if query else ""
    return df.select(F.format_string(f"{base_url.rstrip('/')}/%s?page=%d{sep}{query}",
                                     F.col(path_col), F.col(page_col)).alias("url"))


def fetch_pages(requests: DataFrame, fetch: Callable[[str], str], partitions: int | None = None) -> DataFrame:
    """One ``(url, body, error)`` row per request row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies, errors = [], []
            for url in batch["url"]:
                try:
                    bodies.append(fetch(url))
                    errors.append(None)
                except Exception as exc:
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"url": batch["url"], "body": bodies, "error": errors})

    spread = requests.select("url")
    if partitions:
        spread = spread.repartition(partitions)
    return spread.mapInPandas(run, FETCH_SCHEMA)
