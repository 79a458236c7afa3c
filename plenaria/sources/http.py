"""Turn a table of HTTP requests into a table of responses.

A request row has ``key`` and ``url``, and optionally the method, headers,
query parameters, form data or JSON body that :mod:`plenaria.sources.requests`
describes.  A response row has ``key``, ``url``, ``status``, ``body``
and ``error``; ``error`` is null exactly when ``body`` holds a JSON document
from a 2xx response.  One failing request never stops the others.

The transport is injectable:

* :class:`HttpTransport` sends the requests from executors, one connection
  pool per partition, with a per-request timeout and no retry.  Partition the
  requests to cap the load on the API.  Each action or task retry repeats the
  requests, so land the responses (a table write) before using them.
* :class:`ReplayTransport` answers from a table of earlier responses with a
  join, which makes reruns deterministic and needs no network.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.scalars import is_json_object, is_success
from plenaria.operators.latest import latest_by_key
from plenaria.sources.requests import ACCEPT_JSON, build_requests

RESPONSE_SCHEMA = "key string, url string, status int, body string, error string"


def parses_as_json(body):
    """Whether the text is one JSON value; repeated keys are allowed."""
    return is_json_object(F.concat(F.lit('{"value":'), body, F.lit("}")))


def finish(responses: DataFrame) -> DataFrame:
    """Keep the body only for 2xx responses that parse as JSON; otherwise say why."""
    ok = is_success("status") & F.coalesce(parses_as_json(F.col("body")), F.lit(False))
    error = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("status").isNull(), F.lit("no_response"))
        .when(~is_success("status"), F.concat(F.lit("http_status_"), F.col("status").cast("string")))
        .otherwise(F.lit("invalid_json"))
    )
    return responses.select(
        "key", "url", "status", F.when(ok, F.col("body")).alias("body"), error.alias("error")
    )


def prepared(url: str, method: str, headers: dict[str, str], body: str | None) -> urllib.request.Request:
    return urllib.request.Request(url, None if body is None else body.encode(), dict(headers), method=method)


@dataclass
class HttpTransport:
    """Send requests with the standard library from executor tasks."""

    timeout: float = 10.0
    headers: dict[str, str] = field(default_factory=lambda: dict(ACCEPT_JSON))
    partitions: int | None = None

    def fetch(self, requests: DataFrame) -> DataFrame:
        timeout = self.timeout

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = []
                for row in batch.itertuples(index=False):
                    try:
                        request = prepared(row.sent_to, row.method, row.headers, row.content)
                        with urllib.request.urlopen(request, timeout=timeout) as resp:
                            text = resp.read().decode("utf-8", errors="replace")
                            out.append((row.key, row.url, resp.status, text, None))
                    except urllib.error.HTTPError as exc:
                        # The status counts; the error's own body may be unreadable.
                        out.append((row.key, row.url, exc.code, None, None))
                    except Exception as exc:  # transport failure: record it and go on
                        out.append((row.key, row.url, None, None, f"transport: {type(exc).__name__}"))
                yield pd.DataFrame(out, columns=["key", "url", "status", "body", "error"])

        # Responses carry the address as asked for, without its parameters.
        built = build_requests(requests.withColumn("asked", F.col("url")), self.headers)
        reqs = built.select(
            F.col("key").cast("string"), F.col("asked").alias("url"), F.col("url").alias("sent_to"), "method", "headers",
            F.coalesce("json_body", "form_body").alias("content"),
        )
        if self.partitions:
            reqs = reqs.repartition(self.partitions)
        return reqs.mapInPandas(send, RESPONSE_SCHEMA)


@dataclass
class ReplayTransport:
    """Answer each request with the newest recorded response for its url.

    ``responses`` has ``url``, ``status``, ``body`` and the ordering columns
    (newest first by ``order``)."""

    responses: DataFrame
    order: tuple[str, ...] = ("fetched_at",)

    def fetch(self, requests: DataFrame) -> DataFrame:
        latest = latest_by_key(
            self.responses.select("url", "status", "body", *self.order), ["url"], list(self.order),
            ["status", "body", *self.order],
        )
        return requests.select(F.col("key").cast("string"), "url").join(latest, "url", "left").select(
            "key", "url", F.col("status").cast("int"), "body", F.lit(None).cast("string").alias("error")
        )


def api_fetch(requests: DataFrame, transport) -> DataFrame:
    """One response row per request: key, url, status, body, error."""
    return finish(transport.fetch(requests))


def fetch_by_key(ids: DataFrame, base_url: str, transport, id_col: str = "id") -> DataFrame:
    """Fetch ``base_url + id`` for every id, without collecting the ids."""
    requests = ids.select(
        F.col(id_col).cast("string").alias("key"),
        F.concat(F.lit(base_url), F.col(id_col).cast("string")).alias("url"),
    )
    return api_fetch(requests, transport)
