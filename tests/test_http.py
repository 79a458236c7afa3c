"""The HTTP transport's error path and the response rules, without network."""

from __future__ import annotations

from plenaria.sources import http


def test_unsendable_requests_give_transport_errors(spark):
    # Malformed addresses, made up for the test, so no request leaves the machine.
    reqs = spark.createDataFrame([("a", "not a url"), ("b", "ftp-less://x")], "key string, url string")
    rows = {r["key"]: r for r in http.api_fetch(reqs, http.HttpTransport(timeout=1.0, partitions=2)).collect()}
    assert set(rows) == {"a", "b"}
    for r in rows.values():
        assert r["status"] is None and r["body"] is None
        assert r["error"].startswith("transport: ")


def test_finish_keeps_only_json_bodies_of_2xx(spark):
    raw = spark.createDataFrame(
        [
            ("ok", "u1", 200, '{"dados": []}', None),
            ("bad_json", "u2", 200, "<html>", None),
            ("not_found", "u3", 404, '{"erro": 1}', None),
            ("lost", "u4", None, None, None),
        ],
        "key string, url string, status int, body string, error string",
    )
    got = {r["key"]: (r["body"], r["error"]) for r in http.finish(raw).collect()}
    assert got == {
        "ok": ('{"dados": []}', None),
        "bad_json": (None, "invalid_json"),
        "not_found": (None, "http_status_404"),
        "lost": (None, "no_response"),
    }
