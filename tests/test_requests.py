"""Requests built from options, against the standard library's encoding."""

from __future__ import annotations

from urllib.parse import quote_plus

from plenaria.sources.http import prepared
from plenaria.sources.requests import FIELDS, build_requests

OPTIONS = f"key string, url string, method string, headers map<string,string>, params {FIELDS}, form {FIELDS}, json string"
# Every printable ASCII sign, and longer characters.
SIGNS = "".join(map(chr, range(32, 127))) + "çÂ\n漢🙂"


def test_requests_of_each_kind(spark):
    fields = [("nome", "Zé & Cia"), ("vazio", ""), ("nada", None), ("a b", SIGNS)]
    text = f"nome=Z%C3%A9+%26+Cia&vazio=&a+b={quote_plus(SIGNS, safe='~')}"
    rows = [
        ("plain", "http://x/", None, None, None, None, None),
        ("params", "http://x/", None, {"X-Own": "1"}, fields, None, None),
        ("more", "http://x/?p=1", "get", None, [("q", "2")], None, None),
        ("none", "http://x/", None, None, [("q", None)], None, None),
        ("form", "http://x/", None, {"accept": "*/*"}, None, fields, None),
        ("json", "http://x/", "put", {"Content-Type": "application/merge-patch+json"}, None, None, '{"a":null}'),
    ]
    got = {r["key"]: r for r in build_requests(spark.createDataFrame(rows, OPTIONS)).collect()}
    assert {k: (r["method"], r["url"]) for k, r in got.items()} == {
        "plain": ("GET", "http://x/"), "params": ("GET", f"http://x/?{text}"), "more": ("GET", "http://x/?p=1&q=2"),
        "none": ("GET", "http://x/"), "form": ("POST", "http://x/"), "json": ("PUT", "http://x/"),
    }
    accept, form = {"Accept": "application/json"}, {"Content-Type": "application/x-www-form-urlencoded"}
    assert got["plain"]["headers"] == accept and got["params"]["headers"] == accept | {"X-Own": "1"}
    assert got["form"]["headers"] == {"accept": "*/*"} | form
    assert got["json"]["headers"] == accept | {"Content-Type": "application/merge-patch+json"}
    assert {k: r["form_body"] for k, r in got.items() if r["form_body"] is not None} == {"form": text}
    assert {k: r["json_body"] for k, r in got.items() if r["json_body"] is not None} == {"json": '{"a":null}'}


def test_options_may_be_left_out(spark):
    row = build_requests(spark.createDataFrame([("http://x/",)], "url string"), {}).first()
    assert (row["method"], row["url"], row["headers"]) == ("GET", "http://x/", {})


def test_a_prepared_request_carries_method_headers_and_body():
    request = prepared("http://x/", "POST", {"Accept": "a/b"}, "é=1")
    assert (request.full_url, request.get_method(), request.data, request.get_header("Accept")) == ("http://x/", "POST", "é=1".encode(), "a/b")
    assert prepared("http://x/", "GET", {}, None).data is None
