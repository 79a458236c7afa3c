"""Landing scans and alignment ingest against plain-Python parsing of the same bodies."""

from __future__ import annotations

from collections import Counter

import pytest

from plenaria import jobs
from tests import brute

SCALES = ["sf0001", "odd_dir"]


@pytest.fixture(params=SCALES)
def tables(request):
    return request.getfixturevalue(request.param)


def _bag(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def test_alignment_ingest_matches_python_grid(spark, tables):
    expected, _ = brute.alignment_grid(brute.rows(tables, "alignment_docs"))
    got = jobs.alignment_ingest(spark, tables).collect()
    assert _bag(got) == _bag(expected)


def test_alignment_batch_gate_matches_python(spark, tables):
    _, verdicts = brute.alignment_grid(brute.rows(tables, "alignment_docs"))
    got = {r["doc_id"]: (r["usable"], r["grid_rows"], r["bad_rows"], r["accepted"])
           for r in jobs.alignment_batch_gate(spark, tables).collect()}
    assert got == verdicts


def test_alignment_ingest_stream_equals_batch(spark, sf0001):
    batch = jobs.alignment_ingest(spark, sf0001).collect()
    stream = jobs.alignment_ingest_stream(spark, sf0001).collect()
    assert _bag(stream) == _bag(batch)


def test_alignment_append_keeps_every_row(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/alignment_raw.parquet")
    new = jobs.alignment_ingest(spark, sf0001)
    out = jobs.alignment_append_load(spark, sf0001)
    assert out.columns == raw.columns
    assert _bag(out.collect()) == _bag(raw.collect()) + _bag(new.select(*raw.columns).collect())


def test_alignment_records_match_python(spark, tables):
    expected = {}
    for d in brute.rows(tables, "alignment_docs"):
        body = brute.landed_object(d["status"], d["body"])
        recs = body.get("parlamentares") if body else None
        if not isinstance(recs, dict):
            continue
        for key, r in recs.items():
            tri = r.get("trimestral")
            tri = None if tri is None else {
                k: (brute.whole_number(v.get("afavor")), brute.whole_number(v.get("n")), brute.as_double(v.get("total")))
                for k, v in tri.items()
            }
            expected[(d["doc_id"], key)] = (
                brute.whole_number(r.get("id")), brute.whole_number(r.get("afavor")),
                brute.whole_number(r.get("n")), brute.as_double(r.get("total")), tri,
            )
    got = {}
    for r in jobs.alignment_records(spark, tables).collect():
        tri = None if r["trimestral"] is None else {k: tuple(v) for k, v in r["trimestral"].items()}
        got[(r["doc_id"], r["record_key"])] = (r["id"], r["afavor"], r["n"], r["total"], tri)
    assert got == expected


def test_roster_entries_match_python(spark, tables):
    expected = {(e["page_id"], e["position"]): e for e in brute.roster_listings(brute.rows(tables, "roster_pages"))}
    got = {(r["page_id"], r["position"]): r.asDict() for r in jobs.roster_entries(spark, tables).collect()}
    assert got.keys() == expected.keys()
    for k, row in got.items():
        want = dict(expected[k])
        want.pop("fetched_at")
        assert row == want, k


def test_roster_ingest_latest_listing_per_id(spark, tables):
    pages = brute.rows(tables, "roster_pages")
    best, seen = {}, {}
    for e in brute.roster_listings(pages):
        if e["id"] is None:
            continue
        order = (e["fetched_at"], e["page_id"])
        if e["id"] not in best or order > best[e["id"]][0]:
            best[e["id"]] = (order, e)
        lo, hi = seen.get(e["id"], (e["fetched_at"], e["fetched_at"]))
        seen[e["id"]] = (min(lo, e["fetched_at"]), max(hi, e["fetched_at"]))
    got = {r["id"]: r for r in jobs.roster_ingest(spark, tables).collect()}
    assert got.keys() == best.keys()
    for i, r in got.items():
        e = best[i][1]
        assert (r["nome"], r["sigla_partido"], r["sigla_uf"], r["email"], r["id_legislatura"]) == (
            e["nome"], e["sigla_partido"], e["sigla_uf"], e["email"], e["id_legislatura"]), i
        assert (r["first_seen"], r["last_seen"]) == seen[i]


def test_member_fetch_backlog_matches_python(spark, tables):
    roster = {e["id"] for e in brute.roster_listings(brute.rows(tables, "roster_pages")) if e["id"] is not None}
    landed = brute.member_landing_latest(brute.rows(tables, "member_responses")).keys()
    got = {r["id"] for r in jobs.member_fetch_backlog(spark, tables).collect()}
    assert got == roster - landed


def test_api_fetch_by_key_replays_latest_response(spark, tables):
    base = jobs.MEMBER_API_BASE
    responses = brute.rows(tables, "member_responses")
    by_url = {}
    for r in responses:
        cur = by_url.get(r["url"])
        if cur is None or (r["fetched_at"], r["response_id"]) > (cur["fetched_at"], cur["response_id"]):
            by_url[r["url"]] = r
    ids = {e["id"] for e in brute.roster_listings(brute.rows(tables, "roster_pages")) if e["id"] is not None}
    got = {r["id"]: r for r in jobs.api_fetch_by_key(spark, tables).collect()}
    assert got.keys() == ids
    for i, r in got.items():
        url = f"{base}{i}"
        assert r["url"] == url
        hit = by_url.get(url)
        assert r["status"] == (hit["status"] if hit else None)
        ok = hit is not None and brute.success(hit["status"]) and brute.parse(hit["body"]) is not None
        assert r["body"] == (hit["body"] if ok else None)
        assert (r["error"] is None) == (r["body"] is not None)
