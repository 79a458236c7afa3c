"""Member ingest, its contract report and the staged CSV load, checked
against a plain-Python flatten, clean, convert and check of the same rows."""

from __future__ import annotations

import csv
import io
from collections import Counter

import pytest

from plenaria import jobs
from plenaria.sources.landing import MEMBER_PATHS
from tests import brute
from tests.test_history_graph_streams import _clean_python, _text

SCALES = ["sf0001", "odd_dir"]

# Columns whose text is kept as written.
UNCLEANED = {
    "uri", "urlwebsite", "datanascimento", "datafalecimento", "ultimostatus_uri",
    "ultimostatus_uripartido", "ultimostatus_urlfoto", "ultimostatus_email", "ultimostatus_data",
    "ultimostatus_gabinete_telefone", "ultimostatus_gabinete_email",
}
WHOLE = ("id", "cpf", "ultimostatus_id", "ultimostatus_idlegislatura")
REQUIRED = (
    "id", "cpf", "uri", "nomecivil", "ultimostatus_id", "ultimostatus_uri", "ultimostatus_nome",
    "ultimostatus_idlegislatura", "ultimostatus_urlfoto", "ultimostatus_nomeeleitoral",
    "ultimostatus_gabinete_email", "ultimostatus_situacao", "ultimostatus_condicaoeleitoral",
)
NAMES = [p.lower().replace(".", "_") for p in MEMBER_PATHS]


@pytest.fixture(params=SCALES)
def tables(request):
    return request.getfixturevalue(request.param)


def _lookup(d, path):
    for part in path.split("."):
        if not isinstance(d, dict):
            return None
        d = d.get(part)
    return d


def _strip_clean(v):
    c = _clean_python(v)
    return c.strip() if c is not None else None


def _check(values: dict) -> tuple[dict, list[tuple[str, str]]]:
    """Convert whole-number columns and list the failed checks."""
    out = dict(values)
    failed = []
    for name in NAMES:
        v = values[name]
        type_bad = False
        if name in WHOLE:
            conv = brute.whole_number(v)
            type_bad = v is not None and conv is None
            if type_bad:
                failed.append((name, "type"))
            out[name] = conv
        if name in REQUIRED and out[name] is None and not type_bad:
            failed.append((name, "not_null"))
    return out, failed


def _member_document(dados):
    values = {}
    for path, name in zip(MEMBER_PATHS, NAMES):
        v = _lookup(dados, path)
        if name == "redesocial":
            values[name] = [_text(e) for e in v] if isinstance(v, list) else None
        elif name in UNCLEANED:
            values[name] = _text(v)
        else:
            values[name] = _strip_clean(_text(v))
    return _check(values)


def _ingest(tables_dir):
    rows, report = [], set()
    for key, r in brute.member_landing_latest(brute.rows(tables_dir, "member_responses")).items():
        dados = brute.landed_object(r["status"], r["body"]).get("dados")
        if not isinstance(dados, dict):
            report.add((key, "dados", "no_data"))
            continue
        values, failed = _member_document(dados)
        report.update((key, c, k) for c, k in failed)
        if not failed:
            rows.append(tuple(_hashable(values[n]) for n in NAMES) + (r["file_name"],))
    return Counter(rows), report


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def test_member_ingest_matches_python(spark, tables):
    want, _ = _ingest(tables)
    df = jobs.member_ingest(spark, tables)
    assert df.columns == NAMES + ["arquivo_origem", "data_carga"]
    got = Counter(tuple(_hashable(v) for v in r[:-1]) for r in df.collect())
    assert got == want


def test_member_contract_report_matches_python(spark, tables):
    _, want = _ingest(tables)
    df = jobs.member_contract_report(spark, tables)
    assert df.columns == ["member_key", "column_name", "check_name"]
    assert {tuple(r) for r in df.collect()} == want


def _changes(responses):
    """Fields that differ between consecutive accepted documents of a member."""
    per_member = {}
    for r in responses:
        key, body = brute.leading_digits(r["file_name"]), brute.landed_object(r["status"], r["body"])
        if key is not None and body and isinstance(body.get("dados"), dict):
            values, failed = _member_document(body["dados"])
            if not failed:
                links = values["redesocial"]
                values["redesocial"] = None if links is None else ", ".join(v for v in links if v is not None)
                per_member.setdefault(key, []).append((r["fetched_at"], r["response_id"], values))
    for key, documents in per_member.items():
        documents.sort(key=lambda d: d[:2])
        for (_, _, old), (at, response, new) in zip(documents, documents[1:]):
            for name in NAMES:
                if old[name] != new[name]:
                    before, after = (None if v is None else str(v) for v in (old[name], new[name]))
                    yield key, response, at, name, before, after


def test_member_change_log_matches_python(spark, tables):
    df = jobs.member_change_log(spark, tables)
    assert df.columns == ["member_key", "response_id", "fetched_at", "column_name", "old_value", "new_value"]
    assert Counter(tuple(r) for r in df.collect()) == Counter(_changes(brute.rows(tables, "member_responses")))


def _staged(tables_dir):
    rows = Counter()
    for f in brute.rows(tables_dir, "staged_files"):
        records = list(csv.reader(io.StringIO(f["content"], newline=""), delimiter=";"))
        if not records:
            continue
        header = [h.lower().replace(".", "_") for h in records[0]]
        lines, ok = [], brute.leading_digits(f["file_name"]) is not None
        for rec in records[1:]:
            bound = {}
            for j, h in enumerate(header):
                v = rec[j] if j < len(rec) else None
                bound.setdefault(h, v if v != "" else None)
            values = {}
            for name in NAMES:
                v = bound.get(name)
                values[name] = v if name in UNCLEANED or name == "redesocial" else _strip_clean(v)
            values, failed = _check(values)
            ok = ok and not failed
            lines.append(tuple(values[n] for n in NAMES) + (f["file_name"],))
        if ok:
            rows.update(lines)
    return rows


def test_member_staged_load_matches_python(spark, tables):
    df = jobs.member_staged_load(spark, tables)
    assert df.columns == NAMES + ["arquivo_origem", "data_carga"]
    got = Counter(tuple(r[:-1]) for r in df.collect())
    assert got == _staged(tables)


def test_staged_layout_check_matches_python(spark, tables):
    want = {}
    for f in brute.rows(tables, "staged_files"):
        records = list(csv.reader(io.StringIO(f["content"], newline=""), delimiter=";"))
        header = records[0] if records else []
        want[f["file_id"]] = (
            header == list(MEMBER_PATHS),
            [p for p in MEMBER_PATHS if p not in header],
            [h for h in header if h not in MEMBER_PATHS],
            max(len(records) - 1, 0),
        )
    got = {r["file_id"]: (r["matches"], list(r["missing"]), list(r["extra"]), r["data_lines"])
           for r in jobs.staged_layout_check(spark, tables).collect()}
    assert got == want
