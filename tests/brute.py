"""Plain-Python versions of the landing scans, used to check the Spark jobs.

They read the input tables with pyarrow and parse every body with the
standard ``json`` module, row by row, which is fine for the small test
tables and independent of the Spark plans.
"""

from __future__ import annotations

import json
import os
import re
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq

DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
INTEGER_TEXT_RE = re.compile(r"^[+-]?[0-9]+$")


def rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def parse(body):
    try:
        return json.loads(body)
    except (TypeError, ValueError):
        return None


def success(status) -> bool:
    return status is not None and 200 <= status <= 299


def landed_object(status, body):
    """The parsed body when the response is 2xx and a JSON object, else None."""
    if not success(status):
        return None
    doc = parse(body)
    return doc if isinstance(doc, dict) else None


def whole_number(v):
    """A JSON value as an int when it denotes a whole number, else None."""
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite() or d != d.to_integral_value():
        return None
    return int(d)


def as_double(v):
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    try:
        return float(str(v).strip())
    except ValueError:
        return None


def integer_text(v):
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list, float)):
        return None
    s = str(v).strip()
    return int(s) if INTEGER_TEXT_RE.match(s) else None


def leading_digits(name):
    m = re.match(r"[0-9]+", name or "")
    return int(m.group(0)) if m else None


def alignment_grid(docs: list[dict]) -> tuple[list[tuple], dict[int, tuple]]:
    """Dense grid rows of accepted documents, and per document its verdict
    (usable, grid_rows, bad_rows, accepted)."""
    out, verdicts = [], {}
    for d in docs:
        body = landed_object(d["status"], d["body"])
        recs = body.get("parlamentares") if body is not None else None
        if not isinstance(recs, dict):
            verdicts[d["doc_id"]] = (False, 0, 0, False)
            continue
        dates = set()
        for r in recs.values():
            tri = r.get("trimestral") if isinstance(r, dict) else None
            for k in (tri or {}):
                m = DATE_RE.search(k)
                if m:
                    dates.add(m.group(0))
        dates = sorted(dates)
        grid, bad = [], 0
        for r in recs.values():
            rid = whole_number(r.get("id"))
            if rid is None:
                continue
            afavor, n, total = whole_number(r.get("afavor")), whole_number(r.get("n")), as_double(r.get("total"))
            tri = r.get("trimestral") or {}
            for date in dates:
                entry = tri.get(date)
                if entry is None:
                    for k, v in tri.items():
                        m = DATE_RE.search(k)
                        if m and m.group(0) == date:
                            entry = v
                            break
                perc = as_double(entry.get("total")) if isinstance(entry, dict) else None
                grid.append((rid, afavor, n, total, date, perc, str(d["doc_id"]), d["fetched_at"]))
                if afavor is None or n is None or total is None:
                    bad += 1
        accepted = bad == 0
        verdicts[d["doc_id"]] = (True, len(grid), bad, accepted)
        if accepted:
            out.extend(grid)
    return out, verdicts


def roster_listings(pages: list[dict]) -> list[dict]:
    out = []
    for p in pages:
        body = landed_object(p["status"], p["body"])
        dados = body.get("dados") if body is not None else None
        if not isinstance(dados, list):
            continue
        for pos, e in enumerate(dados):
            e = e if isinstance(e, dict) else {}
            out.append({
                "page_id": p["page_id"], "position": pos, "id": integer_text(e.get("id")),
                "nome": e.get("nome"), "sigla_partido": e.get("siglaPartido"),
                "sigla_uf": e.get("siglaUf"), "email": e.get("email"),
                "id_legislatura": whole_number(e.get("idLegislatura")), "fetched_at": p["fetched_at"],
            })
    return out


def member_landing_latest(responses: list[dict]) -> dict[int, dict]:
    """Per member key, the landed response with the greatest (fetched_at, response_id)."""
    best: dict[int, dict] = {}
    for r in responses:
        key = leading_digits(r["file_name"])
        if key is None or landed_object(r["status"], r["body"]) is None:
            continue
        cur = best.get(key)
        if cur is None or (r["fetched_at"], r["response_id"]) > (cur["fetched_at"], cur["response_id"]):
            best[key] = r
    return best
