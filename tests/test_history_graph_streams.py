"""Member history, crosswalk components, staged CSV fields, streams and
approximate statistics, each checked against a plain-Python computation over
the same input rows."""

from __future__ import annotations

import csv
import io
import json
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from plenaria import jobs
from plenaria.functions.text import normalize_name_python
from tests import brute

SCALES = ["sf0001", "odd_dir"]


@pytest.fixture(params=SCALES)
def tables(request):
    return request.getfixturevalue(request.param)


def _text(v):
    """A JSON value read into a text column: strings as they are, other
    values as their JSON text."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _member_docs(tables_dir):
    """Landed member documents whose dados is an object: (response_id, fetched_at, dados)."""
    out = []
    for r in brute.rows(tables_dir, "member_responses"):
        doc = brute.landed_object(r["status"], r["body"])
        if doc is None or not isinstance(doc.get("dados"), dict):
            continue
        out.append((r["response_id"], r["fetched_at"], doc["dados"]))
    return out


def _history(tables_dir):
    per_id = defaultdict(list)
    for rid, fetched, d in _member_docs(tables_dir):
        mid = brute.whole_number(d.get("id"))
        if mid is None:
            continue
        status = d.get("ultimoStatus") if isinstance(d.get("ultimoStatus"), dict) else {}
        per_id[mid].append((fetched, rid, _text(status.get("siglaPartido")), _text(status.get("situacao"))))
    runs = []
    for mid, docs in per_id.items():
        docs.sort(key=lambda t: (t[0], t[1]))
        cur = []
        for fetched, _, party, status in docs:
            if cur and (cur[-1]["sigla_partido"], cur[-1]["situacao"]) == (party, status):
                cur[-1]["documents"] += 1
            else:
                cur.append({"id": mid, "valid_from": fetched, "sigla_partido": party,
                            "situacao": status, "documents": 1})
        for i, run in enumerate(cur):
            run["valid_to"] = cur[i + 1]["valid_from"] if i + 1 < len(cur) else None
        runs.extend(cur)
    return runs


def test_member_party_history_matches_python(spark, tables):
    want = Counter(
        (r["id"], r["valid_from"], r["valid_to"], r["sigla_partido"], r["situacao"], r["documents"])
        for r in _history(tables)
    )
    df = jobs.member_party_history(spark, tables)
    assert df.columns == ["id", "valid_from", "valid_to", "sigla_partido", "situacao", "documents"]
    got = Counter(tuple(r) for r in df.collect())
    assert got == want


def test_party_switchers_matches_python(spark, tables):
    by_id = defaultdict(list)
    for r in _history(tables):
        by_id[r["id"]].append(r)
    want = {}
    for mid, runs in by_id.items():
        runs.sort(key=lambda r: r["valid_from"])
        parties = sorted({r["sigla_partido"] for r in runs if r["sigla_partido"] is not None})
        if len(parties) >= 2:
            named = [r["sigla_partido"] for r in runs if r["sigla_partido"] is not None]
            want[mid] = (parties, named[0], named[-1], len(runs))
    got = {r["id"]: (list(r["parties"]), r["first_party"], r["last_party"], r["runs"])
           for r in jobs.party_switchers(spark, tables).collect()}
    assert got == want


def test_crosswalk_components_match_union_find(spark, tables):
    edges = {
        (r["id_deputado_radar"], r["id_deputado_congresso"])
        for r in jobs.member_crosswalk(spark, tables).collect()
        if r["id_deputado_radar"] is not None and r["id_deputado_congresso"] is not None
    }
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r, c in edges:
        a, b = find(("radar", r)), find(("congresso", c))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for node in list(parent):
        groups[find(node)].append(node)
    want = {}
    for nodes in groups.values():
        comp = min(n[1] for n in nodes if n[0] == "congresso")
        for kind, nid in nodes:
            want[(kind, nid)] = (comp, len(nodes))
    got = {(r["node_kind"], r["node_id"]): (r["component_id"], r["component_size"])
           for r in jobs.crosswalk_components(spark, tables).collect()}
    assert got == want


def _csv_rows(tables_dir):
    out = Counter()
    for f in brute.rows(tables_dir, "staged_files"):
        records = list(csv.reader(io.StringIO(f["content"], newline=""), delimiter=";"))
        if not records:
            continue
        header = records[0]
        for i, rec in enumerate(records[1:], start=1):
            for j, name in enumerate(header):
                value = rec[j] if j < len(rec) else None
                out[(f["file_id"], i, name, value if value != "" else None)] += 1
    return out


def test_staged_csv_fields_match_csv_module(spark, tables):
    df = jobs.staged_csv_fields(spark, tables)
    assert df.columns == ["file_id", "line_no", "field", "value"]
    assert Counter(tuple(r) for r in df.collect()) == _csv_rows(tables)


def test_member_landing_stream_equals_batch(spark, sf0001):
    batch = sorted(tuple(r) for r in jobs.member_landing_latest(spark, sf0001).collect())
    stream = sorted(tuple(r) for r in jobs.member_landing_stream(spark, sf0001).collect())
    assert stream == batch


def test_alignment_docs_stream_dedup_matches_python(spark, sf0001):
    groups = defaultdict(list)
    for r in brute.rows(sf0001, "alignment_docs"):
        groups[(r["url"], r["body"])].append(r)
    want = set()
    for (url, _), rows in groups.items():
        first = min(rows, key=lambda r: (r["fetched_at"], r["doc_id"]))
        want.add((first["doc_id"], url, first["fetched_at"], len(rows)))
    df = jobs.alignment_docs_stream_dedup(spark, sf0001)
    assert df.columns == ["doc_id", "url", "fetched_at", "copies"]
    assert {tuple(r) for r in df.collect()} == want


def _fact_values(spark, tables):
    per_q = defaultdict(list)
    for r in jobs.alignment_quarterly_fact(spark, tables).collect():
        per_q[r["trimestre"]].append(r)
    return per_q


def test_quantiles_within_rank_error(spark, tables):
    per_q = _fact_values(spark, tables)
    got = {r["trimestre"]: r for r in jobs.alignment_quantiles_approx(spark, tables).collect()}
    assert set(got) == set(per_q)
    for q, rows in per_q.items():
        values = [r["perc_governismo_trimestre"] for r in rows]
        n = len(values)
        assert got[q]["rows"] == n
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = got[q][name]
            assert v in values
            assert sum(x < v for x in values) <= (p + 0.01) * n
            assert sum(x <= v for x in values) >= (p - 0.01) * n


def test_distinct_members_within_five_percent(spark, tables):
    per_q = _fact_values(spark, tables)
    got = {r["trimestre"]: r for r in jobs.distinct_members_approx(spark, tables).collect()}
    assert set(got) == set(per_q)
    for q, rows in per_q.items():
        exact = len({r["id"] for r in rows})
        assert got[q]["rows"] == len(rows)
        assert abs(got[q]["members_approx"] - exact) <= 0.05 * exact


def _clean_python(s):
    """Fold Latin accents, strip, upper-case, delete punctuation."""
    if s is None:
        return None
    s = s.replace("ß", "ss").replace("ẞ", "SS")
    s = "".join(
        c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)
    )
    s = unicodedata.normalize("NFC", s).strip().upper()
    return re.sub(r"[^\w\s]", "", s)


def test_clean_text_examples(spark):
    from pyspark.sql import functions as F

    from plenaria.functions.text import clean_text

    # Names with accents, apostrophes and hyphens, made up for the test.
    cases = [" Zé d'Ávila ", "Straße", "a_b-c", "São Paulo -", "\tÂNGELA\n", None]
    df = spark.createDataFrame([(c,) for c in cases], "s string")
    got = [r[0] for r in df.select(clean_text(F.col("s"))).collect()]
    assert got == ["ZE DAVILA", "STRASSE", "A_BC", "SAO PAULO ", "ANGELA", None]


def test_normalize_member_text_matches_python(spark, tables):
    want = {}
    for rid, _, d in _member_docs(tables):
        status = d.get("ultimoStatus") if isinstance(d.get("ultimoStatus"), dict) else {}
        want[rid] = tuple(
            _clean_python(_text(v)) for v in (
                d.get("nomeCivil"), status.get("nomeEleitoral"), d.get("municipioNascimento"),
                status.get("descricaoStatus"),
            )
        )
    df = jobs.normalize_member_text(spark, tables)
    assert df.columns == ["response_id", "nome_civil", "nome_eleitoral", "municipio_nascimento", "descricao_status"]
    got = {r[0]: tuple(r[1:]) for r in df.collect()}
    assert got == want


def test_normalize_column_names(spark, sf0001):
    assert normalize_name_python("ultimoStatus.gabinete.nome") == "ultimostatus_gabinete_nome"
    assert normalize_name_python(" Situação (%) ") == "situacao____"
    rows = jobs.normalize_column_names(spark, sf0001).collect()
    raw = set()
    for f in brute.rows(sf0001, "staged_files"):
        records = list(csv.reader(io.StringIO(f["content"], newline=""), delimiter=";"))
        if records:
            raw.update(records[0])
    assert {r["raw_name"] for r in rows} == raw
    for r in rows:
        assert r["normalized"] == normalize_name_python(r["raw_name"])
        assert normalize_name_python(r["normalized"]) == r["normalized"]


def test_member_ingest_incremental_equals_full_ingest(spark, tables):
    full = jobs.member_ingest(spark, tables).drop("data_carga")
    inc = jobs.member_ingest_incremental(spark, tables).drop("data_carga")
    assert full.columns == inc.columns
    assert Counter(tuple(_hashable(v) for v in r) for r in inc.collect()) == Counter(
        tuple(_hashable(v) for v in r) for r in full.collect()
    )


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def _split_files(spark, tables_dir, name, tmp_path, parts=5):
    """The table rewritten as several files, newest rows first, so later
    micro-batches bring older rows that must not replace newer ones."""
    from pyspark.sql import functions as F
    from pyspark.sql.window import Window

    df = spark.read.parquet(f"{tables_dir}/{name}.parquet")
    folder = str(tmp_path / "src")
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col("fetched_at").desc())))
    ordered.repartition(parts, "_part").drop("_part").write.parquet(f"{folder}/{name}.parquet")
    return f"{folder}/{{{name}.parquet}}", df.schema


def test_member_landing_stream_late_rows_across_batches(spark, sf0001, tmp_path):
    from plenaria.streaming import landing as streams

    path, schema = _split_files(spark, sf0001, "member_responses", tmp_path)
    got = streams.member_landing_stream(spark, path, schema, str(tmp_path / "state"), max_files_per_trigger=1)
    batch = sorted(tuple(r) for r in jobs.member_landing_latest(spark, sf0001).collect())
    assert sorted(tuple(r) for r in got.collect()) == batch


def test_alignment_dedup_stream_late_copies_across_batches(spark, sf0001, tmp_path):
    from plenaria.streaming import landing as streams

    path, schema = _split_files(spark, sf0001, "alignment_docs", tmp_path)
    got = streams.alignment_docs_stream_dedup(spark, path, schema, str(tmp_path / "state"), max_files_per_trigger=1)
    batch = {tuple(r) for r in jobs.alignment_docs_stream_dedup(spark, sf0001).collect()}
    assert {tuple(r) for r in got.collect()} == batch


def test_a_replayed_batch_changes_neither_rows_nor_rejects(spark, sf0001, tmp_path):
    from plenaria.streaming.landing import ALIGNMENT_SCHEMA, alignment_ingest_stream
    from plenaria.streaming.outputs import BatchFiles

    path, schema = _split_files(spark, sf0001, "alignment_docs", tmp_path, parts=3)
    rows = alignment_ingest_stream(spark, path, schema, str(tmp_path / "state"), max_files_per_trigger=1)
    batch = jobs.alignment_ingest(spark, sf0001)
    assert rows.columns == batch.columns
    expected = Counter(map(tuple, batch.collect()))
    assert Counter(map(tuple, rows.collect())) == expected

    files = BatchFiles(spark, str(tmp_path / "state"))
    rejects = files.read("rejects", "doc_id long, reason string").count()
    files.write(1, rows=batch, rejects=spark.range(3))
    assert Counter(map(tuple, files.read("rows", ALIGNMENT_SCHEMA).collect())) == expected
    assert files.read("rejects", "doc_id long, reason string").count() == rejects
    # A new start finds the source drained and the rows as they were.
    again = alignment_ingest_stream(spark, path, schema, str(tmp_path / "state"))
    assert Counter(map(tuple, again.collect())) == expected
