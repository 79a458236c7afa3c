"""Schema profile, learned models and the mart built from landed documents,
checked against plain Python, the models' quality bars, and DuckDB SQL over
the ingested rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plenaria import jobs
from plenaria.plans import reference_sql as ref

SCALES = ["sf0001", "odd_dir"]


@pytest.fixture(params=SCALES)
def tables(request):
    return request.getfixturevalue(request.param)


def _as_text(v, kind):
    if v is None:
        return None
    if kind == "timestamp":
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(v)


def test_raw_schema_profile_matches_arrow(spark, tables):
    table = pq.read_table(os.path.join(tables, "member_raw.parquet"))
    want = {}
    for field in table.schema:
        values = table.column(field.name).to_pylist()
        if pa.types.is_integer(field.type):
            kind = "integer"
        elif pa.types.is_timestamp(field.type):
            kind = "timestamp"
        else:
            kind = "text"
        present = [v for v in values if v is not None]
        nulls = len(values) - len(present)
        want[field.name] = (
            kind, nulls > 0, nulls,
            _as_text(min(present), kind) if present else None,
            _as_text(max(present), kind) if present else None,
        )
    df = jobs.raw_schema_profile(spark, tables)
    assert df.columns == ["column_name", "kind", "nullable", "null_count", "min_value", "max_value"]
    got = {r[0]: tuple(r[1:]) for r in df.collect()}
    assert got == want


def _latest_by_member(spark, tables):
    per_id = defaultdict(dict)
    for r in jobs.alignment_quarterly_latest(spark, tables).collect():
        per_id[r["id"]][r["trimestre"]] = r["perc_governismo_trimestre"]
    return per_id


def test_alignment_forecast_beats_repeating_the_last_value(spark, tables):
    per_id = _latest_by_member(spark, tables)
    target = max(q for quarters in per_id.values() for q in quarters)
    want = {}
    for mid, quarters in per_id.items():
        earlier = sorted(q for q in quarters if q < target)
        if target in quarters and len(earlier) >= 2:
            want[mid] = (quarters[target], quarters[earlier[-1]])
    rows = jobs.alignment_forecast(spark, tables).collect()
    assert {r["id"] for r in rows} == set(want)
    if not rows:
        return
    model_err = baseline_err = 0.0
    for r in rows:
        actual, last = want[r["id"]]
        assert r["actual"] == actual
        assert 0.0 <= r["predicted"] <= 100.0
        model_err += abs(r["predicted"] - actual)
        baseline_err += abs(last - actual)
    assert model_err / len(rows) <= baseline_err / len(rows) + 1e-9


def test_alignment_clusters_cover_every_member_once(spark, tables):
    per_id = _latest_by_member(spark, tables)
    per_id.pop(None, None)
    rows = jobs.alignment_clusters(spark, tables).collect()
    assert Counter(r["id"] for r in rows) == Counter({mid: 1 for mid in per_id})
    for r in rows:
        values = list(per_id[r["id"]].values())
        assert r["quarters"] == len(values)
        assert abs(r["mean_alignment"] - sum(values) / len(values)) < 1e-6
        assert 0 <= r["cluster"] < 4


def test_quarterly_mart_from_landing_joins_ingested_pieces(spark, tables, tmp_path):
    ingested = jobs.alignment_ingest(spark, tables).toPandas()
    path = tmp_path / "alignment_raw.parquet"
    ingested.to_parquet(path, index=False)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW alignment_raw AS SELECT * FROM read_parquet('{path}')")
    con.execute(
        f"CREATE VIEW crosswalk_raw AS SELECT * FROM read_parquet('{os.path.join(tables, 'crosswalk_raw.parquet')}')"
    )
    rel = con.execute(ref.ALIGNMENT_QUARTERLY_FACT)
    cols = [d[0] for d in rel.description]
    facts = [dict(zip(cols, r)) for r in rel.fetchall()]
    dim = jobs.member_dimension_from_landing(spark, tables).collect()
    by_id = defaultdict(list)
    for f in facts:
        by_id[f["id"]].append(f)
    want = Counter()
    for m in dim:
        for f in by_id.get(m["id"], []) if m["id"] is not None else []:
            q = f["trimestre"]
            q = q.date() if isinstance(q, dt.datetime) else q
            want[(m["id"], m["nome_eleitoral_atual"], m["partido_atual"], q, f["perc_governismo_trimestre"])] += 1
    df = jobs.quarterly_mart_from_landing(spark, tables)
    assert df.columns == ["id", "nome_eleitoral_atual", "partido_atual", "trimestre", "perc_governismo_trimestre"]
    assert Counter(tuple(r) for r in df.collect()) == want
