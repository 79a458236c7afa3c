"""Party spells, alignment by legislature and the e-mail check, against plain
Python and against cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from plenaria import jobs
from plenaria.plans import spells
from tests import brute

SCALES = ["sf001", "odd_dir"]
T = dt.datetime


@pytest.fixture(params=SCALES)
def tables(request):
    return request.getfixturevalue(request.param)


def close(value):
    return None if value is None else round(value, 9)


def mean(values):
    values = list(values)
    return close(sum(values) / len(values)) if values else None


def plain_spells(tables_dir):
    """Per member its spells (start, party), from its documents in order."""
    documents = defaultdict(list)
    for r in brute.rows(tables_dir, "member_responses"):
        body = brute.landed_object(r["status"], r["body"])
        record = body.get("dados") if body else None
        if isinstance(record, dict) and brute.whole_number(record.get("id")) is not None:
            status = record.get("ultimoStatus")
            party = status.get("siglaPartido") if isinstance(status, dict) else None
            state = status.get("situacao") if isinstance(status, dict) else None
            documents[brute.whole_number(record["id"])].append((r["fetched_at"], r["response_id"], party, state))
    found = {}
    for member, rows in documents.items():
        runs, own = [], []
        for at, _, party, state in sorted(rows, key=lambda r: r[:2]):
            if not runs or runs[-1][1:] != (party, state):
                runs.append((at, party, state))
        for at, party, _ in runs:
            if party is not None and (not own or own[-1][1] != party):
                own.append((at, party))
        if own:
            found[member] = own
    return found


def placed_quarters(spark, tables_dir, found):
    """Per member and spell number its quarters with their values."""
    placed = defaultdict(dict)
    for r in jobs.alignment_quarterly_latest(spark, tables_dir).collect():
        start = T.combine(r["trimestre"], dt.time())
        holding = [i for i, (at, _) in enumerate(found.get(r["id"], [])) if at <= start]
        if holding:
            placed[r["id"], holding[-1]][r["trimestre"]] = r["perc_governismo_trimestre"]
    return placed


def test_party_switch_alignment_matches_python(spark, tables):
    found = plain_spells(tables)
    placed = placed_quarters(spark, tables, found)
    expected = []
    for member, own in found.items():
        for i in range(1, len(own)):
            before, after = placed[member, i - 1].values(), placed[member, i].values()
            expected.append((member, own[i][0], own[i - 1][1], own[i][1], len(before), len(after), mean(before), mean(after)))
    rows = jobs.party_switch_alignment(spark, tables)
    assert dict(rows.dtypes)["switched_at"] == "timestamp_ntz"
    got = [(*r[:6], close(r[6]), close(r[7])) for r in map(tuple, rows.collect())]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_party_alignment_shift_matches_python(spark, tables):
    found = plain_spells(tables)
    members = defaultdict(dict)
    for (member, i), quarters in placed_quarters(spark, tables, found).items():
        for quarter, value in quarters.items():
            members[found[member][i][1], quarter][member] = value
    expected = []
    for (party, quarter), after in members.items():
        earlier = dt.date(quarter.year - (quarter.month == 1), (quarter.month - 4) % 12 + 1, 1)
        before = members.get((party, earlier))
        if before:
            both = before.keys() & after.keys()
            expected.append((
                party, quarter, len(before), len(after), mean(before.values()), mean(after.values()),
                len(both), mean(before[m] for m in both), mean(after[m] for m in both),
            ))
    got = [(*r[:4], close(r[4]), close(r[5]), r[6], close(r[7]), close(r[8])) for r in map(tuple, jobs.party_alignment_shift(spark, tables).collect())]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_a_quarter_belongs_to_the_spell_that_holds_at_its_first_moment(spark):
    quarter, moment = T(2024, 4, 1), dt.timedelta(microseconds=1)
    runs = [
        (1, 1, T(2023, 1, 1), "A"), (1, 2, quarter, "B"),                     # starts with the quarter
        (2, 1, T(2023, 1, 1), "A"), (2, 2, quarter + moment, "B"),            # a moment too late
        (3, 1, quarter, "A"), (3, 2, quarter, "B"), (3, 3, quarter, "C"),     # only the last has any length
        (4, 1, T(2023, 1, 1), "A"), (4, 2, T(2023, 2, 1), None), (4, 3, T(2023, 3, 1), "A"), (4, 4, T(2025, 1, 1), "B"),
        (5, 1, quarter + moment, "A"), (5, 2, T(2025, 1, 1), "B"),            # before the first spell
    ]
    history = spark.createDataFrame(runs, "id long, run long, valid_from timestamp_ntz, sigla_partido string")
    latest = spark.createDataFrame([(i, quarter.date(), 10 * i) for i in range(1, 6)], "id int, trimestre date, perc_governismo_trimestre int")
    timeline = spells.party_timeline(spells.party_spells(history), latest)
    got = {(r.id, r.old_party, r.new_party): (r.quarters_before, r.quarters_after, r.mean_before, r.mean_after) for r in spells.party_switch_alignment(timeline).collect()}
    assert got == {
        (1, "A", "B"): (0, 1, None, 10.0),
        (2, "A", "B"): (1, 0, 20.0, None),
        (3, "A", "B"): (0, 0, None, None),
        (3, "B", "C"): (0, 1, None, 30.0),
        (4, "A", "B"): (1, 0, 40.0, None),
        (5, "A", "B"): (0, 0, None, None),
    }


def valid_date(key):
    for text in re.findall("[0-9]{4}-[0-9]{2}-[0-9]{2}", key):
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            pass
    return None


def plain_legislatures(docs, mapped):
    newest = {}
    for d in docs:
        body = brute.landed_object(d["status"], d["body"])
        records = body.get("parlamentares") if body else None
        for record in records.values() if isinstance(records, dict) else ():
            for member in mapped.get(brute.whole_number(record.get("id")), ()):
                for key, entry in (record.get("trimestral") or {}).items():
                    date, entry = valid_date(key), entry or {}
                    n, total = brute.whole_number(entry.get("n")), brute.as_double(entry.get("total"))
                    if date and n and n > 0 and total is not None:
                        quarter = (member, date.year, (date.month - 1) // 3)
                        newest[quarter] = max(newest.get(quarter, (T.min,)), (d["fetched_at"], d["doc_id"], total, n))
    sums = defaultdict(list)
    for (member, year, _), (_, _, total, n) in newest.items():
        sums[member, 56 + (year - 2019) // 4].append((total, n))
    return {
        (*key, len(v), sum(n for _, n in v), round(sum(t * n for t, n in v) / sum(n for _, n in v), 6)) for key, v in sums.items()
    }


def crosswalk_of(spark, tables_dir):
    mapped = defaultdict(set)
    for r in jobs.member_crosswalk(spark, tables_dir).collect():
        if r["id_deputado_congresso"] is not None:
            mapped[r["id_deputado_radar"]].add(r["id_deputado_congresso"])
    return mapped


def legislature_rows(spark, tables_dir):
    return {(*r[:4], round(r[4], 6)) for r in map(tuple, jobs.member_alignment_by_legislature(spark, tables_dir).collect())}


def test_alignment_by_legislature_matches_python(spark, tables):
    assert legislature_rows(spark, tables) == plain_legislatures(brute.rows(tables, "alignment_docs"), crosswalk_of(spark, tables))


def test_one_version_of_each_quarter_counts(spark, tmp_path):
    """Documents and ids made up for the test."""

    def body(**quarters):
        entries = {k.strip("_").replace("_", "-"): {"afavor": 1, "n": n, "total": t} for k, (n, t) in quarters.items()}
        return json.dumps({"parlamentares": {"x": {"id": 900, "afavor": 1, "n": 1, "total": 1, "trimestral": entries}}})

    first = body(_2018_12_31=(10, 50), _2022_12_31=(10, 100), _2023_03_31=(30, 60), _2023_06_30=(0, 5), _2023_13_45=(9, 9))
    corrected = body(_2023_03_31=(10, 20), _2023_09_30=(30, 40))
    docs = [(1, "u", 200, T(2024, 1, 1), first), (2, "u", 200, T(2024, 2, 1), corrected), (3, "u", 502, T(2024, 3, 1), first)]
    again = [*docs, (4, "u", 200, T(2024, 4, 1), corrected)]
    schema = "doc_id long, url string, status int, fetched_at timestamp_ntz, body string"
    for name, rows in (("a", docs), ("b", again)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/alignment_docs.parquet")
        links = [(" 900 ", "7", None, None, None, None), ("900", "7", None, None, None, None), ("900", None, None, None, None, None)]
        spark.createDataFrame(links, "id_parlamentar_voz string, id_parlamentar string, telefone string, email string, raca string, transparenciaparlamentar_estrelas double").write.parquet(f"{tmp_path}/{name}/crosswalk_raw.parquet")
        assert legislature_rows(spark, f"{tmp_path}/{name}") == {(7, 55, 1, 10, 50.0), (7, 56, 1, 10, 100.0), (7, 57, 2, 40, 35.0)}


def test_every_verdict_on_a_mapping(spark):
    """Addresses made up for the test."""
    from plenaria.plans.graph import crosswalk_email_check

    members = [(1, "a@x", None), (1, None, " A@X "), (2, "b@x", "shared@x"), (3, "shared@x", " "), (None, "c@x", None), (4, "", None)]
    links = [
        (10, 1, "\tA@x "), (11, None, "b@x"), (12, 9, "B@X"), (13, 2, "shared@x"), (14, None, "shared@x"), (15, 1, "c@x"),
        (16, 4, " "), (17, 4, None), (18, 1, None), (18, 1, "a@x"), (None, 1, "a@x"),
    ]
    got = crosswalk_email_check(
        spark.createDataFrame(links, "id_deputado_radar int, id_deputado_congresso int, email string"),
        spark.createDataFrame(members, "id long, ultimostatus_email string, ultimostatus_gabinete_email string"),
    )
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        10: (1, [1], "confirmed", None), 11: (None, [2], "missing", 2), 12: (9, [2], "contradicted", 2),
        13: (2, [2, 3], "confirmed", None), 14: (None, [2, 3], "missing", None), 15: (1, [], "unknown", None),
        16: (4, [], "unknown", None), 17: (4, [], "unknown", None), 18: (1, [1], "confirmed", None),
    }
