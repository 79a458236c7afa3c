"""Input that arrives late, changes between runs or is damaged, with expected
rows written by hand."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plenaria import jobs
from plenaria.functions.scalars import is_json_object
from plenaria.functions.text import ascii_fold, fold_python
from plenaria.plans import incremental, ingest, models
from plenaria.plans.warehouse import member_profile
from plenaria.sources.http import parses_as_json

DADOS = {
    "id": 7000001, "uri": "u", "nomeCivil": "José", "cpf": "12345678901",
    "ultimoStatus": {
        "id": 7000001, "uri": "u", "nome": "J", "idLegislatura": 57, "urlFoto": "f", "nomeEleitoral": "J",
        "gabinete": {"email": "e"}, "situacao": "s", "condicaoEleitoral": "c",
    },
}
RESPONSE = "response_id long, file_name string, url string, status int, fetched_at timestamp_ntz, body string"


def responses(spark, *changes):
    """Member responses made up for the test: (member, day fetched, changed fields)."""
    rows = [
        (i, f"{member}_deputado.json", "u", 200, dt.datetime(2024, 1, day), json.dumps({"dados": DADOS | fields}))
        for i, (member, day, fields) in enumerate(changes)
    ]
    return spark.createDataFrame(rows, RESPONSE)


def test_ids_convert_from_the_text_as_written(spark):
    written = [{"id": 7000001.0}, {"id": 12.5}, {"id": -5}, {"cpf": "123.456.789-01"}, {"cpf": 12345678901.0}, {"cpf": "none"}, {"cpf": "123.456"}]
    latest = ingest.member_landing_latest(responses(spark, *[(i, 1, w) for i, w in enumerate(written)]), keep_file_name=True)
    got = {r.member_key: r for r in ingest.annotate_member_documents(latest).collect()}
    assert [got[i]["id"] for i in (0, 2)] == [7000001, -5]
    assert [got[i]["cpf"] for i in (3, 4, 6)] == [12345678901, 12345678901, 123456]
    failed = {k: [v.column_name for v in r["_violations"]] for k, r in got.items() if r["_violations"]}
    assert failed == {1: ["id"], 5: ["cpf"]}


def test_staged_ids_keep_their_point_and_a_repeated_header_is_rejected(spark):
    header = "id;cpf;nomeCivil"
    files = [(1, "1_deputado.csv", f"{header}\n12.5;1;a\n"), (2, "2_deputado.csv", f"{header}\n7.0;111.222.333-44;b\n"), (3, "3_deputado.csv", "id;id\n1;2\n")]
    staged = spark.createDataFrame([(*f[:2], None, f[2]) for f in files], "file_id long, file_name string, written_at timestamp_ntz, content string")
    got = {r.file_id: r for r in ingest.annotate_staged_lines(staged).collect()}
    assert (got[2]["id"], got[2]["cpf"]) == (7, 11122233344)
    assert ("id", "type") in [tuple(v) for v in got[1]["_violations"]]
    assert [tuple(v) for v in got[3]["_violations"]] == [("header", "repeated_name")]


def test_a_late_response_is_not_missed_and_a_rerun_changes_nothing(spark):
    names = incremental.IncrementalTables("raw.late_members", "landing.late_processed")
    every = responses(spark, (1, 20, {"nomeCivil": "new"}), (2, 5, {}), (1, 10, {"nomeCivil": "old"}))
    load = dt.datetime(2025, 1, 1)
    incremental.refresh_members(spark, every.where("response_id = 0"), names, load)
    for _ in range(2):
        rows = incremental.refresh_members(spark, every, names, load).collect()
        assert sorted((r.arquivo_origem, r.nomecivil) for r in rows) == [("1_deputado.json", "NEW"), ("2_deputado.json", "JOSE")]


def test_builds_read_the_named_folder_and_keep_earlier_frames(spark, sf0001, tmp_path):
    inner = tmp_path / sf0001.strip("/")
    for name in ("member_raw", "alignment_raw", "crosswalk_raw"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{inner}/{name}.parquet")
    spark.read.parquet(f"{sf0001}/alignment_raw.parquet").write.mode("append").parquet(f"{inner}/alignment_raw.parquet")
    doubled = jobs.alignment_quarterly_mart(spark, str(inner))
    n = jobs.alignment_quarterly_mart(spark, sf0001).count()
    assert doubled.count() == 2 * n
    spark.read.parquet(f"{sf0001}/alignment_raw.parquet").write.mode("append").parquet(f"{inner}/alignment_raw.parquet")
    assert jobs.alignment_quarterly_mart(spark, str(inner)).count() == 3 * n


def test_json_must_be_whole_and_may_repeat_keys(spark):
    texts = ['{"a":1}', '{"a":1,"a":2}', '{"a":1} x', '{"a":1},{"b":2}', "[1]", "5", "", None, '{"a":', ' {"a":{}} ', "{}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.orderBy("i").select(is_json_object("t").alias("o"), F.coalesce(parses_as_json(F.col("t")), F.lit(False)).alias("v")).collect()
    assert [r.o for r in got] == [True, True, False, False, False, False, False, False, False, True, True]
    assert [r.v for r in got] == [True, True, False, False, True, True, False, False, False, True, True]


def test_accents_written_as_marks_fold(spark):
    text = "São José й ß"
    assert fold_python(text) == "Sao Jose й ss"
    assert spark.range(1).select(ascii_fold(F.lit(text))).first()[0] == fold_python(text)


def test_an_impossible_date_in_the_raw_table_is_an_error(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/member_raw.parquet").limit(1).withColumn("datanascimento", F.lit("2001-02-30"))
    with pytest.raises(PySparkException):
        member_profile(raw).collect()


def test_crosswalk_changes_between_loads(spark, tmp_path):
    day = [dt.datetime(2021, m, 1) for m in (2, 8, 12)]
    rows = [(" 1 ", "10", day[0]), ("1", "10", day[1]), ("1", "11", day[2]), ("2", "20", day[0]), ("2", "20", day[2]), ("3", None, day[1]), ("3", "x", day[2]), (None, "9", day[1])]
    loads = spark.createDataFrame(rows, "id_parlamentar_voz string, id_parlamentar string, data_carga timestamp_ntz")
    loads.write.parquet(str(tmp_path / "crosswalk_loads.parquet"))
    got = {tuple(r[:1]) + tuple(r[1:]) for r in ((r[0], r[1], r[3], tuple(r[4]), tuple(r[5])) for r in jobs.crosswalk_changes(spark, str(tmp_path)).collect())}
    assert got == {
        (1, day[2], "remapped", (10,), (11,)), (2, day[1], "removed", (20,), ()), (2, day[2], "added", (), (20,)), (3, day[1], "added", (), ()),
    }


def test_raw_tables_are_tested_before_any_filter(spark, tmp_path):
    spark.createDataFrame([(1,), (1,), (None,)], "id long").write.parquet(str(tmp_path / "member_raw.parquet"))
    spark.createDataFrame([(1,)], "id long").write.parquet(str(tmp_path / "alignment_raw.parquet"))
    spark.createDataFrame([("1", None), (" ", "2")], "id_parlamentar string, id_parlamentar_voz string").write.parquet(str(tmp_path / "crosswalk_raw.parquet"))
    got = [tuple(r)[1:] for r in jobs.raw_table_tests(spark, str(tmp_path)).collect()]
    assert got == [
        ("id", "not_null", 1, False), ("id", "unique", 1, False), ("id", "not_null", 0, True),
        ("id_parlamentar", "not_null", 0, True), ("id_parlamentar_voz", "not_null", 1, False),
    ]


def test_a_forecast_needs_values_in_the_newest_quarter(spark):
    days = [dt.date(2023, m, 1) for m in (1, 4, 7, 10)]
    known = [(1, d, 50) for d in days[:3]]
    schema = "id int, trimestre date, perc_governismo_trimestre int"
    assert [tuple(r) for r in models.alignment_forecast(spark.createDataFrame(known, schema)).collect()] == [(1, 50.0, 50)]
    newcomer = spark.createDataFrame([*known, (2, days[3], 70)], schema)
    assert models.alignment_forecast(newcomer).count() == 0


def test_models_of_an_empty_history_are_empty(spark):
    none = spark.createDataFrame([], "id int, trimestre date, perc_governismo_trimestre int")
    party = spark.createDataFrame([], "id long, nome_eleitoral_atual string, partido_atual string")
    assert models.alignment_forecast(none).count() == 0
    assert models.alignment_clusters(none, party).count() == 0
