"""Column functions and table operators on small hand-built rows, odd ones
included: nulls, NaN, empty text, boundary lengths, ties and collisions.
All names, links and ids below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plenaria.functions import scalars as S
from plenaria.operators import cleaning, quality, reshape


def _one(spark, value, ddl, expr):
    df = spark.createDataFrame([(value,)], f"v {ddl}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize("value, want", [
    ("123456789", "00123456789"),
    ("1234567890", "01234567890"),
    ("12345678901", "12345678901"),
    ("12345678", "12345678"),
    ("123456789012", "123456789012"),
    (None, None),
])
def test_pad_identifier(spark, value, want):
    assert _one(spark, value, "string", S.pad_identifier) == want


def test_list_text_and_split_parts(spark):
    assert _one(spark, "['https://a', 'https://b']", "string", S.list_text_clean) == "https://a, https://b"
    df = spark.createDataFrame([(" a , b,c",), (None,)], "v string")
    rows = df.select(*[c.alias(f"p{i}") for i, c in enumerate(S.split_to_columns(F.col("v")))]).collect()
    assert tuple(rows[0]) == ("a", "b", "c", "")
    assert tuple(rows[1]) == (None, None, None, None)


def test_classify_links_first_match_case_sensitive(spark):
    parts = ["https://twitter.com/x", "https://Facebook.com/y", "https://youtube.com/twitter", None]
    df = spark.createDataFrame([tuple(parts)], "a string, b string, c string, d string")
    out = df.select(*[c.alias(n) for n, c in S.classify_links([F.col(x) for x in "abcd"]).items()]).first()
    assert out["redesocial_x_twitter"] == "https://twitter.com/x"
    assert out["redesocial_facebook"] is None
    assert out["redesocial_youtube"] == "https://youtube.com/twitter"
    assert out["redesocial_instagram"] is None
    arr = spark.createDataFrame([([" https://instagram.com/z ", "e", "f", "g", "https://youtube.com/late"],)], "v array<string>")
    links = arr.select(*[c.alias(n) for n, c in S.classify_link_array(F.col("v")).items()]).first()
    assert links["redesocial_instagram"] == "https://instagram.com/z"
    assert links["redesocial_youtube"] is None


def test_dates_rounding_and_quarters(spark):
    assert _one(spark, "2023-2-3", "string", S.parse_date) == dt.date(2023, 2, 3)
    assert _one(spark, "1980-02-31", "string", S.parse_date) is None
    assert _one(spark, None, "string", S.parse_date) is None
    assert _one(spark, 86.5, "double", S.cast_int_rounded) == 86
    assert _one(spark, 87.5, "double", S.cast_int_rounded) == 88
    assert _one(spark, 86.7, "double", S.cast_int_rounded) == 87
    assert _one(spark, dt.date(2023, 5, 17), "date", S.quarter_start) == dt.date(2023, 4, 1)
    assert _one(spark, dt.date(2023, 12, 31), "date", S.quarter_start) == dt.date(2023, 10, 1)


@pytest.mark.parametrize("value, want", [("123_abc.json", 123), ("abc", None), ("", None), (None, None)])
def test_leading_digits_key(spark, value, want):
    assert _one(spark, value, "string", S.leading_digits_key) == want


@pytest.mark.parametrize("value, want", [("12", 12), ("12.0", 12), (" 7 ", 7), ("12.5", None), ("abc", None), (None, None)])
def test_whole_number(spark, value, want):
    assert _one(spark, value, "string", S.whole_number) == want


@pytest.mark.parametrize("value, want", [('{"a": 1}', True), ("[1]", False), ("x", False), ("", False), (None, False)])
def test_is_json_object(spark, value, want):
    assert _one(spark, value, "string", S.is_json_object) is want


def test_flatten_nested_keeps_lists_whole(spark):
    df = spark.createDataFrame(
        [((1, ("x", None)), [1, 2])],
        "dados struct<id:int, status struct<nome:string, email:string>>, tags array<int>",
    )
    out = reshape.flatten_nested(df)
    assert out.columns == ["dados.id", "dados.status.nome", "dados.status.email", "tags"]
    assert tuple(out.first()) == (1, "x", None, [1, 2])


def test_drop_null_keys(spark):
    df = spark.createDataFrame([(1.0, 3), (None, 3), (float("nan"), 3)], "id double, n int")
    assert [r["id"] for r in reshape.drop_null_keys(df, ["id"]).collect()] == [1.0]


def test_unpivots_keep_nulls(spark):
    wide = spark.createDataFrame([(1, 5.0, None)], "id int, q1 double, q2 double")
    long = reshape.unpivot_wide(wide, ["id"], ["q1", "q2"], "trimestre", "perc").collect()
    assert sorted((r["trimestre"], r["perc"]) for r in long) == [("q1", 5.0), ("q2", None)]
    keyed = spark.createDataFrame(
        [(1, {"2023-01-01": 5.0}, ["2023-01-01", "2023-04-01"]), (2, None, ["2023-01-01"])],
        "id int, m map<string,double>, keys array<string>",
    )
    dense = reshape.unpivot_dynamic_keys(keyed, "m", "keys", "trimestre", "perc").collect()
    assert sorted((r["id"], r["trimestre"], r["perc"]) for r in dense) == [
        (1, "2023-01-01", 5.0), (1, "2023-04-01", None), (2, "2023-01-01", None),
    ]


def test_normalize_column_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` Situação (%) ` int, `ultimoStatus.nome` int")
    assert cleaning.normalize_column_names(df).columns == ["situacao____", "ultimostatus_nome"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        cleaning.normalize_column_names(clash)


def test_normalize_values_skips_numbers_and_kept_columns(spark):
    df = spark.createDataFrame(
        [(" José-da Silva ", "https://x.example/a-b", 7, None)], "nome string, uri string, n int, vazio string"
    )
    out = cleaning.normalize_values_except(df, ["uri", "not_a_column"]).first()
    assert tuple(out) == ("JOSEDA SILVA", "https://x.example/a-b", 7, None)
    only = cleaning.normalize_values(df, ["nome"]).first()
    assert only["nome"] == "JOSEDA SILVA" and only["uri"] == "https://x.example/a-b"


def test_contract_checks_and_quarantine(spark):
    contract = quality.Contract("t", (
        quality.ContractColumn("id", "bigint", nullable=False),
        quality.ContractColumn("nome", "string", nullable=False),
        quality.ContractColumn("obs", "string"),
    ))
    df = spark.createDataFrame(
        [("1", "a", None, "f1"), ("2.5", "b", "x", "f1"), (None, None, None, "f2"), ("3", "c", None, "f3")],
        "id string, nome string, obs string, file string",
    )
    annotated = quality.annotate(df, contract, coerce=("id",))
    bad = {(r["file"], r["column_name"], r["check_name"]) for r in quality.violation_rows(annotated, ["file"]).collect()}
    assert bad == {("f1", "id", "type"), ("f2", "id", "not_null"), ("f2", "nome", "not_null")}
    ok, rejected = quality.quarantine(annotated, "row")
    assert sorted(r["id"] for r in ok.collect()) == [1, 3]
    ok, rejected = quality.quarantine(annotated, "file", "file")
    assert [r["file"] for r in ok.collect()] == ["f3"] and rejected.count() == 3
    ok, rejected = quality.quarantine(annotated, "batch")
    assert ok.count() == 0 and rejected.count() == 4
    with pytest.raises(ValueError):
        quality.annotate(df.drop("obs"), contract)


def test_data_tests_and_union(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "id int")
    assert quality.check_not_null(df, "id").count() == 1
    assert [(r["id"], r["rows"]) for r in quality.check_unique(df, "id").collect()] == [(1, 2)]
    a = spark.createDataFrame([(1,)], "id int")
    b = spark.sql("SELECT CAST(NULL AS INT) AS id")
    assert sorted(r["id"] for r in quality.union_all([a, b]).collect() if r["id"] is not None) == [1]
    assert quality.union_all([a, b]).count() == 2


def test_schema_profile_on_odd_values(spark):
    df = spark.createDataFrame(
        [(1, "b", dt.datetime(2024, 1, 2, 3, 4, 5)), (None, "A", None), (-3, None, None)],
        "n bigint, s string, t timestamp_ntz",
    )
    got = {r["column_name"]: tuple(r)[1:] for r in quality.schema_profile(df).collect()}
    assert got["n"] == ("integer", True, 1, "-3", "1")
    assert got["s"] == ("text", True, 1, "A", "b")
    assert got["t"] == ("timestamp", True, 2, "2024-01-02 03:04:05.000000", "2024-01-02 03:04:05.000000")
