"""Scans over landed API responses: rows of ``(key, status, fetched_at, body)``.

Bodies are parsed with ``from_json`` against explicit schemas.  Scalar leaves
are read as text and converted deliberately afterwards, so that integer text,
numbers and junk can be told apart instead of silently nulling a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plenaria.config import keep_where, spread
from plenaria.functions.scalars import (
    DATE_RE,
    extract_date_text,
    integer_text,
    is_json_object,
    is_success,
    leading_digits_key,
    whole_number,
)

S = T.StringType()

# The member detail record under "dados", in the order its fields are flattened.
GABINETE_FIELDS = ("nome", "predio", "sala", "andar", "telefone", "email")
ULTIMO_STATUS_FIELDS = (
    "id", "uri", "nome", "siglaPartido", "uriPartido", "siglaUf", "idLegislatura",
    "urlFoto", "email", "data", "nomeEleitoral", "gabinete", "situacao",
    "condicaoEleitoral", "descricaoStatus",
)
MEMBER_FIELDS = (
    "id", "uri", "nomeCivil", "cpf", "sexo", "urlWebsite", "redeSocial",
    "dataNascimento", "dataFalecimento", "ufNascimento", "municipioNascimento",
    "escolaridade", "ultimoStatus",
)

GABINETE_TYPE = T.StructType([T.StructField(f, S) for f in GABINETE_FIELDS])
ULTIMO_STATUS_TYPE = T.StructType(
    [T.StructField(f, GABINETE_TYPE if f == "gabinete" else S) for f in ULTIMO_STATUS_FIELDS]
)
MEMBER_TYPE = T.StructType(
    [
        T.StructField(
            f,
            ULTIMO_STATUS_TYPE if f == "ultimoStatus"
            else T.ArrayType(S) if f == "redeSocial" else S,
        )
        for f in MEMBER_FIELDS
    ]
)
MEMBER_ENVELOPE = T.StructType([T.StructField("dados", MEMBER_TYPE)])

ROSTER_ENTRY_FIELDS = (
    "id", "uri", "nome", "siglaPartido", "uriPartido", "siglaUf", "idLegislatura", "urlFoto", "email",
)
ROSTER_ENVELOPE = T.StructType(
    [T.StructField("dados", T.ArrayType(T.StructType([T.StructField(f, S) for f in ROSTER_ENTRY_FIELDS])))]
)

QUARTER_ENTRY = T.StructType([T.StructField("afavor", S), T.StructField("n", S), T.StructField("total", S)])
ALIGNMENT_RECORD = T.StructType(
    [
        T.StructField("id", S), T.StructField("afavor", S), T.StructField("n", S),
        T.StructField("total", S), T.StructField("trimestral", T.MapType(S, QUARTER_ENTRY)),
    ]
)
ALIGNMENT_ENVELOPE = T.StructType(
    [T.StructField("parlamentares", T.MapType(S, ALIGNMENT_RECORD)), T.StructField("atualizado_em", S)]
)


def dotted_paths(dtype: T.StructType = MEMBER_TYPE, prefix: str = "") -> list[str]:
    """Leaf paths of a struct type, nested structs flattened with dots."""
    out = []
    for f in dtype.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            out.extend(dotted_paths(f.dataType, path + "."))
        else:
            out.append(path)
    return out


MEMBER_PATHS = dotted_paths()


def landed_flag(status: Column | str, body: Column | str) -> Column:
    """A response is landed when its status is 2xx and its body is a JSON object."""
    return is_success(status) & is_json_object(body)


def landing_outcome(status: Column | str, body: Column | str) -> Column:
    """``landed``, ``unparseable`` (2xx but not a JSON object) or ``failed``."""
    return (
        F.when(landed_flag(status, body), "landed")
        .when(is_success(status), "unparseable")
        .otherwise("failed")
    )


def reject_reason(key: Column | None, status: Column, body: Column) -> Column:
    """Why a response cannot land, or null when it can."""
    reason = F.when(~is_success(status), F.concat(F.lit("http_status_"), status.cast("string")))
    reason = reason.when(~is_json_object(body), F.lit("body_not_json_object"))
    if key is not None:
        reason = F.when(key.isNull(), F.lit("no_member_key")).otherwise(reason)
    return reason


def member_key(file_name: Column | str) -> Column:
    return leading_digits_key(file_name)


def parse_member_body(body: Column | str) -> Column:
    """The ``dados`` record of a member document as a struct; null when
    ``dados`` is absent, null or not an object."""
    return F.from_json(body, MEMBER_ENVELOPE)["dados"]


def flatten_member(dados: Column, typed: bool = False) -> list[Column]:
    """The 32 flat columns of a member record, named by dotted path.

    With ``typed`` the id fields become BIGINT whole numbers."""
    cols = []
    for path in MEMBER_PATHS:
        c = dados
        for part in path.split("."):
            c = c.getField(part)
        if typed and path in ("id", "ultimoStatus.id", "ultimoStatus.idLegislatura"):
            c = whole_number(c)
        cols.append(c.alias(path))
    return cols


def member_documents_flat(responses: DataFrame) -> DataFrame:
    """Every landed member document whose ``dados`` is an object, flattened:
    ``response_id`` then the 32 dotted paths, values as written (ids typed),
    plus ``file_name`` and ``fetched_at`` for lineage."""
    parsed = keep_where(spread(responses).where(landed_flag("status", "body")).select(
        "response_id", "file_name", "fetched_at", parse_member_body("body").alias("_d")
    ), F.col("_d").isNotNull())
    return parsed.select("response_id", *flatten_member(F.col("_d"), typed=True), "file_name", "fetched_at")


def roster_listings(pages: DataFrame) -> DataFrame:
    """One row per element of ``dados`` in each landed roster page.

    ``position`` is the 0-based index; ``id`` is the element's id when it is a
    JSON integer or integer text, else null."""
    counted = spread(pages).where(landed_flag("status", "body")).select(
        "page_id", "fetched_at", F.from_json("body", ROSTER_ENVELOPE)["dados"].alias("_dados")
    )
    return counted.select("page_id", "fetched_at", F.posexplode("_dados").alias("position", "_e")).select(
        "page_id",
        F.col("position").cast("int").alias("position"),
        integer_text(F.col("_e.id")).alias("id"),
        F.col("_e.nome").alias("nome"),
        F.col("_e.siglaPartido").alias("sigla_partido"),
        F.col("_e.siglaUf").alias("sigla_uf"),
        whole_number(F.col("_e.idLegislatura")).alias("id_legislatura"),
        F.col("_e.email").alias("email"),
        "fetched_at",
    )


def _double(c: Column) -> Column:
    return c.try_cast("double")


def alignment_documents(docs: DataFrame) -> DataFrame:
    """Parse alignment documents.  ``usable`` is true for 2xx responses whose
    body is a JSON object with an object ``parlamentares``; ``records`` holds
    the parsed member collection (keyed by record key)."""
    parsed = spread(docs).select(
        "*", F.from_json("body", ALIGNMENT_ENVELOPE)["parlamentares"].alias("_p"),
    )
    usable = landed_flag("status", "body") & F.col("_p").isNotNull()
    return parsed.withColumn("usable", usable).withColumn(
        "records", F.when(F.col("usable"), F.col("_p"))
    ).drop("_p")


def typed_quarter_map(trimestral: Column) -> Column:
    """Quarter entries with afavor and n as BIGINT and total as DOUBLE."""
    return F.transform_values(
        trimestral,
        lambda k, v: F.struct(
            whole_number(v["afavor"]).alias("afavor"),
            whole_number(v["n"]).alias("n"),
            _double(v["total"]).alias("total"),
        ),
    )


def alignment_records(docs: DataFrame) -> DataFrame:
    """One row per member record of each usable alignment document, quarters
    kept nested as a typed map."""
    parsed = keep_where(alignment_documents(docs), F.col("usable"))
    return parsed.select("doc_id", F.explode("records").alias("record_key", "_r")).select(
        "doc_id",
        "record_key",
        whole_number(F.col("_r.id")).alias("id"),
        whole_number(F.col("_r.afavor")).alias("afavor"),
        whole_number(F.col("_r.n")).alias("n"),
        _double(F.col("_r.total")).alias("total"),
        typed_quarter_map(F.col("_r.trimestral")).alias("trimestral"),
    )


def quarter_entries(docs: DataFrame) -> DataFrame:
    """One row per quarterly entry of each usable alignment document whose key
    holds a valid ``YYYY-MM-DD`` date: ``id`` (alignment id), ``date``, ``n``,
    ``total``, and the document's ``doc_id`` and ``fetched_at``."""
    parsed = keep_where(alignment_documents(docs), F.col("usable"))
    records = parsed.select("doc_id", "fetched_at", F.explode("records").alias("_key", "_r"))
    entries = records.select(
        "doc_id", "fetched_at", whole_number(F.col("_r.id")).alias("id"), F.explode("_r.trimestral").alias("_quarter", "_e")
    )
    dates = F.transform(F.regexp_extract_all("_quarter", F.lit(DATE_RE), F.lit(0)), lambda d: F.try_to_date(d, "yyyy-MM-dd"))
    return entries.select(
        "doc_id", "fetched_at", "id", F.get(F.filter(dates, lambda d: d.isNotNull()), 0).alias("date"),
        whole_number(F.col("_e.n")).alias("n"), _double(F.col("_e.total")).alias("total"),
    ).where("id IS NOT NULL AND date IS NOT NULL")


def document_dates(records: Column) -> Column:
    """The date set of one document: every quarter key, across all its records,
    that contains a ``YYYY-MM-DD`` date, as that date's text, sorted."""
    keys = F.flatten(
        F.transform(
            F.map_values(records),
            lambda r: F.coalesce(F.map_keys(r["trimestral"]), F.array().cast("array<string>")),
        )
    )
    dates = F.transform(keys, lambda k: extract_date_text(k))
    return F.array_sort(F.array_distinct(F.filter(dates, lambda d: d.isNotNull())))


def alignment_grid(docs: DataFrame) -> DataFrame:
    """The dense long grid of each usable document; see :func:`grid_from_documents`."""
    parsed = keep_where(alignment_documents(docs), F.col("usable")).withColumn(
        "_dates", document_dates(F.col("records"))
    )
    return grid_from_documents(parsed)


def grid_from_documents(parsed: DataFrame) -> DataFrame:
    """The dense long grid computed within each document's row (no shuffle):
    every record with an id, times every date of the document's date set
    (``_dates``), with that date's quarterly total or null.

    Columns: doc_id, url, status, fetched_at, id, afavor, n, total, trimestre,
    perc_governismo, bad (a null afavor, n or total).
    """
    recs = parsed.select(
        "doc_id", "url", "status", "fetched_at", "_dates",
        F.explode("records").alias("_key", "_r"),
    ).select(
        "doc_id", "url", "status", "fetched_at", "_dates",
        whole_number(F.col("_r.id")).alias("id"),
        whole_number(F.col("_r.afavor")).alias("afavor"),
        whole_number(F.col("_r.n")).alias("n"),
        _double(F.col("_r.total")).alias("total"),
        F.col("_r.trimestral").alias("_m"),
    ).where(F.col("id").isNotNull())
    # Quarter keys that hold a date but are not exactly that date's text; they
    # are looked up by their extracted date when the exact key is absent.
    recs = recs.withColumn(
        "_fuzzy",
        F.filter(
            F.coalesce(F.map_entries("_m"), F.array().cast(
                "array<struct<key:string,value:struct<afavor:string,n:string,total:string>>>"
            )),
            lambda e: extract_date_text(e["key"]).isNotNull() & (extract_date_text(e["key"]) != e["key"]),
        ),
    )

    def cell(d: Column) -> Column:
        entry = F.coalesce(
            F.try_element_at(F.col("_m"), d),
            F.when(
                F.size("_fuzzy") > 0,
                F.get(F.filter(F.col("_fuzzy"), lambda e: extract_date_text(e["key"]) == d), 0)["value"],
            ),
        )
        return F.struct(d.alias("trimestre"), _double(entry["total"]).alias("perc_governismo"))

    return recs.select(
        "doc_id", "url", "status", "fetched_at", "id", "afavor", "n", "total",
        F.inline(F.transform(F.col("_dates"), cell)),
    ).withColumn(
        "bad", F.col("afavor").isNull() | F.col("n").isNull() | F.col("total").isNull()
    )
