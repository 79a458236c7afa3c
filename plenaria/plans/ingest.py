"""Ingest plans: from landed API responses to the raw member, roster and
alignment tables.

* Landing keeps, per key, the newest successfully fetched document
  (``max_by`` with partial aggregation, so a hot key never gathers in one task).
* Member documents are flattened, cleaned, converted and checked against the
  member contract in one projection; a failing document is quarantined with
  every failed check.
* Alignment documents become a dense long grid computed inside each
  document's row, so a document's rows never depend on other documents and no
  shuffle is needed; a document with a bad row is rejected whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plenaria.config import keep_where
from plenaria.functions.scalars import is_success, leading_digits_key, whole_number
from plenaria.functions.text import clean_text
from plenaria.operators.cleaning import normalized_names
from plenaria.operators.latest import latest_by_key
from plenaria.operators.quality import Contract, ContractColumn, annotate
from plenaria.sources import landing as L

DEFAULT_LOAD_TS = dt.datetime(2025, 1, 1, 0, 0, 0)

# Flat member columns, in order: the dotted paths normalised to lower case
# with underscores.
MEMBER_COLUMNS = normalized_names(L.MEMBER_PATHS)

# Columns whose text is kept as written: links, e-mails, dates and phones.
UNCLEANED_MEMBER_COLUMNS = (
    "uri", "urlwebsite", "datanascimento", "datafalecimento",
    "ultimostatus_uri", "ultimostatus_uripartido", "ultimostatus_urlfoto",
    "ultimostatus_email", "ultimostatus_data", "ultimostatus_gabinete_telefone",
    "ultimostatus_gabinete_email",
)
WHOLE_NUMBER_COLUMNS = ("id", "cpf", "ultimostatus_id", "ultimostatus_idlegislatura")
REQUIRED_MEMBER_COLUMNS = (
    "id", "cpf", "uri", "nomecivil", "ultimostatus_id", "ultimostatus_uri", "ultimostatus_nome",
    "ultimostatus_idlegislatura", "ultimostatus_urlfoto", "ultimostatus_nomeeleitoral",
    "ultimostatus_gabinete_email", "ultimostatus_situacao", "ultimostatus_condicaoeleitoral",
)


def member_contract(list_type: str = "array<string>") -> Contract:
    """The raw member contract: 32 columns, ids and CPF as BIGINT, 13 required.
    ``redesocial`` is a list, or its text when read from staged CSV."""
    cols = []
    for name in MEMBER_COLUMNS:
        dtype = "bigint" if name in WHOLE_NUMBER_COLUMNS else list_type if name == "redesocial" else "string"
        cols.append(ContractColumn(name, dtype, name not in REQUIRED_MEMBER_COLUMNS))
    return Contract("member", tuple(cols))


LATEST_COLUMNS = ["member_key", "response_id", "fetched_at", "body"]


def keyed_responses(responses: DataFrame) -> DataFrame:
    """Responses with their member key and landing verdict.

    ``reject_reason`` is null for a landed response; otherwise it says why:
    no member key, an HTTP status outside 2xx, or a body that is not a JSON
    object."""
    key = leading_digits_key("file_name")
    return responses.withColumn("member_key", key).withColumn(
        "reject_reason", L.reject_reason(F.col("member_key"), F.col("status"), F.col("body"))
    )


def member_landing_latest(responses: DataFrame, keep_file_name: bool = False) -> DataFrame:
    """Per member key, the landed response with the greatest fetched_at, ties
    broken by the greatest response_id.  A late row (greater id, earlier
    fetched_at) never replaces a newer one."""
    landed = keyed_responses(responses).where(F.col("reject_reason").isNull())
    values = ["response_id", "fetched_at", "body"] + (["file_name"] if keep_file_name else [])
    return latest_by_key(
        landed.select("member_key", *values), ["member_key"], ["fetched_at", "response_id"], values
    )


def member_rejected_responses(responses: DataFrame) -> DataFrame:
    return keyed_responses(responses).where(F.col("reject_reason").isNotNull()).select(
        "response_id", "file_name", "url", "status", "fetched_at", "member_key", "reject_reason"
    )


def clean_member_values(flat: DataFrame) -> DataFrame:
    """Clean every text column except links, e-mails, dates and phones: fold
    accents, strip, upper-case, delete punctuation, strip again.

    Identifiers are converted from the text as written, since a deleted sign or
    decimal point would give another number.  Only a ``cpf`` that is no number
    as written, or one with a fraction, is cleaned first: its dots and dash are
    punctuation."""
    keep = {*UNCLEANED_MEMBER_COLUMNS, *WHOLE_NUMBER_COLUMNS}
    text_cols = [f.name for f in flat.schema.fields if f.dataType.simpleString() == "string" and f.name in MEMBER_COLUMNS]
    cleaned = {c: clean_text(F.col(c), final_strip=True) for c in text_cols if c not in keep}
    if "cpf" in text_cols:
        cleaned["cpf"] = F.when(whole_number("cpf").isNotNull(), F.col("cpf")).otherwise(clean_text(F.col("cpf"), final_strip=True))
    return flat.withColumns(cleaned)


def annotate_member_documents(latest: DataFrame) -> DataFrame:
    """Flatten, clean, convert and check each chosen member document.

    Adds ``_violations`` (array of column_name/check_name); a document whose
    ``dados`` is not an object has the single violation ``dados``/``no_data``.
    """
    parsed = latest.withColumn("_d", L.parse_member_body("body"))
    flat = parsed.select(
        "member_key", "response_id", "fetched_at", "file_name",
        F.col("_d").isNotNull().alias("_has_data"),
        *[c.alias(n) for c, n in zip(L.flatten_member(F.col("_d")), MEMBER_COLUMNS)],
    )
    cleaned = clean_member_values(flat)
    annotated = annotate(cleaned, member_contract(), coerce=WHOLE_NUMBER_COLUMNS)
    no_data = F.array(F.struct(F.lit("dados").alias("column_name"), F.lit("no_data").alias("check_name")))
    return annotated.withColumn(
        "_violations", F.when(F.col("_has_data"), F.col("_violations")).otherwise(no_data)
    )


def member_rows(annotated: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Accepted documents as raw member rows with lineage columns."""
    return keep_where(annotated, F.size("_violations") == 0).select(
        *MEMBER_COLUMNS,
        F.col("file_name").alias("arquivo_origem"),
        F.lit(load_ts).cast("timestamp_ntz").alias("data_carga"),
    )


def member_violations(annotated: DataFrame) -> DataFrame:
    """One row per failed check: member_key, column_name, check_name."""
    return annotated.select("member_key", F.inline("_violations"))


def member_ingest(responses: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Latest landed member documents as the cleaned, validated raw member table."""
    return member_rows(annotate_member_documents(member_landing_latest(responses, keep_file_name=True)), load_ts)


def member_contract_report(responses: DataFrame) -> DataFrame:
    return member_violations(annotate_member_documents(member_landing_latest(responses, keep_file_name=True)))


# Roster


def roster_ingest(pages: DataFrame) -> DataFrame:
    """Every listed member id with the attributes of its latest listing
    (greatest page fetched_at, then page_id) and first and last sighting."""
    listings = L.roster_listings(pages).where(F.col("id").isNotNull())
    attrs = ["nome", "sigla_partido", "sigla_uf", "email", "id_legislatura"]
    return listings.groupBy("id").agg(
        F.max_by(F.struct(*attrs), F.struct("fetched_at", "page_id", "position")).alias("_a"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    ).select(
        "id", "_a.nome", "_a.sigla_partido", "_a.sigla_uf", "_a.id_legislatura", "_a.email",
        "first_seen", "last_seen",
    )


def roster_skipped_pages(pages: DataFrame) -> DataFrame:
    """Roster pages that are not used, with their status and why."""
    dados = F.from_json("body", L.ROSTER_ENVELOPE)["dados"]
    reason = (
        F.when(~is_success("status"), F.concat(F.lit("http_status_"), F.col("status").cast("string")))
        .when(~L.landed_flag("status", "body"), F.lit("body_not_json_object"))
        .when(dados.isNull(), F.lit("dados_not_a_list"))
    )
    return pages.select("page_id", "url", "status", "fetched_at", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def member_fetch_backlog(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Roster ids without a landed detail document, with their last sighting."""
    landed = member_landing_latest(responses).select(F.col("member_key").alias("id"))
    return roster_ingest(pages).join(landed, "id", "left_anti").select("id", "last_seen")


def landing_status_summary(responses: DataFrame) -> DataFrame:
    """Fetch counts per month, HTTP status and landing outcome, with the
    number of distinct member keys."""
    return responses.select(
        F.trunc(F.col("fetched_at").cast("date"), "month").alias("month"),
        "status",
        L.landing_outcome("status", "body").alias("outcome"),
        leading_digits_key("file_name").alias("member_key"),
    ).groupBy("month", "status", "outcome").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("member_key").alias("members"),
    )


# Member history


def member_text(responses: DataFrame) -> DataFrame:
    """Name and description text of every member document, cleaned."""
    flat = L.member_documents_flat(responses)
    pick = {
        "nome_civil": "nomeCivil",
        "nome_eleitoral": "ultimoStatus.nomeEleitoral",
        "municipio_nascimento": "municipioNascimento",
        "descricao_status": "ultimoStatus.descricaoStatus",
    }
    return flat.select("response_id", *[clean_text(F.col(f"`{src}`")).alias(out) for out, src in pick.items()])


def party_runs(responses: DataFrame) -> DataFrame:
    """Runs of equal party and status in each member's document history,
    numbered by ``run`` in document order.

    Per member, documents are ordered by fetched_at then response_id; a new
    run starts where party or status differs (null equals null) from the
    previous document.
    """
    docs = keep_where(L.member_documents_flat(responses).select(
        "id", "fetched_at", "response_id",
        F.col("`ultimoStatus.siglaPartido`").alias("sigla_partido"),
        F.col("`ultimoStatus.situacao`").alias("situacao"),
    ), F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy("fetched_at", "response_id")
    prev_party = F.lag("sigla_partido").over(w)
    prev_status = F.lag("situacao").over(w)
    first = F.row_number().over(w) == 1
    starts = docs.withColumn(
        "_new",
        (first | ~prev_party.eqNullSafe(F.col("sigla_partido")) | ~prev_status.eqNullSafe(F.col("situacao"))).cast("int"),
    ).withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("id", F.col("_run").alias("run")).agg(
        F.min("fetched_at").alias("valid_from"),
        F.first("sigla_partido").alias("sigla_partido"),
        F.first("situacao").alias("situacao"),
        F.count(F.lit(1)).alias("documents"),
    )


def member_party_history(responses: DataFrame) -> DataFrame:
    """Each run of equal party and status, and when the next one began."""
    wr = Window.partitionBy("id").orderBy("run")
    return party_runs(responses).select(
        "id", "valid_from", F.lead("valid_from").over(wr).alias("valid_to"),
        "sigla_partido", "situacao", "documents",
    )


def party_switchers(history: DataFrame) -> DataFrame:
    """Members whose runs show at least two distinct non-null parties."""
    party = F.col("sigla_partido")
    return history.groupBy("id").agg(
        F.array_sort(F.collect_set(party)).alias("parties"),
        F.min_by(party, F.when(party.isNotNull(), F.col("valid_from"))).alias("first_party"),
        F.max_by(party, F.when(party.isNotNull(), F.col("valid_from"))).alias("last_party"),
        F.count(F.lit(1)).alias("runs"),
    ).where(F.size("parties") >= 2)


# Alignment


ALIGNMENT_COLUMNS = ["id", "afavor", "n", "total", "trimestre", "perc_governismo", "arquivo_origem", "data_carga"]


def _records_with_id(records: Column) -> Column:
    return F.filter(F.map_values(records), lambda r: whole_number(r["id"]).isNotNull())


def _bad_record(r: Column) -> Column:
    return whole_number(r["afavor"]).isNull() | whole_number(r["n"]).isNull() | r["total"].try_cast("double").isNull()


def gate_documents(docs: DataFrame) -> DataFrame:
    """Parsed documents with their date set and gate verdict, computed inside
    each document's row: grid rows are (records with an id) times (dates in
    the document's date set), bad rows those with a null afavor, n or total."""
    parsed = L.alignment_documents(docs).withColumn("_dates", L.document_dates(F.col("records")))
    with_id = _records_with_id(F.col("records"))
    n_dates = F.size(F.col("_dates"))
    grid_rows = F.when(F.col("usable"), F.size(with_id) * n_dates).otherwise(0).cast("bigint")
    bad_rows = F.when(F.col("usable"), F.size(F.filter(with_id, _bad_record)) * n_dates).otherwise(0).cast("bigint")
    return parsed.withColumns({"grid_rows": grid_rows, "bad_rows": bad_rows}).withColumn(
        "accepted", F.col("usable") & (F.col("bad_rows") == 0)
    )


def alignment_batch_gate(docs: DataFrame) -> DataFrame:
    """Per document: usable, grid rows, bad rows and whether it loads."""
    return gate_documents(docs).select("doc_id", "usable", "grid_rows", "bad_rows", "accepted")


def alignment_rows(grid: DataFrame) -> DataFrame:
    """Grid rows in the raw alignment layout, with document lineage."""
    return grid.select(
        "id", "afavor", "n", "total", "trimestre", "perc_governismo",
        F.col("doc_id").cast("string").alias("arquivo_origem"),
        F.col("fetched_at").cast("timestamp_ntz").alias("data_carga"),
    )


def alignment_ingest(docs: DataFrame) -> DataFrame:
    """Raw long alignment rows of every accepted document, each document
    giving its own dense grid."""
    return rows_of_gated(gate_documents(docs))


def rows_of_gated(gated: DataFrame) -> DataFrame:
    """Raw alignment rows of the accepted documents among gated ones."""
    return alignment_rows(L.grid_from_documents(keep_where(gated, F.col("accepted"))))


def alignment_rejected_documents(docs: DataFrame) -> DataFrame:
    """Alignment documents that load no rows, with why."""
    return rejected_of_gated(gate_documents(docs))


def rejected_of_gated(gated: DataFrame) -> DataFrame:
    """The rejected documents among gated ones, with why."""
    return keep_where(gated, ~F.col("accepted")).select(
        "doc_id", "url", "status", "fetched_at",
        F.when(~F.col("usable"), F.lit("not_usable")).otherwise(F.lit("null_counts")).alias("reason"),
        "bad_rows",
    )


def alignment_landing_latest(docs: DataFrame) -> DataFrame:
    """Per url, the landed document with the greatest fetched_at, then doc_id."""
    landed = docs.where(L.landed_flag("status", "body")).select("url", "doc_id", "fetched_at", "body")
    return latest_by_key(landed, ["url"], ["fetched_at", "doc_id"], ["doc_id", "fetched_at", "body"])


def member_dimension_from_landing(responses: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Member profile rows built from the raw member rows of landed documents,
    where ``redesocial`` is a list and impossible dates become null."""
    from plenaria.plans.profile import profile_from_member_rows

    return profile_from_member_rows(member_ingest(responses, load_ts))



# Staged CSV files


def staged_member_lines(files: DataFrame) -> DataFrame:
    """Staged CSV data lines bound by header name to the 32 member columns;
    absent columns are null and unknown ones are ignored."""
    from plenaria.sources.staged_csv import bound_lines

    lines = bound_lines(files)
    return lines.select(
        "file_id", "file_name", "line_no",
        leading_digits_key("file_name").alias("member_key"),
        F.col("fields").isNull().alias("_ambiguous"),
        *[F.try_element_at(F.col("fields"), F.lit(c)).alias(c) for c in MEMBER_COLUMNS],
    )


def annotate_staged_lines(files: DataFrame) -> DataFrame:
    """Clean, convert and check every staged line; ``redesocial`` stays the
    list text as written."""
    lines = staged_member_lines(files)
    cleaned = clean_member_values(lines.withColumnRenamed("redesocial", "_links")).withColumnRenamed("_links", "redesocial")
    annotated = annotate(cleaned, member_contract("string"), coerce=WHOLE_NUMBER_COLUMNS)
    no_key = F.array(F.struct(F.lit("file_name").alias("column_name"), F.lit("no_member_key").alias("check_name")))
    twice = F.array(F.struct(F.lit("header").alias("column_name"), F.lit("repeated_name").alias("check_name")))
    return annotated.withColumn(
        "_violations",
        F.when(F.col("_ambiguous"), twice)
        .when(F.col("member_key").isNull(), F.array_union(no_key, F.col("_violations")))
        .otherwise(F.col("_violations")),
    ).drop("_ambiguous")


def staged_file_verdicts(annotated: DataFrame) -> DataFrame:
    """Per staged file: whether any line fails, and every failed check."""
    return annotated.groupBy("file_id", "file_name").agg(
        F.max((F.size("_violations") > 0).cast("int")).alias("_bad"),
        F.array_distinct(F.flatten(F.collect_list("_violations"))).alias("violations"),
    ).withColumn("rejected", F.col("_bad") == 1).drop("_bad")


def member_staged_load(files: DataFrame, load_ts: dt.datetime = DEFAULT_LOAD_TS) -> DataFrame:
    """Rows of every staged file whose lines all pass; a file with any failing
    line, or without a member key in its name, is rejected whole."""
    annotated = annotate_staged_lines(files)
    bad_files = annotated.where(F.size("_violations") > 0).select("file_id").distinct()
    return annotated.join(bad_files, "file_id", "left_anti").select(
        *MEMBER_COLUMNS,
        F.col("file_name").alias("arquivo_origem"),
        F.lit(load_ts).cast("timestamp_ntz").alias("data_carga"),
    )
