"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns the job's result DataFrame.

Jobs that publish models, land documents or write reports do so in the
catalog databases named after their layer (``raw``, ``landing``, ``bronze``,
``silver``, ``gold``, ``quarantine``) and return a DataFrame over what they
wrote.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.config import apply_recommended_conf, lasting_dir, run_dir
from plenaria.operators import quality
from plenaria.plans import analysis, corrections, graph, incremental, ingest, models, refresh, reports, spells
from plenaria.plans import warehouse as wh
from plenaria.sinks import tables as sinks
from plenaria.sources import http, staged_csv
from plenaria.sources import landing as landing_src
from plenaria.sources.tables import read_table, register_source, register_sources, stream_path, table_path
from plenaria.streaming import landing as streams

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    apply_recommended_conf(spark)
    return {n: read_table(spark, tables_dir, n) for n in names}


def _build(spark: SparkSession, tables_dir: str, upto: str | None = None) -> wh.BuildResult:
    apply_recommended_conf(spark)
    sources = register_sources(spark, tables_dir, list(wh.RAW_INPUTS))
    result = wh.build_warehouse(spark, sources, upto=upto)
    if result.tests is not None:
        for row in result.tests.collect():
            level = logging.INFO if row["passed"] else logging.WARNING
            log.log(level, "test %s on %s.%s: %s failures", row["test"], row["model"],
                    row["column_name"], row["failures"])
    return result


# Bronze models, composed in memory.

def member_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.member_profile(_raw(spark, tables_dir, "member_raw")["member_raw"])


def member_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.member_crosswalk(_raw(spark, tables_dir, "crosswalk_raw")["crosswalk_raw"])


def alignment_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.alignment_typed(_raw(spark, tables_dir, "alignment_raw")["alignment_raw"])


# Silver and gold models, published in the catalog.

def member_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir, "member_dimension").table(spark, "member_dimension")


def alignment_overall_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir, "alignment_overall_fact").table(spark, "alignment_overall_fact")


def alignment_quarterly_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir, "alignment_quarterly_fact").table(spark, "alignment_quarterly_fact")


def alignment_overall_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir, "alignment_overall_mart").table(spark, "alignment_overall_mart")


def alignment_quarterly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir, "alignment_quarterly_mart").table(spark, "alignment_quarterly_mart")


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _build(spark, tables_dir).table(spark, "alignment_quarterly_mart")


def stored_warehouse(tables_dir: str) -> refresh.StoredWarehouse:
    """The stored warehouse of one folder of input tables."""
    return refresh.StoredWarehouse(_scoped("silver", "", tables_dir).split(".")[1])


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the facts of alignment loads that have landed since the last run and
    publish the marts; the quarterly mart."""
    raw, stored = _raw(spark, tables_dir, *wh.RAW_INPUTS), stored_warehouse(tables_dir)
    refresh.refresh_warehouse(raw["member_raw"], raw["alignment_raw"], raw["crosswalk_raw"], stored)
    return spark.table(stored.table("alignment_quarterly_mart"))


def warehouse_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir, "member_raw")
    return wh.warehouse_tests(wh.member_profile(raw["member_raw"]))


def _scoped(layer: str, name: str, tables_dir: str) -> str:
    """A table name of its own for each input folder, so state kept for one
    set of inputs never mixes with another's."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{layer}.{name}_{tag}"


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    apply_recommended_conf(spark)
    return read_table(spark, tables_dir, name)


def _dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.member_profile(_read(spark, tables_dir, "member_raw"))


def _quarterly_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.alignment_quarterly_fact(_read(spark, tables_dir, "alignment_raw"), _read(spark, tables_dir, "crosswalk_raw"))


def _overall_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.alignment_overall_fact(_read(spark, tables_dir, "alignment_raw"), _read(spark, tables_dir, "crosswalk_raw"))


def _crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.member_crosswalk(_read(spark, tables_dir, "crosswalk_raw"))


# Helpers for jobs that keep state in the catalog, and warehouse analyses.

def member_by_id(spark: SparkSession, tables_dir: str, member_id: int = 7000000) -> DataFrame:
    return _dimension(spark, tables_dir).where(F.col("id") == F.lit(member_id).cast("bigint"))


def member_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.duplicate_ids(_dimension(spark, tables_dir))


def members_without_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.members_without_alignment(_dimension(spark, tables_dir), _overall_fact(spark, tables_dir))


def alignment_quarterly_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.quarterly_latest(_quarterly_fact(spark, tables_dir))


def alignment_overall_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.overall_latest(_overall_fact(spark, tables_dir))


def member_alignment_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.quarter_over_quarter(alignment_quarterly_latest(spark, tables_dir))


def alignment_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.restatements(_quarterly_fact(spark, tables_dir))


def party_alignment_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = wh.quarterly_mart_from(_dimension(spark, tables_dir), _quarterly_fact(spark, tables_dir))
    return analysis.party_alignment_quarterly(mart)


def party_cohesion_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    mart = wh.quarterly_mart_from(_dimension(spark, tables_dir), _quarterly_fact(spark, tables_dir))
    return analysis.party_cohesion_quarterly(mart)


def party_alignment_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.party_alignment_overall(alignment_overall_latest(spark, tables_dir), _dimension(spark, tables_dir))


def state_alignment_quarterly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.state_alignment_quarterly(alignment_quarterly_latest(spark, tables_dir), _dimension(spark, tables_dir))


def top_aligned_per_party(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return analysis.top_aligned_per_party(alignment_overall_latest(spark, tables_dir), _dimension(spark, tables_dir), k)


def member_alignment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.alignment_trend(alignment_quarterly_latest(spark, tables_dir), _dimension(spark, tables_dir))


def alignment_party_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.party_outliers(alignment_quarterly_latest(spark, tables_dir), _dimension(spark, tables_dir))


def alignment_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.quantiles_approx(_quarterly_fact(spark, tables_dir))


def distinct_members_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.distinct_members_approx(_quarterly_fact(spark, tables_dir))


def alignment_unmapped_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.unmapped_ids(_read(spark, tables_dir, "alignment_raw"), _crosswalk(spark, tables_dir))


def crosswalk_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.crosswalk_fanout(_crosswalk(spark, tables_dir))


def crosswalk_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.crosswalk_key_check(_crosswalk(spark, tables_dir))


def crosswalk_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.crosswalk_components(_crosswalk(spark, tables_dir))


def alignment_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analysis.load_summary(_read(spark, tables_dir, "alignment_raw"))


def raw_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.schema_profile(_read(spark, tables_dir, "member_raw"))


def alignment_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.alignment_forecast(alignment_quarterly_latest(spark, tables_dir))


def alignment_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    party = analysis.dimension_pick(
        _dimension(spark, tables_dir), ["partido_atual", "nome_eleitoral_atual"], tie="partido_atual"
    )
    return models.alignment_clusters(alignment_quarterly_latest(spark, tables_dir), party)


def member_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    members = _read(spark, tables_dir, "member_raw")
    path = f"{run_dir(spark, 'member-csv')}/member_raw"
    sinks.write_csv(members, path)
    return sinks.read_csv(spark, path, members.schema)


def raw_table_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data tests of the raw tables' ids, on every row as it was loaded."""
    raw = _raw(spark, tables_dir, *wh.RAW_INPUTS)
    return quality.table_tests(raw, [
        ("member_raw", "id", "not_null"), ("member_raw", "id", "unique"), ("alignment_raw", "id", "not_null"),
        ("crosswalk_raw", "id_parlamentar", "not_null"), ("crosswalk_raw", "id_parlamentar_voz", "not_null"),
    ])


def crosswalk_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment ids that appear, vanish or change chamber ids between loads."""
    return graph.crosswalk_changes(_read(spark, tables_dir, "crosswalk_loads"))


# Landing and ingest.

def member_landing_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _read(spark, tables_dir, "member_responses")
    keyed = ingest.keyed_responses(responses)
    target = _scoped("landing", "member_documents", tables_dir)
    landed = keyed.where(F.col("reject_reason").isNull()).select(*ingest.LATEST_COLUMNS)
    by = ["member_key"], ["fetched_at", "response_id"]
    sinks.upsert_latest(landed, target, *by)
    sinks.write_table(ingest.member_rejected_responses(responses),
                      _scoped("quarantine", "member_responses", tables_dir))
    return sinks.read_upserted(spark, target, *by).select(*ingest.LATEST_COLUMNS)


def alignment_landing_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _read(spark, tables_dir, "alignment_docs")
    target = _scoped("landing", "alignment_documents", tables_dir)
    landed = docs.where(landing_src.landed_flag("status", "body")).select("url", "doc_id", "fetched_at", "body")
    by = ["url"], ["fetched_at", "doc_id"]
    sinks.upsert_latest(landed, target, *by)
    rejected = docs.where(~landing_src.landed_flag("status", "body")).select("doc_id", "url", "status", "fetched_at")
    sinks.write_table(rejected, _scoped("quarantine", "alignment_documents", tables_dir))
    return sinks.read_upserted(spark, target, *by).select("url", "doc_id", "fetched_at", "body")


def member_ingest(spark: SparkSession, tables_dir: str, load_ts: _dt.datetime = ingest.DEFAULT_LOAD_TS) -> DataFrame:
    responses = _read(spark, tables_dir, "member_responses")
    latest = ingest.member_landing_latest(responses, keep_file_name=True)
    annotated = ingest.annotate_member_documents(latest).checkpoint(eager=True)
    report = annotated.where(F.size("_violations") > 0).select(
        "member_key", "response_id", "file_name", "_violations"
    )
    sinks.write_table(report, _scoped("quarantine", "member_documents_rejected", tables_dir))
    target = _scoped("raw", "members", tables_dir)
    sinks.write_table(ingest.member_rows(annotated, load_ts), target)
    return spark.table(target)


def member_contract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = ingest.member_contract_report(_read(spark, tables_dir, "member_responses"))
    target = _scoped("quarantine", "member_contract_violations", tables_dir)
    sinks.write_table(report, target)
    return spark.table(target)


def member_ingest_incremental(
    spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = _dt.datetime(2023, 1, 1),
    load_ts: _dt.datetime = ingest.DEFAULT_LOAD_TS,
) -> DataFrame:
    responses = _read(spark, tables_dir, "member_responses")
    tables = incremental.IncrementalTables(
        outcomes=_scoped("raw", "members_incremental", tables_dir),
        processed=_scoped("landing", "members_incremental_processed", tables_dir),
    )
    incremental.refresh_members(spark, responses.where(F.col("fetched_at") < F.lit(cutoff)), tables, cutoff)
    return incremental.refresh_members(spark, responses.where(F.col("fetched_at") >= F.lit(cutoff)), tables, load_ts)


def member_dimension_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.member_dimension_from_landing(_read(spark, tables_dir, "member_responses"))


def quarterly_mart_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = member_dimension_from_landing(spark, tables_dir)
    rows = ingest.alignment_ingest(_read(spark, tables_dir, "alignment_docs"))
    fact = wh.quarterly_fact_from_typed(wh.alignment_typed(rows), _crosswalk(spark, tables_dir))
    return wh.quarterly_mart_from(dim, fact)


def member_fetch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.member_fetch_backlog(_read(spark, tables_dir, "roster_pages"), _read(spark, tables_dir, "member_responses"))


def landing_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.landing_status_summary(_read(spark, tables_dir, "member_responses"))


def normalize_member_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.member_text(_read(spark, tables_dir, "member_responses"))


def member_party_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.member_party_history(_read(spark, tables_dir, "member_responses"))


def party_switchers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.party_switchers(member_party_history(spark, tables_dir))


def _party_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = ingest.party_runs(_read(spark, tables_dir, "member_responses"))
    return spells.party_timeline(spells.party_spells(runs), alignment_quarterly_latest(spark, tables_dir))


def party_switch_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party switch, with the member's alignment before and after it."""
    return spells.party_switch_alignment(_party_timeline(spark, tables_dir))


def party_alignment_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each party's alignment in consecutive quarters, for all its members and
    for those who stayed."""
    return spells.party_alignment_shift(_party_timeline(spark, tables_dir))


def member_alignment_by_legislature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each member's mean alignment per legislature, weighted by votes."""
    return analysis.alignment_by_legislature(_read(spark, tables_dir, "alignment_docs"), _crosswalk(spark, tables_dir))


def alignment_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published quarterly facts to withdraw or add since the crosswalk changed."""
    raw = _raw(spark, tables_dir, "alignment_raw", "crosswalk_loads", "crosswalk_raw")
    return corrections.alignment_corrections(**raw)


def member_report_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One published report card per member."""
    tables = _build(spark, tables_dir).tables
    return reports.publish_report_cards(spark, tables)


def member_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change in the members' official records."""
    return reports.member_change_log(_read(spark, tables_dir, "member_responses"))


def crosswalk_email_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crosswalk mapping checked against the members' e-mail addresses."""
    return graph.crosswalk_email_check(_crosswalk(spark, tables_dir), _read(spark, tables_dir, "member_raw"))


def roster_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_src.roster_listings(_read(spark, tables_dir, "roster_pages")).drop("fetched_at")


def roster_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _read(spark, tables_dir, "roster_pages")
    sinks.upsert_latest(
        pages.where(landing_src.landed_flag("status", "body")).select("page_id", "url", "fetched_at", "body"),
        _scoped("landing", "roster_pages", tables_dir), ["page_id"], ["fetched_at"],
    )
    sinks.write_table(ingest.roster_skipped_pages(pages), _scoped("quarantine", "roster_pages", tables_dir))
    ids = ingest.roster_ingest(pages)
    path = f"{run_dir(spark, 'roster')}/ids"
    sinks.write_csv(ids, path)
    return sinks.read_csv(spark, path, ids.schema)


def api_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = _read(spark, tables_dir, "roster_pages")
    requests = pages.select(F.col("url").alias("key"), "url").distinct()
    transport = http.ReplayTransport(pages, order=("fetched_at", "page_id"))
    return http.api_fetch(requests, transport)


MEMBER_API_BASE = "https://dadosabertos.assembleia.example/api/v2/deputados/"


def api_fetch_by_key(spark: SparkSession, tables_dir: str, base_url: str = MEMBER_API_BASE) -> DataFrame:
    ids = ingest.roster_ingest(_read(spark, tables_dir, "roster_pages")).select("id")
    transport = http.ReplayTransport(_read(spark, tables_dir, "member_responses"), order=("fetched_at", "response_id"))
    fetched = http.fetch_by_key(ids, base_url, transport)
    fetched = fetched.withColumn("fetched_at", F.current_timestamp().cast("timestamp_ntz")).checkpoint(eager=True)
    ok = fetched.where(F.col("error").isNull())
    sinks.upsert_latest(ok.select(F.col("key").cast("bigint").alias("id"), "url", "fetched_at", "body"),
                        _scoped("landing", "member_fetch", tables_dir), ["id"], ["fetched_at"])
    sinks.write_table(fetched.where(F.col("error").isNotNull()), _scoped("quarantine", "member_fetch", tables_dir))
    return fetched.select(F.col("key").cast("bigint").alias("id"), "url", "status", "body", "error")


def alignment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_src.alignment_records(_read(spark, tables_dir, "alignment_docs"))


def alignment_batch_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.alignment_batch_gate(_read(spark, tables_dir, "alignment_docs"))


def alignment_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = _read(spark, tables_dir, "alignment_docs")
    sinks.upsert_latest(docs.select("doc_id", "url", "status", "fetched_at", "body"),
                        _scoped("landing", "alignment_raw_documents", tables_dir), ["doc_id"], ["fetched_at"])
    # Parse and gate every document once; the quarantine report and the rows
    # both read the checkpointed result.
    gated = ingest.gate_documents(docs).drop("body").checkpoint(eager=True)
    sinks.write_table(ingest.rejected_of_gated(gated), _scoped("quarantine", "alignment_rejected", tables_dir))
    target = _scoped("raw", "alignment", tables_dir)
    sinks.write_table(ingest.rows_of_gated(gated), target)
    return spark.table(target)


def alignment_append_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw alignment rows with those of newly landed documents appended."""
    apply_recommended_conf(spark)
    earlier = register_source(spark, _scoped("raw", "alignment_earlier", tables_dir).split(".")[1], table_path(tables_dir, "alignment_raw"))
    docs = read_table(spark, tables_dir, "alignment_docs")
    return refresh.append_loads(earlier, docs, "doc_id", ingest.alignment_ingest, _scoped("raw", "alignment_appended", tables_dir))


# Staged CSV files.

def staged_file_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_csv.staged_file_keys(_read(spark, tables_dir, "staged_files"))


def staged_csv_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_csv.csv_fields(_read(spark, tables_dir, "staged_files"))


def staged_layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_csv.layout_check(_read(spark, tables_dir, "staged_files"), landing_src.MEMBER_PATHS)


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = staged_csv.header_names(_read(spark, tables_dir, "staged_files")).checkpoint(eager=True)
    clashes = names.groupBy("normalized").agg(F.array_sort(F.collect_set("raw_name")).alias("raw")).where(
        F.size("raw") > 1
    ).collect()
    if clashes:
        detail = "; ".join(f"{r['raw']} -> {r['normalized']!r}" for r in clashes)
        raise ValueError(f"header names collide after normalisation: {detail}")
    return names


def member_staged_load(spark: SparkSession, tables_dir: str, load_ts: _dt.datetime = ingest.DEFAULT_LOAD_TS) -> DataFrame:
    files = _read(spark, tables_dir, "staged_files")
    annotated = ingest.annotate_staged_lines(files).checkpoint(eager=True)
    verdicts = ingest.staged_file_verdicts(annotated)
    sinks.write_table(verdicts.where("rejected"), _scoped("quarantine", "staged_files", tables_dir))
    bad = verdicts.where("rejected").select("file_id")
    rows = annotated.join(bad, "file_id", "left_anti").select(
        *ingest.MEMBER_COLUMNS, F.col("file_name").alias("arquivo_origem"),
        F.lit(load_ts).cast("timestamp_ntz").alias("data_carga"),
    )
    target = _scoped("raw", "members_staged", tables_dir)
    sinks.write_table(rows, target)
    return spark.table(target)


# Streaming.

def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, object]:
    """The input table itself as a file stream: its path and schema."""
    apply_recommended_conf(spark)
    return stream_path(tables_dir, name), read_table(spark, tables_dir, name).schema


def _stream_state(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The folder of a stream's progress and results: one per job and input folder,
    so a restarted application goes on where the last one stopped."""
    return lasting_dir(spark, _scoped("streams", name, tables_dir))


def member_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path, schema = _stream_source(spark, tables_dir, "member_responses")
    return streams.member_landing_stream(spark, path, schema, _stream_state(spark, tables_dir, "member_landing"))


def alignment_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    path, schema = _stream_source(spark, tables_dir, "alignment_docs")
    return streams.alignment_ingest_stream(spark, path, schema, _stream_state(spark, tables_dir, "alignment_ingest"))


def alignment_docs_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    path, schema = _stream_source(spark, tables_dir, "alignment_docs")
    return streams.alignment_docs_stream_dedup(spark, path, schema, _stream_state(spark, tables_dir, "alignment_dedup"))
