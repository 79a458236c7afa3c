"""Structured Streaming versions of the landing and alignment ingest.

All three jobs read a folder of Parquet files as a stream.  Progress and results lie
under one state folder, so a restart, of the stream or of the whole application,
neither loses nor repeats rows:

* :func:`member_landing_stream` adds each micro-batch's newest document per member
  key, and picks the newest of all on reading.  So whatever order or batching the
  rows arrive in, the result is the same.
* :func:`alignment_ingest_stream` parses and gates each document once and writes
  its rows or its rejection.
* :func:`alignment_docs_stream_dedup` keeps, in streaming state, the earliest copy
  and the copy count per (url, body).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.config import apply_recommended_conf
from plenaria.operators.latest import latest_by_key
from plenaria.plans import ingest
from plenaria.streaming.outputs import BatchFiles

MEMBER_SCHEMA = "member_key long, response_id long, fetched_at timestamp_ntz, body string"
ALIGNMENT_SCHEMA = (
    "id long, afavor long, n long, total double, trimestre string, perc_governismo double, "
    "arquivo_origem string, data_carga timestamp_ntz"
)
COPIES_SCHEMA = "url string, body_sha256 string, doc_id long, fetched_at timestamp_ntz, copies long"


def _source(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    apply_recommended_conf(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _drain(stream: DataFrame, files: BatchFiles, outputs: Callable[[DataFrame], dict[str, DataFrame]], mode: str = "append") -> None:
    """Run the stream until its source is drained, writing the outputs of each batch."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        files.write(batch_id, **outputs(batch))

    query = (
        stream.writeStream.outputMode(mode).foreachBatch(per_batch)
        .option("checkpointLocation", files.progress).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def member_landing_stream(
    spark: SparkSession, source_path: str, schema, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The newest landed document per member key.  Responses that cannot land are
    written as ``rejects``."""
    files = BatchFiles(spark, state)

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        return {"landed": ingest.member_landing_latest(batch), "rejects": ingest.member_rejected_responses(batch)}

    _drain(_source(spark, source_path, schema, max_files_per_trigger), files, outputs)
    landed = files.read("landed", MEMBER_SCHEMA)
    return latest_by_key(landed, ["member_key"], ["fetched_at", "response_id"]).select(*ingest.LATEST_COLUMNS)


def alignment_ingest_stream(
    spark: SparkSession, source_path: str, schema, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The raw alignment rows of every accepted document.  Documents that load no
    rows are written as ``rejects``, with why."""
    files = BatchFiles(spark, state)

    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        gated = ingest.gate_documents(batch).drop("body").checkpoint(eager=True)
        return {"rows": ingest.rows_of_gated(gated), "rejects": ingest.rejected_of_gated(gated)}

    _drain(_source(spark, source_path, schema, max_files_per_trigger), files, outputs)
    return files.read("rows", ALIGNMENT_SCHEMA)


def alignment_docs_stream_dedup(
    spark: SparkSession, source_path: str, schema, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per distinct (url, body): the earliest copy by fetched_at then
    doc_id, and the number of copies.  State is kept for every distinct document,
    so a copy arriving late, even before its earliest copy, still gives the same
    final rows."""
    files = BatchFiles(spark, state)
    # State is keyed by a digest, so it does not hold the documents.
    docs = _source(spark, source_path, schema, max_files_per_trigger)
    copies = docs.groupBy("url", F.sha2("body", 256).alias("body_sha256")).agg(
        F.min(F.struct("fetched_at", "doc_id")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    running = copies.select("url", "body_sha256", "_first.doc_id", "_first.fetched_at", "copies")
    _drain(running, files, lambda batch: {"copies": batch}, mode="update")
    # Each batch holds the running state of the groups it touched; the larger
    # count is the newer state.
    latest = latest_by_key(files.read("copies", COPIES_SCHEMA), ["url", "body_sha256"], ["copies"])
    return latest.select("doc_id", "url", "fetched_at", "copies")
