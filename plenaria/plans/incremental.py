"""Incremental refresh of the raw member table.

Each run processes only responses that no earlier run has seen, by their ids, so
one that arrives late is not missed whatever its fetch time.  Per member key the
newest landed document decides:

* accepted, it gives the member's row;
* rejected, it takes the row away.

Both outcomes are upserted by member key, so a run adds the rows that changed and
writes no stored row again.  The processed ids are recorded last, and each step can
be repeated, so a run stopped anywhere and started again gives the same table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.config import apply_recommended_conf
from plenaria.plans import ingest
from plenaria.sinks.tables import append_table, read_upserted, upsert_latest


@dataclass(frozen=True)
class IncrementalTables:
    """``outcomes`` holds the newest document's outcome per member key."""

    outcomes: str
    processed: str


def refresh_members(
    spark: SparkSession, responses: DataFrame, tables: IncrementalTables, load_ts: dt.datetime
) -> DataFrame:
    """Run one incremental refresh over ``responses``; return the raw member rows."""
    apply_recommended_conf(spark)
    todo = responses
    if spark.catalog.tableExists(tables.processed):
        todo = responses.join(spark.table(tables.processed), "response_id", "left_anti")
    latest = ingest.member_landing_latest(todo, keep_file_name=True)
    outcomes = ingest.annotate_member_documents(latest).select(
        "member_key", "fetched_at", "response_id", (F.size("_violations") == 0).alias("accepted"),
        *ingest.MEMBER_COLUMNS, F.col("file_name").alias("arquivo_origem"),
        F.lit(load_ts).cast("timestamp_ntz").alias("data_carga"),
    )
    seen = todo.select("response_id").checkpoint(eager=True)
    by = ["member_key"], ["fetched_at", "response_id"]
    upsert_latest(outcomes, tables.outcomes, *by)
    append_table(seen, tables.processed)
    return read_upserted(spark, tables.outcomes, *by).where("accepted").select(
        *ingest.MEMBER_COLUMNS, "arquivo_origem", "data_carga"
    )
