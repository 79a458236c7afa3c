"""The stored warehouse, kept up to date without building it anew.

A load is all raw alignment rows with one ``data_carga``.  Each run finds

* the loads that no earlier run has processed, however old they are, and
* the alignment ids whose chamber ids in the crosswalk have changed since,

derives only their facts, and adds these as one batch to the stored fact tables.
Stored rows are never written again: for an id whose mapping changed, the batch also
withdraws what earlier batches say about it.  Both marts are then published anew over
the committed batches.

A fact belongs to one load and one alignment id, so the batches together hold exactly
what one full build gives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plenaria.config import apply_recommended_conf, ensure_layer
from plenaria.plans import warehouse as wh
from plenaria.sinks.batches import BATCH, BatchLog, committed, write_batch
from plenaria.sinks.tables import write_table

LOAD = "data_carga"
FACTS = ("alignment_overall_fact", "alignment_quarterly_fact")
MARTS = ("alignment_overall_mart", "alignment_quarterly_mart")


@dataclass(frozen=True)
class StoredWarehouse:
    """Names of the tables of one stored warehouse; ``suffix`` keeps several apart."""

    suffix: str = ""

    def table(self, model: str) -> str:
        return f"{wh.MODELS_BY_NAME[model].layer}.{model}{self.suffix}"

    @property
    def loads(self) -> str:
        return f"silver.processed_loads{self.suffix}"

    @property
    def mapping(self) -> str:
        """Chamber ids of each alignment id whose mapping changed, by batch."""
        return f"silver.applied_crosswalk{self.suffix}"


def facts_sql(spark: SparkSession, stored: StoredWarehouse, name: str, last: int) -> str:
    """SQL for the facts of the batches up to ``last``.

    Two alignment ids of one member may give the same overall fact, which counts
    once."""
    table = stored.table(name)
    columns = ", ".join(c for c in spark.table(table).columns if c not in (BATCH, "alignment_id"))
    distinct = "DISTINCT" if name == "alignment_overall_fact" else ""
    return f"""(SELECT {distinct} {columns} FROM {table} AS f WHERE {BATCH} <= {last} AND NOT EXISTS (
      SELECT 1 FROM {stored.mapping} AS m
      WHERE m.alignment_id = f.alignment_id AND m.{BATCH} > f.{BATCH} AND m.{BATCH} <= {last}))"""


def publish_marts(spark: SparkSession, stored: StoredWarehouse, last: int) -> None:
    """Gold views over the dimension and the fact batches up to ``last``."""
    ensure_layer(spark, "gold")
    for name in MARTS:
        inputs = wh.MODELS_BY_NAME[name].inputs
        names = {i: facts_sql(spark, stored, i, last) if i in FACTS else stored.table(i) for i in inputs}
        spark.sql(f"CREATE OR REPLACE VIEW {stored.table(name)} AS {wh.MODELS_BY_NAME[name].sql.format(**names)}")


def facts(spark: SparkSession, stored: StoredWarehouse, name: str) -> DataFrame:
    """The committed rows of a stored fact table."""
    return spark.sql(f"SELECT * FROM {facts_sql(spark, stored, name, BatchLog(spark, stored.loads).last())}")


def changed_mappings(crosswalk: DataFrame, stored: StoredWarehouse, last: int) -> DataFrame:
    """``alignment_id`` and ``chamber_ids`` where they differ from what the batches
    up to ``last`` were built with.  A chamber id stands as often as the crosswalk
    lists it, and an id that lost its mapping has none."""
    spark = crosswalk.sparkSession
    # Nulls join no fact by themselves but give one without a member, so they count.
    listed = F.array_sort(F.collect_list(F.coalesce(F.col("id_deputado_congresso").cast("string"), F.lit(""))))
    now = crosswalk.where("id_deputado_radar IS NOT NULL").groupBy(F.col("id_deputado_radar").alias("alignment_id")).agg(
        listed.alias("chamber_ids")
    )
    if not last:
        return now
    known = spark.table(stored.mapping).where(F.col(BATCH) <= last).groupBy("alignment_id").agg(
        F.max_by("chamber_ids", BATCH).alias("before")
    )
    none = F.array().cast("array<string>")
    both = now.join(known, "alignment_id", "full").select(
        "alignment_id", F.coalesce("chamber_ids", none).alias("chamber_ids"), F.coalesce("before", none).alias("before")
    )
    return both.where("chamber_ids != before").drop("before")


def derived_facts(name: str, alignment: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Rows of a fact model with the ``alignment_id`` that each comes from."""
    both_ids = F.struct(F.col("id_deputado_radar").alias("alignment_id"), F.col("id_deputado_congresso").alias("id"))
    rows = wh.model_frame(
        alignment.sparkSession, name, alignment_typed=wh.alignment_typed(alignment),
        member_crosswalk=crosswalk.withColumn("id_deputado_congresso", both_ids),
    )
    return rows.select("id.*", *[c for c in rows.columns if c != "id"])


def rows_to_derive(alignment_raw: DataFrame, new: DataFrame, changed: DataFrame | None) -> DataFrame:
    """Raw rows of the ``new`` loads, and those of the alignment ids in ``changed``
    from all other loads.

    Loads and ids are few beside the raw rows.  They are broadcast, so that the raw
    rows are picked where they are read and never shuffled for it."""
    loads, same_load = F.broadcast(new), alignment_raw[LOAD].eqNullSafe(new[LOAD])
    rows = alignment_raw.join(loads, same_load, "left_semi")
    if changed is None:
        return rows
    ids, same_id = F.broadcast(changed.select("alignment_id")), F.col("id") == F.col("alignment_id")
    return rows.union(alignment_raw.join(loads, same_load, "left_anti").join(ids, same_id, "left_semi"))


def refresh_warehouse(member_raw: DataFrame, alignment_raw: DataFrame, crosswalk_raw: DataFrame, stored: StoredWarehouse) -> int:
    """Bring the stored warehouse up to date with the raw tables and publish the
    marts.  Returns the number of loads added.

    A run that stopped anywhere can simply be started again: its batch is
    replaced until it is committed."""
    spark = alignment_raw.sparkSession
    apply_recommended_conf(spark)
    log = BatchLog(spark, stored.loads)
    last = log.last()
    crosswalk = wh.member_crosswalk(crosswalk_raw)
    new = log.new_keys(alignment_raw, LOAD).checkpoint(eager=True)
    changed = changed_mappings(crosswalk, stored, last).checkpoint(eager=True)
    added, remapped = new.count(), not changed.isEmpty()
    if added or remapped or not last:
        rows = rows_to_derive(alignment_raw, new, changed if last and remapped else None)
        last += 1
        for name in FACTS:
            write_batch(derived_facts(name, rows, crosswalk), stored.table(name), last)
        write_batch(changed, stored.mapping, last)
        log.commit(new, last)
    write_table(wh.member_profile(member_raw), stored.table("member_dimension"))
    publish_marts(spark, stored, last)
    return added


def append_loads(
    earlier: str, sources: DataFrame, key: str, rows_of: Callable[[DataFrame], DataFrame], name: str
) -> DataFrame:
    """Append the rows that ``rows_of`` makes from ``sources`` to the raw table
    ``earlier`` and return all rows.

    ``earlier`` is only read: the new rows are a batch of table ``name``.
    Sources whose ``key`` an earlier run has processed are left out, so a
    repeated run adds nothing.  Raises if the columns differ."""
    spark = sources.sparkSession
    columns = spark.table(earlier).columns
    log = BatchLog(spark, f"{name}_sources")
    new = log.new_keys(sources, key).checkpoint(eager=True)
    rows = rows_of(sources.join(new, sources[key].eqNullSafe(new[key]), "left_semi"))
    if set(columns) != set(rows.columns):
        raise ValueError(f"cannot append to {earlier}: columns differ: {sorted(set(columns) ^ set(rows.columns))}")
    last = log.last()
    if not last or not new.isEmpty():
        last += 1
        write_batch(rows, name, last)
        log.commit(new, last)
    listed = ", ".join(f"`{c}`" for c in columns)
    return spark.sql(f"SELECT {listed} FROM {earlier} UNION ALL SELECT {listed} FROM {committed(spark, name, last)}")
