"""Facts that were published for the wrong member because the crosswalk has
changed since their load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plenaria.functions.scalars import trimmed_int
from plenaria.plans.warehouse import alignment_typed


def _mapping(crosswalk: DataFrame, *more: str) -> DataFrame:
    """Distinct known pairs of alignment id and chamber id."""
    ids = [trimmed_int("id_parlamentar_voz").alias("alignment_id"), trimmed_int("id_parlamentar").alias("id")]
    return crosswalk.select(*more, *ids).where("alignment_id IS NOT NULL AND id IS NOT NULL").distinct()


def loads_in_force(alignment_loads: DataFrame, crosswalk_loads: DataFrame) -> DataFrame:
    """Per alignment load (``data_carga``) the newest crosswalk load that is not
    after it (``in_force``).  Loads older than every crosswalk are left out.

    Both tables have one row per load, so one ordered pass over them is small."""
    every = alignment_loads.select("data_carga", F.lit(None).cast("timestamp_ntz").alias("crosswalk")).union(
        crosswalk_loads.select("data_carga", "data_carga")
    )
    order = Window.orderBy("data_carga", F.col("crosswalk").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = every.withColumn("in_force", F.last("crosswalk", ignorenulls=True).over(order))
    return placed.where("crosswalk IS NULL AND in_force IS NOT NULL").select("data_carga", "in_force")


def alignment_corrections(alignment_raw: DataFrame, crosswalk_loads: DataFrame, crosswalk_raw: DataFrame) -> DataFrame:
    """Quarterly facts to ``withdraw``, because only the crosswalk in force at the
    time of their load gives them, or to ``add``, because only today's does.

    Each pair of ids is marked with the versions that hold it, and one join derives
    the facts of both.  Pairs of members whose mappings never changed take part,
    since another alignment id may give the same fact."""
    versions = crosswalk_loads.select("data_carga").distinct()
    forced = loads_in_force(alignment_raw.select("data_carga").distinct(), versions).checkpoint(eager=True)
    used = forced.select("in_force").distinct()
    then = _mapping(crosswalk_loads, "data_carga").withColumnRenamed("data_carga", "in_force").join(used, "in_force", "left_semi")
    # Today's mapping beside each version: a few versions times one row per id.
    now = used.crossJoin(_mapping(crosswalk_raw))
    marked = then.withColumns({"published": F.lit(True), "due": F.lit(False)}).unionByName(
        now.withColumns({"published": F.lit(False), "due": F.lit(True)})
    ).groupBy("in_force", "alignment_id", "id").agg(F.max("published").alias("published"), F.max("due").alias("due"))
    values = alignment_typed(alignment_raw).where("perc_governismo_trimestre IS NOT NULL").select(
        F.col("id").alias("alignment_id"), "trimestre", "perc_governismo_trimestre", "data_carga"
    ).distinct()
    facts = values.join(forced, "data_carga").join(marked, ["in_force", "alignment_id"]).groupBy(
        "id", "trimestre", "perc_governismo_trimestre", "data_carga"
    ).agg(F.max("published").alias("published"), F.max("due").alias("due"))
    return facts.where("published != due").select(
        "id", "trimestre", "perc_governismo_trimestre", "data_carga",
        F.when(F.col("published"), "withdraw").otherwise("add").alias("correction"),
    )
