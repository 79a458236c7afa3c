"""Connected components of the id crosswalk.

The crosswalk is a bipartite graph between alignment-site ids (``radar``)
and chamber ids (``congresso``).  Components are found by min-label
propagation with DataFrame joins and partial aggregations: every node starts
with a label, each round a node takes the least label among itself and its
neighbours, until no label changes.  The number of rounds is bounded by the
component diameter (1 for a clean one-to-one mapping).  Each round's labels
are written with a reliable checkpoint, which cuts the lineage and lets a
lost executor's work be recovered from the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plenaria.functions.scalars import trimmed_int
from plenaria.functions.text import strip_whitespace


def crosswalk_components(crosswalk: DataFrame) -> DataFrame:
    """One row per node on an edge: node_kind, node_id, component_id (the
    smallest congresso id in its component) and component_size."""
    edges = crosswalk.where(
        F.col("id_deputado_radar").isNotNull() & F.col("id_deputado_congresso").isNotNull()
    ).select(
        F.col("id_deputado_radar").alias("r"), F.col("id_deputado_congresso").alias("c")
    ).distinct().checkpoint(eager=True)

    # Chamber nodes label themselves; alignment nodes take their least chamber id.
    labels_c = edges.select(F.col("c").alias("node"), F.col("c").alias("label")).distinct()
    rounds = 0
    while True:
        rounds += 1
        labels_r = edges.join(labels_c, edges.c == labels_c.node).groupBy(F.col("r").alias("node")).agg(
            F.min("label").alias("label")
        )
        new_c = edges.join(labels_r, edges.r == labels_r.node).groupBy(F.col("c").alias("node")).agg(
            F.min("label").alias("label")
        )
        new_c = new_c.join(labels_c.withColumnRenamed("label", "old"), "node").select(
            "node", F.least("label", "old").alias("label"), "old"
        )
        new_c = new_c.checkpoint(eager=True)
        changed = new_c.where(F.col("label") != F.col("old")).limit(1).count()
        labels_c = new_c.select("node", "label")
        if changed == 0:
            break

    labels_r = edges.join(labels_c, edges.c == labels_c.node).groupBy(F.col("r").alias("node")).agg(
        F.min("label").alias("label")
    )
    nodes = labels_c.select(F.lit("congresso").alias("node_kind"), F.col("node").alias("node_id"), "label").unionByName(
        labels_r.select(F.lit("radar").alias("node_kind"), F.col("node").alias("node_id"), "label")
    )
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "label").select(
        "node_kind", F.col("node_id").cast("int"), F.col("label").cast("int").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )


def crosswalk_changes(loads: DataFrame) -> DataFrame:
    """Compare each full load of the crosswalk with the one before it.

    One row per alignment id and load that differ: ``added`` or ``removed``
    when only the later or only the earlier load lists the id, ``remapped``
    when its set of chamber ids changed."""
    listed = loads.select(
        trimmed_int("id_parlamentar_voz").alias("id_deputado_radar"),
        trimmed_int("id_parlamentar").alias("chamber_id"), "data_carga",
    )
    # One row per load: few, however large the loads are.
    dates = loads.select("data_carga").distinct()
    pairs = dates.select("data_carga", F.lag("data_carga").over(Window.orderBy("data_carga")).alias("previous_load"))
    pairs = pairs.where("previous_load is not null")
    ids = listed.where("id_deputado_radar is not null").groupBy("id_deputado_radar", "data_carga").agg(
        F.array_sort(F.collect_set("chamber_id")).alias("ids")
    )
    new = ids.withColumnRenamed("ids", "new").join(pairs, "data_carga")
    old = ids.select("id_deputado_radar", F.col("data_carga").alias("previous_load"), F.col("ids").alias("old"))
    old = old.join(pairs, "previous_load")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("remapped")
    none = F.array().cast("array<int>")
    return (
        new.join(old, ["id_deputado_radar", "data_carga", "previous_load"], "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "id_deputado_radar", "data_carga", "previous_load", change.alias("change"),
            F.coalesce("old", none).alias("old_ids"), F.coalesce("new", none).alias("new_ids"),
        )
    )


def crosswalk_email_check(crosswalk: DataFrame, member_raw: DataFrame) -> DataFrame:
    """Check each mapping against the members' e-mail addresses.

    Per pair of alignment id and chamber id: ``email_ids``, the members with an
    address of the mapping; ``verdict``, which is ``confirmed`` if the chamber id
    is among them, ``missing`` if there is none to compare, ``contradicted`` if it
    is another, and ``unknown`` if no member has the address; and
    ``suggested_id``, the member to map to instead, if just one is possible.

    Members are listed once per address, and mappings look their addresses up
    there, so an address that many share is not multiplied."""

    def address(column: str) -> Column:
        text = F.lower(strip_whitespace(column))
        return F.when(text != "", text)

    own = F.array(address("ultimostatus_email"), address("ultimostatus_gabinete_email"))
    listed = member_raw.where("id IS NOT NULL").select("id", F.explode(own).alias("address")).dropna()
    owners = listed.groupBy("address").agg(F.collect_set("id").alias("ids"))
    pair = ["id_deputado_radar", "id_deputado_congresso"]
    mapped = crosswalk.where("id_deputado_radar IS NOT NULL").select(*pair, address("email").alias("address")).distinct()
    found = mapped.join(owners, "address", "left").groupBy(*pair).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))).alias("email_ids")
    )
    verdict = (
        F.when(F.size("email_ids") == 0, "unknown")
        .when(F.array_contains("email_ids", F.col("id_deputado_congresso").cast("bigint")), "confirmed")
        .when(F.col("id_deputado_congresso").isNull(), "missing")
        .otherwise("contradicted")
    )
    doubtful = F.col("verdict").isin("missing", "contradicted") & (F.size("email_ids") == 1)
    return found.withColumn("verdict", verdict).withColumn("suggested_id", F.when(doubtful, F.col("email_ids")[0]))
