"""Party spells of members, and their alignment within them.

A spell is a stretch of time in which a member's documents name one party.  A
quarter belongs to the spell that holds at the start of its first day.  Spells
and quarters are put on one timeline per member and read off in order, so no
interval is ever compared with every quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def party_spells(runs: DataFrame) -> DataFrame:
    """Each member's spells from its document runs (``id``, ``run``,
    ``valid_from``, ``sigla_partido``): ``id``, ``spell``, ``started_at`` and
    ``party``.  Runs without a party neither begin nor end a spell."""
    order = Window.partitionBy("id").orderBy("run")
    named = runs.where(F.col("sigla_partido").isNotNull())
    marked = named.withColumn("_before", F.lag("sigla_partido").over(order))
    return marked.where(F.col("_before").isNull() | (F.col("_before") != F.col("sigla_partido"))).select(
        "id", F.col("run").alias("spell"), F.col("valid_from").alias("started_at"), F.col("sigla_partido").alias("party")
    )


def party_timeline(spells: DataFrame, latest: DataFrame) -> DataFrame:
    """Spells and quarters of each member in one table.

    A spell's own row has no ``trimestre``.  A quarter's row has its ``value``
    and the spell it belongs to; quarters before the first spell are left out."""
    begins = spells.select(
        "id", F.col("started_at").alias("at"), F.lit(0).alias("kind"), F.struct("spell", "started_at", "party").alias("own"),
        F.lit(None).cast("date").alias("trimestre"), F.lit(None).cast("int").alias("value"),
    )
    quarters = latest.where(F.col("id").isNotNull()).select(
        F.col("id").cast("bigint"), F.col("trimestre").cast("timestamp_ntz").alias("at"), F.lit(1).alias("kind"),
        F.lit(None).cast(begins.schema["own"].dataType).alias("own"), "trimestre",
        F.col("perc_governismo_trimestre").alias("value"),
    )
    # A spell that starts with the quarter holds in it; of spells that start
    # together only the last has any length.
    order = Window.partitionBy("id").orderBy("at", "kind", "own.spell").rowsBetween(Window.unboundedPreceding, 0)
    placed = begins.union(quarters).withColumn("own", F.last("own", ignorenulls=True).over(order))
    return placed.where(F.col("own").isNotNull()).select("id", "own.*", "trimestre", "value")


def party_switch_alignment(timeline: DataFrame) -> DataFrame:
    """One row per spell that follows another, with the number of quarters and
    the mean alignment in both."""
    per_spell = timeline.groupBy("id", "spell", "started_at", "party").agg(
        F.count("trimestre").alias("quarters"), F.avg("value").alias("mean")
    )
    order = Window.partitionBy("id").orderBy("spell")
    return per_spell.select(
        "id",
        F.col("started_at").alias("switched_at"),
        F.lag("party").over(order).alias("old_party"),
        F.col("party").alias("new_party"),
        F.lag("quarters").over(order).alias("quarters_before"),
        F.col("quarters").alias("quarters_after"),
        F.lag("mean").over(order).alias("mean_before"),
        F.col("mean").alias("mean_after"),
    ).where(F.col("old_party").isNotNull())


def party_alignment_shift(timeline: DataFrame) -> DataFrame:
    """Per party and quarter, its members' mean alignment then and in the
    calendar quarter before, and the same for those who were members in both.

    Each value is counted once in its own quarter and once in the next one, so
    both quarters of a party meet in one aggregation."""
    values = timeline.where(F.col("trimestre").isNotNull()).select("id", F.col("party").alias("sigla_partido"), "trimestre", "value")
    now = values.withColumns({"after": F.col("value"), "before": F.lit(None).cast("int")})
    then = values.withColumns({
        "trimestre": F.add_months("trimestre", 3), "after": F.lit(None).cast("int"), "before": F.col("value"),
    })
    per_member = now.union(then).groupBy("sigla_partido", "trimestre", "id").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    return per_member.groupBy("sigla_partido", "trimestre").agg(
        F.count("before").alias("members_before"),
        F.count("after").alias("members_after"),
        F.avg("before").alias("mean_before"),
        F.avg("after").alias("mean_after"),
        F.count_if(both).alias("stayed"),
        F.avg(F.when(both, F.col("before"))).alias("stayed_before"),
        F.avg(F.when(both, F.col("after"))).alias("stayed_after"),
    ).where("members_before > 0 AND members_after > 0")
