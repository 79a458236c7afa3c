"""Analyses over the warehouse: current values, changes, group statistics,
outliers, key checks and load profiles.

The overall and dimension "latest" choices are two partial aggregations (per key
and load, then per key with ``max_by``), so a member or party holding a large
share of rows is reduced map-side before any shuffle.  Quarterly rows are nearly
all of different loads, so there the newest load is found first and joined.
Window functions only run over pre-aggregated rows (one per member and quarter).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plenaria.sources.landing import quarter_entries

# Legislatures last four years; this one began with the year beside it.
A_LEGISLATURE, ITS_FIRST_YEAR = 56, 2019


def quarterly_latest(quarterly_fact: DataFrame) -> DataFrame:
    """Per id and quarter, the value from the most recent load only: the
    greatest value among that load's rows, and how many rows it had.

    The most recent load is found first, so that only its rows are grouped: a
    task never holds a group for every load of its members."""
    newest = quarterly_fact.groupBy(F.col("id").alias("_id"), F.col("trimestre").alias("_trimestre")).agg(
        F.max("data_carga").alias("_data_carga")
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("id", "trimestre", "data_carga")]
    current = quarterly_fact.join(newest.hint("shuffle_hash"), same)
    return current.groupBy("id", "trimestre").agg(
        F.max("data_carga").alias("data_carga"),
        F.max("perc_governismo_trimestre").alias("perc_governismo_trimestre"),
        F.count(F.lit(1)).alias("sources"),
    )


def overall_latest(overall_fact: DataFrame) -> DataFrame:
    """Per id, the overall figures of its most recent load; among several rows
    of that load the greatest (perc, in favour, against)."""
    per_load = overall_fact.groupBy("id", "data_carga").agg(
        F.max(F.struct("perc_governismo", "total_votos_favor_governo", "total_votos_contra_governo")).alias("_best"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return per_load.groupBy("id").agg(
        F.max_by(F.struct("data_carga", "_best", "candidates"), F.col("data_carga")).alias("_l")
    ).select(
        "id", "_l.data_carga",
        F.col("_l._best.perc_governismo").alias("perc_governismo"),
        F.col("_l._best.total_votos_favor_governo").alias("total_votos_favor_governo"),
        F.col("_l._best.total_votos_contra_governo").alias("total_votos_contra_governo"),
        "_l.candidates",
    )


def quarter_over_quarter(latest: DataFrame) -> DataFrame:
    """Change of each member's current value against its previous present
    quarter; the first quarter gives no row."""
    w = Window.partitionBy("id").orderBy("trimestre")
    return latest.select(
        "id", "trimestre",
        F.lag("trimestre").over(w).alias("previous_trimestre"),
        "perc_governismo_trimestre",
        F.lag("perc_governismo_trimestre").over(w).alias("previous_perc"),
    ).where(F.col("previous_trimestre").isNotNull()).withColumn(
        "change", (F.col("perc_governismo_trimestre") - F.col("previous_perc")).cast("int")
    )


def restatements(quarterly_fact: DataFrame) -> DataFrame:
    """Member quarters whose set of values changed between consecutive loads
    holding that member quarter."""
    per_load = quarterly_fact.groupBy("id", "trimestre", "data_carga").agg(
        F.array_sort(F.collect_set("perc_governismo_trimestre")).alias("new_values")
    )
    w = Window.partitionBy("id", "trimestre").orderBy("data_carga")
    return per_load.select(
        "id", "trimestre", "data_carga",
        F.lag("data_carga").over(w).alias("previous_load"),
        F.lag("new_values").over(w).alias("old_values"),
        "new_values",
    ).where(F.col("previous_load").isNotNull() & (F.col("old_values") != F.col("new_values")))


def dimension_pick(
    dimension: DataFrame, attrs: list[str], tie: str, nulls_last: bool = True
) -> DataFrame:
    """Per id, ``attrs`` from its dimension row with the greatest data_carga,
    ties broken by the smallest ``tie`` value (nulls last when asked)."""
    tie_key = F.struct(F.col(tie).isNull(), F.col(tie)) if nulls_last else F.col(tie)
    per_load = dimension.where(F.col("id").isNotNull()).groupBy("id", "data_carga").agg(
        F.min(F.struct(tie_key.alias("_t"), *[F.col(a).alias(a) for a in attrs])).alias("_m")
    )
    out = per_load.groupBy("id").agg(F.max_by(F.col("_m"), F.col("data_carga")).alias("_m"))
    return out.select("id", *[F.col(f"_m.{a}").alias(a) for a in attrs])


def _stats(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("members"),
        F.avg(value).alias("mean_alignment"),
        F.min(value).alias("min_alignment"),
        F.max(value).alias("max_alignment"),
    )


def party_alignment_overall(overall_latest_df: DataFrame, dimension: DataFrame) -> DataFrame:
    party = dimension_pick(dimension, ["partido_atual"], tie="nome_eleitoral_atual", nulls_last=False)
    joined = overall_latest_df.join(party, overall_latest_df["id"].cast("bigint") == party["id"]).select(
        "partido_atual", "perc_governismo"
    )
    return _stats(joined, ["partido_atual"], "perc_governismo")


def alignment_trend(latest: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per member, how their current quarterly alignment moves over time.

    ``slope_per_year`` is the least-squares slope of the value against the
    quarter's date in years (points per year): positive when the member moves
    toward the government.  It is null with fewer than two quarters.  All
    statistics are algebraic aggregates, combined map-side per member, and
    members without a dimension row keep null name and party.
    """
    party = dimension_pick(dimension, ["partido_atual", "nome_eleitoral_atual"], tie="nome_eleitoral_atual", nulls_last=False)
    years = F.year("trimestre") + (F.month("trimestre") - 1) / F.lit(12.0)
    value = F.col("perc_governismo_trimestre").cast("double")
    per_member = latest.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.min("trimestre").alias("first_quarter"),
        F.max("trimestre").alias("last_quarter"),
        F.avg(value).alias("mean_alignment"),
        F.regr_slope(value, years).alias("slope_per_year"),
    )
    return per_member.join(party, per_member["id"].cast("bigint") == party["id"], "left").select(
        per_member["id"], "nome_eleitoral_atual", "partido_atual", "quarters", "first_quarter", "last_quarter",
        "mean_alignment", "slope_per_year",
    )


def party_alignment_quarterly(mart: DataFrame) -> DataFrame:
    return mart.groupBy("partido_atual", "trimestre").agg(
        F.count_distinct("id").alias("members"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("perc_governismo_trimestre").alias("mean_alignment"),
        F.min("perc_governismo_trimestre").alias("min_alignment"),
        F.max("perc_governismo_trimestre").alias("max_alignment"),
    )


def party_cohesion_quarterly(mart: DataFrame, close: float = 10.0) -> DataFrame:
    """How closely each current party's members vote together in a quarter:
    members, rows, mean, population standard deviation (``spread``) and the
    share of rows within ``close`` points of the party-quarter mean.

    The means are one row per party and quarter, which adaptive execution
    measures and broadcasts when small; every statistic is a partial
    aggregation, so a party holding most rows never gathers in one task.
    """
    v = F.col("perc_governismo_trimestre")
    means = mart.groupBy("partido_atual", "trimestre").agg(F.avg(v).alias("_mean")).select(
        F.col("partido_atual").alias("_party"), F.col("trimestre").alias("_quarter"), "_mean"
    )
    cond = F.col("partido_atual").eqNullSafe(F.col("_party")) & (F.col("trimestre") == F.col("_quarter"))
    joined = mart.join(means, cond)
    return joined.groupBy("partido_atual", "trimestre").agg(
        F.count_distinct("id").alias("members"),
        F.count(F.lit(1)).alias("rows"),
        F.max("_mean").alias("mean_alignment"),
        F.stddev_pop(v).alias("spread"),
        F.avg(F.when(F.abs(v - F.col("_mean")) <= close, F.lit(1.0)).otherwise(F.lit(0.0))).alias("share_close"),
    )


def state_alignment_quarterly(latest: DataFrame, dimension: DataFrame) -> DataFrame:
    state = dimension_pick(dimension, ["uf_atual"], tie="uf_atual")
    joined = latest.join(state, latest["id"].cast("bigint") == state["id"]).select(
        "uf_atual", "trimestre", "perc_governismo_trimestre"
    )
    return _stats(joined, ["uf_atual", "trimestre"], "perc_governismo_trimestre")


def top_aligned_per_party(overall_latest_df: DataFrame, dimension: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most aligned members of each current party.

    ``row_number() <= k`` lets Spark insert a partial window group limit
    before the shuffle, so each task forwards at most ``k`` rows per party."""
    attrs = dimension_pick(
        dimension, ["partido_atual", "nome_eleitoral_atual"], tie="nome_eleitoral_atual", nulls_last=False
    )
    joined = overall_latest_df.join(attrs, overall_latest_df["id"].cast("bigint") == attrs["id"]).select(
        attrs["id"], "partido_atual", "nome_eleitoral_atual", "perc_governismo"
    )
    w = Window.partitionBy("partido_atual").orderBy(F.col("perc_governismo").desc(), F.col("id").asc())
    return joined.withColumn("party_rank", F.row_number().over(w)).where(F.col("party_rank") <= k).select(
        "partido_atual", "party_rank", F.col("id").cast("bigint").alias("id"), "nome_eleitoral_atual", "perc_governismo"
    )


def party_outliers(latest: DataFrame, dimension: DataFrame, min_members: int = 5, sds: float = 2.0) -> DataFrame:
    """Members more than ``sds`` population standard deviations from their
    party's mean in a quarter, for party quarters with enough members."""
    party = dimension_pick(dimension, ["partido_atual"], tie="partido_atual")
    joined = latest.join(party, latest["id"].cast("bigint") == party["id"]).select(
        latest["id"], "trimestre", "partido_atual", "perc_governismo_trimestre"
    )
    stats = joined.groupBy("partido_atual", "trimestre").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg("perc_governismo_trimestre").alias("party_mean"),
        F.stddev_pop("perc_governismo_trimestre").alias("party_sd"),
    ).where((F.col("_n") >= min_members) & (F.col("party_sd") > 0)).select(
        F.col("partido_atual").alias("_party"), F.col("trimestre").alias("_quarter"), "party_mean", "party_sd"
    )
    cond = F.col("partido_atual").eqNullSafe(F.col("_party")) & (F.col("trimestre") == F.col("_quarter"))
    out = joined.join(stats, cond).select(
        "id", "trimestre", "partido_atual", "perc_governismo_trimestre", "party_mean", "party_sd",
    ).withColumn("z", (F.col("perc_governismo_trimestre") - F.col("party_mean")) / F.col("party_sd"))
    return out.where(F.abs(F.col("perc_governismo_trimestre") - F.col("party_mean")) > sds * F.col("party_sd"))


def quantiles_approx(quarterly_fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per quarter; with the
    default accuracy the rank error is at most 1/10000 of the rows."""
    return quarterly_fact.groupBy("trimestre").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("perc_governismo_trimestre", [0.1, 0.5, 0.9], accuracy).alias("_p"),
    ).select(
        "trimestre", "rows",
        F.col("_p")[0].alias("p10"), F.col("_p")[1].alias("p50"), F.col("_p")[2].alias("p90"),
    )


def distinct_members_approx(quarterly_fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct members per quarter (HyperLogLog++)."""
    return quarterly_fact.groupBy("trimestre").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("members_approx"),
    )


def unmapped_ids(alignment_raw: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Alignment ids that no crosswalk row maps, with their row and load counts."""
    per_id = alignment_raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("data_carga").alias("loads")
    )
    mapped = crosswalk.where(F.col("id_deputado_radar").isNotNull()).select(
        F.col("id_deputado_radar").cast("bigint").alias("id")
    )
    return per_id.join(mapped, "id", "left_anti")


def crosswalk_fanout(crosswalk: DataFrame) -> DataFrame:
    return crosswalk.where(F.col("id_deputado_radar").isNotNull()).groupBy("id_deputado_radar").agg(
        F.count(F.lit(1)).alias("mappings"),
        F.array_sort(F.collect_set("id_deputado_congresso")).alias("chamber_ids"),
    ).where(F.col("mappings") >= 2)


def crosswalk_key_check(crosswalk: DataFrame) -> DataFrame:
    """Nulls and duplicates in both id columns, with counts."""
    parts = []
    for col in ("id_deputado_radar", "id_deputado_congresso"):
        nulls = crosswalk.where(F.col(col).isNull()).groupBy().agg(F.count(F.lit(1)).alias("rows")).where(
            F.col("rows") > 0
        ).select(
            F.lit(col).alias("column_name"), F.lit("null").alias("problem"),
            F.lit(None).cast("int").alias("id_value"), "rows",
        )
        dups = crosswalk.where(F.col(col).isNotNull()).groupBy(col).agg(
            F.count(F.lit(1)).alias("rows")
        ).where(F.col("rows") > 1).select(
            F.lit(col).alias("column_name"), F.lit("duplicate").alias("problem"),
            F.col(col).alias("id_value"), "rows",
        )
        parts += [nulls, dups]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_ids(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("data_carga").alias("loads")
    ).where(F.col("rows") > 1)


def members_without_alignment(dimension: DataFrame, overall_fact: DataFrame) -> DataFrame:
    counts = dimension.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.count(F.lit(1)).alias("dimension_rows")
    )
    facts = overall_fact.select(F.col("id").cast("bigint").alias("id")).where(F.col("id").isNotNull())
    return counts.join(facts, "id", "left_anti")


def load_summary(alignment_raw: DataFrame) -> DataFrame:
    """Per load: rows, members, quarters, share of empty quarters, files and
    exact repeats.  Exact repeats collapse in a first, map-side aggregation."""
    distinct_rows = alignment_raw.groupBy(*alignment_raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct_rows.groupBy("data_carga").agg(
        F.sum("_copies").alias("rows"),
        F.count_distinct("id").alias("members"),
        F.count_distinct("trimestre").alias("quarters"),
        (F.sum(F.when(F.col("perc_governismo").isNull(), F.col("_copies")).otherwise(0)) / F.sum("_copies")).alias(
            "null_share"
        ),
        F.count_distinct("arquivo_origem").alias("files"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
    ).select(
        "data_carga", F.col("rows").cast("bigint"), "members", "quarters", F.col("null_share").cast("double"),
        "files", F.col("repeated_rows").cast("bigint"),
    )


def alignment_by_legislature(docs: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Per member and legislature, the mean of its quarters' alignment weighted
    by the votes cast in them.

    Several documents may report a quarter: the newest counts (then the greatest
    doc_id, and within one document the greatest total and n).  The choice is a
    plain maximum, made once per alignment id and, after the crosswalk, again per
    member, so only one row per id and quarter is joined."""
    votes = quarter_entries(docs).where("n > 0 AND total IS NOT NULL")
    newest = F.max(F.struct("fetched_at", "doc_id", "total", "n")).alias("entry")
    per_id = votes.groupBy(F.col("id").alias("id_deputado_radar"), F.trunc("date", "quarter").alias("quarter")).agg(newest)
    mapped = crosswalk.select("id_deputado_radar", F.col("id_deputado_congresso").alias("id")).dropna().distinct()
    per_member = per_id.join(mapped, "id_deputado_radar").groupBy("id", "quarter").agg(F.max("entry").alias("entry"))
    legislature = F.floor((F.year("quarter") - ITS_FIRST_YEAR) / 4) + A_LEGISLATURE
    return per_member.groupBy("id", legislature.cast("bigint").alias("id_legislatura")).agg(
        F.count(F.lit(1)).alias("quarters"),
        F.sum("entry.n").alias("votes"),
        (F.sum(F.col("entry.total") * F.col("entry.n")) / F.sum("entry.n")).alias("perc_governismo"),
    )
