"""Published reports on members: report cards and the log of record changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plenaria.config import ensure_layer, keep_where
from plenaria.plans import ingest

# One card per member.  Ranks are read off the number of members per percentage, at
# most 101 rows per legislature or party, so large ones are not sorted.
REPORT_CARDS = """
WITH per_load AS (
  SELECT id, data_carga, min(struct(
    nome_eleitoral_atual IS NULL AS n1, nome_eleitoral_atual, partido_atual IS NULL AS n2, partido_atual,
    uf_atual IS NULL AS n3, uf_atual, id_legislatura_atual IS NULL AS n4, id_legislatura_atual,
    telefone_gabinete_atual IS NULL AS n5, telefone_gabinete_atual, email_gabinete_atual IS NULL AS n6, email_gabinete_atual
  )) AS own
  FROM {member_dimension} WHERE id IS NOT NULL GROUP BY id, data_carga
), member AS (
  SELECT id, max_by(own, data_carga) AS own FROM per_load GROUP BY id
), overall AS (
  SELECT CAST(id AS BIGINT) AS id, max_by(perc, data_carga) AS perc_governismo
  FROM (SELECT id, data_carga, max(perc_governismo) AS perc FROM {alignment_overall_fact} GROUP BY id, data_carga)
  GROUP BY id
), quarterly AS (
  SELECT CAST(id AS BIGINT) AS id, array_sort(collect_list(struct(trimestre, perc_governismo_trimestre))) AS quarters
  FROM (
    SELECT id, trimestre, max_by(perc, data_carga) AS perc_governismo_trimestre
    FROM (
      SELECT id, trimestre, data_carga, max(perc_governismo_trimestre) AS perc
      FROM {alignment_quarterly_fact} GROUP BY id, trimestre, data_carga
    ) GROUP BY id, trimestre
  ) GROUP BY id
), card AS (
  SELECT member.id, own.nome_eleitoral_atual, own.partido_atual, own.uf_atual, own.id_legislatura_atual,
    own.telefone_gabinete_atual, own.email_gabinete_atual, perc_governismo, quarters
  FROM member LEFT JOIN overall ON member.id = overall.id LEFT JOIN quarterly ON member.id = quarterly.id
), party AS (
  SELECT id_legislatura_atual AS leg, partido_atual AS party, perc_governismo AS perc, count(*) AS members
  FROM card WHERE perc_governismo IS NOT NULL GROUP BY ALL
), legislature_rank AS (
  SELECT leg, perc, coalesce(sum(sum(members)) OVER (
    PARTITION BY leg ORDER BY perc DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS rank
  FROM party GROUP BY leg, perc
), party_rank AS (
  SELECT leg, party, perc, coalesce(sum(members) OVER (
    PARTITION BY leg, party ORDER BY perc DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS rank
  FROM party
)
SELECT id, nome_eleitoral_atual, partido_atual, uf_atual, id_legislatura_atual, telefone_gabinete_atual,
  email_gabinete_atual, perc_governismo, l.rank AS legislature_rank, p.rank AS party_rank,
  coalesce(quarters, array()) AS quarters
FROM card
LEFT JOIN legislature_rank AS l ON l.leg <=> id_legislatura_atual AND l.perc = perc_governismo
LEFT JOIN party_rank AS p ON p.leg <=> id_legislatura_atual AND p.party <=> partido_atual AND p.perc = perc_governismo
"""


def publish_report_cards(spark: SparkSession, tables: dict[str, str], name: str = "gold.member_report_cards") -> DataFrame:
    """Publish the report cards as a view over the stored silver models."""
    ensure_layer(spark, name.split(".")[0])
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {REPORT_CARDS.format(**tables)}")
    return spark.table(name)


def member_change_log(responses: DataFrame) -> DataFrame:
    """Each field that differs between consecutive accepted documents of a member.

    Values are compared as the raw member table holds them, so spelling that its
    cleaning removes is no change."""
    keyed = ingest.keyed_responses(responses).where("reject_reason IS NULL")
    checked = ingest.annotate_member_documents(keyed.select("member_key", "response_id", "fetched_at", "file_name", "body"))

    def text(name: str):
        column = F.col(name)
        return F.array_join(column, ", ") if name == "redesocial" else column.cast("string")

    values = F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in ingest.MEMBER_COLUMNS])
    records = keep_where(checked, F.size("_violations") == 0).select("member_key", "fetched_at", "response_id", values.alias("new"))
    order = Window.partitionBy("member_key").orderBy("fetched_at", "response_id")
    pairs = records.withColumn("old", F.lag("new").over(order)).where("old IS NOT NULL")
    changes = F.filter(
        F.zip_with("old", "new", lambda o, n: F.struct(n["column_name"].alias("column_name"), o["value"].alias("old_value"), n["value"].alias("new_value"))),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]),
    )
    return pairs.select("member_key", "response_id", "fetched_at", F.inline(changes))
