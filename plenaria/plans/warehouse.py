"""The layered legislator-alignment warehouse: bronze, silver and gold models.

Each model is a Spark SQL template whose ``{placeholders}`` name its inputs.
The same text serves two uses:

* composed in memory, with DataFrames bound to the placeholders
  (``spark.sql(template, member_raw=df)``), and
* published in the catalog, with qualified table names substituted, so that
  bronze and gold become real views in databases named after their layer and
  silver models become stored tables.

Model lineage::

    member_raw    -> member_profile (bronze) -> member_dimension (silver)
    crosswalk_raw -> member_crosswalk (bronze)
    alignment_raw -> alignment_typed (bronze)
    alignment_typed + member_crosswalk -> alignment_overall_fact, alignment_quarterly_fact (silver)
    member_dimension + facts -> alignment_overall_mart, alignment_quarterly_mart (gold)

Rounding is to nearest with ties to even (``bround``), never a truncating cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plenaria.config import apply_recommended_conf, ensure_layer, run_dir
from plenaria.operators.quality import column_tests
from plenaria.sources.tables import forget_table

_LINKS = "trim(split_part(redesociais_text, ',', {i}))"


def _first_link(word: str) -> str:
    cases = " ".join(
        f"WHEN instr({_LINKS.format(i=i)}, '{word}') > 0 THEN {_LINKS.format(i=i)}"
        for i in range(1, 5)
    )
    return f"CASE {cases} END"


MEMBER_PROFILE = f"""
SELECT
  id,
  nomecivil AS nome_civil,
  ultimostatus_nomeeleitoral AS nome_eleitoral_atual,
  ultimostatus_siglapartido AS partido_atual,
  ultimostatus_gabinete_email AS email_gabinete_atual,
  {_first_link('twitter')} AS redesocial_x_twitter,
  {_first_link('instagram')} AS redesocial_instagram,
  {_first_link('facebook')} AS redesocial_facebook,
  {_first_link('youtube')} AS redesocial_youtube,
  redesociais_text AS redesociais,
  ultimostatus_gabinete_telefone AS telefone_gabinete_atual,
  CASE WHEN length(cpf_text) IN (9, 10) THEN lpad(cpf_text, 11, '0') ELSE cpf_text END AS cpf,
  sexo,
  to_date(datanascimento, 'yyyy-M-d') AS data_nascimento,
  to_date(datafalecimento, 'yyyy-M-d') AS data_falecimento,
  ufnascimento AS uf_nascimento,
  municipionascimento AS municipio_nascimento,
  ultimostatus_siglauf AS uf_atual,
  escolaridade,
  ultimostatus_idlegislatura AS id_legislatura_atual,
  ultimostatus_data AS posse_data,
  ultimostatus_gabinete_predio AS numero_gabinete_predio_atual,
  ultimostatus_gabinete_andar AS numero_gabinete_andar_atual,
  ultimostatus_gabinete_nome AS numero_gabinete_sala_atual,
  ultimostatus_situacao AS situacao_atual,
  ultimostatus_condicaoeleitoral AS condicao_eleitoral_atual,
  ultimostatus_urlfoto AS foto_atual,
  data_carga
FROM (
  SELECT *,
    translate(CAST(redesocial AS STRING), "[]'", '') AS redesociais_text,
    CAST(cpf AS STRING) AS cpf_text
  FROM {{member_raw}}
  WHERE id IS NOT NULL
) AS src
"""

MEMBER_CROSSWALK = """
SELECT
  try_cast(trim(id_parlamentar_voz) AS INT) AS id_deputado_radar,
  try_cast(trim(id_parlamentar) AS INT) AS id_deputado_congresso,
  telefone,
  email,
  upper(raca) AS raca,
  CAST(bround(transparenciaparlamentar_estrelas, 0) AS INT) AS transparenciaparlamentar_estrelas
FROM {crosswalk_raw}
"""

ALIGNMENT_TYPED = """
SELECT
  CAST(id AS INT) AS id,
  CAST(afavor AS INT) AS total_votos_favor_governo,
  CAST(n AS INT) AS total_votos_contra_governo,
  CAST(bround(total, 0) AS INT) AS perc_governismo,
  trunc(try_to_date(trimestre, 'yyyy-M-d'), 'quarter') AS trimestre,
  CAST(bround(perc_governismo, 0) AS INT) AS perc_governismo_trimestre,
  data_carga
FROM {alignment_raw}
"""

MEMBER_DIMENSION = """
SELECT * FROM {member_profile}
"""

ALIGNMENT_OVERALL_FACT = """
SELECT DISTINCT
  c.id_deputado_congresso AS id,
  t.total_votos_favor_governo,
  t.total_votos_contra_governo,
  t.perc_governismo,
  t.data_carga
FROM (
  -- The overall figures repeat in every quarter's row: reduce before the join.
  SELECT DISTINCT id, total_votos_favor_governo, total_votos_contra_governo, perc_governismo, data_carga
  FROM {alignment_typed}
) AS t
JOIN {member_crosswalk} AS c
  ON t.id = c.id_deputado_radar
"""

ALIGNMENT_QUARTERLY_FACT = """
SELECT
  c.id_deputado_congresso AS id,
  t.trimestre,
  t.perc_governismo_trimestre,
  t.data_carga
FROM {alignment_typed} AS t
JOIN {member_crosswalk} AS c
  ON t.id = c.id_deputado_radar
WHERE t.perc_governismo_trimestre IS NOT NULL
"""

ALIGNMENT_OVERALL_MART = """
SELECT d.id, d.nome_eleitoral_atual, d.partido_atual, f.perc_governismo
FROM {member_dimension} AS d
JOIN {alignment_overall_fact} AS f
  ON d.id = f.id
"""

ALIGNMENT_QUARTERLY_MART = """
SELECT d.id, d.nome_eleitoral_atual, d.partido_atual, f.trimestre, f.perc_governismo_trimestre
FROM {member_dimension} AS d
JOIN {alignment_quarterly_fact} AS f
  ON d.id = f.id
"""


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    sql: str
    inputs: tuple[str, ...]


# Build order; bronze and gold are views, silver is stored.
MODELS = (
    Model("member_profile", "bronze", MEMBER_PROFILE, ("member_raw",)),
    Model("member_crosswalk", "bronze", MEMBER_CROSSWALK, ("crosswalk_raw",)),
    Model("alignment_typed", "bronze", ALIGNMENT_TYPED, ("alignment_raw",)),
    Model("member_dimension", "silver", MEMBER_DIMENSION, ("member_profile",)),
    Model("alignment_overall_fact", "silver", ALIGNMENT_OVERALL_FACT, ("alignment_typed", "member_crosswalk")),
    Model("alignment_quarterly_fact", "silver", ALIGNMENT_QUARTERLY_FACT, ("alignment_typed", "member_crosswalk")),
    Model("alignment_overall_mart", "gold", ALIGNMENT_OVERALL_MART, ("member_dimension", "alignment_overall_fact")),
    Model("alignment_quarterly_mart", "gold", ALIGNMENT_QUARTERLY_MART, ("member_dimension", "alignment_quarterly_fact")),
)
MODELS_BY_NAME = {m.name: m for m in MODELS}
RAW_INPUTS = ("member_raw", "alignment_raw", "crosswalk_raw")


def model_frame(spark: SparkSession, name: str, **inputs: DataFrame) -> DataFrame:
    """Evaluate one model over DataFrames bound to its inputs."""
    model = MODELS_BY_NAME[name]
    return spark.sql(model.sql, **{k: inputs[k] for k in model.inputs})


def compose(spark: SparkSession, raw: dict[str, DataFrame], upto: str) -> DataFrame:
    """Compose models in memory, from the raw DataFrames up to model ``upto``."""
    frames: dict[str, DataFrame] = dict(raw)
    for model in MODELS:
        if all(i in frames for i in model.inputs):
            frames[model.name] = model_frame(spark, model.name, **frames)
        if model.name == upto:
            return frames[upto]
    raise KeyError(upto)


def member_profile(member_raw: DataFrame) -> DataFrame:
    return model_frame(member_raw.sparkSession, "member_profile", member_raw=member_raw)


def member_crosswalk(crosswalk_raw: DataFrame) -> DataFrame:
    return model_frame(crosswalk_raw.sparkSession, "member_crosswalk", crosswalk_raw=crosswalk_raw)


def alignment_typed(alignment_raw: DataFrame) -> DataFrame:
    return model_frame(alignment_raw.sparkSession, "alignment_typed", alignment_raw=alignment_raw)


def alignment_overall_fact(alignment_raw: DataFrame, crosswalk_raw: DataFrame) -> DataFrame:
    spark = alignment_raw.sparkSession
    return model_frame(
        spark, "alignment_overall_fact",
        alignment_typed=alignment_typed(alignment_raw),
        member_crosswalk=member_crosswalk(crosswalk_raw),
    )


def alignment_quarterly_fact(alignment_raw: DataFrame, crosswalk_raw: DataFrame) -> DataFrame:
    spark = alignment_raw.sparkSession
    return model_frame(
        spark, "alignment_quarterly_fact",
        alignment_typed=alignment_typed(alignment_raw),
        member_crosswalk=member_crosswalk(crosswalk_raw),
    )


def quarterly_fact_from_typed(typed: DataFrame, crosswalk: DataFrame) -> DataFrame:
    return model_frame(
        typed.sparkSession, "alignment_quarterly_fact",
        alignment_typed=typed, member_crosswalk=crosswalk,
    )


def quarterly_mart_from(dimension: DataFrame, quarterly_fact: DataFrame) -> DataFrame:
    return model_frame(
        dimension.sparkSession, "alignment_quarterly_mart",
        member_dimension=dimension, alignment_quarterly_fact=quarterly_fact,
    )


def overall_mart_from(dimension: DataFrame, overall_fact: DataFrame) -> DataFrame:
    return model_frame(
        dimension.sparkSession, "alignment_overall_mart",
        member_dimension=dimension, alignment_overall_fact=overall_fact,
    )


@dataclass
class BuildResult:
    tables: dict[str, str]
    tests: DataFrame

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.tables[name])


def publish_model(spark: SparkSession, model: Model, names: dict[str, str]) -> str:
    """Publish one model in the database named after its layer.

    Bronze and gold become persistent views over catalog tables.  Silver is
    written to a new folder, to which the table is then switched, so frames
    read from an earlier build keep their files.
    """
    ensure_layer(spark, model.layer)
    qualified = f"{model.layer}.{model.name}"
    sql = model.sql.format(**{i: names[i] for i in model.inputs})
    if model.layer == "silver":
        folder = run_dir(spark, f"{model.layer}-{model.name}")
        spark.sql(sql).write.parquet(folder)
        forget_table(spark, qualified)
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {sql}")
    return qualified


def build_warehouse(spark: SparkSession, sources: dict[str, str], upto: str | None = None) -> BuildResult:
    """Build model ``upto`` and those it needs, or every model, in order from
    catalog tables named in ``sources`` (keys ``member_raw``, ``alignment_raw``,
    ``crosswalk_raw``), then run the data tests on the member dimension if it
    was built.  Test failures are reported in the
    returned frame, never raised."""
    apply_recommended_conf(spark)
    names = dict(sources)
    needed = {upto} if upto else set(MODELS_BY_NAME)
    for model in reversed(MODELS):
        if model.name in needed:
            needed.update(model.inputs)
    for model in MODELS:
        if model.name in needed:
            names[model.name] = publish_model(spark, model, names)
    tests = (
        warehouse_tests(spark.table(names["member_dimension"]))
        if "member_dimension" in names
        else None
    )
    return BuildResult(names, tests)


def warehouse_tests(member_dimension: DataFrame) -> DataFrame:
    """Data tests of the member dimension's id: not null, and unique."""
    return column_tests(member_dimension, "member_dimension", "id")
