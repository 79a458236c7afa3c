"""Member profile rules over raw member rows whose social links are a list.

Raw rows produced by the member ingest keep ``redesocial`` as an array, so the
link text is the elements joined by ``', '`` and the platform links come from
the first four elements.  Every other column follows the bronze profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plenaria.functions.scalars import classify_link_array, pad_identifier, parse_date

PROFILE_COLUMNS = (
    "id", "nome_civil", "nome_eleitoral_atual", "partido_atual", "email_gabinete_atual",
    "redesocial_x_twitter", "redesocial_instagram", "redesocial_facebook", "redesocial_youtube",
    "redesociais", "telefone_gabinete_atual", "cpf", "sexo", "data_nascimento", "data_falecimento",
    "uf_nascimento", "municipio_nascimento", "uf_atual", "escolaridade", "id_legislatura_atual",
    "posse_data", "numero_gabinete_predio_atual", "numero_gabinete_andar_atual",
    "numero_gabinete_sala_atual", "situacao_atual", "condicao_eleitoral_atual", "foto_atual", "data_carga",
)


def profile_from_member_rows(rows: DataFrame) -> DataFrame:
    """Profile every raw member row (whatever its id); impossible dates are null."""
    links = classify_link_array(F.col("redesocial"))
    cols = {
        "id": F.col("id"),
        "nome_civil": F.col("nomecivil"),
        "nome_eleitoral_atual": F.col("ultimostatus_nomeeleitoral"),
        "partido_atual": F.col("ultimostatus_siglapartido"),
        "email_gabinete_atual": F.col("ultimostatus_gabinete_email"),
        **links,
        "redesociais": F.array_join(F.col("redesocial"), ", "),
        "telefone_gabinete_atual": F.col("ultimostatus_gabinete_telefone"),
        "cpf": pad_identifier(F.col("cpf")),
        "sexo": F.col("sexo"),
        "data_nascimento": parse_date("datanascimento"),
        "data_falecimento": parse_date("datafalecimento"),
        "uf_nascimento": F.col("ufnascimento"),
        "municipio_nascimento": F.col("municipionascimento"),
        "uf_atual": F.col("ultimostatus_siglauf"),
        "escolaridade": F.col("escolaridade"),
        "id_legislatura_atual": F.col("ultimostatus_idlegislatura"),
        "posse_data": F.col("ultimostatus_data"),
        "numero_gabinete_predio_atual": F.col("ultimostatus_gabinete_predio"),
        "numero_gabinete_andar_atual": F.col("ultimostatus_gabinete_andar"),
        "numero_gabinete_sala_atual": F.col("ultimostatus_gabinete_nome"),
        "situacao_atual": F.col("ultimostatus_situacao"),
        "condicao_eleitoral_atual": F.col("ultimostatus_condicaoeleitoral"),
        "foto_atual": F.col("ultimostatus_urlfoto"),
        "data_carga": F.col("data_carga"),
    }
    return rows.select(*[cols[c].alias(c) for c in PROFILE_COLUMNS])
