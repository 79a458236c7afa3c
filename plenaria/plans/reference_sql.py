"""Reference SQL, in the DuckDB dialect, stating what several jobs return.

Each constant reads the input tables as views named after them (member_raw,
alignment_raw, crosswalk_raw, member_responses, roster_pages, alignment_docs,
staged_files) and is written independently of the Spark plans, so comparing
the two checks the plans.  Rounding is half to even (``round_even``).
"""

# Bronze member profile rows.
MEMBER_PROFILE = r"""
WITH src AS (
  SELECT *,
    translate(CAST(redesocial AS VARCHAR), '[]''', '') AS links_text,
    CAST(cpf AS VARCHAR) AS cpf_text
  FROM member_raw WHERE id IS NOT NULL
), parts AS (
  SELECT *,
    trim(split_part(links_text, ',', 1)) AS l1, trim(split_part(links_text, ',', 2)) AS l2,
    trim(split_part(links_text, ',', 3)) AS l3, trim(split_part(links_text, ',', 4)) AS l4
  FROM src
)
SELECT
  id,
  nomecivil AS nome_civil,
  ultimostatus_nomeeleitoral AS nome_eleitoral_atual,
  ultimostatus_siglapartido AS partido_atual,
  ultimostatus_gabinete_email AS email_gabinete_atual,
  CASE WHEN contains(l1, 'twitter') THEN l1 WHEN contains(l2, 'twitter') THEN l2
       WHEN contains(l3, 'twitter') THEN l3 WHEN contains(l4, 'twitter') THEN l4 END AS redesocial_x_twitter,
  CASE WHEN contains(l1, 'instagram') THEN l1 WHEN contains(l2, 'instagram') THEN l2
       WHEN contains(l3, 'instagram') THEN l3 WHEN contains(l4, 'instagram') THEN l4 END AS redesocial_instagram,
  CASE WHEN contains(l1, 'facebook') THEN l1 WHEN contains(l2, 'facebook') THEN l2
       WHEN contains(l3, 'facebook') THEN l3 WHEN contains(l4, 'facebook') THEN l4 END AS redesocial_facebook,
  CASE WHEN contains(l1, 'youtube') THEN l1 WHEN contains(l2, 'youtube') THEN l2
       WHEN contains(l3, 'youtube') THEN l3 WHEN contains(l4, 'youtube') THEN l4 END AS redesocial_youtube,
  links_text AS redesociais,
  ultimostatus_gabinete_telefone AS telefone_gabinete_atual,
  CASE WHEN length(cpf_text) IN (9, 10) THEN lpad(cpf_text, 11, '0') ELSE cpf_text END AS cpf,
  sexo,
  CAST(try_strptime(datanascimento, '%Y-%m-%d') AS DATE) AS data_nascimento,
  CAST(try_strptime(datafalecimento, '%Y-%m-%d') AS DATE) AS data_falecimento,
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
FROM parts
"""

# Bronze crosswalk: typed ids and tidied fields.
MEMBER_CROSSWALK = r"""
SELECT
  TRY_CAST(trim(id_parlamentar_voz) AS INTEGER) AS id_deputado_radar,
  TRY_CAST(trim(id_parlamentar) AS INTEGER) AS id_deputado_congresso,
  telefone, email, upper(raca) AS raca,
  CAST(round_even(transparenciaparlamentar_estrelas, 0) AS INTEGER) AS transparenciaparlamentar_estrelas
FROM crosswalk_raw
"""

# Bronze alignment rows: typed, rounded, quarter starts.
ALIGNMENT_TYPED = r"""
SELECT
  CAST(id AS INTEGER) AS id,
  CAST(afavor AS INTEGER) AS total_votos_favor_governo,
  CAST(n AS INTEGER) AS total_votos_contra_governo,
  CAST(round_even(total, 0) AS INTEGER) AS perc_governismo,
  CAST(date_trunc('quarter', try_strptime(trimestre, '%Y-%m-%d')) AS DATE) AS trimestre,
  CAST(round_even(perc_governismo, 0) AS INTEGER) AS perc_governismo_trimestre,
  data_carga
FROM alignment_raw
"""

_TYPED = f"typed AS ({ALIGNMENT_TYPED}), cw AS ({MEMBER_CROSSWALK}), dim AS ({MEMBER_PROFILE})"

# Silver overall fact: distinct overall figures per chamber id and load.
ALIGNMENT_OVERALL_FACT = f"""
WITH {_TYPED}
SELECT DISTINCT cw.id_deputado_congresso AS id, t.total_votos_favor_governo, t.total_votos_contra_governo,
  t.perc_governismo, t.data_carga
FROM typed t JOIN cw ON t.id = cw.id_deputado_radar
"""

# Silver quarterly fact: non-empty quarters per chamber id and load.
ALIGNMENT_QUARTERLY_FACT = f"""
WITH {_TYPED}
SELECT cw.id_deputado_congresso AS id, t.trimestre, t.perc_governismo_trimestre, t.data_carga
FROM typed t JOIN cw ON t.id = cw.id_deputado_radar
WHERE t.perc_governismo_trimestre IS NOT NULL
"""

# Gold overall mart.
ALIGNMENT_OVERALL_MART = f"""
WITH {_TYPED}, fact AS ({ALIGNMENT_OVERALL_FACT.replace('WITH ' + _TYPED, '')})
SELECT d.id, d.nome_eleitoral_atual, d.partido_atual, f.perc_governismo
FROM dim d JOIN fact f ON d.id = f.id
"""

# Gold quarterly mart, the flagship.
ALIGNMENT_QUARTERLY_MART = f"""
WITH {_TYPED}, fact AS ({ALIGNMENT_QUARTERLY_FACT.replace('WITH ' + _TYPED, '')})
SELECT d.id, d.nome_eleitoral_atual, d.partido_atual, f.trimestre, f.perc_governismo_trimestre
FROM dim d JOIN fact f ON d.id = f.id
"""

# Data tests of the member dimension's id.
WAREHOUSE_TESTS = r"""
WITH dim AS (SELECT id FROM member_raw WHERE id IS NOT NULL),
dups AS (SELECT id FROM dim GROUP BY id HAVING count(*) > 1)
SELECT 'not_null' AS test, 'member_dimension' AS model, 'id' AS column_name,
  CAST(0 AS BIGINT) AS failures, true AS passed
UNION ALL
SELECT 'unique', 'member_dimension', 'id', CAST(count(*) AS BIGINT), count(*) = 0 FROM dups
"""

# Profile rows of member 7000000.
MEMBER_BY_ID = f"SELECT * FROM ({MEMBER_PROFILE}) WHERE id = 7000000"

# Ids repeated in the member dimension.
MEMBER_DUPLICATE_IDS = r"""
SELECT id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT data_carga) AS BIGINT) AS loads
FROM member_raw WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

# Dimension members without an overall fact.
MEMBERS_WITHOUT_ALIGNMENT = f"""
WITH fact AS ({ALIGNMENT_OVERALL_FACT})
SELECT id, CAST(count(*) AS BIGINT) AS dimension_rows FROM member_raw
WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM fact WHERE id IS NOT NULL)
GROUP BY id
"""

# Current quarterly value per member and quarter.
ALIGNMENT_QUARTERLY_LATEST = f"""
WITH fact AS ({ALIGNMENT_QUARTERLY_FACT}),
last AS (SELECT id, trimestre, max(data_carga) AS data_carga FROM fact GROUP BY id, trimestre)
SELECT f.id, f.trimestre, f.data_carga, max(f.perc_governismo_trimestre) AS perc_governismo_trimestre,
  CAST(count(*) AS BIGINT) AS sources
FROM fact f JOIN last l ON f.id IS NOT DISTINCT FROM l.id AND f.trimestre = l.trimestre AND f.data_carga = l.data_carga
GROUP BY f.id, f.trimestre, f.data_carga
"""

# Current overall figures per member.
ALIGNMENT_OVERALL_LATEST = f"""
WITH fact AS ({ALIGNMENT_OVERALL_FACT}),
last AS (SELECT id, max(data_carga) AS data_carga FROM fact GROUP BY id),
ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY f.id ORDER BY perc_governismo DESC,
    total_votos_favor_governo DESC, total_votos_contra_governo DESC) AS rn,
    count(*) OVER (PARTITION BY f.id) AS candidates
  FROM fact f JOIN last l ON f.id IS NOT DISTINCT FROM l.id AND f.data_carga = l.data_carga
)
SELECT id, data_carga, perc_governismo, total_votos_favor_governo, total_votos_contra_governo,
  CAST(candidates AS BIGINT) AS candidates
FROM ranked WHERE rn = 1
"""

# Quarter-over-quarter change of current values.
MEMBER_ALIGNMENT_CHANGE = f"""
WITH latest AS ({ALIGNMENT_QUARTERLY_LATEST}),
w AS (
  SELECT id, trimestre,
    lag(trimestre) OVER (PARTITION BY id ORDER BY trimestre) AS previous_trimestre,
    perc_governismo_trimestre,
    lag(perc_governismo_trimestre) OVER (PARTITION BY id ORDER BY trimestre) AS previous_perc
  FROM latest
)
SELECT *, CAST(perc_governismo_trimestre - previous_perc AS INTEGER) AS change
FROM w WHERE previous_trimestre IS NOT NULL
"""

# Member quarters restated between consecutive loads.
ALIGNMENT_RESTATEMENTS = f"""
WITH fact AS ({ALIGNMENT_QUARTERLY_FACT}),
per_load AS (
  SELECT id, trimestre, data_carga, list_sort(list_distinct(list(perc_governismo_trimestre))) AS vals
  FROM fact GROUP BY id, trimestre, data_carga
),
w AS (
  SELECT id, trimestre, data_carga,
    lag(data_carga) OVER (PARTITION BY id, trimestre ORDER BY data_carga) AS previous_load,
    lag(vals) OVER (PARTITION BY id, trimestre ORDER BY data_carga) AS old_values,
    vals AS new_values
  FROM per_load
)
SELECT * FROM w WHERE previous_load IS NOT NULL AND old_values <> new_values
"""

_DIM_PARTY_BY_NAME = f"""
dim_pick AS (
  SELECT id, partido_atual, nome_eleitoral_atual FROM (
    SELECT id, partido_atual, nome_eleitoral_atual,
      row_number() OVER (PARTITION BY id ORDER BY data_carga DESC, nome_eleitoral_atual ASC,
        partido_atual ASC NULLS FIRST) AS rn
    FROM ({MEMBER_PROFILE})
  ) WHERE rn = 1
)
"""

# Members, mean, minimum and maximum per party and quarter of the mart.
PARTY_ALIGNMENT_QUARTERLY = f"""
WITH mart AS ({ALIGNMENT_QUARTERLY_MART})
SELECT partido_atual, trimestre, CAST(count(DISTINCT id) AS BIGINT) AS members, CAST(count(*) AS BIGINT) AS rows,
  avg(perc_governismo_trimestre) AS mean_alignment, min(perc_governismo_trimestre) AS min_alignment,
  max(perc_governismo_trimestre) AS max_alignment
FROM mart GROUP BY partido_atual, trimestre
"""

# Per party and quarter of the mart: members, rows, mean, population standard
# deviation and share of rows within 10 points of the mean.
PARTY_COHESION_QUARTERLY = f"""
WITH mart AS ({ALIGNMENT_QUARTERLY_MART}),
m AS (SELECT partido_atual, trimestre, avg(perc_governismo_trimestre) AS mean_alignment FROM mart GROUP BY ALL)
SELECT x.partido_atual, x.trimestre, CAST(count(DISTINCT x.id) AS BIGINT) AS members, CAST(count(*) AS BIGINT) AS rows,
  m.mean_alignment, stddev_pop(x.perc_governismo_trimestre) AS spread,
  avg(CASE WHEN abs(x.perc_governismo_trimestre - m.mean_alignment) <= 10 THEN 1.0 ELSE 0.0 END) AS share_close
FROM mart x JOIN m ON x.partido_atual IS NOT DISTINCT FROM m.partido_atual AND x.trimestre = m.trimestre
GROUP BY x.partido_atual, x.trimestre, m.mean_alignment
"""

# Latest overall alignment per current party.
PARTY_ALIGNMENT_OVERALL = f"""
WITH latest AS ({ALIGNMENT_OVERALL_LATEST}), {_DIM_PARTY_BY_NAME}
SELECT d.partido_atual, CAST(count(*) AS BIGINT) AS members, avg(l.perc_governismo) AS mean_alignment,
  min(l.perc_governismo) AS min_alignment, max(l.perc_governismo) AS max_alignment
FROM latest l JOIN dim_pick d ON l.id = d.id GROUP BY d.partido_atual
"""

# Per member: quarters, first and last quarter, mean and least-squares slope
# per year of the current quarterly alignment.
MEMBER_ALIGNMENT_TREND = f"""
WITH latest AS ({ALIGNMENT_QUARTERLY_LATEST}), {_DIM_PARTY_BY_NAME}
SELECT l.id, d.nome_eleitoral_atual, d.partido_atual, CAST(count(*) AS BIGINT) AS quarters,
  min(l.trimestre) AS first_quarter, max(l.trimestre) AS last_quarter,
  avg(l.perc_governismo_trimestre) AS mean_alignment,
  regr_slope(CAST(l.perc_governismo_trimestre AS DOUBLE),
    year(l.trimestre) + (month(l.trimestre) - 1) / 12.0) AS slope_per_year
FROM latest l LEFT JOIN dim_pick d ON l.id = d.id
WHERE l.id IS NOT NULL
GROUP BY l.id, d.nome_eleitoral_atual, d.partido_atual
"""

# Top five members per current party by latest overall alignment.
TOP_ALIGNED_PER_PARTY = f"""
WITH latest AS ({ALIGNMENT_OVERALL_LATEST}), {_DIM_PARTY_BY_NAME},
ranked AS (
  SELECT d.partido_atual, CAST(row_number() OVER (PARTITION BY d.partido_atual
      ORDER BY l.perc_governismo DESC, l.id ASC) AS INTEGER) AS party_rank,
    CAST(l.id AS BIGINT) AS id, d.nome_eleitoral_atual, l.perc_governismo
  FROM latest l JOIN dim_pick d ON l.id = d.id
)
SELECT * FROM ranked WHERE party_rank <= 5
"""

# Current quarterly alignment per current state.
STATE_ALIGNMENT_QUARTERLY = f"""
WITH latest AS ({ALIGNMENT_QUARTERLY_LATEST}),
st AS (
  SELECT id, uf_atual FROM (
    SELECT id, uf_atual, row_number() OVER (PARTITION BY id ORDER BY data_carga DESC, uf_atual ASC NULLS LAST) AS rn
    FROM ({MEMBER_PROFILE})
  ) WHERE rn = 1
)
SELECT s.uf_atual, l.trimestre, CAST(count(*) AS BIGINT) AS members, avg(l.perc_governismo_trimestre) AS mean_alignment,
  min(l.perc_governismo_trimestre) AS min_alignment, max(l.perc_governismo_trimestre) AS max_alignment
FROM latest l JOIN st s ON l.id = s.id GROUP BY s.uf_atual, l.trimestre
"""

# Members far from their party's mean in a quarter.
ALIGNMENT_PARTY_OUTLIERS = f"""
WITH latest AS ({ALIGNMENT_QUARTERLY_LATEST}),
pt AS (
  SELECT id, partido_atual FROM (
    SELECT id, partido_atual, row_number() OVER (PARTITION BY id ORDER BY data_carga DESC, partido_atual ASC NULLS LAST) AS rn
    FROM ({MEMBER_PROFILE})
  ) WHERE rn = 1
),
j AS (SELECT l.id, l.trimestre, p.partido_atual, l.perc_governismo_trimestre FROM latest l JOIN pt p ON l.id = p.id),
g AS (
  SELECT partido_atual, trimestre, avg(perc_governismo_trimestre) AS party_mean,
    stddev_pop(perc_governismo_trimestre) AS party_sd
  FROM j GROUP BY partido_atual, trimestre HAVING count(*) >= 5
)
SELECT j.id, j.trimestre, j.partido_atual, j.perc_governismo_trimestre, g.party_mean, g.party_sd,
  (j.perc_governismo_trimestre - g.party_mean) / g.party_sd AS z
FROM j JOIN g ON j.partido_atual IS NOT DISTINCT FROM g.partido_atual AND j.trimestre = g.trimestre
WHERE g.party_sd > 0 AND abs(j.perc_governismo_trimestre - g.party_mean) > 2 * g.party_sd
"""

# Alignment ids the crosswalk never maps.
ALIGNMENT_UNMAPPED_IDS = f"""
WITH cw AS ({MEMBER_CROSSWALK})
SELECT id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT data_carga) AS BIGINT) AS loads
FROM alignment_raw
WHERE id NOT IN (SELECT id_deputado_radar FROM cw WHERE id_deputado_radar IS NOT NULL)
GROUP BY id
"""

# Alignment ids with more than one crosswalk row.
CROSSWALK_FANOUT = f"""
WITH cw AS ({MEMBER_CROSSWALK})
SELECT id_deputado_radar, CAST(count(*) AS BIGINT) AS mappings,
  coalesce(list_sort(list_distinct(list(id_deputado_congresso) FILTER (WHERE id_deputado_congresso IS NOT NULL))),
    CAST([] AS INTEGER[])) AS chamber_ids
FROM cw WHERE id_deputado_radar IS NOT NULL GROUP BY id_deputado_radar HAVING count(*) >= 2
"""

# Nulls and duplicates of both crosswalk ids.
CROSSWALK_KEY_CHECK = f"""
WITH cw AS ({MEMBER_CROSSWALK})
SELECT 'id_deputado_radar' AS column_name, 'null' AS problem, CAST(NULL AS INTEGER) AS id_value,
  CAST(count(*) AS BIGINT) AS rows FROM cw WHERE id_deputado_radar IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'id_deputado_radar', 'duplicate', id_deputado_radar, CAST(count(*) AS BIGINT)
FROM cw WHERE id_deputado_radar IS NOT NULL GROUP BY id_deputado_radar HAVING count(*) > 1
UNION ALL
SELECT 'id_deputado_congresso', 'null', NULL, CAST(count(*) AS BIGINT)
FROM cw WHERE id_deputado_congresso IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'id_deputado_congresso', 'duplicate', id_deputado_congresso, CAST(count(*) AS BIGINT)
FROM cw WHERE id_deputado_congresso IS NOT NULL GROUP BY id_deputado_congresso HAVING count(*) > 1
"""

# Profile of each load of the raw alignment table.
ALIGNMENT_LOAD_SUMMARY = r"""
WITH d AS (SELECT DISTINCT * FROM alignment_raw)
SELECT a.data_carga, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT a.id) AS BIGINT) AS members,
  CAST(count(DISTINCT a.trimestre) AS BIGINT) AS quarters,
  CAST(sum(CASE WHEN a.perc_governismo IS NULL THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS null_share,
  CAST(count(DISTINCT a.arquivo_origem) AS BIGINT) AS files,
  CAST(count(*) - (SELECT count(*) FROM d WHERE d.data_carga = a.data_carga) AS BIGINT) AS repeated_rows
FROM alignment_raw a GROUP BY a.data_carga
"""

# The raw member table itself (what a CSV round trip must return).
MEMBER_CSV_ROUNDTRIP = "SELECT * FROM member_raw"

# Member key of each staged file.
STAGED_FILE_KEYS = r"""
SELECT file_id, file_name, TRY_CAST(NULLIF(regexp_extract(file_name, '^[0-9]+'), '') AS BIGINT) AS member_key
FROM staged_files
"""

_LANDED = "(status BETWEEN 200 AND 299 AND coalesce(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false))"

# Fetch counts per month, status and landing outcome.
LANDING_STATUS_SUMMARY = f"""
SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS month, status,
  CASE WHEN {_LANDED} THEN 'landed' WHEN status BETWEEN 200 AND 299 THEN 'unparseable' ELSE 'failed' END AS outcome,
  CAST(count(*) AS BIGINT) AS responses,
  CAST(count(DISTINCT TRY_CAST(NULLIF(regexp_extract(file_name, '^[0-9]+'), '') AS BIGINT)) AS BIGINT) AS members
FROM member_responses GROUP BY ALL
"""

# Newest landed member document per member key.
MEMBER_LANDING_LATEST = f"""
WITH k AS (
  SELECT TRY_CAST(NULLIF(regexp_extract(file_name, '^[0-9]+'), '') AS BIGINT) AS member_key,
    response_id, fetched_at, body
  FROM member_responses WHERE {_LANDED}
)
SELECT member_key, response_id, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY member_key ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM k WHERE member_key IS NOT NULL
) WHERE rn = 1
"""

# Newest landed alignment document per url.
ALIGNMENT_LANDING_LATEST = f"""
SELECT url, doc_id, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM alignment_docs WHERE {_LANDED}
) WHERE rn = 1
"""

# Crosswalk mappings checked against the members' e-mail addresses.
CROSSWALK_EMAIL_CHECK = r"""
WITH mapping AS (
  SELECT try_cast(trim(id_parlamentar_voz) AS INT) AS radar, try_cast(trim(id_parlamentar) AS INT) AS chamber,
    lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS address
  FROM crosswalk_raw
), member AS (
  SELECT id, lower(regexp_replace(unnest([ultimostatus_email, ultimostatus_gabinete_email]), '^\s+|\s+$', '', 'g')) AS address
  FROM member_raw WHERE id IS NOT NULL
), checked AS (
  SELECT radar, chamber, list_sort(coalesce(list(DISTINCT id) FILTER (WHERE id IS NOT NULL), [])) AS ids
  FROM mapping LEFT JOIN member ON mapping.address = member.address AND mapping.address <> ''
  WHERE radar IS NOT NULL
  GROUP BY radar, chamber
), judged AS (
  SELECT *, CASE WHEN len(ids) = 0 THEN 'unknown' WHEN list_contains(ids, chamber) THEN 'confirmed'
                 WHEN chamber IS NULL THEN 'missing' ELSE 'contradicted' END AS verdict
  FROM checked
)
SELECT radar AS id_deputado_radar, chamber AS id_deputado_congresso, ids AS email_ids, verdict,
  CASE WHEN verdict IN ('missing', 'contradicted') AND len(ids) = 1 THEN ids[1] END AS suggested_id
FROM judged
"""

# The quarterly mart built with the newest load of the crosswalk.
REMAPPED_QUARTERLY_MART = f"""
WITH crosswalk_raw AS (
  SELECT * FROM crosswalk_loads WHERE data_carga = (SELECT max(data_carga) FROM crosswalk_loads)
)
SELECT * FROM ({ALIGNMENT_QUARTERLY_MART})
"""

# Quarterly facts that only the crosswalk in force at their load gives, or only today's.
ALIGNMENT_CORRECTIONS = f"""
WITH typed AS ({ALIGNMENT_TYPED}), now AS ({MEMBER_CROSSWALK}),
value AS (SELECT * FROM typed WHERE perc_governismo_trimestre IS NOT NULL),
forced AS (
  SELECT l.data_carga, max(c.data_carga) AS in_force
  FROM (SELECT DISTINCT data_carga FROM value) l
  JOIN (SELECT DISTINCT data_carga FROM crosswalk_loads) c ON c.data_carga <= l.data_carga
  GROUP BY l.data_carga
), published AS (
  SELECT DISTINCT try_cast(trim(c.id_parlamentar) AS INT) AS id, v.trimestre, v.perc_governismo_trimestre, v.data_carga
  FROM value v JOIN forced f ON v.data_carga = f.data_carga
  JOIN crosswalk_loads c ON c.data_carga = f.in_force AND try_cast(trim(c.id_parlamentar_voz) AS INT) = v.id
), due AS (
  SELECT DISTINCT n.id_deputado_congresso AS id, v.trimestre, v.perc_governismo_trimestre, v.data_carga
  FROM value v JOIN forced f ON v.data_carga = f.data_carga JOIN now n ON n.id_deputado_radar = v.id
)
SELECT *, 'withdraw' AS correction FROM (SELECT * FROM published EXCEPT SELECT * FROM due) WHERE id IS NOT NULL
UNION ALL
SELECT *, 'add' AS correction FROM (SELECT * FROM due EXCEPT SELECT * FROM published) WHERE id IS NOT NULL
"""

# One report card per member, with ranks counted card by card.
MEMBER_REPORT_CARDS = f"""
WITH dim AS ({MEMBER_PROFILE}), overall AS ({ALIGNMENT_OVERALL_LATEST}), quarterly AS ({ALIGNMENT_QUARTERLY_LATEST}),
picked AS (
  SELECT id, nome_eleitoral_atual, partido_atual, uf_atual, id_legislatura_atual, telefone_gabinete_atual, email_gabinete_atual,
    row_number() OVER (PARTITION BY id ORDER BY data_carga DESC, nome_eleitoral_atual NULLS LAST, partido_atual NULLS LAST,
      uf_atual NULLS LAST, id_legislatura_atual NULLS LAST, telefone_gabinete_atual NULLS LAST, email_gabinete_atual NULLS LAST) AS place
  FROM dim
), card AS (
  SELECT p.* EXCLUDE place, o.perc_governismo FROM picked p LEFT JOIN overall o ON p.id = o.id WHERE place = 1
)
SELECT c.*,
  CASE WHEN c.perc_governismo IS NOT NULL THEN 1 + (SELECT count(*) FROM card x
    WHERE x.id_legislatura_atual IS NOT DISTINCT FROM c.id_legislatura_atual AND x.perc_governismo > c.perc_governismo) END AS legislature_rank,
  CASE WHEN c.perc_governismo IS NOT NULL THEN 1 + (SELECT count(*) FROM card x
    WHERE x.id_legislatura_atual IS NOT DISTINCT FROM c.id_legislatura_atual AND x.partido_atual IS NOT DISTINCT FROM c.partido_atual
      AND x.perc_governismo > c.perc_governismo) END AS party_rank,
  coalesce((SELECT list({{'trimestre': q.trimestre, 'perc_governismo_trimestre': q.perc_governismo_trimestre}} ORDER BY q.trimestre)
    FROM quarterly q WHERE q.id = c.id), []) AS quarters
FROM card c
"""
