-- Raw trips, then feed records (which have a record_id), typed and with the reason against them.
WITH delivered AS (
    SELECT * FROM raw_viagem UNION ALL BY NAME SELECT DISTINCT * FROM feed_viagem
), typed AS (
    SELECT record_id, issued_at,
        trim(id_viagem, ' ') AS id_viagem,
        nullif(trim(num_proposta, ' '), '') AS num_proposta,
        nullif(trim(situacao, ' '), '') AS situacao,
        nullif(trim(viagem_urgente, ' '), '') AS viagem_urgente,
        nullif(trim(cod_orgao_superior, ' '), '') AS cod_orgao_superior,
        trim(nome_orgao_superior, ' ') AS nome_orgao_superior,
        nullif(trim(nome_viajante, ' '), '') AS nome_viajante,
        nullif(trim(cargo, ' '), '') AS cargo,
        starts.day AS data_inicio,
        ends.day AS data_fim,
        nullif(trim(destinos, ' '), '') AS destinos,
        nullif(trim(motivo, ' '), '') AS motivo,
        per_diems.amount AS valor_diarias,
        fares.amount AS valor_passagens,
        refunds.amount AS valor_devolucao,
        extras.amount AS valor_outros_gastos,
        starts.bad OR ends.bad OR per_diems.bad OR fares.bad OR refunds.bad OR extras.bad AS bad
    FROM delivered
    LEFT JOIN date_texts starts ON starts.text = data_inicio
    LEFT JOIN date_texts ends ON ends.text = data_fim
    LEFT JOIN amount_texts per_diems ON per_diems.text = valor_diarias
    LEFT JOIN amount_texts fares ON fares.text = valor_passagens
    LEFT JOIN amount_texts refunds ON refunds.text = valor_devolucao
    LEFT JOIN amount_texts extras ON extras.text = valor_outros_gastos
)
SELECT * EXCLUDE (bad),
    CAST(coalesce(valor_diarias, 0) + coalesce(valor_passagens, 0)
         + coalesce(valor_outros_gastos, 0) - coalesce(valor_devolucao, 0)
         AS DECIMAL(12,2)) AS valor_total,
    CAST(data_fim - data_inicio + 1 AS INTEGER) AS duracao_dias,
    CASE WHEN id_viagem IS NULL OR nome_orgao_superior IS NULL THEN 'missing_required'
         WHEN bad THEN 'bad_value'
         WHEN length(id_viagem) > 20 OR length(num_proposta) > 20 OR length(situacao) > 50
           OR length(viagem_urgente) > 5 OR length(cod_orgao_superior) > 20
           OR length(nome_orgao_superior) > 255 OR length(nome_viajante) > 255
           OR length(cargo) > 255 OR length(destinos) > 4000 OR length(motivo) > 4000
           THEN 'too_long'
         WHEN valor_diarias < 0 THEN 'negative'
         WHEN count(*) OVER (PARTITION BY id_viagem, record_id) > 1 THEN 'duplicate_key'
    END AS reason
FROM typed
