SELECT id_viagem, record_id, issued_at, situacao, nome_orgao_superior, data_inicio, data_fim,
    valor_total, duracao_dias, count(*) OVER (PARTITION BY id_viagem) AS versions
FROM trip_versions
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_viagem ORDER BY issued_at DESC, record_id DESC) = 1
