SELECT CAST(row_number() OVER longest AS INTEGER) AS rank_no,
    id_viagem, nome_orgao_superior, cargo, data_inicio, data_fim, duracao_dias, valor_total
FROM silver_trips
WINDOW longest AS (ORDER BY duracao_dias DESC NULLS LAST, valor_total DESC, id_viagem)
QUALIFY rank_no <= 10
