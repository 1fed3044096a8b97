SELECT row_number() OVER (ORDER BY duracao_dias DESC, id_viagem) AS rank_no,
    id_viagem, nome_orgao_superior, duracao_dias, valor_total, mean_days
FROM (SELECT *, avg(duracao_dias) OVER () AS mean_days FROM silver_trips)
WHERE valor_total = 0 AND duracao_dias > mean_days
