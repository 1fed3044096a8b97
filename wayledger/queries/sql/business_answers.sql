WITH results(question, rank_no, answer, measure, quantity) AS (
    SELECT 1, rank_no, orgao, custo_total, qtd_viagens FROM top_agencies_by_cost
    UNION ALL
    SELECT 2, rank_no, destino, custo_medio, qtd_viagens FROM top_destinations_by_mean_cost
    UNION ALL
    SELECT 3, rank_no, id_viagem, valor_total, duracao_dias FROM longest_trips
    UNION ALL
    SELECT 4, rank_no, tipo_pagamento, valor_medio, qtd_pagamentos FROM payment_types_by_mean
    UNION ALL
    SELECT 5, rank_no, meio_transporte, participacao_pct, qtd_trechos FROM transport_mode_share
    UNION ALL
    SELECT 6, rank_no, destino_uf, qtd_trechos, qtd_viagens FROM top_destination_states
    UNION ALL
    SELECT 7, rank_no, orgao, total_pago, qtd_viagens FROM top_agencies_by_paid
)
SELECT question, answer, CAST(measure AS DECIMAL(26,6)) AS measure, quantity
FROM results
WHERE rank_no = 1
