WITH payments AS (
    SELECT id_viagem, count(*) AS n, sum(valor) AS total FROM payments_without_ids GROUP BY ALL
), tickets AS (
    SELECT id_viagem, count(*) AS n,
        sum(coalesce(valor_passagem, 0) + coalesce(taxa_servico, 0)) AS total
    FROM tickets_without_ids GROUP BY ALL
), legs AS (
    SELECT id_viagem, count(*) AS n, sum(numero_diarias) AS total,
        count(DISTINCT destination) AS places
    FROM placed_legs GROUP BY ALL
)
SELECT id_viagem, nome_orgao_superior, data_inicio, duracao_dias, valor_total,
    coalesce(payments.n, 0) AS qtd_pagamentos,
    CAST(coalesce(payments.total, 0) AS DECIMAL(22,2)) AS total_pago,
    coalesce(tickets.n, 0) AS qtd_passagens,
    CAST(coalesce(tickets.total, 0) AS DECIMAL(22,2)) AS ticket_total,
    coalesce(legs.n, 0) AS qtd_trechos,
    CAST(coalesce(legs.total, 0) AS DECIMAL(22,2)) AS per_diem_count,
    coalesce(legs.places, 0) AS destinations
FROM silver_trips
LEFT JOIN payments USING (id_viagem)
LEFT JOIN tickets USING (id_viagem)
LEFT JOIN legs USING (id_viagem)
