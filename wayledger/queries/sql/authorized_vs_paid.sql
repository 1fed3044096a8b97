WITH agencies AS (
    SELECT min(nome_orgao_superior) AS orgao,
        count(*) AS qtd_viagens,
        count(*) FILTER (qtd_pagamentos = 0) AS unpaid_trips,
        CAST(sum(valor_total) AS DECIMAL(22,2)) AS custo_total,
        CAST(sum(total_pago) AS DECIMAL(22,2)) AS total_pago
    FROM trip_fact_table
    GROUP BY lower(strip_accents(nome_orgao_superior))
)
SELECT *, CAST(custo_total - total_pago AS DECIMAL(22,2)) AS gap,
    CAST(row_number() OVER (ORDER BY custo_total DESC, orgao) AS INTEGER) AS cost_rank,
    CAST(row_number() OVER (ORDER BY total_pago DESC, orgao) AS INTEGER) AS paid_rank
FROM agencies
